"""Tests for the corpus queries and pipeline on recorded, null-filled and empty tables."""

import hashlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

import corpus_pipeline
from orbitrail.llm import queries, statements
from orbitrail.llm.__main__ import main
from orbitrail.sources.workspace import checkpointed
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    DOCUMENTS,
    EMBEDDINGS,
    PAGES,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.rows import collect_sorted_rows
from tests.together import run_selected_cases

TABLES = {"documents": DOCUMENTS, "pages": PAGES, "embeddings": EMBEDDINGS}
PIECES_SCHEMA = "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint"

# Each query's output schema, and the input table whose row count it must match (if any).
EXPECTED_RESULTS = {
    "url_filter": (
        "page_id:bigint,host:string,path:string,rule:string,verdict:string,score:double,block_probability:double",
        "pages",
    ),
    "embedding_dedup": (
        "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
        "embeddings",
    ),
    "simhash_dedup": (
        "doc_id:bigint,fingerprint:string,component_id:bigint",
        "documents",
    ),
    "sequence_packing": (PIECES_SCHEMA, None),
    "language_id": (
        "doc_id:bigint,held_out:boolean,lang_pred:string,score:double,rejected:boolean",
        "documents",
    ),
    "neighbour_search": ("query_id:bigint,rank:int,vec_id:bigint,score:double", None),
    "line_dedup": (
        "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
        "documents",
    ),
    "personal_data": (
        "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,spans:string",
        "documents",
    ),
    "warc_round_trip": (
        "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:bigint",
        "pages",
    ),
    "source_mix": (
        "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
        "documents",
    ),
    "pipeline": (PIECES_SCHEMA, None),
}
STATEMENTS = {
    "line_dedup": statements.LINE_DEDUP,
    "warc_round_trip": statements.WARC_ROUND_TRIP,
}


def write_corpus(folder, ids):
    """Write the corpus tables with the given IDs and nulls in all other columns."""
    for name, schema in TABLES.items():
        rows = [{schema.names[0]: row_id} for row_id in ids]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="module", params=["recorded", "nulls", "empty"])
def corpus(request, small_capture, tmp_path_factory):
    ids = {"nulls": [0, 0, 1, None], "empty": []}.get(request.param)
    return (
        small_capture
        if ids is None
        else write_corpus(tmp_path_factory.mktemp(request.param), ids)
    )


@pytest.fixture(scope="module")
def corpus_results(request, spark, corpus):
    def run_query(name):
        result_df = {**queries.QUERIES, "pipeline": corpus_pipeline.run}[name](
            spark, corpus
        )
        return result_df, result_df.toArrow()

    return run_selected_cases(request, run_query)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_has_expected_schema_and_row_count_and_no_cross_join(
    corpus_results, corpus, capsys, name
):
    (result_df, arrow_table), (expected_schema, table_name) = (
        corpus_results[name].result(),
        EXPECTED_RESULTS[name],
    )
    assert result_df.schema.simpleString() == f"struct<{expected_schema}>"
    assert (
        not table_name
        or arrow_table.num_rows
        == pq.read_metadata(f"{corpus}/{table_name}.parquet").num_rows
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ] == []


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(corpus_results, corpus, name):
    connection = duckdb.connect()
    for table_name in TABLES:
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM '{corpus}/{table_name}.parquet'"
        )
    assert_same_rows(
        corpus_results[name].result()[1], pa.table(connection.sql(STATEMENTS[name]))
    )


def test_cli_writes_pii_report(spark, tmp_path):
    # The addresses are synthetic.
    documents(spark, [(1, "é a@1.2.3.4 b [at] c [dot] org")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        ["personal_data", "--corpus", str(tmp_path), "--output", f"{tmp_path}/found"],
        spark,
    )
    plain_spans = "email:2:11,ip:4:11"
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/found"), "*") == [
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(plain_spans.encode()).hexdigest(),
            f"{plain_spans},email:12:30",
        )
    ]


def test_each_stage_processes_previous_stage_output(spark):
    boilerplate = generate_text(999, 400)
    clean_rows = [
        (seed, generate_text(seed, 80, lang), lang, f"s{seed % 3}")
        for seed, lang in enumerate(["aa", "bb"] * 20)
    ]
    # The shared boilerplate hides that document 105 duplicates 0, and makes 100 to 104 look like duplicates.
    seeds = enumerate((*range(50, 55), 0, 55), start=100)
    boilerplate_rows = [
        (doc_id, f"{boilerplate}\n{generate_text(seed, 80)}", "aa", None)
        for doc_id, seed in seeds
    ]
    edge_case_rows = [
        (200, None),
        (201, ""),
        (202, "1 2 3"),
        clean_rows[1],
        (None, generate_text(60, 80)),
    ]
    stage_dfs = [
        with_clashing_columns(
            documents(spark, [*clean_rows, *boilerplate_rows, *edge_case_rows])
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(checkpointed(stage(spark, stage_dfs[-1], "unused")))
    raw_df, identified_df, stripped_df, deduped_df, mixed_df, packed_df = stage_dfs

    assert all(
        df.dtypes == raw_df.dtypes
        for df in (identified_df, stripped_df, deduped_df, mixed_df)
    )
    assert collect_sorted_rows(raw_df.exceptAll(identified_df), "doc_id") == [
        (200,),
        (201,),
        (202,),
    ]
    assert collect_sorted_rows(
        stripped_df.where(stripped_df.text.contains(boilerplate)), "doc_id"
    ) == [(106,)]
    assert collect_sorted_rows(stripped_df.exceptAll(deduped_df), "doc_id") == [
        (1,),
        (105,),
    ]

    word_count, mixed_word_count = (
        sum(len(text.split()) for (text,) in collect_sorted_rows(df, "text"))
        for df in (deduped_df, mixed_df)
    )
    assert abs(mixed_word_count - word_count) <= 2
    assert mixed_df.distinct().count() < mixed_df.count()
    assert mixed_df.where("n_chars != length(text)").isEmpty()
    assert collect_sorted_rows(
        packed_df.where("piece = 0"), "doc_id"
    ) == collect_sorted_rows(mixed_df, "doc_id")
