"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All but the last return
rows in the ``documents`` schema. Handling of nulls, duplicate rows and empty input is documented on the operator
each stage calls; extra columns pass through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrail.llm.language_id import drop_unidentified, train_dictionaries
from orbitrail.llm.line_dedup import dedup_lines
from orbitrail.llm.mixing import cycling_weights, mix_documents
from orbitrail.llm.packing import pack_documents
from orbitrail.llm.queries import SOURCE_WEIGHTS, TOKENIZER, is_held_out, read_corpus
from orbitrail.llm.simhash import drop_near_duplicates
from orbitrail.llm.tokens import resolve_tokenizer_path
from orbitrail.sources.workspace import new_workspace


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose top language has no clear margin over the runner-up."""
    return drop_unidentified(docs, train_dictionaries(docs.where(~is_held_out())))


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping them in the last. No documents are dropped."""
    return _recompute_n_chars(
        dedup_lines(docs, min_chars=40, min_documents=5).select("doc.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (SimHash Hamming distance of at most 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size, using up to three epochs. One document per source may be truncated."""
    return _recompute_n_chars(
        mix_documents(docs, cycling_weights(SOURCE_WEIGHTS), share=1.0, max_epochs=3)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks, including those of duplicate rows, into 2048-token sequences."""
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER), max_tokens=2048)


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", strip_common_lines),
    ("simhash_dedup", keep_one_of_each_group),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result as Parquet in the shared workspace."""
    workspace = new_workspace(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{workspace}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{workspace}/{name}")
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Set ``n_chars`` to the current text length, keeping the existing value where ``text`` is null."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))
