"""Queries that run each operator on a full corpus table with its production parameters.

A corpus directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``pages.parquet`` (page_id,
url, html) and ``embeddings.parquet`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrail.llm import pii, warc
from orbitrail.llm.embedding_dedup import find_near_duplicate_vectors
from orbitrail.llm.language_id import identify_language, train_dictionaries
from orbitrail.llm.line_dedup import dedup_lines
from orbitrail.llm.mixing import cycling_weights, plan_mix
from orbitrail.llm.neighbours import find_nearest_neighbours
from orbitrail.llm.packing import pack_documents
from orbitrail.llm.simhash import simhash_groups
from orbitrail.llm.tokens import resolve_tokenizer_path
from orbitrail.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from orbitrail.sources.workspace import new_workspace

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "byte_bpe_50k.json"


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Flag the 25% of documents held out from language ID training to measure accuracy.

    The flag is null for documents with a null id, which are also excluded from training.
    """
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by the longest matching rule, falling back to a model learned from the rules."""
    return classify_urls(read_corpus(spark, data_dir, "pages"), URL_RULES)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.9, and keep the first of each cluster."""
    return find_near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over four-word shingles and cluster within a Hamming distance of 4."""
    groups = simhash_groups(
        read_corpus(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token training sequences and return the position of each chunk."""
    return pack_documents(
        read_corpus(spark, data_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER),
        max_tokens=2048,
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training split and predict every document's language, using the margin as the score."""
    docs = read_corpus(spark, data_dir, "documents")
    prediction = identify_language(
        "text", train_dictionaries(docs.where(~is_held_out()))
    )
    return docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("prediction")
    ).select(
        "doc_id",
        "held_out",
        F.col("prediction.lang").alias("lang_pred"),
        F.col("prediction.margin").alias("score"),
        "prediction.rejected",
    )


def neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours in the full table for each embedding whose id is divisible by 100."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    neighbours = find_nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % 100 == 0), k=10
    )
    return neighbours.withColumnRenamed("distance", "score")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of 40+ characters found in 5+ documents. Return line counts and the remaining text's hash."""
    deduped = dedup_lines(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text"), 40, 5
    )
    kept_sha256 = F.sha2(F.coalesce("doc.text", F.lit("")), 256)
    return deduped.select(
        "doc.doc_id", "n_lines", "n_dropped", kept_sha256.alias("kept_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the unobfuscated spans, plus a list of all spans."""

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_plain_spans(kind: str) -> Column:
        return (
            F.size(F.filter("plain", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    doc_spans = read_corpus(spark, data_dir, "documents").select(
        "doc_id", pii.detect_pii_spans("text").alias("spans")
    )
    return doc_spans.withColumn(
        "plain", F.filter("spans", lambda span: ~span.disguised)
    ).select(
        "doc_id",
        *map(count_plain_spans, pii.PII_KINDS),
        F.sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and read each record's metadata back by offset."""
    workspace = new_workspace(spark, "warc")
    staging_dir = f"{workspace}/whole"
    seekable_dir = f"{workspace}/seekable"
    # The staging archives are read only once, so use a low compression level.
    warc.write_archives(
        read_corpus(spark, data_dir, "pages"), staging_dir, min_revisit_bytes=0, level=1
    )
    if (
        corrupt := warc.normalise_archives(spark, staging_dir, seekable_dir)
        .where(F.col("damage").isNotNull())
        .first()
    ):
        raise OSError(f"{corrupt.source} is damaged: {corrupt.damage}")
    records = warc.read_archives(
        warc.read_index(spark, seekable_dir), seekable_dir, with_payloads=False
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words sampled per document, with source weights cycling 1, 2, 3 and at most three epochs."""
    return plan_mix(
        read_corpus(spark, data_dir, "documents"),
        cycling_weights(SOURCE_WEIGHTS),
        share=1.0,
        max_epochs=3,
    )


QUERIES = {
    query.__name__: query
    for query in (
        url_filter,
        embedding_dedup,
        simhash_dedup,
        sequence_packing,
        language_id,
        neighbour_search,
        line_dedup,
        personal_data,
        warc_round_trip,
        source_mix,
    )
}
