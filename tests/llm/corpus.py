"""Helpers for building small test corpora. All texts, pages and vectors are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from orbitrail.schemas import BIGINT, INT, STRING, struct_of
from tests.rows import make_df

DOCUMENTS = struct_of(
    doc_id=BIGINT, text=STRING, lang=STRING, source=STRING, n_chars=BIGINT
)
PAGES = struct_of(page_id=BIGINT, url=STRING, html=STRING)
EMBEDDINGS = struct_of(vec_id=BIGINT, embedding=ArrayType(FloatType()), label=INT)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ta ne su ri po".split(),
    "bb": "sch ung keit ver ber pf ü tz".split(),
    "cc": "ба ро ни ще ко ла ду жи".split(),
}

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "id key size doc edit digest identity leads count fingerprint component_id host path rule score vector copies "
    "cells hashes rank length piece offset pool payload content original weight target taken epochs left lot"
).split()


def table(spark: SparkSession, schema, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, which may omit trailing columns."""
    return make_df(spark, schema, [dict(zip(schema.names, row)) for row in rows])


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of ID, text and optionally language and source."""
    return table(spark, DOCUMENTS, rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def generate_text(seed: int, num_words: int = 120, lang: str = "aa") -> str:
    """Generate random text in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def least_reachable(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
