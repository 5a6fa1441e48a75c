"""Exact, deterministic mixing of data sources to target weights.

Documents in each source are ordered by a pseudorandom hash key. The source is repeated for as many full epochs as
fit its budget, followed by a partial epoch that ends where the cumulative size reaches the remaining budget.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitrail.llm.texts import first_words, word_count
from orbitrail.operators.joins import broadcast_if_small, join_null_safe
from orbitrail.session import shuffle_partitions
from orbitrail.sources.workspace import checkpointed

# Target number of documents per key range. Keys are uniform, so equal-width ranges have similar document counts.
RANGE_DOCS = 4096

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, defaulting to 0."""
    cases = [
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def cycling_weights(cycle: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``cycle`` round-robin to sources in code point order, nulls last.

    Scales to any number of sources: each range partition is numbered independently, then offset by the row count
    of the preceding partitions.
    """

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = F.col("source").asc_nulls_last()
        partitioned = sources.repartitionByRange(
            shuffle_partitions(sources.sparkSession), order
        )
        partitioned = checkpointed(
            partitioned.withColumn("range", F.spark_partition_id())
        )
        counts = dict(partitioned.groupBy("range").count().collect())
        offsets = [
            0,
            *accumulate(
                counts.get(partition_id, 0)
                for partition_id in range(max(counts, default=0))
            ),
        ]
        local_index = (
            F.row_number().over(Window.partitionBy("range").orderBy(order)) - 1
        )
        global_index = F.lit(np.array(offsets))[F.col("range")] + local_index
        weight = F.lit(np.array(cycle, float))[(global_index % len(cycle)).cast("int")]
        return partitioned.withColumn("weight", weight).drop("range")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: int = 3,
    *,
    size: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Plan how much of each row to sample, returning its id, ``size``, ``source_size``, ``target`` and ``taken``.

    ``size`` defaults to the word count, and nulls count as 0. The total budget is ``share`` of the corpus size, split
    across sources by weight. Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed to the other sources by weight. Each source contributes its target rounded to an integer, so one
    of its documents may be truncated.

    A null source is treated like any other. Rows with the same id and text share a key; if the cutoff falls on that
    key, they split the remaining budget equally, rounded down. Other columns are ignored, and empty input returns
    no rows.
    """
    size = (
        word_count(text_col)
        if size is None
        else F.coalesce(size.cast("bigint"), F.lit(0))
    )
    keys = _source_and_key(id_col, text_col, source_col, seed)
    doc_sizes = checkpointed(
        docs.select(F.col(id_col).alias("id"), *keys, size.alias("size"))
    )
    plan = join_null_safe(
        doc_sizes, _cuts(doc_sizes, weighting, share, max_epochs), ["source"]
    )
    sampled_size = _full_copy_count() * F.col("size") + F.when(
        _is_truncated(), F.col("cut_size")
    ).otherwise(0)
    return plan.select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        sampled_size.alias("taken"),
    )


def mix_documents(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: int = 3,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by :func:`plan_mix` using word counts, with one full row per sampled copy.

    The last copy of the document at a source's budget cutoff is truncated to its leading words. Text is not shuffled.
    """
    keys = _source_and_key(id_col, text_col, source_col, seed)
    cutoffs = _cuts(
        checkpointed(docs.select(*keys, word_count(text_col).alias("size"))),
        weighting,
        share,
        max_epochs,
    )
    plan = join_null_safe(
        docs.select(F.struct("*").alias("doc"), *keys), cutoffs, ["source"]
    )

    full_docs = plan.select(
        "doc", F.explode(F.array_repeat(F.lit(0), _full_copy_count().cast("int")))
    ).select("doc.*")
    prefix = first_words(F.col("doc")[text_col], F.col("cut_size"))
    truncated_docs = plan.where(_is_truncated()).select(
        F.col("doc").withField(f"`{text_col}`", prefix).alias("doc")
    )
    return full_docs.union(truncated_docs.select("doc.*"))


def _source_and_key(
    id_col: str, text_col: str, source_col: str, seed: int
) -> tuple[Column, Column]:
    return F.col(source_col).alias("source"), F.xxhash64(
        F.lit(seed), id_col, text_col
    ).alias("key")


def _full_copy_count() -> Column:
    return F.col("epochs") + F.when(F.col("key") < F.col("cut_key"), 1).otherwise(0)


def _is_truncated() -> Column:
    return (F.col("key") == F.col("cut_key")) & (F.col("cut_size") > 0)


def _cuts(
    doc_sizes: DataFrame, weighting: Weighting, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target``, full ``epochs``, and the ``cut_key`` to truncate to ``cut_size``.

    Cumulative sums are first computed over key range totals. Ranges before the cutoff are fully included and later
    ones are excluded, so only the range containing the cutoff needs a document-level sort.
    """
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("docs")
    )
    sources = _with_target_sizes(
        checkpointed(weighting(checkpointed(sources))), share, max_epochs
    )
    budget = F.round("target").cast("bigint")
    epoch_size = F.greatest("source_size", F.lit(1))
    sources = broadcast_if_small(
        sources.select(
            "source",
            "source_size",
            "target",
            F.call_function("div", budget, epoch_size).alias("epochs"),
            (budget % epoch_size).alias("left"),
            (64 - F.ceil(F.log2(F.col("docs") / RANGE_DOCS + 2)))
            .cast("int")
            .alias("range_shift"),
        )
    )

    # Skip budgets that end on an epoch boundary: a cutoff would include the next epoch's leading zero-size documents.
    bucketed = join_null_safe(doc_sizes, sources, ["source"]).where(F.col("left") > 0)
    bucketed = bucketed.withColumn(
        "range", F.call_function("shiftright", F.col("key"), F.col("range_shift"))
    )
    cutoff_ranges = broadcast_if_small(
        _find_budget_cutoff(bucketed, "range").select("source", "range", "left")
    )
    cutoff_keys = _find_budget_cutoff(
        join_null_safe(bucketed.drop("left"), cutoff_ranges, ["source", "range"]), "key"
    )
    cut_size = F.call_function("div", F.col("left"), F.col("docs"))
    cutoff_keys = cutoff_keys.select(
        "source", F.col("key").alias("cut_key"), cut_size.alias("cut_size")
    )
    return broadcast_if_small(
        join_null_safe(
            sources.drop("left", "range_shift"), cutoff_keys, ["source"], "left"
        )
    )


def _find_budget_cutoff(rows: DataFrame, order: str) -> DataFrame:
    """Find each source's ``order`` value where cumulative size first exceeds ``left``, with its remaining budget."""
    totals = rows.groupBy("source", "left", order).agg(
        F.sum("size").alias("size"), F.count("*").alias("docs")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(order)
    ) - F.col("size")
    totals = totals.withColumn("left", F.col("left") - preceding_size)
    return totals.where((F.col("left") >= 0) & (F.col("left") < F.col("size")))


def _with_target_sizes(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the size per unit weight until uncapped sources absorb the excess."""
    max_size = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_size
        remaining_budget = F.sum("source_size") * share - F.sum(
            F.when(is_capped, max_size).otherwise(0)
        )
        (next_scale,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, max_size))
        scale = next_scale
