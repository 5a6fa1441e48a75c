"""Gaps-and-islands detection: maximal runs of consecutive rows (sessions, passes, outages) for keys of any size."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitrail.operators.slices import SLICE

# An expression over two consecutive rows, each given as a struct.
RowPair = Callable[[Column, Column], Column]

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


class Measure(NamedTuple):
    """A run metric: a per-row ``value`` and an aggregate, such as ``sum``, that can also merge partial results."""

    combine: Callable[[Column], Column]
    value: Column


@dataclass(frozen=True)
class RunSpec:
    """Defines how consecutive rows are grouped into runs and which metrics to compute for each run.

    Attributes:
        keys: columns to partition by.
        order: columns that uniquely order the rows within a key.
        alike: non-null columns that start a new run when their value changes.
        continues: whether a row continues the previous row's run. It can read ``order``, ``alike`` and ``fields``.
        fields: additional columns available to ``continues`` and ``step_sums``.
        measures: metrics aggregated over each run's rows.
        step_sums: metrics summed over each run's pairs of consecutive rows, 0 for a single-row run.
    """

    keys: Sequence[str] = ("satid",)
    order: Sequence[str] = ("timestamp",)
    alike: Sequence[str] = ()
    continues: RowPair | None = None
    fields: Sequence[str] = ()
    measures: Mapping[str, Measure] = field(default_factory=dict)
    step_sums: Mapping[str, RowPair] = field(default_factory=dict)

    def find(self, sliced: DataFrame) -> DataFrame:
        """Return one row per maximal run. The input must have a ``SLICE`` column.

        Runs are first detected within each slice. Only a slice's first and last runs can be part of a
        longer run, so only those are merged across the slices of a key.

        Returns:
            The keys; ``size``; the metrics; the run's ``first`` and ``last`` rows as structs; and
            ``before`` and ``after``, the adjacent rows with the same key, or null if there is none.
        """
        link_cols = self._link()
        return self._join_across_slices(
            self._pieces_within_slices(sliced, link_cols), link_cols
        )

    def _link(self) -> dict[str, Column]:
        """Build ``_joined`` (whether row ``first`` continues row ``before``) and the step values between them."""
        before, first = F.col("before"), F.col("first")
        same_run = before.isNotNull()
        for name in self.alike:
            same_run &= before[name] == first[name]
        if self.continues:
            same_run &= self.continues(before, first)
        steps = {
            f"_step_{name}": F.when(same_run, step(before, first))
            for name, step in self.step_sums.items()
        }
        return {"_joined": same_run, **steps}

    def _pieces_within_slices(
        self, sliced: DataFrame, link_cols: dict[str, Column]
    ) -> DataFrame:
        partition_cols = [*self.keys, SLICE]
        row_cols = [*self.order, *self.fields]
        row_window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        run_window = Window.partitionBy(*partition_cols).orderBy("_run")

        # Build structs from scalar columns to keep the aggregation hash-based.
        def build_struct(
            expr_fn: Callable[[str], Column], names: Sequence[str], *extra_cols: str
        ) -> Column:
            return F.struct(*(expr_fn(name).alias(name) for name in names), *extra_cols)

        row_number = F.row_number().over(row_window)
        before = build_struct(
            lambda name: F.lag(name).over(row_window), [*row_cols, *self.alike]
        )
        return (
            sliced.withColumn("first", F.struct(*row_cols, *self.alike))
            .withColumns(
                {"_position": row_number, "before": F.when(row_number > 1, before)}
            )
            .withColumns(link_cols)
            .withColumn(
                "_run",
                F.count_if(~F.col("_joined")).over(
                    row_window.rowsBetween(*_CUMULATIVE_FRAME)
                ),
            )
            .groupBy(*partition_cols, "_run", *self.alike)
            .agg(
                build_struct(
                    lambda name: F.min_by(name, "_position"), row_cols, *self.alike
                ).alias("first"),
                build_struct(
                    lambda name: F.max_by(name, "_position"), row_cols, *self.alike
                ).alias("last"),
                F.count("*").alias("size"),
                *(
                    measure.combine(measure.value).alias(name)
                    for name, measure in self.measures.items()
                ),
                *(
                    F.zeroifnull(F.sum(f"_step_{name}")).alias(name)
                    for name in self.step_sums
                ),
            )
            .withColumns(
                {
                    "before": F.lag("last").over(run_window),
                    "after": F.lead("first").over(run_window),
                }
            )
        )

    def _join_across_slices(
        self, partial_runs: DataFrame, link_cols: dict[str, Column]
    ) -> DataFrame:
        # Interior runs are complete, so each gets its own window partition. Boundary runs share a null ``_lane``.
        is_interior = F.col("before").isNotNull() & F.col("after").isNotNull()
        merge_window = Window.partitionBy(*self.keys, "_lane").orderBy("first")
        return (
            partial_runs.withColumn(
                "_lane", F.when(is_interior, F.struct(SLICE, "_run"))
            )
            .withColumns(
                {
                    "before": F.coalesce("before", F.lag("last").over(merge_window)),
                    "after": F.coalesce("after", F.lead("first").over(merge_window)),
                }
            )
            .withColumns(link_cols)
            .withColumn(
                "_run",
                F.count_if(~F.col("_joined")).over(
                    merge_window.rowsBetween(*_CUMULATIVE_FRAME)
                ),
            )
            .groupBy(*self.keys, "_lane", "_run")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.min_by("before", "first").alias("before"),
                F.max_by("after", "last").alias("after"),
                F.sum("size").alias("size"),
                *(
                    measure.combine(F.col(name)).alias(name)
                    for name, measure in self.measures.items()
                ),
                *(
                    F.sum(F.col(name) + F.zeroifnull(f"_step_{name}")).alias(name)
                    for name in self.step_sums
                ),
            )
            .drop("_lane", "_run")
        )
