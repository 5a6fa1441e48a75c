"""Test the skew-tolerant operators against pure Python reference implementations."""

import itertools
import math
import statistics
from random import Random

import pytest
from pyspark.sql import functions as F

from orbitrail.operators import joins, proximity
from orbitrail.operators.components import connected_components
from orbitrail.operators.projections import with_computed_once
from orbitrail.operators.quantiles import exact_medians, percent_rank, values_at_ranks
from orbitrail.operators.runs import Measure, RunSpec
from orbitrail.operators.slices import (
    SLICE,
    slice_hot_keys,
    estimate_key_sizes,
    with_preceding_aggregate,
    with_previous_row,
    with_row_number,
)
from orbitrail.schemas import BIGINT, FEED, struct_of
from orbitrail.session import setting
from tests.rows import fix, make_df, to_ecef, collect_sorted_rows

KEYS, ORDER = ["key"], ["time", "id"]


@pytest.fixture(scope="module")
def events():
    """Generate skewed rows: half share one key, a quarter have a null key, and many times are tied or null."""
    rng = Random(6)
    return [
        {
            "id": event_id,
            "key": rng.choice([1, 1, None, rng.randrange(2, 40)]),
            "time": rng.choice([None, 50, 50, rng.randrange(100)]),
            "value": rng.choice([0, 0, 0, 0, 0, rng.randrange(1000)]),
        }
        for event_id in range(2000)
    ]


@pytest.fixture(scope="module")
def table(spark, events):
    return make_df(
        spark, struct_of(id=BIGINT, key=BIGINT, time=BIGINT, value=BIGINT), events
    )


@pytest.fixture(scope="module")
def histories(events):
    sorted_events = sorted(
        events, key=lambda row: (row["time"] is not None, row["time"], row["id"])
    )
    return [
        [row for row in sorted_events if row["key"] == key]
        for key in {row["key"] for row in events}
    ]


@pytest.fixture
def sliced(table, always_sliced):
    return slice_hot_keys(table, KEYS, ORDER)


def test_only_hot_keys_are_sliced(sliced):
    slice_counts = dict(
        collect_sorted_rows(
            sliced.groupBy("key").agg(F.count_distinct(SLICE).alias("slices")),
            "key",
            "slices",
        )
    )
    assert min(slice_counts.pop(1), slice_counts.pop(None)) > 10
    assert set(slice_counts.values()) == {0}


@pytest.mark.usefixtures("always_sliced")
def test_precomputed_key_sizes_produce_same_slices(table, histories, sliced):
    key_sizes = estimate_key_sizes(table, KEYS)
    assert key_sizes.total == sum(map(len, histories))
    assert key_sizes.at_most >= max(map(len, histories))
    assert collect_sorted_rows(
        slice_hot_keys(table, KEYS, ORDER, key_sizes), "id", SLICE
    ) == collect_sorted_rows(sliced, "id", SLICE)
    assert estimate_key_sizes(table.limit(0), KEYS) == (0, 0)


def test_slice_size_is_bounded_when_many_rows_share_key_and_time(spark):
    num_rows = 600_000
    is_hot = F.col("id") < num_rows / 3
    df = spark.range(num_rows).withColumns(
        {"key": F.when(is_hot, -1).otherwise(F.col("id") % 500), "time": F.lit(7)}
    )
    slice_sizes_df = slice_hot_keys(df, KEYS, ORDER).groupBy("key", SLICE).count()
    max_slice_size, output_count = slice_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert output_count == num_rows
    assert max_slice_size < num_rows / 16


def test_previous_row(sliced, histories):
    expected = [
        (row["id"], prev and prev["id"])
        for rows in histories
        for prev, row in zip([None, *rows], rows)
    ]
    assert collect_sorted_rows(
        with_previous_row(sliced, KEYS, ORDER), "id", "previous.id"
    ) == sorted(expected)


def test_running_maximum(sliced, histories):
    expected = []
    for rows in histories:
        running_max = itertools.accumulate((row["value"] for row in rows), max)
        expected += zip((row["id"] for row in rows), [None, *running_max])
    assert collect_sorted_rows(
        with_preceding_aggregate(sliced, KEYS, ORDER, "highest", F.col("value")),
        "id",
        "highest",
    ) == sorted(expected)


@pytest.mark.usefixtures("always_sliced")
def test_row_number_without_partition_keys(table, events):
    numbered_df = with_row_number(
        slice_hot_keys(table, [], ["id"]), [], ["id"], "number"
    )
    assert collect_sorted_rows(numbered_df, "id", "number") == [
        (row["id"], row["id"] + 1) for row in events
    ]


def test_runs_are_merged_across_slice_boundaries(sliced, histories):
    runs_df = RunSpec(
        KEYS,
        ORDER,
        alike=["is_high"],
        continues=lambda prev, curr: curr["id"] - prev["id"] < 900,
        measures={"total": Measure(F.sum, F.col("value"))},
        step_sums={"travel": lambda prev, curr: F.abs(curr["id"] - prev["id"])},
    ).find(sliced.withColumn("is_high", F.col("value") > 800))

    expected = []
    for rows in histories:
        ids = [row["id"] for row in rows]
        boundaries = [
            index
            for index, (prev, curr) in enumerate(itertools.pairwise(rows), start=1)
            if (prev["value"] > 800) != (curr["value"] > 800)
            or curr["id"] - prev["id"] >= 900
        ]
        for start, end in itertools.pairwise([0, *boundaries, len(rows)]):
            travel = sum(
                abs(curr - prev) for prev, curr in itertools.pairwise(ids[start:end])
            )
            aggregates = (
                end - start,
                sum(row["value"] for row in rows[start:end]),
                travel,
            )
            expected.append(
                (
                    ids[start],
                    ids[end - 1],
                    [None, *ids][start],
                    [*ids, None][end],
                    *aggregates,
                )
            )
    assert collect_sorted_rows(
        runs_df,
        "first.id",
        "last.id",
        "before.id",
        "after.id",
        "size",
        "total",
        "travel",
    ) == sorted(expected)


@pytest.mark.usefixtures("always_sliced")
@pytest.mark.parametrize(
    "column", ["id", "value"], ids=["distinct values", "mostly one value"]
)
def test_exact_quantiles(table, histories, column):
    values_by_key = {
        rows[0]["key"]: sorted(row[column] for row in rows) for rows in histories
    }
    medians = dict(
        collect_sorted_rows(exact_medians(table, KEYS, column), "key", "median")
    )
    p99_by_key = dict(
        collect_sorted_rows(
            values_at_ranks(table, KEYS, column, {"top": percent_rank(99)}),
            "key",
            "top",
        )
    )
    assert medians == {
        key: statistics.median(values) for key, values in values_by_key.items()
    }
    assert p99_by_key == {
        key: values[math.ceil(len(values) * 99 / 100) - 1]
        for key, values in values_by_key.items()
    }


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    rng = Random(7)
    chain = rng.sample(range(-300, 300), 600)
    edges = [
        *itertools.pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (5001, 5000),
        (5000, 5001),
    ]
    rng.shuffle(edges)
    edges_df = make_df(
        spark, struct_of(a=BIGINT, b=BIGINT), [{"a": a, "b": b} for a, b in edges]
    ).repartition(8)
    components = [chain, [2000, *range(1000, 1200)], [5000, 5001]]
    expected = sorted(
        (node, min(component)) for component in components for node in component
    )
    assert (
        collect_sorted_rows(
            connected_components(edges_df, "a", "b"), "node", "component"
        )
        == expected
    )


@pytest.mark.parametrize("team_size", [proximity.TEAM_SIZE, 4])
def test_close_pairs_in_dense_clusters_at_pole_antimeridian_and_cell_corner(
    spark, monkeypatch, team_size
):
    monkeypatch.setattr(proximity, "TEAM_SIZE", team_size)
    rng = Random(8)
    coordinates = [(rng.uniform(88.5, 90), rng.uniform(-180, 180)) for _ in range(100)]
    coordinates += [
        (rng.uniform(-1, 1), math.remainder(rng.uniform(179, 181), 360))
        for _ in range(100)
    ]
    coordinates += [(rng.uniform(-1, 1), rng.uniform(-1, 1)) for _ in range(100)]
    points = [
        fix(satid, satid % 2, *lat_lon, rng.uniform(400, 460))
        for satid, lat_lon in enumerate(coordinates)
    ]
    expected = [
        (left["satid"], right["satid"])
        for left, right in itertools.combinations(points, 2)
        if left["timestamp"] == right["timestamp"]
        and math.dist(to_ecef(left), to_ecef(right)) <= 50
    ]
    assert len(expected) > 300
    assert (
        collect_sorted_rows(
            proximity.find_close_pairs(make_df(spark, FEED, points)),
            "satid_a",
            "satid_b",
        )
        == expected
    )


def test_salting_spreads_hot_cell_across_partitions_and_drops_singleton_cells(spark):
    cells_df = spark.range(9000).select(
        F.col("id").alias("satid"), F.least("id", F.lit(1000)).alias("cell")
    )
    salted_df = proximity.salt_grid_cells(cells_df).withColumn(
        "task", F.spark_partition_id()
    )
    buckets = (
        salted_df.groupBy("cell", "low_team", "high_team", "task").count().collect()
    )
    assert {bucket.cell for bucket in buckets} == {1000}
    assert max(bucket["count"] for bucket in buckets) < 3 * proximity.TEAM_SIZE
    assert len({bucket.task for bucket in buckets}) == 8


@pytest.mark.parametrize(("rows", "is_broadcast"), [(10, True), (11, False)])
def test_only_small_tables_are_marked_for_broadcast(
    spark, monkeypatch, capsys, rows, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    joins.broadcast_if_small(spark.range(rows)).explain(extended=True)
    assert ("broadcast" in capsys.readouterr().out) == is_broadcast


def test_filtered_column_is_computed_once(spark, capsys):
    df = with_computed_once(spark.range(5), {"root": F.cbrt("id")}).where(
        F.col("root").between(1, 1.3)
    )
    df.explain()
    assert capsys.readouterr().out.count("CBRT") == 1
    assert collect_sorted_rows(df, "id") == [(1,), (2,)]


def test_aqe_splits_skewed_partition_in_join_with_aggregate(spark, capsys):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id"))
    )
    joined_df = df.join(
        joins.for_skewed_join(df.groupBy("key").count(), "key"), "key", "left"
    )
    with (
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1KB"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1KB"),
    ):
        assert joined_df.toArrow().num_rows == 60_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
