"""Check named query results against the reference SQL and inspect their plans on normal, edge-case and empty data."""

from pathlib import Path

import pytest

from orbitrail.catalog import get_named_queries, load_sql_statement
from orbitrail.operators import joins, proximity, slices
from tests.comparison import assert_same_rows, run_named_sql
from tests.together import run_selected_cases

GUIDE = Path(__file__).parents[1] / "docs" / "queries.md"

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if load_sql_statement(name)]

# Queries that switch strategy on large inputs: they split hot keys or grid cells, or skip a broadcast join.
SIZE_DEPENDENT_QUERIES = [
    "archive_compaction",
    "arrival_delay_profile",
    "close_approaches",
    "last_known_position",
    "orbital_speed_batch",
    "orbital_speed_global",
    "poll_outages",
    "site_visibility",
    "speed_backfill",
    "speed_by_altitude_band",
    "stream_ingest_archive",
    "stream_lost_offsets",
    "stream_orbit_alerts",
    "stream_proximity_alerts",
    "stream_stateful_speed",
]


@pytest.fixture(
    scope="module", params=["small_capture", "awkward_capture", "empty_capture"]
)
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, tables):
    def run_query(name):
        df = QUERIES[name](spark, tables)
        return df, df.toArrow()

    return run_selected_cases(request, run_query)


@pytest.fixture(scope="module")
def results_as_if_large(request, spark, awkward_capture):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(slices, "UNSLICED_ROWS", 0)
        patch.setattr(slices, "MIN_CUTS", 1)
        patch.setattr(proximity, "TEAM_SIZE", 1)
        patch.setattr(joins, "BROADCAST_ROWS", 0)
        return run_selected_cases(
            request, lambda name: QUERIES[name](spark, awkward_capture).toArrow()
        )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, tables, name):
    _, actual = results[name].result()
    assert_same_rows(actual, run_named_sql(name, tables))


@pytest.mark.parametrize("name", QUERIES)
def test_query_plan_has_no_cross_joins_or_row_wise_python_udfs(results, capsys, name):
    df, _ = results[name].result()
    df.explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan
    assert [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ] == []


@pytest.mark.parametrize("name", QUERIES)
def test_query_columns_match_documentation(results, name):
    _, actual = results[name].result()
    (doc_entry,) = (
        line
        for line in GUIDE.read_text("utf-8").splitlines()
        if line.startswith(f"| `{name}` |")
    )
    assert doc_entry.endswith(f"| {', '.join(actual.column_names)} |")


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_input_strategies_match_reference_sql(
    results_as_if_large, awkward_capture, name
):
    assert_same_rows(
        results_as_if_large[name].result(), run_named_sql(name, awkward_capture)
    )


def test_every_reference_query_returns_rows_on_edge_case_data(awkward_capture):
    assert [
        name
        for name in QUERIES_WITH_SQL
        if not run_named_sql(name, awkward_capture).num_rows
    ] == []
