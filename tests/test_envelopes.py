"""Test envelope decoding against Python's JSON parser, and encoding with exact round trips.

All messages are synthetic, and most are deliberately corrupted.
"""

import json
from collections import Counter, defaultdict
from random import Random

import pytest

from orbitrail.operators.envelopes import flatten_messages
from orbitrail.plans.intake import messages, publish
from orbitrail.schemas import FEED, FIX, COORDINATE_COLUMNS, POLLS
from orbitrail.sources.capture import read_table
from orbitrail.sources.topic import FolderTopic
from tests.comparison import assert_rows, assert_same_rows, run_sql
from tests.rows import (
    NEW_YEAR,
    fix,
    make_df,
    make_message,
    moment,
    collect_sorted_rows,
    write_capture,
)

EDGE_CASE_VALUES = [
    None,
    True,
    0,
    -7,
    2.5,
    1e-7,
    2**31,
    2**63,
    "",
    "25544",
    "n/a",
    "NaN",
    "Infinity",
    "true",
    "{}",
    "[]",
]
EDGE_CASE_VALUES += [
    'say "hi" \\',
    "星\U0001f6f0\n",
    [],
    [1, {"a": 2}],
    {},
    {"satid": 3},
]
EDGE_CASE_VALUES += ['{"satid": 3}', '[{"timestamp": 1}]', '{"satlatitude": 1.5}']
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "null",
    "12",
    '"text"',
    "{}",
    "<html>502</html>",
    "{'info': {'satid': 1}}",
    '{"info": {"satid": 1}, "positions": [{"satlatitude": NaN}]}',
    *(
        '{"info": {"satid": ' + number + '}, "positions": [{}]}'
        for number in ("01", "1.", ".5", "+1", "1e", "1.2.3")
    ),
    '{"info": {"satid": 1}, "positions": [{},]}',
    '{"INFO": {"satid": 1}, "positions": [{"SATLATITUDE": 1}]}',
    '{"info": {"sat\\u0069d": 1, "satname": "\\u00c9"}, "positions": [null]}',
    '{"info": {"satid": 1}, "positions": [{}]}, {"info": {"satid": 2}, "positions": [{}]}',
    '{"info": {"satid": 1}, "positions": [{}]}]}',
]


def generate_corrupt_payloads(count):
    rng = Random(5)

    def corrupt_fields(fields):
        corrupted = {
            name: value for name, value in fields.items() if rng.random() > 0.05
        }
        if rng.random() < 0.3:
            corrupted[rng.choice([*fields, "error", "extra"])] = rng.choice(
                EDGE_CASE_VALUES
            )
        return corrupted

    for index in range(count):
        position = {
            "satlatitude": 1.5,
            "satlongitude": -2,
            "sataltitude": 4e2,
            "timestamp": index,
            "eclipsed": False,
        }
        positions = [
            (
                corrupt_fields(position)
                if rng.random() < 0.9
                else rng.choice(EDGE_CASE_VALUES)
            )
            for _ in range(3)
        ]
        info = corrupt_fields(
            {"satname": "ALPHA", "satid": 2**40, "transactionscount": 7}
        )
        text = json.dumps(
            corrupt_fields({"info": info, "positions": positions}),
            separators=(",", ":"),
            ensure_ascii=False,
        )
        mutations = [
            text[:-9],
            text + "}",
            text + " x",
            text + text,
            f"[{text}]",
            f"\n {text}\n",
        ]
        offset = rng.randrange(len(text))
        mutations += [
            text[:offset] + replacement + text[offset + 1 :]
            for replacement in ("", *'{}[],:"\\')
        ]
        yield rng.choice([text] * 40 + mutations)


def try_parse_json(text):
    """Return the parsed value in a single-element list, or an empty list if the text is not valid JSON."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return [json.loads(text or "", parse_constant=reject_constant)]
    except ValueError:
        return []


def typed_or_none(value, *types):
    return value if type(value) in types else None


def integer(value, bits):
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def split_envelope(text):
    """Parse a payload into its top-level fields, info fields and positions."""
    root = typed_or_none(next(iter(try_parse_json(text)), None), dict) or {}
    return (
        root,
        typed_or_none(root.get("info"), dict) or {},
        typed_or_none(root.get("positions"), list),
    )


def parse_satellite_info(info):
    name = info.get("satname")
    if name is not None and not isinstance(name, str):
        # Spark re-serializes the value and formats exponents differently from Python.
        name = json.dumps(name, separators=(",", ":")).replace("1e-07", "1.0E-7")
    return {"satname": name, "satid": integer(info.get("satid"), 64)}


@pytest.fixture(scope="module")
def texts():
    return [*EDGE_CASE_PAYLOADS, *generate_corrupt_payloads(5000)]


@pytest.fixture(scope="module")
def topic(texts, tmp_path_factory):
    records = [
        make_message(message_id, NEW_YEAR + message_id, text)
        for message_id, text in enumerate(texts)
    ]
    return write_capture(tmp_path_factory.mktemp("topic"), topic_messages=records)


def test_decoded_headers_match_python_parser(spark, texts, topic):
    def parse_header(text):
        _, info, positions = split_envelope(text)
        position_count = None if positions is None else len(positions)
        transaction_count = integer(info.get("transactionscount"), 32)
        return {
            **parse_satellite_info(info),
            "transactionscount": transaction_count,
            "position_count": position_count,
        }

    expected = (
        {"message_id": message_id, **parse_header(text)}
        for message_id, text in enumerate(texts)
    )
    assert_rows(messages.decode_envelopes(spark, topic).toArrow(), expected)


def test_exploded_positions_match_python_parser(spark, texts, topic):
    expected = []
    for message_id, text in enumerate(texts):
        _, info, positions = split_envelope(text)
        for index, element in enumerate(positions or []):
            fields = typed_or_none(element, dict) or {}
            coordinates = {
                name: float(fields[name])
                for name in COORDINATE_COLUMNS
                if type(fields.get(name)) in (int, float)
            }
            timestamp = integer(fields.get("timestamp"), 32)
            eclipsed = typed_or_none(fields.get("eclipsed"), bool)
            other_fields = {"timestamp": timestamp, "eclipsed": eclipsed}
            expected.append(
                {
                    "message_id": message_id,
                    "position_index": index,
                    **parse_satellite_info(info),
                    **coordinates,
                    **other_fields,
                }
            )
    assert_rows(messages.explode_positions(spark, topic).toArrow(), expected)


def test_quarantine_verdicts_match_python_parser(spark, texts, topic):
    def classify_payload(text):
        root, info, positions = split_envelope(text)
        reasons = {
            "empty": not (text or "").strip(" \t\r\n"),
            "malformed": not try_parse_json(text),
            "not_object": [type(value) for value in try_parse_json(text)] != [dict],
            "error_reply": root.get("error") is not None,
            "no_positions": not positions,
            "no_satid": parse_satellite_info(info)["satid"] is None,
        }
        return next((reason for reason, applies in reasons.items() if applies), "ok")

    expected = (
        {
            "message_id": message_id,
            "verdict": classify_payload(text),
            "byte_length": len((text or "").encode()),
        }
        for message_id, text in enumerate(texts)
    )
    assert_rows(messages.message_quarantine(spark, topic).toArrow(), expected)


def test_schema_drift_reports_fields_and_json_types(spark, texts, topic):
    type_names = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    message_ids_by_field = defaultdict(list)
    for message_id, text in enumerate(texts):
        root, info, positions = split_envelope(text)
        for scope, fields in [
            ("envelope", root),
            ("info", info),
            *(("position", position) for position in positions or []),
        ]:
            for name, value in (typed_or_none(fields, dict) or {}).items():
                message_ids_by_field[
                    scope, name, type_names.get(type(value), "number")
                ].append(message_id)

    drift_df = messages.envelope_schema_drift(spark, topic)
    actual = collect_sorted_rows(
        drift_df,
        "scope",
        "member_name",
        "json_type",
        "occurrences",
        "messages",
        "last_seen",
    )
    expected = (
        (*field, len(ids), len(set(ids)), moment(NEW_YEAR + max(ids)))
        for field, ids in message_ids_by_field.items()
    )
    assert actual == sorted(expected)


def test_schema_drift_counts_duplicate_json_keys_once(spark, tmp_path):
    payload = '{"info": {"satid": 1, "satid": 2}, "positions": [{"ra": 1, "ra": 2}, {"ra": 3}]}'
    drift_df = messages.envelope_schema_drift(
        spark, write_capture(tmp_path, topic_messages=[make_message(1, 0, payload)])
    )
    assert collect_sorted_rows(drift_df, "member_name", "occurrences") == [
        ("info", 1),
        ("positions", 1),
        ("ra", 2),
        ("satid", 1),
    ]


def test_routes_each_message_unchanged_to_exactly_one_partition(spark, topic, tmp_path):
    messages_df = read_table(spark, topic, "topic_messages")
    messages.quarantine_messages(messages_df, str(tmp_path / "routed"))
    accepted_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/routed/route={route}")
        for route in ("accepted", "quarantine")
    )
    assert collect_sorted_rows(accepted_df.select("verdict").distinct(), "verdict") == [
        ("ok",)
    ]
    assert rejected_df.where("verdict = 'ok'").isEmpty()
    assert_same_rows(
        accepted_df.union(rejected_df).drop("verdict").toArrow(), messages_df.toArrow()
    )


def without_nulls(value):
    if isinstance(value, dict):
        return {
            name: without_nulls(field_value)
            for name, field_value in value.items()
            if field_value is not None
        }
    return (
        [without_nulls(element) for element in value]
        if isinstance(value, list)
        else value
    )


def test_published_messages_decode_to_original_responses(spark, capture):
    successful_polls_sql = "SELECT poll_id, info, positions, error_text AS error FROM poll_log WHERE http_status = 200"
    responses = {
        poll.pop("poll_id"): without_nulls(poll)
        for poll in run_sql(successful_polls_sql, capture).to_pylist()
    }
    published = publish.publish_responses(spark, capture).collect()
    assert sorted(row.poll_id for row in published) == sorted(
        poll_id for poll_id, response in responses.items() if response
    )
    for row in published:
        response = responses[row.poll_id]
        assert json.loads(row.value) == response
        assert (row.satid, row.error_text) == (
            response.get("info", {}).get("satid"),
            response.get("error"),
        )
        assert row.position_count == (
            len(response["positions"]) if "positions" in response else None
        )


def test_publishing_reports_failed_and_empty_polls(spark, tmp_path):
    outcomes = [(200, "busy"), (200, None), (429, "slow down"), (None, None)]
    polls = [
        {
            "poll_id": poll_id,
            "polled_at": moment(poll_id),
            "http_status": status,
            "error_text": error,
        }
        for poll_id, (status, error) in enumerate(outcomes)
    ]
    report = publish.publish_polls(
        make_df(spark, POLLS, polls), FolderTopic(spark, str(tmp_path))
    )
    assert report == publish.PublishReport(published=1, failed=2, empty=1)


def test_encoded_envelopes_match_feed_exactly(spark, capture):
    groups = defaultdict(list)
    for row in run_sql("FROM position_feed ORDER BY fix_id", capture).to_pylist():
        groups[row["satid"], row["satname"], row["arrived_at"]].append(row)

    envelopes = publish.encode_envelopes(spark, capture).collect()
    assert Counter(
        (row.satid, row.satname, row.arrived_at) for row in envelopes
    ) == Counter(groups.keys())
    for row in envelopes:
        fixes = groups[row.satid, row.satname, row.arrived_at]
        positions = [{name: record[name] for name in FIX.names} for record in fixes]
        info = {"satname": row.satname, "satid": row.satid}
        assert json.loads(row.value) == without_nulls(
            {"info": info, "positions": positions}
        )
        assert (row.first_fix_id, row.position_count) == (
            fixes[0]["fix_id"],
            len(fixes),
        )
        assert (row.first_timestamp, row.last_timestamp) == (
            fixes[0]["timestamp"],
            fixes[-1]["timestamp"],
        )


def test_encode_decode_round_trip_is_lossless(spark):
    fixes = [
        fix(
            2**63 - 1,
            -(2**31),
            0.1 + 0.2,
            5e-324,
            1.7976931348623157e308,
            satname='"\\\x00\U0001f6f0 ',
        )
    ]
    feed_df = make_df(
        spark, FEED, [{**row, "fix_id": 1, "arrived_at": moment(0)} for row in fixes]
    )
    columns = ["satname", "satid", *FIX.names]
    assert collect_sorted_rows(
        flatten_messages(publish.feed_to_messages(feed_df)), *columns
    ) == collect_sorted_rows(feed_df, *columns)
