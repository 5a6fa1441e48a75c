"""Tests for recovering positions from malformed messages. All messages are synthetic; most are deliberately corrupt."""

import json

import pytest

from orbitrail.functions.json_cut import closed_object
from orbitrail.operators.envelopes import flatten_messages
from orbitrail.plans.intake.salvage import republish, salvage_positions
from orbitrail.schemas import FIX, MESSAGES
from orbitrail.sources.topic import FolderTopic
from tests.rows import NEW_YEAR, make_df, make_message, collect_sorted_rows

INFO = '"info": {"satname": " É\\"]} ", "satid": 7}'
NAME = ' É"]} '

# Maps each payload to its expected rows: (position_index, satname, satid, timestamp, repairs).
CASES = {
    f'{{{INFO}, "positions": [{{"timestamp": 5}}]}}': [],
    f'{{{INFO}, "positions": [null, {{"timestamp": 5}}, {{"timestamp": 6': [
        (1, NAME, 7, 5, "cut")
    ],
    f'{{{INFO}, "positions": [{{"timestamp": 5, "more": [{{}}]}}': [
        (0, NAME, 7, 5, "cut")
    ],
    f'{{{INFO}, "positions": [{{"timestamp": 5}}], "note": "ha': [
        (0, NAME, 7, 5, "cut")
    ],
    f'{{"positions": [{{"timestamp": 5}}], {INFO} \n': [(0, NAME, 7, 5, "cut")],
    '{"positions": [{"timestamp": 5}], "info": {"satid": 7, "satn': [],
    f'{{{INFO}, "positions": [{{"timestamp": 5}}, {{"timestamp": oops': [],
    f'{{{INFO}, "positions": [{{"timestamp": 5}}]}} {{': [],
    f' [\n{{{INFO}, "positions": [{{"timestamp": 5}}, {{}}]}} ] ': [
        (0, NAME, 7, 5, "wrapped")
    ],
    f'[{{{INFO}, "positions": [{{"timestamp": 5}}]}}, {{}}]': [],
    f'[[{{{INFO}, "positions": [{{"timestamp": 5}}]}}]]': [],
    f'[{{{INFO}, "positions": [{{"timestamp": 5}}]': [],
    '{"info": {"satname": 3, "satid": "007"}, "positions": [{"timestamp": 5}]}': [
        (0, None, 7, 5, "satid")
    ],
    '{"info": {"satid": "1234567890123456789"}, "positions": [{"timestamp": 5}]}': [],
    '{"info": {"satid": "7\\n"}, "positions": [{"timestamp": 5}]}': [],
    '{"info": {"satid": "-7", "SATID": "7"}, "positions": [{"timestamp": 1000000000000}]}': [],
    json.dumps(
        {
            "info": {"satid": 7},
            "positions": [
                {"timestamp": ts}
                for ts in (5, 10**12 - 1, 10**12, 2147483647999, 2147483648000, 1.5e12)
            ],
        }
    ): [(2, None, 7, 10**9, "millis"), (3, None, 7, 2**31 - 1, "millis")],
    '{"info": {"satid": "7"}, "positions": [4, {"timestamp": 1000000000999, "sataltitude": "n/a"}, {"timestamp": 5},': [
        (1, None, 7, 10**9, "cut,satid,millis"),
        (2, None, 7, 5, "cut,satid"),
    ],
    "<html>": [],
    None: [],
}


def test_recovers_only_positions_needing_repair_and_republishes_valid_messages(
    spark, tmp_path
):
    messages_df = make_df(
        spark,
        MESSAGES,
        [
            make_message(message_id, NEW_YEAR + message_id, payload)
            for message_id, payload in enumerate(CASES)
        ],
    )
    salvaged_df = salvage_positions(messages_df)
    assert collect_sorted_rows(
        salvaged_df,
        "message_id",
        "position_index",
        "satname",
        "satid",
        "timestamp",
        "repairs",
    ) == [
        (message_id, *row)
        for message_id, rows in enumerate(CASES.values())
        for row in rows
    ]

    topic = FolderTopic(spark, str(tmp_path))
    republish(salvaged_df, messages_df, topic)
    columns = ["message_id", "satname", "satid", *FIX.names]
    assert collect_sorted_rows(
        flatten_messages(topic.read()), *columns
    ) == collect_sorted_rows(salvaged_df, *columns)
    assert salvage_positions(topic.read()).isEmpty()


@pytest.mark.parametrize("indent", [None, 1])
def test_json_truncated_at_any_offset_keeps_only_complete_positions(indent):
    positions = [
        {
            "at": -1.5e-7,
            "flags": [True, None, {"x": False}],
            "note": 'é"}]\\',
            "last": n,
        }
        for n in range(3)
    ]
    text = json.dumps({"info": {"satid": 7}, "positions": positions}, indent=indent)
    end_offsets = [text.index("}", text.index(f'"last": {n}')) + 1 for n in range(3)]
    for length in range(1, len(text)):
        repaired = json.loads(closed_object(text[:length]))
        assert (
            repaired.get("positions", [])
            == positions[: sum(end <= length for end in end_offsets)]
        )
        assert ("info" in repaired) == (length > text.index("}"))


@pytest.mark.parametrize(
    "text",
    [
        "",
        "{}",
        "[",
        '{"a" 1',
        '{"a": 01',
        '{"a": [1,]',
        '{"a": [1}',
        '{"a": "x\n',
        "{,",
    ],
)
def test_truncation_repair_returns_none_for_complete_or_invalid_json(text):
    assert closed_object(text) is None
