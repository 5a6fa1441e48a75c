"""Byte-exact round-trip tests for WARC archives. All pages and records are synthetic."""

import base64
import gzip
import hashlib
import json
import random
from pathlib import Path

import pytest

from orbitrail.llm import warc
from orbitrail.llm.warc_format import published
from tests.llm.corpus import PAGES, generate_text, table, with_clashing_columns
from tests.rows import collect_sorted_rows


def make_warc_record(record_type, block, record_id):
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID:\r\n <urn:test:{record_id}>\r\nContent-Length: {len(block)}"
    return b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), block)


RECORDS = [
    make_warc_record("warcinfo", b"software: none", 0),
    make_warc_record("resource", b"", 1),
    make_warc_record(
        "resource",
        b"\r\n\r\n" + make_warc_record("resource", b"a record within a record", 9),
        2,
    ),
    make_warc_record("resource", random.Random(0).randbytes(3_000_000), 3),
    make_warc_record("metadata", b"last", 4),
]


def run_normalisation(spark, tmp_path, archives):
    (tmp_path / "in put").mkdir()
    for name, content in archives.items():
        (tmp_path / "in put" / name).write_bytes(content)
    reports = warc.normalise_archives(
        spark, f"{tmp_path}/in put", f"{tmp_path}/out put"
    ).collect()
    return {report.source.rpartition("/")[2]: report for report in reports}


def read_indexed_records(report):
    """Decompress each indexed gzip member separately, asserting that the members cover the whole archive."""
    path = Path(report.archive.removeprefix("file:"))
    entries = [
        json.loads(line)
        for line in Path(f"{path}{warc.INDEX_SUFFIX}").read_text().splitlines()
    ]
    members = [
        path.read_bytes()[entry["offset"] :][: entry["length"]] for entry in entries
    ]
    assert b"".join(members) == path.read_bytes()
    return [gzip.decompress(member) for member in members]


def test_normalisation_writes_each_record_unchanged_to_its_own_gzip_member(
    spark, tmp_path
):
    warc_bytes = b"".join(RECORDS)
    archives = {
        "one+1 %41.warc.gz": gzip.compress(warc_bytes),
        "same.warc.gz": gzip.compress(warc_bytes[:70]) + gzip.compress(warc_bytes[70:]),
        "same.warc": warc_bytes,
        "already.warc.gz": b"".join(map(gzip.compress, RECORDS)),
    }
    reports = run_normalisation(
        spark, tmp_path, {**archives, "notes.txt": b"no archive"}
    )
    assert sorted(reports) == sorted(archives)
    assert len({report.archive for report in reports.values()}) == len(archives)
    for report in reports.values():
        assert (report.records, report.damage, read_indexed_records(report)) == (
            len(RECORDS),
            None,
            RECORDS,
        )

    last_entries_df = warc.read_index(spark, f"{tmp_path}/out put").where(
        "record_id = '<urn:test:4>'"
    )
    records_df = warc.read_archives(last_entries_df, f"{tmp_path}/out put")
    assert collect_sorted_rows(records_df, "record_type", "payload") == [
        ("metadata", b"last")
    ] * len(archives)


def test_normalisation_recovers_records_before_corruption(spark, tmp_path):
    # These archives are deliberately corrupted.
    archives = {
        "cut.warc.gz": gzip.compress(b"".join(RECORDS))[:-1000],
        "junk.warc": b"".join(RECORDS[:3]) + b"<html>" + RECORDS[4],
        "unsized.warc": b"".join(RECORDS[:3])
        + b"WARC/1.1\r\nWARC-Type: resource\r\n\r\n",
    }
    reports = run_normalisation(spark, tmp_path, archives)
    assert {
        name: (bool(report.damage), read_indexed_records(report))
        for name, report in reports.items()
    } == dict.fromkeys(archives, (True, RECORDS[:3]))


@pytest.mark.parametrize(("min_revisit_bytes", "empty_refers_to"), [(0, 5), (1, None)])
def test_pages_round_trip_as_response_or_revisit_records(
    spark, tmp_path, either_size, min_revisit_bytes, empty_refers_to
):
    warc_like_html = "é🙂\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_html = generate_text(0, 300_000)
    pages = [
        ((None, "http://a.example/", warc_like_html), -1),
        ((-1, "http://a.example/é y\r\nWARC-Type: revisit", warc_like_html), None),
        *[((2, None, long_html), None)] * 2,
        ((3, "http://b.example/", warc_like_html), -1),
        ((5, "", None), None),
        ((6, "http://c.example/", ""), empty_refers_to),
    ]
    pages_df = with_clashing_columns(
        table(spark, PAGES, [page for page, _ in pages])
    ).repartition(3)
    assert warc.write_archives(pages_df, f"{tmp_path}/whole", min_revisit_bytes) == len(
        pages
    )
    warc.normalise_archives(spark, f"{tmp_path}/whole", f"{tmp_path}/seekable")
    records_df = warc.read_archives(
        warc.read_index(spark, f"{tmp_path}/seekable"), f"{tmp_path}/seekable"
    )

    expected = []
    for (page_id, _, html), refers_to in pages:
        payload = (html or "").encode()
        type_and_payload = (
            ("response", payload) if refers_to is None else ("revisit", None)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, refers_to, len(payload), digest, *type_and_payload))
    columns = (
        "page_id",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "payload",
    )
    assert collect_sorted_rows(records_df, *columns) == expected


def test_failed_write_publishes_nothing_and_retry_succeeds(tmp_path):
    with pytest.raises(OSError, match="made-up"), published(
        f"{tmp_path}/a.warc"
    ) as stream:
        stream.write(b"half")
        raise OSError("made-up loss of an executor")
    assert not (tmp_path / "a.warc").exists()
    for _ in range(2):
        with published(f"{tmp_path}/a.warc") as stream:
            stream.write(b"whole")
    assert (tmp_path / "a.warc").read_bytes() == b"whole"


def test_rejects_existing_output_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, PAGES, []), str(tmp_path))
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, str(tmp_path), str(tmp_path))
