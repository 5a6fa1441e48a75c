"""Write, index and read web archive (WARC) files.

An archive compressed as a single gzip stream is not splittable: one task must read it sequentially.
:func:`normalise_archives` decompresses it once and writes each record as a separate gzip member, with a sidecar
offset index. This allows random access to records and lets multiple tasks read a file in parallel.

Tasks stream these files directly, so all folders must be on storage accessible to every executor.
"""

import base64
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from orbitrail.llm.warc_format import (
    CORRUPTION_ERRORS,
    RECORD_END,
    parse_header,
    resolve_file_system,
    gzip_member,
    format_header,
    inflated,
    published,
    read_records,
)
from orbitrail.operators.joins import broadcast_if_small
from orbitrail.schemas import BIGINT, STRING, struct_of
from orbitrail.sources import files
from orbitrail.sources.workspace import checkpointed

INDEX_SUFFIX = ".index.jsonl"

# Approximate payload size, in bytes, of each record batch returned to Spark.
BATCH_BYTES = 1 << 23

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = struct_of(
    file=STRING,
    offset=BIGINT,
    length=BIGINT,
    record_type=STRING,
    record_id=STRING,
    url=STRING,
)
REPORT_SCHEMA = struct_of(source=STRING, archive=STRING, records=BIGINT, damage=STRING)
RECORD_SCHEMA = struct_of(
    page_id=BIGINT,
    url=STRING,
    record_type=STRING,
    refers_to=BIGINT,
    payload_bytes=BIGINT,
    payload_digest=STRING,
    payload=BinaryType(),
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    *,
    captured_at: str = "1970-01-01T00:00:00Z",
    level: int = 6,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> int:
    """Write one record per row to a new folder, one single-stream gzip per partition, and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes a response record
    and the others become revisit records. All rows that share the lowest id are responses. A row with a null id is a
    response unless a page with an id has the same payload. Null HTML is written as an empty payload, and a null URL
    as ``about:blank``. Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = _prepare_output_folder(spark, folder)
    hashed_pages = pages.select(
        F.col(id_col).cast("bigint").alias("page_id"),
        F.col(url_col).cast("binary").alias("url"),
        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))

    by_hash = hashed_pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = by_hash.agg(
        F.min("page_id").alias("original"), F.count("*").alias("pages")
    ).where(F.col("pages") > 1)
    output_rows = hashed_pages.join(
        broadcast_if_small(originals), "content", "left"
    ).drop("content", "pages")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_count = 0

        def iter_records() -> Iterator[bytes]:
            nonlocal record_count
            for batch in chain([first_batch], batches):
                record_count += len(batch)
                for start in range(0, len(batch), 256):
                    yield from (
                        _build_page_record(captured_at, **page)
                        for page in batch.slice(start, 256).to_pylist()
                    )

        if (first_batch := next(batches, None)) is not None:
            with published(
                f"{folder}/pages-{TaskContext.get().partitionId():06}.warc.gz"
            ) as archive:
                archive.writelines(gzip_member(iter_records(), level))
        yield pa.RecordBatch.from_pydict({"records": [record_count]})

    return (
        output_rows.mapInArrow(write_partition, struct_of(records=BIGINT))
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 6
) -> DataFrame:
    """Rewrite each archive in the folder ``source`` as a seekable, indexed archive in the new folder ``target``.

    Input may be single-member gzip, multi-member gzip or uncompressed. Each archive is streamed by one task, which
    buffers one compressed record at a time. Headers and blocks are copied byte for byte. If an archive is corrupt,
    the records before the error are kept.
    Returns a report with each ``source``, its output ``archive``, the number of ``records``, and the error message
    in ``damage`` (null on success).
    """
    # The content column is not selected, so Spark lists the files without reading them.
    paths = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(source)
        .select("path")
    )
    target = _prepare_output_folder(spark, target)
    report_schema = to_arrow_schema(REPORT_SCHEMA)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalise_archive(path, target, level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, report_schema)

    return checkpointed(paths.mapInArrow(normalise_partition, REPORT_SCHEMA))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes in a folder of normalised archives. Filter the result to read a subset of records."""
    return (
        spark.read.schema(INDEX_SCHEMA)
        .option("pathGlobFilter", f"*{INDEX_SUFFIX}")
        .json(folder)
    )


def read_archives(
    index: DataFrame, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Fetch the records listed in ``index`` by offset and return them with the schema ``RECORD_SCHEMA``.

    The payload is the content block without its HTTP header. Its size and base32 SHA-1 digest are computed from the
    bytes read. Revisit records have no payload, so they report the original's size and digest from their headers.
    """
    folder = files.qualify_path(index.sparkSession, folder)
    fetch = partial(
        _fetch_records,
        folder=folder,
        with_payloads=with_payloads,
        schema=to_arrow_schema(RECORD_SCHEMA),
    )
    return index.select("file", "offset", "length").mapInArrow(fetch, RECORD_SCHEMA)


def _prepare_output_folder(spark: SparkSession, folder: str) -> str:
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    files.make_folder(spark, folder)
    return files.qualify_path(spark, folder)


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _build_page_record(
    captured_at: str,
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    def build_record_id(row_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{digest}/{url if row_id is None else row_id}').urn}>"

    digest = _payload_digest(payload)
    is_revisit = original not in (None, page_id)
    http = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http if is_revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(url or b"about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
        }
        fields["Refers-To-Page-ID"] = original
    return format_header("WARC/1.1", fields) + block + RECORD_END


def _normalise_archive(source: str, folder: str, level: int) -> dict:
    filename = source.rpartition("/")[2]
    # Append the full suffix to uncompressed archives to avoid colliding with a compressed archive of the same name.
    filename = filename if filename.endswith(".gz") else f"{filename}.warc.gz"
    report = {
        "source": source,
        "archive": f"{folder}/{filename}",
        "records": 0,
        "damage": None,
    }
    # The archive is committed before its index, so an index never references a missing file.
    with published(report["archive"] + INDEX_SUFFIX) as index, published(
        report["archive"]
    ) as archive:
        try:
            with inflated(source) as stream:
                for header, fields, block in read_records(stream):
                    member = b"".join(
                        gzip_member(chain([header], block, [RECORD_END]), level)
                    )
                    metadata = map(
                        fields.get, ("warc-type", "warc-record-id", "warc-target-uri")
                    )
                    entry = dict(
                        zip(
                            INDEX_SCHEMA.names,
                            (filename, archive.tell(), len(member), *metadata),
                        )
                    )
                    archive.write(member)
                    index.write(json.dumps(entry).encode() + b"\n")
                    report["records"] += 1
        except CORRUPTION_ERRORS as error:
            report["damage"] = str(error)
    return report


def _fetch_records(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    with_payloads: bool,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for filename, file_entries in groupby(entries, key=lambda entry: entry["file"]):
        fs, fs_path = resolve_file_system(f"{folder}/{filename}")
        with fs.open_input_file(fs_path) as file:
            # Entries are mostly contiguous, so read-ahead buffering avoids one request per record.
            archive = io.BufferedReader(file, BATCH_BYTES // 8)
            for entry in file_entries:
                archive.seek(entry["offset"])
                raw_record = zlib.decompress(archive.read(entry["length"]), wbits=31)
                records.append(
                    _parse_record(raw_record)
                    | ({} if with_payloads else {"payload": None})
                )
                buffered_bytes += len(raw_record)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _parse_record(raw_record: bytes) -> dict:
    _, fields, chunks = next(read_records(io.BytesIO(raw_record)))
    http, payload = b"", b"".join(chunks)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(RECORD_END)
    if fields.get("warc-type") == "revisit":
        header_digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
        payload = None
        size = _parse_int(parse_header(http).get("content-length"))
        digest = header_digest or None
    else:
        size = len(payload)
        digest = _payload_digest(payload)
    return {
        "page_id": _parse_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None
