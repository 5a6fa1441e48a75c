"""Poll the position service over HTTP, distributing the requests across executors."""

import os
import time
from collections.abc import Iterator
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from orbitrail.functions.utc import from_epoch_micros
from orbitrail.operators.envelopes import with_envelope
from orbitrail.schemas import BIGINT, INT, POLLS, POSITION, struct_of
from orbitrail.session import shuffle_partitions

REQUESTS = struct_of(
    poller_id=BIGINT, observer_id=BIGINT, satid=BIGINT, seconds_asked=INT
)

_REPLY = struct_of(polled_micros=BIGINT, http_status=INT, value=BinaryType())


def fetch(url: str, timeout_s: float) -> dict[str, object]:
    """Fetch a URL and return the response's ``http_status`` and body (``value``).

    HTTP errors return only the status. Connection failures and timeouts return an empty dict.
    """
    try:
        with urlopen(url, timeout=timeout_s) as response:
            return {
                "http_status": response.status or HTTPStatus.OK,
                "value": response.read(),
            }
    except HTTPError as error:
        return {"http_status": error.code}
    except (OSError, HTTPException):
        return {}


def poll_service(
    requests: DataFrame,
    observers: DataFrame,
    url_template: str,
    timeout_s: float = 10.0,
) -> DataFrame:
    """Return one poll log row per distinct ``REQUESTS`` row with a known observer, including failed requests.

    Every action on the result resends the requests and uses API credits, so write it once and read it back.

    Args:
        url_template: the request URL, with ``{satid}``, ``{seconds_asked}``, ``{latitude}``, ``{longitude}``
            and ``{altitude_m}`` substituted per request. ``$NAME`` is expanded from the executor environment,
            which keeps API keys out of query plans and logs.
    """
    num_partitions = shuffle_partitions(requests.sparkSession)
    enriched_df = (
        requests.distinct()
        .join(observers, "observer_id")
        .repartition(num_partitions, *REQUESTS.names)
    )
    schema = StructType([*enriched_df.schema, *_REPLY]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def send_request(request: dict[str, object]) -> dict[str, object]:
        url = os.path.expandvars(url_template).format(**request)
        return {
            **request,
            "polled_micros": time.time_ns() // 1000,
            **fetch(url, timeout_s),
        }

    def poll_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [send_request(request) for request in batch.to_pylist()], arrow_schema
            )

    columns = {
        "poll_id": F.xxhash64(*REQUESTS.names, "polled_micros"),
        "polled_at": from_epoch_micros("polled_micros"),
        "error_text": F.col("envelope.error"),
        "info": F.col("envelope.info"),
        "positions": F.col("envelope.positions"),
    }
    return (
        with_envelope(enriched_df.mapInArrow(poll_batches, schema), POSITION)
        .withColumns(columns)
        .select(POLLS.names)
    )
