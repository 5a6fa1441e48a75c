"""Emit complete 30-second arrival windows regardless of micro-batch boundaries.

A restart, a slow trigger or a rate limit can split a window across micro-batches, which must not affect computed
speeds. Rows are therefore buffered in state until their window closes: when arrival times advance past it, the topic
is idle for long enough, or the caller signals the end of input.
"""

import logging
import math
import threading
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitrail.functions.utc import BATCH_S, epoch_seconds, period_start
from orbitrail.sources import files
from orbitrail.sources.workspace import cached
from orbitrail.streaming.batches import BatchStateStore, Progress, start_foreach_batch

log = logging.getLogger(__name__)

# Grace period, in seconds, for out-of-order arrivals within a topic partition.
GRACE_S = 5

# Markers stored with the buffered rows to record that a micro-batch or a flush has started processing them.
_TAKEN, _CLOSING = "_taken", "_closing"


class WindowedQuery:
    """A streaming query that calls ``batch_handler(df, load_id, may_be_retry)`` with the rows of closed windows.

    A failed load is retried with the same ID and rows. Late rows are not dropped, but are only processed with other
    rows of the same window that arrive equally late. All other attributes are delegated to the underlying
    ``StreamingQuery``.

    Args:
        on_arrival: Optional callback invoked with each incoming micro-batch and its load ID.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, str, bool], None],
        checkpoint_config: Progress,
        on_arrival: Callable[[DataFrame, str], None] | None = None,
    ):
        self._spark = stream_df.sparkSession
        self._handle = batch_handler
        self._on_arrival = on_arrival
        self._held = BatchStateStore(
            self._spark,
            checkpoint_config,
            "open_windows",
            stream_df.schema.toNullable(),
        )
        self._lock = threading.RLock()
        self._is_first_batch = True
        self._heard_at = time.monotonic()
        self._query = start_foreach_batch(stream_df, self._take, checkpoint_config)
        if (
            checkpoint_config.trigger_s is not None
            and checkpoint_config.quiet_s is not None
        ):
            idle_timeout_s = checkpoint_config.quiet_s + checkpoint_config.trigger_s
            threading.Thread(
                target=self._close_when_quiet, args=[idle_timeout_s], daemon=True
            ).start()

    def __getattr__(self, name: str):
        return getattr(self._query, name)

    def end_input(self) -> None:
        """Process all available input, then flush the open windows as complete."""
        self._query.processAllAvailable()
        self._close_all()

    def stop(self) -> None:
        """Stop the query and wait for any in-progress flush. Open windows stay in state for the next run."""
        self._query.stop()
        with self._lock:
            self._heard_at = math.inf

    def _take(self, batch_df: DataFrame, load_id: str) -> None:
        with self._lock, cached(batch_df):
            # Only the first batch after startup can be a retry. State is saved last, so it marks a batch as complete.
            may_be_retry, self._is_first_batch = self._is_first_batch, False
            if self._is_marked(_CLOSING):
                self._close_all()
            if not self._held.has(load_id):
                self._mark(_TAKEN)
                combined_df = batch_df.unionByName(self._held.before(load_id))
                is_open = _is_window_open(batch_df)
                self._handle(combined_df.where(~is_open), load_id, may_be_retry)
                if self._on_arrival:
                    self._on_arrival(batch_df, load_id)
                self._held.save(combined_df.where(is_open), load_id)
            self._heard_at = time.monotonic()

    def _close_all(self) -> None:
        with self._lock:
            snapshot = self._held.newest()
            # Rows claimed by an incomplete micro-batch are left for its retry.
            if (
                snapshot
                and not snapshot.load_id.endswith(_CLOSING)
                and not self._is_marked(_TAKEN)
            ):
                load_id = snapshot.load_id + _CLOSING
                may_be_retry = self._is_marked(_CLOSING)
                self._mark(_CLOSING)
                buffered_df = self._held.before(load_id)
                self._handle(buffered_df, load_id, may_be_retry)
                self._held.save(buffered_df.limit(0), load_id)

    def _close_when_quiet(self, idle_timeout_s: float) -> None:
        """Flush open windows after the idle timeout. Polling is needed because Spark runs no batch without input."""
        while self._query.isActive:
            with self._lock:
                status = self._query.status
                is_idle = not (status["isTriggerActive"] or status["isDataAvailable"])
                if (
                    is_idle
                    and time.monotonic() - self._heard_at > idle_timeout_s
                    and self._query.isActive
                ):
                    try:
                        self._close_all()
                        self._heard_at = math.inf
                    except Exception:
                        log.exception(
                            "could not close the windows of a quiet topic; trying again later"
                        )
                        self._heard_at = time.monotonic()
            time.sleep(1)

    def _is_marked(self, marker: str) -> bool:
        snapshot = self._held.newest()
        return bool(snapshot) and files.exists(self._spark, f"{snapshot.path}/{marker}")

    def _mark(self, marker: str) -> None:
        if snapshot := self._held.newest():
            files.make_folder(self._spark, f"{snapshot.path}/{marker}")


def _is_window_open(batch_df: DataFrame) -> Column:
    """Return a predicate for rows whose window is still open, based on the slowest topic partition in the batch."""
    has_arrival_time = F.col("arrived_at").isNotNull()
    partitions = batch_df.where(has_arrival_time).groupBy(
        *{"topic_partition"} & set(batch_df.columns)
    )
    slowest = (
        partitions.agg(epoch_seconds(F.max("arrived_at")).alias("reached"))
        .orderBy("reached")
        .first()
    )
    if slowest is None:
        return has_arrival_time
    return has_arrival_time & (
        F.col("arrived_at") >= period_start(F.lit(slowest.reached - GRACE_S), BATCH_S)
    )
