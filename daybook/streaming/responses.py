"""Streaming validation and monitoring of API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.instants import utc_day
from daybook.functions.responses import HTTP_TOO_MANY_REQUESTS, is_accepted, verdict
from daybook.schemas import RESPONSE_KEY, RESPONSES_SCHEMA
from daybook.sources.keyed_writes import append_new, upsert
from daybook.sources.zones import Zone
from daybook.streaming.arrivals import cached, process_available
from daybook.threads import run_concurrently

_VALIDATED_RESPONSES_SCHEMA = f"{RESPONSES_SCHEMA}, verdict string"
_OUTCOMES_SCHEMA = """
    workspace_id string, user_id string, run_no int, page int, received_at timestamp,
    status int, is_failed boolean, elapsed_ms int, load_day date
"""
_WINDOWS_SCHEMA = """
    workspace_id string, window_start timestamp, n_responses bigint, n_failed bigint,
    n_throttled bigint, max_elapsed_ms int, window_day date
"""


class ResponseRouter:
    """Writes each response and its verdict exactly once, to the accepted or quarantine zone."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.accepted = Zone(spark, f"{location}/accepted", _VALIDATED_RESPONSES_SCHEMA)
        self.quarantine = Zone(
            spark, f"{location}/quarantine", _VALIDATED_RESPONSES_SCHEMA
        )
        self._checkpoint = f"{location}/checkpoint"

    def consume(self, responses: DataFrame) -> None:
        process_available(responses, self._checkpoint, self.apply_batch)

    def apply_batch(self, responses: DataFrame) -> None:
        validated = responses.withColumn("verdict", verdict())
        run_concurrently(
            self.accepted.spark,
            [
                lambda: append_new(
                    self.accepted, validated.filter(is_accepted()), RESPONSE_KEY
                ),
                lambda: append_new(
                    self.quarantine, validated.filter(~is_accepted()), RESPONSE_KEY
                ),
            ],
        )

    def read(self) -> DataFrame:
        """Return the union of accepted and quarantined responses."""
        return self.accepted.read().unionByName(self.quarantine.read())


class FetchMonitor:
    """Tracks failures, throttling and latency per workspace in sliding ``received_at`` windows.

    The first stream deduplicates responses into one narrow outcome row each. The second
    aggregates those rows, so its state grows with the number of windows rather than responses.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        window_duration: str = "10 minutes",
        slide_duration: str = "5 minutes",
    ) -> None:
        self._outcomes = Zone(spark, f"{location}/outcomes", _OUTCOMES_SCHEMA)
        self._windows = Zone(
            spark, f"{location}/windows", _WINDOWS_SCHEMA, "window_day"
        )
        self._checkpoints = f"{location}/checkpoints"
        self._window = F.window("received_at", window_duration, slide_duration)

    def consume(self, responses: DataFrame) -> None:
        is_failed = (~is_accepted()).alias("is_failed")
        outcomes = responses.select(
            *RESPONSE_KEY, "received_at", "status", is_failed, "elapsed_ms"
        )
        process_available(
            outcomes, f"{self._checkpoints}/outcomes", self._store_outcomes
        )
        if self._outcomes.days():
            checkpoint = f"{self._checkpoints}/windows"
            process_available(
                self._count_outcomes(), checkpoint, self._store_windows, "update"
            )

    def read(self) -> DataFrame:
        return self._windows.read().drop("window_day")

    def _store_outcomes(self, outcomes: DataFrame) -> None:
        append_new(self._outcomes, outcomes, RESPONSE_KEY)

    def _count_outcomes(self) -> DataFrame:
        reader = self._outcomes.spark.readStream.schema(_OUTCOMES_SCHEMA)
        return (
            reader.parquet(self._outcomes.folder.uri)
            .groupBy("workspace_id", self._window)
            .agg(
                F.count("*").alias("n_responses"),
                F.count_if("is_failed").alias("n_failed"),
                F.count_if(F.col("status") == HTTP_TOO_MANY_REQUESTS).alias(
                    "n_throttled"
                ),
                F.max("elapsed_ms").alias("max_elapsed_ms"),
            )
        )

    def _store_windows(self, batch: DataFrame) -> None:
        start = F.col("window.start")
        updates = batch.withColumns(
            {"window_start": start, "window_day": utc_day(start)}
        )
        keys = ["window_day", "workspace_id", "window_start"]
        with cached(updates.drop("window")) as windows:
            # A window's response count only increases, so it serves as the version column.
            upsert(self._windows, windows, keys, "n_responses")
