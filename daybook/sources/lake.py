"""The storage layers used by the daily load."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from daybook.schemas import RESPONSES_SCHEMA
from daybook.sources.run_log import RunLog
from daybook.sources.scratch import new_work_folder
from daybook.sources.tables import Table
from daybook.sources.warehouse import Warehouse
from daybook.sources.zones import ColumnarZone, RawZone, Zone

BRONZE_TABLE = "bronze.time_entries"


@dataclass(frozen=True)
class Lake:
    """Responses land in ``raw``, become Parquet in ``columnar`` and are published as ``bronze``.

    ``quarantine`` stores responses rejected by a merge, and ``history`` stores the pages of
    multi-day fetches. Each store can have its own location; ``under`` puts them under one root and
    compresses the history, which as plain JSON would be larger than all the Parquet derived from it.
    """

    raw: RawZone
    columnar: ColumnarZone
    warehouse: Warehouse
    quarantine: Zone
    log: RunLog
    history: RawZone
    bronze_name: str = BRONZE_TABLE

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        location: str,
        prefix: str = "",
        keep_variants: bool = False,
    ) -> Lake:
        return cls(
            RawZone(spark, f"{location}/raw"),
            ColumnarZone(spark, f"{location}/columnar", keep_variants),
            Warehouse(spark, f"{location}/warehouse", prefix=prefix),
            Zone(spark, f"{location}/quarantine", RESPONSES_SCHEMA),
            RunLog(spark, f"{location}/run_log"),
            RawZone(spark, f"{location}/history", compression="gzip"),
        )

    @classmethod
    def scratch(cls, spark: SparkSession, keep_variants: bool = False) -> Lake:
        """Create an empty lake in the shared work folder, with namespaces unique to this run."""
        prefix = f"run_{uuid.uuid4().hex[:12]}_"
        return cls.under(spark, new_work_folder(spark).uri, prefix, keep_variants)

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def bronze(self) -> Table:
        return self.warehouse.table(self.bronze_name)

    def published(self) -> DataFrame:
        """Read the bronze table, or return an empty DataFrame if nothing has been published."""
        return self.bronze.read() if self.bronze.exists() else self.columnar.read([])
