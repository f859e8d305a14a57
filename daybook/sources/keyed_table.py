"""A merge-on-read table with one row per key, which supports upserts without a full rewrite."""

from pyspark.sql import DataFrame

from daybook.operators.names import quote_identifier
from daybook.sources.warehouse import Warehouse


class KeyedTable:
    """A view in which rows of ``<name>_recent`` override rows of ``<name>_base`` by key.

    An upsert atomically replaces only the small recent table. Once its row count exceeds
    ``compact_share`` of the base table's, it is compacted into the base table.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, key: str, compact_share: float = 0.25
    ):
        self.spark = warehouse.spark
        self.name = warehouse.table(name).name
        self.base = warehouse.table(f"{name}_base")
        self.recent = warehouse.table(f"{name}_recent")
        self.key = key
        self.compact_share = compact_share

    def read(self) -> DataFrame:
        return self._overlaid(self.base.read(), self.recent.read())

    def create(self, df: DataFrame) -> None:
        """Initialize the table with ``df`` and create its SQL view."""
        self.base.replace(df)
        self.recent.replace(df.limit(0))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS SELECT * FROM {self.recent.name} UNION ALL "
            f"SELECT base.* FROM {self.base.name} base ANTI JOIN {self.recent.name} recent "
            f"ON base.{quote_identifier(self.key)} = recent.{quote_identifier(self.key)}"
        )

    def put(self, updates: DataFrame) -> None:
        """Upsert ``updates``, which must have one row per key."""
        self.recent.replace(self._overlaid(self.recent.read(), updates))
        if self.recent.read().count() > self.compact_share * self.base.read().count():
            self.compact()

    def compact(self) -> None:
        """Merge recent rows into the base. A failure between the writes leaves the view intact."""
        self.base.replace(self.read())
        self.recent.replace(self.recent.read().limit(0))

    def _overlaid(self, older: DataFrame, newer: DataFrame) -> DataFrame:
        return (
            older.join(newer, self.key, "left_anti")
            .select(*older.columns)
            .unionByName(newer)
        )
