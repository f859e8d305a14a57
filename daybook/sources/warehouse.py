"""Manage and list the namespaces and tables stored under one warehouse location."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.names import quote_identifier
from daybook.sources.datasets import create_small_df
from daybook.sources.folders import Folder
from daybook.sources.tables import FormatTable, Namespace, ParquetTable, Table

_INVENTORY_SCHEMA = """
    namespace_name string, table_name string, n_rows bigint, n_columns int,
    namespace_location string
"""


class Warehouse:
    """Tables named ``<namespace>.<table>`` and stored at ``<location>/<namespace>/<table>``.

    ``catalog`` and ``provider`` select a configured catalog and its table format; by default
    tables are plain Parquet in the session catalog. ``prefix`` is prepended to every namespace
    name, so that multiple environments can share a catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        catalog: str = "spark_catalog",
        provider: str | None = None,
        prefix: str = "",
    ) -> None:
        self.spark = spark
        self.folder = Folder.at(spark, location)
        self.catalog = quote_identifier(catalog)
        self.provider = provider
        self.prefix = prefix.lower()

    def namespace(self, name: str) -> Namespace:
        sql_name = f"{self.catalog}.{quote_identifier(self.prefix + name)}"
        return Namespace(self.spark, sql_name, self.folder / name)

    def table(self, name: str) -> Table:
        namespace, _, table = name.partition(".")
        if not namespace or not table:
            raise ValueError(
                f"Expected a name of the form namespace.table, not {name!r}"
            )
        if self.provider is None:
            return ParquetTable(self.namespace(namespace), table)
        return FormatTable(self.namespace(namespace), table, self.provider)

    def register_stored_tables(self) -> None:
        """Register the stored Parquet tables that are missing from the catalog."""
        for namespace in self.folder.names():
            for name in (self.folder / namespace).names():
                table = self.table(f"{namespace}.{name}")
                if (
                    isinstance(table, ParquetTable)
                    and table.is_stored()
                    and not table.exists()
                ):
                    table.register()

    def namespace_names(self) -> list[str]:
        """Return the names of this warehouse's catalog namespaces, without the prefix."""
        all_namespaces = [
            row[0]
            for row in self.spark.sql(f"SHOW NAMESPACES IN {self.catalog}").collect()
        ]
        return [
            name.removeprefix(self.prefix)
            for name in all_namespaces
            if name.startswith(self.prefix)
        ]

    def inventory(self, namespaces: Iterable[str] | None = None) -> DataFrame:
        """Return row and column counts per table; an empty namespace gets one null-table row."""
        names = self.namespace_names() if namespaces is None else namespaces
        inventory_dfs = [df for name in names for df in self._describe(name)]
        return reduce(
            DataFrame.unionByName,
            inventory_dfs,
            create_small_df(self.spark, [], _INVENTORY_SCHEMA),
        )

    def _describe(self, name: str) -> list[DataFrame]:
        sql_name = self.namespace(name).name
        properties = dict(self.spark.sql(f"DESCRIBE NAMESPACE {sql_name}").collect())
        location = properties.get("Location")
        table_listing = self.spark.sql(f"SHOW TABLES IN {sql_name}").collect()
        tables = {
            row.tableName: self.table(f"{name}.{row.tableName}").read()
            for row in table_listing
            if not row.isTemporary
        }
        if not tables:
            return [
                create_small_df(
                    self.spark, [(name, None, None, None, location)], _INVENTORY_SCHEMA
                )
            ]
        return [
            df.agg(
                F.lit(name).alias("namespace_name"),
                F.lit(table_name).alias("table_name"),
                F.count("*").alias("n_rows"),
                F.lit(len(df.columns)).alias("n_columns"),
                F.lit(location).alias("namespace_location"),
            )
            for table_name, df in tables.items()
        ]
