"""Test atomic table replacement and incremental refresh of changed partitions."""

from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from daybook.plans.publish import EmptyZoneError, publish_all_days, publish_changes
from daybook.plans.queries import warehouse_inventory
from daybook.sources.tables import PublishError, latest_published_folder, read_table_at
from daybook.sources.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    at,
    make_entry,
    files_by_day,
    make_df,
    values,
)


def write_entries(lake, *entries):
    lake.columnar.write_days(make_df(lake.spark, "time_entries", list(entries)))


def test_replace_overwrites_table_without_affecting_existing_readers(spark, lake):
    lake.bronze.replace(spark.sql("SELECT 1 AS id, 'one' AS name"))
    snapshot_df = lake.bronze.read()
    lake.bronze.replace(spark.sql("SELECT 'two' AS id"))
    assert [row.asDict() for row in lake.bronze.read().collect()] == [{"id": "two"}]
    assert values(snapshot_df, "id", "name") == [(1, "one")]


def test_failed_publish_is_not_visible_by_name_or_location(spark, lake):
    table = lake.bronze
    table.replace(spark.range(2))
    failing_df = spark.range(100).select(
        F.assert_true(F.col("id") < 99).cast("int").alias("id")
    )
    with pytest.raises(PublishError):
        table.replace(failing_df)
    assert values(table.read(), "id") == [0, 1]
    assert values(read_table_at(spark, table.folder.uri), "id") == [0, 1]
    table.replace(spark.range(1))
    assert values(table.read(), "id") == [0]
    assert [folder.uri[-7:] for folder in table.obsolete_publishes()] == [
        "v000001",
        "v000002",
    ]


def test_reading_unpublished_table_raises(spark, lake):
    with pytest.raises(FileNotFoundError):
        read_table_at(spark, lake.bronze.folder.uri)


def test_publishing_empty_zone_raises_and_leaves_table_unchanged(spark, lake):
    lake.bronze.replace(spark.range(2))
    with pytest.raises(EmptyZoneError):
        publish_all_days(lake.columnar, lake.bronze)
    assert lake.bronze.read().count() == 2


def test_empty_table_keeps_schema_and_accepts_new_partitions(spark, lake):
    lake.bronze.replace(make_df(spark, "time_entries", []), by_day=True)
    assert lake.bronze.read().select("entry_id", "load_day").isEmpty()
    write_entries(lake, make_entry("a"))
    assert publish_changes(lake.columnar, lake.bronze) == [(DAY_1, "added", 0)]
    assert values(lake.bronze.read(), "entry_id") == ["a"]


def test_new_catalog_registers_tables_from_storage(spark, lake):
    lake.bronze.replace(spark.range(2))
    other_warehouse = Warehouse(
        spark, lake.warehouse.folder.uri, prefix=f"other_{lake.warehouse.prefix}"
    )
    other_warehouse.register_stored_tables()
    assert values(other_warehouse.table(lake.bronze_name).read(), "id") == [0, 1]


def test_refresh_writes_only_changed_partitions(lake):
    write_entries(lake, make_entry("a", DAY_1), make_entry("b", DAY_2))
    publish_all_days(lake.columnar, lake.bronze)
    files_before = files_by_day(latest_published_folder(lake.bronze.folder))
    write_entries(
        lake, make_entry("b", DAY_2), make_entry("b", DAY_2), make_entry("c", DAY_3)
    )

    changes = publish_changes(lake.columnar, lake.bronze)
    files_after = files_by_day(latest_published_folder(lake.bronze.folder))
    assert changes == [
        (DAY_1, "untouched", 1),
        (DAY_2, "replaced", 1),
        (DAY_3, "added", 0),
    ]
    assert values(lake.bronze.read(), "entry_id") == ["a", "b", "b", "c"]
    assert files_after[str(DAY_1)] == files_before[str(DAY_1)]

    publish_changes(lake.columnar, lake.bronze)
    assert files_by_day(latest_published_folder(lake.bronze.folder)) == files_after


def test_refresh_detects_subtle_value_changes(lake):
    write_entries(
        lake,
        make_entry("a", DAY_1, project_id="x"),
        make_entry("b", DAY_2, tags=[]),
        make_entry("c", DAY_3),
    )
    publish_all_days(lake.columnar, lake.bronze)
    write_entries(
        lake,
        make_entry("a", DAY_1, description="x"),
        make_entry("b", DAY_2, tags=None),
        make_entry("c", DAY_3, fetched_at=at(DAY_3, days=1, microseconds=1)),
    )
    assert {
        change.action for change in publish_changes(lake.columnar, lake.bronze)
    } == {"replaced"}


def test_refresh_propagates_removed_partitions_and_new_columns(lake):
    write_entries(lake, make_entry("a", DAY_1), make_entry("b", DAY_2))
    publish_all_days(lake.columnar, lake.bronze)
    lake.columnar.replace_days(lake.columnar.read().limit(0), [DAY_1])
    assert publish_changes(lake.columnar, lake.bronze)[0] == (DAY_1, "removed", 1)
    lake.columnar.write_days(lake.columnar.read().withColumn("rate", F.lit(7)))
    publish_changes(lake.columnar, lake.bronze)
    assert values(lake.bronze.read(), "entry_id", "rate") == [("b", 7)]


def test_replace_delegates_to_table_format_provider(spark, lake):
    location = lake.warehouse.folder.uri
    prefix = lake.warehouse.prefix
    table = Warehouse(spark, location, provider="iceberg", prefix=prefix).table(
        "db.people"
    )
    mock_df = MagicMock()
    table.replace(mock_df)
    mock_df.writeTo.assert_called_once_with(table.name)
    mock_df.writeTo().using.assert_called_once_with("iceberg")
    mock_df.writeTo().using().createOrReplace.assert_called_once_with()


def test_inventory_lists_tables_and_empty_namespaces(spark, awkward_dir):
    row_counts = {name: len(rows) for name, rows in generate_edge_case_tables().items()}
    inventory = sorted(warehouse_inventory(spark, awkward_dir).collect())
    assert [row[:4] for row in inventory] == [
        ("bronze", "projects", row_counts["projects"], 4),
        ("bronze", "time_entries", row_counts["time_entries"], 10),
        ("db", "people", row_counts["people"], 7),
        ("staging", None, None, None),
    ]
    assert all(
        row.namespace_location.endswith(f"/{row.namespace_name}") for row in inventory
    )
