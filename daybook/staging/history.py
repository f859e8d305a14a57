"""Build the version history of entries (SCD Type 2) from their snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.instants import SECONDS_PER_MINUTE
from daybook.operators.running import find_hot_keys, add_running_aggregates
from daybook.schemas import SNAPSHOT_KEY
from daybook.sources.scratch import materialize

TRACKED_FIELDS = (
    "project_id",
    "description",
    "billable",
    "tags",
    "span.start_at",
    "span.end_at",
)


def entry_versions(loaded_df: DataFrame) -> DataFrame:
    """Return one row per entry and ``version_no``, with that version's tracked fields.

    A new version starts whenever a tracked field differs from the previous snapshot. It is valid
    from ``valid_from`` until ``valid_to``, which is null for the current version.
    """
    snapshots_df = loaded_df.select(
        *SNAPSHOT_KEY, F.struct(*TRACKED_FIELDS).alias("fields")
    )
    is_hot_key = find_hot_keys(loaded_df, "entry_id")
    if is_hot_key is None:
        return _build_versions(_drop_unchanged_snapshots(snapshots_df))

    # Most entries have only a few snapshots. Split hot keys into one-minute blocks to avoid skew.
    minute = F.floor(F.unix_seconds("fetched_at") / SECONDS_PER_MINUTE)
    hot_snapshots_df = (
        snapshots_df.filter(is_hot_key)
        .distinct()
        .withColumns({"forward": minute, "backward": -minute})
    )
    hot_versions_df = _build_versions(
        materialize(_drop_unchanged_snapshots(hot_snapshots_df, "forward")),
        "forward",
        "backward",
    )
    return _build_versions(
        _drop_unchanged_snapshots(snapshots_df.filter(~is_hot_key))
    ).union(hot_versions_df)


def _drop_unchanged_snapshots(
    snapshots_df: DataFrame, block_column: str | None = None
) -> DataFrame:
    """Keep only snapshots that differ from the ``previous`` one, which also removes duplicates."""
    aggregates = {"previous": (F.max, F.struct("fetched_at", "fields"))}
    with_previous_df = add_running_aggregates(
        snapshots_df, ["entry_id"], [F.col("fetched_at")], block_column, aggregates
    )
    return with_previous_df.filter(
        ~F.col("fields").eqNullSafe(F.col("previous.fields"))
    )


def _build_versions(
    changes_df: DataFrame,
    forward_block: str | None = None,
    backward_block: str | None = None,
) -> DataFrame:
    """Assign version numbers and validity ranges, with an optional block column per sort direction."""
    fetched_at = F.col("fetched_at")
    fields = F.col("fields")
    previous_fields = F.col("previous.fields")
    changed_field_names = [
        F.when(
            previous_fields.isNotNull()
            & ~fields[name].eqNullSafe(previous_fields[name]),
            name,
        )
        for name in changes_df.schema["fields"].dataType.names
    ]
    versions_df = changes_df.withColumn(
        "changed_fields", F.array_compact(F.array(*changed_field_names))
    )
    versions_df = add_running_aggregates(
        versions_df, ["entry_id"], [fetched_at], forward_block, {"n": (F.sum, F.lit(1))}
    )
    versions_df = add_running_aggregates(
        versions_df,
        ["entry_id"],
        [fetched_at.desc()],
        backward_block,
        {"to": (F.min, fetched_at)},
    )
    return versions_df.select(
        "entry_id",
        (F.zeroifnull("n") + 1).cast("int").alias("version_no"),
        fetched_at.alias("valid_from"),
        F.col("to").alias("valid_to"),
        "changed_fields",
        "fields.*",
    )
