"""Tests that zones overwrite only the targeted day partitions and scratch tables delete their files."""

import pytest
from pyspark.sql import functions as F

from daybook.plans.convert import convert
from daybook.sources import raw_objects
from daybook.sources.flat_files import read_day_files, read_day_parquet
from daybook.sources.folders import Folder
from daybook.sources.lake import Lake
from daybook.sources.scratch import (
    CHECKPOINT_SETTING,
    ScratchTable,
    application_folder,
    materialize,
    new_work_folder,
)
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    body,
    make_entry,
    files_by_day,
    make_df,
    values,
    write,
)


def write_raw_objects(lake, *writes):
    lake.raw.write_days(
        raw_objects.from_writes(make_df(lake.spark, "raw_objects", list(writes)))
    )


def test_raw_bodies_round_trip_unchanged(lake):
    # Synthetic payloads: malformed JSON, mixed line endings, and a very large body.
    payloads = [
        "",
        " ",
        '[{"cut',
        "a\nb\r\nc\rd\n",
        '\x00\\"\u2028😀\ufeff',
        "x" * 21_000_000,
    ]
    write_raw_objects(
        lake,
        *[
            write(put_id, DAY_1, payload, f"u{put_id}")
            for put_id, payload in enumerate(payloads)
        ],
    )
    assert dict(lake.raw.read().select("put_id", "body").collect()) == dict(
        enumerate(payloads)
    )


def test_read_scans_only_requested_partitions(lake):
    write_raw_objects(lake, write(1, DAY_1, body("a")), write(2, DAY_2, body("b")))
    assert all(
        f"={DAY_2}/" in path for path in lake.raw.read([str(DAY_2)]).inputFiles()
    )
    assert lake.raw.read([DAY_3]).isEmpty()


def test_reconverting_a_day_overwrites_only_its_partition(lake):
    write_raw_objects(lake, write(1, DAY_1, body("a", "b")), write(2, DAY_2, body("c")))
    convert(lake.raw, lake.columnar)
    files_before = files_by_day(lake.columnar.folder)
    write_raw_objects(lake, write(3, DAY_1, body("a", rate=5)))
    convert(lake.raw, lake.columnar, [DAY_1])
    assert values(lake.columnar.read(), "entry_id", "rate") == [("a", 5), ("c", None)]
    assert files_by_day(lake.columnar.folder)[str(DAY_2)] == files_before[str(DAY_2)]


def test_empty_day_writes_nothing_and_preserves_existing_parquet(lake):
    write_raw_objects(lake, write(1, DAY_1, body("a")))
    convert(lake.raw, lake.columnar)
    write_raw_objects(lake, write(2, DAY_1, "[]"), write(3, DAY_2, " "))
    convert(lake.raw, lake.columnar, [DAY_1, DAY_2, DAY_3])
    assert lake.columnar.days() == [DAY_1]
    assert values(lake.columnar.read(), "entry_id") == ["a"]


def test_empty_json_object_produces_a_row(lake):
    write_raw_objects(lake, write(1, DAY_1, "{}"))
    convert(lake.raw, lake.columnar)
    assert values(lake.columnar.read(), "load_day", "_corrupt_record") == [
        (DAY_1, None)
    ]


def test_invalid_date_raises_value_error(lake):
    with pytest.raises(ValueError):
        convert(lake.raw, lake.columnar, ["2025-02-30"])


def test_failed_strict_conversion_leaves_partitions_unchanged(lake):
    write_raw_objects(lake, write(1, DAY_1, body("a")))
    convert(lake.raw, lake.columnar, strict=True)
    write_raw_objects(
        lake, write(2, DAY_1, body("b")), write(3, DAY_2, "<made-up error page>")
    )
    with pytest.raises(ValueError, match="Corrupt line: <made-up"):
        convert(lake.raw, lake.columnar, strict=True)
    assert values(lake.columnar.read(), "entry_id") == ["a"]


def test_explicit_schema_overrides_inference(lake):
    write_raw_objects(lake, write(1, DAY_1, body("a", rate=5, other=1)))
    convert(lake.raw, lake.columnar, schema="entry_id string, rate double")
    assert lake.columnar.read().dtypes[:2] == [
        ("entry_id", "string"),
        ("rate", "double"),
    ]
    assert "other" not in lake.columnar.read().columns


def test_schema_is_inferred_per_partition(spark, lake):
    write_raw_objects(
        lake, write(1, DAY_1, body("a", rate=5)), write(2, DAY_2, body("b", rate=1.5))
    )
    convert(lake.raw, lake.columnar)
    partition_dfs = [
        spark.read.parquet(lake.columnar.day_folder(day).uri) for day in (DAY_1, DAY_2)
    ]
    assert [dict(df.dtypes)["rate"] for df in partition_dfs] == ["bigint", "double"]
    assert values(lake.columnar.read(), "rate") == [1.5, 5.0]


def test_keep_variants_preserves_mixed_types(spark):
    lake = Lake.scratch(spark, keep_variants=True)
    write_raw_objects(
        lake, write(1, DAY_1, '[{"x":12},{"x":"12"}]'), write(2, DAY_2, '{"x":[true]}')
    )
    convert(lake.raw, lake.columnar)
    json_df = lake.columnar.read().select(F.to_json("x").alias("x"))
    assert values(json_df, "x") == ['"12"', "12", "[true]"]


def test_replace_days_clears_partitions_with_no_new_rows(spark, lake):
    rows = [make_entry("a", DAY_1), make_entry("b", DAY_2), make_entry("c", DAY_3)]
    lake.columnar.write_days(make_df(spark, "time_entries", rows))
    lake.columnar.replace_days(lake.columnar.read([DAY_2]), [DAY_1, DAY_2])
    assert values(lake.columnar.read(), "entry_id") == ["b", "c"]


def test_read_day_files_derives_load_day_from_filename(spark, lake, tmp_path):
    (tmp_path / f"{DAY_1}.json").write_text(body("a") + "\r\n" + body("b"))
    (tmp_path / f"{DAY_2}.json").write_text('[\n{"entry_id": "c"}\n]')
    (tmp_path / "latest.json").write_text(body("stray"))
    lake.raw.write_days(read_day_files(spark, str(tmp_path), [DAY_1]))
    convert(lake.raw, lake.columnar)
    assert values(lake.columnar.read(), "load_day", "entry_id") == [
        (DAY_1, "a"),
        (DAY_1, "b"),
    ]
    whole_files_df = read_day_files(spark, str(tmp_path), whole_files=True)
    assert values(whole_files_df, "load_day") == [DAY_1, DAY_2]


def test_read_day_parquet_handles_schema_drift(spark, tmp_path):
    spark.sql("SELECT 1 AS n, string(NULL) AS x").write.parquet(
        f"{tmp_path}/{DAY_1}.parquet"
    )
    spark.sql("SELECT 2L AS n, array('t') AS x").write.parquet(
        f"{tmp_path}/{DAY_2}.parquet"
    )
    df = read_day_parquet(spark, str(tmp_path))
    assert values(df, "load_day", "n", "x") == [(DAY_1, 1, None), (DAY_2, 2, ["t"])]


def test_work_folders_are_under_shared_checkpoint_dir(spark):
    folder = new_work_folder(spark)
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.uri.startswith(Folder.at(spark, checkpoint_dir).uri + "/")


def test_materialized_files_are_marked_for_deletion_on_exit(spark):
    app_folder = application_folder(spark)
    (materialized_file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert Folder.at(spark, materialized_file).uri.startswith(app_folder.uri + "/")
    assert app_folder.file_system.cancelDeleteOnExit(
        app_folder.path
    ) and app_folder.file_system.deleteOnExit(app_folder.path)


def test_scratch_table_deletes_its_files_on_context_exit(spark):
    with ScratchTable() as table:
        first_df = table.save(spark.range(3))
        second_df = table.save(first_df.select((F.col("id") * 2).alias("id")))
        assert values(second_df, "id") == [0, 2, 4]
        files = first_df.inputFiles() + second_df.inputFiles()
    assert not any(Folder.at(spark, path).exists() for path in files)
