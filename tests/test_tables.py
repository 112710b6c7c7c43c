"""Tests for versioned tables: atomic writes, version history, partitions and views."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pytest
from pyspark.errors import PySparkException

from ledgerspark.sources.tables import FISCAL_YEAR_PARTITION_EXPR, NoVersionError, Table
from tests.compare import collect_sorted_rows


def years(spark, *values):
    return spark.sql(f"SELECT explode(array({', '.join(values)})) AS fiscal_year")


def test_read_raises_when_table_has_no_commits(warehouse):
    table = warehouse.bronze("revenues")
    assert table.latest() is None
    with pytest.raises(NoVersionError):
        table.read()


def test_replace_overwrites_rows_and_schema_with_snapshot_isolation(spark, warehouse):
    table = warehouse.bronze("revenues")
    snapshot_df = table.stored(spark.range(2))
    table.replace(spark.sql("SELECT 'new' AS name"))
    assert Table(spark, table.path).read().first().asDict() == {"name": "new"}
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(table.read(0))
        == [(0,), (1,)]
    )


def test_failed_write_preserves_latest_version(spark, warehouse):
    table = warehouse.bronze("revenues")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(0, 4000, 1, 4).selectExpr("1 / (3999 - id) AS fails_last")
        )
    assert collect_sorted_rows(Table(spark, table.path).read()) == [(0,), (1,)]
    assert table.replace(spark.range(1)).number == 1


def test_rollback_creates_version_without_copying_data(spark, warehouse):
    table = warehouse.bronze("revenues")
    initial_df = table.stored(spark.range(1))
    table.replace(spark.range(3))
    table.rollback(0)
    assert [version.operation for version in table.history()] == [
        "write",
        "write",
        "rollback",
    ]
    assert set(table.read().inputFiles()) == set(initial_df.inputFiles())
    assert table.read(1).count() == 3
    with pytest.raises(NoVersionError):
        table.rollback(7)


def test_append_evolves_schema_and_skips_duplicate_batch(spark, warehouse):
    table = warehouse.bronze("history")
    table.append(spark.sql("SELECT 1 AS a, 'x' AS b"), "first")
    initial_files = set(table.read().inputFiles())
    for _ in range(2):
        table.append(spark.sql("SELECT true AS c, 2 AS a"), "second")
    assert collect_sorted_rows(table.read()) == [(1, "x", None), (2, None, True)]
    assert initial_files < set(table.read().inputFiles())
    with pytest.raises(TypeError, match="a is stored as int"):
        table.append(spark.sql("SELECT 'text' AS a"), "third")


def test_null_and_out_of_range_years_share_one_partition(spark, warehouse):
    table = warehouse.table("silver", "entries", FISCAL_YEAR_PARTITION_EXPR)
    version = table.replace(years(spark, "2024", "NULL", "-7", "99999"))
    assert version.parts.keys() == {"2024", "other"}
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_parts(years(spark, "2023"), ["2024"])
    assert table.latest() == version


def test_folder_is_unused_when_no_retained_version_references_its_partitions(
    spark, warehouse
):
    table = warehouse.table("silver", "entries", FISCAL_YEAR_PARTITION_EXPR)
    table.replace(years(spark, "2023", "2024"))
    stale_version = table.replace_parts(years(spark, "2024"), ["2024"])
    table.replace_parts(years(spark, "2024"), ["2024"])
    assert table.unused_folders(keep_versions=2) == []
    (unused_folder,) = table.unused_folders(keep_versions=1)
    assert f"{table.path}/{stale_version.parts['2024']}".startswith(unused_folder)


def test_resolves_latest_version_after_many_commits(spark, warehouse):
    table = warehouse.bronze("revenues")
    table.replace(spark.range(1))
    assert [table.rollback(0).number for _ in range(20)] == list(range(1, 21))
    assert len(table.history()) == 21


def test_table_set_publishes_atomically_and_rejects_concurrent_writer(spark, warehouse):
    gold = warehouse.gold()
    draft = gold.draft()
    concurrent_draft = gold.draft()
    draft.add("dimension", spark.range(1))
    draft.add("fact", spark.range(2))
    assert gold.latest() is None
    draft.publish()
    with pytest.raises(FileExistsError):
        concurrent_draft.publish()
    assert {name: df.count() for name, df in gold.read_all().items()} == {
        "dimension": 1,
        "fact": 2,
    }


def test_schema_location_contains_no_data(spark, warehouse):
    table = replace(warehouse, schema_prefix="located_").silver("revenues")
    table.replace(spark.range(1))
    table.expose()
    location = spark.catalog.getDatabase("located_silver").locationUri
    assert list(Path(unquote(urlsplit(location).path)).iterdir()) == []


def test_view_tracks_only_its_source_table(spark, warehouse):
    table = warehouse.silver("followed")
    table.replace(spark.range(1))
    table.expose()
    table.replace(spark.range(2))
    assert spark.table("silver.followed").count() == 2
    table.rollback(0)
    same_name_table = replace(warehouse, root=warehouse.path("other")).silver(
        "followed"
    )
    for _ in range(2):
        same_name_table.replace(spark.range(9))
    assert spark.table("silver.followed").count() == 1


def test_view_reflects_appends_and_schema_evolution(spark, warehouse):
    table = warehouse.bronze("appended")
    table.append(spark.sql("SELECT 1 AS a"), "first")
    table.expose()
    table.append(spark.sql("SELECT 'x' AS b, 2 AS a"), "second")
    assert collect_sorted_rows(spark.table("bronze.appended")) == [(1, None), (2, "x")]
