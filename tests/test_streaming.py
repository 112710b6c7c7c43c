"""Test failure recovery in streaming jobs and the behavior of their sink tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerspark.sources.inputs import input_path
from ledgerspark.sources.tables import Table
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.statements import OUTLAYS
from ledgerspark.streaming import queries
from ledgerspark.streaming.pages import BronzeRecordsJob, ExtractProgressJob
from ledgerspark.streaming.sinks import hash_partition_expr, upsert_batch
from ledgerspark.streaming.statements import MonthlyOutlaysJob
from tests.compare import (
    assert_matches_definition,
    assert_tables_equal,
    collect_sorted_rows,
)
from tests.made_up import bronze, make_page_body, response, responses

INPUT_TABLE_BY_JOB = {
    "bronze_records": "api_pages",
    "extract_progress": "api_pages",
    "silver_revenues": "bronze_revenues",
    "weekly_quality": "bronze_revenues",
    "monthly_outlays": "bronze_outlays",
    "cash_positions": "bronze_cash_balance",
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def catch_up(job, input_dir):
    job.catch_up(str(input_dir), job.spark.read.parquet(str(input_dir)).schema)


@pytest.mark.parametrize("name", queries.STREAM_JOBS)
def test_processes_exactly_once_when_interrupted_after_any_commit(
    spark, warehouse, awkward_dir, inbox, configure, monkeypatch, name
):
    configure("spark.sql.shuffle.partitions", 2)
    make_job = queries.STREAM_JOBS[name]
    rows = pq.read_table(input_path(awkward_dir, INPUT_TABLE_BY_JOB[name]))
    newest_first = rows.sort_by([(rows.column_names[0], "descending")])
    pq.write_table(newest_first[: len(rows) // 2], inbox / "1.parquet")
    catch_up(make_job(warehouse), inbox)
    pq.write_table(newest_first[len(rows) // 2 :], inbox / "2.parquet")

    original_commit, restart_count = Table._commit, 0

    def commit_and_interrupt(*args):
        original_commit(*args)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(Table, "_commit", commit_and_interrupt)
        for restart_count in range(5):
            try:
                catch_up(make_job(warehouse), inbox)
                break
            except StreamingQueryException as error:
                assert "InterruptedError" in str(error)
    assert 0 < restart_count < 4

    baseline_job = make_job(Warehouse(spark, warehouse.path("at once")))
    catch_up(baseline_job, inbox)
    assert_tables_equal(
        make_job(warehouse).read().toArrow(), baseline_job.read().toArrow()
    )


def test_multi_file_replay_resumes_after_interruption(
    spark, warehouse, awkward_dir, monkeypatch
):
    path = warehouse.path("outlays")
    spark.read.parquet(input_path(awkward_dir, "bronze_outlays")).repartition(
        4
    ).write.parquet(path)
    original_commit = MonthlyOutlaysJob.commit

    def interrupt_after_second_batch(job, batch_df, batch_id):
        original_commit(job, batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MonthlyOutlaysJob, "commit", interrupt_after_second_batch)
        MonthlyOutlaysJob(warehouse).replay(path, batch_bytes=1)
    job = MonthlyOutlaysJob(warehouse)
    assert_matches_definition(
        job.replay(path, batch_bytes=1), queries.stream_monthly_outlays, awkward_dir
    )
    assert [version.labels["batch"] for version in job.table.history()] == [0, 1, 2, 3]


def answers(*sources, page_id):
    pages = enumerate(sources, page_id)
    return responses(
        response(i, make_page_body([{"a": "1"}]), source=s) for i, s in pages
    )


def outlays(*months, first_seq):
    rows = [(f"2024-{month:02d}-01", "2024", "Cost", "Rent", "1") for month in months]
    return bronze(OUTLAYS, rows, first_seq)


@pytest.mark.parametrize(
    ("make_job", "many", "one"),
    [
        (
            MonthlyOutlaysJob,
            outlays(*range(1, 13), first_seq=9),
            outlays(3, first_seq=1),
        ),
        (BronzeRecordsJob, answers(*"abcdefgh", page_id=9), answers("c", page_id=1)),
        (ExtractProgressJob, answers(*"abcdefgh", page_id=9), answers("c", page_id=1)),
    ],
    ids=["outlays", "records", "progress"],
)
def test_single_row_batch_reads_one_partition_per_table(
    warehouse, inbox, monkeypatch, make_job, many, one
):
    pq.write_table(many, inbox / "1.parquet")
    catch_up(make_job(warehouse), inbox)
    original_scan, scans = Table._scan, []

    def spy_scan(table, schema, folders):
        folders = list(folders)
        scans.append((len(folders), len(table.version().parts)))
        return original_scan(table, schema, folders)

    monkeypatch.setattr(Table, "_scan", spy_scan)
    pq.write_table(one, inbox / "2.parquet")
    catch_up(make_job(warehouse), inbox)
    partitions_read, total_partitions = map(max, zip(*scans))
    assert partitions_read == 1 and total_partitions > 3


def test_late_empty_response_replaces_records_and_rejects_are_deduplicated(
    warehouse, inbox
):
    job = BronzeRecordsJob(warehouse)
    invalid_response = response(1, "made-up junk")
    pq.write_table(
        responses([response(9, make_page_body([{"a": "1"}])), invalid_response]),
        inbox / "1.parquet",
    )
    catch_up(job, inbox)
    assert collect_sorted_rows(job.read(), "page_id", "record") == [(9, {"a": "1"})]
    pq.write_table(
        responses([response(5, make_page_body([])), invalid_response]),
        inbox / "2.parquet",
    )
    catch_up(job, inbox)
    assert job.table.read().isEmpty()
    assert collect_sorted_rows(job.rejected(), "response_body", "verdict") == [
        ("made-up junk", "bad_json")
    ]


def test_upsert_keeps_table_and_view_current_after_every_batch(spark, warehouse):
    def make_batch(batch_id):
        return spark.sql(
            f"SELECT explode(array(NULL, {batch_id})) key, {batch_id} value"
        )

    table = warehouse.table("silver", "keyed", hash_partition_expr(["key"], 3))
    upsert_batch(table, make_batch(0).limit(0), ["key"], 0)
    table.expose()
    assert spark.table("silver.keyed").isEmpty()
    for batch_id in (1, 2, 2, 3, 4):
        upsert_batch(table, make_batch(batch_id), ["key"], batch_id)
        expected = [*((key, key) for key in range(1, batch_id + 1)), (None, batch_id)]
        assert (
            collect_sorted_rows(table.read())
            == collect_sorted_rows(spark.table("silver.keyed"))
            == expected
        )
    assert len(table.history()) == 5 and len(table.version().parts) > 1

    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        upsert_batch(table, make_batch(0), ["key"], 0)
    with pytest.raises(ValueError, match="is partitioned by"):
        upsert_batch(
            warehouse.table("silver", "keyed", hash_partition_expr(["key"], 4)),
            make_batch(5),
            ["key"],
            5,
        )
