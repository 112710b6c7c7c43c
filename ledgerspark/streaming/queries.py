"""Entry points that replay an input table through each streaming job in micro-batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerspark.sources.envelopes import record_field
from ledgerspark.sources.inputs import input_path
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.statements import REVENUES
from ledgerspark.streaming.pages import BronzeRecordsJob, ExtractProgressJob
from ledgerspark.streaming.statements import (
    SilverDeduplicationJob,
    LatestCashPositionsJob,
    MonthlyOutlaysJob,
    WeeklyQualityJob,
)

# Job name -> a factory that creates the job for a warehouse.
STREAM_JOBS = {
    "bronze_records": BronzeRecordsJob,
    "extract_progress": ExtractProgressJob,
    "silver_revenues": partial(SilverDeduplicationJob, statement=REVENUES),
    "weekly_quality": partial(WeeklyQualityJob, statement=REVENUES),
    "monthly_outlays": MonthlyOutlaysJob,
    "cash_positions": LatestCashPositionsJob,
}


def stream_pages_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the records of each page's accepted response exactly once, in any arrival order."""
    records_df = BronzeRecordsJob(Warehouse.scratch(spark)).replay(
        input_path(data_dir, "api_pages")
    )
    return records_df.select(
        "*",
        *(
            record_field(name).alias(name)
            for name in ("record_date", "stmt_fiscal_year")
        ),
        expr("array_size(array_compact(map_values(record))) AS field_count"),
    ).drop("record")


def stream_extract_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extract's expected and received pages and its completion time."""
    return ExtractProgressJob(Warehouse.scratch(spark)).replay(
        input_path(data_dir, "api_pages")
    )


def stream_silver_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver revenues table incrementally from a stream of Bronze rows."""
    job = SilverDeduplicationJob(Warehouse.scratch(spark), REVENUES)
    silver_df = job.replay(input_path(data_dir, "bronze_revenues"))
    return silver_df.selectExpr("agency_name", "* EXCEPT (agency_name)")


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid net cost records per source and ingestion week, with alerts."""
    job = WeeklyQualityJob(Warehouse.scratch(spark), REVENUES)
    return job.replay(input_path(data_dir, "bronze_revenues"))


def stream_monthly_outlays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly outlays per account from a stream with duplicate and very late records."""
    return MonthlyOutlaysJob(Warehouse.scratch(spark)).replay(
        input_path(data_dir, "bronze_outlays")
    )


def stream_latest_cash_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cash line's latest position and last movement from out-of-order reports."""
    job = LatestCashPositionsJob(Warehouse.scratch(spark))
    return job.replay(input_path(data_dir, "bronze_cash_balance"))
