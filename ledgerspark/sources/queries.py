"""Predefined queries over the response log in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.sources.inputs import read_responses
from ledgerspark.sources.landing import (
    validate_responses,
    land_responses,
    read_landed_responses,
)
from ledgerspark.sources.monitoring import (
    find_changed_pages,
    compute_extract_completeness,
    detect_schema_drift,
)
from ledgerspark.sources.pages import page_source_from_log, scan_pages
from ledgerspark.sources.warehouse import Warehouse


def source_paged_scan(
    spark: SparkSession,
    data_dir: str,
    endpoint: str = "revenues",
    years: Sequence[int] = (2023, 2024),
) -> DataFrame:
    """Return an endpoint's pages and their record offsets for the given request years."""
    source = page_source_from_log(read_responses(spark, data_dir))
    incomplete_table = Warehouse.scratch(spark).table("quality", "incomplete_extracts")
    return scan_pages(source, endpoint, years, incomplete_table).selectExpr(
        "source_name",
        "request_year",
        "page_number",
        "page_id",
        "stated_pages AS total_pages",
        "record_count",
        "records_before",
    )


def landed_page_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write responses to a landing directory as JSON, then load and validate them."""
    warehouse = Warehouse.scratch(spark)
    landing_dir = warehouse.path("landing")
    land_responses(read_responses(spark, data_dir), landing_dir)
    quarantine = warehouse.table("quarantine", "responses")
    return validate_responses(read_landed_responses(spark, landing_dir), quarantine)


def extract_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each extract is complete and which page to fetch next."""
    return compute_extract_completeness(read_responses(spark, data_dir))


def source_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each endpoint's fields and the request years in which they were added or removed."""
    return detect_schema_drift(read_responses(spark, data_dir))


def refetched_page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that changed upstream after they were ingested."""
    return find_changed_pages(read_responses(spark, data_dir))
