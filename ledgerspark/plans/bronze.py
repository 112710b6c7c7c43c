"""Stage 1, ingest: load all pages of each endpoint into a raw Bronze table with audit columns.

A Bronze table has a string column for every field found in any of its records. Nothing is trimmed,
parsed or dropped. Each endpoint is loaded atomically, because downstream stages could not tell a
table with a missing page from a complete one.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from itertools import chain, count

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, lit

from ledgerspark.errors import IngestError
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.runtime import materialize, run_concurrently
from ledgerspark.sources.envelopes import record_field
from ledgerspark.sources.pages import (
    PAGE_KEY,
    PageSource,
    answered_pages,
    decode_responses,
    extract_status,
    with_record_offsets,
    build_page_index,
    read_records,
)
from ledgerspark.sources.tables import Labels
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.statements import ARRIVAL_SEQ_COLUMN, AUDIT_COLUMNS

log = logging.getLogger(__name__)

# Metadata columns added to each record during ingestion.
_LINEAGE_COLUMNS = (
    "_request_year",
    "_page_number",
    "_position",
    "_page_id",
    "_fetched_at",
)
LANDING_COLUMNS = (ARRIVAL_SEQ_COLUMN, *_LINEAGE_COLUMNS, *AUDIT_COLUMNS)


def ingest(
    warehouse: Warehouse,
    source: PageSource,
    endpoints: Sequence[str],
    years: Sequence[int],
    labels: Labels | None = None,
) -> dict[str, int]:
    """Overwrite each endpoint's Bronze table and schema, and return the record count per table.

    Raises:
        IngestError: An endpoint has an incomplete extract or no records. Its existing table is
            left unchanged; the other endpoints are loaded before this is raised.
    """
    decoded = decode_responses(source(endpoints, years))
    pages = materialize(answered_pages(decoded.drop("records")), "pages")
    page_index = build_page_index(pages)
    non_empty_pages = page_index.filter("is_received AND record_count > 0")
    totals, fields, page_offsets = run_concurrently(
        warehouse.spark,
        lambda: _collect_endpoint_totals(page_index),
        lambda: _collect_endpoint_fields(non_empty_pages),
        lambda: with_record_offsets(
            non_empty_pages.select(*PAGE_KEY, "log_row", "record_count")
        ),
    )
    failures = {
        name: reason
        for name in endpoints
        if (reason := _get_failure_reason(totals.get(name)))
    }

    def load_endpoint(endpoint: str) -> None:
        endpoint_filter = col("endpoint") == endpoint
        records = read_records(
            decoded.filter(endpoint_filter), page_offsets.filter(endpoint_filter)
        )
        field_names = [row.field for row in fields if row.endpoint == endpoint]
        bronze_df = build_bronze_rows(records, field_names, datetime.now(timezone.utc))
        warehouse.bronze(endpoint).replace(bronze_df, labels)
        log.info(
            "Landed %d records in Bronze table %s", totals[endpoint].records, endpoint
        )

    warehouse.for_each(
        load_endpoint, [name for name in endpoints if name not in failures]
    )
    if failures:
        raise IngestError(
            "; ".join(f"{name} has {reason}" for name, reason in failures.items())
        )
    return {name: totals[name].records for name in endpoints}


def build_bronze_rows(
    records: DataFrame, fields: Sequence[str], loaded_at: datetime
) -> DataFrame:
    """Flatten records into one string column per field, plus lineage and audit columns."""
    return records.select(
        ARRIVAL_SEQ_COLUMN,
        *(
            record_field(field).alias(column)
            for field, column in column_names(fields).items()
        ),
        *(col(column.lstrip("_")).alias(column) for column in _LINEAGE_COLUMNS),
        lit(loaded_at).alias("_ingested_at"),
        expr("source_name AS _source"),
    )


def column_names(fields: Iterable[str]) -> dict[str, str]:
    """Map each field to a unique column name, adding a numeric suffix on collision.

    Spark column names are case-insensitive. When fields differ only in case, the lowercase one
    keeps its name, because the statements use lowercase field names.
    """
    used_names, columns = {"", *LANDING_COLUMNS}, {}
    for field in sorted(fields, key=lambda name: (name != name.lower(), name)):
        candidates = chain([field], (f"{field}__{suffix}" for suffix in count(2)))
        columns[field] = next(
            name for name in candidates if name.lower() not in used_names
        )
        used_names.add(columns[field].lower())
    return columns


def _collect_endpoint_totals(page_index: DataFrame) -> dict[str, Row]:
    status = extract_status(page_index, records="sum(if(is_received, record_count, 0))")
    totals = aggregate_by(
        status,
        ["endpoint"],
        incomplete="count_if(NOT complete)",
        records="sum(records)",
    )
    return {row.endpoint: row for row in totals.collect()}


def _collect_endpoint_fields(pages: DataFrame) -> list[Row]:
    """Collect each endpoint's distinct fields, which define its Bronze schema."""
    return pages.selectExpr("endpoint", "explode(fields) AS field").distinct().collect()


def _get_failure_reason(totals: Row | None) -> str | None:
    if totals and totals.incomplete:
        return f"{totals.incomplete} incomplete extract(s)"
    return None if totals and totals.records else "no records"
