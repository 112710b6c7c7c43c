"""Monitor an API response log for missing pages, changed pages and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag

from ledgerspark.operators.frames import aggregate_by
from ledgerspark.runtime import materialize
from ledgerspark.sources.envelopes import field_counts
from ledgerspark.sources.pages import (
    EXTRACT_KEY,
    PAGE_KEY,
    answered_pages,
    parse_attempts,
    extract_status,
    build_page_index,
)


def compute_extract_completeness(responses: DataFrame) -> DataFrame:
    """Return each extract's response counts, completeness and next page to fetch."""
    pages = answered_pages(
        parse_attempts(responses).distinct(),
        responses="count(*)",
        bad_responses="count_if(total_pages IS NULL)",
    )
    page_index = build_page_index(materialize(pages, "pages"))
    status = extract_status(
        page_index,
        responses="sum(responses)",
        bad_responses="sum(bad_responses)",
        stray_pages="count_if(NOT is_expected)",
        record_count="sum(if(is_received, record_count, 0))",
    )
    return status.join(
        _find_first_missing_pages(page_index), list(EXTRACT_KEY), "left"
    ).selectExpr(
        *EXTRACT_KEY,
        "responses",
        "bad_responses",
        "expected_pages",
        "expected_pages - received_pages AS missing_pages",
        "if(complete, NULL, coalesce(first_missing_page, 1)) AS first_missing_page",
        "stray_pages",
        "record_count",
        "complete",
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Return presence and non-null counts per endpoint, request year and field.

    Every field seen on an endpoint is reported for each year with records. ``change`` is ``added``,
    ``removed`` or ``same``, relative to the endpoint's previous year with records. Fields are
    counted within each response to avoid shuffling records.
    """
    pages = answered_pages(parse_attempts(responses, fields=field_counts())).filter(
        "record_count > 0"
    )
    # Count all records under a null field name to get record totals from the same aggregation.
    total_expr = (
        "named_struct('name', string(NULL), 'present', int(record_count), 'filled', 0)"
    )
    fields = pages.selectExpr(
        "endpoint", "request_year", f"inline(fields || array({total_expr}))"
    )
    counts = materialize(
        aggregate_by(
            fields.withColumnRenamed("name", "field_name"),
            ["endpoint", "request_year", "field_name"],
            present_count="sum(present)",
            filled_count="sum(filled)",
        ),
        "field-counts",
    )
    yearly_totals = counts.filter("field_name IS NULL").selectExpr(
        "endpoint", "request_year", "present_count AS record_count"
    )
    endpoint_fields = (
        counts.filter("field_name IS NOT NULL")
        .select("endpoint", "field_name")
        .distinct()
    )
    window = Window.partitionBy("endpoint", "field_name").orderBy("request_year")
    return (
        yearly_totals.join(endpoint_fields, "endpoint")
        .join(counts, ["endpoint", "request_year", "field_name"], "left")
        .fillna(0, ["present_count", "filled_count"])
        .withColumn("before", lag("present_count").over(window))
        .selectExpr(
            "* EXCEPT (before)",
            """CASE WHEN before = 0 AND present_count > 0 THEN 'added'
                    WHEN before > 0 AND present_count = 0 THEN 'removed'
                    ELSE 'same' END AS change""",
        )
    )


def find_changed_pages(responses: DataFrame) -> DataFrame:
    """Return pages whose records differ between the first and latest valid response.

    Bronze keeps a page's first valid response, so these corrections have not been ingested.
    Responses are compared by a hash that ignores formatting, field order and null fields.
    """
    fields_expr = (
        "sort_array(filter(map_entries(record), field -> field.value IS NOT NULL))"
    )
    digest = expr(f"sha2(to_json(transform(records, record -> {fields_expr})), 256)")
    pages = aggregate_by(
        parse_attempts(responses, digest=digest).filter("total_pages IS NOT NULL"),
        PAGE_KEY,
        landed_page_id="min(page_id)",
        latest_page_id="max(page_id)",
        refetched_at="max_by(fetched_at, page_id)",
        landed_records="min_by(record_count, page_id)",
        latest_records="max_by(record_count, page_id)",
        differs="min_by(digest, page_id) != max_by(digest, page_id)",
    )
    return pages.filter("differs").drop("differs")


def _find_first_missing_pages(page_index: DataFrame) -> DataFrame:
    """Return the first missing page number for each extract with at least one received page.

    The first gap is either page 1 or directly follows a received page. Expected pages are therefore
    never enumerated, and the cost is independent of the page count the API reports.
    """
    page_flags = page_index.filter("is_received").selectExpr(
        *EXTRACT_KEY,
        """stack(3, bigint(page_number), true, page_number + 1L, false, 1L, false)
           AS (page, received)""",
    )
    candidates = aggregate_by(
        page_flags, [*EXTRACT_KEY, "page"], received="bool_or(received)"
    )
    return aggregate_by(
        candidates.filter("NOT received"), EXTRACT_KEY, first_missing_page="min(page)"
    )
