"""Read an API response log as a paginated source.

* An **extract** is one source's pages for one endpoint and request year.
* A page's **accepted response** is its valid response with the lowest ``page_id``, so failed
  attempts, later refetches and duplicate log rows do not affect the result.
* The **expected pages** are page 1 and all pages up to the ``total-pages`` in its accepted
  response. An extract is **complete** when every expected page has an accepted response.

Pages are selected using a narrow index that excludes the records. Records are shuffled at most
once, keyed by response, which avoids skew from a large source or extract.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, monotonically_increasing_id

from ledgerspark.operators.frames import first_value_aggs, aggregate_by
from ledgerspark.operators.joins import lookup_join
from ledgerspark.operators.running import with_running_totals
from ledgerspark.runtime import materialize, run_concurrently
from ledgerspark.sources.envelopes import (
    field_names,
    parse_responses,
    record_count,
    explode_records,
)
from ledgerspark.sources.tables import Table
from ledgerspark.statements import ARRIVAL_SEQ_COLUMN

EXTRACT_KEY = ("source_name", "endpoint", "request_year")
PAGE_KEY = (*EXTRACT_KEY, "page_number")
ARRIVAL_ORDER = ("request_year", "source_name", "page_number")

# Returns the response log for the given endpoints and request years.
PageSource = Callable[[Sequence[str], Sequence[int]], DataFrame]

# Split large extracts into blocks of 4,096 page numbers to spread them across tasks.
_PAGE_BLOCK_EXPR = "shiftright(page_number, 12)"


def page_source_from_log(responses: DataFrame) -> PageSource:
    """Wrap a stored response log as a ``PageSource`` whose filters are pushed down to the scan."""

    def filter_responses(endpoints: Sequence[str], years: Sequence[int]) -> DataFrame:
        return responses.filter(
            col("endpoint").isin(list(endpoints))
            & col("request_year").isin(list(years))
        )

    return filter_responses


def parse_attempts(responses: DataFrame, **extra_cols: Column) -> DataFrame:
    """Return one metadata row per logged response, plus ``extra_cols`` from its parsed body."""
    return parse_responses(responses, skim=not extra_cols).select(
        *PAGE_KEY,
        "page_id",
        "fetched_at",
        "total_pages",
        record_count().alias("record_count"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def answered_pages(attempts: DataFrame, **aggs: str) -> DataFrame:
    """Return one row per page with its accepted response, if any, and ``aggs`` over its attempts."""
    response_cols = [
        column for column in attempts.columns if column not in (*PAGE_KEY, *aggs)
    ]
    valid_id_expr = "if(total_pages IS NOT NULL, page_id, NULL)"
    return aggregate_by(
        attempts, PAGE_KEY, **first_value_aggs(response_cols, valid_id_expr), **aggs
    )


def build_page_index(pages: DataFrame) -> DataFrame:
    """Add each extract's ``stated_pages`` and ``expected_pages`` to the ``answered_pages`` output.

    ``is_expected`` flags pages in the expected range, and ``is_received`` flags expected pages with
    an accepted response. ``pages`` is read twice, so materialize it first.
    """
    extracts = aggregate_by(
        pages,
        EXTRACT_KEY,
        stated_pages="max(if(page_number = 1, total_pages, NULL))",
        blocks=f"collect_set({_PAGE_BLOCK_EXPR})",
    )
    return _join_extracts(pages, extracts).selectExpr(
        "*",
        "greatest(stated_pages, 1L) AS expected_pages",
        "page_number >= 1 AND page_number <= expected_pages AS is_expected",
        "is_expected AND page_id IS NOT NULL AS is_received",
    )


def extract_status(page_index: DataFrame, **aggs: str) -> DataFrame:
    """Aggregate a page index to one row per extract, with a ``complete`` flag and ``aggs``."""
    return aggregate_by(
        page_index,
        EXTRACT_KEY,
        expected_pages="max(expected_pages)",
        received_pages="count_if(is_received)",
        **aggs,
    ).selectExpr("*", "expected_pages = received_pages AS complete")


def with_record_offsets(pages: DataFrame) -> DataFrame:
    """Add ``records_before``, the number of records on the endpoint's preceding pages.

    Pages are ordered by request year, source and page number.
    """
    running_totals = with_running_totals(
        pages, ARRIVAL_ORDER, {"records": "record_count"}, ["endpoint"]
    )
    return running_totals.selectExpr(
        *pages.columns, "records - record_count AS records_before"
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """Materialize parsed attempts with their ``records`` and ``fields``, partitioned by endpoint.

    This is the only pass over the response bodies. ``log_row`` distinguishes duplicate log rows.
    """
    attempts = parse_attempts(responses, fields=field_names(), records=col("records"))
    attempts_with_id = attempts.withColumn("log_row", monotonically_increasing_id())
    return materialize(attempts_with_id, "decoded-pages", partition_by="endpoint")


def read_records(decoded_responses: DataFrame, ordered_pages: DataFrame) -> DataFrame:
    """Explode the selected pages into records, with a zero-based ``arrival_seq`` per endpoint."""
    offsets = ordered_pages.select("log_row", "records_before")
    selected_pages = decoded_responses.filter("record_count > 0").join(
        offsets, "log_row"
    )
    records = explode_records(
        selected_pages, *PAGE_KEY, "page_id", "fetched_at", "records_before"
    )
    return records.withColumn(
        ARRIVAL_SEQ_COLUMN, expr("records_before + position")
    ).drop("records_before")


def scan_pages(
    source: PageSource, endpoint: str, years: Sequence[int], incomplete_table: Table
) -> DataFrame:
    """Return the expected pages of an endpoint's complete extracts, in arrival order.

    Like a paginating client, this reads page 1 of each extract and then only the pages within its
    reported page count. ``incomplete_table`` is overwritten with the excluded extracts.
    """
    responses = source([endpoint], years)
    extracts = responses.selectExpr(*EXTRACT_KEY, "1 AS page_number").distinct()
    first_page_attempts = parse_attempts(
        responses.filter("page_number = 1")
    ).unionByName(extracts, True)
    first_pages = materialize(answered_pages(first_page_attempts), "first-pages")

    last_pages = first_pages.filter("total_pages > 1").selectExpr(
        *EXTRACT_KEY, "total_pages AS last_page"
    )
    remaining_responses = lookup_join(
        responses.filter("page_number > 1"),
        last_pages,
        EXTRACT_KEY,
        ["page_id"],
        "inner",
    )
    remaining_pages = answered_pages(
        parse_attempts(remaining_responses.filter("page_number <= last_page"))
    )
    page_index = build_page_index(
        first_pages.unionByName(materialize(remaining_pages, "further-pages"))
    )

    status = extract_status(page_index, blocks=f"collect_set({_PAGE_BLOCK_EXPR})")
    pages = _join_extracts(
        page_index, status.filter("complete").select(*EXTRACT_KEY, "blocks")
    )
    ordered_pages, _ = run_concurrently(
        responses.sparkSession,
        lambda: with_record_offsets(pages),
        lambda: incomplete_table.replace(
            status.filter("NOT complete").drop("blocks", "complete")
        ),
    )
    return ordered_pages


def _join_extracts(pages: DataFrame, extracts: DataFrame) -> DataFrame:
    """Inner-join pages to their extracts, salting the join key with the page block to avoid skew."""
    salted_extracts = extracts.withColumn("block", explode("blocks")).drop("blocks")
    salted_pages = pages.withColumn("block", expr(_PAGE_BLOCK_EXPR))
    return salted_pages.join(salted_extracts, [*EXTRACT_KEY, "block"]).drop("block")
