"""Streaming jobs that process incoming API responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from ledgerspark.operators.frames import aggregate_by
from ledgerspark.runtime import materialize, materialize_with_metrics, run_concurrently
from ledgerspark.sources.envelopes import (
    is_valid_response,
    parse_responses,
    filter_rejected_responses,
    explode_records,
)
from ledgerspark.sources.pages import (
    EXTRACT_KEY,
    PAGE_KEY,
    answered_pages,
    parse_attempts,
    extract_status,
    build_page_index,
)
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.streaming.job import StreamJob
from ledgerspark.streaming.sinks import (
    NUM_BUCKETS,
    batch_labels,
    hash_partition_expr,
    merge_batch,
    is_batch_committed,
    upsert_batch,
)

# Partition into 90-day ranges, so new responses only affect the latest partition.
_FETCH_TIME_PARTITION_EXPR = "unix_seconds(fetched_at) div (90 * 86400)"


class BronzeRecordsJob(StreamJob):
    """Ingests each page's earliest valid response exactly once and quarantines invalid responses.

    Records are partitioned by batch. A narrow state table, hash-partitioned by extract into
    ``num_buckets``, tracks each page's accepted response and the batch that ingested it. If an
    earlier valid response arrives late, only the partition with the superseded records is
    rewritten.
    """

    def __init__(self, warehouse: Warehouse, num_buckets: int = NUM_BUCKETS) -> None:
        records_table = warehouse.table("bronze", "streamed_records", "_batch")
        super().__init__(warehouse, "bronze_records", records_table)
        self._answers = warehouse.table(
            "bronze", "streamed_answers", hash_partition_expr(EXTRACT_KEY, num_buckets)
        )
        self._quarantine = warehouse.table(
            "quarantine", "streamed_responses", _FETCH_TIME_PARTITION_EXPR
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_responses(batch_df).selectExpr(
            "* EXCEPT (response_body)",
            "if(total_pages IS NULL, response_body, NULL) response_body",
        )
        responses_df = materialize(parsed_df, "responses")
        rejected_df = filter_rejected_responses(responses_df).distinct()
        run_concurrently(
            self.spark,
            lambda: self._land(responses_df.filter(is_valid_response()), batch_id),
            lambda: upsert_batch(self._quarantine, rejected_df, ["page_id"], batch_id),
        )

    def read(self) -> DataFrame:
        """Return one row per record, with its page, ``position`` and all fields in ``record``."""
        return self.table.read().select(
            *PAGE_KEY, "position", "page_id", "fetched_at", "record"
        )

    def rejected(self) -> DataFrame:
        """Return one row per quarantined response, unmodified and with its rejection reason."""
        return self._quarantine.read()

    def _land(self, valid_df: DataFrame, batch_id: int) -> None:
        def select_earliest_responses(df: DataFrame) -> DataFrame:
            return aggregate_by(
                df,
                PAGE_KEY,
                page_id="min(page_id)",
                _batch="min_by(_batch, struct(page_id, _batch))",
                replaced_batch=f"max(nullif(_batch, {batch_id}))",
            )

        candidates_df = valid_df.selectExpr(
            *PAGE_KEY, "page_id", f"{batch_id}L AS _batch"
        )
        accepted_df = merge_batch(
            self._answers, candidates_df, select_earliest_responses, batch_id
        )
        if is_batch_committed(self.table, batch_id):
            return
        new_df, metrics = materialize_with_metrics(
            accepted_df.filter(f"_batch = {batch_id}"),
            "answers",
            stale="collect_set(replaced_batch)",
        )
        pages_df = valid_df.join(
            new_df.select("page_id", "_batch"), "page_id"
        ).dropDuplicates(["page_id"])
        records_df = explode_records(
            pages_df, *PAGE_KEY, "page_id", "fetched_at", "_batch"
        )
        if stale_parts := [str(stale_batch_id) for stale_batch_id in metrics["stale"]]:
            retained_df = self.table.read(parts=stale_parts).join(
                new_df, list(PAGE_KEY), "anti"
            )
            records_df = records_df.unionByName(retained_df)
        labels = batch_labels(self.table, batch_id)
        self.table.replace_parts(records_df, [*stale_parts, str(batch_id)], labels)


class ExtractProgressJob(StreamJob):
    """Tracks each extract's expected and received pages, and its start and completion times.

    Each page's accepted response so far is hash-partitioned by extract into ``num_buckets``, so a
    batch reads only the partitions that contain its extracts.
    """

    def __init__(self, warehouse: Warehouse, num_buckets: int = NUM_BUCKETS) -> None:
        partition_expr = hash_partition_expr(EXTRACT_KEY, num_buckets)
        status_table = warehouse.table("quality", "extract_status", partition_expr)
        super().__init__(warehouse, "extract_progress", status_table)
        self._pages = warehouse.table("bronze", "streamed_pages", partition_expr)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_attempts(stream_df).selectExpr("*", "fetched_at AS started_at")

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        aggregate_pages = partial(answered_pages, started_at="min(started_at)")
        pages_df = merge_batch(self._pages, batch_df, aggregate_pages, batch_id)
        status_df = extract_status(
            build_page_index(pages_df),
            started_at="min(started_at)",
            last_page_at="max(if(is_received, fetched_at, NULL))",
        ).selectExpr(
            "* EXCEPT (last_page_at, complete)",
            "if(complete, last_page_at, NULL) AS completed_at",
        )
        upsert_batch(self.table, status_df, EXTRACT_KEY, batch_id)
