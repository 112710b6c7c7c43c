"""Incremental loads of a statement's entries from successive full extracts.

Each job diffs the extract against the target table, so reruns are idempotent. If the table is
partitioned by fiscal year, unchanged partitions are not rewritten.

Rows are stored and shuffled in series order, so that repeated series labels compress well.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerspark.incremental.merging import merge_changes
from ledgerspark.operators.cleaning import SERIES_ORDER, get_dated_rows, entries
from ledgerspark.operators.frames import align_by_key, union_all
from ledgerspark.sources.tables import Table
from ledgerspark.statements import (
    ARRIVAL_SEQ_COLUMN,
    AUDIT_COLUMNS,
    FULL_KEY,
    TYPED_COLUMNS,
    Statement,
)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def upsert_extract(
    table: Table, extract_df: DataFrame, statement: Statement, load: int
) -> None:
    """Upsert an extract: insert new entries, update corrected ones and soft-delete withdrawn ones.

    ``last_action`` records the latest extract's effect on each row: ``inserted``, ``updated``,
    ``unchanged``, ``withdrawn`` while the row is absent, or ``reinstated`` when it reappears.

    Args:
        load: The extract's strictly increasing sequence number, used to detect retries.
    """
    value_columns = ("amount", *AUDIT_COLUMNS)
    labels = {"load": load}
    if not (latest_version := table.latest()):
        entries_df = entries(extract_df, statement, ranged=True)
        initial_df = entries_df.selectExpr(
            *FULL_KEY, *value_columns, "'unchanged' AS last_action"
        )
        table.replace(initial_df, labels, ranged_by=SERIES_ORDER)
        return
    if latest_version.labels.get("load", 0) >= load:
        return

    target_df = table.read().selectExpr("*", f"0L AS {ARRIVAL_SEQ_COLUMN}")
    source_df = get_dated_rows(extract_df, statement)
    aligned_df = align_by_key(
        target_df, source_df, SERIES_ORDER, ARRIVAL_SEQ_COLUMN, ranged=True
    ).selectExpr(
        "*",
        """CASE WHEN new_amount IS NULL THEN 'withdrawn'
                WHEN old_amount IS NULL THEN 'inserted'
                WHEN old_last_action = 'withdrawn' THEN 'reinstated'
                WHEN old_amount = new_amount THEN 'unchanged' ELSE 'updated' END AS last_action""",
    )
    keep_old_values = "last_action IN ('withdrawn', 'unchanged')"
    changes_df = aligned_df.filter(
        f"NOT ({keep_old_values} AND last_action = old_last_action)"
    ).selectExpr(
        *FULL_KEY,
        *(
            f"if({keep_old_values}, old_{name}, new_{name}) AS {name}"
            for name in value_columns
        ),
        "last_action",
    )
    merge_changes(table, changes_df, SERIES_ORDER, labels=labels)


def init_scd2_history(
    table: Table, extract_df: DataFrame, statement: Statement
) -> None:
    """Initialize an SCD Type 2 history with each entry at version 1, valid from ingestion time."""
    table.replace(
        entries(extract_df, statement, ranged=True).selectExpr(
            *FULL_KEY,
            "1 AS version",
            "amount",
            "_ingested_at AS valid_from",
            "timestamp(NULL) AS valid_to",
        ),
        ranged_by=SERIES_ORDER,
    )


def update_scd2_history(
    table: Table, extract_df: DataFrame, statement: Statement, refreshed_at: datetime
) -> None:
    """Expire the versions that the extract corrects or withdraws, and insert one per new amount.

    A reinstated entry continues from its last version number.
    """
    history_df = table.read().selectExpr("*", f"-version AS {ARRIVAL_SEQ_COLUMN}")
    source_df = get_dated_rows(extract_df, statement)
    aligned_df = align_by_key(
        history_df, source_df, SERIES_ORDER, ARRIVAL_SEQ_COLUMN, ranged=True
    )
    changes_df = (
        aligned_df.selectExpr(
            "*", "if(old_valid_to IS NULL, old_amount, NULL) AS current_amount"
        )
        .filter("NOT current_amount <=> new_amount")
        .withColumn("now", lit(refreshed_at))
        .selectExpr(
            *FULL_KEY,
            """stack(2, old_version, current_amount, old_valid_from, now,
                        coalesce(old_version, 0) + 1, new_amount, now, NULL)
               AS (version, amount, valid_from, valid_to)""",
        )
    )
    merge_changes(
        table, changes_df.filter("amount IS NOT NULL"), [*SERIES_ORDER, "version"]
    )


def backfill_year(
    table: Table, extract_df: DataFrame, statement: Statement, year: int
) -> None:
    """Overwrite one fiscal year's entries from the extract, even if it has none for that year."""
    partition_df = table.spark.sql(
        f"SELECT {table.part_name} FROM VALUES ({year:d}L) AS t(fiscal_year)"
    )
    partitions = list(partition_df.first())
    other_years_df = table.read(parts=partitions).filter(f"fiscal_year != {year}")
    backfill_df = prepare_entries_for_storage(extract_df, statement).filter(
        f"fiscal_year = {year}"
    )
    table.replace_parts(
        other_years_df.unionByName(backfill_df), partitions, {"backfilled_year": year}
    )


def prepare_entries_for_storage(
    extract_df: DataFrame, statement: Statement
) -> DataFrame:
    """Return the entries without their arrival sequence, which is meaningless across extracts."""
    return entries(extract_df, statement).select(*TYPED_COLUMNS, *AUDIT_COLUMNS)


def get_latest_load_time(*extract_dfs: DataFrame) -> datetime:
    """Return the latest ``_ingested_at`` across the extracts, or the epoch if all are empty."""
    timestamps_df = union_all(
        extract_df.select("_ingested_at") for extract_df in extract_dfs
    )
    micros = timestamps_df.selectExpr("unix_micros(max(_ingested_at))").first()[0]
    return _EPOCH + timedelta(microseconds=micros or 0)
