"""Streaming jobs that process incoming Bronze rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from ledgerspark.functions.money import TOTAL_TYPE
from ledgerspark.functions.periods import trunc_to_month
from ledgerspark.operators.cleaning import (
    SERIES,
    get_dated_rows,
    is_valid,
    typed_rows,
    valid_rows,
    rename_statement_columns,
)
from ledgerspark.operators.frames import keep_first, aggregate_by
from ledgerspark.sources.tables import FISCAL_YEAR_PARTITION_EXPR
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.statements import (
    ACCEPTED_YEARS,
    ARRIVAL_SEQ_COLUMN,
    CASH_BALANCE,
    FULL_KEY,
    OUTLAYS,
    PERIOD_KEY,
    TYPED_COLUMNS,
    Statement,
)
from ledgerspark.streaming.job import StreamJob
from ledgerspark.streaming.sinks import (
    NUM_BUCKETS,
    hash_partition_expr,
    merge_batch,
    upsert_batch,
)

# Partition by month. Out-of-range dates share one partition so bad data can't add directories.
_MONTH_PARTITION_EXPR = (
    f"if(year(date) BETWEEN 1950 AND 2149, {trunc_to_month('date')}, NULL)"
)
_52_WEEK_PARTITION_EXPR = "unix_seconds(window_start) div (52 * 7 * 86400)"


class SilverDeduplicationJob(StreamJob):
    """Deduplicates a statement's valid rows, keeping the first per key and counting the rest.

    The state store holds the earliest row seen for each key. The output table is hash-partitioned
    by key into ``num_buckets`` partitions.
    """

    def __init__(
        self, warehouse: Warehouse, statement: Statement, num_buckets: int = NUM_BUCKETS
    ) -> None:
        name = f"streamed_{statement.name}"
        self._statement = statement
        self._keys = [statement.own_name(column) for column in statement.dedup_key]
        table = warehouse.table(
            "silver", name, hash_partition_expr(self._keys, num_buckets)
        )
        super().__init__(warehouse, name, table)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        statement = self._statement
        valid_df = valid_rows(stream_df, statement, statement.silver_columns)
        deduped_df = keep_first(
            valid_df,
            statement.dedup_key,
            ARRIVAL_SEQ_COLUMN,
            duplicate_drops="count(*) - 1",
        )
        return rename_statement_columns(deduped_df, statement)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_batch(self.table, batch_df, self._keys, batch_id)


class WeeklyQualityJob(StreamJob):
    """Counts invalid and out-of-range rows per source and ingestion week.

    Sets ``alert`` when they make up more than ``alert_percent`` percent of the rows.
    """

    def __init__(
        self, warehouse: Warehouse, statement: Statement, alert_percent: int = 5
    ) -> None:
        name = f"weekly_{statement.name}"
        super().__init__(
            warehouse, name, warehouse.table("quality", name, _52_WEEK_PARTITION_EXPR)
        )
        self._statement = statement
        self._alert_percent = alert_percent

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_expr = is_valid(self._statement)
        in_range_expr = "fiscal_year BETWEEN {} AND {}".format(*ACCEPTED_YEARS)
        # Windows align to the epoch (a Thursday), so offset them to start on Monday at 00:00 UTC.
        weekly_window = window("_ingested_at", "7 days", startTime="4 days")
        counts_df = aggregate_by(
            typed_rows(
                stream_df, self._statement, ("fiscal_year", *self._statement.required)
            ),
            [weekly_window, "_source"],
            row_count="count(*)",
            invalid_rows=f"count_if(NOT {valid_expr})",
            out_of_range_rows=f"count_if({valid_expr} AND NOT {in_range_expr})",
        )
        alert_expr = f"100 * (invalid_rows + out_of_range_rows) > {self._alert_percent} * row_count"
        return counts_df.selectExpr(
            "window.start AS window_start",
            "* EXCEPT (window)",
            f"{alert_expr} AS alert",
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_batch(self.table, batch_df, ["window_start", "_source"], batch_id)


class MonthlyOutlaysJob(StreamJob):
    """Maintains outlay totals and entry counts per period and account.

    The stream is stateless. Deduplicated entries are stored in a table partitioned by month, so
    duplicates are dropped however late they arrive. Each micro-batch is merged into the affected
    partitions, which are then re-aggregated.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        mart = warehouse.table(
            "marts", "streamed_monthly_outlays", FISCAL_YEAR_PARTITION_EXPR
        )
        super().__init__(warehouse, "monthly_outlays", mart)
        self._entries = warehouse.table(
            "silver", "streamed_outlay_entries", _MONTH_PARTITION_EXPR
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_dated_rows(stream_df, OUTLAYS).select(
            *TYPED_COLUMNS, ARRIVAL_SEQ_COLUMN
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        def deduplicate(df: DataFrame) -> DataFrame:
            return keep_first(df, FULL_KEY, ARRIVAL_SEQ_COLUMN)

        entries_df = merge_batch(
            self._entries, batch_df, deduplicate, batch_id
        ).selectExpr(
            "*",
            f"{trunc_to_month('date')} AS period_start_date",
            "category AS account_name",
        )
        keys = [*PERIOD_KEY, "account_name"]
        totals_df = aggregate_by(
            entries_df, keys, amount_total="sum(amount)", entry_count="count(*)"
        )
        upsert_batch(self.table, totals_df, keys, batch_id)


class LatestCashPositionsJob(StreamJob):
    """Maintains each cash line's latest position and movement, handling out-of-order reports.

    The table also stores each line's two latest ``readings``. Older readings cannot affect the
    result, so an update needs only those two and the new micro-batch. The table is
    hash-partitioned by cash line into ``num_buckets`` partitions.
    """

    def __init__(self, warehouse: Warehouse, num_buckets: int = NUM_BUCKETS) -> None:
        self._keys = [CASH_BALANCE.own_name(column) for column in SERIES]
        table = warehouse.table(
            "marts", "cash_positions", hash_partition_expr(self._keys, num_buckets)
        )
        super().__init__(warehouse, "cash_positions", table)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        readings_expr = f"array(struct(date, amount, {ARRIVAL_SEQ_COLUMN})) AS readings"
        reports_df = get_dated_rows(stream_df, CASH_BALANCE).selectExpr(
            *SERIES, readings_expr
        )
        return rename_statement_columns(reports_df, CASH_BALANCE)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(self.table, batch_df, self._positions, batch_id)

    def read(self) -> DataFrame:
        """Return each cash line's latest position and its movement since the previous reading."""
        return self.table.read().drop("readings")

    def _positions(self, df: DataFrame) -> DataFrame:
        reports_df = df.selectExpr(*self._keys, "inline(readings)")
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self._keys)} ORDER BY date DESC) AS age"
        ranked_df = keep_first(
            reports_df, [*self._keys, "date"], ARRIVAL_SEQ_COLUMN
        ).selectExpr("*", rank_expr)
        sorted_readings_expr = f"sort_array(collect_list(struct(date, amount, {ARRIVAL_SEQ_COLUMN})), false)"
        return aggregate_by(
            ranked_df.filter("age <= 2"), self._keys, readings=sorted_readings_expr
        ).selectExpr(
            *self._keys,
            "readings[0].date AS balance_date",
            "readings[0].amount AS position_amount",
            "get(readings, 1).date AS previous_date",
            f"CAST(position_amount - get(readings, 1).amount AS {TOTAL_TYPE}) AS movement",
            "readings",
        )
