"""Raw data profiling: column statistics, unparseable value patterns and duplicate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, posexplode, xxhash64

from ledgerspark.functions.names import quoted, sql_text
from ledgerspark.functions.parsing import strip_text
from ledgerspark.operators.cleaning import get_raw_fields, typed_rows, valid_rows
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.joins import lookup_join
from ledgerspark.runtime import materialize_with_metrics
from ledgerspark.statements import ARRIVAL_SEQ_COLUMN, FULL_KEY, Statement

_PARSED_COLUMNS = ("date", "fiscal_year", "amount")


def profile_fields(bronze: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts, max length and most frequent value per raw field.

    All fields are profiled in one scan, and each distinct value is evaluated only once.
    """
    fields = get_raw_fields(bronze)
    string_values = array(*(col(quoted(field)).cast("string") for field in fields))
    unpivoted_df = bronze.select(posexplode(string_values).alias("field", "value"))
    # Add a zero-count row per field so that an empty table still gets a profile.
    placeholder_df = bronze.sparkSession.range(len(fields), numPartitions=1).selectExpr(
        "int(id) AS field", "string(NULL) AS value", "0L AS rows"
    )
    value_counts_df = aggregate_by(
        unpivoted_df, ["field", "value"], rows="count(*)"
    ).unionByName(placeholder_df)
    profile_df = aggregate_by(
        value_counts_df.withColumn("stripped", strip_text("value")),
        ["field"],
        row_count="sum(rows)",
        null_count="sum(if(value IS NULL, rows, 0))",
        blank_count="sum(if(stripped = '', rows, 0))",
        distinct_count="count(value)",
        max_length="bigint(max(length(value)))",
        top_value="min_by(value, struct(-rows, value)) FILTER (WHERE value IS NOT NULL)",
        top_count="max(if(value IS NULL, 0, rows))",
    )
    field_literals = ", ".join(map(sql_text, fields))
    return profile_df.selectExpr(
        f"array({field_literals})[field] AS field_name", "* EXCEPT (field)"
    )


def unparsed_patterns(bronze: DataFrame, statement: Statement) -> DataFrame:
    """Group dates, years and amounts that parse to null by pattern, such as ``(9,9.9)``.

    In a pattern, ``9`` represents consecutive digits and ``a`` consecutive ASCII letters.
    """
    fields = {column: statement.fields[column] for column in _PARSED_COLUMNS}
    stack_args = ", ".join(
        f"{sql_text(field)}, if({column} IS NULL, {quoted(field)}, NULL)"
        for column, field in fields.items()
    )
    unparsed_df = (
        typed_rows(bronze, statement, _PARSED_COLUMNS, carry=list(fields.values()))
        .filter(" OR ".join(f"{column} IS NULL" for column in _PARSED_COLUMNS))
        .selectExpr(
            f"stack({len(fields)}, {stack_args}) AS (field_name, text)",
            ARRIVAL_SEQ_COLUMN,
            "_source",
        )
        .filter("text IS NOT NULL")
    )
    pattern_expr = "regexp_replace(regexp_replace(text, '[0-9]+', '9'), '[A-Za-z]+', 'a') AS pattern"
    return aggregate_by(
        unparsed_df,
        ["field_name", expr(pattern_expr)],
        row_count="count(*)",
        source_count="count(DISTINCT _source)",
        example=f"min_by(text, {ARRIVAL_SEQ_COLUMN})",
    )


def repeated_keys(bronze: DataFrame, statement: Statement) -> DataFrame:
    """Find duplicate non-null full keys among valid rows and flag conflicting amounts.

    Two distinct counts shuffle every row six times, and most keys are unique. To limit the
    shuffle, a first pass counts key hashes, and only rows with a duplicate hash are aggregated.
    """
    valid_df = valid_rows(bronze, statement).dropna(subset=list(FULL_KEY))
    hashed_df = valid_df.withColumn("hash", xxhash64(*FULL_KEY))
    duplicate_hashes_df = aggregate_by(hashed_df, ["hash"], rows="count(*)").filter(
        "rows > 1"
    )
    lookup_df, metrics = materialize_with_metrics(
        duplicate_hashes_df, "repeats", hashes="count(*)"
    )
    candidates_df = lookup_join(
        hashed_df,
        lookup_df,
        ["hash"],
        [ARRIVAL_SEQ_COLUMN],
        "inner",
        lookup_rows=metrics["hashes"],
        key_size="rows",
    )
    key_stats_df = aggregate_by(
        candidates_df,
        FULL_KEY,
        copies="count(*)",
        distinct_amounts="count(DISTINCT amount)",
        distinct_sources="count(DISTINCT _source)",
        first_amount=f"min_by(amount, {ARRIVAL_SEQ_COLUMN})",
        last_amount=f"max_by(amount, {ARRIVAL_SEQ_COLUMN})",
    )
    return key_stats_df.filter("copies > 1").selectExpr(
        "*", "distinct_amounts > 1 AS conflict"
    )
