"""Write and load JSON responses in a landing directory, and quarantine invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from ledgerspark.runtime import materialize
from ledgerspark.sources.envelopes import (
    GOOD_VERDICT,
    MAX_TEXT_LENGTH,
    RESPONSE_SCHEMA,
    is_valid_response,
    parse_responses,
    record_count,
)
from ledgerspark.sources.tables import Table

# Preserve microseconds; the default JSON timestamp format truncates to milliseconds.
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def land_responses(responses: DataFrame, landing_dir: str) -> None:
    """Append responses as JSON Lines, storing each body as a raw string even if it is malformed."""
    responses.write.mode("append").options(**_JSON_OPTIONS).json(landing_dir)


def read_landed_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the response log from a landing directory."""
    reader = spark.read.options(
        **_JSON_OPTIONS, mode="FAILFAST", maxStringLen=MAX_TEXT_LENGTH
    )
    return reader.schema(RESPONSE_SCHEMA).json(landing_dir)


def validate_responses(responses: DataFrame, quarantine: Table) -> DataFrame:
    """Validate each response and overwrite ``quarantine`` with the raw invalid responses.

    Bodies are parsed in a single pass, and only invalid ones are shuffled and written.
    """
    parsed_responses = parse_responses(responses, skim=True).withColumns(
        {
            "record_count": record_count(),
            "body_length": expr("bigint(length(response_body))"),
            "response_body": when(~is_valid_response(), col("response_body")),
        }
    )
    validation_results = materialize(
        parsed_responses.drop("records").distinct(), "verdicts"
    )
    rejected_responses = validation_results.filter(col("verdict") != GOOD_VERDICT)
    quarantine.replace(rejected_responses.select(*responses.columns, "verdict"))
    return validation_results.select(
        "page_id", "verdict", "record_count", "total_pages", "body_length"
    )
