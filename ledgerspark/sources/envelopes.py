"""The JSON envelope of one API page: ``{"data": [records], "meta": {"total-pages": n}}``.

Everything is parsed in the JVM. A record is a map from field name to text, so no field has to be
known beforehand, and a broken response gets a verdict instead of failing the job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    expr,
    lit,
    map_keys,
    posexplode,
    struct,
    transform,
    try_element_at,
)

from ledgerspark.functions.parsing import parse_whole_number
from ledgerspark.operators.frames import evaluate_once

# One row per request attempt. ``http_status`` is null after a timeout.
RESPONSE_SCHEMA = (
    "page_id bigint, source_name string, endpoint string, request_year int, page_number int, "
    "fetched_at timestamp, http_status int, response_body string"
)

GOOD_VERDICT = "good"

# Maximum JVM string length. The JSON parser's default limit is 20 million characters.
MAX_TEXT_LENGTH = 2**31 - 1

# Key of the sentinel appended to a body during parsing. Random, so no response can contain it.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"

_DATA_SCHEMA = f"data: array<map<string, string>>, {_END_SENTINEL}: string"
_PRUNED_DATA_SCHEMA = (
    f"data: array<struct<{_END_SENTINEL}: string>>, {_END_SENTINEL}: string"
)
_META_SCHEMA = "meta: struct<`total-pages`: string>"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    f"'maxStringLen', '{MAX_TEXT_LENGTH}', 'columnNameOfCorruptRecord', 'mismatch')"
)


def parse_responses(responses: DataFrame, skim: bool = False) -> DataFrame:
    """Add a ``verdict`` to each response, plus ``records`` and ``total_pages`` if it is valid.

    The verdict is the first match among ``no_response``, ``http_error``, ``bad_json`` (not exactly
    one JSON object), ``no_data`` (no array of objects), ``no_page_count`` and ``good``. Valid
    bodies are parsed once; only invalid ones are reparsed to classify the error.

    Args:
        skim: Validate and count the records without decoding their fields, which is faster.
    """
    data_schema = _PRUNED_DATA_SCHEMA if skim else _DATA_SCHEMA
    envelope = expr(
        f"if(http_status = 200, {_parse_body(f'struct<{data_schema}, {_META_SCHEMA}>')}, NULL)"
    )
    parsed_responses = responses.select("*", evaluate_once(_page=envelope)).withColumns(
        {"_data": col("_page.data"), "_total": expr("_page.meta.`total-pages`")}
    )
    verdict_expr = f"""CASE
        WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status != 200 THEN 'http_error'
        WHEN _good THEN '{GOOD_VERDICT}'
        WHEN {_parse_body("map<string, string>")} IS NULL THEN 'bad_json'
        WHEN {_all_objects(_parse_body(f"struct<{data_schema}>") + ".data")} THEN 'no_page_count'
        ELSE 'no_data' END"""
    return (
        parsed_responses.withColumn("_total", parse_whole_number("_total"))
        .withColumn("_good", expr(f"_total >= 0 AND {_all_objects('_data')}"))
        .select(
            *responses.columns,
            expr(verdict_expr).alias("verdict"),
            expr("if(_good, _data, NULL) AS records"),
            expr("if(_good, _total, NULL) AS total_pages"),
        )
    )


def is_valid_response() -> Column:
    """Return a predicate for valid parsed responses. Cheaper than evaluating ``verdict``."""
    return expr("total_pages IS NOT NULL")


def filter_rejected_responses(parsed_responses: DataFrame) -> DataFrame:
    """Return the invalid responses with their original columns and ``verdict``."""
    return parsed_responses.filter(~is_valid_response()).drop("records", "total_pages")


def explode_records(pages: DataFrame, *columns: str | Column) -> DataFrame:
    """Explode parsed pages into rows of ``columns``, a zero-based ``position`` and ``record``."""
    return pages.select(*columns, posexplode("records").alias("position", "record"))


def record_field(name: str) -> Column:
    """Return a field of ``record`` as a raw string, or null if it is missing or JSON null."""
    return try_element_at("record", lit(name))


def record_count() -> Column:
    """Return the number of records in a parsed response, or null if the response is invalid."""
    return expr("bigint(array_size(records))")


def field_names() -> Column:
    """Return the distinct field names across a parsed response's records."""
    return expr(
        "array_distinct(flatten(transform(records, record -> map_keys(record))))"
    )


def field_counts() -> Column:
    """Count the records in a parsed response where each field is present and where it is non-null."""

    def count_field(name: Column) -> Column:
        present = F.filter(
            "records", lambda record: array_contains(map_keys(record), name)
        )
        non_null = F.filter(
            "records", lambda record: try_element_at(record, name).isNotNull()
        )
        return struct(
            name.alias("name"),
            array_size(present).alias("present"),
            array_size(non_null).alias("filled"),
        )

    return transform(field_names(), count_field)


def _parse_body(data_type: str) -> str:
    """Build SQL that parses the body, yielding null unless it is exactly one ``data_type`` value.

    ``from_json`` ignores anything after the first JSON value. To detect trailing content, the body
    is wrapped in an array with a sentinel, which comes second only if the body is a single value.
    """
    wrapped_expr = (
        f"""concat('{{"body": [', response_body, ', {{"{_END_SENTINEL}": ""}}]}}')"""
    )
    parsed_expr = f"from_json({wrapped_expr}, 'body array<{data_type}>, mismatch string', {_STRICT_JSON_OPTIONS})"
    is_valid_expr = (
        f"json.mismatch IS NULL AND get(json.body, 1).{_END_SENTINEL} IS NOT NULL"
    )
    return f"transform(array({parsed_expr}), json -> if({is_valid_expr}, get(json.body, 0), NULL))[0]"


def _all_objects(array_expr: str) -> str:
    return f"forall({array_expr}, element -> element IS NOT NULL)"
