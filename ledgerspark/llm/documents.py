"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size.
_MAX_BLOOM_FILTER_WORDS = 1 << 21


def document_key() -> Column:
    """Return a key that identifies and orders documents, even with null or duplicate ids.

    The key sorts by id with nulls last, then by text hash, and is never null. Rows with the same
    id and text have the same key.
    """
    return struct(
        isnull("doc_id").alias("no_id"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def held_out() -> Column:
    """Return true for the 20% of ids held out from model training, and for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``document`` key, onto ``docs``.

    Unmatched documents get nulls. Only duplicate rows can skew the join key, and adaptive query
    execution splits the skewed partitions of this join.
    """
    join_key = unique_column_name(docs, "document")
    results = results.withColumnRenamed("document", join_key)
    joined = docs.drop(*results.columns).join(
        results, document_key() == col(join_key), "left"
    )
    return joined.drop(join_key)


def join_document_texts(selected_docs: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` from ``docs`` onto a materialized table with unique ``document`` keys.

    A Bloom filter on the keys drops unneeded texts before the shuffle. Its false positive rate
    rises beyond a few tens of millions of keys, but the join discards any false positives.
    """
    num_words = min(selected_docs.count() // 4 + 1, _MAX_BLOOM_FILTER_WORDS)
    word_index = pmod(xxhash64("document"), lit(num_words)).alias("word")
    bitmask = expr(
        " | ".join(f"shiftleft(1L, hash(document, {seed}))" for seed in range(3))
    )
    bloom_filter = broadcast(
        selected_docs.groupBy(word_index).agg(bit_or(bitmask).alias("bits"))
    )
    keyed_docs = docs.select(document_key().alias("document"), "text").select(
        "*", word_index
    )
    candidates = keyed_docs.join(bloom_filter, "word").filter(
        bitmask.bitwiseAND(col("bits")) == bitmask
    )
    return (
        candidates.select("document", "text")
        .dropDuplicates(["document"])
        .join(selected_docs, "document")
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    temp_col = unique_column_name(docs, "result")
    docs = docs.withColumn(temp_col, struct_col)
    fields = docs.schema[temp_col].dataType.names
    return docs.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return transform(array(value), lambda bound: body(bound))[0]


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Delete each job's shuffle files when it ends instead of waiting for garbage collection.

    For an operator that materializes each step, peak disk usage is then that of the largest step
    rather than the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
