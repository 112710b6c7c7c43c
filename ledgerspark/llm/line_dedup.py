"""Corpus-wide exact and fuzzy line deduplication, keeping the first occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerspark.llm.deletion_join import blocking_keys, find_near_duplicate_lines
from ledgerspark.llm.documents import (
    document_key,
    let,
    shuffles_released,
    join_document_results,
    join_document_texts,
)
from ledgerspark.operators.frames import evaluate_once, aggregate_by
from ledgerspark.operators.joins import salted_join
from ledgerspark.runtime import materialize

_DIGEST_COLUMNS = ["hash_a", "hash_b"]


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_chars: int = 10,
    into: str = "removed_lines",
) -> DataFrame:
    """Remove from ``text`` every line within ``max_edits`` character edits of an earlier line.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls last), then by position in the
    text. The earlier line may itself be removed. The 0-based numbers of the removed lines are
    added as the array column named by ``into``. Blank lines are always kept, and lines shorter
    than ``min_chars`` only match exact duplicates.

    All rows are returned: null text stays null, and text with all its lines removed becomes empty.
    Texts that share an id are ordered by hash. Rows with the same id and text are treated as one
    document and get the same result. No Python runs on the executors.
    """
    if max_edits < 0:
        raise ValueError("The number of edits cannot be negative")
    keyed_docs = docs.select(
        evaluate_once(document=document_key(), lines=split("text", "\n"))
    )
    with shuffles_released(docs.sparkSession):
        lines = _explode_lines(keyed_docs)
        distinct_lines = materialize(
            _aggregate_by_digest(lines, max_edits, min_chars), "lines"
        )
        duplicate_digests = distinct_lines.filter("copies > 1").drop("keys")
        occurrences = salted_join(
            lines,
            duplicate_digests,
            _DIGEST_COLUMNS,
            ["place"],
            "inner",
            key_size="copies",
        )
        duplicates = occurrences.filter("place != first").select("place")
        if max_edits:
            candidates = materialize(
                _lookup_line_text(docs, _find_candidate_positions(distinct_lines)),
                "suspect-lines",
            )
            duplicates = duplicates.unionByName(
                find_near_duplicate_lines(candidates, max_edits)
            )
        removed_lines = materialize(
            _collect_line_numbers(duplicates, into), "removed-lines"
        )

    deduped_text = let(
        split("text", "\n"), lambda doc_lines: _remove_lines(doc_lines, col(into))
    )
    text = when(isnull(into), col("text")).otherwise(deduped_text)
    return join_document_results(docs, removed_lines).withColumns(
        {"text": text, into: coalesce(into, array())}
    )


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or only ASCII whitespace, or null for null input."""
    return ~text.rlike(r"\S")


def _explode_lines(keyed_docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its position and a 128-bit digest."""
    numbered_lines = keyed_docs.select(
        "document", posexplode("lines").alias("number", "line")
    )
    return numbered_lines.filter(~is_blank(col("line"))).select(
        struct("document", "number").alias("place"),
        "line",
        *(xxhash64(lit(name), "line").alias(name) for name in _DIGEST_COLUMNS),
    )


def _aggregate_by_digest(lines: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return each digest's first position, occurrence count and blocking keys, without the text."""
    length = col("length")
    keys = blocking_keys(col("line"), length, max_edits) if max_edits else array(lit(0))
    lines_with_length = lines.select("*", evaluate_once(length=F.length("line")))
    keyed_lines = lines_with_length.withColumn("keys", when(length >= min_chars, keys))
    return aggregate_by(
        keyed_lines,
        _DIGEST_COLUMNS,
        first="min(place)",
        copies="count(*)",
        keys="first(keys)",
    )


def _find_candidate_positions(distinct_lines: DataFrame) -> DataFrame:
    """Return the first positions of lines that share a blocking key, grouped by document."""
    keys = distinct_lines.selectExpr("first AS place", "explode(keys) AS key")
    shared_keys = aggregate_by(keys, ["key"], uses="count(*)").filter("uses > 1")
    candidates = salted_join(
        keys, shared_keys, ["key"], ["place"], "inner", key_size="uses"
    )
    return materialize(_collect_line_numbers(candidates, "numbers"), "suspect-places")


def _lookup_line_text(docs: DataFrame, positions: DataFrame) -> DataFrame:
    return (
        join_document_texts(positions, docs)
        .select("document", "numbers", evaluate_once(lines=split("text", "\n")))
        .selectExpr("document", "lines", "explode(numbers) AS number")
        .selectExpr("struct(document, number) AS place", "lines[number] AS line")
    )


def _collect_line_numbers(positions: DataFrame, output_col: str) -> DataFrame:
    line_numbers = sort_array(collect_set("place.number"))
    return positions.groupBy(col("place.document").alias("document")).agg(
        line_numbers.alias(output_col)
    )


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    remaining_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
    return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")
