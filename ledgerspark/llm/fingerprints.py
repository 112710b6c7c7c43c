"""Document fingerprinting with closed syncmers, using only Spark SQL functions.

A k-mer is a ``k``-byte substring of UTF-8 encoded text. It is a closed syncmer if its first or last
s-mer (``s``-byte substring) has the smallest hash of all its s-mers (Edgar, "Syncmers are more
sensitive than minimizers for selecting conserved k-mers in biological sequences", 2021). Selection
depends only on the k-mer itself, so a passage yields the same anchors in any context. About
2 in ``k - s + 1`` k-mers are selected, with at least one in every ``2k - s - 1`` bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from ledgerspark.llm.documents import let, unique_column_name

K, S = 20, 4

# Texts are split into overlapping blocks of this many k-mers to bound the size of the hash arrays.
_BLOCK_SIZE = 1024


def anchors(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), k: int = K, s: int = S
) -> DataFrame:
    """Return one row per closed syncmer: ``keys``, 0-based byte ``position`` and ``anchor`` hash.

    A text too short to guarantee a syncmer gets a single anchor, the hash of the whole text. Null
    text is treated as empty. No shuffle is needed, and duplicate rows produce duplicate anchors.
    """
    if not 0 < s < k:
        raise ValueError("The inner length s must be between 1 and k - 1")
    temp_cols = (
        unique_column_name(docs, name)
        for name in ("data", "start", "short", "hashes", "at")
    )
    data_col, start_col, is_short_col, hashes_col, offset_col = temp_cols

    def last_kmer_offset(column: str) -> Column:
        return greatest(length(column) - k, lit(0))

    def hash_smers(block: Column) -> Column:
        starts = sequence(lit(1), greatest(length(block) - s + 1, lit(1)))
        return transform(starts, lambda start: F.hash(substring(block, start, s)))

    blocks = (
        docs.select(*keys, coalesce("text", lit("")).cast("binary").alias(data_col))
        .withColumn(
            start_col,
            explode(sequence(lit(0), last_kmer_offset(data_col), lit(_BLOCK_SIZE))),
        )
        .withColumn(is_short_col, length(data_col) < 2 * k - s - 1)
        .withColumn(
            data_col, substring(data_col, col(start_col) + 1, _BLOCK_SIZE + k - 1)
        )
        .withColumn(hashes_col, let(col(data_col), hash_smers))
    )
    smer_hashes = [
        col(hashes_col)[col(offset_col) + shift] for shift in range(k - s + 1)
    ]
    is_closed_syncmer = least(smer_hashes[0], smer_hashes[-1]) == least(*smer_hashes)
    kmer = when(col(is_short_col), col(data_col)).otherwise(
        substring(data_col, col(offset_col) + 1, k)
    )
    return (
        blocks.withColumn(
            offset_col, explode(sequence(lit(0), last_kmer_offset(data_col)))
        )
        .filter(
            when(col(is_short_col), col(offset_col) == 0).otherwise(is_closed_syncmer)
        )
        .select(
            *keys,
            (col(start_col) + col(offset_col)).alias("position"),
            xxhash64(kmer).alias("anchor"),
        )
    )


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), k: int = K, s: int = S
) -> DataFrame:
    """Group by ``keys`` and collect the sorted distinct anchors into ``fingerprint``.

    Fingerprints are never empty. ``keys`` should uniquely identify a text: rows with equal keys,
    including nulls, are merged into one fingerprint. Input already partitioned by one of the keys
    is not reshuffled.
    """
    distinct_anchors = sort_array(collect_set("anchor"))
    return (
        anchors(docs, keys, k, s)
        .groupBy(*keys)
        .agg(distinct_anchors.alias("fingerprint"))
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, from 0 to 1."""
    intersection_size = size(array_intersect(left, right))
    return intersection_size / (size(left) + size(right) - intersection_size)


def find_matching_spans(
    pairs: DataFrame, key: str, k: int = K, s: int = S
) -> DataFrame:
    """Find the spans of ``text`` that match ``other_text``. ``key`` must be unique per pair.

    All anchors in a copied passage are offset by the same number of bytes. Returns one row per pair
    and offset (``shift``), with the count of matching ``anchors`` and the byte range in ``text``
    from the ``start`` of the first to the ``end`` of the last. An anchor repeated in ``other_text``
    is matched to its first occurrence. Pairs with no common anchors produce no rows.
    """
    pairs = pairs.select(col(key).alias("pair"), "text", "other_text")
    text_anchors = anchors(
        pairs.withColumn("size", octet_length("text")), ["pair", "size"], k, s
    )
    other_anchors = (
        anchors(pairs.withColumn("text", col("other_text")), ["pair"], k, s)
        .groupBy("pair", "anchor")
        .agg(F.min("position").alias("other_position"))
    )
    return (
        text_anchors.filter("size > 0")
        .join(other_anchors, ["pair", "anchor"])
        .groupBy(col("pair").alias(key), expr("other_position - position AS shift"))
        .agg(
            count("*").alias("anchors"),
            F.min("position").alias("start"),
            F.max(least(col("position") + k, col("size"))).alias("end"),
        )
    )
