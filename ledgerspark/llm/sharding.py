"""Size-bounded sharding with extendible hashing (Fagin et al., 1979).

Each row has a hash address, and a bucket holds all addresses with a given prefix. Starting from a
single bucket, a bucket splits on its next bit only when it exceeds the size limit. As the corpus
grows, a row therefore moves only if its own bucket splits.

A bucket's id is its prefix with a leading 1 bit. The directory mapping prefixes to buckets has
multiple levels, each covering only the buckets that split beyond the previous level.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    expr,
    floor,
    left,
    lit,
    lpad,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    substring,
    substring_index,
    xxhash64,
)

from ledgerspark.functions.names import quoted
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.joins import lookup_join
from ledgerspark.runtime import materialize, materialize_with_metrics

SHARD_BYTES = 16 << 20

_KEY_BITS, _ROW_BITS = 32, 30
_ADDRESS_BITS = _KEY_BITS + _ROW_BITS


def assign_shards(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Add each row's UTF-8 text size as ``n_bytes`` and its shard name as ``shard``.

    A shard name is ``b`` followed by the bits of its prefix. The high bits of an address are a
    hash of ``key``, so rows with the same key, including null, are colocated as long as they fit.
    The low bits are a hash of the id and text, so oversized keys can also be split. Duplicate
    rows share an address and overflow into shards with suffixed names.

    No shard exceeds ``max_bytes`` unless it holds a single oversized document. Null text counts
    as 0 bytes.
    """
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte")
    columns = docs.drop("n_bytes", "shard").columns
    rows = docs.select(
        struct(*map(quoted, columns)).alias("row"),
        _hash_address(key).alias("address"),
        expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
    )
    bucketed = rows.selectExpr(
        "*", "bigint(NULL) AS bucket", "bigint(NULL) AS capacity"
    )
    any_overflow = False
    for depth, level, has_overflow in _iter_directory_levels(
        rows.drop("row"), max_bytes
    ):
        any_overflow |= has_overflow
        bucketed = lookup_join(
            _assign_slots(bucketed, depth), level, ["slot"], ["address"]
        ).selectExpr(
            *rows.columns,
            "nvl(bucket, node) AS bucket",
            "nvl(capacity, fitting) AS capacity",
        )

    shard_name = concat(lit("b"), substring(F.bin("bucket"), 2, _ADDRESS_BITS))
    sharded = bucketed.withColumn("shard", shard_name)
    if any_overflow:
        overflow_rows = _split_overflow_buckets(sharded.filter("capacity IS NOT NULL"))
        sharded = sharded.filter("capacity IS NULL").unionByName(overflow_rows)
    return sharded.select("row.*", "n_bytes", "shard")


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Write one Parquet file per ``shard=<name>`` partition to a new directory and read it back."""
    sharded = assign_shards(docs, max_bytes, key)
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def lookup_by_key(shards: DataFrame, value: object, key: str = "doc_id") -> DataFrame:
    """Look up a key in stored shards, pruning partitions whose prefix does not match its hash."""
    value = lit(value).cast(shards.schema[key].dataType)
    address = concat(lit("b"), lpad(F.bin(_hash_key(value)), _KEY_BITS, "0"))
    prefix = left(substring_index("shard", "-", 1), lit(_KEY_BITS + 1))
    return shards.filter(
        address.startswith(prefix) & col(quoted(key)).eqNullSafe(value)
    )


def _hash_key(value: Column) -> Column:
    return shiftrightunsigned(xxhash64(value), 64 - _KEY_BITS)


def _hash_address(key: str) -> Column:
    key_hash = _hash_key(col(quoted(key)))
    row_hash = shiftrightunsigned(xxhash64("text", "doc_id", lit(0)), 64 - _ROW_BITS)
    return lit(1 << _ADDRESS_BITS) + shiftleft(key_hash, _ROW_BITS) + row_hash


def _assign_slots(rows: DataFrame, depth: int) -> DataFrame:
    return rows.withColumn("slot", shiftright("address", _ADDRESS_BITS - depth))


def _iter_directory_levels(
    rows: DataFrame, max_bytes: int
) -> Iterator[tuple[int, DataFrame, bool]]:
    """Yield each level's depth, its slot-to-bucket mapping, and whether any bucket overflows."""
    rows, metrics = materialize_with_metrics(
        rows, "addresses", unplaced="coalesce(sum(n_bytes), 0)"
    )
    depth = 0
    while True:
        # Use four to eight slots per full shard, so one level is almost always enough.
        depth = min(
            depth + (metrics["unplaced"] // max_bytes).bit_length() + 2, _ADDRESS_BITS
        )
        level, metrics = materialize_with_metrics(
            _build_directory_level(_assign_slots(rows, depth), depth, max_bytes),
            "directory",
            unplaced="sum(if(node IS NULL, n_bytes, 0))",
            shared_bits="min(if(node IS NULL, shared_bits, NULL))",
            overflows="count(fitting)",
        )
        yield depth, level.select("slot", "node", "fitting"), metrics["overflows"] > 0
        if not metrics["unplaced"]:
            return
        oversized = level.filter("node IS NULL").select("slot")
        unassigned = lookup_join(
            _assign_slots(rows, depth), oversized, ["slot"], ["address"], "inner"
        )
        rows = materialize(
            unassigned.selectExpr("address", "n_bytes", "slot AS root"), "addresses"
        )
        depth = metrics["shared_bits"]


def _build_directory_level(rows: DataFrame, depth: int, max_bytes: int) -> DataFrame:
    """Map each occupied slot to ``node``, its shortest prefix that needs no split, or to null.

    For an oversized bucket with a single address, ``fitting`` is the maximum rows per shard.
    """
    slots = aggregate_by(
        rows,
        ["slot"],
        root="min(root)" if "root" in rows.columns else "min(1L)",
        n_bytes="sum(n_bytes)",
        low="min(address)",
        high="max(address)",
        fitting=f"""if(sum(n_bytes) > {max_bytes} AND count(*) > 1 AND min(address) = max(address),
            greatest({max_bytes} div max(n_bytes), 1), NULL)""",
    )
    slots = materialize(slots, "slots")
    prefixes = (
        slots.withColumn("dropped", explode(sequence(lit(0), lit(depth))))
        .withColumn("node", expr("shiftright(slot, dropped)"))
        .filter("node >= root")
    )
    unsplit_prefixes = aggregate_by(
        prefixes, ["node"], stays=f"sum(n_bytes) <= {max_bytes} OR min(low) = max(high)"
    ).filter("stays")
    buckets = aggregate_by(
        prefixes.join(unsplit_prefixes, "node"), ["slot"], node="min(node)"
    )
    shared_bits = expr(f"{_ADDRESS_BITS} - length(bin(low ^ high))")
    return slots.join(buckets, "slot", "left").withColumn("shared_bits", shared_bits)


def _split_overflow_buckets(rows: DataFrame) -> DataFrame:
    """Split single-address buckets into shards by row number within each input partition."""
    rows = rows.withColumn("origin", spark_partition_id())
    row_index = (
        row_number().over(Window.partitionBy("bucket", "origin").orderBy("n_bytes")) - 1
    )
    shard_name = concat_ws("-", "shard", "origin", floor(row_index / col("capacity")))
    return rows.withColumn("shard", shard_name).drop("origin")
