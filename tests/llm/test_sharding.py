import random
from collections import defaultdict

from ledgerspark.llm.sharding import assign_shards, lookup_by_key, write_shards
from tests.compare import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, make_df


def reference_extendible_hashing(rows, limit):
    """Shard (id, bytes, address bits) rows one at a time using textbook extendible hashing."""
    buckets = {"": []}

    def insert(row):
        prefix = next(
            row[2][:depth] for depth in range(33) if row[2][:depth] in buckets
        )
        buckets[prefix].append(row)
        if (
            len(buckets[prefix]) > 1
            and sum(size for _, size, _ in buckets[prefix]) > limit
        ):
            buckets.update({f"{prefix}0": [], f"{prefix}1": []})
            for bucket_row in buckets.pop(prefix):
                insert(bucket_row)

    for row in rows:
        insert(row)
    return sorted(
        (row[0], f"b{prefix}") for prefix, bucket in buckets.items() for row in bucket
    )


def sizes_by_shard(sharded_df):
    sizes = defaultdict(list)
    for shard, size in collect_sorted_rows(sharded_df, "shard", "n_bytes"):
        sizes[shard].append(size)
    return sizes


def test_shards_match_reference_extendible_hashing(spark):
    rng = random.Random(1)
    docs = make_df(
        spark, ((n, "é" * rng.choice([0, 3, 20, 45, 80])) for n in range(400))
    )
    hash_bits = "lpad(bin(shiftrightunsigned(xxhash64(doc_id), 32)), 32, '0')"
    expected = reference_extendible_hashing(
        collect_sorted_rows(docs, "doc_id", "octet_length(text)", hash_bits), limit=100
    )
    assert collect_sorted_rows(assign_shards(docs, 100), "doc_id", "shard") == expected
    assert max(len(shard) for _, shard in expected) > 14


def test_hot_key_and_duplicate_rows_respect_size_limit(spark, as_if_large):
    rows = [(n, "x" * 10, "hot" if n < 100 else f"small {n // 4}") for n in range(200)]
    docs = make_df(
        spark,
        rows + [(7, "y" * 30, None)] * 50,
        "doc_id int, text string, source string",
    )
    sharded_df = assign_shards(docs, 100, key="source")
    sizes = sizes_by_shard(sharded_df)
    assert max(map(sum, sizes.values())) <= 100 and sum(map(len, sizes.values())) == 250
    assert (
        sharded_df.filter("source LIKE 'small%'")
        .select("source", "shard")
        .distinct()
        .count()
        == 25
    )


def test_edge_case_rows_round_trip_with_one_file_per_shard(spark, tmp_path):
    docs = corpus.with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS)).selectExpr(
        "*", "1 AS shard"
    )
    stored_df = write_shards(docs, str(tmp_path / "shards"), max_bytes=80)
    assert collect_sorted_rows(
        stored_df.drop("shard", "n_bytes")
    ) == collect_sorted_rows(docs.drop("shard"))
    sizes = sizes_by_shard(stored_df)
    assert all(
        sum(row_sizes) <= 80 or len(row_sizes) == 1 for row_sizes in sizes.values()
    )
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(sizes)


def test_lookup_reads_only_matching_shard(spark, tmp_path):
    docs = make_df(spark, ((doc_id, "some text") for doc_id in [*range(40), None]))
    stored_df = write_shards(docs, str(tmp_path / "shards"), max_bytes=50)
    target_partitions = {
        f"shard={row.shard}" for row in stored_df.collect() if row.doc_id in (7, None)
    }
    for file in tmp_path.glob("shards/*/*.parquet"):
        if file.parent.name not in target_partitions:
            file.write_bytes(b"damaged on purpose")
    for key in (7, None):
        assert collect_sorted_rows(lookup_by_key(stored_df, key), "doc_id") == [(key,)]


def test_write_shards_handles_empty_input(spark, tmp_path):
    assert write_shards(make_df(spark, []), str(tmp_path / "shards")).isEmpty()
