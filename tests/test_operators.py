"""Tests for skew-resistant operators against brute-force reference implementations."""

from collections import Counter
from itertools import accumulate, combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from ledgerspark.errors import TooManyRowsError
from ledgerspark.operators.components import connected_components
from ledgerspark.operators.frames import (
    repartition_by_key_range,
    keep_first,
    align_by_key,
)
from ledgerspark.operators.joins import (
    ROWS_PER_TASK_CONF,
    fits_broadcast,
    lookup_join,
    salted_join,
)
from ledgerspark.operators.running import with_running_totals
from ledgerspark.operators.spellings import find_one_edit_links
from ledgerspark.operators.trees import SubtreeAggregator, resolve_roots
from ledgerspark.runtime import collect_bounded, map_concurrently, materialize
from tests.compare import collect_sorted_rows


def make_df(spark, **columns):
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def reference_connected_components(edges):
    """Map each node to the smallest node ID in its component, omitting self-mappings."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def reference_ancestors(node, parents):
    visited = {}
    while node in parents and node not in visited:
        visited[node] = None
        node = parents[node]
    return list(visited), node


@pytest.fixture(scope="module")
def parents():
    """Return a node-to-parent mapping that covers several graph shapes.

    Includes a 300-node chain, a star, an orphaned chain, a self-loop, and a long cycle with a
    longer chain leading into it.
    """
    ids = Random(5).sample(range(-1000, 1000), 700)
    parent_by_node = {node: ids[index - 1] for index, node in enumerate(ids)}
    parent_by_node |= {
        ids[0]: None,
        ids[400]: 5000,
        ids[440]: ids[440],
        ids[450]: ids[520],
    }
    return parent_by_node | {ids[300]: None} | dict.fromkeys(ids[301:400], ids[300])


def test_keep_first_preserves_nulls_in_first_row(spark):
    df = make_df(
        spark, key=[None, None, "a"], seq=[2, 1, 3], value=["later", None, "only"]
    )
    assert collect_sorted_rows(keep_first(df, ["key"], "seq")) == [
        ("a", 3, "only"),
        (None, 1, None),
    ]


def test_align_by_key_matches_null_keys(spark):
    old_df = make_df(spark, key=[None, "gone"], seq=[1, 2], value=[10, 20])
    new_df = make_df(spark, key=[None, None, "new"], seq=[9, 8, 7], value=[12, 11, 30])
    pairs = collect_sorted_rows(
        align_by_key(old_df, new_df, ["key"], "seq"), "key", "old_value", "new_value"
    )
    assert pairs == [("gone", 20, None), ("new", None, 30), (None, 10, 11)]


@pytest.mark.parametrize("key_size", [None, "count"])
def test_salted_join_distributes_hot_null_key_across_partitions(
    spark, configure, key_size
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    configure(ROWS_PER_TASK_CONF, 100)
    df = spark.range(12_000).selectExpr("id", "if(id % 2 = 0, NULL, id % 1000) AS key")
    joined_df = salted_join(
        df, df.groupBy("key").count(), ["key"], ["id"], key_size=key_size
    )
    actual = collect_sorted_rows(joined_df, "id", "count", "spark_partition_id()")
    assert [row[:2] for row in actual] == [
        (n, 12 if n % 2 else 6000) for n in range(12_000)
    ]
    assert max(Counter(row[2] for row in actual).values()) < 3000


@pytest.mark.parametrize("threshold", ["10MB", "1b"])
def test_lookup_join_returns_same_rows_when_broadcast_or_salted(
    spark, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    configure(ROWS_PER_TASK_CONF, 1)
    df = make_df(spark, id=[1, 2, 3, 4], key=[None, None, "a", "unknown"])
    lookup_df = make_df(spark, key=[None, "a", "a"], value=[10, 20, 30])
    actual = collect_sorted_rows(
        lookup_join(df, lookup_df, ["key"], ["id"]), "id", "value"
    )
    assert actual == [(1, 10), (2, 10), (3, 20), (3, 30), (4, None)]


def test_fits_broadcast_uses_uncompressed_size(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1MB")
    compressible_df = materialize(
        spark.range(200).select(lit("x" * 10_000).alias("text")), "test"
    )
    assert not fits_broadcast(compressible_df, row_count=200)
    assert fits_broadcast(compressible_df.limit(50))
    assert not fits_broadcast(spark.range(1), row_count=10**6)


def test_running_totals_accumulate_across_range_partitions(spark, as_if_large):
    rng = Random(1)
    values = [rng.randint(-50, 50) for _ in range(900)]
    df = make_df(
        spark, group=["hot"] * 800 + [None] * 100, seq=range(900), value=values
    )
    totals_df = with_running_totals(df, ["seq"], {"total": "value"}, ["group"])
    expected = [
        (t, sum(group))
        for group in (values[:800], values[800:])
        for t in accumulate(group)
    ]
    assert [
        row[1:] for row in collect_sorted_rows(totals_df, "seq", "total", "total_end")
    ] == expected


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(2)
    ids = rng.sample(range(-5000, 5000), 900)
    edges = list(zip(ids[:300], ids[1:301])) + [(9999, node) for node in ids[400:600]]
    edges += [(rng.choice(ids[600:]), rng.choice(ids[600:])) for _ in range(200)]
    a, b = zip(*edges, (7777, 7777))
    assert dict(
        collect_sorted_rows(connected_components(make_df(spark, a=a, b=b)))
    ) == reference_connected_components(edges)


def test_one_edit_links_preserve_components_without_false_positives(spark):
    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        positions = range(len(longer)) if len(longer) == len(shorter) + 1 else ()
        return any(longer[:pos] + longer[pos + 1 :] == shorter for pos in positions)

    rng = Random(3)
    words = {
        "".join(rng.choices("ab\U0001f600\n", k=rng.randint(4, 7))) for _ in range(500)
    }
    long_text = "".join(rng.choices("xyz", k=20_000))
    texts = [
        *sorted(words),
        "",
        "q",
        "uv",
        "vu",
        long_text,
        long_text[:-1],
        "w" + long_text[1:-1] + "w",
    ]
    pairs = combinations(enumerate(texts), 2)
    expected = {(i, j) for (i, a), (j, b) in pairs if is_one_edit_apart(a, b)}
    edges = collect_sorted_rows(
        find_one_edit_links(make_df(spark, node=range(len(texts)), text=texts))
    )
    assert {tuple(sorted(edge)) for edge in edges} <= expected
    assert reference_connected_components(edges) == reference_connected_components(
        expected
    )


def test_resolve_roots_identifies_roots_cycles_and_orphans(spark, parents):
    def build_expected_row(node):
        path, next_node = reference_ancestors(node, parents)
        if next_node is None:
            return node, "ok", path[-1], len(path) - 1
        return node, "cycle" if next_node in parents else "orphan", None, None

    edges_df = make_df(spark, node=parents, parent=parents.values())
    assert collect_sorted_rows(resolve_roots(edges_df)) == [
        build_expected_row(node) for node in sorted(parents)
    ]


def test_subtree_sums_count_each_node_once(spark, parents):
    node_amounts = {node: node % 17 for node in parents if node % 5}
    expected = Counter()
    for node, amount in node_amounts.items():
        for ancestor in reference_ancestors(node, parents)[0]:
            expected[ancestor, node % 2] += amount
    edges_df = make_df(spark, node=parents, parent=parents.values())
    amounts_df = make_df(
        spark,
        node=node_amounts,
        year=(node % 2 for node in node_amounts),
        amount=node_amounts.values(),
    )
    sums = collect_sorted_rows(
        SubtreeAggregator(edges_df).sums(amounts_df, ["year"]), "node", "year", "amount"
    )
    assert sums == sorted((*key, total) for key, total in expected.items())


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    (file,) = materialize(spark.range(1, numPartitions=1), "test").inputFiles()
    assert (checkpoint_dir or spark.sparkContext.getCheckpointDir()).removeprefix(
        "file:"
    ) in file


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(TooManyRowsError, match="more than 5 things"):
        collect_bounded(spark.range(6), 5, "things")


def test_concurrent_jobs_all_finish_before_an_error_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(
            spark, lambda n: finished.append(spark.range(6 // n).count()), [0, 2, 3]
        )
    assert sorted(finished) == [2, 3]


def test_range_partition_count_scales_to_bound_partition_size(spark, configure):
    configure("spark.sql.shuffle.partitions", 1)
    df = spark.range(1_800_000).selectExpr("id AS seq", "id DIV 2 AS key")
    partition_sizes_df = (
        repartition_by_key_range(df, ["key"], "seq")
        .groupBy(spark_partition_id())
        .count()
    )
    sizes = [size for (size,) in collect_sorted_rows(partition_sizes_df, "count")]
    assert sum(sizes) == 1_800_000
    assert max(sizes) < 700_000


def test_range_repartition_is_skipped_for_hot_key(spark, configure):
    configure(ROWS_PER_TASK_CONF, 1000)
    df = spark.range(20_000).selectExpr("id AS seq", "if(id % 2 = 0, NULL, id) AS key")
    assert repartition_by_key_range(df, ["key"], "seq") is df
