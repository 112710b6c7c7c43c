"""Near-duplicate detection with an exact Jaccard self-join on word shingles.

Count-vector R-trees (``count_tree``) find and verify similar pairs, called *links*. A single tree
cannot hold a corpus and prunes poorly on unrelated texts, so Spark first partitions the join into
tiles without losing any links:

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Nodes with too many globally unique tokens cannot reach the threshold and are filtered out.
3. Similar sets share one of their rarest tokens (prefix filtering). Each prefix token assigns its
   node to a *block*, keyed by the lowest node id containing that token.
4. Nodes of equal size that differ only in globally unique tokens have the same links, so each such
   equivalence class is reduced to one *representative*. This keeps the join cheap even when one
   template accounts for a third of the corpus.
5. In a block too large for one task, the nodes close to the most typical node form a *core* and
   are linked without pairwise comparison.
6. Each block is hash-partitioned into chunks of bounded size, and each pair of chunks is a *tile*.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnull,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from ledgerspark.functions.names import quoted
from ledgerspark.llm.count_tree import TILE_RESULT_SCHEMA, join_tile
from ledgerspark.llm.documents import (
    document_key,
    shuffles_released,
    unique_column_name,
    join_document_results,
    join_document_texts,
)
from ledgerspark.llm.shingles import shingle_set
from ledgerspark.operators.components import connected_components
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.joins import salted_join
from ledgerspark.runtime import materialize

# Fixed overhead per set in a tile, measured in tokens. This bounds the number of sets in a chunk.
_SET_COST = 256

_EQUIVALENCE_KEY = ["twin_a", "twin_b"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Attributes:
        width: Number of words per shingle; see ``shingle_set``.
        percent: Minimum Jaccard similarity for two sets to be linked, as a percentage.
        chunk_tokens: Approximate number of tokens per chunk. A task holds two chunks at a time.
            Does not affect results.
    """

    width: int = 5
    percent: int = 80
    chunk_tokens: int = 500_000

    def __post_init__(self) -> None:
        if min(self.width, self.percent, self.chunk_tokens) < 1 or self.percent > 100:
            raise ValueError(
                "Sizes must be positive, and the similarity from 1 to 100 percent"
            )


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``n_links`` counts
    the other rows it links to directly. Null texts and texts without words have no links. Rows
    with duplicate ids, and fully duplicated rows, count as separate documents. ``component_id``
    is null only if every id in the component is null. Extra input columns are ignored.

    Args:
        count_links: Whether to compute ``n_links``. Disabling it allows larger cores, which makes
            very large groups cheaper to process.
    """
    with shuffles_released(docs.sparkSession):
        rows = _assign_groups(docs, config, count_links)
    return rows.selectExpr(
        "document.doc_id",
        "size AS n_shingles",
        "coalesce(first, document).doc_id AS component_id",
        *["coalesce(links, 0) AS n_links"] * count_links,
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``.

    Ties are broken by the lowest text hash, then the lowest row hash. Columns are unchanged.
    """
    canonical_col = unique_column_name(docs, "first")
    with shuffles_released(docs.sparkSession):
        rows = _assign_groups(docs, config, count_links=False).filter(
            "first IS NOT NULL"
        )
        assignments = rows.select(
            "document", col("first").alias(canonical_col)
        ).distinct()
        annotated = join_document_results(
            docs, materialize(assignments, "grouped-documents")
        )
    row = struct(*map(quoted, docs.columns))
    canonical_rows = (
        annotated.filter(col(canonical_col) == document_key())
        .groupBy(col(canonical_col).alias("document"))
        .agg(min_by(row, xxhash64(to_json(row))).alias("row"))
    )
    return (
        annotated.filter(isnull(canonical_col))
        .drop(canonical_col)
        .unionByName(canonical_rows.select("row.*"))
    )


def _assign_groups(
    docs: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each row's ``document`` key and shingle set ``size``.

    Linked rows also get their link count as ``links`` and their group's lowest key as ``first``.
    """
    # Sample twice the fraction of globally unique tokens at which a set is filtered out.
    sample_fraction = 2 * (101 - config.percent) / 100
    shingled = docs.select(
        document_key().alias("document"),
        shingle_set("text", config.width, sample_fraction).alias("set"),
    )
    rows = materialize(
        shingled.selectExpr(
            "monotonically_increasing_id() AS row", "document", "set.*"
        ),
        "sets",
    )
    distinct_sets = aggregate_by(
        rows.filter("size > 0"),
        ["digest", "size"],
        node="min(row)",
        document="min(document)",
        copies="count(*)",
    )
    nodes = materialize(
        _filter_candidates(distinct_sets, rows, config.percent), "nodes"
    )
    members = _build_block_members(docs, nodes, config)
    representatives = _select_representatives(members, config.percent)
    cores = _find_cores(representatives, config, count_links)
    percent = config.percent
    tiles = _assign_tiles(representatives, cores, config.chunk_tokens).groupBy(
        "block", "low", "high"
    )
    tile_links = tiles.applyInArrow(
        lambda tile: join_tile(tile, percent), TILE_RESULT_SCHEMA
    )
    links = materialize(tile_links.unionByName(_build_core_links(cores)), "links")
    groups = _resolve_components(
        nodes, _expand_representative_links(members, representatives, links), links
    )
    projected = rows.select("row", "document", "size", "digest")
    # Empty sets bypass the join: their join key (digest) is null, and there may be many of them.
    non_empty = salted_join(
        projected.filter("size > 0"), groups, ["digest"], ["row"], key_size="copies"
    )
    return non_empty.unionByName(projected.filter("size = 0"), allowMissingColumns=True)


def _filter_candidates(nodes: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Keep nodes that could reach the threshold, based on the token sample in ``rows``."""
    occurrences = rows.selectExpr("row", "explode(tokens) AS token")
    unique_tokens = aggregate_by(
        occurrences, ["token"], node="min(row)", uses="count(*)"
    ).filter("uses = 1")
    with_counts = nodes.join(
        aggregate_by(unique_tokens, ["node"], own="count(*)"), "node", "left"
    )
    return with_counts.filter(
        f"100 * (size - coalesce(own, 0)) >= {percent} * size"
    ).drop("own")


def _build_block_members(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign nodes to ``blocks`` by prefix filtering, keeping the ``tokens`` other nodes share."""
    tokens = shingle_set("text", config.width)["tokens"].alias("tokens")
    sets = materialize(
        join_document_texts(nodes, docs).select("node", "size", "copies", tokens),
        "tokens",
    )

    occurrences = sets.selectExpr("node", "explode(tokens) AS token")
    token_counts = aggregate_by(
        occurrences, ["token"], uses="count(*)", block="min(node)"
    )
    shared_tokens = materialize(token_counts.filter("uses > 1"), "shared-tokens")
    ranked = aggregate_by(
        salted_join(
            occurrences, shared_tokens, ["token"], ["node"], "inner", key_size="uses"
        ),
        ["node"],
        ranked="sort_array(collect_list(struct(uses, block, token)))",
        total_uses="sum(uses)",
    )
    prefix_length = f"size(ranked) - int(({config.percent} * size + 99) div 100) + 1"
    members = (
        ranked.join(sets.drop("tokens"), "node")
        .filter(f"{prefix_length} > 0")
        .selectExpr(
            "node",
            "size",
            "copies",
            "ranked.token AS tokens",
            f"array_distinct(slice(ranked.block, 1, {prefix_length})) AS blocks",
            f"size(ranked) + {_SET_COST} AS cost",
            "total_uses / size AS typicality",
            *(
                f"xxhash64('{name}', size, ranked.token) AS {name}"
                for name in _EQUIVALENCE_KEY
            ),
        )
    )
    return materialize(members, "members")


def _select_representatives(members: DataFrame, percent: int) -> DataFrame:
    """Select one representative per equivalence class.

    ``twins`` counts the class's nodes, ``copies`` counts its documents, and ``mutual`` indicates
    whether its nodes link to each other.
    """
    first_aggs = {
        name: f"first({name})"
        for name in ("size", "tokens", "blocks", "cost", "typicality")
    }
    representatives = aggregate_by(
        members,
        _EQUIVALENCE_KEY,
        node="min(node)",
        copies="sum(copies)",
        twins="count(*)",
        **first_aggs,
    )
    mutual_expr = (
        f"100L * size(tokens) >= {percent} * (2 * size - size(tokens)) AS mutual"
    )
    return materialize(representatives.selectExpr("*", mutual_expr), "stand-ins")


def _expand_representative_links(
    members: DataFrame, representatives: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each linked member's representative (``root``) and ``links`` to other nodes' rows."""
    totals = representatives.join(
        aggregate_by(links, ["node"], outside="sum(links)"), "node", "left"
    )
    linked = totals.filter("outside > 0 OR mutual").selectExpr(
        *_EQUIVALENCE_KEY,
        "twins",
        "mutual",
        "outside",
        "node AS root",
        "copies AS documents",
    )
    joined = salted_join(
        members, linked, _EQUIVALENCE_KEY, ["node"], "inner", key_size="twins"
    )
    link_count_expr = (
        "coalesce(outside, 0) + if(mutual, documents - copies, 0) AS links"
    )
    return materialize(joined.selectExpr("node", "root", link_count_expr), "twin-links")


def _find_cores(
    members: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each ``node`` close to ``core``, the most typical node of its largest oversized block.

    For connectivity, a core's nodes only need to link to that centre. Counting links requires
    every pair to be linked, so each node must overlap the centre enough to guarantee that any two
    nodes meet the similarity threshold.
    """
    memberships = members.selectExpr(
        "node", "cost", "typicality", "explode(blocks) AS block"
    )
    blocks = aggregate_by(
        memberships,
        ["block"],
        load="sum(cost)",
        nodes="count(*)",
        core="max_by(node, struct(typicality, node))",
    )
    large_blocks = materialize(
        blocks.filter(f"load > {config.chunk_tokens}"), "large-blocks"
    )
    candidates = salted_join(
        memberships, large_blocks, ["block"], ["node"], "inner", key_size="nodes"
    )
    assignments = aggregate_by(
        candidates, ["node"], core="max_by(core, struct(load, block))"
    )
    centres = aggregate_by(large_blocks, ["core"], nodes="sum(nodes)").join(
        members.selectExpr(
            "node AS core", "size AS core_size", "tokens AS core_tokens"
        ),
        "core",
    )
    pairs = salted_join(
        members.join(assignments, "node"),
        centres,
        ["core"],
        ["node"],
        "inner",
        key_size="nodes",
    )
    percent = config.percent
    overlap = "bigint(size(array_intersect(tokens, core_tokens)))"
    if count_links:
        in_core = f"{100 + percent} * (2 * {overlap} - size(core_tokens)) >= {2 * percent} * size"
    else:
        in_core = f"node = core OR {100 + percent} * {overlap} >= {percent} * (size + core_size)"
    return materialize(pairs.filter(in_core).select("node", "copies", "core"), "cores")


def _build_core_links(cores: DataFrame) -> DataFrame:
    totals = aggregate_by(
        cores, ["core"], documents="sum(copies)", nodes="count(*)", root="min(node)"
    )
    joined = salted_join(cores, totals, ["core"], ["node"], "inner", key_size="nodes")
    return joined.selectExpr("node", "root", "documents - copies AS links")


def _assign_tiles(members: DataFrame, cores: DataFrame, chunk_tokens: int) -> DataFrame:
    """Return one row per node and tile.

    A block's largest core goes into *inner* chunks, which are never paired with each other.
    """
    memberships = (
        members.join(cores.select("node", "core"), "node", "left")
        .withColumn("core", expr("coalesce(core, -1 - node)"))
        .withColumn("block", explode("blocks"))
    )
    core_stats = aggregate_by(
        memberships.withColumn("core", expr("greatest(core, -1)")),
        ["block", "core"],
        load="sum(cost)",
        nodes="count(*)",
    )
    inner_load = "max(if(core < 0, 0, load))"
    blocks = aggregate_by(
        core_stats,
        ["block"],
        nodes="sum(nodes)",
        main="max_by(core, struct(load, core)) FILTER (WHERE core >= 0)",
        inner_chunks=f"ceil({inner_load} / {chunk_tokens})",
        outer_chunks=f"ceil((sum(load) - {inner_load}) / {chunk_tokens})",
    )
    blocks = materialize(blocks.filter("nodes > 1 AND outer_chunks > 0"), "blocks")
    chunk_id = """if(core = main,
        outer_chunks + pmod(xxhash64(node), inner_chunks), pmod(xxhash64(node), outer_chunks))"""
    paired_chunk_ids = (
        "sequence(0L, outer_chunks + if(core = main, 0, inner_chunks) - 1)"
    )
    return (
        salted_join(memberships, blocks, ["block"], ["node"], "inner", key_size="nodes")
        .selectExpr(
            "*", f"{chunk_id} AS chunk", f"explode({paired_chunk_ids}) AS partner"
        )
        .selectExpr(
            *("block", "node", "size", "copies", "core", "chunk", "tokens"),
            "filter(blocks, other -> other <= block) AS blocks",
            "least(chunk, partner) AS low",
            "greatest(chunk, partner) AS high",
        )
    )


def _resolve_components(
    nodes: DataFrame, member_links: DataFrame, links: DataFrame
) -> DataFrame:
    """Return ``links`` and the component's ``first`` key for each duplicated or linked digest."""
    components = connected_components(
        links.unionByName(member_links).selectExpr("node AS a", "root AS b")
    )
    linked = (
        nodes.join(member_links, "node", "left")
        .join(components, "node", "left")
        .selectExpr(
            *("node", "digest", "document", "copies"),
            "coalesce(links, 0) + copies - 1 AS links",
            "coalesce(component, node) AS component",
        )
    )
    linked = materialize(linked, "components")
    component_stats = aggregate_by(
        linked, ["component"], first="min(document)", documents="sum(copies)"
    )
    non_singletons = component_stats.filter("documents > 1")
    groups = salted_join(
        linked, non_singletons, ["component"], ["node"], "inner", key_size="documents"
    )
    return materialize(groups.select("digest", "copies", "links", "first"), "groups")
