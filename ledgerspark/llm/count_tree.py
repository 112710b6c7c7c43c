"""Set similarity join over one bounded tile of token sets, using an R-tree of count vectors.

Tokens are hashed into groups, and each set is represented by its token count per group. The overlap
of two sets is at most the sum of their element-wise minima, and the upper corner of a node's
bounding box gives that bound for its whole subtree (Zhang et al., "A Transformation-Based Framework
for KNN Set Similarity Search", 2020). Only candidate pairs whose upper bound meets the threshold
are verified against their tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ledgerspark.llm.tasks import sizes_to_offsets

TILE_RESULT_SCHEMA = "node bigint, root bigint, links bigint"

_GROUPS = 64
_LEAF_SIZE = 16
_FAN_OUT = 4


def meets_similarity_threshold(
    overlap: np.ndarray, sizes: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Check if Jaccard similarity meets the threshold. ``sizes`` is the sum of both set sizes."""
    return 100 * overlap >= threshold_pct * (sizes - overlap)


class CountTree:
    """A bulk-loaded R-tree. Each node stores only the bounding box limits needed for pruning."""

    def __init__(
        self, points: np.ndarray, sizes: np.ndarray, members: np.ndarray
    ) -> None:
        self.points = points
        self.sizes = sizes
        self.members = members
        self.upper = points[members].max(axis=0)
        self.smallest = sizes[members].min()
        self.children = []
        if len(members) > _LEAF_SIZE:
            coords = np.c_[points[members], sizes[members]]
            order = coords[:, np.ptp(coords, axis=0).argmax()].argsort(kind="stable")
            splits = np.array_split(
                members[order], min(_FAN_OUT, -(-len(members) // _LEAF_SIZE))
            )
            self.children = [CountTree(points, sizes, split) for split in splits]

    def search(
        self, queries: np.ndarray, threshold_pct: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the unpruned queries, members and candidate pair mask for each leaf reached."""
        node_bounds = np.minimum(self.points[queries], self.upper).sum(axis=1)
        size_sums = self.sizes[queries] + np.maximum(node_bounds, self.smallest)
        queries = queries[
            meets_similarity_threshold(node_bounds, size_sums, threshold_pct)
        ]
        if len(queries) and self.children:
            for child in self.children:
                yield from child.search(queries, threshold_pct)
        elif len(queries):
            pair_bounds = np.minimum(
                self.points[queries, None], self.points[self.members]
            ).sum(axis=2)
            size_sums = self.sizes[queries, None] + self.sizes[self.members]
            yield queries, self.members, meets_similarity_threshold(
                pair_bounds, size_sums, threshold_pct
            )


def join_tile(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Run a similarity join between two chunks of a block, or a self-join on one chunk.

    Instead of pairs, returns each matched ``node`` with the ``root`` of its connected component in
    the tile and the number of documents it matches (``links``). A pair is skipped if both sets are
    in the same ``core`` or also share a lower block; ``blocks`` lists a set's blocks up to and
    including this one.
    """
    columns = ("node", "size", "copies", "core", "chunk")
    nodes, sizes, copies, cores, chunks = (tile[name].to_numpy() for name in columns)
    tokens = _IntSetArray(tile["tokens"])
    blocks = _IntSetArray(tile["blocks"])
    build_rows, probe_rows = (
        np.flatnonzero(chunks == tile[side][0].as_py()) for side in ("low", "high")
    )
    is_self_join = tile["low"][0] == tile["high"][0]
    roots = nodes.copy()
    link_counts = np.zeros(len(nodes), np.int64)

    leaves = (
        CountTree(tokens.points(), sizes, build_rows).search(probe_rows, threshold_pct)
        if len(build_rows)
        else ()
    )
    for queries, members, pair_mask in leaves:
        pair_mask &= cores[queries, None] != cores[members]
        if is_self_join:
            pair_mask &= queries[:, None] > members
        queries, pair_mask = _filter_active_queries(queries, pair_mask)
        queries, pair_mask = _filter_active_queries(
            queries, pair_mask & (blocks.overlaps(queries, members) == 1)
        )
        size_sums = sizes[queries, None] + sizes[members]
        pair_mask &= meets_similarity_threshold(
            tokens.overlaps(queries, members), size_sums, threshold_pct
        )
        link_counts[queries] += pair_mask @ copies[members]
        link_counts[members] += copies[queries] @ pair_mask
        for member, is_match in zip(members, pair_mask.T):
            roots_to_merge = np.append(roots[queries[is_match]], roots[member])
            if roots_to_merge.min() < roots_to_merge.max():
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _filter_active_queries(
    queries: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    has_candidates = pair_mask.any(axis=1)
    return queries[has_candidates], pair_mask[has_candidates]


class _IntSetArray:
    """A column of non-empty integer sets."""

    def __init__(self, column: pa.ChunkedArray) -> None:
        lists = column.combine_chunks()
        self.values = lists.flatten().to_numpy()
        self.sizes = lists.value_lengths().to_numpy()
        self.starts = sizes_to_offsets(self.sizes)
        encoded = lists.flatten().dictionary_encode()
        self.numbers = encoded.indices.to_numpy()
        self.held = np.zeros((_LEAF_SIZE, len(encoded.dictionary)), bool)

    def points(self) -> np.ndarray:
        """Return each set's count vector: its number of values per group."""
        bins = (
            np.repeat(np.arange(len(self.sizes)) * _GROUPS, self.sizes)
            + self.values % _GROUPS
        )
        counts = np.bincount(bins, minlength=len(self.sizes) * _GROUPS)
        return counts.astype(np.int32).reshape(-1, _GROUPS)

    def overlaps(self, queries: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of each query with each member of a leaf."""
        if not len(queries):
            return np.zeros((0, len(members)), np.int64)
        indices = np.repeat(np.arange(len(members)), self.sizes[members]), self._of(
            members
        )
        self.held[indices] = True
        matches = self.held[: len(members)].take(self._of(queries), axis=1)
        self.held[indices] = False
        offsets = sizes_to_offsets(self.sizes[queries])[:-1]
        return np.stack(
            [np.add.reduceat(row, offsets, dtype=np.int64) for row in matches], axis=1
        )

    def _of(self, rows: np.ndarray) -> np.ndarray:
        sizes = self.sizes[rows]
        shifts = np.repeat(self.starts[rows] - sizes_to_offsets(sizes)[:-1], sizes)
        return self.numbers[shifts + np.arange(len(shifts))]
