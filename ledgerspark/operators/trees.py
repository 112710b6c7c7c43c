"""Operators for parent-child hierarchies of any depth, including orphans and cycles.

Both operators use pointer doubling: after iteration k, each node points to its ancestor 2^k levels
up. A hierarchy of depth d takes about log2(d) iterations over one row per node, and the transitive
closure is never built. ``links`` has one row per ``node``, with its ``parent``.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.joins import lookup_join, salted_join
from ledgerspark.runtime import materialize_with_metrics


@dataclass(frozen=True)
class _DoublingState:
    """The state after one pointer-doubling iteration.

    Attributes:
        ended: Resolved nodes; ``rooted`` is false if the path ends at a missing parent.
        climbing: Unresolved nodes, with their current ``ancestor`` and the ``lowest`` node visited.
        climbing_count: The number of unresolved nodes.
        stalled: No node was resolved in this iteration, so all remaining paths lead to cycles.
    """

    ended: DataFrame
    climbing: DataFrame
    climbing_count: int
    stalled: bool


def resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve each node's root, depth and status.

    ``status`` is ``ok`` if the path reaches a root, returned as ``top``, ``depth`` levels up. It
    is ``orphan`` if the path reaches a missing parent, and ``cycle`` if it never terminates.
    """
    final_state = next(
        state
        for state in _iter_doubling_states(links)
        if state.stalled or not state.climbing_count
    )
    return final_state.ended.unionByName(final_state.climbing).selectExpr(
        "node",
        "CASE WHEN rooted THEN 'ok' WHEN NOT rooted THEN 'orphan' ELSE 'cycle' END AS status",
        "if(rooted, top, NULL) AS top",
        "if(rooted, depth, NULL) AS depth",
    )


class SubtreeAggregator:
    """Sum measures over each node and its descendants. Nodes on a cycle share one subtree.

    The constructor runs pointer doubling over ``links`` once; each call to ``sums`` reuses it.
    """

    def __init__(self, links: DataFrame) -> None:
        self._links = links
        self._jumps: list[DataFrame] = []
        for state in _iter_doubling_states(links):
            self._last = state
            self._cycles = _cycles(state) if state.stalled else None
            if not state.climbing_count or self._cycles is not None:
                break
            self._jumps.append(state.climbing.select("node", "ancestor"))

    def sums(self, node_values: DataFrame, by: Sequence[str]) -> DataFrame:
        """Sum the measures in ``node_values`` over each node's subtree, grouped by ``by``.

        ``node_values`` has one row per ``node`` and group; all its other columns are measures.
        """
        aggs = {
            name: f"sum({name})"
            for name in node_values.columns
            if name not in ("node", *by)
        }
        subtree_sums = node_values
        for ancestors in self._jumps:
            # The sums cover 2^k levels. Adding those of descendants 2^k levels down doubles that.
            target_nodes = expr("explode(array_compact(array(node, ancestor)))")
            contributions = subtree_sums.join(ancestors, "node", "left").withColumn(
                "node", target_nodes
            )
            subtree_sums = aggregate_by(contributions, ["node", *by], **aggs)
        if (cycles := self._cycles) is None:
            return subtree_sums.join(self._links, "node", "semi")

        # A node on a cycle instead gets the sum over all nodes whose paths lead to that cycle.
        cycle_lookup = cycles.withColumnRenamed("node", "ancestor")
        unresolved = self._last.climbing
        node_cycles = lookup_join(
            unresolved,
            cycle_lookup,
            ["ancestor"],
            ["node"],
            lookup_rows=self._last.climbing_count,
        )
        cycle_values = node_values.join(node_cycles.select("node", "cycle"), "node")
        cycle_sums = aggregate_by(cycle_values, ["cycle", *by], **aggs)
        cycle_node_sums = salted_join(
            cycles, cycle_sums, ["cycle"], ["node"], "inner"
        ).drop("cycle")
        non_cycle_nodes = self._links.join(cycles, "node", "anti")
        return subtree_sums.join(non_cycle_nodes, "node", "semi").unionByName(
            cycle_node_sums
        )


def _iter_doubling_states(links: DataFrame) -> Iterator[_DoublingState]:
    """Yield the initial state, then the state after each doubling iteration, indefinitely."""
    pointers = links.selectExpr(
        "node",
        "parent AS ancestor",
        "node AS top",
        "node AS lowest",
        "0L AS depth",
        "if(parent IS NULL, true, NULL) AS rooted",
    )
    resolved, node_count = pointers.limit(0), 0
    for iteration in itertools.count():
        materialized, counts = materialize_with_metrics(
            pointers, "ancestors", nodes="count(*)", ended="count(rooted)"
        )
        node_count = max(node_count, counts["nodes"])
        all_nodes = resolved.unionByName(materialized)
        resolved = resolved.unionByName(materialized.filter("rooted IS NOT NULL"))
        unresolved = materialized.filter("rooted IS NULL")
        stalled = iteration > 0 and counts["ended"] == 0
        yield _DoublingState(
            resolved, unresolved, counts["nodes"] - counts["ended"], stalled
        )
        pointers = _double_pointers(unresolved, all_nodes, node_count)


def _double_pointers(
    unresolved: DataFrame, all_nodes: DataFrame, node_count: int
) -> DataFrame:
    """Advance each unresolved node's pointer to its ancestor's ancestor."""
    ancestor_lookup = all_nodes.selectExpr(
        "node AS ancestor",
        *(
            f"{name} AS next_{name}"
            for name in ("ancestor", "top", "lowest", "depth", "rooted")
        ),
    )
    return lookup_join(
        unresolved, ancestor_lookup, ["ancestor"], ["node"], lookup_rows=node_count
    ).selectExpr(
        "node",
        "next_ancestor AS ancestor",
        "next_top AS top",
        "least(lowest, next_lowest) AS lowest",
        "depth + 1 + next_depth AS depth",
        "if(next_lowest IS NULL, false, next_rooted) AS rooted",
    )


def _cycles(state: _DoublingState) -> DataFrame | None:
    """Map each ``node`` on a cycle to the cycle's minimum node; return None if not yet converged.

    The current ancestors are exactly the cycle nodes once a further jump only permutes them.
    They have traversed their entire cycle once that jump also leaves ``lowest`` unchanged.
    """
    ancestors = state.climbing.selectExpr("ancestor AS node").distinct()
    candidates = state.climbing.join(ancestors, "node", "semi")
    if (
        candidates.select("node", "lowest")
        .exceptAll(candidates.select("ancestor", "lowest"))
        .isEmpty()
    ):
        return candidates.selectExpr("node", "lowest AS cycle")
    return None
