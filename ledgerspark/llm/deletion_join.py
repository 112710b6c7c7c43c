"""Fuzzy self-join of lines on their deletion neighbourhoods, using only Spark SQL functions.

Two lines are within k edits if and only if there are k edit positions (*slots*) at which each line
deletes at most one character to produce the same *variant* (Bocek et al., "Fast Similarity Search
in Large Dictionaries", 2007). A variant's join key is a hash of its text and slots. Lines that
share a key are within k edits of each other, so each is only compared with the earliest one.

A line has about length^k variants, almost none of which match, so variants are generated
coarse-to-fine. Each slot starts as a wide range of positions (a *cell*), and all variants with
slots in the same cells share one blocking key: a hash of the text outside the cells. Only keys
shared by multiple lines are refined, until each cell is one position. Pruning never loses a match.
"""

from __future__ import annotations

import json
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    concat,
    explode,
    expr,
    floor,
    from_json,
    greatest,
    least,
    lit,
    substr,
    substring,
    when,
    xxhash64,
)

from ledgerspark.operators.frames import aggregate_by, union_all
from ledgerspark.operators.joins import salted_join
from ledgerspark.runtime import materialize_with_metrics


def blocking_keys(line: Column, length: Column, max_edits: int) -> Column:
    """Return a line's blocking keys. Any two lines within ``max_edits`` share at least one."""
    keys, num_cells = [], 2 * max_edits
    for deletes in product((0, 1), repeat=max_edits):
        variant_length = length - sum(deletes)
        width = floor(variant_length / num_cells).cast("int") + 1
        for cells in combinations_with_replacement(range(num_cells), max_edits):
            spans = _cell_spans(
                variant_length, list(map(lit, deletes)), list(map(lit, cells)), width
            )
            keys.append(
                xxhash64(
                    variant_length,
                    lit(str(cells)),
                    *_substrings_outside_spans(line, spans),
                )
            )
    return array(*keys)


def find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each ``line`` that is within ``max_edits`` of an earlier line.

    ``lines`` is read several times, so it should be materialized. Its ``line`` and ``place``
    columns must each be unique.
    """
    num_gaps = (
        F.length("line") - aggregate("deletes", lit(0), lambda acc, x: acc + x) + 1
    )
    variants = (
        lines.withColumn("deletes", _explode_slot_combinations(2, max_edits))
        .withColumn("gaps", num_gaps)
        .filter("gaps > 0")
        .selectExpr(
            "place",
            "deletes",
            "line AS rest",
            "xxhash64(gaps) AS key",
            f"array_repeat(0, {max_edits}) AS cells",
            "shiftleft(1, length(bin(gaps - 1))) AS width",
            "0 AS head",
            "0 AS tail",
        )
    )
    matches, needs_refinement = [], True
    while needs_refinement:
        candidates, metrics = materialize_with_metrics(
            _filter_shared_keys(_refine_variants(variants, max_edits)),
            "variants",
            wide="count_if(width > 1)",
        )
        matches.append(candidates.filter("width = 1 AND place != first"))
        variants = candidates.filter("width > 1")
        needs_refinement = metrics["wide"]

    pairs = aggregate_by(
        union_all(matches), ["place", "first"], ends="max(struct(head, tail))"
    )
    other_lines = lines.selectExpr("place AS first", "line AS other")
    pairs_with_text = (
        pairs.select("*", "ends.*").join(lines, "place").join(other_lines, "first")
    )
    # Compare the unedited prefix and suffix by equality to keep the cost linear for long lines.
    return pairs_with_text.filter(f"""
        left(line, head) = left(other, head) AND right(line, tail) = right(other, tail)
        AND levenshtein(
            substring(line, head + 1, length(line) - head - tail),
            substring(other, head + 1, length(other) - head - tail),
            {max_edits}) >= 0""").select("place")


def _refine_variants(variants: DataFrame, num_slots: int) -> DataFrame:
    """Split each slot's cell and move the text outside the new cells from ``rest`` into the key.

    ``rest`` holds only the text of cells that contain a slot, and ``cells`` indexes them from 0.
    ``head`` and ``tail`` are the lengths of the line's prefix before the first cell and its suffix
    after the last.
    """
    fanout = 2 ** max(4 // num_slots, 1)
    exploded = variants.withColumn(
        "parts", _explode_slot_combinations(fanout, num_slots)
    ).withColumns(
        {
            "length": F.length("rest"),
            "finer": expr(f"greatest(int(width / {fanout}), 1)"),
        }
    )
    width = col("finer")
    num_subcells = least("width", lit(fanout))
    deletes = [col("deletes")[slot] for slot in range(num_slots)]
    cells = [
        col("cells")[slot] * num_subcells + col("parts")[slot]
        for slot in range(num_slots)
    ]
    variant_length = col("length") - sum(deletes)
    is_valid = (array_max("parts") < num_subcells) & (
        cells[-1] * width <= variant_length
    )
    reindexed_cells = [lit(0)]
    for prev_cell, cell in zip(cells, cells[1:]):
        is_valid &= prev_cell <= cell
        reindexed_cells.append(reindexed_cells[-1] + (prev_cell < cell).cast("int"))
    spans = _cell_spans(variant_length, deletes, cells, width)
    return exploded.filter(is_valid).select(
        "place",
        "deletes",
        concat(
            *(substring("rest", start + 1, end - start) for start, end in spans)
        ).alias("rest"),
        xxhash64("key", *cells, *_substrings_outside_spans(col("rest"), spans)).alias(
            "key"
        ),
        array(*reindexed_cells).alias("cells"),
        width.alias("width"),
        (col("head") + spans[0][0]).alias("head"),
        (col("tail") + col("length") - spans[-1][1]).alias("tail"),
    )


def _filter_shared_keys(variants: DataFrame) -> DataFrame:
    """Keep variants whose key occurs in multiple lines, adding its earliest position as ``first``."""
    key_stats = aggregate_by(
        variants, ["key"], first="min(place)", last="max(place)", uses="count(*)"
    )
    shared_keys = key_stats.filter("first != last").drop("last")
    return salted_join(
        variants, shared_keys, ["key"], ["place"], "inner", key_size="uses"
    ).drop("uses")


def _cell_spans(
    variant_length: Column, deletes: list[Column], cells: list[Column], width: Column
) -> list[tuple[Column, Column]]:
    """Return each cell's (start, end) offsets in the source line, including deleted characters.

    A cell of width 1 is the slot itself and covers only the deleted character.
    """
    covered_width = when(width > 1, width).otherwise(0)
    spans, num_deleted, end = [], lit(0), lit(0)
    for delete, cell in zip(deletes, cells):
        start = greatest(least(cell * width, variant_length) + num_deleted, end)
        num_deleted += delete
        end = least(cell * width + covered_width, variant_length) + num_deleted
        spans.append((start, end))
    return spans


def _substrings_outside_spans(
    text: Column, spans: list[tuple[Column, Column]]
) -> list[Column]:
    ends = [lit(0), *(end for _, end in spans)]
    segments = (
        substring(text, end + 1, start - end) for end, (start, _) in zip(ends, spans)
    )
    return [*segments, substr(text, ends[-1] + 1)]


def _explode_slot_combinations(num_values: int, num_slots: int) -> Column:
    """Explode to one row per assignment of values in ``range(num_values)`` to the slots."""
    combinations_json = json.dumps(list(product(range(num_values), repeat=num_slots)))
    return explode(from_json(lit(combinations_json), "array<array<int>>"))
