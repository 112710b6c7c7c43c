"""Benchmark decontamination using approximate string matching.

If a passage is split into ``k + 1`` pieces, any occurrence with at most ``k`` edits contains one
piece unchanged. Exact matching on pieces therefore finds every candidate, and the bit-parallel
algorithm of Myers (1999) verifies them. Short pieces also produce false positives, so each hit is
first verified on its *section*, a run of adjacent pieces that fits in a machine word. This causes
no false negatives, because every occurrence has a section with fewer edits than pieces (Navarro
and Baeza-Yates, 1999).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from itertools import chain, islice, pairwise
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    concat,
    get,
    inline_outer,
    size,
    sort_array,
    struct,
)

from ledgerspark.llm.documents import (
    document_key,
    let,
    unique_column_name,
    join_document_results,
)
from ledgerspark.llm.tasks import (
    from_code_points,
    make_batch_udf,
    broadcast_model,
    to_normalized_code_points,
    sizes_to_offsets,
    iter_slices,
)
from ledgerspark.operators.frames import empty_frame, union_all
from ledgerspark.runtime import materialize

_SECTION_CHARS = 62
_HIT_BATCH_SIZE = 1 << 15

# Sections compare code points modulo this value, which can lower an edit distance but not raise it.
_CHARACTER_CLASSES = 128


def find_leaks(
    docs_df: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = 0.1,
    min_chars: int = 20,
    min_line_chars: int | None = 80,
    min_line_words: int = 8,
    block_chars: int = 1_000_000,
    into: str = "leaks",
) -> DataFrame:
    """Add a sorted array of the ``benchmark`` items (``item_id``, ``text``) found in each document.

    Each element has the ``item_id``, the matched ``line`` of the item (1-based, or 0 for the whole
    item) and the minimum character edit distance (``edits``). Case, punctuation and spacing are
    ignored. The array is empty if the text is null or empty, or if the benchmark is empty. Every
    row of ``docs_df`` is returned, and repeated items are deduplicated.

    Args:
        error_rate: Maximum edits allowed per character of a passage.
        min_chars: Minimum item length. Nulls and shorter items, such as "yes", are skipped because
            they are not evidence of contamination.
        min_line_chars: Lines of an item that are at least this long are also matched individually,
            since line deduplication or quoting may leave only one. None matches whole items only.
        min_line_words: Shorter lines are also matched if they have at least this many words and
            ``min_chars`` characters.
        block_chars: The benchmark is broadcast in blocks, each ending at the first item to reach
            this size. Each block costs one scan of the documents. The last block is searched
            lazily, so a single-block benchmark needs no join or shuffle.
    """
    if not 0 <= error_rate <= 0.5:
        raise ValueError("The error rate must be between 0 and 0.5")
    leak_schema = f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, line int, edits int"
    keyed_df = docs_df.select(document_key().alias("document"), "text")
    leak_dfs = [
        keyed_df.select("document").limit(0),
        empty_frame(docs_df.sparkSession, leak_schema),
    ]
    blocks = _iter_passage_blocks(
        benchmark, min_chars, min_line_chars, min_line_words, block_chars
    )
    broadcast_index = None
    for passages in blocks:
        if broadcast_index:
            leak_dfs.append(
                _materialize_block_leaks(keyed_df, broadcast_index, leak_schema)
            )
        broadcast_index = broadcast_model(
            docs_df.sparkSession, PieceIndex(passages, error_rate)
        )
    leaks_agg = collect_set(struct("item_id", "line", "edits")).alias(into)
    prior_leaks_df = (
        union_all(leak_dfs, allow_missing=True).groupBy("document").agg(leaks_agg)
    )
    all_leaks = concat(
        coalesce(into, array()),
        _search_leaks(broadcast_index, leak_schema) if broadcast_index else array(),
    )
    return join_document_results(docs_df, prior_leaks_df).withColumn(
        into, let(sort_array(all_leaks), _dedup_sorted_array)
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, **options: Any
) -> DataFrame:
    """Drop the documents in which ``find_leaks`` finds a match, leaving the columns unchanged."""
    leaks_column = unique_column_name(docs_df, "leaks")
    return (
        find_leaks(docs_df, benchmark, into=leaks_column, **options)
        .filter(size(leaks_column) == 0)
        .drop(leaks_column)
    )


def _iter_passage_blocks(
    benchmark: DataFrame,
    min_chars: int,
    min_line_chars: int | None,
    min_line_words: int,
    block_chars: int,
) -> Iterator[dict[str, list[tuple]]]:
    """Yield size-bounded blocks that map normalized passages to their source items and lines."""

    def meets_min_length(line: str) -> bool:
        has_enough_words = len(line) >= min_chars and len(line.split()) >= max(
            min_line_words, 1
        )
        return has_enough_words or len(line) >= min_line_chars

    block, char_count = defaultdict(list), 0
    items_df = benchmark.select("item_id", "text").filter("text IS NOT NULL")
    for item_id, text in items_df.toLocalIterator():
        lines = text.split("\n") if min_line_chars else []
        code_points, offsets = to_normalized_code_points([text, *lines], "LMN")
        full_text, *lines = (
            from_code_points(code_points[start:end]).strip()
            for start, end in pairwise(offsets)
        )
        if len(full_text) < max(min_chars, 1):
            continue
        for line_no, passage in enumerate([full_text, *lines]):
            if line_no == 0 or (
                len(passage) < len(full_text) and meets_min_length(passage)
            ):
                block[passage].append((item_id, line_no))
                char_count += len(passage)
        if char_count >= block_chars:
            yield block
            block, char_count = defaultdict(list), 0
    if block:
        yield block


def _search_leaks(broadcast_index: Broadcast, leak_schema: str) -> Column:
    return make_batch_udf(
        lambda texts: broadcast_index.value.leaks(texts),
        f"array<struct<{leak_schema}>>",
    )("text")


def _materialize_block_leaks(
    keyed_df: DataFrame, broadcast_index: Broadcast, leak_schema: str
) -> DataFrame:
    """Materialize one row per leak for a block, then destroy its broadcast to free memory."""
    # A non-outer generator would make Catalyst infer a filter that runs the search a second time.
    leaks_df = keyed_df.select(
        "document", inline_outer(_search_leaks(broadcast_index, leak_schema))
    )
    materialized_df = materialize(leaks_df.filter("edits IS NOT NULL"), "leaks")
    broadcast_index.destroy()
    return materialized_df


def _dedup_sorted_array(sorted_array: Column) -> Column:
    """Deduplicate a sorted array without ``array_distinct``, which compares all struct pairs."""
    return F.filter(
        sorted_array, lambda leak, i: ~leak.eqNullSafe(get(sorted_array, i - 1))
    )


def myers_distances(masks: Iterable, pattern_length: Any) -> Iterator:
    """Yield the minimum edit distance of a pattern match ending at each position of a text.

    ``masks`` has one bitmask per text character, marking the pattern positions that match it.
    Supports Python integers of any width, and int64 arrays to vectorize over many short patterns.
    """
    all_ones = (1 << pattern_length) - 1
    last_bit = pattern_length - 1
    vert_pos = all_ones
    vert_neg = 0
    distance = pattern_length
    for match_mask in masks:
        x_vert = match_mask | vert_neg
        x_horiz = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(x_horiz | vert_pos)
        horiz_neg = vert_pos & x_horiz
        distance = (
            distance + ((horiz_pos >> last_bit) & 1) - ((horiz_neg >> last_bit) & 1)
        )
        horiz_pos = horiz_pos << 1
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ~(x_vert | horiz_pos)) & all_ones
        vert_neg = horiz_pos & x_vert
        yield distance


class PieceIndex:
    """An Aho-Corasick index of the pieces in one block of passages, with data to verify hits."""

    def __init__(self, passages: Mapping[str, list[tuple]], error_rate: float) -> None:
        self.passages = list(passages)
        self.origins = list(passages.values())
        self.budgets = [int(len(passage) * error_rate) for passage in passages]
        sections = []
        masks = []
        postings = defaultdict(list)
        for idx, (passage, max_edits) in enumerate(zip(passages, self.budgets)):
            offsets = np.arange(max_edits + 2) * len(passage) // (max_edits + 1)
            pieces_per_section = max(1, _SECTION_CHARS // np.diff(offsets).max())
            for piece_ids in np.array_split(
                np.arange(max_edits + 1), max_edits // pieces_per_section + 1
            ):
                start = offsets[piece_ids[0]]
                section = passage[start : offsets[piece_ids[-1] + 1]][:_SECTION_CHARS]
                for low, high in zip(offsets[piece_ids], offsets[piece_ids + 1]):
                    postings[passage[low:high]].append(
                        (len(sections), high - 1 - start)
                    )
                sections.append((idx, start, len(section), len(piece_ids) - 1))
                masks.append([0] * _CHARACTER_CLASSES)
                for char, mask in _build_bit_masks(section).items():
                    masks[-1][ord(char) % _CHARACTER_CLASSES] |= mask
        self.passage_of, self.start_of, self.length_of, self.budget_of = np.array(
            sections
        ).T
        self.masks = np.array(masks, np.int64).ravel()
        self.places = np.array(list(chain.from_iterable(postings.values())))
        self.first_place = sizes_to_offsets(
            [len(posting_list) for posting_list in postings.values()]
        )
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for idx, piece in enumerate(postings):
            self.automaton.add_word(piece, idx)
        self.automaton.make_automaton()

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the ``(item_id, line, edits)`` of every passage found in each text."""
        code_points, offsets = to_normalized_code_points(texts.to_pylist(), "LMN")
        batch_text = from_code_points(code_points)
        candidates = defaultdict(set)
        for hit_ends, passage_ids, estimated_starts in self._promising_hits(
            batch_text, code_points
        ):
            rows = np.searchsorted(offsets, hit_ends, "right") - 1
            for row, passage_id, start in np.c_[
                rows, passage_ids, estimated_starts - offsets[rows]
            ].tolist():
                candidates[row, passage_id].add(start)
        matches = [[] for _ in range(len(texts))]
        for (row, passage_id), starts in candidates.items():
            edits = self._fewest_edits(
                passage_id, batch_text[offsets[row] : offsets[row + 1]], starts
            )
            if edits <= self.budgets[passage_id]:
                matches[row] += [
                    (*origin, edits) for origin in self.origins[passage_id]
                ]
        return matches

    def _promising_hits(
        self, text: str, code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield section-verified hits as (end offsets, passage IDs, estimated passage starts)."""
        char_classes = (code_points % _CHARACTER_CLASSES).astype(np.uint8)
        window_size = int((self.length_of + 2 * self.budget_of).max())
        for ends, section_ids, starts in self._hits(text):
            max_edits, mask_offsets = (
                self.budget_of[section_ids],
                section_ids * _CHARACTER_CLASSES,
            )
            window_starts = starts - max_edits
            chars = (
                char_classes.take(window_starts + i, mode="clip")
                for i in range(window_size)
            )
            masks = (self.masks[mask_offsets + char] for char in chars)
            is_match = (
                reduce(np.minimum, myers_distances(masks, self.length_of[section_ids]))
                <= max_edits
            )
            section_ids = section_ids[is_match]
            yield ends[is_match], self.passage_of[section_ids], starts[
                is_match
            ] - self.start_of[section_ids]

    def _hits(self, text: str) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield bounded batches of exact hits as (end offsets, section IDs, estimated starts)."""
        hit_iter = self.automaton.iter(text)
        while (
            flat_hits := np.fromiter(
                chain.from_iterable(islice(hit_iter, _HIT_BATCH_SIZE)), int
            )
        ).size:
            posting_starts = self.first_place[flat_hits[1::2]]
            counts = self.first_place[flat_hits[1::2] + 1] - posting_starts
            for batch in iter_slices(counts, _HIT_BATCH_SIZE):
                ends = np.repeat(flat_hits[::2][batch], counts[batch])
                base_offsets = np.repeat(
                    posting_starts[batch] - sizes_to_offsets(counts[batch])[:-1],
                    counts[batch],
                )
                section_ids, shifts = self.places[
                    base_offsets + np.arange(len(base_offsets))
                ].T
                yield ends, section_ids, ends - shifts

    def _fewest_edits(self, passage_id: int, text: str, starts: Iterable[int]) -> int:
        passage = self.passages[passage_id]
        max_edits = self.budgets[passage_id]
        if passage in text:
            return 0
        windows: list[list[int]] = []
        for start in sorted(starts):
            if not windows or start - max_edits > windows[-1][1]:
                windows.append([max(start - max_edits, 0), 0])
            windows[-1][1] = start + len(passage) + max_edits
        masks = _build_bit_masks(passage)
        return min(
            min(
                myers_distances(
                    (masks.get(char, 0) for char in text[low:high]), len(passage)
                )
            )
            for low, high in windows
        )


def _build_bit_masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for position, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << position
    return masks
