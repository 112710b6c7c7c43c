"""SentencePiece subword sampling with lossless decoding.

The possible segmentations of a text form a lattice. Forward filtering sums the weights of all paths
to each character, and backward sampling then draws one path with probability proportional to its
weight (Kudo, "Subword Regularization", 2018). Each random value is a hash of the row's key and the
character position, so results do not depend on partitioning, batching or retries.

The lattice splits into independent *runs*, mostly words, which are processed in vectorized batches.
In runs longer than 4,096 characters, such as one repeated letter, a piece boundary is forced every
4,096 characters.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from ledgerspark.llm.documents import with_struct_fields
from ledgerspark.llm.tasks import (
    from_code_points,
    make_batch_udf,
    broadcast_model,
    to_code_points,
    sizes_to_offsets,
    splitmix64,
    iter_slices,
)

_NO_PIECE = -1
_CODE_BITS = 21
_PAIR_SLOTS = 1 << 22
_MAX_RUN_LENGTH = 4096
_ROUND_TRIP_TYPE = "struct<piece_ids array<int>, n_pieces int, lossless boolean>"


class PieceTokenizer:
    """Column functions for a SentencePiece model, which must have byte fallback enabled.

    The model's normalization is not applied, so decoding returns the original text exactly.
    """

    def __init__(self, spark: SparkSession, model_file: str) -> None:
        self._lattice = broadcast_model(spark, PieceLattice(model_file))

    def encode(
        self,
        text: Column | str,
        key: Column | str,
        *,
        alpha: float = 0.5,
        seed: int = 0,
    ) -> Column:
        """Sample a segmentation and return its piece ids.

        Returns null for null text and an empty array for empty text.

        Args:
            key: Sampling key. The same key and text produce the same ids. Null is a valid key.
            alpha: Exponent applied to path weights. At 0 all segmentations are equally likely,
                and large values approach the best segmentation.
            seed: Random seed. Change it to resample, for example once per epoch.
        """
        lattice = self._lattice
        sample_udf = make_batch_udf(
            lambda texts, seeds: lattice.value.sample(texts, seeds, alpha), "array<int>"
        )
        return sample_udf(text, xxhash64(lit(seed), key))

    def decode(self, ids: Column | str) -> Column:
        """Decode piece ids to text, returning null for null input.

        Control ids are skipped. Unknown ids and invalid UTF-8 bytes decode to U+FFFD.
        """
        lattice = self._lattice
        return make_batch_udf(lambda id_lists: lattice.value.spell(id_lists), "string")(
            ids
        )

    def with_pieces(
        self, docs: DataFrame, *, alpha: float = 0.5, seed: int = 0
    ) -> DataFrame:
        """Add ``piece_ids``, ``n_pieces`` and ``lossless``, using ``doc_id`` as the sampling key.

        ``lossless`` is computed by decoding within the same UDF call, because applying ``decode``
        to an encoded column would make Catalyst encode each text twice. No shuffle is needed.
        """
        lattice = self._lattice
        round_trip_udf = make_batch_udf(
            lambda texts, seeds: lattice.value.round_trip(texts, seeds, alpha),
            _ROUND_TRIP_TYPE,
        )
        return with_struct_fields(
            docs, round_trip_udf("text", xxhash64(lit(seed), "doc_id"))
        )


class PieceLattice:
    """A trie of a model's pieces and their log weights, for batch encoding and decoding."""

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(model.is_byte(self.byte_ids.tolist())):
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot encode every text"
            )
        self.prefix = " " if model.encode("a", out_type=str)[0].startswith("▁") else ""
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            piece_id: model.id_to_piece(piece_id).replace("▁", " ")
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        }
        # The first id past the vocabulary is a sentinel for characters that need byte fallback.
        self.fallback = len(model)
        weights = _log_weights(np.array(model.get_score(list(pieces))))
        self.log_weights = np.full(len(model) + 1, weights.min())
        self.log_weights[list(pieces)] = weights

        id_to_bytes = {piece_id: piece.encode() for piece_id, piece in pieces.items()}
        id_to_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        id_to_bytes |= dict.fromkeys((model.unk_id(), self.fallback), "�".encode())
        self.spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(len(model) + 1)]
        )

        transitions, node_to_piece = {}, {}
        self.joined = np.zeros(_PAIR_SLOTS, bool)
        for piece_id, piece in pieces.items():
            node = 0
            for char in piece:
                node = transitions.setdefault(
                    node << _CODE_BITS | ord(char), len(transitions) + 1
                )
            node_to_piece[node] = piece_id
            self.joined[[_hash_pair(*pair) for pair in pairwise(map(ord, piece))]] = (
                True
            )
        self.steps = pd.Index(list(transitions))
        self.piece_at = np.array(
            [node_to_piece.get(node, _NO_PIECE) for node in range(len(transitions) + 1)]
        )

    def sample(self, texts: pa.Array, seeds: pa.Array, alpha: float) -> pa.Array:
        """Sample one list of piece ids for each text."""
        codes, offsets = to_code_points(
            [self.prefix + t if t else "" for t in texts.to_pylist()]
        )
        base_seeds = splitmix64(seeds.to_numpy().view(np.uint64)) - offsets[:-1].astype(
            np.uint64
        )
        char_seeds = np.repeat(base_seeds, np.diff(offsets)) + np.arange(
            len(codes), dtype=np.uint64
        )
        run_offsets = self._cuts(codes, offsets)
        sampled = np.empty(len(codes), np.int32)
        for batch in iter_slices(np.diff(run_offsets)):
            bounds = run_offsets[batch.start : batch.stop + 1]
            span = slice(bounds[0], bounds[-1])
            sampled[span] = self._sample_runs(
                codes[span], bounds - bounds[0], char_seeds[span], alpha
            )

        fallback_pos = np.flatnonzero(sampled == self.fallback)
        counts = (sampled != _NO_PIECE).astype(np.intp)
        counts[fallback_pos] += np.searchsorted(
            [0x80, 0x800, 0x10000], codes[fallback_pos], "right"
        )
        ids = np.repeat(sampled, counts)
        ids[ids == self.fallback] = self.byte_ids[
            list(from_code_points(codes[fallback_pos]).encode())
        ]
        id_offsets = sizes_to_offsets(counts)[offsets].astype(np.int32)
        return pa.ListArray.from_arrays(id_offsets, ids, mask=texts.is_null())

    def spell(self, id_lists: pa.Array) -> list[str | None]:
        """Decode each list of piece ids to text."""
        ids = id_lists.flatten().fill_null(self.fallback).to_numpy()
        pieces = self.spellings.take(
            np.where((ids < 0) | (ids > self.fallback), self.fallback, ids)
        )
        offsets = sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces, mask=id_lists.is_null()), b""
        )
        return [
            (
                None
                if data is None
                else data.decode(errors="replace").removeprefix(self.prefix)
            )
            for data in joined.to_pylist()
        ]

    def round_trip(self, texts: pa.Array, seeds: pa.Array, alpha: float) -> pa.Array:
        """Return each text's sampled ids, their count, and whether they decode to the original."""
        ids = self.sample(texts, seeds, alpha)
        lossless = [
            decoded == text for decoded, text in zip(self.spell(ids), texts.to_pylist())
        ]
        fields = {
            "piece_ids": ids,
            "n_pieces": ids.value_lengths(),
            "lossless": pa.array(lossless),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _cuts(self, codes: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return run offsets, splitting between adjacent characters that no piece can span."""
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = ~self.joined[_hash_pair(codes[:-1], codes[1:])]
        is_boundary[text_offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        for run in np.flatnonzero(np.diff(run_offsets) > _MAX_RUN_LENGTH):
            is_boundary[run_offsets[run] : run_offsets[run + 1] : _MAX_RUN_LENGTH] = (
                True
            )
        return np.flatnonzero(is_boundary)

    def _sample_runs(
        self,
        codes: np.ndarray,
        run_offsets: np.ndarray,
        char_seeds: np.ndarray,
        alpha: float,
    ) -> np.ndarray:
        """Return the id of the sampled piece ending at each character, or ``_NO_PIECE``.

        Identical runs, usually repeated words, share a forward pass but are sampled independently.
        """
        buffers = [
            None,
            pa.py_buffer(run_offsets * codes.itemsize),
            pa.py_buffer(codes),
        ]
        runs = pa.Array.from_buffers(
            pa.large_binary(), len(run_offsets) - 1, buffers
        ).dictionary_encode()
        offsets = sizes_to_offsets(
            pc.binary_length(runs.dictionary).to_numpy() // codes.itemsize
        )
        distinct_runs = np.frombuffer(
            runs.dictionary.buffers()[2], codes.dtype, offsets[-1]
        )
        edges = self._edges(distinct_runs, offsets)
        cdf = _forward_filter(edges, offsets, np.r_[alpha * self.log_weights, -np.inf])

        sampled = np.full(len(codes), _NO_PIECE, np.int32)
        pos, remaining, node = (
            run_offsets[1:] - 1,
            np.diff(run_offsets),
            offsets[1:][runs.indices.to_numpy()] - 1,
        )
        while len(pos):
            uniform = (splitmix64(char_seeds[pos]) >> 40).astype(np.float32) / (1 << 24)
            length_idx = (cdf[node] > uniform[:, None]).argmax(axis=1)
            sampled[pos] = edges[length_idx, node]
            active = np.flatnonzero(remaining > length_idx + 1)
            pos, remaining, node = (
                arr[active] - length_idx[active] - 1 for arr in (pos, remaining, node)
            )
        return sampled

    def _edges(self, codes: np.ndarray, run_offsets: np.ndarray) -> np.ndarray:
        """Build the lattice edges within each run.

        Entry ``[n, i]`` is the id of the piece of length n + 1 ending at character i, if any.
        """
        is_run_end = np.zeros(len(codes), bool)
        is_run_end[run_offsets[1:] - 1] = True
        rows = []
        pos = np.arange(len(codes))
        node = np.zeros(len(codes), np.int64)
        while len(pos):
            node = self.steps.get_indexer(node << _CODE_BITS | codes[pos]) + 1
            rows.append(np.full(len(codes), _NO_PIECE, np.int32))
            rows[-1][pos] = self.piece_at[node]
            active = np.flatnonzero((node > 0) & ~is_run_end[pos])
            pos, node = pos[active] + 1, node[active]
        rows[0][rows[0] == _NO_PIECE] = self.fallback
        return np.stack(rows)


def _forward_filter(
    edges: np.ndarray, run_offsets: np.ndarray, log_weights: np.ndarray
) -> np.ndarray:
    """Return the cumulative distribution over lengths of the piece ending at each character."""
    cdf = np.ones(edges.shape[::-1], np.float32)
    log_totals = np.zeros(edges.shape[1])
    pos = run_offsets[:-1]
    ends = run_offsets[1:]
    depth = 0
    while len(pos):
        width = min(depth + 1, len(edges))
        path_scores = log_totals[pos - np.arange(1, width + 1)[:, None]]
        # A piece at the start of a run has no preceding path.
        path_scores[depth:] = 0.0
        path_scores += log_weights[edges[:width].take(pos, axis=1)]
        max_score = path_scores.max(axis=0)
        cum_weights = np.exp(path_scores - max_score).cumsum(axis=0)
        log_totals[pos] = max_score + np.log(cum_weights[-1])
        cdf[pos, :width] = (cum_weights / cum_weights[-1]).T
        active = pos + 1 < ends
        pos = pos[active] + 1
        ends = ends[active]
        depth = depth + 1
    return cdf


def _log_weights(scores: np.ndarray) -> np.ndarray:
    """Return log probabilities: unigram scores as is, or BPE ranks converted using Zipf's law."""
    if (scores % 1).any():
        return scores
    zipf_weights = 1 / np.arange(1, len(scores) + 1)
    return np.log(zipf_weights / zipf_weights.sum())


def _hash_pair(first: np.ndarray | int, second: np.ndarray | int) -> np.ndarray | int:
    """Hash two adjacent code points. A collision only makes a run longer."""
    return (first * 2053 + second) & (_PAIR_SLOTS - 1)
