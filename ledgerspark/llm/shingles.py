"""Compute sets of word shingles as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from ledgerspark.llm.tasks import make_batch_udf, sizes_to_offsets, splitmix64

_SHINGLE_SET_TYPE = "struct<size bigint, digest binary, tokens array<bigint>>"


def shingle_set(text: Column | str, width: int, sample_fraction: float = 1.0) -> Column:
    """Return a struct with the shingle set's ``size``, ``digest`` and hashes (``tokens``).

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than ``width`` words produces one shingle. A null text or one without words produces an empty
    set and a null digest.

    Args:
        sample_fraction: Limit ``tokens`` to this fraction of the hash range. The same range is
            used for every text.
    """
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def build_shingle_sets(texts: pa.Array) -> pa.Array:
        sets = list(_hash_shingles(texts, width))
        sampled = [
            tokens[: np.searchsorted(tokens, max_hash, "right")] for tokens in sets
        ]
        offsets = sizes_to_offsets([len(tokens) for tokens in sampled]).astype(np.int32)
        digests = [
            xxhash.xxh3_128_digest(tokens.tobytes()) if len(tokens) else None
            for tokens in sets
        ]
        fields = {
            "size": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "tokens": pa.ListArray.from_arrays(
                offsets, np.concatenate(sampled).view(np.int64)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return make_batch_udf(build_shingle_sets, _SHINGLE_SET_TYPE)(text)


def _hash_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for data in texts.cast(pa.large_binary()).fill_null(b"").to_pylist():
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, data.lower().split()), np.uint64
        )
        n_shingles = max(len(word_hashes) - width + 1, 1)
        hashes = word_hashes[:n_shingles]
        for shift in range(1, min(width, len(word_hashes))):
            hashes = splitmix64(hashes) + word_hashes[shift : shift + n_shingles]
        hashes = np.sort(hashes)
        yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
