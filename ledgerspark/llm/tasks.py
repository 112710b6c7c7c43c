"""Helpers for running NumPy code on text batches inside Spark tasks with bounded memory."""

from __future__ import annotations

import pickle
import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays are much larger than the input text, so process batches in slices this size.
SLICE_SIZE = 1 << 18

# Arrow batches and their results use off-heap memory in both the JVM and the Python worker.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_SPACE = ord(" ")


def ship_code_to_executors() -> None:
    """Pickle this subpackage by value so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


class _PickledModelWrapper:
    """Unpickles to the wrapped model. A plain broadcast would pickle its class by reference."""

    def __init__(self, model: Any) -> None:
        self.model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size so each executor receives it once."""
    ship_code_to_executors()
    return spark.sparkContext.broadcast(_PickledModelWrapper(model))


def make_batch_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each batch in slices.

    Slice boundaries depend on the value sizes in the first column (strings or lists). ``func``
    must return an Arrow array or a list with one value of SQL type ``return_type`` per row.
    Also sets a small Arrow batch size on the session if none is configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    ship_code_to_executors()
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(columns[0].type)
            else pc.binary_length
        )
        results = [pa.array([], arrow_type)]
        for row_slice in iter_slices(length_fn(columns[0]).fill_null(0).to_numpy()):
            result = func(*(column[row_slice] for column in columns))
            results.append(pa.array(result, arrow_type))
        combined = pa.concat_arrays(results)
        # Workers are reused across tasks, and Arrow's memory pool would retain unused memory.
        results.clear()
        pa.default_memory_pool().release_unused()
        return combined

    return arrow_udf(apply_in_slices, return_type)


def iter_slices(sizes: np.ndarray, limit: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. Oversized items get their own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and each text's offset in that array."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets([len(text) for text in texts])


def from_code_points(code_points: np.ndarray) -> str:
    """Decode an array of code points into a string."""
    return code_points.astype("<u4", copy=False).tobytes().decode("utf-32-le")


def to_normalized_code_points(
    texts: Sequence[str | None], categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``to_code_points``, but lowercased and limited to the given major Unicode categories.

    Each run of other characters becomes one space, and each text starts and ends with a space.
    """
    code_points, offsets = to_code_points([f" {text or ''} " for text in texts])
    lookup = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(lookup).tolist():
        is_allowed = unicodedata.category(chr(code_point))[0] in categories
        lookup[code_point] = ord(chr(code_point).lower()[0]) if is_allowed else _SPACE
    code_points = lookup[code_points]
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= code_points[:-1] != _SPACE
    keep_mask[offsets[:-1]] = True
    return code_points[keep_mask], sizes_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
