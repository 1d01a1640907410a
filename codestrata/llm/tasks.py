"""Helpers for passing texts and models to Python workers."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from codestrata.runtime import broadcast_value

SLICE_LENGTH = 2**20


def readable(text: Column | str) -> Column:
    """Sanitise a text column for Python workers: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_slices(
    values: pa.Array, length_fn: Callable = pc.binary_length
) -> Iterator[pa.Array]:
    """Yield slices of whole values totalling about ``SLICE_LENGTH``, so memory use does not grow with batch size."""
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // SLICE_LENGTH)) + 1
    return (
        values[start:stop]
        for start, stop in pairwise([0, *split_indices.tolist(), len(values)])
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, result_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of :func:`readable` texts. It must return one value per text."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_slices(texts):
                yield func(chunk)
                # Python workers are reused across tasks, and Arrow's allocator would otherwise retain its peak memory.
                pa.default_memory_pool().release_unused()

    return F.arrow_udf(map_slices, result_type)(readable(text))


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a fixed-size model together with its code. Each Python worker deserialises it once."""
    return broadcast_value(spark, _PickleByValue(value))


class _PickleByValue:
    """Unpickles as the wrapped value. A plain broadcast pickles the class by reference, and executors may lack it."""

    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
