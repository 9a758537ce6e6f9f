"""NumPy helpers for processing Arrow columns on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from shoplens.execution import register_pickle_by_value

register_pickle_by_value(__name__)

_CHUNK_SIZE = 2**19
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already sets a size.

    Each batch is copied several times off-heap, so Spark's default size would consume most of an
    executor's memory overhead.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "2m")


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary column and its row offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _iter_chunks(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Split concatenated rows into chunks, yielding each slice and the row index of each position.

    A chunk may end mid-row, so memory use does not depend on the longest row.
    """
    for start in range(0, offsets[-1], chunk_size):
        stop = min(start + chunk_size, offsets[-1])
        lengths = np.diff(np.clip(offsets, start, stop))
        yield slice(start, stop), np.repeat(np.arange(len(lengths)), lengths)


def iter_packed_ngrams(
    symbols: np.ndarray,
    offsets: np.ndarray,
    n: int,
    padding: int,
    chunk_size: int = _CHUNK_SIZE,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per chunk, each symbol's row index and the n-gram ending at it, packed into an int64.

    The last symbol occupies the lowest bits. ``padding`` fills positions before the start of a row.
    """
    for chunk, row_indices in _iter_chunks(offsets, chunk_size):
        positions = np.arange(chunk.start, chunk.stop)
        positions_in_row = positions - offsets[row_indices]
        ngrams = symbols[chunk].astype(np.int64)
        for lag in range(1, n):
            lagged_symbols = symbols.take(positions - lag, mode="clip").astype(np.int64)
            lagged_symbols[positions_in_row < lag] = padding
            ngrams |= lagged_symbols << (8 * symbols.itemsize * lag)
        yield row_indices, ngrams


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each value's index, using hashing (faster than sorting)."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default
) -> np.ndarray:
    """Return the value for each query key, or ``default`` if it is not in the sorted ``keys``."""
    if not len(keys):
        return np.full((len(query_keys), *values.shape[1:]), default)
    indices = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices].T, default).T
