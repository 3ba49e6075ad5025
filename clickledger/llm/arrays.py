"""Small numpy and Arrow idioms for the work inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2**64 divided by the golden ratio: an odd multiplier that spreads bits upward.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def bounds_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive parts of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For every position, the part that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_ids_at(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """For each of `positions`, the part that it lies in."""
    return np.searchsorted(bounds, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges of `sizes` integers from `starts`, one after the other."""
    bounds = bounds_from_sizes(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal values."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive items in slices of at most `limit` in size; a larger item stands alone."""
    bounds, start = bounds_from_sizes(sizes), 0
    while start < len(sizes):
        end = max(start + 1, int(segment_ids_at(bounds, bounds[start] + limit)))
        yield slice(start, end)
        start = end


def cut_out(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    """The slices of `raw` between `starts` and `ends`."""
    return (
        raw[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    )


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Numbers from 0 that are equal just where the values, or the rows of a matrix, are equal."""
    if isinstance(values, np.ndarray) and values.ndim == 2:
        rows = np.ascontiguousarray(values)
        values = to_binary_array(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def has_earlier_duplicate(codes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether another item has the same code and a strictly smaller `order`."""
    earliest = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(earliest, codes, order)
    return order > earliest[codes]


def hash_strings(strings: Iterator[bytes]) -> np.ndarray:
    """A 64-bit hash of each string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every `width` consecutive values, built by doubling the covered length."""
    hashes = values.astype(np.uint64) * GOLDEN_RATIO_64
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        mixed = hashes[:-step] >> np.uint64(29)
        mixed ^= hashes[:-step]
        mixed *= GOLDEN_RATIO_64
        mixed += hashes[step:]
        hashes, covered = mixed, covered + step
    return hashes


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of `values` between consecutive bounds, without a copy."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def from_binary_array(
    column: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of `binaries`: values and bounds. A null holds no values."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The values between consecutive bounds as a column of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """A column of structs with the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
