"""NumPy building blocks for the work that tasks do on ragged batches."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive sequences starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive sequences, the number of its sequence."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ragged_range(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each start over its length, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each maximal run of places that are equal in all columns."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(opens))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The integer sum of each sequence, 0 for an empty one."""
    filled = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(filled), np.int64)
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=np.int64)
    return sums


def dense_ids(values: np.ndarray) -> np.ndarray:
    """Numbers from 0 that are equal exactly where the values are."""
    return pc.dictionary_encode(pa.array(values)).indices.to_numpy().astype(np.int64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers: the SplitMix64 step, with its published constants."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def read_uint64_words(data: np.ndarray) -> np.ndarray:
    """The eight bytes at each place, and at the end, as little-endian numbers padded with zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, end to end, and their offsets."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = values.buffers()
    offsets = np.frombuffer(ends, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive sequences of numbers, each as one binary value."""
    offsets = pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices of rows, each of which exceeds ``limit`` by its last row at most."""
    for start, length in zip(*find_runs(lengths_to_offsets(sizes)[:-1] // limit)):
        yield slice(int(start), int(start + length))
