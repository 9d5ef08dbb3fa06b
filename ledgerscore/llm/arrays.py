"""Ragged arrays backed by flat NumPy arrays, for vectorized processing of Arrow batches."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

# Spark batches are processed in slices of about this many bytes of text to bound task memory.
SLICE_BYTES = 4 * 2**20

# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


class Ragged:
    """A ragged array where row i is `values[offsets[i]:offsets[i + 1]]`. Offsets run from 0 to `len(values)`."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @classmethod
    def of_rows(cls, rows: Sequence[Sequence[int]], dtype: type) -> "Ragged":
        """Build a ragged array from Python lists."""
        offsets = lengths_to_offsets(list(map(len, rows)))
        return cls(np.fromiter(chain.from_iterable(rows), dtype, offsets[-1]), offsets)

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Ragged":
        """Build a ragged array from an Arrow list array with no nulls."""
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0])

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Return a zero-copy view of the UTF-8 bytes of an Arrow string array with no nulls."""
        texts = texts.cast(pa.large_binary())
        _, offset_buffer, data = texts.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def stacked(cls, arrays: Sequence["Ragged"]) -> "Ragged":
        """Concatenate ragged arrays along the row axis."""
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of `weights[value]` for each row."""
        return np.diff(lengths_to_offsets(weights[self.values])[self.offsets])

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[row_indices]
        lengths = self.offsets[1:][row_indices] - starts
        offsets = lengths_to_offsets(lengths)
        value_indices = np.repeat(starts - offsets[:-1], lengths)
        value_indices += np.arange(len(value_indices))
        return Ragged(self.values[value_indices], offsets)

    def filter(self, mask: np.ndarray) -> "Ragged":
        """Keep only the values where `mask` is true, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def expanded(self, lookup: "Ragged") -> "Ragged":
        """Replace each value with all values in `lookup[value]`, flattened within each row."""
        expansions = lookup.take(self.values)
        return Ragged(expansions.values, expansions.offsets[self.offsets])

    def ending_in(self, value: int) -> "Ragged":
        """Return a copy with `value` appended to each row."""
        values = np.insert(self.values, self.offsets[1:], value)
        return Ragged(values, self.offsets + np.arange(len(self.offsets)))

    def as_lists(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def as_bytes(self) -> pa.LargeBinaryArray:
        """Return a zero-copy Arrow binary view of each row's bytes."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def dictionary_encode_words(words: pa.ListArray) -> tuple[Ragged, pa.Array]:
    """Dictionary-encode lists of words, returning the rows of indices and the vocabulary."""
    encoded = words.flatten().dictionary_encode()
    return (
        Ragged(encoded.indices.to_numpy(), lengths_to_offsets(words.value_lengths())),
        encoded.dictionary,
    )


def string_hashes(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across processes. The high bits are best distributed."""
    data = Ragged.of_bytes(texts)
    positions = np.arange(len(data.values)) - np.repeat(data.offsets[:-1], data.lengths)
    byte_hashes = mix64((((positions + 1) << 8) | data.values).view(np.uint64))
    return mix64(
        np.diff(lengths_to_offsets(byte_hashes.view(np.int64))[data.offsets]).view(
            np.uint64
        )
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values so that nearby inputs map to distant outputs."""
    values = values * GOLDEN_RATIO_64
    return (values ^ (values >> np.uint64(32))) * GOLDEN_RATIO_64


def slices_by_size(sizes: Sequence[int] | np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most `limit`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slices_by_text_size(*texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Slice rows with `slices_by_size`, using their combined byte length across the given text columns."""
    return slices_by_size(
        sum(Ragged.of_bytes(column).lengths for column in texts), limit
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices holding at most `limit` bytes of `text`, or one oversized row."""
    for batch in batches:
        for row_slice in slices_by_text_size(batch["text"], limit=limit):
            yield batch[row_slice]
