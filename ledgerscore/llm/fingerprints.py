"""Fingerprint texts and their spans using polynomial prefix hashes (Karp and Rabin, 1987).

A single pass over a text computes the hash of every prefix. The hash of any span is the difference of two
prefix hashes, so spans can be compared in constant time and the longest common extension of two positions
can be found by binary search. Three 31-bit moduli give a 93-bit hash. The bases are fixed, so fingerprints
can be stored and compared across runs, but they are not resistant to deliberate collision attacks.

All functions return column expressions: they require no shuffle, process each row independently
(including duplicates), and leave aliasing to the caller. Null text is treated as empty. Positions are
zero-based code point offsets.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, greatest, lit

from ledgerscore.llm.arrays import Ragged, lengths_to_offsets, slices_by_text_size
from ledgerscore.llm.documents import text_or_empty

# The three largest primes below 2^31, each paired with an arbitrary base larger than any code point.
MODULI_AND_BASES = (
    (2_147_483_647, 742_938_285),
    (2_147_483_629, 1_343_714_438),
    (2_147_483_587, 950_706_376),
)

# The sum of this many (code point * power) products stays below 2^64, so it cannot overflow uint64.
_BLOCK = 4_096
_SLICE_BYTES = 2**20


def fingerprint(text: Column | str) -> Column:
    """Return the text's length and hash as 32 hex digits. Equal texts have equal fingerprints."""
    return _apply_prefix_hash_udf(
        lambda hashes: hashes.fingerprints(), "string", [text]
    )


def span_fingerprint(
    text: Column | str, start: Column | str, length: Column | str
) -> Column:
    """Return the `fingerprint` of a span, clipped to the text. A null or negative start or length counts as 0."""

    def fingerprint_spans(
        hashes: PrefixHashes, starts: np.ndarray, lengths: np.ndarray
    ) -> pa.Array:
        starts = np.minimum(starts, hashes.lengths)
        return hashes.span_fingerprints(
            starts, np.minimum(lengths, hashes.lengths - starts)
        )

    return _apply_prefix_hash_udf(fingerprint_spans, "string", [text], [start, length])


def longest_common_extension(
    text: Column | str,
    start: Column | str,
    other: Column | str,
    other_start: Column | str,
) -> Column:
    """Return the match length in code points from the given start positions, or 0 if either is past the end."""

    def extend(
        left: PrefixHashes,
        right: PrefixHashes,
        starts: np.ndarray,
        other_starts: np.ndarray,
    ) -> pa.Array:
        return pa.array(
            left.extension(
                np.minimum(starts, left.lengths),
                right,
                np.minimum(other_starts, right.lengths),
            )
        )

    return _apply_prefix_hash_udf(extend, "long", [text, other], [start, other_start])


def compare_texts(text: Column | str, other: Column | str) -> Column:
    """Compare two versions of a text and return a struct that locates the change.

    The struct holds both fingerprints and the lengths of the `common_prefix` and the non-overlapping
    `common_suffix`. `likeness` is the fraction of the longer text that these two cover: 1 for identical
    texts (including empty ones), and close to 1 if a single short span was changed, inserted or deleted.
    """

    def compare(left: PrefixHashes, right: PrefixHashes) -> pa.Array:
        prefix_len = left.extension(0, right, 0)
        suffix_len = _longest_match_lengths(
            np.minimum(left.lengths, right.lengths) - prefix_len,
            lambda size: left.spans_equal(
                left.lengths - size, right, right.lengths - size, size
            ),
        )
        max_len = np.maximum(left.lengths, right.lengths)
        similarity = np.divide(
            prefix_len + suffix_len,
            max_len,
            out=np.ones(len(max_len)),
            where=max_len > 0,
        )
        return pa.StructArray.from_arrays(
            [
                left.fingerprints(),
                right.fingerprints(),
                prefix_len,
                suffix_len,
                similarity,
            ],
            [
                "fingerprint",
                "other_fingerprint",
                "common_prefix",
                "common_suffix",
                "likeness",
            ],
        )

    schema = "fingerprint string, other_fingerprint string, common_prefix long, common_suffix long, likeness double"
    return _apply_prefix_hash_udf(compare, schema, [text, other])


class PrefixHashes:
    """Prefix hashes for a batch of texts. Methods take one position or length per text."""

    def __init__(self, texts: pa.Array):
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self._starts = lengths_to_offsets(self.lengths)[:-1]
        code_points = np.frombuffer(
            str(Ragged.of_bytes(texts).values.data, "utf-8").encode("utf-32-le"), "<u4"
        )
        blocks = np.zeros((len(code_points) // _BLOCK + 1, _BLOCK), np.uint32)
        # The leading zero represents the empty prefix. Add 1 so that U+0000 also contributes to the hash.
        blocks.ravel()[1 : len(code_points) + 1] = code_points + 1
        self._arrays = [
            _PrefixArray(blocks, modulus, base) for modulus, base in MODULI_AND_BASES
        ]

    def span_hashes(self, starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
        """Return the span hashes, with one row per text and one column per modulus."""
        absolute_starts = self._starts + starts
        return np.column_stack(
            [
                array.span(absolute_starts, absolute_starts + lengths)
                for array in self._arrays
            ]
        )

    def span_fingerprints(
        self, starts: np.ndarray | int, lengths: np.ndarray
    ) -> pa.Array:
        """Return the hex-encoded length and hashes of each text's span."""
        components = np.column_stack(
            [lengths.astype(np.uint64), self.span_hashes(starts, lengths)]
        ).astype(">u4")
        return pa.array([row.tobytes().hex() for row in components], pa.string())

    def fingerprints(self) -> pa.Array:
        """Return the hex-encoded length and hashes of each full text."""
        return self.span_fingerprints(0, self.lengths)

    def spans_equal(
        self, starts, other: "PrefixHashes", other_starts, lengths: np.ndarray
    ) -> np.ndarray:
        """Check whether each text's span equals the span in the same row of `other`."""
        return (
            self.span_hashes(starts, lengths)
            == other.span_hashes(other_starts, lengths)
        ).all(axis=1)

    def extension(self, starts, other: "PrefixHashes", other_starts) -> np.ndarray:
        """Return the length of the longest common extension from the given start positions."""
        limits = np.minimum(self.lengths - starts, other.lengths - other_starts)
        return _longest_match_lengths(
            limits,
            lambda lengths: self.spans_equal(starts, other, other_starts, lengths),
        )


class _PrefixArray:
    """Prefix sums of code_point * base^position for one modulus, stored within blocks and across blocks."""

    def __init__(self, blocks: np.ndarray, modulus: int, base: int):
        self._modulus = np.uint64(modulus)
        inverse = pow(base, -1, modulus)
        self._block_powers = self._powers(pow(base, _BLOCK, modulus), len(blocks))
        self._block_inverses = self._powers(pow(inverse, _BLOCK, modulus), len(blocks))
        self._inverses = self._powers(inverse, _BLOCK + 1)[1:]
        sums = blocks * self._powers(base, _BLOCK)
        self._within = np.cumsum(sums, axis=1, out=sums)
        self._before = lengths_to_offsets(
            self._times(sums[:, -1], self._block_powers).view(np.int64)
        ).view(np.uint64)

    def span(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(starts, _BLOCK)
        difference = self._prefix(ends) + self._modulus - self._prefix(starts)
        return self._times(
            self._times(difference, self._block_inverses[block]), self._inverses[offset]
        )

    def _prefix(self, ends: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(ends, _BLOCK)
        partial_sum = self._times(
            self._within[block, offset], self._block_powers[block]
        )
        return (self._before[block] + partial_sum) % self._modulus

    def _times(self, values: np.ndarray, residues: np.ndarray) -> np.ndarray:
        return values % self._modulus * residues % self._modulus

    def _powers(self, base: int, count: int) -> np.ndarray:
        powers = np.ones(1, np.uint64)
        while len(powers) < count:
            multiplier = np.uint64(pow(base, len(powers), int(self._modulus)))
            powers = np.concatenate([powers, powers * multiplier % self._modulus])
        return powers[:count]


def _longest_match_lengths(
    limits: np.ndarray, spans_match: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Find the longest matching span length for each row, up to its limit, by vectorized binary search."""
    low, high = np.zeros_like(limits), limits
    while (low < high).any():
        middle = (low + high + 1) // 2
        is_match = spans_match(middle)
        low = np.where(is_match, middle, low)
        high = np.where(is_match, high, middle - 1)
    return low


def _apply_prefix_hash_udf(
    func: Callable[..., pa.Array], result_type: str, texts: list, int_cols: list = ()
) -> Column:
    """Call `func` in an Arrow UDF with the `PrefixHashes` of each text column, followed by the integer columns."""
    text_count = len(texts)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = []
        for row_slice in slices_by_text_size(*columns[:text_count], limit=_SLICE_BYTES):
            hashes = [
                PrefixHashes(column[row_slice]) for column in columns[:text_count]
            ]
            results.append(
                func(
                    *hashes,
                    *(column[row_slice].to_numpy() for column in columns[text_count:]),
                )
            )
        return pa.concat_arrays(results)

    non_negative_cols = [greatest(column, lit(0)).cast("long") for column in int_cols]
    return arrow_udf(process_batch, result_type)(
        *map(text_or_empty, texts), *non_negative_cols
    )
