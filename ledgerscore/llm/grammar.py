"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 2000).

Frequent pairs of adjacent symbols are repeatedly replaced with new symbols. The original algorithm
replaces one pair at a time. Here, each pass replaces every pair whose count is within a fixed factor of
the highest count, and overlaps are resolved in favor of the more frequent pair, so a shard needs only a
few vectorized passes.
"""

from typing import NamedTuple

import numpy as np

from ledgerscore.llm.arrays import GOLDEN_RATIO_64

# A rule is stored as three numbers, so it only saves space when used at least four times.
MIN_USES = 4

_COUNT_RANGE_PER_PASS = 8
_MIN_GAIN_PER_PASS = 0.02
_NO_RULE = np.iinfo(np.int32).max


class Grammar(NamedTuple):
    """A compressed sequence. `symbols` below `terminals` are token ids; the rest refer to rows of `rules`."""

    terminals: int
    rules: np.ndarray
    rule_lengths: np.ndarray
    symbols: np.ndarray

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decompress the token ids in [start, stop), expanding only the rules that overlap that range."""
        lengths = np.concatenate([np.ones(self.terminals, np.int64), self.rule_lengths])
        ends = lengths[self.symbols].cumsum()
        symbol_slice = slice(
            ends.searchsorted(start, "right"), ends.searchsorted(stop) + 1
        )
        symbols = self.symbols[symbol_slice]
        positions = ends[symbol_slice] - lengths[symbols] - start
        ids = np.empty(stop - start, np.uint32)
        left_children, right_children = self.rules.T.copy()
        while len(symbols) and len(ids):
            if positions.min() < 0 or positions.max() >= len(ids):
                in_range = (positions < len(ids)) & (positions + lengths[symbols] > 0)
                symbols = symbols[in_range]
                positions = positions[in_range]
            # A nonterminal written here is overwritten once expansion reaches its leftmost token id.
            ids[np.maximum(positions, 0)] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= self.terminals)
            rule_indices = symbols[nonterminal_indices] - self.terminals
            positions = positions[nonterminal_indices]
            left_symbols = left_children[rule_indices]
            symbols = np.concatenate([left_symbols, right_children[rule_indices]])
            positions = np.concatenate([positions, positions + lengths[left_symbols]])
        return ids


def compress(ids: np.ndarray) -> Grammar:
    """Compress uint32 token ids into a grammar, stopping once a pass at the `MIN_USES` threshold saves little."""
    num_terminals = int(ids.max(initial=0)) + 1
    symbols = ids
    rules = np.empty((0, 2), np.uint32)
    lengths = np.ones(num_terminals, np.uint32)
    threshold = len(ids)
    while len(symbols) > MIN_USES:
        # 32-bit pairs sort and hash about twice as fast, and most shards have few enough symbols to use them.
        pair_dtype, symbol_bits = (
            (np.uint32, 16) if len(lengths) <= 2**16 else (np.uint64, 32)
        )
        pairs = np.left_shift(symbols[:-1], symbol_bits, dtype=pair_dtype)
        pairs |= symbols[1:]
        candidates, counts = _frequent_pairs(pairs)
        if not len(candidates):
            break
        threshold = max(MIN_USES, min(threshold, counts[0]) // _COUNT_RANGE_PER_PASS)
        candidates = candidates[counts >= threshold]
        positions, ranks = _non_overlapping_occurrences(pairs, candidates)
        has_min_uses = np.bincount(ranks, minlength=len(candidates)) >= MIN_USES
        positions = positions[has_min_uses[ranks]]
        ranks = ranks[has_min_uses[ranks]]
        symbols = _replace_pairs(
            symbols, positions, (len(lengths) - 1 + has_min_uses.cumsum())[ranks]
        )
        new_rules = np.column_stack(
            np.divmod(candidates[has_min_uses], 1 << symbol_bits)
        ).astype(np.uint32)
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate(
            [lengths, lengths[new_rules].sum(axis=1, dtype=np.uint32)]
        )
        if threshold == MIN_USES and len(positions) <= _MIN_GAIN_PER_PASS * len(
            symbols
        ):
            break
    return Grammar(num_terminals, rules, lengths[num_terminals:], symbols)


def _frequent_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that occur at least `MIN_USES` times and their counts, most frequent first."""
    sorted_pairs = np.sort(pairs)
    has_min_run = sorted_pairs[MIN_USES - 1 :] == sorted_pairs[: 1 - MIN_USES]
    starts, stops = (
        np.flatnonzero(np.diff(has_min_run, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    order = np.argsort(starts - stops, kind="stable")
    return sorted_pairs[starts[order]], (stops - starts)[order] + MIN_USES - 1


def _non_overlapping_occurrences(
    pairs: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of non-overlapping candidate pairs, and the rank of each pair in `candidates`."""
    # On a hash collision, the less frequent pair is deferred to a later pass.
    pair_bits = 8 * pairs.itemsize
    slot_bits = len(candidates).bit_length() + 4
    multiplier = pairs.dtype.type(GOLDEN_RATIO_64 >> (64 - pair_bits))
    shift = pair_bits - slot_bits
    rank_by_slot = np.zeros(1 << slot_bits, np.int32)
    rank_by_slot[(candidates[::-1] * multiplier) >> shift] = np.arange(len(candidates))[
        ::-1
    ]
    slots = ((pairs * multiplier) >> shift).astype(np.intp)
    positions = np.flatnonzero(candidates[rank_by_slot].take(slots) == pairs)
    ranks = rank_by_slot[slots[positions]]

    overlaps = np.diff(positions) == 1
    ranks[
        _alternate_positions_in_runs(
            np.flatnonzero(overlaps & (ranks[1:] == ranks[:-1])) + 1
        )
    ] = _NO_RULE
    is_selected = ranks != _NO_RULE
    is_selected[1:] &= ~overlaps | (ranks[1:] < ranks[:-1])
    is_selected[:-1] &= ~overlaps | (ranks[:-1] < ranks[1:])
    selected_indices = np.flatnonzero(is_selected)
    return positions[selected_indices], ranks[selected_indices]


def _alternate_positions_in_runs(positions: np.ndarray) -> np.ndarray:
    """Return every other position in each run of consecutive positions, starting with the first."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-1) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


def _replace_pairs(
    symbols: np.ndarray, positions: np.ndarray, new_symbols: np.ndarray
) -> np.ndarray:
    keep_mask = np.ones(len(symbols), bool)
    keep_mask[positions + 1] = False
    compacted = symbols.compress(keep_mask)
    compacted[positions - np.arange(len(positions))] = new_symbols
    return compacted
