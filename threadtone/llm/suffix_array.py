"""Per-bucket suffix array construction using the DC3 algorithm (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np

_MAX_KEY = 1 << 63


def _sort_sample_suffixes(triples: np.ndarray) -> np.ndarray:
    """Return the sample positions (1 or 2 modulo 3) in suffix order, given the encoded triple at each position."""
    # Sample one position past the end when needed, so the first half of the reduced string ends in a unique rank.
    size = len(triples) - 1
    sample_positions = np.concatenate(
        [np.arange(1, size + 1, 3), np.arange(2, size, 3)]
    )
    sample_triples = triples[sample_positions]
    order = np.argsort(sample_triples)
    triple_ranks = np.empty(len(sample_positions), np.int64)
    triple_ranks[order] = np.cumsum(np.diff(sample_triples[order], prepend=-1) != 0)
    if triple_ranks[order[-1]] < len(sample_positions):
        order = suffix_array(triple_ranks)
    sorted_positions = sample_positions[order]
    return sorted_positions[sorted_positions < size]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of a sequence of positive integers.

    Sorts and ranks the sample triples, recursing on the ranks until they are unique. Non-sample suffixes are then
    merged in: comparing one with a sample suffix takes only one or two symbols followed by a sample rank.
    """
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    # Tuples of symbols and ranks are packed into integers in this base. If triples could overflow, rank pairs first.
    base = max(size, int(symbols.max())) + 3
    padded = np.concatenate([symbols, np.zeros(3, np.int64)])
    pairs = padded[:-1] * base + padded[1:]
    if base**3 > _MAX_KEY:
        _, pairs = np.unique(pairs, return_inverse=True)
    sample = _sort_sample_suffixes(pairs[:-1] * base + padded[2:])
    ranks = np.zeros(size + 3, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)

    def symbol_rank_key(positions: np.ndarray) -> np.ndarray:
        return padded[positions] * base + ranks[positions + 1]

    def pair_rank_key(positions: np.ndarray) -> np.ndarray:
        return pairs[positions] * base + ranks[positions + 2]

    non_sample = 3 * np.argsort(symbol_rank_key(np.arange(0, size, 3)))
    is_mod1 = sample % 3 == 1
    insert_indices = np.searchsorted(
        symbol_rank_key(sample[is_mod1]), symbol_rank_key(non_sample)
    )
    insert_indices += np.searchsorted(
        pair_rank_key(sample[~is_mod1]), pair_rank_key(non_sample)
    )
    return np.insert(sample, insert_indices, non_sample)


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length in bytes for each pair of positions, capped at ``max_length``."""
    lengths = np.full(len(left), max_length)
    active = np.arange(len(left))
    for offset in range(max_length):
        is_equal = data[left + offset] == data[right + offset]
        if not is_equal.all():
            lengths[active[~is_equal]] = offset
            active = active[is_equal]
            left = left[is_equal]
            right = right[is_equal]
    return lengths


def flag_repeated_windows(
    data: np.ndarray, is_start: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over start positions: whether the window is duplicated, and whether it is the first occurrence.

    A window is the ``window_size`` bytes from a start position. Equal windows are adjacent in the suffix array. When
    a pair of adjacent suffixes is the previous pair shifted by one byte, their LCP lengths differ by one, so only the
    last pair in each such chain is compared.
    """
    order = suffix_array(data.astype(np.int64) + 1)
    order = order[is_start[order]]
    predecessors = np.full(len(data), -1)
    predecessors[order[1:]] = order[:-1]
    left = np.flatnonzero(predecessors >= 0)
    right = predecessors[left]
    continues_chain = (
        (np.diff(left, append=-1) == 1)
        & (np.diff(right, append=-1) == 1)
        & (data[left] == data[right])
    )
    chain_ends = np.flatnonzero(~continues_chain)
    match_ends = left[chain_ends] + _common_prefix_lengths(
        data, left[chain_ends], right[chain_ends], window_size
    )
    matches_predecessor, is_repeated, is_first = np.zeros((3, len(data)), bool)
    matches_predecessor[left] = (
        np.repeat(match_ends, np.diff(chain_ends, prepend=-1)) - left >= window_size
    )
    is_repeated[matches_predecessor] = is_repeated[
        predecessors[matches_predecessor]
    ] = True
    is_first[
        np.minimum.reduceat(order, np.flatnonzero(~matches_predecessor[order]))
    ] = True
    return is_repeated, is_first
