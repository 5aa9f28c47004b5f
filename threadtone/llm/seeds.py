"""Minimizers: assign each window of a text a seed that depends only on its bytes and rarely changes as it slides."""

import numpy as np
import pyarrow as pa

from threadtone.llm.ragged import flatten_bytes, lengths_to_offsets

_POSITION_BITS = 17
MAX_TEXT_BYTES = 1 << _POSITION_BITS - 1
_HASH_BASE = 0x9E3779B97F4A7C15


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


class SeedFinder:
    """Computes the minimizer of each ``window``-byte window: the minimum hash of its ``seed_length``-byte substrings."""

    RUNS = "runs ARRAY<STRUCT<seed BIGINT, start INT, end INT, occurrences INT>>"

    def __init__(self, window: int, seed_length: int):
        self._window = window
        self._seed_length = seed_length
        self._positions = np.arange(1 << _POSITION_BITS, dtype=np.uint64)
        self._powers, self._inverse_powers = (
            np.cumprod(np.full(len(self._positions), base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )

    def _rolling_hashes(self, data: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._inverse_powers[: len(data)], out=prefix_sums[1:])
        window_sums = (
            prefix_sums[self._seed_length :] - prefix_sums[: -self._seed_length]
        )
        return window_sums * self._powers[self._seed_length : len(data) + 1]

    def _runs(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        hashes = self._rolling_hashes(data)
        # Pack the position into the low bits so that ties resolve to the leftmost hash.
        packed = (
            hashes >> _POSITION_BITS << _POSITION_BITS | self._positions[: len(hashes)]
        )
        minimizers = _sliding_minimum(packed, self._window - self._seed_length + 1)
        is_new_minimizer = np.append(True, minimizers[1:] != minimizers[:-1])
        is_new_minimizer[offsets[:-1]] = True
        starts = np.flatnonzero(is_new_minimizer)
        seeds = hashes[minimizers[starts] % (1 << _POSITION_BITS)].view(np.int64)

        text_ids = np.searchsorted(offsets, starts, "right") - 1
        starts, window_counts = (
            starts - offsets[text_ids],
            np.diff(offsets) - self._window + 1,
        )
        seeds, starts, text_ids = (
            values[starts < window_counts[text_ids]]
            for values in (seeds, starts, text_ids)
        )
        run_indices = np.flatnonzero((starts == 0) | (seeds != np.roll(seeds, 1)))
        next_starts = np.roll(starts[run_indices], -1)
        ends = np.where(
            next_starts > 0, next_starts, window_counts[text_ids[run_indices]]
        )
        fields = [
            seeds[run_indices],
            starts[run_indices],
            ends,
            np.diff(run_indices, append=len(starts)),
        ]
        runs = pa.StructArray.from_arrays(
            fields, ["seed", "start", "end", "occurrences"]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(text_ids[run_indices])), runs
        )

    def __call__(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return each text's runs of windows that share a ``seed``, with the number of positions it was selected at.

        Each text must be at least one window and at most ``MAX_TEXT_BYTES`` long.
        """
        _, offsets = flatten_bytes(texts)
        batch_starts = np.flatnonzero(
            np.diff(offsets[:-1] // (MAX_TEXT_BYTES // 2), prepend=-1)
        )
        return [
            pa.concat_arrays(
                [
                    self._runs(texts[start:end])
                    for start, end in zip(batch_starts, [*batch_starts[1:], len(texts)])
                ]
            )
        ]
