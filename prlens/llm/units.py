"""Token ids of whole texts from the ids of their distinct units."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from prlens.llm.wordspans import PrimeSpanHasher, ragged_positions, text_bytes

MAX_KNOWN = 1_500_000      # distinct units whose ids a worker keeps
MAX_IDS = 16_000_000       # ids of these units, 64 MB


class UnitEncoder:
    """Encodes texts that can be cut into units whose ids don't depend on each other.

    Each distinct unit is encoded once and remembered. ``encode`` turns a list of
    units into all their ids and the number of ids of each; ``cuts`` marks the
    bytes that begin a unit, besides the first of each text.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 cuts: Callable[[np.ndarray], np.ndarray]):
        self._encode, self._cuts = encode, cuts
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)
        self._starts = np.zeros(0, np.int64)
        self._sizes = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.int32)

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        blob = data.tobytes()
        flat, sizes = self._encode([blob[a:b].decode("utf-8") for a, b in zip(starts.tolist(), ends.tolist())])
        known = np.concatenate([self._known, hashes])
        order = np.argsort(known, kind="stable")
        self._known = known[order]
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(sizes) - sizes])[order]
        self._sizes = np.concatenate([self._sizes, sizes])[order]
        self._ids = np.concatenate([self._ids, flat.astype(np.int32)])

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self._known, hashes), max(len(self._known) - 1, 0))
        return at, self._known[at] != hashes if len(self._known) else np.ones(len(hashes), bool)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the offset of each text's first id; null and empty texts have none."""
        data, offsets = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        cut = self._cuts(data)
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes, index, inverse = np.unique(PrimeSpanHasher(data)(starts, ends), return_index=True, return_inverse=True)
        at, missing = self._find(hashes)
        if missing.any():
            if len(self._known) + missing.sum() > MAX_KNOWN or len(self._ids) > MAX_IDS:
                self._forget()
                missing[:] = True
            new = index[missing]
            self._learn(data, hashes[missing], starts[new], ends[new])
            at, _ = self._find(hashes)
        at = at[inverse]
        sizes = self._sizes[at]
        sums = np.concatenate([[0], np.cumsum(sizes)])
        return self._ids[ragged_positions(self._starts[at], sizes)], sums[np.searchsorted(starts, offsets)]
