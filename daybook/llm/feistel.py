"""A keyed permutation of [0, size) for any size, computed independently for each value."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from daybook.llm.arrays import splitmix64

_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A balanced Feistel network with cycle-walking (Black and Rogaway 2002).

    The network permutes the integers below the next power of four. Any output at or above `size`
    is fed through the network again, which takes fewer than four passes on average.
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(
            indices, lambda values: self._network(values, self._step_keys())
        )

    def backward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(
            indices, lambda values: self._network(values, self._step_keys()[::-1])
        )

    def _walk(
        self, indices: np.ndarray, permute_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only the numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute_fn(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = np.uint64(2**half_bits - 1)
        left = values >> np.uint64(half_bits)
        right = values & mask
        for round_key in round_keys:
            left, right = right, left ^ (splitmix64(right ^ round_key) & mask)
        return right << np.uint64(half_bits) | left

    def _step_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(self.key.encode()).digest(8 * _ROUNDS), "<u8"
        )
