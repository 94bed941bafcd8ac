"""Executor-side NumPy helpers shared by several operators."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd


@dataclass(frozen=True)
class KeyTable:
    """A vectorized lookup table with 64-bit keys. The last value is the default for missing keys."""

    keys: pd.Index
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray, default: float) -> KeyTable:
        return cls(
            pd.Index(keys),
            np.concatenate(
                [values, np.full((1, *values.shape[1:]), default, values.dtype)]
            ),
        )

    def __getitem__(self, lookup_keys: np.ndarray) -> np.ndarray:
        return self.values.take(self.keys.get_indexer(lookup_keys), axis=0)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_start_indices(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the start index of its run of equal values."""
    return np.maximum.accumulate(
        np.where(run_start_mask(values), np.arange(len(values)), 0)
    )
