"""Deterministic, hash-based random sampling that any task can reproduce from the same keys."""

import functools
import math

import numpy as np

from domuscope.ml.blocks import Block

_MAX_EXACT_POISSON_MEAN = 64
# Fewer than 1 in 250 Poisson(1) samples exceed this value.
_TYPICAL_MAX_UNIT_DRAWS = 4


def _build_poisson_cdf_table() -> np.ndarray:
    """Build a table with the Poisson(m) CDF for each mean m, offset by m - 1 so the flattened table is sorted."""
    means = np.arange(1, _MAX_EXACT_POISSON_MEAN + 1)[:, None]
    counts = np.arange(2 * _MAX_EXACT_POISSON_MEAN)
    log_factorials = np.array([math.lgamma(count + 1) for count in counts])
    cdf = np.exp(counts * np.log(means) - means - log_factorials).cumsum(axis=1)
    return means - 1 + cdf / cdf[:, -1:]


_POISSON_CDF_TABLE = _build_poisson_cdf_table()


def _splitmix64(*keys: np.ndarray | int) -> np.ndarray:
    """Hash the broadcast ``keys`` with the SplitMix64 generator (Steele, Lea and Flood 2014)."""
    state = np.zeros(1, np.uint64)
    for key in keys:
        state = (
            state + 0x9E3779B97F4A7C15 + np.asarray(key).astype(np.uint64, copy=False)
        )
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            state ^= state >> shift
            state *= multiplier
        state ^= state >> 31
    return state


def uniform(*keys: np.ndarray | int) -> np.ndarray:
    """Return uniform samples in the open interval (0, 1), one per combination of the broadcast ``keys``."""
    state = _splitmix64(*keys)
    state >>= 24
    samples = state.view(np.int64).astype(float)
    samples += 0.5
    samples *= 2.0**-40
    return samples


@functools.lru_cache(maxsize=16)
def _feature_keys(purpose: tuple[int, ...], features: int) -> np.ndarray:
    return _splitmix64(*purpose, np.arange(features))


def uniform_per_feature(
    purpose: tuple[int, ...], node_ids: np.ndarray, features: int
) -> np.ndarray:
    """Return a node-by-feature matrix of :func:`uniform` samples."""
    return uniform(
        _feature_keys(purpose, features)[:, None] + node_ids.astype(np.uint64)
    ).T


def bootstrap_sample(block: Block, seed: int, tree: int) -> Block:
    """Return the Poisson bootstrap sample for one tree: each occurrence of a row is drawn Poisson(1) times."""
    sample_counts = times_drawn(block.weights, block.keys, seed, tree)
    return Block(block.features, block.labels, sample_counts, block.keys).take(
        np.flatnonzero(sample_counts > 0)
    )


def times_drawn(
    copies: np.ndarray, keys: np.ndarray, seed: int, tree: int
) -> np.ndarray:
    """Return the :func:`bootstrap_sample` weights for rows with these ``copies`` and ``keys``; 0 if out-of-bag."""
    uniforms = uniform(seed, tree, keys)
    counts = sum(
        (uniforms > threshold).view(np.uint8)
        for threshold in _POISSON_CDF_TABLE[0, :_TYPICAL_MAX_UNIT_DRAWS]
    ).astype(float)
    slow_path_idx = np.flatnonzero(
        (copies > 1) | (uniforms > _POISSON_CDF_TABLE[0, _TYPICAL_MAX_UNIT_DRAWS])
    )
    exact_idx = slow_path_idx[copies[slow_path_idx] <= _MAX_EXACT_POISSON_MEAN]
    approx_idx = slow_path_idx[copies[slow_path_idx] > _MAX_EXACT_POISSON_MEAN]
    cdf_row = copies[exact_idx] - 1
    counts[exact_idx] = (
        np.searchsorted(_POISSON_CDF_TABLE.ravel(), cdf_row + uniforms[exact_idx])
        - cdf_row * _POISSON_CDF_TABLE.shape[1]
    )
    if len(approx_idx):
        # For large means, use the normal approximation to the Poisson distribution (Box and Muller 1958).
        angle = 2 * np.pi * uniform(seed, tree, keys[approx_idx], 1)
        noise = np.sqrt(
            -2 * np.log(uniforms[approx_idx]) * copies[approx_idx]
        ) * np.cos(angle)
        counts[approx_idx] = np.rint(copies[approx_idx] + noise)
    return counts
