"""Computes per-byte code lengths with a static prediction by partial matching (PPM) model.

An n-gram is a byte together with its preceding bytes, packed into an integer at nine bits per byte, with the most
recent byte in the lowest bits. Byte values are offset by one, so a shorter n-gram is always a smaller integer.
Dropping an n-gram's last byte gives its context; dropping its first byte gives its parent in the context tree.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SYMBOL_BITS = 9
MAX_ORDER = 6
_SLAB_BYTES = 1 << 20


def suffix_mask(n_bytes: int) -> int:
    """Return the bitmask that selects the last ``n_bytes`` bytes of an n-gram."""
    return (1 << SYMBOL_BITS * n_bytes) - 1


def iter_ngram_batches(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram and row index for every byte of ``texts``, using up to ``order`` bytes of context.

    Batch size is bounded regardless of text length.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    for start in range(offsets[0], offsets[-1], _SLAB_BYTES):
        stop = min(start + _SLAB_BYTES, offsets[-1])
        overlap = min(start, order)
        symbols = (
            np.frombuffer(data_buffer, np.uint8)[start - overlap : stop].astype(
                np.int64
            )
            + 1
        )
        ngrams = symbols.copy()
        for lag in range(1, order + 1):
            ngrams[lag:] |= symbols[:-lag] << SYMBOL_BITS * lag
        ngrams = ngrams[overlap:]
        for context_len in range(order):
            positions = offsets + (context_len - start)
            ngrams[
                positions[(positions >= 0) & (positions < len(ngrams))]
            ] &= suffix_mask(context_len + 1)
        yield ngrams, np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, stop))
        )


class ContextTree:
    """PPM model for one language, using escape method C and full exclusion.

    In a context seen ``total`` times and followed by ``distinct`` different bytes, a byte has probability
    ``count / (total + distinct)``. The remaining mass is the probability of escaping to the next shorter context,
    where bytes already ruled out are excluded from the total. Because the model is not updated during scoring, this
    correction depends only on the context escaped from and is included in its escape cost. After an escape from
    the empty context, all unseen bytes are equally likely.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        """Build the model from sorted ``ngrams`` of all lengths and their counts. Every parent must be included."""
        self.order, self._grams = order, ngrams
        self._contexts, first_indices, context_indices = np.unique(
            ngrams >> SYMBOL_BITS, return_index=True, return_inverse=True
        )
        distinct_counts = np.bincount(context_indices)
        mass = np.bincount(context_indices, counts) + distinct_counts
        self._gram_bits = np.log2(mass[context_indices] / counts)

        masks = np.array([suffix_mask(n_bytes) for n_bytes in range(order + 1)])
        parent_indices = np.searchsorted(
            ngrams, ngrams & masks[np.searchsorted(masks, ngrams) - 1]
        )
        backoff_mass = mass[context_indices[parent_indices[first_indices]]]
        excluded_mass = np.bincount(context_indices, counts[parent_indices])
        backoff_mass[0], excluded_mass[0] = 256, min(distinct_counts[0], 255)
        self._escape_bits = np.log2(
            mass / distinct_counts * (backoff_mass - excluded_mass) / backoff_mass
        )

    def __len__(self) -> int:
        return len(self._grams)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        is_uncoded = np.ones(len(ngrams), bool)
        for length in range(self.order + 1, 0, -1):
            active_indices = np.flatnonzero(
                is_uncoded & (ngrams > suffix_mask(length - 1))
            )
            suffixes = ngrams[active_indices] & suffix_mask(length)
            found, cost = _lookup(self._grams, self._gram_bits, suffixes)
            cost[~found] = _lookup(
                self._contexts, self._escape_bits, suffixes[~found] >> SYMBOL_BITS
            )[1]
            bits[active_indices] += cost
            is_uncoded[active_indices[found]] = False
        return bits + 8 * is_uncoded


class CostTerms:
    """A subset of one language's contexts, stored as additive terms of its full :class:`ContextTree` code lengths.

    A byte costs 8 bits, plus the escape cost of each known context preceding it, plus the cost delta of each known
    n-gram ending at it. A delta replaces the cost of escaping and coding the n-gram's parent with the n-gram's own cost.
    """

    def __init__(
        self,
        ngrams: np.ndarray,
        cost_deltas: np.ndarray,
        escape_costs: np.ndarray,
        order: int,
    ):
        """Build from all sorted ``ngrams`` of these contexts, each with its cost delta and its context's escape cost."""
        self.order = order
        self._grams = ngrams
        self._changes = cost_deltas
        self._contexts, first_indices = np.unique(
            ngrams >> SYMBOL_BITS, return_index=True
        )
        self._escapes = escape_costs[first_indices]

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the contribution of these contexts to the code length of the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        for length in range(1, self.order + 2):
            active_indices = np.flatnonzero(ngrams > suffix_mask(length - 1))
            suffixes = ngrams[active_indices] & suffix_mask(length)
            bits[active_indices] += _lookup(self._grams, self._changes, suffixes)[1]
            bits[active_indices] += _lookup(
                self._contexts, self._escapes, suffixes >> SYMBOL_BITS
            )[1]
        return bits


def _lookup(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    found = keys[indices] == query_keys
    return found, np.where(found, values[indices], 0.0)
