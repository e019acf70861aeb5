"""Word vectors by random indexing (Kanerva, Kristofersson and Holst, 2000).

Every term has a fixed, sparse, random index vector. Its context vector is the sum of its neighbours' index
vectors over all occurrences, so terms with similar contexts get similar vectors. The sums are integers, so
partial results can be merged in any order. Each word yields two terms: its spelling and its word shape
(letters and digits replaced by their character class), which also gives out-of-vocabulary words a vector.
"""

import string
from collections.abc import Iterable
from itertools import product

import numpy as np
from xxhash import xxh32_intdigest

from riskloom.llm.hashing import splitmix64

DIMENSIONS = 64
POOLED_SIZE = 2 * DIMENSIONS + 4

_SPELLINGS, _FORMS = 2**14, 2**12
_NONZEROS = 4
_CHAR_CLASS_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"X" * 26 + b"d" * 10 + b"x" * (26 + 128),
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def context_sums(texts: Iterable[bytes]) -> np.ndarray:
    """Return one row per term: its context vector over ``texts``, with its occurrence count in the last column."""
    hashes = splitmix64(np.arange((_SPELLINGS + _FORMS) * _NONZEROS)).reshape(
        -1, _NONZEROS
    )
    positions = (hashes % DIMENSIONS).astype(np.int64)
    signs = np.where(hashes >> 63, 1, -1)
    sums = np.zeros((_SPELLINGS + _FORMS, DIMENSIONS + 1), np.int64)
    for terms in map(_hash_terms, texts):
        np.add.at(sums[:, DIMENSIONS], terms.ravel(), 1)
        for left, right in product(terms[:, :-1], terms[:, 1:]):
            targets = np.append(left, right)
            neighbours = np.append(right, left)
            flat_indices = targets[:, None] * sums.shape[1] + positions.take(
                neighbours, axis=0
            )
            np.add.at(
                sums.ravel(),
                flat_indices.ravel(),
                signs.take(neighbours, axis=0).ravel(),
            )
    return sums


def word_vectors(sums: np.ndarray) -> np.ndarray:
    """Return mean-centred, L2-normalized context vectors. Unseen terms get zero vectors."""
    contexts = sums[:, :DIMENSIONS]
    occurrences = sums[:, DIMENSIONS:]
    centred = contexts - occurrences * (
        contexts.sum(axis=0) / max(occurrences.sum(), 1)
    )
    return (
        centred / np.maximum(np.linalg.norm(centred, axis=1, keepdims=True), 1e-9)
    ).astype(np.float32)


def pool_word_vectors(text: bytes, vectors: np.ndarray) -> np.ndarray:
    """Return a text's mean spelling and word shape vectors, their norms, and two features that mean pooling loses.

    The extra features are the log word count and the fraction of words with the same hash as the previous word.
    """
    terms = _hash_terms(text)
    n_words = max(terms.shape[1], 1)
    term_counts = (np.unique(row, return_counts=True) for row in terms)
    means = (
        np.array(
            [
                counts.astype(np.float32) @ vectors[term_ids]
                for term_ids, counts in term_counts
            ]
        )
        / n_words
    )
    repeat_ratio = np.count_nonzero(terms[0, 1:] == terms[0, :-1]) / n_words
    return np.concatenate(
        [means.ravel(), np.linalg.norm(means, axis=1), [np.log(n_words), repeat_ratio]]
    )


def _hash_terms(text: bytes) -> np.ndarray:
    """Return two rows of term ids: each word's spelling and word shape, hashed into disjoint bucket ranges."""
    spelling_hashes, shape_hashes = (
        np.fromiter(map(xxh32_intdigest, variant.split()), np.int64)
        for variant in (text, text.translate(_CHAR_CLASS_TABLE, _CONTINUATION_BYTES))
    )
    return np.array([spelling_hashes % _SPELLINGS, _SPELLINGS + shape_hashes % _FORMS])
