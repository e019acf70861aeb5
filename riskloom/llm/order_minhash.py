"""Order MinHash, based on Marçais, DeBlasio, Pandey and Kingsford (Bioinformatics 35, 2019).

Each band applies its own hash function to a text's occurrence-labelled shingles, selects the few with the
smallest hashes and lists them in text order. Two texts collide in a band only if they have those shingles
in the same order, so collisions reflect edit similarity rather than just set overlap.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh32_intdigest

from riskloom.llm.hashing import label_occurrences, splitmix64

_HASHES_PER_BATCH = 2**22


def word_hashes(text: str) -> np.ndarray:
    """Lowercase the text, split it on ASCII whitespace and hash each word."""
    words = text.lower().encode().split()
    return np.fromiter(map(xxh32_intdigest, words), np.uint32, len(words))


@dataclass(frozen=True)
class OrderMinHash:
    """An LSH sketch in which texts of similarity ``s`` collide in a band with probability about ``s ** minima``.

    With the defaults, the false negative rate at similarity 0.8 is 3 in 100,000.
    """

    shingle_words: int = 5
    minima: int = 4
    bands: int = 20

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Hash each sliding window of words, in text order. A text shorter than the window is a single shingle."""
        window_size = min(self.shingle_words, len(words))
        return splitmix64(
            np.correlate(words.astype(np.uint64), self._factors[:window_size])
            if window_size
            else np.zeros(1)
        )

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band."""
        labelled = label_occurrences(shingles)
        if len(labelled) <= self.minima:
            selected = np.tile(labelled, (self.bands, 1))
        else:
            multipliers = self._factors[: self.bands, None]
            bands_per_batch = max(1, _HASHES_PER_BATCH // len(labelled))
            hash_batches = (
                labelled * multipliers[band : band + bands_per_batch]
                for band in range(0, self.bands, bands_per_batch)
            )
            min_indices = [
                np.sort(hashes.argpartition(self.minima - 1)[:, : self.minima])
                for hashes in hash_batches
            ]
            selected = labelled[np.concatenate(min_indices)]
        return (
            selected @ self._factors[: selected.shape[1]] + self._factors[: self.bands]
        ).view(np.int64)

    @cached_property
    def _factors(self) -> np.ndarray:
        """Hash multipliers, forced to be odd so that multiplication permutes the 64-bit values."""
        return (
            splitmix64(np.arange(max(self.bands, self.minima, self.shingle_words))) | 1
        )
