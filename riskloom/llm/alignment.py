"""Banded alignment of two sequences under insertions and deletions."""

from collections.abc import Hashable, Sequence

import numpy as np

_INITIAL_BAND_SLACK = 64


def has_common_subsequence(
    left: np.ndarray, right: np.ndarray, min_length: int
) -> bool:
    """Return whether the sequences have a common subsequence of at least ``min_length`` items.

    Such an alignment skips at most ``len - min_length`` items of either sequence, which bounds its distance
    from the diagonal. Narrower bands are tried first; the widest band gives an exact result.
    """
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    shorter, longer = sorted(
        (seq[prefix_len : len(seq) - suffix_len].tolist() for seq in (left, right)),
        key=len,
    )
    min_length -= prefix_len + suffix_len
    if not 0 < min_length <= len(shorter):
        return min_length <= 0

    max_slack = len(shorter) - min_length
    slack = min(_INITIAL_BAND_SLACK, max_slack)
    while (
        banded_lcs_length(longer, shorter, slack, slack + len(longer) - len(shorter))
        < min_length
    ):
        if slack == max_slack:
            return False
        slack = min(8 * slack, max_slack)
    return True


def banded_lcs_length(
    columns: Sequence[Hashable],
    rows: Sequence[Hashable],
    lookbehind: int,
    lookahead: int,
) -> int:
    """Return the length of the longest common subsequence (LCS) within a diagonal band.

    ``rows[i]`` can only match ``columns[i - lookbehind : i + lookahead + 1]``. The band of each dynamic
    programming row is stored as a bit vector, with a zero bit wherever the score increases, so the next row
    is computed with a single addition (Crochemore, Iliopoulos, Pinzon and Reid, 2001).
    """
    width = lookbehind + lookahead + 1
    band_mask = (1 << width) - 1
    top_bit = 1 << width - 1
    match_masks: dict[Hashable, tuple[int, int]] = {}
    band, prefix_score = band_mask, 0
    for row in range(-lookahead, len(rows)):
        first_col = row - lookbehind
        last_col = row + lookahead
        if last_col < len(columns):
            mask, offset = match_masks.get(columns[last_col], (0, last_col))
            start = max(offset, first_col)
            match_masks[columns[last_col]] = (
                mask >> start - offset | 1 << last_col - start,
                start,
            )
        if row >= 0 and rows[row] in match_masks:
            mask, offset = match_masks[rows[row]]
            matched = band & (
                mask << offset - first_col
                if offset >= first_col
                else mask >> first_col - offset
            )
            band = (band + matched | band - matched) & band_mask
        prefix_score += not band & 1
        band = band >> 1 | top_bit
    return prefix_score + width - band.bit_count()


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    return int(np.append(left[:size] != right[:size], True).argmax())
