"""Vectorized extraction of word shapes from a batch of texts.

A shape uses ``X`` for a run of uppercase letters, ``x`` for a run of other letters and ``d`` for each digit. ASCII
punctuation is preserved and any other character becomes ``~``: ``Jo.Doe7@mail.org`` maps to ``Xx.Xxd@x.x``.
"""

import re
from collections.abc import Mapping, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.batches import Ragged

# Higher code points are clipped to this one, a CJK ideograph.
_MAX_CLASSIFIED_CODE_POINT = 0x20000


class Words(NamedTuple):
    """Tokenized words. Positions are code point offsets into the newline-joined texts."""

    starts: np.ndarray
    ends: np.ndarray
    forms: np.ndarray
    traits: list[list[str]]
    line_offsets: np.ndarray
    text_starts: np.ndarray

    def forms_at(self, offset: int) -> np.ndarray:
        """Return the form at relative ``offset`` from each word in the same line, or 0 if out of range."""
        line_ids = np.repeat(
            np.arange(len(self.line_offsets) - 1), np.diff(self.line_offsets)
        )
        padded_indices = np.arange(len(line_ids)) + (line_ids + 1) * abs(offset)
        padded = np.zeros(
            len(line_ids) + len(self.line_offsets) * abs(offset), self.forms.dtype
        )
        padded[padded_indices] = self.forms
        return padded[padded_indices + offset]


def tokenize_words(texts: Sequence[str], cues: Mapping[str, str]) -> Words:
    """Split texts on whitespace. A word's form combines its shape with the cue group its letters match, if any.

    ``traits[form]`` lists a form's feature names; form 0 represents a line boundary.
    """
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
    classes = _build_char_class_table().take(code_points, mode="clip")
    is_visible = classes > ord(" ")
    is_letter = classes | 32 == ord("x")
    boundaries = np.flatnonzero(np.diff(is_visible, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]

    def extract_words(characters: np.ndarray, mask: np.ndarray) -> pa.Array:
        lengths = np.add.reduceat(mask, starts, dtype=np.int64)
        return Ragged.of_lengths(characters[mask].astype(np.uint8), lengths).to_binary()

    shapes = extract_words(
        classes, is_visible & ~(is_letter & (classes == np.roll(classes, 1)))
    ).dictionary_encode()
    letters = extract_words(np.minimum(code_points, 127) | 32, is_letter)
    cue_ids = (
        pc.index_in(letters, pa.array(list(cues), pa.large_binary()))
        .fill_null(len(cues))
        .to_numpy()
    )
    forms = pa.array(
        shapes.indices.to_numpy().astype(np.int64) * (len(cues) + 1) + cue_ids
    ).dictionary_encode()

    shape_names = shapes.dictionary.to_pylist()
    cue_names = [*cues.values(), ""]
    id_pairs = (divmod(form, len(cue_names)) for form in forms.dictionary.to_pylist())
    features = [
        ["edge"],
        *(
            _shape_features(shape_names[shape].decode(), cue_names[cue])
            for shape, cue in id_pairs
        ),
    ]
    line_offsets = np.unique(
        np.append(0, np.searchsorted(starts, np.flatnonzero(code_points == ord("\n"))))
    )
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return Words(
        starts, ends, forms.indices.to_numpy() + 1, features, line_offsets, text_starts
    )


def _shape_features(shape: str, cue: str) -> list[str]:
    core = shape.lstrip("\"'<~").rstrip("\"'>~.,;:!?#$%&*")
    short_shape = re.sub("d+", "d", core)
    return [
        f"core={core}",
        f"outline={short_shape}",
        f"outline={short_shape},digits={core.count('d')}",
        f"marks={re.sub('[Xxd]+', 'w', core)}",
        f"letters={short_shape if set(short_shape) <= set('Xx') else ''}",
        f"end={shape[-1] if shape[-1] in '.,:' else ''}",
        f"cue={cue}",
        f"cue={cue},first={shape[0]}",
        f"at-sign={'@' in core[1:]},digit={'d' in core},colons={core.count(':') > 2}",
    ]


@cache
def _build_char_class_table() -> np.ndarray:
    def classify(character: str) -> str:
        if character.isalpha():
            return "X" if character.isupper() else "x"
        if character.isspace():
            return " "
        return (
            "d"
            if character.isdecimal()
            else character if " " < character < "\x7f" else "~"
        )

    return np.frombuffer(
        "".join(
            classify(chr(code_point))
            for code_point in range(_MAX_CLASSIFIED_CODE_POINT + 1)
        ).encode(),
        np.uint8,
    )
