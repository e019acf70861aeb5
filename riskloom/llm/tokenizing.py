"""Tokenize texts with a saved vocabulary, encoding each distinct word only once.

BPE tokenizers never merge across pre-tokenization boundaries. Texts are therefore split at a subset of
those boundaries with vectorized operations, and only uncached fragments are passed to the tokenizer.
"""

import os
import string
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from riskloom.llm.batches import TOKEN_DTYPE, Ragged, chunk_ranges_by_size

ENCODING_BATCH_BYTES = 4 * 2**20

_CACHE_BYTES = 16 * 2**20
_CHARACTERS_PER_CALL = 2**15

_UNSURE, _SPACE, _NEWLINE, _LETTER, _MARK, _VISIBLE = range(6)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PROBE_TEXT = (
    "It's a  test, isn't it?\nYes.\n\nTwo words: 12 345 (ok)!\n \tÜber  é ΟΔΟΣ. end "
)


def _build_byte_classes() -> bytes:
    classes = np.full(256, _VISIBLE, np.uint8)
    classes[[*range(0x20), *_UNICODE_SPACE_LEAD_BYTES]] = _UNSURE
    classes[list(string.ascii_letters.encode())] = _LETTER
    classes[list(b'!"#$%&()*,.:;?')] = _MARK
    classes[list(b" \n")] = _SPACE, _NEWLINE
    return classes.tobytes()


_BYTE_CLASSES = _build_byte_classes()


def split_into_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all fragments and the index of each text's first fragment.

    Texts are split before a space or newline that directly precedes a visible character, after
    such a newline, and before punctuation that follows a letter.
    """
    data, text_offsets = Ragged.of_binary(texts)
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    current_class = classes[:-1]
    next_class = classes[1:].copy()
    # Prevent lookahead across text boundaries.
    next_class[text_offsets[(text_offsets > 0) & (text_offsets < len(data))] - 1] = (
        _UNSURE
    )
    is_last_newline = (current_class == _NEWLINE) & (next_class >= _LETTER)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = is_last_newline | (current_class == _SPACE) & (
        next_class >= _LETTER
    )
    is_start[1:-1] |= is_last_newline | (current_class == _LETTER) & (
        next_class == _MARK
    )
    is_start[text_offsets] = True
    offsets = np.flatnonzero(is_start)
    return Ragged(data, offsets).to_binary(), np.searchsorted(offsets, text_offsets)


class FragmentEncoder:
    """Encodes texts with a size-limited fragment cache, calling ``encode_fn`` on cache misses."""

    def __init__(self, encode_fn: Callable[[list[str]], Ragged]):
        self._encode_new = encode_fn
        self._fragments = pa.array([], pa.large_binary())
        self._ids = Ragged.of_lengths(np.empty(0, TOKEN_DTYPE), [])

    def __call__(self, texts: pa.Array) -> Ragged:
        fragments, text_offsets = split_into_fragments(texts)
        dict_encoded = fragments.dictionary_encode()
        dict_indices = (
            pc.index_in(self._fragments, dict_encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )

        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._fragments) + np.arange(
            len(cache_misses)
        )
        new_fragments = dict_encoded.dictionary.take(cache_misses)
        ids = self._ids.followed_by(
            self._encode_new(new_fragments.cast(pa.large_string()).to_pylist())
        )
        if self._fragments.nbytes < _CACHE_BYTES:
            self._fragments, self._ids = (
                pa.concat_arrays([self._fragments, new_fragments]),
                ids,
            )
        return ids.take(cache_indices[dict_encoded.indices.to_numpy()]).joined(
            text_offsets
        )


class Vocabulary:
    """A ``tokenizers`` definition file that is serialized to the executors with the job.

    No special tokens are added. Special tokens within a text are encoded as their ids (the library default)
    unless ``special_as_text`` is set. Texts are encoded whole if a probe shows that tokenization crosses words.
    """

    def __init__(self, path: str | Path, special_as_text: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._special_as_text = special_as_text

    def __getstate__(self) -> dict:
        return {
            "_definition": self._definition,
            "_special_as_text": self._special_as_text,
        }

    @property
    def size(self) -> int:
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        return (
            self._by_fragment(texts)
            if self._by_fragment
            else self._encode_each(texts.to_pylist())
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._special_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_fragment(self) -> FragmentEncoder | None:
        encoder = FragmentEncoder(self._encode_each)
        probe = _PROBE_TEXT + "  ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        return (
            encoder
            if np.array_equal(
                encoder(pa.array([probe])).values, self._encode_each([probe]).values
            )
            else None
        )

    def _encode_each(self, texts: list[str]) -> Ragged:
        ids = [np.empty(0, TOKEN_DTYPE)]
        lengths = np.zeros(len(texts), np.int64)
        for start, stop in chunk_ranges_by_size(
            np.fromiter(map(len, texts), np.int64), _CHARACTERS_PER_CALL
        ):
            encoding = self._tokenizer.encode(
                texts[start:stop], is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN_DTYPE))
            lengths[start:stop] = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=stop - start
            )
        return Ragged.of_lengths(np.concatenate(ids), lengths)


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)
