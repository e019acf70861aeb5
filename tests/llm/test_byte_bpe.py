import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.batches import Ragged
from riskloom.llm.byte_bpe import BytePairCodec, decode_ids, encode_texts
from riskloom.llm.queries import byte_pair_round_trip
from riskloom.llm.tokenizing import tokenizer_file
from tests.llm.corpus import EDGE_CASE_ROWS, to_sorted_tuples
from tests.llm.test_token_files import EDGE_CASE_TEXTS

CODEC = BytePairCodec.from_file(tokenizer_file("byte_bpe_50k.tiktoken"))


def build_reference_encoding(codec: BytePairCodec) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=codec.pattern, mergeable_ranks=codec.ranks, special_tokens={}
    )


REFERENCE_ENCODING = build_reference_encoding(CODEC)


def assert_round_trip(
    texts: list[str],
    codec: BytePairCodec = CODEC,
    reference: tiktoken.Encoding = REFERENCE_ENCODING,
) -> None:
    ids = codec.encode(pa.array(texts))
    assert [row.tolist() for row in ids.rows()] == list(
        map(reference.encode_ordinary, texts)
    )
    assert [row.tobytes().decode() for row in codec.decode(ids).rows()] == texts


def encode_reference_bytes(text: str | None) -> bytes:
    return np.array(REFERENCE_ENCODING.encode_ordinary(text or ""), "<u4").tobytes()


@settings(max_examples=200, deadline=None, database=None)
@given(
    EDGE_CASE_TEXTS
    | st.lists(
        st.text(st.characters(exclude_categories=["Cs", "Cn"])), min_size=1, max_size=5
    )
)
def test_encoding_matches_tiktoken_and_round_trips(texts):
    assert_round_trip(texts)


def test_merge_ties_resolve_leftmost_within_and_beyond_length_buckets():
    rng = random.Random(0)
    lengths = [*range(1, 70), 127, 128, 129, 511, 512, 513, 3000]
    assert_round_trip(
        [
            "".join(rng.choices(alphabet, k=n))
            for n in lengths
            for alphabet in ("a", "eth", "=-", "éß漢")
        ]
    )


def test_supports_custom_vocabulary_and_pattern():
    codec = BytePairCodec.from_file(
        tokenizer_file("byte_bpe_multi_50k.tiktoken"), r"[^\n]+|\n"
    )
    assert_round_trip(
        ["Grüße aus Köln,\n你好 世界", ""], codec, build_reference_encoding(codec)
    )


def test_rejects_incomplete_ranks_and_unknown_ids():
    with pytest.raises(ValueError):
        BytePairCodec({b"a": 0})
    with pytest.raises(IndexError):
        CODEC.decode(Ragged.of_lengths(np.array([60_000], "<u4"), [1]))


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    decoded_df = decode_ids(
        encode_texts(odd_docs, CODEC, keep=odd_docs.columns),
        CODEC,
        keep=["doc_id", "a.b", "ids"],
    )
    expected = [
        (doc_id, "extra", encode_reference_bytes(text), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_sorted_tuples(decoded_df.collect()) == to_sorted_tuples(expected)
    assert decode_ids(encode_texts(no_docs, CODEC), CODEC).collect() == []


def test_job_reports_encoded_and_decoded_digests(spark, data_dir, sample_texts):
    expected = [
        (
            doc_id,
            len(encode_reference_bytes(text)) // 4,
            sha256(encode_reference_bytes(text)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in sample_texts.items()
    ]
    assert to_sorted_tuples(
        byte_pair_round_trip(spark, data_dir).collect()
    ) == to_sorted_tuples(expected)
