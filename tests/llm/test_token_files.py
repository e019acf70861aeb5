import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riskloom.llm.bit_packing import required_bits, pack_bits, unpack_bits
from riskloom.llm.queries import stored_token_ids
from riskloom.llm.token_files import (
    ShardLayout,
    TokenShard,
    read_token_files,
    read_token_range,
    write_token_files,
)
from riskloom.llm.tokenizing import Vocabulary, tokenizer_file
from riskloom.session import session_settings
from tests.llm.corpus import EDGE_CASE_ROWS, documents, to_sorted_tuples, generate_text

WORD_BPE_PATH = tokenizer_file("word_bpe_49k.json")
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'.,:!sZ9é\u0301\u00a0\u0085\u2003\u3000\x1c\x0b漢Σ🙂|<",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join),
    min_size=1,
    max_size=8,
)


def get_reference_token_ids(path, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(path))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_little_endian_and_round_trips(bits):
    values = np.append(
        np.random.default_rng(bits).integers(2**bits, size=20), 2**bits - 1
    )
    packed = pack_bits(values, bits)
    assert len(packed) == 3 * bits
    assert int.from_bytes(packed, "little") == sum(
        int(value) << bits * position for position, value in enumerate(values)
    )
    assert unpack_bits(packed, bits)[:21].tolist() == values.tolist()


def test_bit_width_is_minimal_and_overflowing_ids_are_rejected():
    assert [required_bits(size) for size in (1, 2, 3, 32_768, 32_769)] == [
        1,
        1,
        2,
        15,
        16,
    ]
    with pytest.raises(ValueError):
        pack_bits(np.array([8]), 3)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_fragment_encoding_matches_full_text_encoding(name):
    vocabulary = Vocabulary(tokenizer_file(name))
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))

    @settings(max_examples=300, deadline=None, database=None)
    @given(EDGE_CASE_TEXTS)
    def assert_matches_reference(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            row.tolist() for row in vocabulary.encode(pa.array(texts)).rows()
        ] == expected

    assert_matches_reference()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    tokenizer.save(str(path := tmp_path / "prefixed.json"))
    texts = [generate_text(40, 1), ""]
    assert [
        row.tolist() for row in Vocabulary(path).encode(pa.array(texts)).rows()
    ] == get_reference_token_ids(path, texts)


def test_special_tokens_can_be_encoded_as_plain_text():
    assert (
        49407
        not in Vocabulary(WORD_BPE_PATH, special_as_text=True)
        .encode(pa.array(["a <|endoftext|>"]))
        .values
    )


def test_edge_case_rows_round_trip_in_order_and_support_range_reads(odd_docs, folder):
    eos_id = 2**16
    manifest_df = write_token_files(
        odd_docs,
        folder,
        Vocabulary(WORD_BPE_PATH),
        eos_id,
        ShardLayout(block_tokens=64),
    )
    (folder / "shard-00000000-000000-lost.tokens").write_text(
        "what a lost executor left"
    )
    rows = read_token_files(folder).orderBy("start").collect()
    stored_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in rows]

    doc_ids, texts = zip(*EDGE_CASE_ROWS)
    expected = zip(
        doc_ids,
        ([*ids, eos_id] for ids in get_reference_token_ids(WORD_BPE_PATH, texts)),
    )
    assert to_sorted_tuples(
        zip((row.doc_id for row in rows), stored_ids)
    ) == to_sorted_tuples(expected)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id in doc_ids if doc_id is not None),
    ]
    assert [row.start for row in rows] == list(
        accumulate(map(len, stored_ids), initial=0)
    )[:-1]

    all_token_ids = np.concatenate(stored_ids).tolist()
    for start, stop in ((63, 130), (5, 5), (100, 10**9)):
        assert (
            read_token_range(folder, start, stop).tolist() == all_token_ids[start:stop]
        )
    with pa.OSFile((folder / manifest_df.first().file).path) as file:
        assert TokenShard(file).bits == 17
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, folder, Vocabulary(WORD_BPE_PATH), eos_id)


def test_writer_rolls_over_when_shard_is_full(spark, folder):
    docs_df = documents(spark, [(1, "word " * 500_000)] * 4)
    manifest_df = write_token_files(
        docs_df, folder, Vocabulary(WORD_BPE_PATH), 2, ShardLayout(shard_tokens=1000)
    )
    assert [row.first_token for row in manifest_df.orderBy("file").collect()] == [
        0,
        1_000_002,
    ]


def test_skewed_key_is_split_across_partitions(spark, folder):
    docs_df = spark.range(1200, numPartitions=12).selectExpr(
        "if(id % 2 = 0, 600, id) AS doc_id", "'word' AS text"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest_df = write_token_files(docs_df, folder, Vocabulary(WORD_BPE_PATH), 2)
    assert max(row.n_documents for row in manifest_df.collect()) < 300
    stored_rows = read_token_files(folder).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == sorted(
        row.doc_id for row in docs_df.collect()
    )


def test_rejects_truncated_shard():
    with pytest.raises(ValueError):
        TokenShard(pa.BufferReader(bytes(100)))


def test_handles_empty_input(no_docs, folder):
    assert write_token_files(no_docs, folder, Vocabulary(WORD_BPE_PATH), 2).isEmpty()
    assert read_token_files(folder).collect() == []


def test_job_matches_reference_tokenizer(spark, data_dir, sample_texts):
    encoded = [
        np.array([*ids, 2], "<u4")
        for ids in get_reference_token_ids(WORD_BPE_PATH, sample_texts.values())
    ]
    expected = zip(
        sample_texts,
        accumulate(map(len, encoded), initial=0),
        map(len, encoded),
        map(zlib.crc32, encoded),
    )
    assert to_sorted_tuples(
        stored_token_ids(spark, data_dir).collect()
    ) == to_sorted_tuples(expected)


def test_trailing_whitespace_is_encoded_independently_of_next_text():
    path = tokenizer_file("byte_bpe_50k.json")
    texts = ["", "\n\n", "'", "a\n\n", "", "b", ""]
    assert [
        row.tolist() for row in Vocabulary(path).encode(pa.array(texts)).rows()
    ] == get_reference_token_ids(path, texts)
