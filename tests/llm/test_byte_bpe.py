"""Test byte-level BPE encoding against tiktoken, and round-trip decoding."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from martworks.llm import queries
from martworks.llm.byte_bpe import Vocabulary, decode, encode, encode_and_verify
from martworks.llm.pieces import SPLIT_PATTERN, split_pieces
from tests.comparing import assert_rows_equal, planned
from tests.llm.corpus import documents, edge_case_documents, prose, read_rows

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


def build_tiktoken_encoder(vocabulary):
    ranks = {
        token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist()) if token
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_matches_tiktoken(spark, rows, vocabulary):
    tiktoken_encode = build_tiktoken_encoder(vocabulary)
    result = decode(encode(documents(spark, rows), vocabulary), vocabulary)
    expected = [
        (doc_id, tiktoken_encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows_equal(result.select("doc_id", "token_ids", "decoded"), expected)
    assert "Exchange" not in planned(result)


@settings(deadline=None, database=None, derandomize=True, max_examples=1000)
@given(st.lists(st.text("''  \n\xa0\x1cstrevmldS1.é😀", max_size=12), max_size=8))
def test_split_pieces_matches_regex(texts):
    pieces, offsets = split_pieces(texts)
    actual = [
        pieces[start:end].cast("string").to_pylist()
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@pytest.mark.parametrize(
    ("kind", "member"), [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\n")]
)
def test_character_classes_match_tiktoken(kind, member):
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    matcher = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=BYTE_VOCABULARY, special_tokens={}
    )
    _, offsets = split_pieces([member + character for character in characters])
    same_class = "".join(
        character
        for character, count in zip(characters, np.diff(offsets).tolist())
        if count == 1
    )
    assert same_class == bytes(matcher.encode_ordinary("".join(characters))).decode()


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(1)
    texts = [
        "I'll say it's THEY'RE  \n\n fine <|endoftext|> 1234567 ٣٣ 漢字かな 👩‍👩‍👧 é   ",
        "".join(
            "a{0} {0}{0}1".format(chr(code))
            for code in [*range(0x300), *range(0x2000, 0x2070), 0x3000, 0xFEFF]
        ),
        prose(3000, 2).replace(" ", ""),
        *(
            character * size
            for character in "a -é"
            for size in (2, 3, 31, 33, 1023, 1025)
        ),
        *(
            "".join(rng.choices("the rin's\n1.é漢", k=rng.randrange(60)))
            for _ in range(300)
        ),
    ]
    assert_matches_tiktoken(
        spark, [*enumerate(texts), *edge_case_documents()], vocabulary
    )


def test_ties_merge_leftmost_and_in_vocabulary_pieces_skip_merging(spark):
    small_vocabulary = Vocabulary.of(
        BYTE_VOCABULARY | {b"aa": 256, b"ab": 257, b"aab": 258, b"xyz": 300}
    )
    texts = ["aaa", "aaab", "aab", "abaab", "xyz", "xyzz", "ab" * 900 + "aaa"]
    assert_matches_tiktoken(spark, list(enumerate(texts)), small_vocabulary)


def test_query_digests_match_tiktoken(spark, vocabulary, sample_tables):
    tiktoken_encode = build_tiktoken_encoder(vocabulary)
    expected = []
    for doc_id, text in read_rows(sample_tables, "documents", "doc_id", "text"):
        ids = np.array(tiktoken_encode(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    result = queries.byte_bpe_round_trip(spark, sample_tables)
    assert planned(result).count("token_ids(") == 1
    assert_rows_equal(result, expected)


def test_encode_and_verify_matches_tiktoken_with_single_udf(spark, vocabulary):
    result = encode_and_verify(
        documents(spark, edge_case_documents()), vocabulary
    ).select("doc_id", "token_ids", "round_trips")
    tiktoken_encode = build_tiktoken_encoder(vocabulary)
    assert_rows_equal(
        result,
        [
            (doc_id, tiktoken_encode(text or ""), True)
            for doc_id, text in edge_case_documents()
        ],
    )
    assert (
        planned(result).count("ArrowEvalPython")
        == planned(result).count("verified(")
        == 1
    )


def test_null_and_unknown_ids_decode_to_null(spark):
    df = spark.sql(
        "VALUES array(104, 105), array(), NULL, array(1, NULL), array(256), array(-1)"
    ).toDF("ids")
    assert [
        row.decoded
        for row in decode(df, Vocabulary.of(BYTE_VOCABULARY), "ids").collect()
    ] == [b"hi", b"", *[None] * 4]


def test_empty_input_returns_no_tokens(spark):
    assert_matches_tiktoken(spark, [], Vocabulary.of(BYTE_VOCABULARY))


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary.of({b"a": 0})
