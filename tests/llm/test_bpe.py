"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import codecs
import hashlib
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.llm import bpe
from cohortlens.llm.queries import read_vocabulary, token_digests
from cohortlens.llm.transducer import MergeTransducer, Utf8StreamDecoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    add_conflicting_columns,
)
from tests.support import rows_by_key, read_input, collect_rows, get_sample_data_dir


def make_tiktoken_encoding(
    ranks: dict[bytes, int], pattern: str = bpe.SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks(spark):
    return read_vocabulary(spark)


@pytest.fixture(scope="module")
def library(ranks):
    return make_tiktoken_encoding(ranks)


def test_encoding_matches_tiktoken_for_arbitrary_text(ranks, library):
    encoder = bpe.TextEncoder(ranks)
    decoder = bpe.TextDecoder(ranks)

    @settings(max_examples=500, deadline=None)
    @given(
        st.text(
            st.characters(exclude_categories=["Cs"])
            | st.sampled_from(" \n\t\x1c\x85\xa0'stella0.")
        )
    )
    def check(text):
        ids = np.frombuffer(encoder.encode([text])[0], "<u4")
        assert (
            ids.tolist() == library.encode_ordinary(text)
            and decoder.decode(ids) == text
        )

    check()


def test_pretokenization_matches_tiktoken_for_first_four_unicode_planes():
    # Each marker merges with the next byte, so the IDs show whether it is in the same pre-token as the next character.
    markers = "a1!"
    tokens = [
        prefix + bytes([byte])
        for prefix in (b"", *map(str.encode, markers))
        for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    characters = (
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [
        marker + marker.join(block)
        for block in batched(characters, 256)
        for marker in markers
    ]
    reference_encoding = make_tiktoken_encoding(ranks)
    for text, ids in zip(texts, bpe.TextEncoder(ranks).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == reference_encoding.encode_ordinary(
            text
        )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("abc")),
)
def test_transducer_matches_tiktoken_for_any_vocabulary_despite_arc_eviction(
    tokens, pieces
):
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([n]) for n in range(256)), *map(str.encode, tokens)]
        )
    }
    pieces = [*pieces, *tokens, "".join(pieces) * 3]
    expected = list(map(make_tiktoken_encoding(ranks, ".+").encode_ordinary, pieces))
    for transducer in (MergeTransducer(ranks), MergeTransducer(ranks, max_arcs=3)):
        assert transducer.encode(pa.array(pieces, pa.binary())).to_pylist() == expected


@given(
    st.lists(
        st.binary(max_size=4)
        | st.sampled_from([b"\xf0\x9f", b"\x98", b"\x80", b"\xe6", b"\xc3"])
    )
)
def test_incremental_utf8_decoding_matches_one_shot_decoding(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.finish() == b"".join(
        chunks
    ).decode(errors="replace")


def test_streaming_decode_emits_characters_as_soon_as_complete(ranks, library):
    ids = library.encode_ordinary("a𓀀 ǅ鱻😀")
    utf8_decoder = codecs.getincrementaldecoder("utf-8")()
    expected = [
        utf8_decoder.decode(library.decode_single_token_bytes(token)) for token in ids
    ]
    assert "" in expected
    assert list(bpe.TextDecoder(ranks).stream(np.array([token]) for token in ids)) == [
        *expected,
        "",
    ]


def test_round_trip_handles_edge_case_rows(spark, ranks, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "ab" * 20_000,
        " " * 5_000 + "x",
        random_text(0, 40_000, "abé😀"),
        "x",
        "x",
    ]
    docs = add_conflicting_columns(
        documents(spark, texts, [None] * len(texts))
    ).selectExpr("*", "1 token_ids", "2 decoded")
    result = collect_rows(bpe.decode(bpe.encode(docs, ranks), ranks))
    assert [row["token_ids"] for row in result] == [
        library.encode_ordinary(text or "") for text in texts
    ]
    assert [row["decoded"] for row in result] == [text or "" for text in texts]
    assert_conflicting_columns_preserved(result[0])
    assert bpe.decode(bpe.encode(docs.limit(0), ranks), ranks).isEmpty()


def test_unknown_ids_decode_to_replacement_characters(spark, ranks):
    sequences = [(None,), ([ranks[b"a"], -1, None, 10**6, ranks[b"\xc3"]],)]
    decoded_df = bpe.decode(
        spark.createDataFrame(sequences, "token_ids array<long>"), ranks
    )
    assert [row["decoded"] for row in collect_rows(decoded_df)] == [
        "",
        "a" + "\ufffd" * 4,
    ]


def test_token_digests_match_tiktoken(spark, library):
    result = rows_by_key(token_digests(spark, get_sample_data_dir("sf0.001")), "doc_id")
    for doc in read_input(get_sample_data_dir("sf0.001"), "documents"):
        ids = np.array(library.encode_ordinary(doc["text"]), "<u4")
        digests = [
            hashlib.sha256(content).hexdigest()
            for content in (ids.tobytes(), doc["text"].encode())
        ]
        assert list(result[doc["doc_id"]].values()) == [
            doc["doc_id"],
            len(ids),
            *digests,
        ]
