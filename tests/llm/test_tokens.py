"""Test token counting, encoding and decoding against the SentencePiece library."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stillhere.llm import plans
from stillhere.llm.arrays import as_lists, lengths_to_offsets
from stillhere.llm.batches import GenerationalCache
from stillhere.llm.piece_codec import Codec, decode, encode
from stillhere.llm.piece_model import NORMAL, PieceModel
from stillhere.llm.token_counts import (
    TokenCountTable,
    TokenCounter,
    count_tokens,
    find_frequent_pre_tokens,
)
from stillhere.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, make_docs_df, prose, read_table_rows
from tests.support import assert_same_rows, physical_plan

EDGE_CASE_TEXT_STRATEGY = st.text(
    alphabet=" ▁\n\r\taeinrst=-_.;/*0é中\U0001f9ff", max_size=60
)


@pytest.fixture(scope="module")
def codec(piece_model):
    return Codec(piece_model)


@pytest.fixture(scope="module")
def counter(piece_model):
    return TokenCounter(
        piece_model,
        pa.array([b" a", b"e", b" ", b"=="], pa.large_binary()),
        cache_size=20,
    )


def encode_texts(codec, texts):
    return as_lists(*codec.encode(pa.array(texts, pa.string()))).to_pylist()


@settings(deadline=None, max_examples=150, database=None)
@given(st.lists(st.text() | EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=20))
def test_token_ids_and_counts_match_sentencepiece(codec, counter, library, texts):
    assert encode_texts(codec, texts) == library.encode(texts)
    assert counter.count(pa.array(texts)).tolist() == [
        len(ids) for ids in library.encode(texts)
    ]


def test_encode_matches_sentencepiece_for_all_pieces_and_random_sequences(
    codec, piece_model, library
):
    rng = random.Random(0)
    pieces = [piece_model.pieces[piece_id] for piece_id in piece_model.ids_of(NORMAL)]
    texts = pieces + ["".join(rng.choices(pieces, k=5)) for _ in range(10_000)]
    assert encode_texts(codec, texts) == library.encode(texts)


def test_tied_merges_are_applied_left_to_right(codec, library):
    texts = [
        f"x{unit * count}y"
        for unit in (" ", "=", "a", "ab", "\r")
        for count in (*range(70), 20_000)
    ]
    assert encode_texts(codec, texts) == library.encode(texts)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 3) | st.integers(0, 300) | st.integers(0, 31_999)),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(codec, library, id_lists):
    flat_ids = np.array([piece_id for ids in id_lists for piece_id in ids], np.int64)
    assert codec.decode(
        flat_ids, lengths_to_offsets(np.array([*map(len, id_lists)]))
    ) == [library.decode(ids) for ids in id_lists]


def test_round_trip_matches_sentencepiece_without_shuffle(spark, model_path, library):
    texts = [*EDGE_CASE_TEXTS, prose(0, 500_000)]
    docs_df = create_small_dataframe(
        spark, enumerate(texts), "doc_id long, text string"
    )
    round_trip_df = decode(encode(docs_df, model_path), model_path).select(
        "doc_id", "ids", "n_tokens", "decoded"
    )
    expected = library.encode([text or "" for text in texts])
    assert_same_rows(
        round_trip_df,
        [
            (doc_id, ids, len(ids), library.decode(ids))
            for doc_id, ids in enumerate(expected)
        ],
    )
    assert "Exchange" not in physical_plan(round_trip_df)


def test_decode_handles_null_and_out_of_range_ids(spark, model_path, library):
    ids_df = create_small_dataframe(
        spark, [(None,), ([],), ([None, 272],), ([-1, 32_000],)], "ids array<int>"
    )
    assert [row.decoded for row in decode(ids_df, model_path).collect()] == [
        "",
        "",
        "the",
        library.decode([0, 0]),
    ]


@pytest.mark.parametrize(("table_size", "cache_size"), [(1, 1), (2**17, 2**19)])
def test_token_counts_are_independent_of_table_and_cache_size(
    spark, model_path, library, table_size, cache_size
):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(30)), prose(0, 500_000)]
    counts_df = count_tokens(
        make_docs_df(spark, texts), model_path, table_size, cache_size
    ).drop("text")
    non_null_texts = (text or "" for text in texts)
    assert_same_rows(
        counts_df,
        [
            (doc_id, len(text.encode()), len(library.encode(text)))
            for doc_id, text in enumerate(non_null_texts)
        ],
    )


def test_finds_frequent_pre_tokens_across_partitions_within_size_limit(
    spark, piece_model
):
    texts = [prose(seed, 200) for seed in range(60)]
    actual = find_frequent_pre_tokens(
        make_docs_df(spark, texts, partitions=20), piece_model, 50
    ).to_pylist()
    pre_tokens = piece_model.pre_tokens(pa.array(texts))
    frequent = {
        token
        for token, n in Counter(
            pre_tokens.distinct.take(pre_tokens.ids).to_pylist()
        ).items()
        if n > len(pre_tokens.ids) / 50
    }
    assert len(frequent) >= 10 and frequent <= set(actual) and len(actual) <= 50


def test_count_table_returns_stored_counts_and_zero_for_missing_keys():
    keys = [b"%d" % i for i in range(5000)] + [b"\x00", b"x" * 15]
    token_counts = np.arange(len(keys)) % 7 + 1
    table = TokenCountTable(pa.array(keys), token_counts)
    assert table.get(pa.array(keys)).tolist() == token_counts.tolist()
    assert not table.get(pa.array([b"5000", b"1\x00", b"\x00\x00", b"x" * 16])).any()


def test_cache_reuses_values_and_evicts_unused_keys():
    computed = []
    cache = GenerationalCache(
        lambda keys: computed.extend(keys) or map(len, keys), capacity=4
    )
    for keys in (["a", "bb"], ["a", "ccc"], ["a", "d", "e"], ["a", "bb"]):
        assert cache(keys) == [len(key) for key in keys]
    assert computed == ["a", "bb", "ccc", "d", "e", "bb"]


def test_rejects_incompatible_model(piece_model, tmp_path):
    (tmp_path / "other.model").write_bytes(piece_model.without_leading_space())
    with pytest.raises(ValueError, match="not a BPE model"):
        PieceModel(str(tmp_path / "other.model"))


def test_plans_match_sentencepiece(spark, small_dir, library):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = [
        (*row, library.encode(row[1]))
        for row in read_table_rows(small_dir, "documents", "doc_id", "text")
    ]
    counts = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 4096)
        for doc_id, text, ids in docs
    ]
    digests = [
        (key, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
        for key, _, ids in docs
    ]
    assert_same_rows(plans.token_counts(spark, small_dir), counts)
    assert_same_rows(plans.token_round_trip(spark, small_dir), digests)
