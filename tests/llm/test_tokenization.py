"""Test that token IDs and decoded text match full-text tokenization regardless of chunk boundaries."""

import hashlib
import os
import random
import struct
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Regex, Tokenizer, pre_tokenizers

from foliotrail.llm.queries import token_round_trip
from foliotrail.llm.tokenization import (
    TokenizerCodec,
    EncodedSegment,
    bisect_text,
    tree_merge_segments,
    build_plain_word_translation,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support.compare import rows

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *[
        "a",
        "a" * 90,
        "the",
        "ing",
        "ΟΔΟΣ",
        "İ",
        "漢字",
        "1234",
        "'s",
        "'re",
        "!",
        "!" * 70,
        "<|endoftext|>",
        "<|",
    ],
    *["Élan", "STRAßE", "µ", "ª", "ÿ", "×", ".\n", "\r", "\x85"],
    *[".", ",", "é", "»", "\0", "\N{CIRCLED LATIN SMALL LETTER A}"],
    *[
        " ",
        " " * 80,
        "\n",
        "\N{NO-BREAK SPACE}",
        "e",
        "\N{COMBINING ACUTE ACCENT}",
        "\N{COMBINING DOT BELOW}" * 150,
    ],
]


def get_tokenizer_path(file):
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


@cache
def tokenizer(file):
    return Tokenizer.from_file(get_tokenizer_path(file))


def tokenize_full_text(file, text):
    ids = tokenizer(file).encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer(file).decode(ids, skip_special_tokens=False)


def tokenize_in_chunks(file, text, leaf_chars, encode_calls):
    def encode(chunk):
        encode_calls.append(chunk)
        return np.array(tokenize_full_text(file, chunk)[0], np.int32)

    return tree_merge_segments(
        [EncodedSegment(leaf, encode(leaf)) for leaf in bisect_text(text, leaf_chars)],
        encode,
    ).ids.tolist()


@settings(deadline=None, max_examples=150)
@given(
    st.sampled_from(TOKENIZER_FILES),
    st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=60),
    st.integers(30, 400),
)
def test_chunked_tokenization_matches_full_text(file, fragments, leaf_chars):
    text = "".join(fragments)
    assert (
        tokenize_in_chunks(file, text, leaf_chars, [])
        == tokenize_full_text(file, text)[0]
    )


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_merging_unspaced_text_reencodes_only_near_boundaries(file):
    text = generate_text("unspaced", 5000).replace(" ", "")
    encode_calls = []
    assert (
        tokenize_in_chunks(file, text, 4000, encode_calls)
        == tokenize_full_text(file, text)[0]
    )
    assert sum(map(len, encode_calls)) < 1.2 * len(text)


@settings(deadline=None, max_examples=200)
@given(
    st.sampled_from(TOKENIZER_FILES),
    st.from_regex(r" ?[A-Za-zªµºÀ-ÖØ-öø-ÿ]+", fullmatch=True),
)
def test_plain_word_translation_and_bpe_match_full_tokenizer(file, word):
    tokens = tokenizer(file).model.tokenize(
        word.translate(build_plain_word_translation(tokenizer(file)))
    )
    assert [token.id for token in tokens] == tokenize_full_text(file, word)[0]


def test_plain_word_translation_is_empty_when_tokenizer_splits_within_words():
    added_token_tokenizer, uppercase_split_tokenizer = (
        Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILES[1])) for _ in range(2)
    )
    added_token_tokenizer.add_tokens(["madeup"])
    uppercase_split_tokenizer.pre_tokenizer = pre_tokenizers.Split(
        Regex("[A-Z]"), "merged_with_next"
    )
    assert (
        build_plain_word_translation(added_token_tokenizer)
        == build_plain_word_translation(uppercase_split_tokenizer)
        == {}
    )


@pytest.mark.parametrize(
    "file, by_word",
    [
        (TOKENIZER_FILES[0], True),
        (TOKENIZER_FILES[1], True),
        (TOKENIZER_FILES[1], False),
    ],
)
def test_codec_matches_tokenizers_library_on_edge_cases(spark, file, by_word):
    random_texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=seed)) for seed in range(150)
    ]
    corpus = [
        *enumerate(random_texts),
        *make_edge_case_rows(),
        *[(None, generate_text("twice", 900))] * 2,
    ]
    codec = TokenizerCodec(spark, get_tokenizer_path(file), by_word)
    round_trip_df = codec.encode(
        create_documents_df(spark, corpus), leaf_chars=2000
    ).withColumn("text", codec.decode(col("ids")))
    assert rows(round_trip_df) == rows(
        (doc_id, *tokenize_full_text(file, text)) for doc_id, text in corpus
    )


def test_codec_handles_empty_input_and_unknown_ids(spark):
    codec = TokenizerCodec(spark, get_tokenizer_path(TOKENIZER_FILES[0]))
    assert codec.encode(create_documents_df(spark, [])).collect() == []
    ids_df = spark.createDataFrame(
        [(None,), ([-1, 0, 10**6],)], "ids array<int>"
    ).coalesce(1)
    assert rows(ids_df.select(codec.decode(col("ids")))) == [("",), ("!",)]


def test_query_hashes_token_ids_and_decoded_text(spark, corpus_dir):
    expected = []
    for doc_id, text in read_sample_rows(corpus_dir):
        ids, decoded = tokenize_full_text(TOKENIZER_FILES[0], text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), decoded.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows(token_round_trip(spark, str(corpus_dir))) == rows(expected)
