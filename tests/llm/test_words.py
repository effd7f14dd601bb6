"""Test vectorized word splitting and hashing against a regex reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from foliotrail.llm.words import split_normalized_words, split_on_whitespace


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAbÉé \t\n\v\f\r\0\x1c\N{NO-BREAK SPACE}", max_size=60),
        max_size=6,
    )
)
def test_hashes_match_iff_words_match(texts):
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    hashes = split_on_whitespace(
        pa.array(["skipped", *texts], pa.string())[1:]
    ).hashes()
    assert hashes.sizes.tolist() == [len(row) for row in expected]
    pairs = set(zip(sum(expected, []), hashes.values.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_long_word_hash_depends_on_chunk_order():
    chunks = ["a" * 8, "b" * 8, "c" * 8]
    text = " ".join(
        first + second + third
        for first in chunks
        for second in chunks
        for third in chunks
    )
    assert len(set(split_on_whitespace(pa.array([text])).hashes().values)) == 27


def test_normalized_words_ignore_case_and_punctuation():
    texts = pa.array(
        ["«Élan»—said “Zoë”,\N{NO-BREAK SPACE}twice!", "élan said zoë twice"]
    )
    punctuated_hashes, plain_hashes = split_normalized_words(texts).hashes().rows()
    assert punctuated_hashes.tolist() == plain_hashes.tolist()
