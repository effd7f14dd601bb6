"""Test suffix-array span deduplication against a brute-force reference that tracks every earlier window."""

import hashlib
import re
from itertools import compress, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foliotrail.llm.anchors import find_anchor_runs
from foliotrail.llm.arrays import from_bytes
from foliotrail.llm.queries import texts_without_repeated_spans
from foliotrail.llm.repeated_spans import remove_repeated_spans
from foliotrail.llm.suffix_arrays import build_lcp_array, build_suffix_array
from foliotrail.parallel import run_concurrently
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    perturb_text,
    read_sample_rows,
)
from tests.support.compare import rows


def brute_force_dedup_spans(corpus, window_size=100):
    """Yield the document ID, byte size, removed spans and retained bytes for each row."""
    seen, masks = set(), {}
    for doc_id, data in sorted(
        {
            (doc_id, (text or "").encode())
            for doc_id, text in corpus
            if doc_id is not None
        }
    ):
        masks[doc_id] = bytearray(b"\1" * len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                masks[doc_id][start : start + window_size] = bytes(window_size)
            seen.add(data[start : start + window_size])
    for doc_id, text in corpus:
        data = (text or "").encode()
        keep_mask = masks.get(doc_id, b"\1" * len(data))
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"\0+", keep_mask)
        ], bytes(compress(data, keep_mask))


def build_edge_case_corpus():
    passage = generate_text("passage", 80)
    shared_phrase = generate_text("slogan", 11)
    passage_texts = [
        f"{generate_text(seed, 20)} {passage[seed:]} {generate_text(-seed, 20)}"
        for seed in range(1, 60)
    ]
    phrase_texts = [
        f"{generate_text(seed % 150, 12)} {shared_phrase} {generate_text(seed % 100, 12)}"
        for seed in range(400)
    ]
    digits = "".join(map(str, range(1000, 1100)))
    boundary_texts = [
        digits,
        f"<{digits[:99]}>",
        f"[{digits[200:300]}]",
        digits[300:350],
        digits[350:],
        "é" * 150,
        "\0" * 250,
    ]
    self_repeats = [
        f"{generate_text('own', 40)} and {generate_text('own', 40)}",
        "ab" * 400,
        digits[:100] + digits[150:250],
    ]
    near_duplicates = [
        perturb_text(generate_text("near", 900), 6, seed) for seed in range(8)
    ]
    return [
        *zip(
            range(5000, 0, -1),
            [
                *passage_texts,
                *phrase_texts,
                *boundary_texts[::-1],
                *self_repeats,
                *near_duplicates,
                *[passage] * 50,
            ],
        ),
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def results(spark, corpus_dir):
    def run_dedup(corpus, *args):
        collected = remove_repeated_spans(
            create_documents_df(spark, corpus), *args
        ).collect()
        return rows(
            (doc_id, size, list(map(tuple, spans)), retained)
            for doc_id, size, spans, retained in collected
        )

    runs = {
        "small shards": lambda: run_dedup(build_edge_case_corpus(), 100, 2000, 2000),
        "short windows": lambda: run_dedup(
            build_edge_case_corpus()[:100], 7, 3000, 1000
        ),
        "nothing repeats": lambda: run_dedup(
            [(1, generate_text(1, 100)), (None, generate_text(1, 100))]
        ),
        "empty": lambda: run_dedup([]),
        "query": lambda: rows(texts_without_repeated_spans(spark, str(corpus_dir))),
    }
    return dict(zip(runs, run_concurrently(spark, *runs.values())))


def test_removes_repeated_spans_within_and_across_shards(results):
    assert results["small shards"] == rows(
        brute_force_dedup_spans(build_edge_case_corpus())
    )
    assert results["short windows"] == rows(
        brute_force_dedup_spans(build_edge_case_corpus()[:100], 7)
    )


def test_corpus_without_repeats_is_unchanged(results):
    assert [retained for *_, retained in results["nothing repeats"]] == [
        generate_text(1, 100).encode()
    ] * 2
    assert results["empty"] == []


def test_query_matches_brute_force(results, corpus_dir):
    assert results["query"] == rows(
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force_dedup_spans(
            read_sample_rows(corpus_dir)
        )
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"abababab"]), min_size=1, max_size=60
    ),
    st.integers(1, 40),
)
def test_suffix_and_lcp_arrays_match_reference(parts, depth):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    assert sorted(suffix_array) == list(range(len(text)))
    suffix_array = suffix_array[suffix_array + depth <= len(text)]
    windows = [text[start : start + depth] for start in suffix_array]
    assert windows == sorted(windows)
    assert build_lcp_array(data, suffix_array, depth)[1:].tolist() == [
        len(commonprefix(pair)) for pair in pairwise(windows)
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=50), max_size=5), st.integers(1, 20))
def test_each_window_has_one_content_defined_anchor(texts, window_size):
    concatenated = "".join(texts)
    anchor_by_window = {}
    total_windows = 0
    for anchor, run_start, num_windows in zip(
        *find_anchor_runs(from_bytes(pa.array(texts, pa.string())), window_size)
    ):
        total_windows += num_windows
        for start in range(run_start, run_start + num_windows):
            assert (
                anchor_by_window.setdefault(
                    concatenated[start : start + window_size], anchor
                )
                == anchor
            )
    assert total_windows == sum(max(len(text) - window_size + 1, 0) for text in texts)
