"""Test that quoted and paraphrased benchmark items are detected and clean documents are not flagged."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from foliotrail.llm.decontamination import (
    LeakConfig,
    common_subsequence_length,
    compute_contamination,
)
from foliotrail.llm.execution import select_id_and_text
from foliotrail.llm.latent_index import (
    split_even_passages,
    fit_index,
    compute_idf,
    split_sliding_passages,
)
from foliotrail.llm.queries import benchmark_contamination
from foliotrail.llm.words import split_normalized_words
from foliotrail.parallel import run_concurrently
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    perturb_text,
    read_sample_rows,
)
from tests.support.compare import rows

# Synthetic benchmark items; those with an odd id also have an answer.
BENCHMARK_ITEMS = [
    (
        item_id,
        generate_text(f"item{item_id}", 20 + item_id % 60),
        f"answer{item_id} indeed" if item_id % 2 else None,
    )
    for item_id in range(300)
]
EDGE_CASE_ITEMS = [
    (900, None, None),
    (901, "", ""),
    (902, "ba de", None),
    BENCHMARK_ITEMS[0],
]


def hidden(seed, passage):
    return f"{generate_text(f'before{seed}', seed % 70)} {passage} {generate_text(f'after{seed}', seed % 50)}"


def perturb_item(item_id, fraction):
    return perturb_text(
        BENCHMARK_ITEMS[item_id][1],
        int(fraction * len(BENCHMARK_ITEMS[item_id][1].split())),
        item_id,
    )


def make_contamination_cases():
    """Yield (document text, expected leaked item ids) pairs."""
    yield from (
        (hidden(item_id, text), [item_id]) for item_id, text, _ in BENCHMARK_ITEMS[:100]
    )
    yield from (
        (hidden(item_id, text.upper().replace(" ", ",\n")), [item_id])
        for item_id, text, _ in BENCHMARK_ITEMS[100:120]
    )
    yield from (
        (hidden(item_id, perturb_item(item_id, 0.15)), [item_id])
        for item_id in range(120, 170)
    )
    yield from (
        (
            hidden(
                item_id, f"{perturb_item(item_id, 0.36)} {BENCHMARK_ITEMS[item_id][2]}"
            ),
            [item_id],
        )
        for item_id in range(171, 179, 2)
    )
    yield from (
        (hidden(item_id, f"{perturb_item(item_id, 0.36)} no idea"), [])
        for item_id in range(171, 179, 2)
    )
    yield from (
        (hidden(item_id, " ".join(text.split()[:8])), [])
        for item_id, text, _ in BENCHMARK_ITEMS[200:230]
    )
    yield f"{generate_text('far', 30_000)} {BENCHMARK_ITEMS[250][1]} {BENCHMARK_ITEMS[251][1]}", [
        250,
        251,
    ]
    yield from ((generate_text(seed, 300), []) for seed in range(300))


@pytest.fixture(scope="module")
def results(spark, corpus_dir):
    def collect_contamination(corpus, items, config=LeakConfig()):
        benchmark = spark.createDataFrame(
            items, "item_id long, text string, answer string"
        )
        return rows(
            compute_contamination(
                create_documents_df(spark, corpus), benchmark, config
            ),
            "doc_id",
            "contaminated",
            "item_ids",
        )

    corpus = [
        *enumerate(text for text, _ in make_contamination_cases()),
        *make_edge_case_rows(),
    ]
    scenarios = {
        "planted": lambda: collect_contamination(
            corpus, BENCHMARK_ITEMS + EDGE_CASE_ITEMS, LeakConfig(block_bytes=50_000)
        ),
        "no documents": lambda: collect_contamination([], BENCHMARK_ITEMS[:3]),
        "no items": lambda: collect_contamination(corpus[:2], []),
        "query": lambda: benchmark_contamination(spark, str(corpus_dir)).toArrow(),
    }
    return dict(zip(scenarios, run_concurrently(spark, *scenarios.values())))


def test_detects_injected_leaks_without_false_positives(results):
    expected = [
        (doc_id, bool(item_ids), item_ids)
        for doc_id, (_, item_ids) in enumerate(make_contamination_cases())
    ]
    assert results["planted"] == rows(
        expected + [(doc_id, False, []) for doc_id, _ in make_edge_case_rows()]
    )


def test_empty_tables_have_no_leaks(results):
    assert results["no documents"] == []
    assert results["no items"] == [(0, False, []), (1, False, [])]


def test_query_flags_documents_containing_benchmark_items(results, corpus_dir):
    def normalize_text(text):
        return " ".join(["", *re.findall(r"\w+", text.lower()), ""])

    items = [
        normalize_text(text)
        for text in pq.read_table(corpus_dir / "benchmark.parquet")["text"].to_pylist()
    ]
    texts = {
        doc_id: normalize_text(text) for doc_id, text in read_sample_rows(corpus_dir)
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert rows(results["query"], "doc_id", "contaminated") == rows(expected)


def test_latent_search_recalls_exact_cosine_neighbours(spark):
    texts = [text for text, _ in make_contamination_cases() if len(text) < 10_000][:260]
    docs = select_id_and_text(create_documents_df(spark, enumerate(texts)))
    idf, n_passages = compute_idf(docs)
    queries = split_even_passages(
        split_normalized_words(
            pa.array([text for _, text, _ in BENCHMARK_ITEMS])
        ).hashes()
    ).terms
    passages = split_sliding_passages(
        split_normalized_words(pa.array(texts)).hashes()
    ).terms
    assert n_passages == len(passages)
    index = fit_index(queries, docs, n_passages, idf, LeakConfig.rank)

    term_ids, column_indices = np.unique(
        np.vstack([passages, queries]), return_inverse=True
    )
    vectors = (
        np.stack([np.bincount(row, minlength=len(term_ids)) for row in column_indices])
        * idf[term_ids]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    exact_pairs = set(
        zip(
            *np.nonzero(
                vectors[:n_passages] @ vectors[n_passages:].T >= LeakConfig.min_cosine
            )
        )
    )
    candidate_pairs = set(zip(*index.search(passages, LeakConfig.min_cosine)))
    assert len(exact_pairs & candidate_pairs) >= 0.9 * len(exact_pairs)
    assert len(candidate_pairs) <= 3 * len(exact_pairs)


@given(
    st.lists(st.integers(0, 4), max_size=30), st.lists(st.integers(0, 4), max_size=30)
)
def test_common_subsequence_length_matches_dynamic_programming(left, right):
    lcs_lengths = [0] * (len(right) + 1)
    for left_word in left:
        previous_row = lcs_lengths.copy()
        for j, right_word in enumerate(right):
            lcs_lengths[j + 1] = (
                previous_row[j] + 1
                if left_word == right_word
                else max(lcs_lengths[j], previous_row[j + 1])
            )
    assert common_subsequence_length(left, right) == lcs_lengths[-1]
