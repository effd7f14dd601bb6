"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import re
from itertools import combinations

import numpy as np
import pytest

from foliotrail.llm.arrays import Ragged, sizes_to_offsets
from foliotrail.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from foliotrail.llm.queries import near_duplicate_components
from foliotrail.llm.shingles import SimilarityConfig, min_max_signatures
from foliotrail.llm.statements import NEAR_DUPLICATE_COMPONENTS_SQL
from foliotrail.parallel import run_concurrently
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    perturb_text,
    run_reference_sql,
)
from tests.support.compare import assert_rows_equal, rows


def make_shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_near_duplicates(corpus, threshold_percent):
    shingles = {
        doc_id: make_shingles(text) for doc_id, text in corpus if doc_id is not None
    }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(
            shingles[left] & shingles[right]
        ) >= threshold_percent * len(shingles[left] | shingles[right]):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    component_ids = {doc_id: min(members) for doc_id, members in components.items()}
    return [
        (
            doc_id,
            len(make_shingles(text)),
            component_ids.get(doc_id),
            component_ids.get(doc_id) == doc_id,
        )
        for doc_id, text in corpus
    ]


def make_numbered_text(start, count):
    return " ".join(f"w{number}" for number in range(start, start + count))


def make_adversarial_corpus():
    base_text = generate_text("crowd", 200)
    # A cluster sharing LSH buckets: some documents match the first one, while others only match each other.
    cluster = [perturb_text(base_text, 1 + seed % 4, seed) for seed in range(90)]
    cluster_variants = [
        perturb_text(text, 1, f"o{seed}") for seed, text in enumerate(cluster[3::4])
    ]
    chain = [make_numbered_text(1000 + 6 * step, 104) for step in range(25)]
    threshold_texts = [
        make_numbered_text(0, 104),
        make_numbered_text(0, 89),
        make_numbered_text(500, 104),
        make_numbered_text(500, 88),
    ]
    short_texts = [
        "One two",
        "one\tTWO ",
        "two one",
        "one two three four five",
        "É",
        "é",
    ]
    texts = [
        perturb_text(base_text, 5, "outlier"),
        *cluster,
        *cluster_variants,
        *chain[::-1],
        *threshold_texts,
        *short_texts,
    ]
    return [
        *enumerate(texts + [generate_text(1, 30)] * 40),
        *make_edge_case_rows(),
        (None, generate_text(1, 30)),
    ]


@pytest.fixture(scope="module")
def results(spark, corpus_dir):
    docs = create_documents_df(spark, make_adversarial_corpus())
    scenarios = {
        "small blocks": lambda: find_near_duplicate_groups(
            docs, SimilarityConfig(85), block_places=8
        ).toArrow(),
        "dropped": lambda: drop_near_duplicates(docs).toArrow(),
        "empty": lambda: find_near_duplicate_groups(
            create_documents_df(spark, [])
        ).toArrow(),
        "query": lambda: near_duplicate_components(spark, str(corpus_dir)).toArrow(),
    }
    return dict(zip(scenarios, run_concurrently(spark, *scenarios.values())))


def test_groups_match_brute_force_when_buckets_are_split_into_blocks(results):
    assert_rows_equal(
        results["small blocks"],
        brute_force_near_duplicates(make_adversarial_corpus(), 85),
    )


def test_retains_one_document_per_group_with_all_columns(spark, results):
    assert results["dropped"].column_names == create_documents_df(spark, []).columns
    assert rows(results["dropped"], "doc_id") == rows(
        row[:1]
        for row in brute_force_near_duplicates(make_adversarial_corpus(), 80)
        if row[3]
    )


def test_empty_table_has_no_groups(results):
    assert results["empty"].num_rows == 0


def test_query_matches_reference_sql(results, corpus_dir):
    assert results["query"].column_names == [
        "doc_id",
        "n_shingles",
        "component_id",
        "kept",
    ]
    assert_rows_equal(
        results["query"], run_reference_sql(corpus_dir, NEAR_DUPLICATE_COMPONENTS_SQL)
    )


def test_min_max_estimates_are_unbiased_with_lower_variance_than_minhash():
    n_pairs, n_permutations = 20_000, 16
    members = np.random.default_rng(1).integers(0, 2**64, (n_pairs, 4), np.uint64)
    sets = Ragged(
        members[:, [0, 1, 2, 1, 2, 3]].ravel(),
        sizes_to_offsets(np.full(2 * n_pairs, 3)),
    )
    signatures = min_max_signatures(sets, n_permutations)
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.8 * 0.25 / (2 * n_permutations)
