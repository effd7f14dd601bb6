"""Test that sharding balances bytes, tokens and rows, assigns each row once, and co-locates duplicate texts."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from foliotrail.llm.queries import balanced_shards
from foliotrail.llm.sharding import assign_shards, pack_bins, write_shards
from foliotrail.parallel import run_concurrently
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support.compare import rows

HOT_TEXT = generate_text("hot", 80)


def build_skewed_corpus():
    """Build texts of varying length and token density, with duplicate groups and a hot key on a third of the rows."""
    texts = [
        generate_text(seed, 1 + seed % 150).replace(" ", "" if seed % 3 else " ")
        + str(seed)
        for seed in range(4000)
    ]
    return list(
        enumerate(
            [
                *texts,
                *[text for text in texts[100:110] for _ in range(60)],
                *[HOT_TEXT] * 2300,
            ]
        )
    )


@pytest.fixture(scope="module")
def results(spark, corpus_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("shards") / "out")

    def write_and_read_shards():
        write_shards(create_documents_df(spark, make_edge_case_rows()), path, 3)
        return spark.read.parquet(path).toArrow()

    runs = {
        "mixed": lambda: assign_shards(
            create_documents_df(spark, build_skewed_corpus()), 10, lane_groups=500
        ).toArrow(),
        "written": write_and_read_shards,
        "empty": lambda: assign_shards(create_documents_df(spark, []), 4).toArrow(),
        "query": lambda: balanced_shards(spark, str(corpus_dir)).toArrow(),
    }
    return dict(zip(runs, run_concurrently(spark, *runs.values())))


def compute_load_imbalance(assignments, weight_column=None):
    loads = np.bincount(
        assignments["shard"], weight_column and assignments[weight_column]
    )
    return np.ptp(loads) / loads.mean()


def test_pack_bins_picks_bin_with_best_aligned_capacity():
    capacity = np.array([[4, 1, 4], [4, 4, 1], [1, 9, 9]])
    assert pack_bins(
        np.array([[2, 2, 0], [2, 0, 2], [1, 1, 1], [9, 0, 0]]), capacity
    ).tolist() == [1, 0, 2, 0]


def test_balances_bytes_tokens_and_rows(results):
    assert compute_load_imbalance(results["mixed"], "size") < 0.01
    assert compute_load_imbalance(results["mixed"], "n_tokens") < 0.05
    assert compute_load_imbalance(results["mixed"]) < 0.1


def test_splits_only_groups_exceeding_shard_capacity(results):
    text_by_id = dict(build_skewed_corpus())
    shards_by_text = defaultdict(set)
    for doc_id, shard in rows(results["mixed"], "doc_id", "shard"):
        shards_by_text[text_by_id[doc_id]].add(shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        HOT_TEXT
    ]


@pytest.mark.parametrize("run", ["mixed", "written", "query", "empty"])
def test_slots_are_contiguous(results, run):
    counts = Counter(results[run]["shard"].to_pylist())
    expected = [(shard, slot) for shard in counts for slot in range(counts[shard])]
    assert rows(results[run], "shard", "slot") == rows(expected)


def test_write_shards_preserves_edge_case_rows(results):
    assert rows(results["written"], "doc_id", "text") == rows(
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    )


def test_query_reports_document_metrics_and_balances_forty_shards(results, corpus_dir):
    encoded = [(doc_id, text.encode()) for doc_id, text in read_sample_rows(corpus_dir)]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded
    ]
    assert rows(
        results["query"], "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == rows(expected)
    assert set(results["query"]["shard"].to_pylist()) == set(range(40))
    assert compute_load_imbalance(results["query"], "size") < 0.02
