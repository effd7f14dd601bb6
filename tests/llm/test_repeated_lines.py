"""Test index-based line deduplication against a brute-force reference, with and without broadcasting the shards."""

from collections import defaultdict

import numpy as np
import pytest

from foliotrail.llm.perfect_hash import PerfectHash
from foliotrail.llm.queries import texts_without_repeated_lines
from foliotrail.llm.repeated_lines import build_line_index, drop_repeated_lines
from foliotrail.llm.statements import TEXTS_WITHOUT_REPEATED_LINES_SQL
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    run_reference_sql,
)
from tests.support.compare import assert_rows_equal, rows


def normalize_line(line):
    return line.encode().strip().lower().decode()


def brute_force_dedup_lines(corpus):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in corpus:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize_line(line)) >= 20:
                doc_ids_by_line[normalize_line(line)].add(doc_id)
    for doc_id, text in corpus:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or len(doc_ids := doc_ids_by_line[normalize_line(line)]) < 3
            or doc_id == max(doc_ids)
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def build_edge_case_corpus():
    common_line = "All rights are reserved here"
    rare_line = "Only two documents have this"
    variants = [
        common_line,
        f" \t{common_line.upper()}\r",
        f"{common_line}\n{common_line}\n",
        f"\N{NO-BREAK SPACE}{common_line}",
    ]
    length_boundary_texts = ["é" * 19 + "\n" + "é" * 20 + "\n" + "É" * 20] * 2 + [
        "é" * 19 + "\n" + "é" * 20
    ]
    random_texts = [
        "\n".join(generate_text(seed * step % 301, 6) for step in range(1, 6))
        for seed in range(200)
    ]
    texts = [
        *variants,
        *length_boundary_texts,
        *random_texts,
        f"{rare_line}\n{rare_line}\n{rare_line}",
    ]
    return [
        *enumerate(texts),
        *[(5000, f"{rare_line}\n{common_line}\n{common_line}")] * 3,
        (None, f"{rare_line}\n{common_line}"),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "corpus", [build_edge_case_corpus(), []], ids=["hard", "empty"]
)
def test_matches_brute_force_with_and_without_broadcast(spark, corpus):
    docs = create_documents_df(spark, corpus)
    index = build_line_index(docs, shard_keys=40)
    for max_broadcast_keys in (1000, -1):
        cleaned = drop_repeated_lines(
            docs, index=index, max_broadcast_keys=max_broadcast_keys
        )
        assert cleaned.columns == [*docs.columns, "n_dropped"]
        assert rows(cleaned, "doc_id", "text", "n_lines", "n_dropped") == rows(
            brute_force_dedup_lines(corpus)
        )


def test_query_matches_reference_sql_without_shuffling_text(spark, corpus_dir):
    result = texts_without_repeated_lines(spark, str(corpus_dir))
    assert (
        "Exchange" not in get_executed_plan(result)
        and get_executed_plan(result).count("cleaned(") == 1
    )
    assert_rows_equal(
        result, run_reference_sql(corpus_dir, TEXTS_WITHOUT_REPEATED_LINES_SQL)
    )


@pytest.mark.parametrize("count", [0, 1, 2, 100, 50_000])
def test_hash_is_minimal_perfect_and_compact(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * perfect_hash.bits.nbytes <= 3.5 * count + 256
