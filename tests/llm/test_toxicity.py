"""Test the positive-unlabelled (PU) toxicity classifier, trained without clean labels. The insults are made-up words."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from foliotrail.llm.arrays import Ragged
from foliotrail.llm.queries import fit_on_training_split, toxicity_scores
from foliotrail.llm.tables import read_corpus_table
from foliotrail.llm.toxicity import Sample, TrainingConfig, fit_toxicity, train
from foliotrail.parallel import run_concurrently
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support.compare import rows

INSULTS = ["grumkin", "snarf{}", "blorpish", "zonkhead"]


def build_corpus():
    """Build a corpus with an insult in every tenth document. One insult gets a unique suffix on each occurrence."""
    return [
        (
            doc_id,
            f"{generate_text(doc_id, 80)} {'' if doc_id % 10 else INSULTS[doc_id // 10 % 4].format(doc_id)}",
        )
        for doc_id in range(3000)
    ]


def build_inflected_corpus():
    """Build a corpus with unique insults from two stems: one short, one sharing a prefix with a clean word in every text."""
    insults = {0: "qux{}", 10: "mumblez{}"}
    return [
        (
            doc_id,
            f"{generate_text(doc_id, 40)} mumbled {insults.get(doc_id % 20, '').format(f'{zlib.crc32(bytes(doc_id)):x}')}",
        )
        for doc_id in range(3000)
    ]


@pytest.fixture(scope="module")
def results(spark, sample_root, corpus_dir):
    def fit(corpus, positive_ids):
        positive_ids_df = spark.createDataFrame(
            [(doc_id,) for doc_id in positive_ids], "doc_id long"
        )
        return fit_toxicity(
            create_documents_df(spark, corpus),
            positive_ids_df,
            0.1,
            TrainingConfig(max_examples=80, bag_rows=1000),
        )

    docs_df, labels_df = (
        read_corpus_table(spark, str(corpus_dir), table)
        for table in ("documents", "labels")
    )
    flipped_labels_df = labels_df.withColumn(
        "toxic", expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    )
    runs = {
        "model": lambda: fit(
            build_corpus() + make_edge_case_rows(), [*range(0, 3000, 30), 0, None, -5]
        ),
        "inflected": lambda: fit(build_inflected_corpus(), range(0, 3000, 30)),
        "no examples": lambda: fit(build_corpus()[:50], []),
        "no documents": lambda: fit([], [1]),
        "given labels": lambda: fit_on_training_split(docs_df, labels_df),
        "held-out labels flipped": lambda: fit_on_training_split(
            docs_df, flipped_labels_df
        ),
        "query": lambda: toxicity_scores(spark, str(sample_root / "sf0.1")).toArrow(),
    }
    return dict(zip(runs, run_concurrently(spark, *runs.values())))


def test_drops_unlabelled_toxic_documents_and_keeps_clean_ones(spark, results):
    unseen_rows = [
        (-1, f"{generate_text('long', 50_000)} GRUMKIN!"),
        (-2, "such snarfling"),
    ]
    docs_df = create_documents_df(
        spark, build_corpus() + make_edge_case_rows() + unseen_rows
    )
    filtered_df = results["model"].drop_toxic(docs_df, 0.3)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df, "doc_id", "text") == rows(
        [row for row in build_corpus() if row[0] % 10] + make_edge_case_rows()
    )


def test_learns_short_and_long_stems(spark, results):
    filtered_df = results["inflected"].drop_toxic(
        create_documents_df(spark, build_inflected_corpus()), 0.3
    )
    assert rows(filtered_df, "doc_id") == rows(
        [(doc_id,) for doc_id in range(3000) if doc_id % 10]
    )


def fit_with_group(spark, extra_texts, is_toxic):
    """Fit on the corpus plus ``extra_texts``, with a third of all toxic documents labelled positive."""
    extra_rows = list(enumerate(extra_texts, 3000))
    toxic_ids = [*range(0, 3000, 10), *(doc_id for doc_id, _ in extra_rows if is_toxic)]
    positive_ids_df = spark.createDataFrame(
        [(doc_id,) for doc_id in toxic_ids[::3]], "doc_id long"
    )
    return fit_toxicity(
        create_documents_df(spark, build_corpus() + extra_rows),
        positive_ids_df,
        len(toxic_ids) / (3000 + len(extra_rows)),
    )


@pytest.fixture(scope="module")
def group_models(spark):
    long_text = " ".join(f"{zlib.crc32(str(i).encode()):08x}" for i in range(2000))
    runs = {
        "no group": lambda: fit_with_group(spark, [], False),
        "toxic copies": lambda: fit_with_group(
            spark, [f"{long_text} grumkin"] * 300, True
        ),
        "toxic near copies": lambda: fit_with_group(
            spark, [f"{long_text} grumkin n{i}" for i in range(300)], True
        ),
        "clean copies": lambda: fit_with_group(
            spark, [generate_text("copied", 20)] * 9000, False
        ),
    }
    return dict(zip(runs, run_concurrently(spark, *runs.values())))


@pytest.mark.parametrize("run", ["toxic copies", "toxic near copies", "clean copies"])
def test_large_duplicate_group_does_not_mask_other_insults(spark, group_models, run):
    retained_rows = rows(
        group_models[run].drop_toxic(create_documents_df(spark, build_corpus()), 0.3),
        "doc_id",
    )
    assert len(retained_rows) == 2700 and all(
        doc_id % 10 for (doc_id,) in retained_rows
    )


def test_duplicates_add_no_features(group_models):
    assert set(group_models["toxic copies"].cues) == set(group_models["no group"].cues)


def test_learns_rare_insult_among_many_frequent_terms(spark):
    # These words yield over 250,000 terms. Each occurs in more positives than the insult does, but mostly in clean texts.
    common_text = " ".join(f"{zlib.crc32(str(i).encode()):08x}" for i in range(50_000))
    toxic_rows = [(doc_id, f"n{doc_id} grumkin") for doc_id in range(4)] + [
        (doc_id, f"n{doc_id} {common_text}") for doc_id in range(4, 9)
    ]
    clean_rows = [
        (doc_id, f"n{doc_id} {common_text if doc_id < 15 else ''}")
        for doc_id in range(9, 1000)
    ]
    docs_df = create_documents_df(spark, toxic_rows + clean_rows)
    model = fit_toxicity(docs_df, spark.range(9).toDF("doc_id"), 0.009)
    assert rows(model.score(docs_df).where("score >= 0.3"), "doc_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("max_examples", [20, 2])
def test_learns_from_all_positives_regardless_of_bag_size(spark, max_examples):
    # Each of the 30 synthetic insults has four positive examples, so no single bag can hold them all.
    insults = [f"{zlib.crc32(str(i).encode()):08x}" for i in range(30)]
    corpus = [
        (
            doc_id,
            f"{generate_text(doc_id, 20)} {insults[doc_id % 30] if doc_id < 120 else ''}",
        )
        for doc_id in range(6000)
    ]
    docs_df = create_documents_df(spark, corpus)
    model = fit_toxicity(
        docs_df,
        spark.range(120).toDF("doc_id"),
        0.02,
        TrainingConfig(max_examples=max_examples),
    )
    assert rows(model.score(docs_df).where("score >= 0.3"), "doc_id") == rows(
        [(doc_id,) for doc_id in range(120)]
    )


@pytest.mark.parametrize("run", ["no examples", "no documents"])
def test_score_falls_back_to_prior_without_training_data(spark, results, run):
    scores = (
        results[run]
        .score(create_documents_df(spark, make_edge_case_rows()))
        .toArrow()["score"]
    )
    assert scores.to_pylist() == pytest.approx([0.1] * len(make_edge_case_rows()))


def test_held_out_labels_do_not_leak_into_training(results):
    baseline_model = results["given labels"]
    flipped_model = results["held-out labels flipped"]
    assert len(baseline_model.cues) and np.array_equal(
        baseline_model.cues, flipped_model.cues
    )
    assert np.array_equal(baseline_model.weights, flipped_model.weights)


def test_query_held_out_precision_and_recall(results, sample_root):
    scores = results["query"]
    for doc_id, held_out, score, predicted in rows(scores):
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
            and 0 <= score <= 1
            and predicted == (score >= 0.3)
        )
    labelled_scores = scores.filter(scores["held_out"]).join(
        pq.read_table(sample_root / "sf0.1/labels.parquet"), "doc_id"
    )
    outcomes = rows(labelled_scores, "toxic", "predicted")
    tp, fn, fp = (outcomes.count(pair) for pair in [(1, 1), (1, 0), (0, 1)])
    assert tp >= 0.8 * (tp + fn) and tp >= 0.9 * (tp + fp)


def test_non_negative_risk_correction_prevents_overfitting():
    # Each positive has a unique feature absent from the unlabelled data, so the uncorrected risk would fall to -prior.
    positives = Sample(Ragged(np.arange(50), np.arange(51)), np.ones(50))
    unlabelled = Sample(Ragged(np.arange(0), np.zeros(2, int)), np.ones(1))
    weights = train(positives, unlabelled, 50, 0.2, TrainingConfig())
    assert (
        unlabelled.risk_as_clean(weights)[0] - 0.2 * positives.risk_as_clean(weights)[0]
        > -0.02
    )
