"""Test that each pipeline stage takes effect and leaves clean documents intact. All texts are synthetic."""

import os

import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from foliotrail.llm import decontamination
from foliotrail.llm.queries import TOKENIZER_FILE
from foliotrail.parallel import run_concurrently
from foliotrail.sources.scratch import materialise
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    perturb_text,
)
from tests.support.compare import rows

BOILERPLATE = "Subscribe to our made-up newsletter"
ITEM = generate_text("item", 30)
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 120)) for doc_id in range(180)]
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id, 120)} grumkin") for doc_id in range(200, 220)
]
BOILERPLATE_DOCS = [
    (doc_id, f"{generate_text(doc_id, 120)}\n{BOILERPLATE}")
    for doc_id in (300, 301, 302)
]
DUPLICATE_DOCS = [
    (400, CLEAN_DOCS[0][1]),
    (401, perturb_text(CLEAN_DOCS[1][1], 1, "near")),
]
CONTAMINATED_DOC = (500, f"{generate_text(500, 50)} {ITEM} {generate_text(501, 50)}")
CORPUS = [
    *CLEAN_DOCS,
    *TOXIC_DOCS,
    *BOILERPLATE_DOCS,
    *DUPLICATE_DOCS,
    CONTAMINATED_DOC,
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = (
        [(doc_id, 0) for doc_id, _ in CLEAN_DOCS]
        + [(doc_id, 1) for doc_id, _ in TOXIC_DOCS]
        + [(None, 1), (300, None)]
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    create_documents_df(spark, []).write.parquet(f"{input_dir}/documents.parquet")

    def collect_stage_outputs():
        docs = create_documents_df(spark, CORPUS).withColumn(
            "n_chars", length("text").cast("long")
        )
        outputs = {"input": docs.toArrow()}
        for name, stage in corpus_pipeline.STAGES:
            docs = materialise(stage(spark, docs, input_dir))
            outputs[name] = docs.toArrow()
        return outputs

    outputs, empty_output = run_concurrently(
        spark,
        collect_stage_outputs,
        lambda: corpus_pipeline.run(spark, input_dir).toArrow(),
    )
    return {**outputs, "empty": empty_output}


@pytest.mark.parametrize(
    "before, stage, dropped",
    [
        ("input", "toxicity", TOXIC_DOCS),
        ("toxicity", "line_dedup", []),
        ("line_dedup", "near_dedup", DUPLICATE_DOCS),
        ("near_dedup", "decontamination", [CONTAMINATED_DOC]),
    ],
)
def test_stage_drops_expected_documents_and_preserves_columns(
    results, before, stage, dropped
):
    assert results[stage].column_names == results["input"].column_names
    expected = [
        row for row in rows(results[before], "doc_id") if row[0] not in dict(dropped)
    ]
    assert rows(results[stage], "doc_id") == expected


def test_boilerplate_is_retained_only_in_last_document(results):
    cleaned = rows(results["line_dedup"], "doc_id", "text", "n_chars")
    assert [doc_id for doc_id, text, _ in cleaned if BOILERPLATE in text] == [302]
    assert all(len(text) == n_chars for _, text, n_chars in cleaned)


def test_remaining_documents_are_tokenized_without_truncation(results):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    remaining_docs = rows(results["decontamination"], "doc_id", "text")
    expected = (
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in remaining_docs
    )
    assert rows(results["tokenization"], "doc_id", "ids") == rows(expected)


def test_empty_corpus_returns_empty_output(results):
    assert (
        results["empty"].column_names == ["doc_id", "ids", "n_tokens", "decoded"]
        and not results["empty"].num_rows
    )


def test_decontamination_index_is_fitted_on_all_documents(spark, tmp_path, monkeypatch):
    fitted_rows = []
    original_fit_index = decontamination.fit_index

    def fit_index_spy(queries, texts, *args):
        fitted_rows.extend(rows(texts, "doc_id", "text"))
        return original_fit_index(queries, texts, *args)

    monkeypatch.setattr(decontamination, "fit_index", fit_index_spy)
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    decontaminated_df = corpus_pipeline.drop_benchmark_leaks(
        spark,
        create_documents_df(spark, [*CLEAN_DOCS, CONTAMINATED_DOC]),
        str(tmp_path),
    )
    assert fitted_rows == rows([*CLEAN_DOCS, CONTAMINATED_DOC])
    assert rows(decontaminated_df, "doc_id", "text") == rows(CLEAN_DOCS)
