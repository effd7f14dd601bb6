"""Test that verbatim quotes are flagged as leaks regardless of item coverage. All items and texts are synthetic."""

import pytest

from foliotrail.llm.decontamination import compute_contamination
from foliotrail.llm.repeated_lines import deduplicate_lines
from foliotrail.sources.scratch import materialise
from tests.llm.corpus import create_documents_df, generate_text, words
from tests.support.compare import rows


def make_docs_with_passages(spark, passages):
    """Create one document per passage, padded so that the passage starts and ends mid-line."""
    texts = [
        f"{generate_text(doc_id, 40 + doc_id)} open {text} close {generate_text(-doc_id - 1, 40)}"
        for doc_id, text in enumerate(passages)
    ]
    return create_documents_df(spark, enumerate(texts))


def find_leaked_items(docs, items):
    benchmark = docs.sparkSession.createDataFrame(
        items, "item_id long, text string, answer string"
    )
    return (
        compute_contamination(docs, benchmark)
        .toArrow()
        .sort_by("doc_id")["item_ids"]
        .to_pylist()
    )


def test_13_gram_overlap_is_flagged(spark):
    item = words("quoted", 59)
    leaks = [item[:41], *(item[start : start + 13] for start in range(47))]
    clean = [item[:12], item[-12:], item[20:33][::-1]]
    docs = make_docs_with_passages(spark, map(" ".join, leaks + clean))
    assert find_leaked_items(docs, [(7, " ".join(item), None)]) == [[7]] * len(
        leaks
    ) + [[]] * len(clean)


def test_shared_ngram_matches_all_items_but_does_not_span_documents(spark):
    ngram = words("shared", 14)
    items = [
        (
            item_id,
            f"{generate_text(item_id, 30)} {' '.join(ngram)} {generate_text(-item_id, 30)}",
            None,
        )
        for item_id in (1, 2)
    ]
    docs = create_documents_df(
        spark, enumerate(map(" ".join, [ngram[:7], ngram[7:], ngram]))
    ).coalesce(1)
    assert find_leaked_items(docs.sortWithinPartitions("doc_id"), items) == [
        [],
        [],
        [1, 2],
    ]


def test_leak_is_detected_after_line_deduplication(spark):
    line_lengths_by_item = [(6, 29, 13), (1, 27, 9), (11, 30, 11), (4, 20, 1, 20, 4)]
    texts = [
        "\n".join(
            generate_text((line_lengths, i), n_words)
            for i, n_words in enumerate(line_lengths)
        )
        for line_lengths in line_lengths_by_item
    ]
    first_lines = [text.splitlines()[0] for text in texts]
    docs = materialise(
        deduplicate_lines(make_docs_with_passages(spark, texts * 3 + first_lines))
    )
    assert sum(item in text for item in texts for (text,) in rows(docs, "text")) == len(
        texts
    )
    leaked_item_ids = find_leaked_items(
        docs, [(item_id, text, None) for item_id, text in enumerate(texts)]
    )
    assert leaked_item_ids == [[0], [1], [2], [3]] * 3 + [[]] * 4


@pytest.mark.parametrize(
    "long_items", [[], [(9, generate_text("long item", 30), None)]]
)
def test_short_question_is_flagged_only_with_its_answer(spark, long_items):
    word_counts = [(7, 20), (7, 1), (2, 6), (0, 9)]
    items = [
        (
            item_id,
            generate_text(f"q{item_id}", question_len),
            generate_text(f"a{item_id}", answer_len),
        )
        for item_id, (question_len, answer_len) in enumerate(word_counts)
    ]
    leaks = [
        template.format(*item[1:])
        for template in ("{} {}", "Q: {}?\nThe answer is: {}.")
        for item in items
    ]
    _, question, answer = items[0]
    clean = [
        question,
        answer,
        f"{question} {generate_text('wrong', 20)}",
        f"{question} {generate_text('gap', 99)} {answer}",
        "ba de",
    ]
    leaked_item_ids = find_leaked_items(
        make_docs_with_passages(spark, leaks + clean),
        [*items, (8, "ba", "de"), *long_items],
    )
    assert leaked_item_ids == [[0], [1], [2], [3]] * 2 + [[]] * len(clean)
