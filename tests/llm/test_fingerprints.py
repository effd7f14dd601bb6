"""Test that parsing is locally consistent, so fingerprints depend on content and not on offsets or batching."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from foliotrail.llm.arrays import from_bytes
from foliotrail.llm.fingerprints import compare_versions, parse, extract_phrases
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
)
from tests.support.compare import rows


def get_names_by_level(texts, index=0):
    data = from_bytes(pa.array(texts, pa.string()))
    levels = (
        level.names[data.owners_at(level.starts) == index].tolist()
        for level in parse(data)
    )
    return [names for names in levels if names]


@settings(deadline=None)
@given(st.lists(st.text("abé", max_size=40), min_size=1, max_size=5))
def test_parse_reduces_to_unique_root_independent_of_batch(texts):
    roots = {}
    for index, text in enumerate(texts):
        levels = get_names_by_level(texts, index)
        assert levels == get_names_by_level([text])
        assert all(len(upper) < len(lower) for lower, upper in pairwise(levels))
        roots[text] = tuple(levels[-1]) if text else ()
    assert len(set(roots.values())) == len(roots)


def test_shifting_passage_changes_few_phrases_per_level():
    passage = generate_text("passage", 2000)
    original_levels = get_names_by_level([passage])
    for offset in range(1, 40):
        shifted_levels = get_names_by_level(
            [generate_text(offset, 50)[:offset] + passage + generate_text(-offset, 30)]
        )
        assert all(
            len(set(original) - set(shifted)) <= 8
            for original, shifted in zip(original_levels, shifted_levels)
        )


def test_phrase_length_is_bounded_for_periodic_text():
    level = next(
        parse(from_bytes(pa.array(["abc" * 500 + "".join(map(chr, range(33, 127)))])))
    )
    assert np.diff(level.starts).max() <= 11


def test_similarity_reflects_content_overlap(spark):
    text = generate_text("text", 1000)
    versions = [
        text,
        "shifted " + text,
        text[: len(text) // 2] + generate_text("other", 500),
        generate_text("other", 1000),
        "",
        None,
    ]
    docs = create_documents_df(spark, enumerate(versions)).withColumn(
        "first", lit(text)
    )
    scores = [
        score
        for _, score in rows(compare_versions(docs, ["first"]), "doc_id", "near_first")
    ]
    assert (
        scores[0] == 1
        and scores[1] > 0.9
        and 0.2 < scores[2] < 0.5
        and scores[3] < 0.05
        and scores[4:] == [0, 0]
    )


def test_edge_case_fingerprints_match_iff_texts_match(spark):
    fingerprints_df = compare_versions(
        create_documents_df(spark, make_edge_case_rows()).withColumn(
            "same", F.upper("text")
        ),
        ["same"],
    )
    assert get_executed_plan(fingerprints_df).count("ArrowEvalPython") == 1
    pairs = {
        (text or "", fingerprint)
        for text, fingerprint in rows(fingerprints_df, "text", "fingerprint")
    }
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )
    assert compare_versions(create_documents_df(spark, [])).collect() == []


def test_phrases_at_each_level_cover_text_without_gaps_or_overlaps(spark):
    texts = {1: generate_text(1, 200), 2: "", 3: "x", 4: generate_text(4, 30)}
    phrases = rows(
        extract_phrases(
            create_documents_df(spark, texts.items()).coalesce(1), lowest_level=1
        )
    )
    for doc_id, level in {row[:2] for row in phrases}:
        starts, ends = zip(*(row[2:4] for row in phrases if row[:2] == (doc_id, level)))
        assert (*starts, len(texts[doc_id].encode())) == (0, *ends)
