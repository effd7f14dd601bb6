"""Detect benchmark contamination: documents that quote or paraphrase a benchmark item.

Each document passage is queried against a latent semantic index of the benchmark. The span around each hit is
then verified against the item by word-level longest common subsequence and checked for the answer.
Because that search is approximate, a separate exact-match search finds full and partial verbatim quotations.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from foliotrail.llm.arrays import Ragged
from foliotrail.llm.execution import (
    PortableBroadcast,
    filter_by_id,
    select_id_and_text,
    map_chunks,
    phase,
    sanitize_text,
)
from foliotrail.llm.latent_index import (
    PASSAGE_WORDS,
    LatentIndex,
    Passages,
    split_even_passages,
    fit_index,
    compute_idf,
    split_sliding_passages,
)
from foliotrail.llm.quotations import QuotationIndex
from foliotrail.llm.words import split_normalized_words
from foliotrail.relational.joins import union_by_name
from foliotrail.sources.scratch import materialise
from foliotrail.sources.stored import create_empty_df

_LEAK_SCHEMA = (
    "doc_id long, item_id long, first_word long, overlap double, has_answer boolean"
)


@dataclass(frozen=True)
class LeakConfig:
    """Leak detection thresholds and candidate retrieval settings.

    *Overlap* is the fraction of an item's words that appear in the same order in a document span. A leak needs
    at least ``min_overlap``, or ``min_overlap_with_answer`` if the span also contains the item's answer.
    Regardless of overlap, matching ``min_run_words`` consecutive words of an item is a leak, as is a copy of
    an item with interior lines removed that retains at least ``min_item_words`` words.

    Items shorter than ``min_item_words`` could match by chance, so they count only when quoted verbatim and
    followed by their answer. They are skipped if the item and answer combined are still below that length.

    The SVD is truncated to ``rank`` dimensions and fitted on the benchmark and all corpus passages. The
    benchmark is indexed in blocks of about ``block_bytes``, each requiring its own passes over the corpus.
    """

    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_item_words: int = 8
    closing_words: int = 5
    min_cosine: float = 0.35
    rank: int = 128
    block_bytes: int = 1 << 19
    min_run_words: int = 13


def common_subsequence_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the longest common subsequence length, using the bit-vector algorithm of Crochemore et al. (2001)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for match_mask in filter(None, map(position_masks.get, right)):
        matched = unmatched & match_mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(left) - unmatched.bit_count()


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of tokenized benchmark items with their passages and search indexes."""

    item_ids: pa.Array
    words: Ragged
    answers: Ragged
    passages: Passages
    index: LatentIndex | None
    quotations: QuotationIndex

    def _similar(self, words: Ragged, min_cosine: float) -> np.ndarray:
        """Return similarity hits as a (3, n) array: document index, item index and the item's estimated start offset."""
        if self.index is None:
            return np.empty((3, 0), np.int64)
        passages = split_sliding_passages(words)
        doc_hits, item_hits = self.index.search(passages.terms, min_cosine)
        estimated_starts = passages.starts[doc_hits] - self.passages.starts[item_hits]
        return np.stack(
            [passages.texts[doc_hits], self.passages.texts[item_hits], estimated_starts]
        )

    def leaks(self, chunk: pa.RecordBatch, rules: LeakConfig) -> pa.RecordBatch:
        words = split_normalized_words(chunk["text"]).hashes()
        exact_matches = self.quotations.find(words)
        doc_indices, item_indices, estimated_starts = np.concatenate(
            [exact_matches, self._similar(words, rules.min_cosine)], axis=1
        )
        is_exact_match = np.arange(len(doc_indices)) < exact_matches.shape[1]
        # Pad the item's estimated span to allow for extra words added by a paraphrase.
        padding = (PASSAGE_WORDS + self.words.sizes[item_indices]) // 2
        starts = np.maximum(estimated_starts - padding, 0)
        ends = (
            estimated_starts
            + np.maximum(self.words.sizes[item_indices], PASSAGE_WORDS)
            + self.answers.sizes[item_indices]
            + padding
        )
        overlaps = np.zeros(len(doc_indices))
        has_answer = np.zeros(len(doc_indices), bool)
        for index, (doc_index, item_index, start, end) in enumerate(
            zip(doc_indices, item_indices, starts, ends)
        ):
            span = words.row(doc_index)[start:end]
            question = self.words.row(item_index)
            answer = (
                item_answer
                if len(item_answer := self.answers.row(item_index))
                else question[-rules.closing_words :]
            )
            reference = question if len(question) else answer
            overlaps[index] = common_subsequence_length(
                reference.tolist(), span.tolist()
            ) / len(reference)
            has_answer[index] = answer.tobytes() in span.tobytes()
        columns = [
            chunk["doc_id"].take(doc_indices),
            self.item_ids.take(item_indices),
            starts,
            overlaps,
            has_answer,
        ]
        candidates = pa.record_batch(
            columns, names=["doc_id", "item_id", "first_word", "overlap", "has_answer"]
        )
        return candidates.filter(
            is_exact_match
            | (
                overlaps
                >= np.where(
                    has_answer, rules.min_overlap_with_answer, rules.min_overlap
                )
            )
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, rules: LeakConfig
) -> Iterator[pa.RecordBatch]:
    """Yield deduplicated items in size-bounded blocks, skipping those whose text and answer combined are too short."""
    answer = sanitize_text("answer") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        col("item_id").cast("long"),
        sanitize_text().alias("text"),
        answer.alias("answer"),
    )
    items = materialise(items.distinct())
    total_bytes = (
        items.agg(F.sum(octet_length("text") + octet_length("answer") + 8)).first()[0]
        or 0
    )
    block_count = math.ceil(total_bytes / rules.block_bytes)
    for block_index in range(block_count):
        table = items.where(
            pmod(xxhash64(*items.columns), lit(block_count)) == block_index
        ).toArrow()
        for batch in (
            table.sort_by([(name, "ascending") for name in items.columns])
            .combine_chunks()
            .to_batches()
        ):
            word_counts = np.diff(
                split_normalized_words(batch["text"]).offsets
            ) + np.diff(split_normalized_words(batch["answer"]).offsets)
            if len(batch := batch.filter(word_counts >= max(rules.min_item_words, 1))):
                yield batch


def _search_block(
    texts: DataFrame, block: _BenchmarkBlock, rules: LeakConfig
) -> DataFrame:
    broadcast_block = PortableBroadcast(texts.sparkSession, block)
    leaks = materialise(
        map_chunks(
            texts, lambda chunk: broadcast_block.value.leaks(chunk, rules), _LEAK_SCHEMA
        )
    )
    broadcast_block.destroy()
    return leaks


@phase
def _search_benchmark(
    texts: DataFrame, benchmark: DataFrame, rules: LeakConfig
) -> DataFrame:
    idf, corpus_size = compute_idf(texts)
    leak_dfs = [create_empty_df(texts.sparkSession, StructType.fromDDL(_LEAK_SCHEMA))]
    for items in _iter_benchmark_blocks(benchmark, rules):
        words = split_normalized_words(items["text"]).hashes()
        answers = split_normalized_words(items["answer"]).hashes()
        passages = split_even_passages(
            words.where((words.sizes >= rules.min_item_words)[words.owners()])
        )
        latent_index = (
            fit_index(passages.terms, texts, corpus_size, idf, rules.rank)
            if len(passages.terms)
            else None
        )
        quotation_index = QuotationIndex(
            items["text"], answers, rules.min_run_words, max(rules.min_item_words, 1)
        )
        leak_dfs.append(
            _search_block(
                texts,
                _BenchmarkBlock(
                    items["item_id"],
                    words,
                    answers,
                    passages,
                    latent_index,
                    quotation_index,
                ),
                rules,
            )
        )
    best_match = F.max(struct("overlap", "has_answer", "first_word")).alias("closest")
    return (
        union_by_name(leak_dfs)
        .groupBy("doc_id", "item_id")
        .agg(best_match)
        .select("doc_id", "item_id", "closest.*")
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return the best-matching span per document and leaked item, as ``overlap``, ``has_answer`` and ``first_word``.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``. If an item has no answer, its last words
    are used instead. Matching ignores case and punctuation. Empty texts or an empty benchmark produce no leaks.
    Rows with a null ``doc_id`` are skipped.
    """
    return _search_benchmark(
        select_id_and_text(docs).where(col("doc_id").isNotNull()), benchmark, rules
    )


def compute_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, leaked ``item_ids`` and maximum ``overlap``."""
    leaks_by_doc = find_leaks(docs, benchmark, rules).groupBy("doc_id")
    leak_summary = leaks_by_doc.agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.max("overlap").alias("overlap"),
    )
    return (
        docs.select("doc_id")
        .join(leak_summary, "doc_id", "left")
        .select(
            "doc_id",
            col("overlap").isNotNull().alias("contaminated"),
            coalesce("item_ids", array().cast("array<long>")).alias("item_ids"),
            coalesce("overlap", lit(0.0)).alias("overlap"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakConfig = LeakConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a leak, preserving all columns."""
    return filter_by_id(docs, find_leaks(docs, benchmark, rules), keep=False)
