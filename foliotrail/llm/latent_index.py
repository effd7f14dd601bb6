"""Latent semantic retrieval: randomised SVD of TF-IDF passage vectors, with cosine search in the reduced space.

A passage is a row of ``PASSAGE_WORDS`` terms. A term is a word's hash slot, and slot 0 pads short passages.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from foliotrail.llm.arrays import (
    Ragged,
    iter_chunk_slices,
    from_lists,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    find_runs,
)
from foliotrail.llm.execution import map_batches
from foliotrail.llm.words import split_normalized_words

PASSAGE_WORDS = 32

_STRIDE = PASSAGE_WORDS // 2
_SLOT_BITS = 18
_OVERSAMPLING = 10
_SUM_BLOCK_SIZE = 16


class Passages(NamedTuple):
    """Passages as sorted rows of ``terms``, each with its source text index and starting word offset."""

    texts: np.ndarray
    starts: np.ndarray
    terms: np.ndarray


def _build_passages(
    words: Ragged, texts: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> Passages:
    slots = np.zeros(len(words.values) + PASSAGE_WORDS, np.int32)
    slots[: len(words.values)] = np.maximum(words.values >> 64 - _SLOT_BITS, 1)
    terms = sliding_window_view(slots, PASSAGE_WORDS)[words.offsets[texts] + starts]
    terms *= np.arange(PASSAGE_WORDS) < sizes[:, None]
    terms.sort(axis=1)
    return Passages(texts, starts, terms)


def split_sliding_passages(words: Ragged) -> Passages:
    """Split each text into passages with 50% overlap that cover every word."""
    counts = np.maximum((words.sizes - 1) // _STRIDE, np.minimum(words.sizes, 1))
    text_indices = np.repeat(np.arange(len(counts)), counts)
    starts = concat_ranges(0, counts) * _STRIDE
    return _build_passages(
        words, text_indices, starts, words.sizes[text_indices] - starts
    )


def split_even_passages(words: Ragged) -> Passages:
    """Split each text evenly into the minimum number of passages."""
    counts = -(-words.sizes // PASSAGE_WORDS)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    passage_indices = concat_ranges(0, counts)
    starts, ends = (
        words.sizes[text_indices] * boundary // counts[text_indices]
        for boundary in (passage_indices, passage_indices + 1)
    )
    return _build_passages(words, text_indices, starts, ends - starts)


def _occurrence_numbers(terms: np.ndarray) -> np.ndarray:
    """Number the occurrences of each term within its passage, starting at 1."""
    positions = np.arange(PASSAGE_WORDS, dtype=np.int8)
    return (
        positions
        + 1
        - np.maximum.accumulate(
            run_start_mask(terms.ravel()).reshape(terms.shape) * positions, axis=1
        )
    )


def compute_tfidf_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return each passage's TF-IDF L2 norm, computing ``tf ** 2`` as the sum of the first ``tf`` odd numbers."""
    return np.sqrt(
        (np.square(idf.take(terms)) * (2 * _occurrence_numbers(terms) - 1)).sum(axis=1)
    )


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return the IDF of each slot over all passages of ``texts``, and the passage count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(1 << _SLOT_BITS, np.int64)
        n_passages = 0
        for column in (batch["text"] for batch in batches):
            for chunk_slice in iter_chunk_slices(column):
                terms = split_sliding_passages(
                    split_normalized_words(column[chunk_slice]).hashes()
                ).terms
                doc_freqs += np.bincount(
                    terms[_occurrence_numbers(terms) == 1], minlength=len(doc_freqs)
                )
                n_passages += len(terms)
        doc_freqs[0] = n_passages
        yield pa.record_batch(
            {"slot": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    counts = (
        texts.select("text")
        .mapInArrow(count_doc_freqs, "slot long, holders long")
        .groupBy("slot")
        .sum("holders")
        .toArrow()
    )
    doc_freqs = np.zeros(1 << _SLOT_BITS)
    doc_freqs[counts[0].to_numpy()] = counts[1].to_numpy()
    idf = np.log1p((doc_freqs[0] + 1) / (doc_freqs + 1)).astype(np.float32)
    idf[0] = 0
    return idf, int(doc_freqs[0])


def _row_sums(
    table: np.ndarray, row_indices: np.ndarray, batch_size: int = 32
) -> np.ndarray:
    """Compute ``table[row_indices].sum(axis=1)`` in batches that fit the CPU cache.

    Row 0 of ``table`` is zero padding. Batching by the amount of padding means that it is rarely fetched.
    """
    nonzero_counts = np.count_nonzero(row_indices, axis=1).astype(np.uint8)
    order = np.argsort(nonzero_counts, kind="stable")
    sums = np.zeros((len(row_indices), table.shape[1]), table.dtype)
    row_indices, ones = np.sort(row_indices[order], axis=1), np.ones(
        row_indices.shape[1], table.dtype
    )
    for start in range(0, len(row_indices), batch_size):
        batch_indices = order[start : start + batch_size]
        if width := int(nonzero_counts[batch_indices[-1]]):
            gathered = table.take(
                row_indices[start : start + batch_size, -width:].T, axis=0
            )
            sums[batch_indices] = (ones[:width] @ gathered.reshape(width, -1)).reshape(
                len(batch_indices), -1
            )
    return sums


@dataclass(frozen=True)
class LatentIndex:
    """Query passages projected into a latent space. ``basis`` has one row per query term, and zeros in row 0."""

    idf: np.ndarray
    row_of_slot: np.ndarray
    basis: np.ndarray
    queries: np.ndarray

    def project(self, terms: np.ndarray) -> np.ndarray:
        return _row_sums(self.basis, self.row_of_slot.take(terms))

    def search(
        self, terms: np.ndarray, min_cosine: float, batch_size: int = 256
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage and query indices of all pairs with cosine similarity of at least ``min_cosine``.

        Cosine alone would overrate a passage with a small projection, such as one with a single query word.
        A passage's relative norm in the latent space is therefore clamped to at least that of the query.
        """
        query_norms = np.linalg.norm(self.queries, axis=1) + 1e-9
        passage_norms = compute_tfidf_norms(terms, self.idf)
        scaled_queries = (self.queries / np.square(query_norms)[:, None]).T
        matches = [np.empty((2, 0), np.int64)]
        for start in range(0, len(terms), batch_size):
            latent = (
                self.project(terms[start : start + batch_size])
                / passage_norms[start : start + batch_size, None]
            )
            scores = latent @ scaled_queries
            candidates = np.flatnonzero(scores.max(axis=1) >= min_cosine)
            cosines = (
                scores[candidates]
                * query_norms
                / np.linalg.norm(latent[candidates], axis=1, keepdims=True)
            )
            candidate_indices, query_indices = np.nonzero(
                np.minimum(scores[candidates], cosines) >= min_cosine
            )
            matches.append(
                np.stack([start + candidates[candidate_indices], query_indices])
            )
        return tuple(np.concatenate(matches, axis=1))


def _sums_by_key(
    table: np.ndarray, row_indices: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group ``table[row_indices]`` by the pre-sorted ``keys`` and return the distinct keys and their sums.

    Row 0 of ``table`` must be zeros. Most additions use fixed-size blocks, which is several times faster
    than summing each run separately.
    """
    starts, sizes = find_runs(run_start_mask(keys))
    block_offsets = sizes_to_offsets(-(-sizes // _SUM_BLOCK_SIZE))
    blocks = np.zeros((block_offsets[-1], _SUM_BLOCK_SIZE), np.int32)
    blocks.ravel()[
        concat_ranges(block_offsets[:-1] * _SUM_BLOCK_SIZE, sizes)
    ] = row_indices
    block_sums = _row_sums(table, blocks)
    sums = block_sums[block_offsets[:-1]]
    for key_index in np.flatnonzero(sizes > _SUM_BLOCK_SIZE):
        sums[key_index] = block_sums[
            block_offsets[key_index] : block_offsets[key_index + 1]
        ].sum(axis=0)
    return keys[starts], sums


def _gram_product(
    groups: Iterable[np.ndarray],
    idf: np.ndarray,
    row_of_slot: np.ndarray,
    vectors: np.ndarray,
) -> np.ndarray:
    """Compute ``A.T @ A @ vectors``, where ``A`` holds each passage's term counts divided by its TF-IDF norm."""
    product = np.zeros(vectors.shape)
    for terms in groups:
        columns = row_of_slot.take(terms)
        latent = np.zeros((len(terms) + 1, vectors.shape[1]), np.float32)
        np.divide(
            _row_sums(vectors, columns),
            np.square(compute_tfidf_norms(terms, idf))[:, None],
            out=latent[1:],
        )
        # Downcast so that NumPy can use a linear-time radix sort.
        columns = columns.ravel().astype(np.min_scalar_type(len(vectors)))
        order = np.argsort(columns, kind="stable")[
            len(columns) - np.count_nonzero(columns) :
        ]
        unique_columns, sums = _sums_by_key(
            latent, order // PASSAGE_WORDS + 1, columns[order]
        )
        product[unique_columns] += sums
    return product


def _projected_gram(
    groups: Iterable[np.ndarray],
    idf: np.ndarray,
    row_of_slot: np.ndarray,
    vectors: np.ndarray,
) -> np.ndarray:
    """Compute ``vectors.T`` times the :func:`_gram_product` without aggregating by term."""
    gram = np.zeros((vectors.shape[1], vectors.shape[1]))
    for terms in groups:
        latent = _row_sums(vectors, row_of_slot.take(terms))
        latent /= compute_tfidf_norms(terms, idf)[:, None]
        gram += latent.T @ latent
    return gram


def _sum_over_passages(
    compute_matrix: Callable[[Iterable[np.ndarray]], np.ndarray],
    queries: np.ndarray,
    texts: DataFrame,
    total: int,
) -> np.ndarray:
    """Sum an additive matrix over the queries and the passages of ``texts``, giving both sets equal weight."""
    matrix = compute_matrix([queries])
    n_rows, n_cols = matrix.shape

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch["text"][chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["text"])
        )
        partial_sum = compute_matrix(
            split_sliding_passages(split_normalized_words(chunk).hashes()).terms
            for chunk in chunks
        ).astype(np.float32)
        row_values = Ragged(
            partial_sum.ravel(), np.arange(n_rows + 1) * n_cols
        ).to_lists()
        yield pa.record_batch({"row": np.arange(n_rows), "cells": row_values})

    elementwise_sum = array(
        *(F.sum(col("cells")[index]) for index in range(n_cols))
    ).alias("cells")
    sums = (
        map_batches(
            texts.select("text"), compute_partial_sum, "row long, cells array<float>"
        )
        .groupBy("row")
        .agg(elementwise_sum)
        .toArrow()
    )
    matrix[sums["row"].to_numpy()] += (
        from_lists(sums["cells"]).values.reshape(-1, n_cols)
        * len(queries)
        / max(total, 1)
    )
    return matrix


def fit_index(
    queries: np.ndarray,
    texts: DataFrame,
    total: int,
    idf: np.ndarray,
    rank: int,
    passes: int = 2,
) -> LatentIndex:
    """Fit an index of the query passages using randomised SVD (Halko, Martinsson and Tropp, 2011).

    The matrix has a row for each query and each of the ``total`` passages of ``texts``, with equal total weight
    on both sets. Only query terms get a column, since no other term contributes to a dot product with a query.
    """
    slots = np.union1d([0], queries)
    row_of_slot = np.zeros(len(idf), np.int32)
    row_of_slot[slots] = np.arange(len(slots))

    def apply_idf(vectors: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(vectors * idf[slots, None], np.float32)

    def run_pass(kernel: Callable[..., np.ndarray], vectors: np.ndarray) -> np.ndarray:
        compute_matrix = partial(
            kernel, idf=idf, row_of_slot=row_of_slot, vectors=apply_idf(vectors)
        )
        return _sum_over_passages(compute_matrix, queries, texts, total)

    subspace = np.linalg.qr(
        np.random.default_rng(0).standard_normal(
            (len(slots), rank + _OVERSAMPLING), np.float32
        )
    ).Q
    for _ in range(passes - 1):
        subspace = np.linalg.qr(apply_idf(run_pass(_gram_product, subspace))).Q
    basis = apply_idf(
        subspace
        @ np.linalg.eigh(run_pass(_projected_gram, subspace)).eigenvectors[:, -rank:]
    )
    latent = LatentIndex(idf, row_of_slot, basis, queries).project(queries)
    return LatentIndex(
        idf, row_of_slot, basis, latent / compute_tfidf_norms(queries, idf)[:, None]
    )
