"""Test that the latent space is fitted on the full corpus. All texts are synthetic."""

import numpy as np
import pyarrow as pa

from foliotrail.llm.execution import select_id_and_text
from foliotrail.llm.latent_index import (
    split_even_passages,
    fit_index,
    compute_idf,
    split_sliding_passages,
)
from foliotrail.llm.words import split_normalized_words
from tests.llm.corpus import create_documents_df


def test_basis_matches_exact_svd_of_all_passages(spark):
    rng = np.random.default_rng(1)
    words = [f"word{i}" for i in range(20)]
    rank = 3
    texts = [
        " ".join(rng.choice(words, 800, p=rng.dirichlet(np.arange(1, 21) / 20)))
        for _ in range(600)
    ]
    queries = split_even_passages(
        split_normalized_words(
            pa.array([" ".join(words[:8]), " ".join(words[5:12])])
        ).hashes()
    ).terms
    docs = select_id_and_text(create_documents_df(spark, enumerate(texts)))
    idf, n_passages = compute_idf(docs)
    index = fit_index(queries, docs, n_passages, idf, rank)

    passages = split_sliding_passages(
        split_normalized_words(pa.array(texts)).hashes()
    ).terms
    query_term_ids = np.setdiff1d(queries, [0])

    def compute_gram_matrix(terms):
        vocabulary = np.union1d(terms, query_term_ids)
        matrix = (terms[:, :, None] == vocabulary).sum(axis=1) * idf[vocabulary]
        matrix = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[
            :, np.isin(vocabulary, query_term_ids)
        ]
        return matrix.T @ matrix / len(terms)

    exact_basis = np.linalg.eigh(
        compute_gram_matrix(queries) + compute_gram_matrix(passages)
    ).eigenvectors[:, -rank:]
    fitted_basis = index.basis[1:] / idf[query_term_ids, None]
    assert n_passages > 25_000
    np.testing.assert_allclose(
        fitted_basis @ fitted_basis.T, exact_basis @ exact_basis.T, atol=1e-4
    )
