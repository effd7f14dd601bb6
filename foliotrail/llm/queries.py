"""Predefined corpus queries over a directory of tables. Each is a function of ``(spark, data_dir)``.

Queries return one row per input row and replace long texts with digests, so two runs are cheap to
compare. To get the full texts, call the underlying operator directly.
"""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, col, crc32, length, lit, sha2, size

from foliotrail.llm.arrays import from_lists
from foliotrail.llm.decontamination import compute_contamination
from foliotrail.llm.main_text import extract_main_text
from foliotrail.llm.near_duplicates import find_near_duplicate_groups
from foliotrail.llm.repeated_lines import drop_repeated_lines
from foliotrail.llm.repeated_spans import remove_repeated_spans
from foliotrail.llm.sharding import assign_shards
from foliotrail.llm.shingles import SimilarityConfig
from foliotrail.llm.tables import read_corpus_table
from foliotrail.llm.tokenization import TokenizerCodec
from foliotrail.llm.toxicity import ToxicityModel, fit_toxicity

TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and keep flag, at 85% Jaccard similarity of five-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(min_percent=85),
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, so adding one may move any document."""
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def texts_without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal counts and an output digest after deduplicating spans of 100 bytes or more."""
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def load_default_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> TokenizerCodec:
    """Load the word-level tokenizer from ``tokenizer_dir``, falling back to the TOKENIZER_DIR environment variable."""
    return TokenizerCodec(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )


def _ids_digest(token_ids: Column) -> Column:
    @arrow_udf("string")
    def hash_token_ids(column: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(row.astype("<u4")).hexdigest()
                for row in from_lists(column).rows()
            ]
        )

    return hash_token_ids(token_ids)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return (
        load_default_codec(spark, tokenizer_dir)
        .encode(docs, round_trip=True)
        .select(
            "doc_id",
            size("ids").cast("long").alias("n_tokens"),
            _ids_digest(col("ids")).alias("ids_sha256"),
            sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document quotes or paraphrases."""
    return compute_contamination(
        *(
            read_corpus_table(spark, data_dir, table)
            for table in ("documents", "benchmark")
        )
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document line counts and an output digest after line deduplication.

    A line found in three or more documents is kept only in the one with the largest id.
    """
    deduplicated_df = drop_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def _is_held_out() -> Column:
    """Flag a deterministic 25% of documents whose labels are held out for model evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def fit_on_training_split(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the training labels. Toxic labels are positive examples; non-toxic labels only affect the prior."""
    train_labels = labels.where(~_is_held_out()).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    is_toxic = col("toxic") == 1
    return fit_toxicity(
        docs,
        train_labels.where(is_toxic),
        prior=train_labels.agg(avg(is_toxic.cast("int"))).first()[0] or 0,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = fit_on_training_split(
        docs, read_corpus_table(spark, data_dir, "labels")
    ).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
