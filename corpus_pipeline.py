"""Clean and tokenize a corpus: remove toxic text, boilerplate, near-duplicates and benchmark contamination.

Each stage takes ``(spark, docs, data_dir)``, where ``data_dir`` contains the ``labels`` and ``benchmark``
tables. Every stage except the last preserves the columns of ``docs``. Empty input yields empty output,
duplicate rows are kept or dropped together, and rows with a null id are filtered only on toxicity.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from foliotrail.llm.decontamination import drop_contaminated
from foliotrail.llm.near_duplicates import drop_near_duplicates
from foliotrail.llm.queries import (
    TOXICITY_THRESHOLD,
    load_default_codec,
    fit_on_training_split,
)
from foliotrail.llm.repeated_lines import deduplicate_lines
from foliotrail.llm.tables import read_corpus_table
from foliotrail.session import build_session
from foliotrail.sources.scratch import scratch_scope, new_scratch_path


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled examples in ``docs`` and drop the documents it flags."""
    return fit_on_training_split(
        docs, read_corpus_table(spark, data_dir, "labels")
    ).drop_toxic(docs, TOXICITY_THRESHOLD)


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines and recompute ``n_chars``. All rows are kept, and null text becomes an empty string."""
    return deduplicate_lines(docs).withColumn("n_chars", length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the first per group and all texts with no words."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that quote or paraphrase a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, token ``ids``, ``n_tokens`` and the round-trip ``decoded`` text."""
    encoded_df = load_default_codec(spark).encode(docs, round_trip=True)
    return encoded_df.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens"), "decoded"
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``input_dir``, materialising each stage's output as Parquet."""
    docs = read_corpus_table(spark, input_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            result_df = stage(spark, docs, input_dir)
            result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("out", help="new folder for the encoded documents")
    parser.add_argument(
        "--master", help="such as local[*]; leave out under spark-submit"
    )
    args = parser.parse_args()
    run(build_session(args.master), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
