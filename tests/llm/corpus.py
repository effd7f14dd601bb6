"""Helpers for building small test corpora. All generated text is synthetic, built from random syllables."""

import random
from collections.abc import Iterable
from functools import cache
from itertools import accumulate, product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None]

# Names that could collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = "bucket digest shard slot size root anchor start count score ids kept n_lines fingerprint lines a.b".split()


@cache
def _vocabulary() -> tuple[list[str], list[float]]:
    syllables = "ba de fi go hu ké lo ma ne pö ra si tu vy wa ze".split()
    words = [
        "".join(parts)
        for length in (1, 2, 3, 4)
        for parts in product(syllables, repeat=length)
    ]
    return words, list(accumulate(1 / rank for rank in range(1, len(words) + 1)))


def words(seed: object, count: int) -> list[str]:
    """Sample words from a Zipf distribution to mimic natural language."""
    vocabulary, cum_weights = _vocabulary()
    return random.Random(str(seed)).choices(
        vocabulary, cum_weights=cum_weights, k=count
    )


def generate_text(seed: object, count: int) -> str:
    return " ".join(words(seed, count))


def perturb_text(text: str, n_replacements: int, seed: object) -> str:
    """Replace randomly chosen words with out-of-vocabulary tokens."""
    tokens = text.split()
    for position in random.Random(str(seed)).sample(range(len(tokens)), n_replacements):
        tokens[position] = f"x{seed}y{position}"
    return " ".join(tokens)


def make_edge_case_rows(first_id: int = 900_000) -> list[Row]:
    """Return rows covering null, empty, blank, tiny and very long texts, extreme and null ids, and a duplicate."""
    texts = [
        None,
        "",
        " \t\n ",
        "\n",
        "x",
        "\0",
        "Ünï 漢字 \N{GRINNING FACE}",
        "a" * 30_000,
        generate_text("long", 60_000),
    ]
    duplicate_row = (first_id + len(texts), generate_text("repeated", 60))
    edge_id_rows = [
        (-(2**63), generate_text("least", 40)),
        (2**63 - 1, generate_text("greatest", 40)),
        (None, generate_text("no id", 40)),
    ]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *edge_id_rows,
        (None, None),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a three-partition documents DataFrame, with extra columns to expose name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )


def read_sample_rows(data_dir: Path) -> list[Row]:
    table = pq.read_table(data_dir / "documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_reference_sql(data_dir: Path, sql: str) -> pa.Table:
    """Run a reference query in DuckDB against the documents table in ``data_dir``."""
    connection = duckdb.connect()
    connection.register("documents", pq.read_table(data_dir / "documents.parquet"))
    return connection.sql(sql).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
