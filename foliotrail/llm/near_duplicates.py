"""Group near-duplicate documents by min-max hashing, verifying every match against the full shingle sets.

Documents whose signatures match in a band share an LSH *bucket*. Buckets are never expanded into all pairs:

1. Documents with identical shingle sets are deduplicated, keeping the minimum id.
2. Each bucket member is compared with the bucket's minimum id, its *pivot*. This takes linear time and
   connects most near-duplicate groups, regardless of size.
3. Edges can only be missing in buckets whose non-pivot members still span several components. These are split
   into blocks of bounded size, and each block pair is compared in a separate task that returns a spanning
   forest. Blocks of the bucket's largest component are not compared with each other.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from foliotrail.llm.execution import filter_by_id, select_id_and_text, map_chunks, phase
from foliotrail.llm.shingles import SimilarityConfig
from foliotrail.relational.components import find_component_roots
from foliotrail.relational.joins import skew_safe_join

# A document occupies one block slot per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 1000


@phase
def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_chunk_signatures(chunk: pa.RecordBatch) -> pa.RecordBatch:
        sets = similarity.shingle_sets(chunk["text"])
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": sets.sizes,
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in sets.rows()
                ],
                "buckets": similarity.band_keys(sets).to_lists(),
            }
        )

    return map_chunks(
        texts,
        compute_chunk_signatures,
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )


@phase
def _deduplicate_shingle_sets(signed: DataFrame) -> DataFrame:
    first_values = [first(column).alias(column) for column in ("n_shingles", "buckets")]
    valid_signatures = signed.where((col("n_shingles") > 0) & col("doc_id").isNotNull())
    return valid_signatures.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *first_values
    )


@phase
def _get_non_pivot_members(sets: DataFrame) -> DataFrame:
    """Return the members of each bucket, excluding its pivot."""
    members = sets.select("doc_id", "n_shingles", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("size")
    )
    shared_buckets = buckets.where(col("size") > 1).drop("size")
    return skew_safe_join(members, shared_buckets, ["bucket"]).where(
        col("doc_id") != col("pivot")
    )


@phase
def _get_candidate_texts(texts: DataFrame, followers: DataFrame) -> DataFrame:
    candidate_ids = followers.select(explode(array("doc_id", "pivot")).alias("doc_id"))
    return filter_by_id(texts, candidate_ids, keep=True).distinct()


def _find_pivot_edges(
    followers: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify_pairs(pairs: pa.RecordBatch) -> pa.RecordBatch:
        return pairs.select(["doc_id", "pivot"]).filter(
            similarity.pairwise(pairs["text"], pairs["pivot_text"])
        )

    pairs = skew_safe_join(
        followers.select("doc_id", "pivot").distinct(), texts, ["doc_id"]
    )
    return map_chunks(
        skew_safe_join(pairs, texts.toDF("pivot", "pivot_text"), ["pivot"]),
        verify_pairs,
        "doc_id long, pivot long",
    )


def _find_unresolved_buckets(members: DataFrame, block_places: int) -> DataFrame:
    """Return multi-component buckets with their largest component (``main``) and block counts for it and the rest."""
    components = members.groupBy("bucket", "root").agg(
        F.sum(ceil(col("n_shingles") / _SHINGLES_PER_SLOT)).alias("places"),
        bit_xor(xxhash64("doc_id")).alias("roster"),
    )
    buckets = components.groupBy("bucket").agg(
        F.max(struct("places", "root")).alias("main"),
        F.sum("places").alias("places"),
        bit_xor("roster").alias("roster"),
    )
    main_slots = col("main.places")
    return (
        buckets.where(col("places") > main_slots)
        # Deduplicate buckets: the same documents often collide in many bands but need only one comparison.
        .groupBy("roster", "main", "places")
        .agg(F.min("bucket").alias("bucket"))
        .select(
            "bucket",
            col("main.root").alias("main"),
            ceil(main_slots / block_places).alias("main_blocks"),
            ceil((col("places") - main_slots) / block_places).alias("other_blocks"),
        )
    )


@phase
def _assign_block_pairs(
    followers: DataFrame, roots: DataFrame, block_places: int
) -> DataFrame:
    """Assign each member of an unresolved bucket a ``block``, to be compared with blocks 0 to ``partners - 1``."""
    members = skew_safe_join(
        followers, roots.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    members = members.withColumn("root", coalesce("root", "doc_id"))
    is_main = col("root") == col("main")
    id_hash = xxhash64("doc_id")
    other_blocks = col("other_blocks")
    main_blocks = col("main_blocks")
    return skew_safe_join(
        members, _find_unresolved_buckets(members, block_places), ["bucket"]
    ).select(
        "doc_id",
        "bucket",
        when(is_main, other_blocks + pmod(id_hash, main_blocks))
        .otherwise(pmod(id_hash, other_blocks))
        .alias("block"),
        when(is_main, other_blocks)
        .otherwise(other_blocks + main_blocks)
        .alias("partners"),
    )


def _find_block_edges(
    block_assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def build_spanning_forest(block_pair: pa.Table) -> pa.Table:
        root_indices = similarity.group_leaders(block_pair["text"].combine_chunks())
        return pa.table(
            {
                "node": block_pair["doc_id"],
                "root": block_pair["doc_id"].take(root_indices),
            }
        )

    return (
        skew_safe_join(block_assignments, texts, ["doc_id"])
        .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        # Skip self-pairs: every block is paired with another, and that comparison also covers pairs within it.
        .where(col("partner") != col("block"))
        .select(
            "bucket",
            array_sort(array("block", "partner")).alias("blocks"),
            "doc_id",
            "text",
        )
        .groupBy("bucket", "blocks")
        .applyInArrow(build_spanning_forest, "node long, root long")
    )


@phase
def _find_set_components(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_places: int
) -> DataFrame:
    non_pivot_members = _get_non_pivot_members(sets)
    candidates = _get_candidate_texts(texts, non_pivot_members)
    pivot_components = find_component_roots(
        _find_pivot_edges(non_pivot_members, candidates, similarity), "doc_id", "pivot"
    )
    block_edges = _find_block_edges(
        _assign_block_pairs(non_pivot_members, pivot_components, block_places),
        candidates,
        similarity,
    )
    roots = find_component_roots(
        pivot_components.unionByName(block_edges), "node", "root"
    ).withColumnRenamed("node", "doc_id")
    return sets.join(roots, "doc_id", "left").select(
        "digest", coalesce("root", "doc_id").alias("root")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_places: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    ``component_id`` is the minimum id in a connected component of near duplicates; that document is kept.
    Texts without words are never matched. Rows with a null id are also never matched, and are kept with a null
    component. Rows with the same id but different texts are each matched on their own text. Shingles are
    compared as 64-bit hashes. ``block_places`` limits the block size and does not affect the result.
    """
    texts = select_id_and_text(docs)
    signatures = _compute_signatures(texts, similarity)
    components = _find_set_components(
        _deduplicate_shingle_sets(signatures), texts, similarity, block_places
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("root", "doc_id"))
    return skew_safe_join(signatures, components, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicate_groups` keeps, preserving all columns."""
    return filter_by_id(
        docs,
        find_near_duplicate_groups(docs, similarity).where(~col("kept")),
        keep=False,
    )
