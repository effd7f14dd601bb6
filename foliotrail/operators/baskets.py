"""Market basket analysis on portfolios as sets of securities: co-held pairs and similar portfolios.

A set's size is bounded by the number of distinct securities, regardless of the number of lines and accounts.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    lag,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from foliotrail.operators.holdings import get_open_lines
from foliotrail.relational.joins import skew_safe_join, union_by_name
from foliotrail.relational.ordering import apply_chunked_window
from foliotrail.sources.scratch import materialise

_PAIR_KEYS = ["code_a", "code_b"]


def held_codes(holdings: DataFrame) -> DataFrame:
    """Return the distinct securities each portfolio has held, on any date and platform."""
    lines = get_open_lines(holdings, [], col("code").isNotNull() & (col("units") > 0))
    return lines.select("portfolio_id", "code").distinct()


def _summarise_holders(holdings: DataFrame, num_excluded: int) -> DataFrame:
    """Count each security's ``holders`` and list the ``num_excluded`` with the most securities as ``widest``."""
    rank = row_number().over(
        Window.partitionBy("code").orderBy(desc("breadth"), "portfolio_id")
    )
    top_holders = holdings.withColumn("rank", rank).where(col("rank") <= num_excluded)
    excluded_holders = top_holders.groupBy("code").agg(
        collect_list("portfolio_id").alias("widest")
    )
    holder_counts = holdings.groupBy("code").agg(count("*").alias("holders"))
    return holder_counts.join(excluded_holders, "code", "left").withColumn(
        "widest", coalesce("widest", array())
    )


def _count_prefix_holders(
    holdings: DataFrame, holders: DataFrame, tile_codes: int
) -> DataFrame:
    """Count each pair's non-excluded common holders. The self-join is salted by tile to spread large portfolios."""
    included = skew_safe_join(holdings, holders, ["code"]).where(
        ~array_contains("widest", col("portfolio_id"))
    )
    code = col("code")
    tiles = ceil(col("breadth") / tile_codes)
    left = included.select(
        "portfolio_id",
        code.alias("code_a"),
        (pmod(xxhash64(code), tiles) + 1).alias("tile"),
    )
    right = included.select(
        "portfolio_id",
        code.alias("code_b"),
        explode(sequence(lit(1), tiles)).alias("tile"),
    )
    pairs = left.join(right, ["portfolio_id", "tile"]).where(
        col("code_a") < col("code_b")
    )
    return pairs.groupBy(*_PAIR_KEYS).agg(count("*").alias("narrow_holders"))


def _add_excluded_holder_counts(
    pairs: DataFrame, holdings: DataFrame, holders: DataFrame
) -> DataFrame:
    """Complete each pair's count: a holder excluded for one security counts if it also holds the other."""
    for side in "ab":
        pairs = pairs.join(
            holders.toDF(*(f"{name}_{side}" for name in holders.columns)),
            f"code_{side}",
        )
    other_code = when(
        array_contains("widest_a", col("portfolio_id")), col("code_b")
    ).otherwise(col("code_a"))
    return (
        pairs.withColumn(
            "portfolio_id", explode_outer(array_union("widest_a", "widest_b"))
        )
        .withColumn("code", other_code)
        .join(holdings.withColumn("holds", lit(True)), ["portfolio_id", "code"], "left")
        .groupBy(*_PAIR_KEYS, "holders_a", "holders_b")
        .agg((F.max("narrow_holders") + count("holds")).alias("holders_both"))
    )


def find_coheld_pairs(
    held_securities: DataFrame, min_holders: int = 3, tile_codes: int = 256
) -> DataFrame:
    """Find the pairs of securities that at least ``min_holders`` portfolios hold together, with their lift.

    The counts are exact. Candidates come from a prefix filter: a qualifying pair still has a common holder
    after excluding each security's ``min_holders - 1`` holders with the most securities. A nominee that holds
    everything is therefore never exploded into pairs; excluded holders are looked up for each candidate.
    """
    held_securities = materialise(held_securities)
    basket_sizes = held_securities.groupBy("portfolio_id").agg(
        count("*").alias("breadth")
    )
    holdings = held_securities.join(basket_sizes, "portfolio_id")
    holders = materialise(_summarise_holders(holdings, min_holders - 1))
    pairs = _add_excluded_holder_counts(
        _count_prefix_holders(holdings, holders, tile_codes), held_securities, holders
    )
    support = col("holders_both")
    lift = (
        support.cast("double")
        * basket_sizes.count()
        / (col("holders_a").cast("double") * col("holders_b"))
    )
    return pairs.where(support >= min_holders).select(
        *_PAIR_KEYS, support, "holders_a", "holders_b", lift.alias("lift")
    )


def _pair_identical_portfolios(
    baskets: DataFrame, distinct_baskets: DataFrame
) -> DataFrame:
    """Pair each portfolio with one other that holds an identical set of securities, if there is one."""
    first_id = col("first_id")
    last_id = col("last_id")
    return skew_safe_join(
        baskets, distinct_baskets.where(first_id < last_id), ["codes"]
    ).select(
        "portfolio_id",
        when(col("portfolio_id") == first_id, last_id)
        .otherwise(first_id)
        .alias("peer_id"),
        size("codes").alias("shared_codes"),
        lit(1.0).alias("similarity"),
    )


def _find_minhash_neighbours(
    baskets: DataFrame, num_hashes: int, signature_size: int
) -> DataFrame:
    """Find the pairs of baskets that are adjacent when sorted by MinHash signature (their smallest code hashes)."""

    def add_neighbour(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("neighbour", lag("portfolio_id").over(window))

    hashes = transform("codes", lambda code: F.hash("ordering", code))
    signatures = baskets.withColumn(
        "ordering", explode(sequence(lit(1), lit(num_hashes)))
    ).select(
        "ordering",
        F.slice(sort_array(hashes), 1, signature_size).alias("signature"),
        "portfolio_id",
    )
    adjacent = apply_chunked_window(
        signatures, ["ordering"], ["signature", "portfolio_id"], 1, add_neighbour
    )
    id_columns = ("portfolio_id", "neighbour")
    pairs = adjacent.dropna(subset="neighbour").select(
        least(*id_columns), greatest(*id_columns)
    )
    return pairs.toDF("portfolio_id", "peer_id").distinct()


def _compute_jaccard_similarity(pairs: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return each pair in both directions, with its exact overlap and Jaccard similarity."""
    overlap = col("shared_codes")
    symmetric_pairs = stack(
        lit(2), "portfolio_id", "peer_id", "peer_id", "portfolio_id"
    )
    return (
        pairs.join(baskets, "portfolio_id")
        .join(baskets.toDF("peer_id", "peer_codes"), "peer_id")
        .withColumn("shared_codes", size(array_intersect("codes", "peer_codes")))
        .withColumn(
            "similarity", overlap / (size("codes") + size("peer_codes") - overlap)
        )
        .select(symmetric_pairs.alias("portfolio_id", "peer_id"), overlap, "similarity")
    )


def similar_portfolios(
    held_securities: DataFrame,
    min_codes: int = 5,
    min_similarity: float = 0.5,
    num_hashes: int = 48,
    signature_size: int = 12,
) -> DataFrame:
    """Find each portfolio's approximate nearest neighbour, with their exact Jaccard similarity.

    Portfolios with identical sets are paired directly. The distinct sets are sorted by MinHash signature
    under several hash functions, which tends to place a set next to its nearest neighbour (Charikar 2002;
    Bawa et al., "LSH Forest", 2005). The cost is linear regardless of how many sets are similar;
    increasing ``num_hashes`` improves recall.
    """
    baskets = held_securities.groupBy("portfolio_id").agg(
        sort_array(collect_list("code")).alias("codes")
    )
    baskets = materialise(baskets.where(size("codes") >= min_codes))
    distinct_baskets = materialise(
        baskets.groupBy("codes").agg(
            F.min("portfolio_id").alias("first_id"),
            F.max("portfolio_id").alias("last_id"),
        )
    )
    representatives = distinct_baskets.select(
        col("first_id").alias("portfolio_id"), "codes"
    )
    scored_pairs = _compute_jaccard_similarity(
        _find_minhash_neighbours(representatives, num_hashes, signature_size),
        representatives,
    )
    best_match = F.max(
        struct(
            "similarity",
            "peer_id",
            col("shared_codes").cast("long").alias("shared_codes"),
        )
    )
    return (
        union_by_name(
            [_pair_identical_portfolios(baskets, distinct_baskets), scored_pairs]
        )
        .groupBy("portfolio_id")
        .agg(best_match.alias("best"))
        .select("portfolio_id", "best.peer_id", "best.shared_codes", "best.similarity")
        .where(col("similarity") >= min_similarity)
    )
