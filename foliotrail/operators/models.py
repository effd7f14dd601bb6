"""Spark ML models for portfolio segmentation, margin call risk and posting categorisation."""

from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import HashingTF, Normalizer, StopWordsRemover
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    log10,
    log1p,
    lower,
    posexplode,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
    when,
)

from foliotrail.conventions import DAY_KEY, PORTFOLIO_KEY
from foliotrail.functions.numbers import ratio
from foliotrail.parallel import run_concurrently
from foliotrail.relational.joins import skew_safe_join, union_by_name
from foliotrail.relational.series import date_window, get_latest_rows
from foliotrail.sources.scratch import materialise

UNCATEGORISED = "uncategorised"

_SEGMENT_FEATURES = ("log_value", "gearing", "top_weight")
_NUM_WORD_FEATURES = 1 << 13


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _fit_kmeans(
    points: DataFrame, seed: int, num_runs: int = 4, **kmeans_params
) -> KMeansModel:
    """Return the lowest-cost model from ``num_runs`` random initialisations, as any one may reach a poor local optimum."""
    # The block solver fails when there are fewer distinct points than clusters.
    fit_tasks = [
        partial(KMeans(solver="row", seed=seed + run, **kmeans_params).fit, points)
        for run in range(num_runs)
    ]
    return min(
        run_concurrently(points.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )


def build_segment_features(totals: DataFrame, concentration: DataFrame) -> DataFrame:
    """Build size, gearing and concentration features from each portfolio's latest day that has all three."""
    market_value = col("market_value")
    daily_metrics = totals.where(market_value > 0).join(
        concentration.select(*DAY_KEY, "top_weight"), DAY_KEY
    )
    gearing = _clamp(ratio(col("loan_value"), market_value), 0.0, 1.0)
    return get_latest_rows(daily_metrics, PORTFOLIO_KEY).select(
        "portfolio_id",
        log10(market_value).alias("log_value"),
        gearing.alias("gearing"),
        "top_weight",
    )


def portfolio_segments(
    features: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Add a ``segment`` by running k-means on the standardised output of :func:`build_segment_features`."""
    features = materialise(features)
    stats = features.agg(
        *(array(avg(name), stddev_pop(name)) for name in _SEGMENT_FEATURES)
    ).first()
    scaled = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_SEGMENT_FEATURES, stats)
        if stddev
    ]
    if not scaled:
        return features.withColumn("segment", lit(0))
    points = features.withColumn("features", array_to_vector(array(*scaled)))
    model = _fit_kmeans(
        points, seed, k=num_segments, maxIter=60, tol=1e-3, predictionCol="segment"
    )
    return model.transform(points).drop("features")


def build_shortfall_examples(
    daily_cover: DataFrame, horizon: int = 5, lookback: int = 21
) -> DataFrame:
    """Build examples from days without a shortfall, labelled 1 if any of the next ``horizon`` observations has one.

    The features have no look-ahead: the margin headroom, that headroom relative to its rolling mean
    absolute change, and the shortfall rate over the last ``lookback`` observations.
    """
    window = date_window(PORTFOLIO_KEY)
    trailing_window = window.rowsBetween(1 - lookback, Window.currentRow)
    headroom = col("headroom")
    scaled_headroom = headroom / (
        coalesce(avg("move").over(trailing_window), lit(0.0)) + 0.005
    )
    features = array(
        headroom,
        log(headroom + 0.005),
        log1p(scaled_headroom),
        avg(col("is_short").cast("int")).over(trailing_window),
    )
    utilisation = coalesce(ratio(col("loan_value"), col("cover")), lit(0.0))
    return (
        daily_cover.withColumn("headroom", _clamp(1 - utilisation, 0.0, 1.0))
        .withColumn("move", F.abs(headroom - lag(headroom).over(window)))
        .select(
            *DAY_KEY,
            "is_short",
            F.max("is_short")
            .over(window.rowsBetween(1, horizon))
            .cast("int")
            .alias("label"),
            lead("file_date", horizon).over(window).alias("known_on"),
            features.alias("features"),
        )
        .where(~col("is_short") & col("known_on").isNotNull())
    )


def predict_shortfall_risk(examples: DataFrame, cutoff: date) -> DataFrame:
    """Score the examples from ``cutoff`` on with a logistic regression trained on the labels known before it."""
    examples = materialise(examples).withColumn("features", array_to_vector("features"))
    training_df = examples.where(col("known_on") < cutoff)
    scoring_df = examples.where(col("file_date") >= cutoff)
    base_rate = training_df.agg(avg("label")).first()[0] or 0.0
    if base_rate in (0.0, 1.0):
        return scoring_df.select(*DAY_KEY, "label", lit(base_rate).alias("risk"))
    model = LogisticRegression(maxIter=25, regParam=1e-3, tol=1e-5).fit(training_df)
    return model.transform(scoring_df).select(
        *DAY_KEY, "label", vector_to_array("probability")[1].alias("risk")
    )


def _words(text: Column) -> Column:
    """Tokenise text into distinct lowercase words in order of appearance, excluding numbers and stop words."""
    words = regexp_extract_all(lower(text), lit(r"\p{L}{2,}"), 0)
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return F.filter(array_distinct(words), lambda word: ~word.isin(stop_words))


def _assign_topics(phrases: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Cluster the phrases and set ``theme`` to the cluster's highest-weighted word, or null if the phrase lacks it."""
    # Posting details start with the transaction type and end with names and codes, so weight early words higher.
    repeated_words = transform(
        "words", lambda word, index: array_repeat(word, greatest(6 - 4 * index, lit(1)))
    )
    terms = phrases.withColumn("terms", flatten(repeated_words))
    term_counts = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=_NUM_WORD_FEATURES
    ).transform(terms)
    points = Normalizer(inputCol="counts", outputCol="features").transform(term_counts)
    model = _fit_kmeans(
        points,
        seed,
        k=num_clusters,
        maxIter=15,
        tol=1e-2,
        initSteps=4,
        weightCol="postings",
    )
    clustered = model.transform(points).select(
        "words", "postings", "terms", "prediction"
    )
    by_cluster_word = clustered.withColumn("word", explode("terms")).groupBy(
        "prediction", "word"
    )
    weights_by_cluster = by_cluster_word.agg(F.sum("postings").alias("weight")).groupBy(
        "prediction"
    )
    cluster_topics = weights_by_cluster.agg(
        F.max(struct("weight", "word"))["word"].alias("theme")
    )
    topic = when(array_contains("words", col("theme")), col("theme"))
    return clustered.join(broadcast(cluster_topics), "prediction").select(
        "words", "postings", topic.alias("theme")
    )


def _label_topics(topic_assignments: DataFrame) -> DataFrame:
    """Label each topic with the first three words that appear in at least 90% of its postings."""
    word_stats = (
        topic_assignments.select(
            "theme", "postings", posexplode("words").alias("place", "word")
        )
        .groupBy("theme", "word")
        .agg(F.sum("postings").alias("uses"), avg("place").alias("place"))
    )
    topic_sizes = topic_assignments.groupBy("theme").agg(
        F.sum("postings").alias("postings")
    )
    return (
        word_stats.join(topic_sizes, "theme")
        .where(col("uses") >= 0.9 * col("postings"))
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("theme").orderBy("place", "word")),
        )
        .where(col("rank") <= 3)
        .groupBy("theme")
        .agg(
            array_join(
                sort_array(collect_list(struct("rank", "word")))["word"], " "
            ).alias("category")
        )
    )


def categorise_postings(
    ledger: DataFrame, num_clusters: int = 24, max_passes: int = 2, seed: int = 7
) -> DataFrame:
    """Add a ``category`` to each ledger row, learnt from the ``details`` text without predefined keywords.

    Distinct phrases are clustered by k-means, weighted by posting count, and clusters with the same top word
    are merged. A fixed phrase is a single point that random initialisation can miss, however frequent it is,
    so phrases that do not match their cluster's topic are reclustered, for up to ``max_passes`` passes in total.
    """
    postings = materialise(ledger.withColumn("words", _words(col("details"))))
    unassigned = materialise(
        postings.where(size("words") > 0)
        .groupBy("words")
        .agg(count("*").alias("postings"))
    )
    pass_results = []
    while len(pass_results) < max_passes and not unassigned.isEmpty():
        pass_results.append(materialise(_assign_topics(unassigned, num_clusters, seed)))
        unassigned = pass_results[-1].where(col("theme").isNull()).drop("theme")
    if not pass_results:
        return postings.select(*ledger.columns, lit(UNCATEGORISED).alias("category"))
    topic_assignments = union_by_name(pass_results).where(col("theme").isNotNull())
    categories = topic_assignments.join(
        broadcast(_label_topics(topic_assignments)), "theme"
    ).select("words", "category")
    labelled = skew_safe_join(postings, categories, ["words"], "left").fillna(
        {"category": UNCATEGORISED}
    )
    return labelled.select(*ledger.columns, "category")
