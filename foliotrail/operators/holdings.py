"""Holdings on both platforms: open lines, positions and their changes."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    datediff,
    lead,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from foliotrail.conventions import (
    BROKER,
    DAY_KEY,
    LAGS,
    LENDER,
    LINE_KEY,
    PLATFORM_DAY_KEY,
    PORTFOLIO_KEY,
    POSITION_KEY,
    SNAPSHOT_KEY,
)
from foliotrail.operators.snapshots import deduplicate_lines, get_last_snapshot_lines
from foliotrail.relational.joins import skew_safe_join, union_by_name
from foliotrail.relational.ordering import apply_chunked_window, with_ordinal
from foliotrail.relational.series import date_window, with_changes
from foliotrail.schemas import FX_RATE
from foliotrail.sources.scratch import materialise

MEASURE_COLUMNS = ("units", "price", "market_value")

# Long enough to span a weekend with a holiday on either side.
LOOKBACK = timedelta(days=5)

_BITMAP_WORDS = 1 << 20
_CHANGE_MEASURES = {"value": "market_value", "units": "units"}
_LINE_COLUMNS = [*DAY_KEY, "platform", "row_no", "code", *MEASURE_COLUMNS]


def is_open() -> Column:
    """Match open holdings, including null and negative units. Sold holdings stay listed with 0 units for a while."""
    return ~col("units").eqNullSafe(0)


def normalise_lender_holdings(market_data: DataFrame) -> DataFrame:
    """Map lender holdings to the shared platform schema. The lender quotes in the base currency, so ``fx_rate`` is 1."""
    platform = lit(LENDER).alias("platform")
    fx_rate = lit(1).cast(FX_RATE).alias("fx_rate")
    return market_data.select(*LINE_KEY, platform, "code", *MEASURE_COLUMNS, fx_rate)


def union_platforms(market_data: DataFrame, broker_holdings: DataFrame) -> DataFrame:
    """Union the lines of all lender and broker snapshots, labelled by ``platform``."""
    broker_lines = broker_holdings.select(
        *LINE_KEY, lit(BROKER).alias("platform"), "code", *MEASURE_COLUMNS, "fx_rate"
    )
    return union_by_name([normalise_lender_holdings(market_data), broker_lines])


def get_open_lines(
    holdings: DataFrame,
    measures: Sequence[str] = MEASURE_COLUMNS,
    predicate: Column | None = None,
    is_deduplicated: bool = False,
) -> DataFrame:
    """Return the open lines of each day's last snapshot that match ``predicate``, with code and ``measures``."""
    line_filter = is_open() if predicate is None else is_open() & predicate
    return get_last_snapshot_lines(
        holdings, ["code", *measures], line_filter, PLATFORM_DAY_KEY, is_deduplicated
    )


def number_open_lines(holdings: DataFrame) -> DataFrame:
    """Return open lines with ``seq``, a row number per portfolio ordered by date and ascending market value."""
    order_by = [
        "file_date",
        asc_nulls_last("market_value"),
        "platform",
        asc_nulls_last("code"),
        "row_no",
    ]
    numbered = with_ordinal(
        get_open_lines(holdings).select(_LINE_COLUMNS), PORTFOLIO_KEY, order_by
    )
    return numbered.select(*_LINE_COLUMNS, col("ordinal").alias("seq"))


def sum_by_code(
    lines: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Aggregate lines by position and date, summing units and values and taking the maximum price."""
    aggregations = [
        (F.max if measure == "price" else F.sum)(measure).alias(measure)
        for measure in measures
    ]
    return lines.groupBy(*POSITION_KEY, "file_date").agg(*aggregations)


def positions(
    holdings: DataFrame,
    measures: Sequence[str] = MEASURE_COLUMNS,
    predicate: Column | None = None,
) -> DataFrame:
    """Aggregate open lines across accounts to one row per portfolio, platform, code and date, excluding null codes."""
    has_code = col("code").isNotNull()
    return sum_by_code(
        get_open_lines(
            holdings, measures, has_code if predicate is None else has_code & predicate
        ),
        measures,
    )


def last_sightings(daily_positions: DataFrame) -> DataFrame:
    """Return position rows with no later observation within ``LOOKBACK``: sold, no longer captured, or the latest."""
    next_date = lead("file_date").over(date_window(POSITION_KEY))
    is_last = coalesce(datediff(next_date, "file_date") > LOOKBACK.days, lit(True))
    return (
        daily_positions.withColumn("_is_last", is_last)
        .where("_is_last")
        .drop("_is_last")
    )


def _flag_candidate_positions(df: DataFrame, target_positions: DataFrame) -> DataFrame:
    """Add ``_maybe_wanted``, a Bloom-filter-style flag that is true for ``target_positions`` and a few false positives.

    The keys are hashed into a bitmap of at most ``_BITMAP_WORDS`` rows, so it can be broadcast at any cardinality.
    """
    word_index = pmod(xxhash64(*POSITION_KEY), lit(_BITMAP_WORDS))
    bit_index = pmod(F.hash(*POSITION_KEY), lit(64))
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = target_positions.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = df.join(broadcast(bitmap), word_index == col("_word"), "left")
    return joined.withColumn("_maybe_wanted", bit_get("_bits", bit_index) == 1)


def get_positions_since(
    holdings: DataFrame,
    start_date: date,
    measures: Sequence[str] = MEASURE_COLUMNS,
    last_observations: DataFrame | None = None,
) -> DataFrame:
    """Return :func:`positions` from ``start_date`` on, plus enough history to include each one's previous observation.

    Nearly every position has an observation within ``LOOKBACK``. The rest are new or reopened, and are looked
    up in ``last_observations``, the stored output of :func:`last_sightings`. If that is not provided, the older
    lines are scanned and filtered before any shuffle.
    """
    is_recent = col("file_date") >= start_date - LOOKBACK
    is_candidate = col("_maybe_wanted")
    recent_positions = materialise(positions(holdings.where(is_recent), measures))
    new_positions = (
        recent_positions.groupBy(*POSITION_KEY)
        .agg(F.min("file_date").alias("since"))
        .where(col("since") >= start_date)
    )
    if last_observations is None:
        return union_by_name(
            [
                recent_positions,
                positions(
                    _flag_candidate_positions(
                        holdings.where(~is_recent), new_positions
                    ),
                    measures,
                    is_candidate,
                ),
            ]
        )
    older_positions = _flag_candidate_positions(
        last_observations.where(~is_recent), new_positions
    ).where(is_candidate)
    return union_by_name(
        [recent_positions, older_positions.select(last_observations.columns)]
    )


def position_history(
    daily_positions: DataFrame, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Add lagged changes in market value and units, for whichever of those columns are present."""
    measures = {
        name: column
        for name, column in _CHANGE_MEASURES.items()
        if column in daily_positions.columns
    }
    return with_changes(daily_positions, date_window(POSITION_KEY), measures, lags)


def build_line_history_by_code(
    holdings: DataFrame, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Compute line-to-line changes per code, across platforms and accounts, to match legacy reports.

    Lines are not aggregated, so a nominee's window partition grows with its accounts and is processed in chunks.
    """

    def add_changes(lines: DataFrame, window: WindowSpec) -> DataFrame:
        has_code = col("code").isNotNull()
        masked = {
            f"_{name}": when(has_code, col(column))
            for name, column in _CHANGE_MEASURES.items()
        }
        return with_changes(
            lines.withColumns(masked), window, dict(zip(_CHANGE_MEASURES, masked)), lags
        ).drop(*masked)

    order_by = ["file_date", asc_nulls_last("market_value"), "platform", "row_no"]
    lines = get_open_lines(holdings).select(_LINE_COLUMNS)
    return apply_chunked_window(
        lines, ["portfolio_id", "code"], order_by, max(lags), add_changes
    )


def top_movers(history: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` largest gains and losses per portfolio and day from :func:`position_history` output."""
    value_change = col("value_diff_1")
    rank_window = Window.partitionBy(*DAY_KEY, "direction").orderBy(
        F.abs(value_change).desc(), "platform", "code"
    )
    return (
        history.where(value_change != 0)
        .withColumn("direction", when(value_change > 0, "gain").otherwise("loss"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select(
            *DAY_KEY,
            "direction",
            "place",
            "platform",
            "code",
            "market_value",
            value_change,
            "value_ratio_1",
        )
    )


def get_latest_portfolio_snapshot(lines: DataFrame) -> DataFrame:
    """Return the deduplicated lines of each portfolio's latest snapshot by date and name."""
    latest_snapshots = lines.groupBy("portfolio_id").agg(
        F.max(struct("file_date", "snapshot_name")).alias("newest")
    )
    latest_lines = skew_safe_join(
        lines,
        latest_snapshots.select("portfolio_id", "newest.*"),
        SNAPSHOT_KEY,
        "left_semi",
    )
    return deduplicate_lines(latest_lines, ["code", "units", "market_value"])


def compute_current_holdings(latest_lines: DataFrame) -> DataFrame:
    """Aggregate each portfolio's open holdings by code from :func:`get_latest_portfolio_snapshot` output."""
    return (
        latest_lines.where(is_open() & col("code").isNotNull())
        .groupBy("portfolio_id", "code", "file_date", "snapshot_name")
        .agg(
            count("*").alias("line_count"),
            F.sum("units").alias("units"),
            F.sum("market_value").alias("market_value"),
        )
    )
