"""Test solvers, sketches and models against brute-force results or holdout accuracy thresholds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, islice, product
from random import Random

import numpy as np
import pytest

from foliotrail.conventions import PLATFORM_KEY
from foliotrail.operators import baskets, models
from foliotrail.operators.amortisation import payoff_schedule
from foliotrail.operators.equity import estimate_equity_percentiles
from foliotrail.operators.ledger import transaction_ledger
from foliotrail.operators.securities import estimate_holder_counts
from foliotrail.plans.models import SCORING_START_DATE, transaction_categories
from foliotrail.plans.performance import money_weighted_return
from tests.support.builders import (
    make_dataframe,
    make_statement_line,
    make_loan_line,
    read_records,
    make_statements,
)
from tests.support.compare import (
    assert_rows_equal,
    connect_duckdb,
    rows,
    run_reference_sql,
)
from tests.support.prefetch import run_queries

DAY = date(2022, 12, 1)


@pytest.fixture(scope="module")
def large_sample(sample_root):
    return connect_duckdb(sample_root / "sf0.1")


@pytest.fixture(scope="module")
def result(spark, sample_root):
    names = [
        "shortfall_risk_model",
        "portfolio_segments",
        "similar_portfolios",
        "approx_equity_percentiles",
    ]
    futures = run_queries(spark, str(sample_root / "sf0.1"), names)
    return lambda name: futures[name].result()


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def make_holdings_df(spark, holdings: dict):
    return spark.createDataFrame(
        [
            (portfolio_id, code)
            for portfolio_id in holdings
            for code in holdings[portfolio_id]
        ],
        "portfolio_id long, code string",
    )


def compute_exact_amortization(
    balance: Fraction, annual_rate_pct: Fraction, months: int
):
    def round_to_cents(amount):
        return Fraction(math.floor(amount * 100 + Fraction(1, 2)), 100)

    monthly_rate = annual_rate_pct / 1200
    fixed_payment = round_to_cents(
        balance * monthly_rate / (1 - (1 + monthly_rate) ** -months)
        if monthly_rate
        else balance / months
    )
    for month in range(1, months + 1):
        if balance:
            interest = round_to_cents(balance * monthly_rate)
            payment = (
                balance + interest
                if month == months
                else min(fixed_payment, balance + interest)
            )
            balance -= payment - interest
            yield month, payment, interest, payment - interest, balance


def test_payoff_schedules_match_exact_arithmetic(spark):
    valid_terms = [
        ("6000", "5.75", 118),
        ("0.05", "0", 10),
        ("0.01", "100", 600),
        ("9" * 16, "99.9999", 600),
        ("1", "6", 1),
    ]
    invalid_terms = [
        ("0", "5", 9),
        ("-5", "5", 9),
        ("5", "101", 9),
        ("5", "-1", 9),
        ("5", "5", 601),
        ("5", "x", 9),
    ]
    terms = list(enumerate(valid_terms + invalid_terms))
    statements = make_statements(
        spark,
        summary_data=[
            make_loan_line(DAY, balance, portfolio_id=portfolio_id)
            for portfolio_id, (balance, _, _) in terms
        ],
        loan_details=[
            make_statement_line(
                DAY, portfolio_id, interest_rate=rate, repayments_remaining=months
            )
            for portfolio_id, (_, rate, months) in terms
        ],
    )
    expected = [
        (portfolio_id, *instalment)
        for portfolio_id, (balance, rate, months) in enumerate(valid_terms)
        for instalment in compute_exact_amortization(
            Fraction(balance), Fraction(rate), months
        )
    ]
    assert_rows_equal(payoff_schedule(statements.loan_terms()), expected)


def test_money_weighted_returns_satisfy_cash_flow_equation(spark, data_dir):
    connection = connect_duckdb(data_dir)
    market_values = {
        row[:3]: row[3]
        for row in rows(run_reference_sql(connection, "platform_history"))
    }
    attribution_rows = rows(
        run_reference_sql(connection, "equity_attribution"),
        *PLATFORM_KEY,
        "previous_date",
        "file_date",
        "trade_effect",
    )
    periods_by_platform = group_by_key((row[:2], row[2:]) for row in attribution_rows)
    return_rows = rows(money_weighted_return(spark, data_dir))
    assert [row[:2] for row in return_rows] == list(periods_by_platform)
    for (
        portfolio_id,
        platform,
        start_date,
        end_date,
        invested,
        closing_value,
        growth,
        annualised,
    ) in return_rows:
        periods, days = (
            periods_by_platform[portfolio_id, platform],
            (end_date - start_date).days,
        )
        cash_flows = [
            (start_date, market_values[portfolio_id, platform, start_date]),
            *(period[1:] for period in periods),
        ]
        assert (start_date, end_date, closing_value) == (
            periods[0][0],
            periods[-1][1],
            market_values[portfolio_id, platform, end_date],
        )
        assert invested == sum(amount for _, amount in cash_flows)
        lower_residual, upper_residual, root_residual = (
            sum(
                float(amount) * factor ** ((end_date - day).days / days)
                for day, amount in cash_flows
            )
            - float(closing_value)
            for factor in (0.01, 100, growth or 1)
        )
        assert (growth is not None) == (lower_residual * upper_residual < 0)
        if growth is not None:
            assert (
                abs(root_residual)
                <= float(sum(abs(amount) for _, amount in cash_flows)) / 10**6
            )
            assert annualised == pytest.approx((growth - 1) * 36500 / days)


def test_holder_counts_are_within_tolerance_at_low_and_high_cardinality(spark):
    holder_counts = {"ONE": 1, "FEW": 19, "MANY": 20_000}
    lines = [
        make_statement_line(
            DAY - timedelta(account % 2),
            portfolio_id,
            account,
            code=code,
            units=1,
            account_number=str(account or ""),
        )
        for code, count in holder_counts.items()
        for account in range(count)
        for portfolio_id in (1, 2)
    ]
    ignored_lines = [
        make_statement_line(DAY, code="ONE", units=0, account_number="x"),
        make_statement_line(DAY, code="ONE", units=1),
    ]
    estimates = rows(
        estimate_holder_counts(
            make_dataframe(spark, "broker_holdings", lines + ignored_lines)
        )
    )
    assert len(estimates) == 8
    for code, period, estimate in estimates:
        exact_count = {
            "all": holder_counts[code],
            "2022-11": holder_counts[code] // 2,
            "2022-12": (holder_counts[code] + 1) // 2,
        }[period]
        assert estimate == pytest.approx(exact_count, rel=0.05)


def test_approx_percentiles_are_within_rank_tolerance(result, large_sample):
    equities = group_by_key(
        rows(
            run_reference_sql(large_sample, "portfolio_history"), "file_date", "equity"
        )
    )
    estimates = rows(result("approx_equity_percentiles"))
    assert len(estimates) == 5 * len(equities)
    for day, percentile, count, equity in estimates:
        ranks = range(
            bisect_left(equities[day], equity) + 1,
            bisect_right(equities[day], equity) + 1,
        )
        assert count == len(equities[day])
        assert any(
            abs(rank - count * percentile / 100) <= 0.01 * count + 1 for rank in ranks
        )


def test_percentiles_preserve_decimal_precision(spark):
    amount = Decimal("1234567890123456.78")
    totals_df = spark.createDataFrame(
        [(DAY, amount)], "file_date date, equity decimal(28,2)"
    )
    assert rows(estimate_equity_percentiles(totals_df), "equity") == [(amount,)] * 5


@pytest.mark.parametrize("min_holders", [1, 3])
def test_coheld_pairs_match_brute_force_with_skewed_portfolio_sizes(spark, min_holders):
    rng = Random(5)
    codes = [f"C{number:02}" for number in range(40)]
    sizes = [40, 40, 25, *rng.choices(range(1, 7), k=40)]
    holdings = {
        portfolio_id: rng.sample(codes, size) for portfolio_id, size in enumerate(sizes)
    }
    counts = Counter(
        pair
        for held_codes in holdings.values()
        for pair in combinations(sorted(held_codes), 2)
    )
    pairs_df = baskets.find_coheld_pairs(
        make_holdings_df(spark, holdings), min_holders, tile_codes=4
    )
    expected = [
        (*pair, count) for pair, count in counts.items() if count >= min_holders
    ]
    assert_rows_equal(rows(pairs_df, "code_a", "code_b", "holders_both"), expected)


def assert_peer_match_quality(matches, holdings: dict) -> None:
    holdings = {
        portfolio_id: set(codes)
        for portfolio_id, codes in holdings.items()
        if len(set(codes)) >= 5
    }

    def jaccard_similarity(left_id, right_id):
        return len(holdings[left_id] & holdings[right_id]) / len(
            holdings[left_id] | holdings[right_id]
        )

    match_scores = {}
    for portfolio_id, peer_id, shared_count, score in rows(matches):
        assert portfolio_id != peer_id and portfolio_id not in match_scores
        assert shared_count == len(holdings[portfolio_id] & holdings[peer_id])
        assert score == jaccard_similarity(portfolio_id, peer_id) >= 0.5
        match_scores[portfolio_id] = score
    best_scores = {
        portfolio_id: max(
            jaccard_similarity(portfolio_id, other_id)
            for other_id in holdings
            if other_id != portfolio_id
        )
        for portfolio_id in holdings
    }
    assert (
        np.mean(
            [
                match_scores.get(portfolio_id, 0) >= best_score - 0.1
                for portfolio_id, best_score in best_scores.items()
                if best_score >= 0.6
            ]
        )
        >= 0.9
    )


def test_peer_match_quality_on_sample_data(result, large_sample):
    assert_peer_match_quality(
        result("similar_portfolios"),
        group_by_key(rows(run_reference_sql(large_sample, "held_codes"))),
    )


def test_peer_match_quality_with_identical_portfolios_and_skewed_securities(spark):
    rng = Random(6)
    codes = [f"C{number}" for number in range(60)]
    popularity = [1 / (rank + 1) for rank in range(60)]
    holdings = {
        portfolio_id: set(rng.choices(codes, popularity, k=rng.randint(4, 14)))
        for portfolio_id in range(800)
    }
    holdings |= {portfolio_id: set(codes[:5]) for portfolio_id in range(800, 1200)}
    assert_peer_match_quality(
        baskets.similar_portfolios(make_holdings_df(spark, holdings)), holdings
    )


def test_segmentation_converges_to_compact_clusters(result, large_sample):
    concentration = run_reference_sql(large_sample, "portfolio_concentration")
    top_weights = {
        row[:2]: row[2]
        for row in rows(concentration, "portfolio_id", "file_date", "top_weight")
    }
    expected_features = {
        portfolio_id: (
            portfolio_id,
            math.log10(market_value),
            min(max(float(loan_balance / market_value), 0.0), 1.0),
            top_weights[portfolio_id, day],
        )
        for portfolio_id, day, market_value, loan_balance, *_ in rows(
            run_reference_sql(large_sample, "portfolio_history")
        )
        if market_value > 0 and (portfolio_id, day) in top_weights
    }
    segment_rows = rows(result("portfolio_segments"))
    assert_rows_equal([row[:4] for row in segment_rows], expected_features.values())
    points, labels = np.array([row[1:4] for row in segment_rows]), np.array(
        [row[4] for row in segment_rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.55 * (points**2).sum()
    )


@pytest.mark.parametrize("sizes", [[], [3.0], [3.0, 3.0, 5.0, 5.0]])
def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, sizes):
    schema = "portfolio_id long, log_value double, gearing double, top_weight double"
    features_df = spark.createDataFrame(
        [
            (portfolio_id, size, 0.0, 1 / size)
            for portfolio_id, size in enumerate(sizes)
        ],
        schema,
    )
    segment_rows = rows(models.portfolio_segments(features_df), "segment", "log_value")
    assert len(segment_rows) == len(sizes)
    assert len(set(segment_rows)) == len(dict(segment_rows)) == len(set(sizes))


def test_shortfall_risk_meets_holdout_auc_threshold(result, large_sample):
    expected = []
    for portfolio_id, history in group_by_key(
        (row[0], row[1:]) for row in rows(run_reference_sql(large_sample, "loan_cover"))
    ).items():
        for index, (day, shortfall) in enumerate(history[:-5]):
            if shortfall <= 0 and day >= SCORING_START_DATE:
                expected.append(
                    (
                        portfolio_id,
                        day,
                        int(
                            any(
                                future_shortfall > 0
                                for _, future_shortfall in history[
                                    index + 1 : index + 6
                                ]
                            )
                        ),
                    )
                )
    predictions = rows(result("shortfall_risk_model"))
    assert_rows_equal([row[:3] for row in predictions], expected)
    scores_by_label = group_by_key(row[2:] for row in predictions)
    score_diffs = np.subtract.outer(scores_by_label[1], scores_by_label[0])
    assert all(0 <= score <= 1 for score in scores_by_label[0] + scores_by_label[1])
    assert (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2 >= 0.85


def test_shortfall_risk_is_constant_without_positive_labels(spark):
    days = [DAY + timedelta(offset) for offset in range(14)]
    statements = make_statements(
        spark,
        market_data=[make_statement_line(day, security_value=100) for day in days],
        summary_data=[make_loan_line(day, "$50") for day in days],
    )
    predictions_df = models.predict_shortfall_risk(
        models.build_shortfall_examples(statements.loan_cover()), days[7]
    )
    assert rows(predictions_df) == [(1, days[7], 0, 0.0), (1, days[8], 0, 0.0)]


def test_unsupervised_categorisation_recovers_posting_types(spark):
    # The description templates and names are synthetic.
    template_counts = {
        "Interest for {month}": 300,
        "Repayment ref {number} by {name}": 250,
        "Bought {number} {name}": 200,
        "SOLD {number} {name}": 120,
        "Dividend from {name}": 60,
        "Account fee {month}": 30,
    }
    rng, lines = Random(7), []
    for posting_type, (template, count) in enumerate(template_counts.items()):
        for _ in range(count):
            name = "".join(rng.choices("XQZ", k=4))
            month = rng.choice(["March", "April", "June"])
            details = template.format(
                number=rng.randint(1, 9999), name=name, month=month
            )
            lines.append(
                make_statement_line(
                    DAY, posting_type, len(lines), details=details, balance=len(lines)
                )
            )
    lines += [
        make_statement_line(DAY, 9, 1, details="12/3", credit=Decimal(1)),
        make_statement_line(DAY, 9, 2, credit=Decimal(1)),
    ]
    postings_df = transaction_ledger(make_dataframe(spark, "loan_transactions", lines))
    predictions = rows(
        models.categorise_postings(postings_df), "portfolio_id", "category"
    )
    modal_categories = {
        posting_type: Counter(categories).most_common(1)[0][0]
        for posting_type, categories in group_by_key(predictions).items()
    }
    assert len(predictions) == len(lines)
    assert (
        ", ".join(modal_categories.values())
        == "interest, repayment ref, bought, sold, dividend, account fee, uncategorised"
    )
    assert (
        np.mean(
            [
                category == modal_categories[posting_type]
                for posting_type, category in predictions
            ]
        )
        >= 0.98
    )


def test_fixed_description_keeps_its_category_with_high_cardinality_payees(spark):
    # The payees are synthetic.
    payees = [
        "".join(letters)
        for letters in islice(product("bcdfghjklmnpq", repeat=4), 20_000)
    ]
    details = [
        f"{prefix} {payee}"
        for prefix in ("Payment to", "Transfer from")
        for payee in payees
    ] + ["Service fee"] * 2000
    categorised_df = models.categorise_postings(
        spark.createDataFrame([(text,) for text in details], "details string")
    )
    counts = dict(rows(categorised_df.groupBy("category").count()))
    assert counts == {"payment": 20_000, "transfer": 20_000, "service fee": 2000}


def test_categories_agree_with_manual_labels(spark, sample_root):
    def get_join_key(record: dict) -> tuple:
        return record["portfolio_id"], record["snapshot_name"], record["row_no"]

    sample_dir = sample_root / "sf0.01"
    categories = dict(
        rows(transaction_categories(spark, str(sample_dir)), "details", "category")
    )
    details = {
        get_join_key(record): record["details"]
        for record in read_records(sample_dir, "loan_transactions")
    }
    label_rows = [
        row
        for row in read_records(sample_dir, "posting_labels")
        if row["label"] and details.get(get_join_key(row))
    ]
    labels_by_category = group_by_key(
        (categories[details[get_join_key(row)]], row["label"]) for row in label_rows
    )
    assert (
        len(labels_by_category.pop(models.UNCATEGORISED, [])) <= 0.02 * len(label_rows)
        and len(labels_by_category) <= 30
    )
    assert sum(
        max(Counter(labels).values()) for labels in labels_by_category.values()
    ) >= 0.9 * len(label_rows)


def test_categorisation_handles_fewer_descriptions_than_clusters(spark, odd_dir):
    assert set(rows(transaction_categories(spark, odd_dir), "details", "category")) == {
        ("Interest for the month", "interest month"),
        ("Repayment 7", "repayment"),
        ("?", "uncategorised"),
        (None, "uncategorised"),
    }
