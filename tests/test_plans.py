"""Tests for the physical plan properties needed to handle large and skewed input."""

import re
from datetime import date
from types import SimpleNamespace

import pytest

from foliotrail.operators.archive_checks import inspect, filter_quarantined
from foliotrail.plans.catalog import queries
from foliotrail.relational.joins import skew_safe_join
from foliotrail.schemas import DATE, LONG, build_schema
from foliotrail.sources.scratch import new_scratch_path
from foliotrail.sources.stored import StoredTable
from foliotrail.sources.tables import read_table

# Maximum number of shuffles per query plan with automatic broadcast joins disabled.
SHUFFLE_BUDGET = {
    "curate_broker_holdings": 1,
    "daily_loan_terms": 2,
    "feed_freshness": 2,
    "platform_value": 2,
    "transaction_ledger": 3,
    "portfolio_history": 4,
    "equity_summary": 4,
    "equity_blocks": 4,
    "book_totals": 4,
    "margin_shortfalls": 4,
    "equity_drawdown": 4,
    "platform_history": 5,
    # Three of these shuffles carry only snapshot names.
    "position_history": 6,
    "top_movers": 7,
    "inferred_trades": 10,
    "equity_attribution": 10,
}


@pytest.fixture
def cluster_like(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_parses_once(df) -> None:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == plan.count("regexp_extract(") == 1


@pytest.mark.parametrize("name", SHUFFLE_BUDGET)
def test_core_queries_are_distributed_jvm_only_and_within_shuffle_budget(
    cluster_like, odd_dir, name
):
    plan = get_executed_plan(queries()[name](cluster_like, odd_dir))
    assert not re.search("SinglePartition|CartesianProduct|Broadcast|Python", plan)
    assert plan.count("Exchange ") <= SHUFFLE_BUDGET[name]


def test_shuffle_keys_exclude_payload(cluster_like, odd_dir):
    plan = get_executed_plan(queries()["curate_market_data"](cluster_like, odd_dir))
    [shuffle_keys] = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert "snapshot_name" in shuffle_keys and "payload" not in shuffle_keys


def test_historical_holdings_are_filtered_and_aggregated_before_shuffle(
    cluster_like, odd_dir
):
    plan = get_executed_plan(queries()["units_alert"](cluster_like, odd_dir))
    assert plan.count("Exchange hash") <= 9 and plan.count("BroadcastExchange") == 1
    for above_scan in plan.split("FileScan")[:-1]:
        if (
            "Exchange hash" in above_scan
            and "intermediate" not in plan.partition(above_scan)[2].partition("\n")[0]
        ):
            assert "Aggregate" in above_scan.rpartition("Exchange hash")[2]


def test_equity_summary_prunes_columns_and_pushes_down_date_filter(
    cluster_like, odd_dir
):
    scans = re.findall(
        r"FileScan.*",
        get_executed_plan(queries()["equity_summary"](cluster_like, odd_dir)),
    )
    assert len(scans) == 3
    for scan in scans:
        assert "LessThanOrEqual(file_date,2022-12-15)" in scan
        assert not re.search(
            "code|price|account|loaded_at", scan.partition("ReadSchema")[2]
        )


@pytest.mark.parametrize(
    "name",
    ["curate_market_data", "html_table_cells", "header_drift", "footer_reconciliation"],
)
def test_each_page_is_parsed_once(cluster_like, odd_dir, name):
    assert_parses_once(queries()[name](cluster_like, odd_dir))


def test_quarantine_check_parses_each_page_once(cluster_like, odd_dir):
    assert_parses_once(
        filter_quarantined(inspect(read_table(cluster_like, odd_dir, "raw_snapshots")))
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(cluster_like):
    cluster_like.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    cluster_like.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    cluster_like.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = cluster_like.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 20 = 0, id, 0) AS key", "id"
    )
    joined_df = (
        skew_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .sum("id", "count")
    )
    assert len(joined_df.collect()) == 5000
    assert "skew=true" in get_executed_plan(joined_df)


def test_large_date_partition_is_written_by_multiple_tasks(cluster_like, tmp_path):
    cluster_like.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    skewed_df = cluster_like.range(0, 100_000, 1, 8).selectExpr(
        "id", "DATE '2022-01-01' + int(id % 999 = 0) AS file_date"
    )
    StoredTable(
        cluster_like, str(tmp_path), build_schema(id=LONG, file_date=DATE)
    ).overwrite(skewed_df)
    large_partition_files, small_partition_files = (
        len(list(tmp_path.glob(f"file_date={date(2022, 1, day)}/*.parquet")))
        for day in (1, 2)
    )
    assert large_partition_files > 1 and small_partition_files == 1


def test_scratch_path_uses_session_checkpoint_dir_and_requires_it_on_cluster():
    def make_stub_session(
        conf: dict, checkpoint_dir: str | None, master: str = "yarn"
    ) -> SimpleNamespace:
        context = SimpleNamespace(
            master=master, getCheckpointDir=lambda: checkpoint_dir
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_stub_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}, "hdfs:///shared/run"
    )
    assert new_scratch_path(configured_session, "outbox").startswith(
        "hdfs:///shared/outbox-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_stub_session({}, None), "outbox")
    # The stub cannot set a checkpoint directory, and local mode must not need to set one.
    assert new_scratch_path(make_stub_session({}, None, "local[2]"), "outbox")
