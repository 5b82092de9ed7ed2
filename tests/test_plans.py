"""Test the physical plan properties that keep queries fast on a large cluster."""

import re

import pytest

from tickfold.catalog import find_queries
from tickfold.jobs.latest import latest_quotes
from tickfold.plans.batches import preview_batches
from tickfold.plans.estimates import approx_heavy_topics
from tickfold.plans.market import daily_top_movers
from tickfold.plans.message_log import consumer_lag, decode_ticks, offset_gaps
from tickfold.schemas import LATEST_TOPICS
from tickfold.sources.tables import MAX_REPARTITION_FACTOR, spread

# Queries that sort all quotes per asset or all messages per topic partition.
ROW_WINDOW_QUERIES = [
    "exponential_price_averages",
    "late_ticks",
    "offset_gaps",
    "price_in_bitcoin",
    "price_spikes",
    "price_validity_periods",
    "time_weighted_price",
    "trailing_day_stats",
]


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query, **options):
        query(spark, sample_dir, **options).explain("formatted")
        return capsys.readouterr().out

    return explain


def find_plan_nodes(plan, node_name):
    """Return the details section of each plan node with the given name."""
    return re.findall(
        rf"^\(\d+\) {node_name}\b.*?(?=^$)", plan, re.MULTILINE | re.DOTALL
    )


def test_latest_quotes_pushes_down_topic_filter_and_aggregates_once(plan_of):
    plan = plan_of(latest_quotes, topics=LATEST_TOPICS)
    assert "PushedFilters: [In(topic, [crypto_bitcoin," in plan
    assert "partial_max" in plan
    assert plan.count("hashpartitioning") == 1


def test_spread_repartitions_only_when_partitions_are_too_few(spark):
    cores = spark.sparkContext.defaultParallelism
    single_partition_df, parallel_df = (
        spark.range(0, 100, 1, n_parts) for n_parts in (1, cores)
    )
    assert spread(single_partition_df).rdd.getNumPartitions() == min(
        cores, MAX_REPARTITION_FACTOR
    )
    assert spread(parallel_df) is parallel_df


def test_filters_do_not_duplicate_json_parsing(plan_of):
    assert plan_of(latest_quotes).count("from_json") == plan_of(decode_ticks).count(
        "from_json"
    )


@pytest.mark.parametrize("query", [consumer_lag, offset_gaps, approx_heavy_topics])
def test_offset_reports_prune_payload_column(plan_of, query):
    assert "payload" not in plan_of(query)


@pytest.mark.parametrize(
    "query", [preview_batches, daily_top_movers, approx_heavy_topics]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, query):
    assert any(
        "Partial" in node
        for node in find_plan_nodes(plan_of(query), "WindowGroupLimit")
    )


@pytest.mark.parametrize("name", ROW_WINDOW_QUERIES)
def test_window_queries_partition_by_slice_and_run_in_jvm(plan_of, name):
    plan = plan_of(find_queries()[name])
    assert re.search(r"hashpartitioning\([^)]*_slice", plan)
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "name", ["price_spikes", "price_validity_periods", "time_weighted_price"]
)
def test_time_series_is_scanned_and_shuffled_once(spark, sample_dir, name):
    df = find_queries()[name](spark, sample_dir)
    df.toArrow()
    final_plan = (
        df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan parquet") == 1
    assert "ReusedExchange" in final_plan
