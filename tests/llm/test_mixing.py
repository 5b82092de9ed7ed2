"""Test entropy-balanced mixing against reference water-filling and the optimum's analytic form."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.samples import (
    documents,
    records,
    uses_python_udf,
    stored,
    with_conflicting_columns,
    split_words,
)
from tests.rows import make_dataframe, values
from tickfold.llm.mixing import (
    cyclic_weights,
    mix_sources,
    plan_mixture,
    source_mixture,
)


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    """Allocate all words by weight, redistributing the excess until no target exceeds its cap."""
    targets = {}
    budget = sum(sizes.values())
    uncapped = dict(weights)
    while uncapped:
        level = budget / sum(uncapped.values())
        capped = [name for name in uncapped if uncapped[name] * level > 3 * sizes[name]]
        if not capped:
            return targets | {name: weight * level for name, weight in uncapped.items()}
        for name in capped:
            targets[name] = 3 * sizes[name]
            budget -= targets[name]
            del uncapped[name]
    return targets


def group_by_source(plan: list[dict]) -> dict:
    groups = defaultdict(list)
    for row in plan:
        groups[row["source"]].append(row)
    return groups


def assert_meets_cyclic_targets(plan: list[dict]) -> None:
    groups = group_by_source(plan)
    sizes = {name: sum(row["size"] for row in rows) for name, rows in groups.items()}
    names = sorted(groups, key=lambda name: (name is None, name))
    targets = compute_expected_targets(
        sizes, {name: n % 3 + 1 for n, name in enumerate(names)}
    )
    for name, rows in groups.items():
        assert {row["source_size"] for row in rows} == {sizes[name]}
        assert all(row["target"] == pytest.approx(targets[name]) for row in rows)
        assert all(
            row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
            for row in rows
        )
        expected = sum(row["rate"] * row["size"] for row in rows)
        assert expected == pytest.approx(targets[name], rel=1e-5)
        abs_error = abs(sum(row["taken"] for row in rows) - targets[name])
        assert abs_error <= max(row["size"] for row in rows) / 2 + 1e-6


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    sources = ["hot"] * 300 + ["B", "b", "é"] * 60 + ["tiny", None, None, None]
    rows = [
        (n, "a " * int(rng.lognormvariate(4, 1)), "en", name)
        for n, name in enumerate(sources)
    ]
    return documents(spark, rows)


def test_sample_mixture_counts_words_and_meets_targets(spark, sample_dir):
    result = source_mixture(spark, sample_dir)
    assert result.dtypes[:5] == [
        ("doc_id", "bigint"),
        ("size", "bigint"),
        ("source_size", "bigint"),
        ("target", "double"),
        ("taken", "bigint"),
    ]
    assert not uses_python_udf(result)
    plan = records(result)
    sizes = {
        doc["doc_id"]: len(split_words(doc["text"]))
        for doc in stored(sample_dir, "documents")
    }
    assert sorted((row["doc_id"], row["size"]) for row in plan) == sorted(sizes.items())
    assert_meets_cyclic_targets(plan)


def test_uncapped_rates_follow_one_exponential_tilt_per_source(skewed):
    plan = records(plan_mixture(skewed, cyclic_weights(skewed)))
    assert_meets_cyclic_targets(plan)
    assert {row["copies"] for row in group_by_source(plan)["tiny"]} == {3}
    for rows in group_by_source(plan).values():
        tilts = [
            math.log(row["rate"]) / row["size"] for row in rows if 0 < row["rate"] < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_per_word_entropy_gives_uniform_rate_within_source(spark, skewed):
    weights = make_dataframe(
        spark, "source string, weight double", [("hot", 1.0), ("b", 0.0)]
    )
    groups = group_by_source(
        records(plan_mixture(skewed, weights, share=0.001, length_power=0))
    )
    hot_rows = groups.pop("hot")
    rate = hot_rows[0]["target"] / hot_rows[0]["source_size"]
    assert [row["rate"] for row in hot_rows] == pytest.approx(
        [rate] * len(hot_rows), rel=1e-5
    )
    assert all(row["copies"] == 0 for rows in groups.values() for row in rows)


def test_plan_is_independent_of_partitioning(skewed):
    weights = cyclic_weights(skewed)
    plans = (plan_mixture(docs, weights) for docs in (skewed, skewed.repartition(7)))
    original, repartitioned = (values(plan, "doc_id", "copies") for plan in plans)
    assert original == repartitioned


def test_many_sources_meet_targets_across_partitions(spark):
    uncoalesced_spark = spark.newSession()
    uncoalesced_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    names = [None, "", "\uffff", "\U00010000", *(f"site{n}" for n in range(400))]
    rows = [
        (n, "a " * int(rng.lognormvariate(3, 2)), "en", name)
        for n, name in enumerate(names)
    ]
    docs = documents(uncoalesced_spark, rows)
    assert_meets_cyclic_targets(records(plan_mixture(docs, cyclic_weights(docs))))


def test_share_above_capacity_saturates_only_weighted_sources(spark, skewed):
    weights = make_dataframe(
        spark, "source string, weight double", [("hot", 0.1), ("b", math.nan)]
    )
    plan = records(plan_mixture(skewed, weights, share=10))
    assert {(row["source"] == "hot", row["copies"]) for row in plan} == {
        (True, 3),
        (False, 0),
    }


def test_resampling_edge_case_rows_follows_plan_and_preserves_columns(spark):
    rows = [
        (1, None, None, "a"),
        (2, "", "en", "a"),
        (3, " \t\x0b\r\n", "en", "blank"),
        (4, "one\xa0word " * 100_000, "en", "c"),
        (None, "no id here", "en", None),
        (None, "nor here", "en", None),
        *[(5, "the same row " * 400, "en", "d")] * 60,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    plan = records(plan_mixture(docs, cyclic_weights(docs)))
    assert len(plan) == len(rows)
    assert_meets_cyclic_targets(plan)
    assert {row["copies"] for row in plan if row["size"] == 0} == {0}

    mixed = mix_sources(docs, cyclic_weights(docs))
    assert mixed.columns == docs.columns
    expected_counts = Counter(
        row["doc_id"] for row in plan for _ in range(row["copies"])
    )
    assert Counter(doc_id for (doc_id,) in values(mixed, "doc_id")) == expected_counts


def test_empty_input_returns_empty_mixture(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, cyclic_weights(docs)).isEmpty()
