"""Test that results are independent of broadcast settings and the shuffle partition count."""

import pytest

from tests.compare import assert_same_rows
from tests.side_by_side import started_cases
from tickfold.llm.chat import dialogue_perspectives
from tickfold.llm.exact_dedup import exact_copies
from tickfold.llm.mixing import source_mixture
from tickfold.llm.near_dedup import near_copies
from tickfold.llm.perplexity import document_quality
from tickfold.llm.url_rules import url_verdicts
from tickfold.operators.joins import BROADCAST_LIMIT_SETTING

QUERIES = {
    query.__name__: query
    for query in (
        near_copies,
        document_quality,
        url_verdicts,
        source_mixture,
        exact_copies,
        dialogue_perspectives,
    )
}


@pytest.fixture(scope="module")
def both_results(request, spark, sample_dir):
    shuffle_spark = spark.newSession()
    shuffle_spark.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    shuffle_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffle_spark.conf.set("spark.sql.shuffle.partitions", "37")

    def run_query(name):
        return [
            QUERIES[name](s, sample_dir).drop("mask").toArrow()
            for s in (spark, shuffle_spark)
        ]

    with started_cases(request, run_query) as results:
        yield results


@pytest.mark.parametrize("name", QUERIES)
def test_shuffle_joins_match_broadcast_joins(name, both_results):
    assert_same_rows(*both_results[name].result())
