"""Test quotient filters against ``Counter`` and exact deduplication against reference SQL."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from tests.compare import assert_same_rows
from tests.llm.samples import documents, run_sql_on_documents, with_conflicting_columns
from tests.rows import make_dataframe, values
from tickfold.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_copies,
    find_exact_duplicates,
    find_duplicate_fingerprints,
)
from tickfold.llm.quotient_filter import QuotientFilter


def build_filter(counts: dict[int, int], bits: int) -> QuotientFilter:
    fingerprints, frequencies = map(np.array, zip(*sorted(counts.items())))
    return QuotientFilter.build(fingerprints, frequencies, bits)


def get_filter_items(quotient_filter: QuotientFilter) -> list[tuple[int, int]]:
    return list(zip(*(column.tolist() for column in quotient_filter.items())))


@settings(deadline=None, max_examples=300, database=None)
@given(st.data(), st.sampled_from([2, 3, 7, 12, 45, 63]))
def test_filter_build_and_merge_are_lossless(data, bits):
    multiset = st.dictionaries(
        st.integers(0, 2**bits - 1), st.integers(1, 2**40), min_size=1
    )
    parts = data.draw(st.lists(multiset, min_size=1, max_size=4))
    filters = [build_filter(part, bits) for part in parts]
    assert [get_filter_items(qf) for qf in filters] == [
        sorted(part.items()) for part in parts
    ]
    total = sum(map(Counter, parts), Counter())
    assert get_filter_items(QuotientFilter.merge(filters, bits)) == sorted(
        total.items()
    )


def test_filter_is_smaller_than_raw_fingerprints():
    fingerprints = np.unique(np.random.default_rng(0).integers(0, 2**48, 60_000))
    quotient_filter = QuotientFilter.build(fingerprints, np.ones_like(fingerprints), 48)
    assert len(quotient_filter.flags) + len(quotient_filter.slots) < 5 * len(
        fingerprints
    )


def test_aggregates_counts_across_partitions(spark):
    rows = [(n * n % 997,) for n in range(1500)]
    fingerprints = make_dataframe(spark, "fingerprint bigint", rows).repartition(5)
    expected = sorted((value, n) for (value,), n in Counter(rows).items() if n > 1)
    assert values(find_duplicate_fingerprints(fingerprints, 10)) == expected


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_sql_on_documents(
        "exact_copies", pq.read_table(f"{sample_dir}/documents.parquet")
    )
    assert_same_rows(exact_copies(spark, sample_dir), expected)


@pytest.mark.parametrize("bits", [2, 48])
def test_distinguishes_edge_case_texts_despite_fingerprint_collisions(spark, bits):
    long = "Long text " * 200_000
    texts = [
        None,
        "",
        " ",
        "Ab",
        "aB",
        "ab ",
        "É",
        "é",
        "K",
        "\u212a",
        "a\0b",
        long,
        long.upper(),
    ]
    docs = documents(spark, enumerate([*texts, long + ".", *["hot"] * 500]))
    actual = find_exact_duplicates(with_conflicting_columns(docs).repartition(4), bits)
    actual = actual.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest", "row_key"
    )
    assert_same_rows(actual, run_sql_on_documents("exact_copies", docs.toArrow()))


def test_deduplicates_identical_rows_and_rows_with_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (2, "B"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
        (1, "d"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert values(find_exact_duplicates(docs), "doc_id", "keep_id", "group_size") == [
        *[(None, None, 2)] * 2,
        (None, 2, 3),
        (1, 1, 1),
        *[(1, 1, 2)] * 2,
        *[(2, 2, 3)] * 2,
    ]
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    texts = values(deduplicated.selectExpr("doc_id", "lower(text) AS text"))
    assert texts == [(None, "c"), (1, "a"), (1, "d"), (2, "b")]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
