"""Test the five pipeline stages on a synthetic corpus with junk, duplicates and edge cases."""

import random
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col, lit

import corpus_pipeline
from tests.llm.samples import (
    documents,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.rows import make_dataframe, values
from tickfold.llm.corpus import CORPUS_COLUMNS


def write_corpus(spark, data_dir, rows, labels):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    label_schema = "doc_id bigint, quality bigint, toxic bigint"
    make_dataframe(spark, label_schema, labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    clean_rows = [
        (n, generate_text(rng, 120, 400), "en", f"s{n % 3}") for n in range(90)
    ]
    edge_case_rows = [(90, None, None, None), (91, "", "en", "s0")]
    edge_case_rows.append((None, generate_text(rng, 30_000, 400), "en", "s1"))
    injected_rows = [
        (100, "CLICK!! HERE!! " * 40, "en", "s0"),
        (101, clean_rows[70][1].capitalize(), "en", "s0"),
        (102, clean_rows[71][1] + " w2 w3", "en", "s0"),
        clean_rows[72],
    ]
    labels = [
        *((n, 1, 0) for n in range(60)),
        (60, None, None),
        (None, 1, 0),
        (100, 0, 0),
    ]
    write_corpus(spark, tmp_path, clean_rows + edge_case_rows + injected_rows, labels)

    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        output_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert tuple(output_df.columns) == CORPUS_COLUMNS["documents"]
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in values(output_df, "doc_id")
        )
        docs_df = with_conflicting_columns(output_df)

    input_ids = Counter(row[0] for row in clean_rows + edge_case_rows + injected_rows)
    assert input_ids - ids_by_stage["quality"] == {90: 1, 91: 1, 100: 1}
    assert ids_by_stage["quality"] - ids_by_stage["exact_dedup"] == {70: 1, 72: 1}
    assert ids_by_stage["exact_dedup"] - ids_by_stage["near_dedup"] == {102: 1}
    assert (
        ids_by_stage["mix"].keys() <= ids_by_stage["near_dedup"].keys()
        and max(ids_by_stage["mix"].values()) == 3
    )
    sequences = records(corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)))
    doc_offsets = (
        zip(sequence["doc_ids"], sequence["doc_offsets"]) for sequence in sequences
    )
    assert (
        Counter(
            doc_id for pairs in doc_offsets for doc_id, offset in pairs if offset == 0
        )
        == ids_by_stage["mix"]
    )


def test_empty_corpus_runs_through_all_stages(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_resumes_after_last_completed_stage_unless_input_changes(
    spark, tmp_path, monkeypatch
):
    stage_calls, out_dir = [], f"{tmp_path}/out"

    def shift_ids(spark, docs_df, sf_dir):
        stage_calls.append("shift")
        return docs_df.withColumn("doc_id", col("doc_id") + 10)

    def duplicate_rows(spark, docs_df, sf_dir):
        stage_calls.append("double")
        should_succeed = lit(stage_calls.count("double") > 1) | (col("doc_id") < 12)
        return docs_df.union(docs_df).filter(
            assert_true(should_succeed, "cut off").isNull()
        )

    def run_and_collect_ids():
        return [
            doc_id
            for (doc_id,) in values(
                corpus_pipeline.run(spark, str(tmp_path), out_dir), "doc_id"
            )
        ]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("shift", shift_ids), ("double", duplicate_rows)]
    )
    write_corpus(spark, tmp_path, [(1, "one"), (2, "two")], [])
    with pytest.raises(SparkRuntimeException, match="cut off"):
        run_and_collect_ids()
    assert run_and_collect_ids() == run_and_collect_ids() == [11, 11, 12, 12]
    assert stage_calls == ["shift", "double", "double"]

    documents(spark, [(3, "three")]).write.parquet(
        f"{tmp_path}/documents.parquet", mode="append"
    )
    assert run_and_collect_ids() == [11, 11, 12, 12, 13, 13]
    assert stage_calls[3:] == ["shift", "double"]
