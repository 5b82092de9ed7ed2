"""Test each built-in query on tables whose text columns hold untyped nulls or invalid UTF-8."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.side_by_side import started_cases
from tickfold.llm.chat import dialogue_perspectives
from tickfold.llm.corpus import CORPUS_COLUMNS
from tickfold.llm.exact_dedup import exact_copies
from tickfold.llm.language import document_languages
from tickfold.llm.mixing import source_mixture
from tickfold.llm.near_dedup import near_copies
from tickfold.llm.packing import packed_sequences
from tickfold.llm.perplexity import document_quality
from tickfold.llm.url_rules import url_verdicts

QUERIES = {
    query.__name__: query
    for query in (
        document_quality,
        near_copies,
        source_mixture,
        exact_copies,
        url_verdicts,
        dialogue_perspectives,
        packed_sequences,
        document_languages,
    )
}
NUMERIC_COLUMNS = (
    "doc_id",
    "n_chars",
    "quality",
    "toxic",
    "page_id",
    "conv_id",
    "turn",
)

# The second value is intentionally malformed UTF-8.
INVALID_TEXTS = pa.nulls(1), pa.array([b"http://bro\xffken/ \xc3"]).view(pa.string())


@pytest.fixture(scope="module")
def row_counts(request, spark, tmp_path_factory):
    data_dirs = [tmp_path_factory.mktemp("odd-corpus") for _ in INVALID_TEXTS]
    for data_dir, text in zip(data_dirs, INVALID_TEXTS):
        for table, names in CORPUS_COLUMNS.items():
            columns = {
                name: pa.array([1]) if name in NUMERIC_COLUMNS else text
                for name in names
            }
            pq.write_table(pa.table(columns), data_dir / f"{table}.parquet")

    def count_query_rows(name):
        return [
            QUERIES[name](spark, str(data_dir)).toArrow().num_rows
            for data_dir in data_dirs
        ]

    with started_cases(request, count_query_rows) as counts:
        yield counts


@pytest.mark.parametrize("name", QUERIES)
def test_row_with_invalid_text_produces_one_output_row(name, row_counts):
    assert row_counts[name].result() == [1, 1]
