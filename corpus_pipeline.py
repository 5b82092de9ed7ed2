"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory, and processes the
full output of the previous stage. All stages except the last return only the ``documents`` columns.
Nulls, empty and very long texts, ties and duplicate rows are handled as documented by each
operator, and an empty input produces an empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickfold.commits import CommitListing, token_of
from tickfold.folder import Folder
from tickfold.llm.corpus import select_corpus_columns, read_corpus
from tickfold.llm.exact_dedup import drop_exact_duplicates
from tickfold.llm.kneser_ney import train_ngram_model
from tickfold.llm.mixing import cyclic_weights, mix_sources
from tickfold.llm.near_dedup import drop_near_duplicates
from tickfold.llm.packing import pack_documents
from tickfold.llm.perplexity import drop_low_quality, trusted_texts
from tickfold.session import build_session
from tickfold.sources.tables import read_committed, table_path
from tickfold.workspace import resolve_output_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train an n-gram model on trusted documents and drop documents with much higher perplexity."""
    labels = read_corpus(spark, sf_dir, "labels")
    model = train_ngram_model(trusted_texts(docs, labels))
    return drop_low_quality(select_corpus_columns(docs, "documents"), model, labels)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest ID."""
    return drop_exact_duplicates(select_corpus_columns(docs, "documents"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts transitively at 80% five-word shingle overlap; keep the smallest ID of each."""
    return drop_near_duplicates(select_corpus_columns(docs, "documents"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2 and 3, using each document at most three times."""
    return mix_sources(select_corpus_columns(docs, "documents"), cyclic_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack it into sequences of 512 to 8,192 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, commit each under ``out_dir`` and return the sequences.

    Pass the ``out_dir`` of an interrupted run to resume after the last completed stage. If the
    input files have changed, every stage writes a new version. Code changes are not detected.
    """
    output_root = Folder(spark, resolve_output_dir(spark, out_dir, "corpus"))
    docs = read_corpus(spark, sf_dir, "documents")
    version = _input_version(spark, sf_dir)
    for name, stage in STAGES:
        table = output_root.child(name)
        commits = CommitListing(table)
        if version not in map(token_of, commits.current()):
            with commits.adding(version, full=True) as (_, path):
                stage(spark, docs, sf_dir).write.parquet(path)
        docs = read_committed(spark, table.path)
    return docs


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument(
        "out_dir", help="gets a table per stage; name it again to resume"
    )
    args = parser.parse_args()
    sequences = run(build_session("corpus-pipeline"), args.data_dir, args.out_dir)
    print(f"{sequences.count()} sequences in {args.out_dir}/pack")


def _input_version(spark: SparkSession, sf_dir: str) -> str:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    paths = [table_path(sf_dir, name) for name in ("documents", "labels")]
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


if __name__ == "__main__":
    main()
