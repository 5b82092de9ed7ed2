"""Exact deduplication using counting quotient filters.

Each partition counts its fingerprints in quotient filters, one per shard of the fingerprint range.
The filters are merged per shard, and only texts whose fingerprint occurs more than once are
fetched and compared byte by byte.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import asdict
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    sha2,
    struct,
    unhex,
    when,
)

from tickfold.functions.columns import ascii_lower
from tickfold.llm.arrays import coalesce_batches, run_starts, split_text_batches
from tickfold.llm.corpus import apply_copy_counts, build_lookup, read_corpus, row_key
from tickfold.llm.quotient_filter import QuotientFilter
from tickfold.workspace import materialize

FINGERPRINT_BITS = 48

# Maximum number of fingerprints a task holds in memory while building or merging filters.
_FINGERPRINTS_PER_TASK = 2_000_000

_FILTER_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "remainder_bits": pa.int64(),
        "flags": pa.binary(),
        "slots": pa.binary(),
    }
)


def find_exact_duplicates(
    docs: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose texts are equal after ASCII lowercasing.

    Returns, per row: doc_id, keep_id (the group's largest id), group_size, kept, digest (the
    SHA-256 of the lowercased text, which identifies the group) and row_key. ``fingerprint_bits``
    (2 to 63) only affects how many false-positive candidates are compared.

    Null text is treated as empty, and texts of any length are compared in full. Null ids sort
    first. Duplicate rows each count towards group_size and get the same result; if distinct rows
    share the largest id, one is kept. Other columns are ignored, and empty input returns no rows.
    """
    if not 2 <= fingerprint_bits <= 63:
        raise ValueError("fingerprint_bits must be between 2 and 63")
    texts = docs.select(
        "doc_id", row_key("text"), coalesce("text", lit("")).alias("text")
    )
    schema = (
        texts.drop("text").schema.add("digest", "binary").add("fingerprint", "long")
    )
    fingerprints = materialize(
        texts.mapInArrow(partial(_compute_fingerprints, fingerprint_bits), schema)
    )

    duplicate_fingerprints = find_duplicate_fingerprints(
        fingerprints, fingerprint_bits
    ).select("fingerprint")
    candidates = (
        build_lookup(duplicate_fingerprints, "fingerprint")
        .join(fingerprints, "left_semi")
        .select("row_key")
    )
    groups = _group_identical_texts(
        build_lookup(candidates, "row_key").join(texts, "left_semi")
    )

    is_unique = col("group_size").isNull()
    return (
        build_lookup(groups, "digest")
        .join(fingerprints, "left")
        .select(
            "doc_id",
            when(is_unique, col("doc_id")).otherwise(col("keep_id")).alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (is_unique | (col("keep_key") == col("row_key"))).alias("kept"),
            "digest",
            "row_key",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row, with all its columns, per group found by ``find_exact_duplicates``."""
    target_count = F.max("kept").cast("bigint")
    return apply_copy_counts(
        docs, row_key("text"), find_exact_duplicates(docs), target_count
    )


def find_duplicate_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Return each ``fingerprint`` that occurs more than once, with its ``count``."""
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(parallelism, fingerprints.count() // _FINGERPRINTS_PER_TASK + 1)
    filter_bits = max(bits - (n_tasks - 1).bit_length(), 2)
    filters = (
        fingerprints.select("fingerprint")
        .coalesce(n_tasks)
        .mapInArrow(
            partial(_build_filters, filter_bits),
            "shard long, remainder_bits long, flags binary, slots binary",
        )
    )
    return filters.groupBy("shard").applyInArrow(
        lambda shard: _merge_filters(filter_bits, shard), "fingerprint long, count long"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for every document, which of its exact duplicates is kept."""
    duplicates = find_exact_duplicates(read_corpus(spark, data_dir, "documents"))
    digest = lower(F.hex("digest")).alias("text_sha256")
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", digest)


def _group_identical_texts(candidates: DataFrame) -> DataFrame:
    """Group by the full lowercased text. Each task shuffles only one row per distinct text."""
    groups = candidates.groupBy(ascii_lower("text").alias("text")).agg(
        F.max(struct("doc_id", "row_key")).alias("keep"), count("*").alias("group_size")
    )
    return groups.filter("group_size > 1").select(
        unhex(sha2("text", 256)).alias("digest"),
        col("keep.doc_id").alias("keep_id"),
        col("keep.row_key").alias("keep_key"),
        "group_size",
    )


def _compute_fingerprints(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_text_batches(batches):
        texts = pc.ascii_lower(chunk["text"]).cast(pa.large_binary()).to_pylist()
        digests = [hashlib.sha256(text).digest() for text in texts]
        fingerprints = [int.from_bytes(digest[:8]) >> (64 - bits) for digest in digests]
        yield (
            chunk.drop_columns("text")
            .append_column("digest", pa.array(digests, pa.binary()))
            .append_column("fingerprint", pa.array(fingerprints, pa.int64()))
        )


def _build_filters(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build filters storing each fingerprint's lowest ``bits`` bits; the rest form its shard id."""
    for table in coalesce_batches(batches, _FINGERPRINTS_PER_TASK):
        fingerprints, counts = np.unique(
            table["fingerprint"].to_numpy(), return_counts=True
        )
        shard_ids, low_bits = np.divmod(fingerprints, 1 << bits)
        rows = [
            {
                "shard": shard_ids[i],
                **asdict(QuotientFilter.build(low_bits[i:j], counts[i:j], bits)),
            }
            for i, j in pairwise([*run_starts(shard_ids), len(shard_ids)])
        ]
        yield pa.RecordBatch.from_pylist(rows, _FILTER_SCHEMA)


def _merge_filters(bits: int, shard: pa.Table) -> pa.Table:
    filters = (QuotientFilter(**row) for row in shard.drop_columns("shard").to_pylist())
    low_bits, counts = QuotientFilter.merge(filters, bits).items()
    fingerprints = shard["shard"][0].as_py() << bits | low_bits
    return pa.table(
        {"fingerprint": fingerprints[counts > 1], "count": counts[counts > 1]}
    )
