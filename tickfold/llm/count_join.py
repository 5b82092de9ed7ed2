"""Sum term weights per document when the weight table is too large for a single machine.

The weights are sharded, with the shard count scaled to the table size. Each block of documents
sends every shard one compressed payload of counts for that shard's terms, and each shard computes
partial sums.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    sequence,
    spark_partition_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickfold.llm.arrays import (
    ROW_OVERHEAD_BYTES,
    count_values,
    deflate,
    inflate,
    coalesce_batches,
    mix,
    run_starts,
    split_text_batches,
)
from tickfold.session import task_count
from tickfold.sources.tables import spread

# Term counts are pre-aggregated over text blocks of this size before the shuffle.
BLOCK_BYTES = 8 << 20

# A term is a positive integer of at most this many bits, leaving room for a block-local row index.
TERM_BITS = 48

_DOCS_PER_BLOCK = BLOCK_BYTES // ROW_OVERHEAD_BYTES
_TERMS_PER_SHARD = 2_000_000
_MIN_SHARDS = 8

# Each shard is replicated across salt values (the ``lane`` column) to spread its hot terms, with
# one replica per this many of the session's tasks.
_TASKS_PER_COPY = 4

# A payload holds either part of a shard's weights or one block's counts per term and document.
_SHARD_BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "length": pa.int32(),
        "term_steps": pa.binary(),
        "values": pa.binary(),
        "docs": pa.binary(),
        "row_keys": pa.list_(pa.binary()),
    }
)

# Maps term ids to their stored weights, defaulting to 0 for missing terms.
WeightLookup = Callable[[np.ndarray], np.ndarray]


class TermExtractor(Protocol):
    """Extracts terms from text. Terms with the same lowest ``shard_bits`` bits share a shard."""

    shard_bits: int

    def of(self, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated terms of every ``text`` and the number of terms per text."""

    def weigh(self, terms: np.ndarray, stored: WeightLookup) -> np.ndarray:
        """Return the weight of one occurrence of each term, given the weights in its shard."""


def sum_weights(
    docs: DataFrame, extractor: TermExtractor, weights: DataFrame
) -> DataFrame:
    """Return the total ``weight`` and ``n_terms`` for each ``row_key`` whose ``text`` has terms.

    ``weights`` has two columns: distinct terms and their single-precision weights.
    """
    n_shards = max(_MIN_SHARDS, math.ceil(weights.count() / _TERMS_PER_SHARD))
    n_replicas = math.ceil(task_count(docs.sparkSession) / (_TASKS_PER_COPY * n_shards))
    join = _ShardedJoin(extractor, n_shards)

    schema = from_arrow_schema(_SHARD_BLOCK_SCHEMA)
    shards = weights.toDF("term", "weight").mapInArrow(join.weight_parcels, schema)
    counts = spread(docs.select("row_key", "text")).mapInArrow(
        join.count_parcels, schema
    )
    payloads = shards.withColumn(
        "lane", explode(sequence(lit(0), lit(n_replicas - 1)))
    ).union(counts.withColumn("lane", spark_partition_id() % n_replicas))
    return (
        payloads.repartitionById(
            n_shards * n_replicas, col("shard") * n_replicas + col("lane")
        )
        .sortWithinPartitions(isnotnull("docs"))
        .mapInArrow(join.partial_sums, "row_key binary, weight double, n_terms double")
        .groupBy("row_key")
        .agg(F.sum("weight").alias("weight"), F.sum("n_terms").alias("n_terms"))
    )


@dataclass(frozen=True)
class _ShardedJoin:
    """The two mappers and the reducer that join term counts with weights."""

    terms: TermExtractor
    n_shards: int

    def weight_parcels(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, _TERMS_PER_SHARD):
            terms, weights = (
                column.to_numpy() for column in table.sort_by("term").columns
            )
            payloads = [payload for payload, _ in self._parcels(terms, weights)]
            yield pa.RecordBatch.from_pylist(payloads, _SHARD_BLOCK_SCHEMA)

    def count_parcels(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches, BLOCK_BYTES):
            terms, n_terms = self.terms.of(block)
            doc_indices = np.repeat(np.arange(len(block)), n_terms)
            postings, counts = count_values(terms * _DOCS_PER_BLOCK + doc_indices)
            terms, doc_indices = np.divmod(postings, _DOCS_PER_BLOCK)
            for payload, indices in self._parcels(terms, counts.astype(np.uint32)):
                is_present = np.bincount(doc_indices[indices], minlength=len(block)) > 0
                local_indices = (np.cumsum(is_present) - 1).astype(np.uint16)
                payload["docs"] = deflate(local_indices[doc_indices[indices]])
                payload["row_keys"] = block["row_key"].filter(is_present).to_pylist()
                yield pa.RecordBatch.from_pylist([payload], _SHARD_BLOCK_SCHEMA)

    def partial_sums(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Buffer one shard's weights, which must arrive first, then stream and score the counts."""
        weight_chunks, lookup = [], None
        for payload in (row for batch in batches for row in batch.to_struct_array()):
            payload = payload.as_py()
            decompress = partial(inflate, length=payload["length"])
            terms = np.cumsum(decompress(payload["term_steps"], dtype=np.int64))
            if payload["docs"] is None:
                weight_chunks.append(
                    (terms, decompress(payload["values"], dtype=np.float32))
                )
                continue
            lookup = lookup or _build_weight_lookup(weight_chunks)
            doc_indices = decompress(payload["docs"], dtype=np.uint16)
            counts = decompress(payload["values"], dtype=np.uint32)
            yield pa.record_batch(
                {
                    "row_key": pa.array(payload["row_keys"], pa.binary()),
                    "weight": np.bincount(
                        doc_indices, counts * self.terms.weigh(terms, lookup)
                    ),
                    "n_terms": np.bincount(doc_indices, counts),
                }
            )

    def _parcels(
        self, terms: np.ndarray, values: np.ndarray
    ) -> Iterator[tuple[dict, np.ndarray]]:
        """Partition sorted terms by shard, yielding each payload and its indices into ``terms``."""
        low_bits = terms & (1 << self.terms.shard_bits) - 1
        shard_ids = (mix(low_bits) % np.uint64(self.n_shards)).astype(
            np.min_scalar_type(self.n_shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        for indices in filter(len, np.split(order, run_starts(shard_ids[order])[1:])):
            payload = {
                "shard": shard_ids[indices[0]],
                "length": len(indices),
                "term_steps": deflate(np.diff(terms[indices], prepend=0)),
                "values": deflate(values[indices]),
            }
            yield payload, indices


def _build_weight_lookup(shard: list[tuple[np.ndarray, np.ndarray]]) -> WeightLookup:
    """Build a term-to-weight lookup for one shard.

    Term 0 never occurs, so it is appended as a sentinel: missing terms (index -1) get weight 0.
    """
    sentinel = np.zeros(1, np.int64), np.zeros(1, np.float32)
    known_terms, weights = map(np.concatenate, zip(*shard, sentinel))
    index = pd.Index(known_terms)
    return lambda terms: weights[index.get_indexer(terms)]
