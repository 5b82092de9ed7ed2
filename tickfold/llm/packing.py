"""Packing tokenized documents into training sequences of several allowed lengths.

Documents are hash-partitioned into buckets of a few megabytes (the ``lane`` column), which also
shuffles the corpus. Each bucket is packed with best-fit decreasing, considering all bin capacities
at once. Only documents that exceed the maximum sequence length are split.
"""

import bisect
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickfold.llm.arrays import ROW_OVERHEAD_BYTES, split_text_batches
from tickfold.llm.corpus import read_corpus, row_key
from tickfold.llm.tokenizer import encode_document, load_tokenizer
from tickfold.sources.tables import spread

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

_SEGMENT_FIELDS = {
    "doc_id": pa.int64(),
    "doc_offset": pa.int64(),
    "n_tokens": pa.int32(),
}
_TOKENIZED_SEGMENT_SCHEMA = pa.schema(
    _SEGMENT_FIELDS
    | {"tokens": pa.binary(), "row_key": pa.binary(), "copy": pa.int64()}
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "capacity": pa.int32(),
        "n_tokens": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_offsets": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int32()),
        "tokens": pa.binary(),
    }
)


def training_costs(lengths: Iterable[int] = SEQUENCE_LENGTHS) -> dict[int, float]:
    """Return each sequence length's cost in tokens: fixed overhead + length + quadratic attention."""
    return {length: 128 + length + length**2 / 32768 for length in lengths}


def best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, list[int]]]:
    """Pack items into bins whose capacities are the keys of ``costs``; return (capacity, items).

    In descending size order, each item goes into the open bin with the tightest fit, regardless of
    capacity. If none has room, a new bin is opened with the lowest cost per token among capacities
    that fit the item. Finally, each bin is resized to the cheapest capacity that holds its contents.
    """
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        size = sizes[item]
        best_index = bisect.bisect_left(open_bins, (size, 0))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            free_space = min(
                (c for c in costs if c >= size), key=lambda c: (costs[c] / c, -c)
            )
            bin_id = len(bins)
            bins.append([])
        bins[bin_id].append(item)
        bisect.insort(open_bins, (free_space - size, bin_id))

    loads = (sum(sizes[item] for item in items) for items in bins)
    capacities = (
        min((c for c in costs if c >= load), key=lambda c: (costs[c], c))
        for load in loads
    )
    return list(zip(capacities, bins))


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    ranks_file: str | None = None,
    lane_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack every token into exactly one sequence.

    ``costs`` maps each allowed length to its cost, and ``ranks_file`` is the vocabulary file.
    Returns, per sequence: sequence_id, capacity, n_tokens, doc_ids, doc_offsets (each segment's
    token offset in its document), doc_lengths, and the unpadded ``tokens`` encoded with the dtype
    given by ``token_type``.

    Every document ends in an end-of-text token; null or empty texts produce only that token. Texts
    longer than the maximum sequence length are split into segments of that length plus a remainder.
    Duplicate rows and rows with a null id are each packed, and ties are broken by hash. Other
    columns are ignored, and empty input returns no sequences.
    """
    costs = dict(costs or training_costs())
    text = make_valid_utf8("text").alias("text")
    texts = docs.select(col("doc_id").cast("bigint"), row_key("text"), text)
    (n_bytes,) = texts.agg(
        F.sum(zeroifnull(octet_length("text")) + ROW_OVERHEAD_BYTES)
    ).first()
    n_buckets = (n_bytes or 0) // lane_bytes + 1

    tokenizer = docs.sparkSession.sparkContext.broadcast(load_tokenizer(ranks_file))
    tokenize_batches = partial(_tokenize_and_chunk, tokenizer, max(costs))
    shuffle_key = xxhash64("row_key", "copy", "doc_offset")
    return (
        spread(texts)
        .mapInArrow(tokenize_batches, from_arrow_schema(_TOKENIZED_SEGMENT_SCHEMA))
        .select(
            *_SEGMENT_FIELDS,
            "tokens",
            shuffle_key.alias("draw"),
            pmod(shuffle_key, lit(n_buckets)).alias("lane")
        )
        .groupBy("lane")
        .applyInArrow(
            lambda bucket: _pack_lane(costs, bucket),
            from_arrow_schema(_SEQUENCE_SCHEMA),
        )
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 512 to 8,192 tokens."""
    return pack_documents(read_corpus(spark, data_dir, "documents"))


def _tokenize_and_chunk(
    tokenizer: Broadcast, longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and split them into segments of at most ``longest`` tokens.

    Duplicate rows are numbered to salt the hash and distribute them across buckets.
    """
    copy_counts = Counter()
    for chunk in split_text_batches(batches):
        segments, token_cache = [], {}
        for doc_id, key, text in zip(*chunk.to_pydict().values()):
            copy_counts[key] += 1
            if key not in token_cache:
                token_cache[key] = encode_document(tokenizer.value, text or "")
            for offset in range(0, len(token_cache[key]), longest):
                tokens = token_cache[key][offset : offset + longest]
                segments.append(
                    (
                        doc_id,
                        offset,
                        len(tokens),
                        tokens.tobytes(),
                        key,
                        copy_counts[key],
                    )
                )
        yield pa.record_batch(
            list(map(list, zip(*segments))), schema=_TOKENIZED_SEGMENT_SCHEMA
        )


def _pack_lane(costs: Mapping[int, float], bucket: pa.Table) -> pa.Table:
    segments = bucket.sort_by("draw").to_pydict()
    base_id = segments["lane"][0] << 32
    sequences = [
        {
            "sequence_id": base_id + bin_id,
            "capacity": capacity,
            "n_tokens": sum(segments["n_tokens"][item] for item in items),
            "doc_ids": [segments["doc_id"][item] for item in items],
            "doc_offsets": [segments["doc_offset"][item] for item in items],
            "doc_lengths": [segments["n_tokens"][item] for item in items],
            "tokens": b"".join(segments["tokens"][item] for item in items),
        }
        for bin_id, (capacity, items) in enumerate(
            best_fit(segments["n_tokens"], costs)
        )
    ]
    return pa.Table.from_pylist(sequences, _SEQUENCE_SCHEMA)
