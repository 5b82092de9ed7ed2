"""Test variable-capacity best-fit against a linear search, and check that packing is lossless."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    documents,
    generate_text,
    records,
    stored,
    with_conflicting_columns,
)
from tickfold.llm.packing import (
    best_fit,
    pack_documents,
    packed_sequences,
    training_costs,
)
from tickfold.llm.tokenizer import encode_document, load_tokenizer, token_type

COSTS = {4: 6.0, 10: 11.0, 16: 20.0}


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def extract_segments(sequences: list[dict], tokenizer) -> list[tuple]:
    """Return all (doc_id, offset, tokens) segments; assert each sequence's capacity is minimal."""
    segments = []
    for sequence in sequences:
        tokens = np.frombuffer(sequence["tokens"], token_type(tokenizer))
        assert len(tokens) == sequence["n_tokens"] == sum(sequence["doc_lengths"])
        assert sequence["capacity"] == min(
            c for c in training_costs() if c >= len(tokens)
        )
        chunks = (
            chunk.tolist()
            for chunk in np.split(tokens, np.cumsum(sequence["doc_lengths"]))
        )
        segments += zip(sequence["doc_ids"], sequence["doc_offsets"], chunks)
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    return segments


def decode_segments(segments: list[tuple], tokenizer) -> dict:
    tokens_by_doc = defaultdict(list)
    for doc_id, offset, chunk in sorted(segments):
        assert offset == len(tokens_by_doc[doc_id])
        tokens_by_doc[doc_id] += chunk
    assert all(tokens.pop() == tokenizer.eot_token for tokens in tokens_by_doc.values())
    return {
        doc_id: tokenizer.decode(tokens) for doc_id, tokens in tokens_by_doc.items()
    }


def test_best_fit_opens_cheapest_capacity_and_shrinks_last_bin():
    assert best_fit([3, 12, 7, 4, 2], COSTS) == [(16, [1, 3]), (10, [2, 0]), (4, [4])]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=40))
def test_best_fit_matches_linear_search_of_open_bins(sizes):
    free_space, bins = [], []
    for size in sorted(sizes, reverse=True):
        if not any(space >= size for space in free_space):
            free_space.append(10 if size <= 10 else 16)
            bins.append([])
        best_index = free_space.index(
            min(space for space in free_space if space >= size)
        )
        free_space[best_index] -= size
        bins[best_index].append(size)
    expected = [
        (min(c for c in COSTS if c >= sum(item_sizes)), item_sizes)
        for item_sizes in bins
    ]
    assert [
        (c, [sizes[n] for n in items]) for c, items in best_fit(sizes, COSTS)
    ] == expected


def test_chunked_encoding_matches_full_text_encoding(tokenizer):
    rng = random.Random(0)
    fragments = ["it's", "é", " ", " ", "\n", "12", "?!", "\xa0"]
    text = "".join(rng.choice(fragments) for _ in range(30_000))
    assert encode_document(tokenizer, text)[:-1].tolist() == tokenizer.encode_ordinary(
        text
    )


def test_sample_round_trips_with_little_padding(spark, sample_dir, tokenizer):
    sequences = records(packed_sequences(spark, sample_dir))
    texts = {
        doc["doc_id"]: doc["text"] or "" for doc in stored(sample_dir, "documents")
    }
    assert decode_segments(extract_segments(sequences, tokenizer), tokenizer) == texts
    n_tokens, capacity = (
        sum(seq[name] for seq in sequences) for name in ("n_tokens", "capacity")
    )
    assert n_tokens >= 0.98 * capacity
    assert len({seq["capacity"] for seq in sequences}) >= 3


def test_edge_case_texts_round_trip_across_buckets_regardless_of_partitioning(
    spark, tokenizer
):
    rng = random.Random(1)
    texts = [
        None,
        "",
        "<|endoftext|>",
        "🙂" * 9000,
        " " * 100_000,
        generate_text(rng, 60_000),
    ]
    texts += ["equally long"] * 50
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    original, repartitioned = (
        sorted(
            records(pack_documents(df, lane_bytes=50_000)),
            key=lambda row: row["sequence_id"],
        )
        for df in (docs, docs.repartition(5))
    )
    assert original == repartitioned
    decoded = decode_segments(extract_segments(original, tokenizer), tokenizer)
    assert decoded == {n: text or "" for n, text in enumerate(texts)}


def test_duplicate_rows_are_all_packed_and_distributed_across_buckets(spark):
    rows = [(1, "the same row")] * 400 + [(None, "no id")] * 2
    sequences = records(pack_documents(documents(spark, rows), lane_bytes=20_000))
    assert Counter(doc_id for seq in sequences for doc_id in seq["doc_ids"]) == {
        1: 400,
        None: 2,
    }
    assert max(len(seq["doc_ids"]) for seq in sequences) < 150


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
