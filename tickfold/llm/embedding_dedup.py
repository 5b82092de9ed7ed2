"""Find near-duplicate embeddings using iterative quantisation and multi-index Hamming tables.

Vectors that share a substring of their binary code are filtered by Hamming distance and then
reranked by the cosine similarity of the original vectors. See ``quantiser`` for the codes, and
``candidates`` for how large groups are handled without enumerating their pairs.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from tickfold.llm.arrays import from_binary, to_binary
from tickfold.llm.candidates import (
    find_closest_leaders,
    find_partition_pairs,
    find_shared_buckets,
)
from tickfold.llm.corpus import build_lookup, read_corpus
from tickfold.llm.quantiser import Quantiser, normalise_rows
from tickfold.operators.components import connected_components
from tickfold.operators.joins import Lookup
from tickfold.workspace import materialize

# Safety margin against floating-point error in the clique shortcut.
_TIGHT_MARGIN = 1e-9


def find_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.995,
    sample_size: int = 4096,
    block_size: int = 512,
) -> DataFrame:
    """Link rows of ``vectors`` (vec_id, embedding) with cosine similarity >= ``threshold``.

    Returns, per row: vec_id, n_links, component_id (the smallest id in its connected component)
    and kept. The quantiser is fitted on at most ``sample_size`` rows, with enough tables to reach
    ``recall`` for pairs exactly at the threshold, and every row is indexed. Every link meets the
    threshold in double precision. ``block_size`` only affects task size.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links, and
    vectors of different dimensions never link. Duplicate rows link to each other and get the same
    result. Null ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    nodes = materialize(
        vectors.select(
            "vec_id",
            when(_is_valid_vector(col("embedding")), col("embedding")).alias(
                "embedding"
            ),
            monotonically_increasing_id().alias("node"),
        )
    )
    valid_df = nodes.filter("embedding IS NOT NULL").select("node", "embedding")
    n_rows = valid_df.count()
    quantiser = Quantiser.fit(
        _sample_unit_vectors(valid_df, n_rows, sample_size), n_rows, threshold, recall
    )
    edges = _find_similarity_edges(valid_df, quantiser, threshold, block_size)

    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = degrees.join(
        connected_components(edges, "node", "root"), "node", "left"
    )
    labelled = build_lookup(components, "node").join(nodes.drop("embedding"), "left")
    labelled = labelled.withColumn("root", coalesce("root", "node"))
    min_ids = (
        labelled.filter("n_links > 0")
        .groupBy("root")
        .agg(F.min("vec_id").alias("first_id"))
    )
    component_id = coalesce("first_id", "vec_id")
    return (
        build_lookup(min_ids, "root")
        .join(labelled, "left")
        .select(
            "vec_id",
            zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's connected component and direct link count at cosine >= 0.95."""
    return find_similar_vectors(read_corpus(spark, data_dir, "embeddings"))


def _is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-zero, finite and free of nulls.

    Spark orders NaN above infinity, so checking the largest magnitude catches both.
    """
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_null = array_contains(vector, math.inf).isNull()
    return (max_abs > 0) & (max_abs < math.inf) & ~has_null


def _sample_unit_vectors(
    valid_df: DataFrame, n_rows: int, sample_size: int
) -> np.ndarray:
    """Hash-sample up to ``sample_size`` distinct unit vectors of the most common dimension."""
    hash_fraction = pmod(xxhash64("embedding"), lit(2**50)) / 2**50
    sampled = (
        valid_df.filter(hash_fraction * n_rows <= sample_size)
        .select("embedding")
        .distinct()
    )
    embeddings = (
        sampled.orderBy(hash_fraction).limit(sample_size).toArrow()["embedding"]
    )
    by_dimension = [
        normalise_rows(matrix) for _, matrix in _group_by_dimension(embeddings)
    ]
    return max(by_dimension, key=len, default=np.eye(64))


def _find_similarity_edges(
    valid_df: DataFrame, quantiser: Quantiser, threshold: float, block_size: int
) -> DataFrame:
    """Return edges (node, root, n_links) spanning each component; n_links sums to node degree."""
    codes = materialize(
        valid_df.mapInArrow(
            partial(_encode_batches, quantiser),
            "node long, code binary, keys array<long>",
        )
    )
    bucket_members = find_shared_buckets(
        codes.select(explode("keys").alias("bucket"), "node")
    )

    cliques = _find_anchor_cliques(
        find_closest_leaders(bucket_members), valid_df, threshold
    )
    labelled = (
        Lookup(cliques, ["node"])
        .join(codes, "left")
        .select(
            "node",
            coalesce("root", -1 - col("node")).alias("label"),
            lit(1 / block_size).alias("load"),
            "code",
        )
    )
    reranked = (
        find_partition_pairs(
            bucket_members,
            labelled,
            partial(_make_hamming_filter, quantiser.radius),
            block_size,
        )
        .join(valid_df, "node")
        .groupBy("low_home", "high_home")
        .applyInArrow(
            lambda rows: _rerank_partition_pair(threshold, rows),
            "node long, root long, n_links long",
        )
    )
    clique_degrees = cliques.groupBy("root").agg((count("*") - 1).alias("n_links"))
    return materialize(
        reranked.unionByName(build_lookup(clique_degrees, "root").join(cliques))
    )


def _find_anchor_cliques(
    leaders: DataFrame, valid_df: DataFrame, threshold: float
) -> DataFrame:
    """Find the nodes within half the threshold angle of their anchor, returned as ``root``.

    By the triangle inequality, nodes with the same root form a clique, so their links can be
    counted without pairwise comparison.
    """
    assignments = leaders.select("node", col("anchor").alias("root"))
    centres = valid_df.toDF("root", "centre").join(
        assignments.select("root").distinct(), "root"
    )
    centres = centres.withColumn("centre", col("centre").cast("array<double>"))
    paired = build_lookup(centres, "root").join(assignments.join(valid_df, "node"))
    comparable = paired.filter(size("embedding") == size("centre"))
    min_cosine = math.cos(math.acos(threshold) / 2) + _TIGHT_MARGIN
    return materialize(
        comparable.mapInArrow(
            partial(_filter_near_centre, min_cosine), "node long, root long"
        )
    )


def _group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, yielding each group's row indices and float64 matrix."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        values = pc.list_flatten(vectors.take(indices)).to_numpy()
        yield indices, values.astype(np.float64).reshape(-1, dimension)


def _encode_batches(
    quantiser: Quantiser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for indices, matrix in _group_by_dimension(batch["embedding"]):
            codes, keys = quantiser.encode(normalise_rows(matrix))
            yield pa.record_batch(
                {
                    "node": batch["node"].take(indices),
                    "code": to_binary(codes),
                    "keys": pa.array(list(keys), pa.list_(pa.int64())),
                }
            )


def _filter_near_centre(
    least: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(
            _group_by_dimension(batch["embedding"]),
            _group_by_dimension(batch["centre"]),
        )
        for (indices, embeddings), (_, centres) in pairs:
            cosines = (normalise_rows(embeddings) * normalise_rows(centres)).sum(axis=1)
            yield batch.select(["node", "root"]).take(indices[cosines >= least])


def _make_hamming_filter(
    radius: int, rows: pa.Table
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    codes = from_binary(rows["code"], np.uint64)
    return (
        lambda left, right: np.bitwise_count(codes[left] ^ codes[right]).sum(axis=1)
        <= radius
    )


def _rerank_partition_pair(threshold: float, candidates: pa.Table) -> pa.Table:
    """Count the links between two partitions. No other partition pair compares the same nodes."""
    nodes, partitions, labels = (
        candidates[name].to_numpy() for name in ("node", "home", "label")
    )
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    for indices, matrix in _group_by_dimension(candidates["embedding"]):
        unit_vectors = normalise_rows(matrix)
        adjacency[np.ix_(indices, indices)] = np.triu(
            unit_vectors @ unit_vectors.T >= threshold
        )
    adjacency = (adjacency | adjacency.T) & (labels[:, None] != labels)
    if candidates["low_home"][0] != candidates["high_home"][0]:
        adjacency &= partitions[:, None] != partitions

    roots = nodes.copy()
    for row, neighbours in enumerate(adjacency):
        if (roots[neighbours] != roots[row]).any():
            roots_to_merge = np.r_[roots[row], roots[neighbours]]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    edges = pa.table({"node": nodes, "root": roots, "n_links": adjacency.sum(axis=1)})
    return edges.filter(adjacency.any(axis=1))
