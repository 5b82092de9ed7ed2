"""Near-duplicate detection on word shingles with HyperMinHash.

Candidate pairs are generated by LSH banding of the compressed registers, filtered by the
collision-corrected Jaccard estimate, and verified against the full shingle sets. Texts with
identical sets are deduplicated first, and text is fetched only for candidates. See ``candidates``
for how large near-duplicate clusters are resolved without enumerating their pairs.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    xxhash64,
)

from tickfold.llm.arrays import from_binary, split_text_batches, to_binary
from tickfold.llm.candidates import (
    BLOCK_SIZE,
    find_closest_leaders,
    find_partition_pairs,
    find_shared_buckets,
    assign_partitions,
)
from tickfold.llm.corpus import apply_copy_counts, build_lookup, read_corpus, row_key
from tickfold.llm.hyperminhash import (
    N_REGISTERS,
    band_keys,
    estimate_jaccard,
    shingle_sets,
    build_sketches,
)
from tickfold.operators.components import connected_components
from tickfold.operators.joins import Lookup
from tickfold.sources.tables import spread
from tickfold.workspace import materialize

# Maximum probability that a pair exactly at the threshold shares no band.
_BAND_MISS_PROBABILITY = 1e-5

# Pairs estimated up to this many standard errors below the threshold are still verified.
_FILTER_STANDARD_ERRORS = 4.5

_SHINGLES_PER_PARTITION = 250_000
_SKETCH_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: the Jaccard ``threshold`` on shingles of ``width`` words."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0.1 <= self.threshold <= 1:
            raise ValueError("width must be positive, and threshold between 0.1 and 1")

    def band_width(self) -> int:
        """Return the largest (most selective) band width that still finds pairs at the threshold."""
        return max(
            width
            for width in range(1, N_REGISTERS + 1)
            if (1 - self.threshold**width) ** (N_REGISTERS // width)
            <= _BAND_MISS_PROBABILITY
        )

    def reached(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        """Check whether ``numerator / denominator`` meets the threshold, using integer arithmetic."""
        min_ratio = Fraction(self.threshold).limit_denominator(10**6)
        return numerator * min_ratio.denominator >= denominator * min_ratio.numerator

    def plausible(
        self,
        registers: np.ndarray,
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the pairs to verify, based on set sizes and estimated Jaccard similarity.

        A tolerance of one shingle covers tiny sets, where a bucket collision skews the estimate.
        """
        small = np.minimum(sizes[left], sizes[right])
        large = np.maximum(sizes[left], sizes[right])
        std_error = math.sqrt(self.threshold * (1 - self.threshold) / N_REGISTERS)
        estimate = estimate_jaccard(registers[left], registers[right], small, large)
        tolerance = _FILTER_STANDARD_ERRORS * std_error + 1 / large
        return self.reached(small, large) & (
            estimate + tolerance >= self.threshold - 1 / N_REGISTERS
        )


def find_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) into connected components of near-duplicates.

    Returns, per row: doc_id, n_shingles, component_id (the smallest id in the component), kept and
    row_key. Shingles are compared as 64-bit hashes. The false negative rate is about 1 in 50,000 for
    pairs exactly at the threshold, and far lower above it. ``block_size`` affects only task size.

    Null, empty or blank texts have no shingles, match nothing and are kept. Texts are never
    truncated. Null ids sort last. Duplicate rows get the same result; if different rows share a
    component's smallest id, one is kept. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select("doc_id", row_key("text"), "text")
    sketches = _compute_sketches(texts, likeness.width)
    roots = _find_duplicate_components(
        texts, sketches.filter("is_first AND n_shingles > 0"), likeness, block_size
    )

    rows = Lookup(roots, ["node"]).join(sketches.drop("registers"), "left")
    rows = materialize(rows.withColumn("root", coalesce("root", "node")))
    canonical = F.min(struct(isnull("doc_id"), "doc_id", "row_key"))
    components = rows.groupBy("root").agg(
        canonical["doc_id"].alias("first_id"),
        canonical["row_key"].alias("first_key"),
        count("*").alias("size"),
    )
    return (
        build_lookup(components.filter("size > 1"), "root")
        .join(rows, "left")
        .select(
            "doc_id",
            "n_shingles",
            coalesce("first_id", "doc_id").alias("component_id"),
            (coalesce("first_key", "row_key") == col("row_key")).alias("kept"),
            "row_key",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per component found by ``find_near_duplicates``."""
    copy_count = F.max("kept").cast("bigint")
    return apply_copy_counts(
        docs, row_key("text"), find_near_duplicates(docs, likeness), copy_count
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.8 on word bigrams."""
    docs = read_corpus(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(width=2)).drop("row_key")


def _compute_sketches(texts: DataFrame, width: int) -> DataFrame:
    """Compute a HyperMinHash sketch for each row.

    Rows with the same non-empty shingle set share a ``node``, and one is flagged ``is_first``.
    """
    schema = texts.drop("text").schema.add("n_shingles", "long")
    schema = schema.add("set_digest", "binary").add("registers", "binary")
    raw_sketches = spread(texts).mapInArrow(partial(_sketch_batches, width), schema)
    sketches = materialize(
        raw_sketches.withColumn("row_no", monotonically_increasing_id())
    )

    by_digest = sketches.filter("n_shingles > 0").groupBy("set_digest")
    duplicates = by_digest.agg(
        F.min("row_no").alias("node"), count("*").alias("n")
    ).filter("n > 1")
    node = coalesce("node", "row_no")
    return (
        build_lookup(duplicates.drop("n"), "set_digest")
        .join(sketches, "left")
        .withColumns({"node": node, "is_first": node == col("row_no")})
        .drop("set_digest", "row_no")
    )


def _find_duplicate_components(
    texts: DataFrame, sketches: DataFrame, likeness: SimilarityConfig, block_size: int
) -> DataFrame:
    """Find the ``root`` of each matched ``node``. Check likely duplicates first, then all buckets."""
    entries = sketches.select("node", "registers").mapInArrow(
        partial(_band_entries, likeness.band_width()), "bucket long, node long"
    )
    members = find_shared_buckets(entries)
    load = greatest(lit(1 / block_size), col("n_shingles") / _SHINGLES_PER_PARTITION)
    nodes = sketches.select(
        "node", "row_key", "n_shingles", "registers", load.alias("load")
    )
    nodes = materialize(
        build_lookup(members.select("node").distinct(), "node").join(nodes)
    )
    initial_groups = _group_likely_duplicates(members, nodes)
    initial_roots = connected_components(
        _verify_candidates(texts, initial_groups, likeness), "node", "root"
    )

    labelled = Lookup(initial_roots, ["node"]).join(nodes, "left")
    labelled = labelled.withColumn("label", coalesce("root", "node")).drop(
        "root", "row_key"
    )
    candidates = (
        find_partition_pairs(
            members, labelled, partial(_make_jaccard_filter, likeness), block_size
        )
        .join(nodes, "node")
        .select(xxhash64("low_home", "high_home").alias("group"), "row_key", "label")
    )
    return connected_components(
        initial_roots.union(_verify_candidates(texts, candidates, likeness)),
        "node",
        "root",
    )


def _group_likely_duplicates(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign each node to a size-bounded ``group`` for each of its leaders, ``anchor`` and ``elder``.

    The second assignment connects the groups that a large duplicate cluster is split across.
    """
    leaders = posexplode(array("anchor", "elder")).alias("visit", "host")
    nodes_with_leaders = Lookup(find_closest_leaders(members), ["node"]).join(nodes)
    assignments = nodes_with_leaders.select("node", "row_key", "load", leaders)
    partitioned = assign_partitions(assignments, xxhash64("node", "visit"))
    return partitioned.selectExpr(
        "home AS group", "row_key", "node AS label"
    ).distinct()


def _verify_candidates(
    texts: DataFrame, groups: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Fetch and compare the texts in each ``group``, returning the verified edges between labels."""
    groups = materialize(groups)
    candidate_texts = Lookup(groups.select("row_key"), ["row_key"]).join(
        texts.drop("doc_id"), "left_semi"
    )
    rows = groups.join(candidate_texts.distinct(), "row_key").select(
        "group", "label", "text"
    )
    return rows.groupBy("group").applyInArrow(
        lambda group: _link_group(likeness, group), "node long, root long"
    )


def _sketch_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_text_batches(batches):
        sets = shingle_sets(chunk["text"], width)
        digests = [hashlib.sha256(hashes).digest()[:16] for hashes in sets]
        yield (
            chunk.drop_columns("text")
            .append_column("n_shingles", pa.array(map(len, sets), pa.int64()))
            .append_column("set_digest", pa.array(digests, pa.binary()))
            .append_column("registers", to_binary(build_sketches(sets)))
        )


def _band_entries(
    band_width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _SKETCH_BATCH_SIZE):
            rows = batch.slice(start, _SKETCH_BATCH_SIZE)
            keys = band_keys(from_binary(rows["registers"], np.uint16), band_width)
            nodes = np.repeat(rows["node"].to_numpy(), keys.shape[1])
            yield pa.record_batch({"bucket": keys.ravel(), "node": nodes})


def _make_jaccard_filter(
    likeness: SimilarityConfig, rows: pa.Table
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    registers = from_binary(rows["registers"], np.uint16)
    return partial(likeness.plausible, registers, rows["n_shingles"].to_numpy())


def _link_group(likeness: SimilarityConfig, group: pa.Table) -> pa.Table:
    """Merge the component labels of similar texts, skipping pairs that are already connected."""
    chunks = split_text_batches(group.to_batches())
    sets = [
        hashes
        for chunk in chunks
        for hashes in shingle_sets(chunk["text"], likeness.width)
    ]
    registers = build_sketches(sets)
    sizes = np.array([len(hashes) for hashes in sets])
    labels = group["label"].to_numpy()
    roots = labels.copy()
    for row, shingles in enumerate(sets):
        candidates = row + 1 + np.flatnonzero(roots[row + 1 :] != roots[row])
        if len(candidates):
            candidates = candidates[
                likeness.plausible(registers, sizes, row, candidates)
            ]
        if len(candidates):
            other_shingles = np.concatenate(
                [sets[candidate] for candidate in candidates]
            )
            is_shared = (
                shingles.take(shingles.searchsorted(other_shingles), mode="clip")
                == other_shingles
            )
            n_shared = np.add.reduceat(
                is_shared, sizes[candidates].cumsum() - sizes[candidates], dtype=int
            )
            matches = candidates[
                likeness.reached(n_shared, sizes[row] + sizes[candidates] - n_shared)
            ]
            roots_to_merge = roots[np.r_[row, matches]]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"node": labels[roots != labels], "root": roots[roots != labels]})
