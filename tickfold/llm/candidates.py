"""Build bounded candidate groups from similarity index buckets, without materializing all pairs.

Near-duplicates share many buckets, and one skewed bucket may hold a third of all rows. The caller
therefore first compares each node with its closest leaders and assigns one cluster ``label`` to
verified matches. The remaining pairs, whose labels differ, are filtered by their sketches, tile by
tile. Nodes are assigned to logical partitions of bounded size (the ``home`` column), and pairs that
pass the filter are grouped by their two partitions for exact comparison. No bucket is capped: any
pair that shares one has the same label, fails the filter, or ends up in the same candidate group.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    min_by,
    pmod,
    sequence,
    signum,
    when,
    xxhash64,
)

from tickfold.llm.arrays import positions_in_runs, run_starts, rebatch_by_key
from tickfold.llm.corpus import build_lookup
from tickfold.workspace import materialize

# Reads the sketches in a table and returns a predicate over pairs of its row indices.
PairFilter = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]

BLOCK_SIZE = 256

_PAIR_BATCH_SIZE = 1 << 13


def find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Drop singleton buckets from ``entries`` (bucket, node) and add each bucket's ``leader``."""
    buckets = entries.groupBy("bucket").agg(
        min_by("node", xxhash64("node")).alias("leader"), count("*").alias("size")
    )
    return materialize(
        build_lookup(buckets.filter("size > 1").drop("size"), "bucket").join(entries)
    )


def find_closest_leaders(members: DataFrame) -> DataFrame:
    """Select each node's ``anchor`` and ``elder`` from the leaders of two or more of its buckets.

    ``anchor`` is the most frequent leader, so it tends to be the most similar. ``elder`` is the
    leader with the minimum hash, so most nodes in a large near-duplicate cluster share it.
    """
    leader_counts = members.groupBy("node", "leader").count().filter("count > 1")
    return materialize(
        leader_counts.groupBy("node").agg(
            max_by("leader", _frequency_rank_key("leader")).alias("anchor"),
            min_by("leader", xxhash64("leader")).alias("elder"),
        )
    )


def assign_partitions(nodes: DataFrame, salt: Column) -> DataFrame:
    """Split each ``host`` group by ``salt`` into enough partitions (``home``) for its ``load``."""
    partition_counts = nodes.groupBy("host").agg(ceil(F.sum("load")).alias("n_homes"))
    joined = build_lookup(partition_counts.filter("n_homes > 1"), "host").join(
        nodes, "left"
    )
    return joined.withColumn("home", xxhash64("host", pmod(salt, "n_homes"))).drop(
        "n_homes"
    )


def find_partition_pairs(
    members: DataFrame,
    nodes: DataFrame,
    screen: PairFilter,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return (node, home, label) for each partition pair (low_home, high_home) it may match in.

    ``nodes`` has node, label, load (the fraction of a partition that it occupies) and the columns
    that ``screen`` reads. The two partitions may be the same. A bucket's most frequent label is
    never compared with itself, so the cost of a large duplicate cluster is linear in its size.
    """
    labelled = build_lookup(nodes.select("node", "label"), "node").join(
        members.drop("leader")
    )
    buckets = (
        labelled.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("label", _frequency_rank_key("label")).alias("main_label"),
            ceil(F.max("count") / block_size).alias("n_main"),
            ceil((F.sum("count") - F.max("count")) / block_size).alias("n_other"),
        )
    )
    candidates = build_lookup(buckets.filter("n_other > 0"), "bucket").join(labelled)
    assignments = _partition_candidate_nodes(candidates, nodes)
    tiled = (
        _assign_tiles(candidates)
        .join(assignments, "node")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    matches = tiled.mapInArrow(
        partial(_filter_tile_pairs, screen),
        "node long, home long, label long, visited array<long>",
    )
    # A node matches the same partitions in many tiles, so deduplicate its lists before exploding.
    other_partition = explode(array_distinct(flatten(collect_list("visited"))))
    links = matches.groupBy("node", "home", "label").agg(other_partition.alias("other"))
    pair_cols = {
        "low_home": least("home", "other"),
        "high_home": greatest("home", "other"),
    }
    return materialize(links.withColumns(pair_cols).drop("other"))


def _frequency_rank_key(column: str) -> Column:
    """Return a sort key that ranks values by ``count``, breaking ties deterministically by hash."""
    return col("count") - xxhash64(column) / 2.0**65


def _partition_candidate_nodes(candidates: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign a partition (``home``) to each node in a bucket with multiple labels.

    To reduce the number of partition pairs, nodes with the same label are co-located, as are nodes
    that are about equally similar to that label.
    """
    label_counts = candidates.groupBy("node", "main_label").count().groupBy("node")
    nearest = label_counts.agg(
        max_by("main_label", _frequency_rank_key("main_label")).alias("near"),
        floor(log2(F.max("count"))).alias("closeness"),
    )
    group_key = xxhash64("near", when(col("label") != col("near"), col("closeness")))
    keyed_nodes = (
        build_lookup(nearest, "node").join(nodes).withColumn("host", group_key)
    )
    return assign_partitions(keyed_nodes, xxhash64("node")).drop(
        "near", "closeness", "host", "load"
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Split buckets into blocks and replicate each node to every tile (block pair) of its block.

    The blocks of the main label come last. ``side`` is 0 when a block is paired with itself.
    """
    is_main = col("label") == col("main_label")
    n_other = col("n_other")
    salt = xxhash64("node", "bucket")
    block = when(is_main, n_other + pmod(salt, "n_main")).otherwise(pmod(salt, n_other))
    n_partners = when(is_main, n_other).otherwise(n_other + col("n_main"))
    block_pairs = members.select(
        "bucket",
        "node",
        block.alias("block"),
        explode(sequence(lit(0), n_partners - 1)).alias("partner"),
    )
    tile = xxhash64("bucket", least("block", "partner"), greatest("block", "partner"))
    side = signum(col("block") - col("partner")).cast("tinyint")
    return block_pairs.select(tile.alias("tile"), side.alias("side"), "node")


def _filter_tile_pairs(
    screen: PairFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "tile"):
        tile, side, partition, label = (
            table[n].to_numpy() for n in ("tile", "side", "home", "label")
        )
        predicate = screen(table)
        partition_ids, partition_idx = np.unique(partition, return_inverse=True)
        links = []
        for left, right in _iter_tile_pairs(tile):
            is_candidate = (side[left] == -side[right]) & (label[left] != label[right])
            left = left[is_candidate]
            right = right[is_candidate]
            passed = predicate(left, right)
            src = np.r_[left[passed], right[passed]]
            dst = np.r_[right[passed], left[passed]]
            links.append(np.unique(src * len(partition_ids) + partition_idx[dst]))
        src, dst_partition_idx = np.divmod(
            np.unique(np.concatenate(links)), len(partition_ids)
        )
        starts = run_starts(src)
        partition_lists = pa.ListArray.from_arrays(
            np.r_[starts, len(src)], partition_ids[dst_partition_idx]
        )
        matched_nodes = table.select(["node", "home", "label"]).take(src[starts])
        yield from matched_nodes.append_column("visited", partition_lists).to_batches()


def _iter_tile_pairs(tile: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs within each run of ``tile``, in batches of bounded size."""
    sizes = np.diff(run_starts(tile), append=len(tile))
    n_following = np.repeat(sizes, sizes) - positions_in_runs(sizes) - 1
    batch_starts = run_starts(np.cumsum(n_following) // _PAIR_BATCH_SIZE)
    for positions in np.split(np.arange(len(tile)), batch_starts[1:]):
        left = np.repeat(positions, n_following[positions])
        yield left, left + 1 + positions_in_runs(n_following[positions])
