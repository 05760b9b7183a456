"""Link similar members within each group without materializing all pairs.

A large group is hash-partitioned into blocks of bounded size. A high-degree member of one block is chosen as the
group's leader and replicated to every block. A task compares the members of a block and emits one edge per member,
to the first member of its connected component. Members connected to the leader are therefore connected across
blocks. Only the remaining, unmatched members are then compared against all blocks, one pair of blocks (a tile) at
a time. This preserves connectivity, takes linear work for a dense group, and spreads a sparse one over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quotemill.llm.buffers import rebatch_by_group
from quotemill.llm.corpus import save_checkpoint
from quotemill.operators.joins import skew_join
from quotemill.session import ship_module_to_executors

ship_module_to_executors(__name__)

# Maps member payloads to a symmetric boolean matrix marking the similar pairs.
Test = Callable[[pa.BinaryArray], np.ndarray]

BLOCK_ROWS = 192
_BLOCK_BYTES = 1 << 22


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def _node_hash() -> Column:
    """Return a non-negative 31-bit hash of `node`, which is the same in all of the node's groups."""
    return shiftrightunsigned(xxhash64("node"), 33)


def _block_index(node_hash: Column, num_blocks_col: str) -> Column:
    return shiftright(node_hash * col(num_blocks_col), 31)


def _all_block_indices(num_blocks_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(num_blocks_col) - 1)


def _select_leaders(members: DataFrame, match_fn: Test) -> DataFrame:
    """Select a high-degree member from the first block of each multi-block group.

    The candidate with the lowest node hash is chosen, so heavily overlapping groups produce the same edges.
    """

    def select_leader(block: pa.Table) -> pa.Table:
        degrees = match_fn(block["payload"].combine_chunks()).sum(axis=1)
        return (
            block.filter(2 * degrees >= degrees.max())
            .sort_by("draw")
            .drop("draw")
            .slice(0, 1)
        )

    in_first_block = _block_index(_node_hash(), "blocks") == _block_index(
        col("least_draw"), "blocks"
    )
    sample = members.filter((col("blocks") > 1) & in_first_block).withColumn(
        "draw", _node_hash()
    )
    return sample.groupBy("group").applyInArrow(select_leader, members.schema)


def _link_within_blocks(
    members: DataFrame, leaders: DataFrame, match_fn: Test
) -> DataFrame:
    """Return edges from `node` to `first`, the root of its component within the block.

    For multi-block groups, `group` is non-null and every member has an edge, even if it is a self-loop.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, "group", "block"):
            nodes, payloads, unsplit = (
                batch["node"].to_numpy(),
                batch["payload"],
                batch["blocks"].to_numpy() == 1,
            )
            roots = nodes[
                np.concatenate(
                    [
                        a + _label_components(match_fn(payloads[a:b]))
                        for a, b in pairwise(offsets)
                    ]
                )
            ]
            edges = pa.table(
                {
                    "group": pa.array(batch["group"].to_numpy(), mask=unsplit),
                    "node": nodes,
                    "first": roots,
                }
            )
            required_edges = edges.filter((nodes != roots) | ~unsplit)
            yield from required_edges.group_by(
                edges.column_names, use_threads=False
            ).aggregate([]).to_batches()

    assigned = members.select(
        "*",
        lit(False).alias("leads"),
        _block_index(_node_hash(), "blocks").alias("block"),
    )
    split_blocks = assigned.filter("blocks > 1").select("group", "block").distinct()
    return (
        assigned.unionByName(
            skew_join(split_blocks, leaders, ["group"]).withColumn("leads", lit(True))
        )
        .repartition("group", "block")
        .sortWithinPartitions("group", "block", desc("leads"), "node")
        .mapInArrow(find_edges, "group long, node long, first long")
    )


def _link_unmatched_members(
    members: DataFrame, payloads: DataFrame, match_fn: Test
) -> DataFrame:
    """Return edges found by comparing each block of a group with each block of its unmatched members.

    Members that matched the leader are already connected, so they take its node id and get no further edges.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch["tile"]:
                nodes, tile_payloads = tile.values.flatten()
                roots = nodes.to_numpy()[_label_components(match_fn(tile_payloads))]
                edges = np.unique([nodes.to_numpy(), roots], axis=1)
                yield pa.record_batch(
                    list(edges[:, edges[0] != edges[1]]), ["node", "first"]
                )

    is_unmatched = col("first") != col("leader")
    member = struct(
        when(is_unmatched, col("node")).otherwise(col("leader")).alias("node"),
        "payload",
    )

    def replicate_blocks(df: DataFrame, side: str, other: str) -> DataFrame:
        blocks = df.groupBy(
            "group", f"{other}s", _block_index(_node_hash(), f"{side}s").alias(side)
        )
        packed = blocks.agg(collect_list(member).alias(f"{side}_members"))
        return packed.select(
            "group",
            side,
            f"{side}_members",
            explode(_all_block_indices(f"{other}s")).alias(other),
        )

    num_unmatched_blocks = ceil(
        F.max("blocks") * count_if(is_unmatched) / count("*")
    ).alias("stray_blocks")
    groups_with_unmatched = (
        members.groupBy("group").agg(num_unmatched_blocks).filter("stray_blocks > 0")
    )
    enriched = save_checkpoint(
        skew_join(members, groups_with_unmatched, ["group"]).join(payloads, "node")
    )
    tiles = replicate_blocks(enriched, "block", "stray_block").join(
        replicate_blocks(enriched.filter(is_unmatched), "stray_block", "block").hint(
            "merge"
        ),
        ["group", "block", "stray_block"],
    )
    tile_members = sort_array(concat("block_members", "stray_block_members")).alias(
        "tile"
    )
    return tiles.select(tile_members).mapInArrow(find_edges, "node long, first long")


def link_groups(
    members: DataFrame,
    payloads: DataFrame,
    match_fn: Test,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges (`a`, `b`) that give the same connected components as all similar pairs within the groups.

    `members` has `group`, `node` and the payload size as `bytes`, and is read twice. `payloads` has one row per
    `node` with its binary `payload`.
    """
    num_blocks = ceil(greatest(col("rows") / block_rows, col("bytes") / _BLOCK_BYTES))
    groups = save_checkpoint(
        members.groupBy("group")
        .agg(
            count("*").alias("rows"),
            F.sum("bytes").alias("bytes"),
            F.min(_node_hash()).alias("least_draw"),
        )
        .filter("rows > 1")
        .select("group", "least_draw", num_blocks.alias("blocks"))
    )
    enriched = save_checkpoint(
        skew_join(members.select("group", "node"), groups, ["group"]).join(
            payloads, "node"
        )
    )
    leaders = save_checkpoint(_select_leaders(enriched, match_fn))
    edges = save_checkpoint(_link_within_blocks(enriched, leaders, match_fn))
    with_leader = skew_join(
        edges.dropna(),
        leaders.select("group", "blocks", col("node").alias("leader")),
        ["group"],
    )
    non_leaders = with_leader.filter(col("node") != col("leader"))
    return (
        edges.drop("group")
        .unionByName(_link_unmatched_members(non_leaders, payloads, match_fn))
        .toDF("a", "b")
    )
