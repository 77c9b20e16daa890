"""A prefix trie of conversations, with totals over every subtree.

Conversations that begin with the same turns share the nodes of these turns. A node is a
distinct sequence of first turns and is named by the smallest conversation that passes
through it, together with its depth.

Node keys are running sums over the turns of a conversation: each turn adds a hash of its
position, role and text. Sums are carried from one sorted part of a conversation to the next, so
even a conversation that holds most of all turns is spread over many tasks.

Subtree totals come from *time-forward processing*. Nodes are cut into shards of bounded size.
Within a shard, nodes are visited in reverse level order, and each sends its total to its parent through a
priority queue in that order. What leaves a shard goes to a node of another shard. These
receiving nodes form a small tree of their own, along which the totals are added up by joins that
double their reach in each round. A second visit of the shards adds what came from outside.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline import workspace
from sightline.llm import words

SHARD_NODES = 500_000
NODE = ["conv_id", "depth"]
KEY = ["depth", "key_1", "key_2"]
_PART_SHIFT = 33  # monotonically_increasing_id() holds the partition number above this bit


def number_turns(turns: DataFrame) -> DataFrame:
    """Turns with their ``position`` in the conversation, from 0, the number of ``turns`` and the sorted ``part``.

    Turns are ordered by ``turn``, null first, then by role and text, so repeated rows lie side by side
    and all count. A null role or text is empty. Rows without ``conv_id`` are left out.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = workspace.materialize(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
            "conv_id", "role", "text", F.monotonically_increasing_id().alias("place")
        ),
        workspace.new_run_dir(turns.sparkSession, "sorted_turns"),
    ).withColumn("part", F.shiftright("place", _PART_SHIFT).cast("int"))
    parts = rows.groupBy("conv_id", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    conversation = Window.partitionBy("conv_id")
    earlier = conversation.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "conv_id", "part", "first",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(conversation).alias("turns"),
    )
    return rows.join(parts, ["conv_id", "part"]).select(
        "conv_id", "part", (F.col("place") - F.col("first") + F.col("before")).alias("position"), "turns", "role", "text"
    )


def _paths(numbered: DataFrame) -> DataFrame:
    """One row for each conversation and depth from 1, with the key of its node and of the parent."""
    low = F.lit((1 << 32) - 1)
    hashes = [F.xxhash64("position", "role", "text"), F.xxhash64("text", "role", "position")]
    lanes = [lane for h in hashes for lane in (h.bitwiseAND(low), F.shiftrightunsigned(h, 32))]
    rows = numbered.select(
        "conv_id", "part", "position", "turns", words.word_count(F.col("text")).alias("words"),
        *[lane.alias(f"lane_{i}") for i, lane in enumerate(lanes)],
    )
    rows = workspace.materialize(rows, workspace.new_run_dir(numbered.sparkSession, "hashed_turns"))
    names = [f"lane_{i}" for i in range(len(lanes))]
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("conv_id", "part").agg(*[F.sum(n).alias(n) for n in names]).select(
        "conv_id", "part", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"carried_{n}") for n in names]
    )
    so_far = Window.partitionBy("conv_id", "part").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    sums = rows.select("*", *[F.sum(n).over(so_far).alias(f"sum_{n}") for n in names]).join(carried, ["conv_id", "part"])

    def key(i: int, own: bool) -> Column:
        """Two sums of 32 bits each in one number; without the node's own turn for the parent."""
        total = [F.col(f"sum_{n}") + F.col(f"carried_{n}") - (F.lit(0) if own else F.col(n)) for n in names[2 * i : 2 * i + 2]]
        return F.shiftleft(total[0].bitwiseAND(low), 32).bitwiseOR(total[1].bitwiseAND(low))

    return sums.select(
        "conv_id", (F.col("position") + 1).alias("depth"), key(0, True).alias("key_1"), key(1, True).alias("key_2"),
        key(0, False).alias("parent_1"), key(1, False).alias("parent_2"), "words",
        (F.col("position") + 1 == F.col("turns")).alias("ends"),
    )


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids that end at each node.

    Ids are sorted and joined in parts; only the finished parts of one node pass through one task, as a stream.
    """
    order = [*KEY, "conv_id"]
    parts = ends.select(*order).repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    parts = workspace.materialize(parts, workspace.new_run_dir(ends.sparkSession, "conversation_ends"))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    texts = parts.groupBy(*KEY, "part").agg(ids.alias("ids")).repartition(*KEY).sortWithinPartitions(*KEY, "part")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*[batch.column(c).to_pylist() for c in [*KEY, "ids"]]):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = key, sha256(ids.encode())
            if done:
                yield _batch(done)
        if node:
            yield _batch([(*node, state.hexdigest())])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [*KEY, "ends_sha256"])

    return texts.select(*KEY, "ids").mapInArrow(digest, "depth long, key_1 long, key_2 long, ends_sha256 string")


def shard_totals(nodes: pd.DataFrame) -> pd.DataFrame:
    """Add up ``leaves`` and ``saved`` over the subtrees of one shard.

    Returns each node with its totals, the nearest ancestor outside the shard (``out_conv``, ``out_depth``; null
    above the root) and ``top``: whether that ancestor is its parent.
    """
    conv, depth = nodes["conv_id"].tolist(), nodes["depth"].tolist()
    parents = nodes["parent_conv_id"].astype(object).where(nodes["parent_conv_id"].notna(), None).tolist()
    leaves, saved = nodes["leaves"].tolist(), nodes["saved"].tolist()
    place = {node: i for i, node in enumerate(zip(conv, depth))}
    order = sorted(range(len(conv)), key=lambda i: (-depth[i], conv[i]))
    queue: list[tuple[int, int, int, int]] = []
    for i in order:
        while queue and queue[0][0] == -depth[i] and queue[0][1] == conv[i]:
            _, _, more_leaves, more_saved = heapq.heappop(queue)
            leaves[i] += more_leaves
            saved[i] += more_saved
        if (parents[i], depth[i] - 1) in place:
            heapq.heappush(queue, (1 - depth[i], int(parents[i]), leaves[i], saved[i]))
    out: list[tuple] = [()] * len(conv)
    for i in reversed(order):
        inside = place.get((parents[i], depth[i] - 1))
        if inside is not None:
            out[i] = (*out[inside][:2], False)
        else:
            out[i] = (None, None, True) if parents[i] is None else (int(parents[i]), depth[i] - 1, True)
    return pd.DataFrame({
        "conv_id": conv, "depth": depth, "leaves": leaves, "saved": saved,
        "out_conv": pd.array([o[0] for o in out], "Int64"), "out_depth": pd.array([o[1] for o in out], "Int64"),
        "top": np.array([o[2] for o in out], bool),
    })


TOTALS_SCHEMA = "conv_id long, depth long, leaves long, saved long, out_conv long, out_depth long, top boolean"


def _received(local: DataFrame, work_dir: str) -> DataFrame:
    """What each node receives from other shards, directly and through them: ``conv_id, depth, leaves, saved``."""
    to = [F.col("out_conv").alias("conv_id"), F.col("out_depth").alias("depth")]
    sent = local.where("top AND out_conv IS NOT NULL").groupBy(*to).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    tree = workspace.materialize(sent.join(local.select(*NODE, "out_conv", "out_depth"), NODE), f"{work_dir}/received-0")
    rounds = 0
    while not tree.where("out_conv IS NOT NULL").isEmpty():
        rounds += 1
        passed = tree.where("out_conv IS NOT NULL").groupBy(*to).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        further = tree.select(*to, F.col("conv_id").alias("from_conv"), F.col("depth").alias("from_depth")).join(
            tree.select(*NODE, "out_conv", "out_depth"), NODE
        ).select(F.col("from_conv").alias("conv_id"), F.col("from_depth").alias("depth"), "out_conv", "out_depth")
        tree = workspace.materialize(
            tree.drop("out_conv", "out_depth").join(passed, NODE, "left").join(further, NODE, "left").select(
                *NODE,
                (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
                (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
                "out_conv", "out_depth",
            ),
            f"{work_dir}/received-{rounds}",
        )
    return tree.select(*NODE, F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))


def subtree_totals(nodes: DataFrame, shard_nodes: int = SHARD_NODES) -> DataFrame:
    """``conv_id, depth, parent_conv_id, leaves, saved`` -> ``conv_id, depth`` with ``leaves`` and ``saved`` of the subtree."""
    spark = nodes.sparkSession
    run = workspace.new_run_dir(spark, "subtree_totals")
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-nodes.count() // shard_nodes))
    dealt = workspace.materialize(
        nodes.repartitionByRange(shards, *NODE).withColumn("shard", F.spark_partition_id()), f"{run}/nodes"
    )
    local = workspace.materialize(dealt.groupBy("shard").applyInPandas(shard_totals, TOTALS_SCHEMA), f"{run}/local")
    received = _received(local, run)
    whole = dealt.join(received, NODE, "left").select(
        *NODE, "parent_conv_id", "shard",
        (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
    )
    return whole.groupBy("shard").applyInPandas(shard_totals, TOTALS_SCHEMA).select(*NODE, "leaves", "saved")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix trie of ``turns`` (``conv_id, turn, role, text``), one row for each node.

    ``conversations`` may name further ids in ``conv_id``, for conversations without a turn; they belong to the root. Columns:
    ``conv_id`` (smallest member) and ``depth`` name the node, ``parent_conv_id`` its parent (null for the root),
    ``n_convs`` counts members, ``n_children`` and ``n_leaves`` nodes, ``saved_tokens`` the words that the subtree
    need not repeat, and ``ends_sha256`` is the SHA-256 of the comma-joined ids that end here. Nulls, ties and
    repeated rows: see ``number_turns``. Without any conversation the result is empty.
    """
    spark = turns.sparkSession
    run = workspace.new_run_dir(spark, "conversation_trie")
    paths = workspace.materialize(_paths(number_turns(turns)), f"{run}/paths")
    with_turns = paths.where(F.col("depth") == 1).select("conv_id", F.lit(False).alias("ends"))
    members = with_turns
    if conversations is not None:
        empty = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).dropna().distinct().join(
            with_turns, "conv_id", "left_anti"
        )
        members = members.union(empty.withColumn("ends", F.lit(True)))
    zero = F.lit(0).cast("long")
    root = members.select(
        "conv_id", zero.alias("depth"), zero.alias("key_1"), zero.alias("key_2"),
        F.lit(None).cast("long").alias("parent_1"), F.lit(None).cast("long").alias("parent_2"), zero.alias("words"), "ends",
    )
    steps = paths.unionByName(root)
    nodes = workspace.materialize(
        steps.groupBy(*KEY).agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"),
            F.max("parent_1").alias("parent_1"), F.max("parent_2").alias("parent_2"),
        ),
        f"{run}/nodes",
    )
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("key_1").alias("parent_1"), F.col("key_2").alias("parent_2"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_1").alias("key_1"), F.col("parent_2").alias("key_2")
    ).agg(F.count(F.lit(1)).alias("n_children"))
    linked = workspace.materialize(
        nodes.join(parents, ["depth", "parent_1", "parent_2"], "left")
        .join(children, KEY, "left")
        .join(_digests(steps.where("ends")), KEY, "left")
        .select(
            *NODE, "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
            ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        ),
        f"{run}/linked",
    )
    totals = subtree_totals(linked.select(*NODE, "parent_conv_id", (F.col("n_children") == 0).cast("long").alias("leaves"), "saved"))
    return linked.drop("saved").join(totals, NODE).select(
        *NODE, "parent_conv_id", "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), "ends_sha256",
    )
