"""The tree of conversation openings: a node for each distinct sequence of first turns.

It shows how much work a cache of shared prompts saves, and where conversations part.

Each turn becomes an id of eight bytes, the hash of its role and text, and a conversation
the string of its ids. Sorted ranges of these strings are dealt to tasks, so an opening that a third
of all conversations share spreads over many. Each task builds adaptive radix trees of
its conversations; a node stands at every eighth byte, also inside compressed paths.

Only the nodes on the paths to a tree's first and last conversation can occur in other trees as well. These
two paths of each tree meet in one last small step, which adds up what the trees hold of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelsieve.llm.radix_tree import Node, insert
from pixelsieve.session import ship_package, work_path

ID_BYTES = 8
#: Conversations in a tree.
TREE_SIZE = 1 << 16
#: What a row holds: a whole node, a part of a node that other trees share, where a conversation ends, or a part's new name.
NODE, PART, END, NAME = range(4)
ROW = ["kind", "conv_id", "depth", "parent_conv_id", "turn_id", "n_words", "n_convs", "n_children", "n_leaves", "saved_tokens"]
ROWS = "kind long, conv_id long, depth long, parent_conv_id long, turn_id long, n_words long, n_convs long, n_children long, " \
       "n_leaves long, saved_tokens long"
NODES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def _table(rows: list) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(ROW)
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ROW)


def tree_rows(conversations: list[tuple[int, bytes, list[int]]]) -> list[list]:
    """The nodes and ends of sorted conversations: each an id, the string of its turn ids, and the words of its turns."""
    root = Node(b"")
    for i, (_, path, _) in enumerate(conversations):
        insert(root, path, i)
    downward = [(root, -1, 0)]
    for node, _, end in downward:  # grows while it is read
        downward += [(kid, end, end + 1 + len(kid.path)) for kid in node.children()]
    rows: list[list] = []
    sums: dict[int, tuple] = {}
    for node, start, end in reversed(downward):
        below = [sums.pop(id(kid)) for kid in node.children()]
        members = len(node.ends) + sum(x[0] for x in below)
        conv = min([conversations[i][0] for i in node.ends] + [x[1] for x in below])
        first, last = min(node.ends[:1] + [x[2] for x in below]), max(node.ends[-1:] + [x[3] for x in below])
        children, leaves, saved = (sum(x[k] for x in below) for k in (4, 5, 6))
        orphans = [row for x in below for row in x[7]]
        for depth in range(end // ID_BYTES, start // ID_BYTES, -1):
            turn = conversations[first][1][(depth - 1) * ID_BYTES:depth * ID_BYTES] if depth else b""
            words = conversations[first][2][depth - 1] if depth else 0
            shared = first == 0 or last == len(conversations) - 1
            if not shared:
                leaves, saved = leaves or 1, saved + (members - 1) * words
            if depth * ID_BYTES == end:
                rows += [[END, conversations[i][0], depth, conv, *[None] * 6] for i in node.ends]
            for row in orphans:
                row[3] = conv
            row = [PART if shared else NODE, conv, depth, None, int.from_bytes(turn, "big", signed=True), words, members, children, leaves, saved]
            rows.append(row)
            orphans, children = [row], int(not shared)
            if shared:
                leaves = saved = 0
        sums[id(node)] = members, conv, first, last, children, leaves, saved, orphans
    return rows


def _grow_trees(tree_size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            held += zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "words")))
            while len(held) >= tree_size:
                yield _table(tree_rows(held[:tree_size]))
                held = held[tree_size:]
        if held:
            yield _table(tree_rows(held))
    return run


def _join_parts(table: pa.Table) -> pa.Table:
    """Add up the parts of shared nodes from the root down, then their subtrees from the leaves up."""
    parts = sorted(zip(*(table.column(c).to_pylist() for c in ROW)), key=lambda row: row[2])
    place: dict[tuple[int, int], int] = {}     # of a part, by its conversation and depth
    known: dict[tuple[int | None, int], int] = {}
    nodes: list[list] = []
    for _, conv, depth, parent, turn, words, *sums in parts:
        above = place[parent, depth - 1] if depth else None
        at = known.setdefault((above, turn), len(nodes))
        if at == len(nodes):
            nodes.append([conv, depth, above, words, 0, 0, 0, 0])
            if depth:
                nodes[above][5] += 1
        node = nodes[at]
        node[0] = min(node[0], conv)
        for k, x in enumerate(sums, 4):
            node[k] += x
        place[conv, depth] = at
    for node in reversed(nodes):
        node[6] = node[6] or 1
        node[7] += (node[4] - 1) * node[3]
        if node[2] is not None:
            nodes[node[2]][6] += node[6]
            nodes[node[2]][7] += node[7]
    rows = [[NODE, conv, depth, None if above is None else nodes[above][0], None, words, *sums]
            for conv, depth, above, words, *sums in nodes]
    rows += [[NAME, conv, depth, nodes[at][0], *[None] * 6] for (conv, depth), at in place.items()]
    return pa.Table.from_batches([_table(rows)])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      tree_size: int = TREE_SIZE) -> tuple[DataFrame, DataFrame]:
    """The nodes, and where each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name further ids in ``conv_id``, which
    have no turns. Turns go by ``turn``, null first, and ties by a hash of role and text. Null roles and texts
    count as empty, rows with a null ``conv_id`` take no part. Without conversations there are no nodes.

    A node is named by ``conv_id``, the smallest of the ``n_convs`` conversations that start with its turns, and ``depth``, the
    number of these turns. It has its parent's ``parent_conv_id`` (null for the root), ``n_children``, ``n_leaves``, the childless nodes
    of its subtree, itself included, and ``saved_tokens``: over its subtree, the words of each node's last turn times
    the conversations beyond the first. The ends have ``conv_id``, ``depth`` and the ``member`` that ends at that node.
    """
    spark = turns.sparkSession
    ship_package(spark)
    folder = work_path(spark, "conversation-trie")
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("id"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.unhex(F.array_join(F.transform("turns", lambda x: F.lpad(F.hex(x["id"]), 2 * ID_BYTES, "0")), "")).alias("path"),
        F.col("turns.words").alias("words")).write.parquet(f"{folder}/paths")
    spark.read.parquet(f"{folder}/paths").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id") \
        .mapInArrow(_grow_trees(tree_size), ROWS).write.parquet(f"{folder}/trees")
    trees = spark.read.parquet(f"{folder}/trees")
    # two conversations of each tree at most, so one task can hold them
    trees.where(F.col("kind") == PART).groupBy().applyInArrow(_join_parts, ROWS).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    names = shared.where(F.col("kind") == NAME).select(F.col("conv_id").alias("old"), F.col("depth").alias("at"), F.col("parent_conv_id").alias("new"))
    named = lambda rows, at: rows.join(names, (F.col("parent_conv_id") == F.col("old")) & (at == F.col("at")), "left") \
        .withColumn("parent_conv_id", F.coalesce("new", "parent_conv_id"))
    nodes = named(trees.where(F.col("kind") == NODE), F.col("depth") - 1).select(NODES) \
        .unionAll(shared.where(F.col("kind") == NODE).select(NODES))
    ends = named(trees.where(F.col("kind") == END).withColumnRenamed("conv_id", "member"), F.col("depth")) \
        .select(F.col("parent_conv_id").alias("conv_id"), "depth", "member")
    return nodes, ends


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of sorted members, node by node; only one digest is held, however many members a node has."""
    now, digest = None, None
    done = lambda: pa.RecordBatch.from_pylist([{"conv_id": now[0], "depth": now[1], "ends_sha256": digest.hexdigest()}])
    for batch in batches:
        for conv, depth, member in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "member"))):
            if now == (conv, depth):
                digest.update(b",%d" % member)
                continue
            if now:
                yield done()
            now, digest = (conv, depth), hashlib.sha256(b"%d" % member)
    if now:
        yield done()


def ends_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """The nodes with ``ends_sha256``, the digest of the ids that end there, in order and joined by commas."""
    digests = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member") \
        .mapInArrow(_digest, "conv_id long, depth long, ends_sha256 string")
    return nodes.join(digests, ["conv_id", "depth"], "left") \
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)))
