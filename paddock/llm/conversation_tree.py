"""The tree of conversation prefixes: which turns conversations share, and what sharing saves.

A node stands for the first turns of some conversations, word for word. Serving or
training on each node once, and not once a conversation, saves the tokens of its last
turn as often as it is repeated; totals per subtree show where that pays.

Totals travel up the tree by time-forward processing. Conversations are dealt into
shards by ranges of ids, each with the whole paths of its conversations. A shard's nodes
are sorted deepest first, and a priority queue holds what children have sent to parents
that are yet to come. A node counts only in the shard of its first conversation, so the
last step, across shards, adds up what each of them found for the nodes they share. No
subtree, however large, has to fit one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import shared_dir

#: A node is named by its depth and two hashes of its turns; the root by zeros.
NODE = ["depth", "k1", "k2"]
PARENT = ["parent_depth", "p1", "p2"]
#: Rows of a shard; its queue holds no more messages than that.
SHARD_ROWS = 500_000
#: Ids travel to their node's fingerprint in blocks of about so many characters.
BLOCK_CHARS = 50_000


def _paths(turns: DataFrame) -> DataFrame:
    """One row per turn: its conversation, the node it leads to, that node's parent, and its text's size."""
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = turns.select(
        "conv", F.row_number().over(order).cast("bigint").alias("depth"), F.lead(F.lit(False), 1, True).over(order).alias("ends"), "role", "text"
    )
    own = {"k1": F.xxhash64("depth", "role", "text"), "k2": F.xxhash64("text", "role", "depth")}
    sized = placed.select("conv", "depth", "ends", F.length("text").cast("bigint").alias("size"), *[h.alias(f"own_{k}") for k, h in own.items()])
    # Hashes that know their turn's place can be combined in any order and still tell sequences apart.
    so_far = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    hashed = sized.select("*", *[F.bit_xor(f"own_{k}").over(so_far).alias(k) for k in own])
    parent = [F.col(k).bitwiseXOR(F.col(f"own_{k}")).alias(p) for k, p in (("k1", "p1"), ("k2", "p2"))]
    return hashed.select("conv", "ends", "size", *NODE, (F.col("depth") - 1).alias("parent_depth"), *parent)


def _totals_of_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the subtrees that a shard sees, from its nodes in the order deepest first, then by hashes."""
    queue: list[tuple[int, int, int, int, int]] = []  # what children sent: -depth and hashes of the parent, leaves, saved
    node, parent, leaves, saved = None, None, 0, 0
    found: list[tuple[int, int, int, int, int]] = []

    def finish() -> None:
        nonlocal leaves, saved
        while queue and queue[0][:3] == node:
            *_, more_leaves, more_saved = heappop(queue)
            leaves, saved = leaves + more_leaves, saved + more_saved
        found.append((-node[0], node[1], node[2], leaves, saved))
        if parent:
            heappush(queue, (*parent, leaves, saved))
        leaves = saved = 0

    def rows() -> pa.RecordBatch:
        columns = list(zip(*found)) if found else [[]] * 5
        found.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [*NODE, "leaves", "saved"])

    for batch in batches:
        for depth, k1, k2, up, p1, p2, own_leaves, own_saved in zip(*[c.to_pylist() for c in batch.columns]):
            if node != (-depth, k1, k2):
                if node:
                    finish()
                node, parent = (-depth, k1, k2), (-up, p1, p2)
            leaves, saved = leaves + own_leaves, saved + own_saved
        yield rows()
    if node:
        finish()
        node, parent = (0, 0, 0), None
        finish()
    yield rows()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids in the order of nodes and ids, as comma-joined blocks with their first id."""
    node, ids, size, out = None, [], 0, []
    for batch in batches:
        for *key, conv, name in zip(*[c.to_pylist() for c in batch.columns]):
            if key != node or size > BLOCK_CHARS:
                if ids:
                    out.append((*node, first, ",".join(ids)))
                node, first, ids, size = key, conv, [], 0
            ids.append(name)
            size += len(name) + 1
        yield _block_rows(out, batch.schema)
        out = []
    if ids:
        yield _block_rows([(*node, first, ",".join(ids))], batch.schema)


def _block_rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's blocks, which come in order."""
    node, digest, out = None, None, []

    def rows() -> pa.RecordBatch:
        columns = list(zip(*out)) if out else [[]] * 4
        out.clear()
        kinds = [pa.int64()] * 3 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*NODE, "ends_sha256"])

    for batch in batches:
        for *key, ids in zip(*[c.to_pylist() for c in batch.columns]):
            if key == node:
                digest.update(b",")
            else:
                if node:
                    out.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield rows()
    if node:
        out.append((*node, digest.hexdigest()))
    yield rows()


def _ends(paths: DataFrame, turnless: DataFrame) -> DataFrame:
    """Per node at which conversations end: a fingerprint of their ids in order."""
    zeros = [F.lit(0).cast("bigint").alias(k) for k in NODE]
    ends = paths.where("ends").select(*NODE, "conv").union(turnless.select(*zeros, "conv"))
    ends = ends.select("*", F.col("conv").cast("string").alias("ids"))
    kind = ends.schema["conv"].dataType.simpleString()
    node = ", ".join(f"{k} bigint" for k in NODE)
    blocks = ends.repartitionByRange(*NODE, "conv").sortWithinPartitions(*NODE, "conv").mapInArrow(_blocks, f"{node}, conv {kind}, ids string")
    ordered = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "conv").select(*NODE, "ids")
    return ordered.mapInArrow(_fingerprints, f"{node}, ends_sha256 string")


def _with_parent(nodes: DataFrame, count: int) -> DataFrame:
    """``nodes`` with ``parent_conv_id``.

    Fewer than a thousand parents have over a thousandth of all nodes as children;
    these are looked up in a broadcast table, so that no task gets all children of one.
    """
    parents = nodes.select(*[F.col(k).alias(p) for k, p in zip(NODE, PARENT)], F.col("conv_id").alias("parent_conv_id"), "n_children")
    large = F.col("n_children") > max(1000, count // 1000)
    hot = F.broadcast(parents.where(large).drop("n_children"))
    rest = nodes.join(hot, PARENT, "left_anti").join(parents.where(~large).drop("n_children"), PARENT, "left")
    return nodes.join(hot, PARENT).unionByName(rest)


def prefix_tree(
    turns: DataFrame, conversations: DataFrame | None = None,
    id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text",
) -> DataFrame:
    """One row per different prefix of the conversations, the empty one (``depth`` 0) included.

    ``conv_id`` is the smallest conversation that starts with the prefix, and with
    ``depth`` names the row; ``parent_conv_id`` is that of the prefix one turn
    shorter. ``n_convs`` counts the conversations that start so, ``n_children`` the
    prefixes one turn longer, and ``n_leaves`` those in the subtree that nothing
    continues. ``saved_tokens`` sums over the subtree the characters of each
    prefix's last turn, times the conversations that repeat it. ``ends_sha256``
    stands for the conversations that end here: the hash of their ids in order,
    joined by commas.

    Turns are ordered by ``turn`` (null first), then role and text; null roles and
    texts are empty ones, and a repeated row is another turn. ``conversations`` may
    name ids without turns. Rows without an id don't count, other columns are
    ignored, and no conversations give no rows. A conversation is ordered within one task.
    """
    shared_dir(turns.sparkSession)
    empty = lambda name: F.coalesce(F.col(name), F.lit(""))
    known: Column = F.col(id_column).isNotNull()
    rows = turns.where(known).select(
        F.col(id_column).alias("conv"), F.col(turn_column).alias("turn"), empty(role_column).alias("role"), empty(text_column).alias("text")
    )
    paths = _paths(rows).checkpoint()
    with_turns = paths.where("depth = 1").select("conv")
    named = with_turns if conversations is None else conversations.where(known).select(F.col(id_column).alias("conv")).distinct()
    turnless = named.join(with_turns, "conv", "left_anti").checkpoint()

    zeros = [F.lit(0).cast("bigint").alias(k) for k in NODE]
    up = [F.max(p).alias(p) for p in PARENT]
    nodes = paths.groupBy(NODE).agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").alias("size"), *up)
    everyone = with_turns.union(turnless).agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = everyone.select(*zeros, "conv_id", "n_convs", F.lit(0).cast("bigint").alias("size"), *[F.lit(None).cast("bigint").alias(p) for p in PARENT])
    nodes = nodes.union(root).checkpoint()
    children = nodes.where("depth > 0").groupBy(*[F.col(p).alias(k) for k, p in zip(NODE, PARENT)]).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("bigint"))).checkpoint()

    none = F.lit(0).cast("bigint")
    steps = paths.select("conv", *NODE, *PARENT, none.alias("leaves"), none.alias("saved"))
    own = nodes.where("depth > 0").select(
        F.col("conv_id").alias("conv"), *NODE, *PARENT, (F.col("n_children") == 0).cast("bigint").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    )
    count = paths.count()
    shards = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * count // SHARD_ROWS + 1)
    dealt = steps.union(own).repartitionByRange(shards, "conv").sortWithinPartitions(F.desc("depth"), "k1", "k2").drop("conv")
    found = dealt.mapInArrow(_totals_of_shard, ", ".join(f"{k} bigint" for k in [*NODE, "leaves", "saved"]))
    totals = found.groupBy(NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    whole = _with_parent(nodes, count).join(totals, NODE, "left").join(_ends(paths, turnless), NODE, "left")
    return whole.select(
        F.col("conv_id").alias(id_column), "depth", F.col("parent_conv_id"), "n_convs", "n_children",
        F.coalesce("n_leaves", F.lit(1)).cast("bigint").alias("n_leaves"), F.coalesce("saved_tokens", none).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
