"""A prefix trie of conversations, built by halving their depth.

Conversations that begin alike share the nodes of their common turns.  The
recursion is that of a van Emde Boas layout: sequences are cut at half their
depth, each distinct upper half gets a name, and the lower halves form one
forest under each name.  All upper and lower parts of one height are then cut
in the same pass, down to single turns, which are the nodes.  A part that many
conversations share is kept once, with their number.  Totals of subtrees are
grafted upward over the same cuts, so the number of passes grows with the
logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.stored import Workspace

WORD = r"[^\x20\x09-\x0D]+"
ROOT = b""  # the root's name


def _digest(value: Column) -> Column:
    """The first 128 bits of a hash."""
    return F.unhex(F.substring(F.sha2(value.cast("binary"), 256), 1, 32))


def _name(first: str, second: str) -> Column:
    """A name for two names in a row, of which the second may be NULL."""
    return _digest(F.concat_ws("", F.hex(first), F.hex(second)))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``turns (conv_id, turn, role, text, ...)`` with ``place``, from 0 in each conversation.

    Order is by ``turn``, NULL first, then role and text.  Missing roles and
    texts become empty, and rows without ``conv_id`` are left out.
    """
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", blank("role"), blank("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return rows.withColumn("place", F.row_number().over(order) - 1)


def _halves(rows: DataFrame, space: Workspace) -> tuple[DataFrame, list[DataFrame]]:
    """The name of every conversation's turns ``(conv_id, item)``, and for each height the halves of its parts.

    Names of neighbouring parts are joined pairwise until one is left.
    """
    heights = []
    while rows.where("place > 0").limit(1).count():
        side = lambda odd: F.max(F.when(F.col("place") % 2 == odd, F.col("item")))
        pairs = rows.groupBy("conv_id", F.shiftright("place", 1).alias("place")).agg(side(0).alias("upper"), side(1).alias("lower"))
        pairs = space.save(pairs.withColumn("item", _name("upper", "lower")), "pairs")
        heights.append(space.save(pairs.select("item", "upper", "lower").distinct(), "halves"))
        rows = pairs.select("conv_id", "place", "item")
    return rows.select("conv_id", "item"), heights


def _cut(parts: DataFrame, halves: DataFrame, height: int) -> DataFrame:
    """Cut ``parts`` in two: the upper halves stay at their root, the lower ones get the end of the upper as theirs.

    A part's ``name`` is that of the node at its end.
    """
    whole = parts.join(halves, "item").withColumn("cut", _name("root", "upper"))
    last = F.col("lower").isNull()
    ending = F.when(last, F.col("ending")).alias("ending")
    upper = F.struct("root", F.col("cut").alias("name"), "depth", F.col("upper").alias("item"), ending)
    lower = F.struct(F.col("cut").alias("root"), "name", (F.col("depth") + height).alias("depth"), F.col("lower").alias("item"), "ending")
    both = whole.select("conv_id", "n_convs", F.explode(F.array_compact(F.array(upper, F.when(~last, lower)))).alias("part"))
    return _merged(both.select("part.*", "conv_id", "n_convs"))


def _merged(parts: DataFrame) -> DataFrame:
    """Equal parts under one root as one row; ``ending`` names the conversations that end in it, if any."""
    return parts.groupBy("root", "item").agg(
        F.first("name").alias("name"),
        F.first("depth").alias("depth"),
        F.max("ending").alias("ending"),
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
    )


def _graft(nodes: DataFrame, values: list[str], space: Workspace) -> DataFrame:
    """``nodes (name, parent, depth, *values)`` with each value summed over the node's subtree.

    Going up, a node at every second, fourth, eighth ... depth takes in the
    part of its subtree down to the next such depth.  Coming back, the nodes
    between them add the finished totals of those below.
    """
    sums = [F.sum(v).alias(f"{v}_below") for v in values]
    added = [(F.col(v) + F.coalesce(F.col(f"{v}_below"), F.lit(0))).alias(v) for v in values]
    take = lambda upper, lower: upper.join(lower.groupBy(F.col("above").alias("name")).agg(*sums), "name", "left").select(
        "name", "above", "depth", *added
    )
    step, steps = 1, []
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    level = nodes.select("name", F.col("parent").alias("above"), "depth", *values)
    while step <= deepest:
        even = F.col("depth") % (2 * step) == 0
        between = level.where(~even)
        steps.append((level, step))
        links = between.select(F.col("name").alias("above"), F.col("above").alias("next"))
        merged = take(level.where(even), between)
        level = merged.join(links, "above", "left").select("name", F.col("next").alias("above"), "depth", *values)
        level = space.save(level, "grafted")
        step *= 2
    done = level.select("name", *values)
    for level, step in reversed(steps):
        even = F.col("depth") % (2 * step) == 0
        finished = level.where(even).drop(*values).join(done, "name")
        done = space.save(done.unionByName(take(level.where(~even), finished).select("name", *values)), "totals")
    return nodes.drop(*values).join(done, "name")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes and ends of the trie of ``turns (conv_id, turn, role, text, ...)``.

    A node stands for a distinct sequence of first turns.  Nodes are ``(name,
    parent, depth, conv_id, n_convs, n_children, n_leaves, saved_tokens)``:
    ``conv_id`` is the smallest one that begins so and ``n_convs`` their
    number; ``n_leaves`` counts the childless nodes of the subtree and
    ``saved_tokens`` the words that need not be read again if its turns are
    processed once.  Ends are ``(conv_id, name)``, the last node of each
    conversation.  The root has depth 0, no parent, and is there if any
    conversation is.

    ``conversations (conv_id)`` adds those without turns.  Turns are ordered
    and NULL values treated as in ``numbered_turns``; repeated rows are turns
    of their own.
    """
    space = Workspace(turns.sparkSession, "trie")
    rows = numbered_turns(turns).select(
        "conv_id",
        "place",
        _digest(F.concat(F.length("role"), F.lit(":"), "role", "text")).alias("item"),
        F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("words"),
    )
    rows = space.save(rows, "turns")
    words = rows.select("item", "words").distinct()
    whole, heights = _halves(rows.select("conv_id", "place", "item"), space)
    if conversations is not None:
        others = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
        whole = whole.unionByName(others.join(whole, "conv_id", "left_anti").withColumn("item", F.lit(ROOT)))
    whole = space.save(whole, "conversations")
    parts = _merged(
        whole.where(F.col("item") != ROOT).select(
            F.lit(ROOT).alias("root"),
            F.col("item").alias("name"),
            F.lit(1).alias("depth"),
            "item",
            F.col("item").alias("ending"),
            "conv_id",
            F.lit(1).alias("n_convs"),
        )
    )
    for height in reversed(range(len(heights))):
        parts = space.save(_cut(parts, heights[height], 1 << height), "parts")
    saved = ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")
    below = parts.join(words, "item").select("name", F.col("root").alias("parent"), "depth", "ending", "conv_id", "n_convs", saved)
    root = whole.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.withColumns({"name": F.lit(ROOT), "depth": F.lit(0), "ending": F.lit(ROOT), "saved_tokens": F.lit(0)})
    nodes = space.save(below.unionByName(root, allowMissingColumns=True), "nodes")

    family = nodes.groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(family, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = nodes.withColumn("n_leaves", (F.col("n_children") == 0).cast("bigint"))
    nodes = _graft(space.save(nodes, "families"), ["n_leaves", "saved_tokens"], space)
    ends = whole.join(nodes.select(F.col("ending").alias("item"), "name"), "item").select("conv_id", "name")
    columns = ["name", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return nodes.select(columns), ends


def joined_ids(ends: DataFrame) -> DataFrame:
    """``(name, ids_sha256)``: a digest of the comma-joined ascending ``conv_id`` of each name in ``ends``.

    The ids pass through their task in order and are never held together, so
    a name may have any number of them.
    """

    def run(batches) -> Iterator[pa.RecordBatch]:
        name, digest = None, None
        for batch in batches:
            names, ids = batch.column("name").to_pylist(), batch.column("conv_id").to_pylist()
            done = []
            for own, group in itertools.groupby(zip(names, ids), key=lambda row: row[0]):
                text = ",".join(str(conv_id) for _, conv_id in group).encode()
                if own == name:
                    digest.update(b"," + text)
                    continue
                if digest:
                    done.append((name, digest.hexdigest()))
                name, digest = own, hashlib.sha256(text)
            yield _digest_rows(done)
        if digest:
            yield _digest_rows([(name, digest.hexdigest())])

    ordered = ends.select("name", "conv_id").repartition("name").sortWithinPartitions("name", "conv_id")
    return ordered.mapInArrow(run, "name binary, ids_sha256 string")


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    names, digests = [row[0] for row in rows], [row[1] for row in rows]
    return pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(digests, pa.string())], ["name", "ids_sha256"])
