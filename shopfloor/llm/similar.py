"""Similarity join of documents on word shingles, by partition-enumeration signatures.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  Sets of similar size that are that similar differ in at most ``k``
shingles.  Dealing the shingle domain into more than ``k`` partitions leaves
at least one partition in which both sets hold exactly the same shingles, so
the pair shares the signature made of that partition and its content.  Every
such partition is enumerated as a signature, and no qualifying pair is missed;
candidates are then compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.components import connected_components
from shopfloor.llm.stored import Workspace
from shopfloor.llm.textbytes import blocks, mix, shingle_sets

# Each size band reaches this many times its lower end.  Wider bands put fewer
# sets into two bands; narrower ones allow fewer differences.
BAND_RATIO = 1.4

# Neighbourhoods of at most so many nodes and differences are compared in one task each.
FEW_NODES, FEW_DIFFERENCES = 512, 1 << 20


@lru_cache(maxsize=None)
def _bands(percent: int, reach: int) -> list[tuple[int, int, int, int]]:
    """Bands ``(low, high, differences, partitions)`` of set sizes up to at least ``reach``."""
    out, low = [], 1
    while not out or out[-1][1] < reach:
        high = max(low, int(low * BAND_RATIO))
        # The smaller set of a pair lies in the band, the larger may exceed it.
        largest = high * 100 // percent
        differences = (100 - percent) * (high + largest) // (100 + percent)
        spare, parts = 0, differences + 1
        if differences:
            # Empty partitions agree between unrelated sets and are no use as
            # signatures; spare partitions make up for the expected ones.
            spare = 4 + math.ceil(1.5 * parts * math.exp(-low / parts))
        out.append((low, high, differences, parts + spare))
        low = high + 1
    return out


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one sorted set of shingle hashes.

    For every size band whose pairs the set can belong to: one signature for
    each partition of the shingle domain in which the set has members.  A set
    with too few filled partitions to guarantee a shared one is dealt again by
    another hash; after three such deals, which chance does not bring about,
    it gets a signature common to all such sets.
    """
    size = len(shingles)
    if not size:
        return np.zeros(0, np.uint64)
    out = []
    bands = _bands(percent, 1 << max(4, size.bit_length()))
    for number, (low, high, differences, parts) in enumerate(bands):
        if high * 100 // percent < size:
            continue
        if low > size:
            break
        for deal in range(3):
            tag = np.uint64(number * 4 + deal + 1)
            members = shingles if not deal else np.sort(mix(shingles + tag))
            part = ((members >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            firsts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            content = np.add.reduceat(mix(members + np.uint64(1)), firsts)
            out.append(mix(content ^ mix(part[firsts] * np.uint64(1 << 20) + tag)))
            if len(firsts) > differences:
                break
        else:
            out.append(mix(np.array([number * 4 + 4], np.uint64)))
    return np.concatenate(out)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _profile(words: int):
    def run(batches) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            sets = list(shingle_sets(block, words))
            yield pa.RecordBatch.from_arrays(
                [
                    block.rows.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    _signed(np.array([s.sum() for s in sets], np.uint64)),
                    _signed(np.array([mix(s).sum() for s in sets], np.uint64)),
                ],
                ["doc_id", "n_shingles", "sum_a", "sum_b"],
            )

    return run


def _signature_rows(words: int, percent: int):
    def run(batches) -> Iterator[pa.RecordBatch]:
        seen = set()  # repeated sets count once in a task, so large groups of copies shrink here
        for block in blocks(batches, "text"):
            ids, sigs = [], []
            for doc_id, s in zip(block.rows.column("doc_id").to_pylist(), shingle_sets(block, words)):
                key = (len(s), int(s.sum()), int(s[0]) if len(s) else 0)
                if doc_id is None or key in seen:
                    continue
                seen.add(key)
                own = signatures(s, percent)
                sigs.append(own)
                ids.append(np.full(len(own), doc_id, np.int64))
            if ids:
                yield pa.RecordBatch.from_arrays([_signed(np.concatenate(sigs)), pa.array(np.concatenate(ids))], ["sig", "doc_id"])

    return run


def _differences(words: int):
    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                hubs = (s for b in blocks([part], "hub_text") for s in shingle_sets(b, words))
                nodes = (s for b in blocks([part], "text") for s in shingle_sets(b, words))
                sizes, found = [], []
                for hub, node, several in zip(hubs, nodes, part.column("several").to_pylist()):
                    new, lost = (np.setdiff1d(x, y, assume_unique=True) for x, y in ((node, hub), (hub, node)))
                    sizes.append((len(hub), len(node), len(new) + len(lost)))
                    if not several:
                        found.append(None)
                        continue
                    # 31 bits of each hash; what the hub lacks is marked by the sign, and so sorts first.
                    found.append(np.concatenate(((new >> np.uint64(33)).astype(np.int32) | np.int32(-(2**31)), (lost >> np.uint64(33)).astype(np.int32))))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("hub"),
                        part.column("node"),
                        *[pa.array([s[k] for s in sizes], pa.int64()) for k in (0, 1, 2)],
                        pa.array(found, pa.list_(pa.int32())),
                    ],
                    ["hub", "node", "hub_size", "size", "distance", "diff"],
                )

    return run


def _close_nodes(percent: int):
    """Links that connect the nodes of one small neighbourhood as all links between them would."""

    def run(table: pa.Table) -> pa.Table:
        node, size = (table.column(name).to_numpy() for name in ("node", "size"))
        diff = table.column("diff").combine_chunks()
        counts = np.diff(diff.offsets.to_numpy())
        _, item, times = np.unique(diff.flatten().to_numpy(), return_inverse=True, return_counts=True)
        # What only one node differs in counts for no pair.
        common = times[item] > 1
        column, row = (np.cumsum(times > 1) - 1)[item[common]], np.repeat(np.arange(len(node)), counts)[common]
        order = np.argsort(column)
        column, row = column[order], row[order]
        shared = np.zeros((len(node), len(node)), np.float32)
        width = (1 << 21) // len(node)
        for start in range(0, int((times > 1).sum()), width):
            own = slice(*np.searchsorted(column, [start, start + width]))
            held = np.zeros((len(node), min(width, column[-1] + 1 - start)), np.float32)
            held[row[own], column[own] - start] = 1
            shared += held @ held.T
        slack = (100 + percent) * counts - (100 - percent) * size
        linked = slack[:, None] + slack <= 2 * (100 + percent) * shared.astype(np.int64)
        np.fill_diagonal(linked, True)
        root, before = np.arange(len(node)), None
        while not np.array_equal(root, before):
            root, before = np.where(linked, root, len(node)).min(1), root
        other = root != np.arange(len(node))
        return pa.table({"a": node[other], "b": node[root[other]]})

    return run


def _links(pairs: DataFrame, texts: DataFrame, words: int, percent: int, space: Workspace) -> DataFrame:
    """``(a, b)``: links that connect all nodes of each hub's neighbourhood that any links would.

    ``pairs (hub, node)`` names the nodes around each hub.  Each is compared
    with its hub, which settles every neighbourhood of one node and all whose
    nodes link with their hub.  Two nodes differ in what only one of them
    differs in from the hub, so of a small neighbourhood all pairs are compared
    by these differences.  In large ones every node is kept as its
    difference from a centre, at first the hub, then corrected by what most of
    the neighbourhood differs in.  The distance of two nodes is at most the
    sum of their differences, so the node closest to the centre links with
    every node that is near enough by this sum, and stands for all pairs of
    them.  The others link with a node only if they share many differences, so
    some that few nodes have are among them, and these are looked up.

    Differences are kept as 31-bit hashes.  Two of a pair's few hundred agree
    by chance in about one pair of 50,000, which changes the outcome only if
    the pair lies exactly at the threshold.
    """
    rows = (
        pairs.join(pairs.groupBy("hub").agg((F.count("*") > 1).alias("several")), "hub")
        .join(texts.select(F.col("doc_id").alias("node"), "text"), "node")
        .join(texts.select(F.col("doc_id").alias("hub"), F.col("text").alias("hub_text")), "hub")
        .select("hub", "node", "several", "hub_text", "text")
        .mapInArrow(
            _differences(words), "hub bigint, node bigint, hub_size bigint, size bigint, distance bigint, diff array<int>"
        )
    )
    rows = space.save(rows, "differences")
    similar = (100 + percent) * F.col("distance") <= (100 - percent) * (F.col("size") + F.col("hub_size"))
    with_hub = rows.where(similar).select(F.col("hub").alias("a"), F.col("node").alias("b"))
    small = (F.count("*") <= FEW_NODES) & (F.sum(F.size("diff")) <= FEW_DIFFERENCES)
    unsettled = F.max(~similar & F.col("diff").isNotNull())
    # A short list whose size is known is sent to the differences, so that these need not move to it.
    hubs = space.save(
        rows.groupBy("hub").agg(unsettled.alias("unsettled"), small.alias("small")).where("unsettled").select("hub", "small"),
        "neighbourhoods",
    )
    close = (
        rows.join(hubs.where("small").select("hub"), "hub", "left_semi")
        .select("hub", "node", "size", "diff")
        .groupBy("hub")
        .applyInArrow(_close_nodes(percent), "a bigint, b bigint")
    )
    with_hub = space.save(with_hub.union(close), "near-links")
    large = hubs.where("NOT small").select("hub")
    if large.isEmpty():
        return with_hub
    rows = rows.join(large, "hub", "left_semi")
    none = F.array().cast("array<int>").alias("diff")
    rows = rows.select("hub", "node", "size", "diff").union(
        rows.select("hub", F.col("hub").alias("node"), F.col("hub_size").alias("size"), none).distinct()
    )
    members = rows.groupBy("hub").agg(F.count("*").alias("n"))
    usual = (
        rows.select("hub", F.explode("diff").alias("item"))
        .groupBy("hub", "item")
        .agg(F.count("*").alias("times"))
        .join(members, "hub")
        .where("2 * times > n")
        .groupBy("hub")
        .agg(F.collect_list("item").alias("usual"))
    )
    usual = F.coalesce("usual", F.array().cast("array<int>")), usual
    # Against the centre, what a node has and the centre lacks keeps the sign, and what it lacks has none.
    turned = F.transform(F.array_except(usual[0], "diff"), lambda x: x.bitwiseXOR(F.lit(-(2**31))))
    diff = F.array_sort(F.concat(F.array_except("diff", usual[0]), turned))
    # Two nodes link when the sum of their slacks, less what they share, is not above 0.
    slack = (100 + percent) * F.size("diff") - (100 - percent) * F.col("size")
    rows = rows.join(usual[1], "hub", "left").select("hub", "node", "size", diff.alias("diff")).withColumn("slack", slack)
    rows = space.save(rows, "centred-differences")
    closest = rows.groupBy("hub").agg(F.min(F.struct("slack", "node")).alias("best"))
    near = F.col("slack") + F.col("best.slack") <= 0
    placed = rows.join(closest, "hub").withColumn("near", near)
    direct = placed.where(F.col("near") & (F.col("node") != F.col("best.node"))).select(
        F.col("best.node").alias("a"), F.col("node").alias("b")
    )

    # The differences that a node has in common with others, rarest first.
    items = rows.select("hub", "node", F.explode("diff").alias("item"))
    common = (
        items.withColumn("times", F.count("*").over(Window.partitionBy("hub", "item")))
        .where("times > 1")
        .groupBy("hub", "node")
        .agg(F.array_sort(F.collect_list(F.struct("times", "item"))).alias("common"))
    )
    # A partner shares at least ``fewest`` differences, so one of them comes before the last ``fewest - 1`` of both nodes.
    fewest = F.greatest(
        F.lit(1),
        F.size("diff") - F.floor((100 - percent) * F.col("size") / percent),
        F.ceil((F.col("slack") + F.col("best.slack")) / (2 * (100 + percent))),
    )
    first = F.slice("common.item", F.lit(1), F.greatest(F.lit(0), F.size("common") - fewest + 1).cast("int"))
    placed = placed.join(common, ["hub", "node"]).select(
        "hub", "node", "near", "slack", F.size("common").alias("shared"), F.posexplode(first).alias("place", "item")
    )
    placed = space.save(placed, "rare-differences")
    side = lambda name: placed.select(
        "hub",
        "item",
        F.col("node").alias(name),
        F.col("near").alias(f"near_{name}"),
        F.col("slack").alias(f"slack_{name}"),
        (F.col("shared") - F.col("place")).alias(f"left_{name}"),
    )
    # From the first difference that two nodes share, no more can follow than either has left.
    enough = F.col("slack_a") + F.col("slack_b") <= 2 * (100 + percent) * F.least("left_a", "left_b")
    once = ~F.col("near_a") & (F.col("near_b") | (F.col("a") < F.col("b")))
    shared = side("a").join(side("b"), ["hub", "item"]).where(once & enough).select("hub", "a", "b").distinct()
    one = rows.select("hub", F.col("node").alias("a"), F.col("diff").alias("diff_a"), F.col("slack").alias("slack_a"))
    other = rows.select("hub", F.col("node").alias("b"), F.col("diff").alias("diff_b"), F.col("slack").alias("slack_b"))
    overlap = F.size(F.array_intersect("diff_a", "diff_b"))
    checked = shared.join(one, ["hub", "a"]).join(other, ["hub", "b"])
    found = checked.where(F.col("slack_a") + F.col("slack_b") <= 2 * (100 + percent) * overlap).select("a", "b")
    return with_hub.union(direct).union(found)


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs (doc_id, text, ...)``.

    Documents link when ``100 * shared shingles >= percent * all their
    shingles``; ``component_id`` is the smallest ``doc_id`` reachable by links.
    NULL and empty texts have no shingles and link with nothing.  Repeated
    rows stay repeated, rows that share a ``doc_id`` are one document with
    several texts, and a row without ``doc_id`` gets no component.  Other
    columns are not read.

    Equal sets are one node.  The nodes that share a signature are compared
    with the first of them only, and from these comparisons follows which of
    the others link; so a large group of near copies costs one comparison for
    each member, not one for each pair.
    """
    space = Workspace(docs.sparkSession, "similar-documents")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profile = space.save(
        rows.mapInArrow(_profile(words), "doc_id bigint, n_shingles bigint, sum_a bigint, sum_b bigint"), "profile"
    )
    classes = profile.where("n_shingles > 0").groupBy("n_shingles", "sum_a", "sum_b").agg(F.min("doc_id").alias("node"))
    profile = space.save(
        profile.join(classes, ["n_shingles", "sum_a", "sum_b"], "left").select("doc_id", "n_shingles", "node"), "nodes"
    )

    group = Window.partitionBy("sig")
    shared = (
        rows.mapInArrow(_signature_rows(words, percent), "sig bigint, doc_id bigint")
        .withColumns({"low": F.min("doc_id").over(group), "high": F.max("doc_id").over(group)})
        .where("low < high")
        .select("sig", "doc_id")
    )
    nodes = profile.where("node IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "node").distinct()
    pairs = (
        shared.join(nodes, "doc_id")
        .select("sig", "node")
        .repartition("sig")
        .withColumn("hub", F.min("node").over(group))
        .where("hub <> node")
        .select("hub", "node")
        .distinct()
    )
    pairs = space.save(pairs, "pairs")
    involved = space.save(pairs.select(F.explode(F.array("hub", "node")).alias("doc_id")).distinct(), "involved")
    texts = space.save(rows.join(involved, "doc_id", "left_semi"), "texts")
    roots = connected_components(_links(pairs, texts, words, percent, space), space)
    return profile.join(roots, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "node", "doc_id").alias("component_id")
    )


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of linked documents, the one with the smallest ``doc_id``.

    Documents without shingles or without ``doc_id`` stay, and of rows that
    share the smallest ``doc_id`` all stay.  Columns stay as they are.
    """
    groups = similar_documents(docs, words, percent)
    copies = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
