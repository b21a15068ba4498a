"""Linking of similar items inside groups, and connected components of links."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.sources.storage import cut_lineage

#: link(payloads) returns a function (i, others) -> which of `others` are linked with i.
Linker = Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]
#: Items of a large group that all its blocks are compared with.
HUBS = 8


def _roots(payloads: list[bytes], link: Linker) -> np.ndarray:
    """For each item the first item of its component, visiting every item once."""
    linked, root = link(payloads), np.arange(len(payloads))
    rest = root.copy()
    while rest.size:
        first, rest = rest[0], rest[1:]
        queue = [first]
        while queue and rest.size:
            found = linked(queue.pop(), rest)
            root[rest[found]] = first
            queue.extend(rest[found])
            rest = rest[~found]
    return root


def _sides(large: DataFrame, hubs: DataFrame, found: DataFrame, block_weight: int) -> DataFrame:
    """Tasks that compare whoever is not connected with the main hub of a large group with all others in it."""
    held = (large.select("grp", "node").join(found.select(F.col("a").alias("node"), F.col("b").alias("hub")), "node")
            .join(hubs.select("grp", F.col("node").alias("hub")), ["grp", "hub"])
            .unionByName(hubs.select("grp", F.col("node").alias("hub"), "node")))
    main = (held.groupBy("grp", "hub").agg(F.count("*").alias("n"))
            .groupBy("grp").agg(F.max_by("hub", F.struct("n", "hub")).alias("hub")))
    settled = held.join(main, ["grp", "hub"]).select("grp", "node", F.lit(True).alias("settled")).distinct()
    split = cut_lineage(large.join(settled, ["grp", "node"], "left").withColumn("settled", F.coalesce("settled", F.lit(False))))

    def blocks(side):
        return F.ceil(F.coalesce(F.sum(F.when(side, F.col("weight"))), F.lit(0)) / block_weight).cast("int")

    counts = split.groupBy("grp").agg(blocks(~F.col("settled")).alias("apart"), blocks(F.col("settled")).alias("together")).where("apart > 0")
    # Blocks of those apart come first and meet every block; the others do not meet among themselves.
    place = F.xxhash64("node")
    own = F.when(F.col("settled"), F.col("apart") + F.pmod(place, "together")).otherwise(F.pmod(place, "apart")).cast("int")
    last = F.when(F.col("settled"), F.col("apart")).otherwise(F.col("apart") + F.col("together")) - 1
    met = F.explode(F.array_remove(F.sequence(F.lit(0), last), own))
    return (split.drop("blocks").join(counts, "grp").select("grp", "node", own.alias("own"), met.alias("other"))
            .select("node", F.xxhash64("grp", F.least("own", "other"), F.greatest("own", "other")).alias("task_key"), F.lit(1).alias("place")))


def link_within_groups(members: DataFrame, payloads: DataFrame, link: Linker, block_weight: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all linked items of each group, one per item at most and task.

    ``members`` has ``grp``, ``node``, ``weight``; ``payloads`` has ``node``,
    ``payload``.  A group heavier than ``block_weight`` is dealt into blocks, each
    a task of its own together with a few hubs, items drawn from the whole group.
    Items connected with the same hub are connected with each other.  Only those
    that are not connected with the hub that has most are then compared with all
    blocks.  So no group is ever gathered in one place, no link is missed, and a
    large family of close copies takes work in proportion to its size.
    """
    sizes = cut_lineage(members.groupBy("grp").agg(F.count("*").alias("n"), F.sum("weight").alias("total")).where("n > 1")
                        .select("grp", F.ceil(F.col("total") / block_weight).cast("int").alias("blocks")))
    small = members.join(sizes.where("blocks = 1"), "grp").select("node", F.xxhash64("grp").alias("task_key"), F.lit(1).alias("place"))
    if sizes.where("blocks > 1").isEmpty():
        return _links_of_tasks(small, payloads, link)
    large = cut_lineage(members.join(sizes.where("blocks > 1"), "grp"))
    drawn = [F.min(F.struct(F.xxhash64("node", F.lit(i)).alias("draw"), "node"))["node"] for i in range(HUBS)]
    hubs = cut_lineage(large.groupBy("grp", "blocks").agg(F.array_distinct(F.array(*drawn)).alias("hubs"))
                       .select("grp", "blocks", F.explode("hubs").alias("node")))
    others = large.join(hubs, ["grp", "node"], "left_anti").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    everywhere = hubs.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # Hubs come first in a task, in the same order everywhere, and so become the roots.
    dealt = [rows.select("node", F.xxhash64("grp", "block").alias("task_key"), F.lit(place).alias("place"))
             for place, rows in enumerate((everywhere, others))]
    found = cut_lineage(_links_of_tasks(small.unionByName(dealt[0]).unionByName(dealt[1]), payloads, link))
    return found.unionByName(_links_of_tasks(_sides(large, hubs, found, block_weight), payloads, link))


def _links_of_tasks(dealt: DataFrame, payloads: DataFrame, link: Linker) -> DataFrame:
    """Links between the items of each ``task_key``, from every item to the first that it is connected with."""
    held = dealt.join(payloads, "node").repartition("task_key").sortWithinPartitions("task_key", "place", "node")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, nodes, values, links = None, [], [], ([], [])

        def close():
            if len(nodes) > 1:
                root = _roots(values, link)
                for i in np.flatnonzero(root != np.arange(len(nodes))):
                    links[0].append(nodes[i])
                    links[1].append(nodes[root[i]])

        def out():
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in links], ["a", "b"])

        for batch in batches:
            for node, task_key, payload in zip(*(batch.column(c).to_pylist() for c in ("node", "task_key", "payload"))):
                if task_key != key:
                    close()
                    key, nodes, values = task_key, [], []
                nodes.append(node)
                values.append(payload)
            if len(links[0]) > 10_000:
                yield out()
                links = ([], [])
        close()
        yield out()

    return held.mapInArrow(run, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Each round, every node joins the lowest-ranked of its neighbours and the
    links are redrawn between what remains, so rounds grow with the logarithm of
    the longest chain.  Ranks are hashes: sorted chains don't slow it down.
    """
    def drawn(pairs: DataFrame) -> DataFrame:
        return cut_lineage(pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                           .distinct())

    links, labels = drawn(links), None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b").alias("rank"), F.col("b").alias("to"))).alias("best"))
        step = cut_lineage(best.select(
            F.col("a").alias("node"),
            F.when(F.col("best.rank") < F.xxhash64("a"), F.col("best.to")).otherwise(F.col("a")).alias("label")))
        if labels is None:
            labels = step
        else:
            moved = step.select(F.col("node").alias("label"), F.col("label").alias("next"))
            labels = cut_lineage(labels.join(moved, "label", "left").select(
                "node", F.coalesce("next", "label").alias("label")))
        ends = [step.select(F.col("node").alias(c), F.col("label").alias(f"{c}_to")) for c in ("a", "b")]
        links = drawn(links.join(ends[0], "a").join(ends[1], "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b")))
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
