"""Documents dealt to storage shards by a tree of weighted hash draws.

A document descends from region to rack to shard.  At each level the children
draw a number from the document's id and their own name, scaled by their weight,
and the lowest draw takes the document.  A draw depends on nothing else, so a
changed weight moves documents only into or out of the subtree that holds it,
and a new region takes documents only into itself.

Everything runs as column expressions; no text leaves the JVM and none is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.ranking import rank_within
from sensorlake.sources.storage import cut_lineage

#: Regions, each with its racks, each with the weights of its shards by number.
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]
ROW_BYTES = 8  # stored with each text


def even_tree(shards: int = 24, per_rack: int = 4, per_region: int = 12) -> Tree:
    """Shards of weight 1, numbered from 0 through racks and regions."""
    tree: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(shards):
        region = tree.setdefault(f"region-{shard // per_region}", {})
        region.setdefault(f"rack-{shard // per_rack}", {})[shard] = 1.0
    return tree


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """``tree`` and one more shard, with the next number, in a region of its own.

    Documents move only into the new shard.  Put into an old region instead, it
    would also move some between the shards of that region.
    """
    shard = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return {**tree, f"new-{shard}": {f"new-{shard}": {shard: weight}}}


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, Mapping) else node


def _descend(key: Column, node: Mapping, path: str = "") -> Column:
    """Number of the shard that ``key`` reaches from ``node``."""
    children = [(name, child, _weight(child)) for name, child in node.items()]
    children = [c for c in children if c[2] > 0]
    reached = {name: _descend(key, child, f"{path}/{name}") if isinstance(child, Mapping) else F.lit(name)
               for name, child, _ in children}
    if len(children) == 1:
        return reached[children[0][0]]

    def draw(name, weight: float) -> Column:
        # An exponential waiting time: the lowest belongs to a child with a chance in proportion to its weight.
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(f"{path}/{name}"), key), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return -F.ln(uniform) / F.lit(float(weight))

    draws = F.array(*[F.struct(draw(name, weight).alias("draw"), F.lit(i).alias("child")) for i, (name, _, weight) in enumerate(children)])

    def follow(child: Column) -> Column:
        branches = F.when(child == 0, reached[children[0][0]])
        for i, (name, _, _) in enumerate(children[1:], 1):
            branches = branches.when(child == i, reached[name])
        return branches

    # Through a lambda, so that the draws are made once and only the chosen child is descended.
    return F.transform(F.array(F.array_min(draws)["child"]), follow)[0]


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of ``tree`` that holds ``key``."""
    return _descend(key, tree).cast("int")


def shard_documents(docs: DataFrame, tree: Tree | None = None, grown: Tree | None = None) -> DataFrame:
    """Every document's ``size`` in bytes, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``.

    ``slot`` is its place in the shard, without gaps from 0; ``grown_shard`` is
    its shard in ``grown`` (default: one more shard).  A null text is empty.
    Repeated ids share a shard; documents without an id are dealt by their text.
    """
    tree = tree or even_tree()
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = docs.select("doc_id", (F.octet_length(data) + F.lit(ROW_BYTES)).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.col("text_crc32"), F.lit(" "), F.col("size")))
    placed = sized.select("*", shard_of(key, tree).alias("shard"), shard_of(key, grown or with_new_shard(tree)).alias("grown_shard"))
    numbered = rank_within(cut_lineage(placed), ["shard"], ["doc_id", "text_crc32", "size"])
    return numbered.withColumn("slot", F.col("rank") - 1).drop("rank")


def write_shards(docs: DataFrame, path: str, tree: Tree | None = None, files_per_shard: int = 8) -> None:
    """Writes ``docs`` to a new folder ``path`` with one subfolder per shard, each in several files."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.crc32(F.coalesce("text", F.lit("")).cast("binary"))))
    placed = docs.withColumn("shard", shard_of(key, tree or even_tree()))
    spread = F.pmod(F.xxhash64(key), F.lit(files_per_shard))
    placed.repartition("shard", spread).write.partitionBy("shard").parquet(path)
