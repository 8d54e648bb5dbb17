"""A Merkle tree over a dataset, with a witness for each row.

A row's witness lists the digests beside its path to the root, so that one row can be
checked without the others. Digests are appended one after the other; a subtree that is
still open keeps partial witnesses, and each time a run of siblings is complete, it extends
those of all rows below. Tasks do so for aligned blocks of rows. The roots of the blocks are
appended to further trees in the same way, until one root is left.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estateflow.session import cut_lineage

RUN = 8
# Levels of a block: one task holds its 4,096 rows at once.
BLOCK_LEVELS = 4

WITNESS = "array<struct<left: string, right: string>>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def record_digest(columns: list[str]) -> Column:
    """SHA-256 of a row: ``-`` for a null value, else its length in UTF-8 bytes, ``:`` and the value."""
    parts = []
    for c in columns:
        value = F.col(c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


class OpenTree:
    """A tree that digests are appended to, with a growing witness for each of them."""

    def __init__(self) -> None:
        self.witness: list[list[tuple[str, str]]] = []
        self._open: list[list[tuple[str, list[int]]]] = [[]]

    def append(self, node: str) -> None:
        self.witness.append([])
        self._add(0, node, [len(self.witness) - 1])

    def _add(self, level: int, node: str, below: list[int]) -> None:
        if level == len(self._open):
            self._open.append([])
        self._open[level].append((node, below))
        if len(self._open[level]) == RUN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self._open[level] = self._open[level], []
        nodes = [node for node, _ in run]
        for i, (_, below) in enumerate(run):
            siblings = "".join(nodes[:i]), "".join(nodes[i + 1 :])
            for row in below:
                self.witness[row].append(siblings)
        self._add(level + 1, digest("".join(nodes)), [row for _, below in run for row in below])

    def close(self, height: int) -> str:
        """Complete the open runs below ``height`` and return the root there."""
        for level in range(height):
            if self._open[level]:
                self._complete(level)
        return self._open[height][0][0]


def height_of(count: int) -> int:
    """Levels above ``count`` digests until one is left."""
    height = 0
    while count > 1:
        count = -(-count // RUN)
        height += 1
    return height


def grow(nodes: list[str], height: int) -> tuple[str, list[list[tuple[str, str]]]]:
    tree = OpenTree()
    for node in nodes:
        tree.append(node)
    return tree.close(height), tree.witness


def _block_roots(nodes: DataFrame, levels: int) -> DataFrame:
    """One node per block, as the nodes of a tree whose ``total`` is that much smaller."""
    size = RUN**levels

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("place")
        tree, place, total = (group.column(c)[0].as_py() for c in ("tree", "place", "total"))
        root, _ = grow(group.column("node").to_pylist(), min(levels, height_of(total)))
        return pa.table({"tree": [tree], "place": [place // size], "total": [-(-total // size)], "node": [root]})

    blocks = nodes.select("tree", "place", "total", "node", F.floor(F.col("place") / size).alias("block"))
    return blocks.groupBy("tree", "block").applyInArrow(run, "tree long, place long, total long, node string")


def _extend(nodes: DataFrame, above: DataFrame, kept: list[str], levels: int) -> DataFrame:
    """The nodes' witnesses: those within their block, then that of the block's root in ``above``."""
    size = RUN**levels

    def run(group: pa.Table, parent: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("place")
        upper = [(s["left"], s["right"]) for s in parent.column("witness")[0].as_py()]
        _, witness = grow(group.column("node").to_pylist(), min(levels, height_of(group.column("total")[0].as_py())))
        steps = [step for own in witness for step in own + upper]
        at = [0]
        for own in witness:
            at.append(at[-1] + len(own) + len(upper))
        pairs = pa.StructArray.from_arrays([pa.array([s[0] for s in steps], pa.string()), pa.array([s[1] for s in steps], pa.string())], ["left", "right"])
        out = group.select(kept)
        out = out.append_column("subroot", pa.array([parent.column("subroot")[0].as_py()] * len(group), pa.string()))
        return out.append_column("witness", pa.ListArray.from_arrays(pa.array(at, pa.int32()), pairs))

    blocks = nodes.withColumn("block", F.floor(F.col("place") / size))
    schema = ", ".join(f"{c} {nodes.schema[c].dataType.simpleString()}" for c in kept)
    return blocks.groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInArrow(run, f"{schema}, subroot string, witness {WITNESS}")


def manifest(docs: DataFrame, tree: str, order: str, leaf: Column, seen: Column | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """A tree for each value of the column ``tree`` and one over their roots, with witnesses.

    Rows of a tree stand in ascending ``order``; equal ones by their digest ``leaf``. Every
    run of eight nodes becomes one, until one is left: the ``subroot``, or the digest itself
    in a tree of one row. Subroots, by their tree's value with null first, make the ``root``
    likewise. Returns the column named by ``order``, ``leaf``, ``seen`` (a digest to be
    checked against the manifest, such as that of a copy; ``leaf`` if not given), ``subroot``,
    ``root`` and ``witness``, one row for each row of ``docs``, null keys and repeated rows
    included. There should be few trees: one row for each and partition goes to the driver.
    """
    spark = docs.sparkSession
    rows = cut_lineage(docs.select(F.col(tree).alias("name"), F.col(order).alias("id"), leaf.alias("node"), (leaf if seen is None else seen).alias("seen")))
    # The id grows with the partition in its upper bits and with the row in the lower ones.
    rows = rows.repartitionByRange("name", "id").sortWithinPartitions("name", "id", "node").withColumn("at", F.monotonically_increasing_id())
    rows = cut_lineage(rows)
    part = F.shiftright("at", 33)
    pieces = rows.groupBy("name", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n")).orderBy("first").collect()
    if not pieces:
        return rows.select(F.col("id").alias(order), F.col("node").alias("leaf"), "seen", F.lit("").alias("subroot"), F.lit("").alias("root"), F.lit(None).cast(WITNESS).alias("witness"))
    total: dict = {}
    placed = []
    for p in pieces:
        placed.append((p["name"], p["part"], p["first"] - total.get(p["name"], 0)))
        total[p["name"]] = total.get(p["name"], 0) + p["n"]
    number = {name: i for i, name in enumerate(total)}
    kind = rows.schema["name"].dataType.simpleString()
    starts = spark.createDataFrame([(n, p, s, number[n], total[n]) for n, p, s in placed], f"of {kind}, part long, start long, tree long, total long")
    leaves = rows.join(F.broadcast(starts), F.col("name").eqNullSafe(F.col("of")) & (part == F.col("part")))
    leaves = leaves.select("tree", (F.col("at") - F.col("start")).alias("place"), "total", "node", "id", "seen")

    levels = [leaves]
    most = max(total.values())
    while most > 1 or len(levels) == 1:
        levels.append(cut_lineage(_block_roots(levels[-1], block_levels)))
        most = -(-most // RUN**block_levels)
    subroots = [r["node"] for r in levels[-1].orderBy("tree").collect()]
    root, witness = grow(subroots, height_of(len(subroots)))
    above = spark.createDataFrame(
        [(i, 0, node, steps) for i, (node, steps) in enumerate(zip(subroots, witness))], f"tree long, place long, subroot string, witness {WITNESS}"
    )
    for level in reversed(levels[1:-1]):
        above = cut_lineage(_extend(level, above, ["tree", "place"], block_levels))
    found = _extend(leaves, above, ["id", "node", "seen"], block_levels)
    return found.select(F.col("id").alias(order), F.col("node").alias("leaf"), "seen", "subroot", F.lit(root).alias("root"), "witness")


def fold(leaf: str = "seen", witness: str = "witness") -> Column:
    """The root that follows from a row's digest and its witness."""
    return F.aggregate(witness, F.col(leaf), lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def witness_digest(witness: str = "witness") -> Column:
    """SHA-256 of all digests of a witness, from the leaf to the root, left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda s: F.concat(s["left"], s["right"])), ""), 256)
