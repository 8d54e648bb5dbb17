"""Exact Jaccard join of documents on word shingles, by grouped prefixes.

If two sets are alike enough, they share one of their first shingles in any fixed order,
so only a prefix of each set is joined. A long set is dealt into parts by the hash of its
shingles first: two sets are never more alike than in their most alike part, so one part
must pass. Each part also has a sketch, from which follows how many shingles two parts differ
in at least. Documents with identical prefixes, sizes and sketches are collapsed to one
group, of which only one member takes part in the join. Pairs of groups that share a shingle
of their prefixes are filtered by size and sketch; what is left is expanded, and its members
are compared in full.

The order is from rare to common shingles, by counts of the whole corpus. The counts are
kept in a table of fixed size, so they are upper bounds; they affect how many candidates
there are, never which links are found.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estateflow.llm.components import connected_components
from estateflow.llm.similar_sets import link_clusters, shingle_sets
from estateflow.llm.texts import binary_array, list_array, slices, text_buffer
from estateflow.session import checked_broadcast, cut_lineage

COUNTERS = 1 << 23
PART = 1 << 16
# Text whose shingles are held at once, in bytes.
SLICE_BYTES = 4 << 20
# Shingles in a part of a long set, about, and bits of a part's sketch.
PART_SHINGLES = 256
SKETCH_BITS = 256
# Groups up to this size are compared all at once, pair by pair.
FEW = 8
# Rows with a common shingle that one task compares, and shared shingles per task.
GROUP_ROWS = 200_000
TASK_KEYS = 100_000


def count_classes(docs: DataFrame, width: int) -> np.ndarray:
    """How common shingles are, as a class from 0 to 255 for each of the ``COUNTERS`` hash places."""

    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in slices(batches, "text", SLICE_BYTES):
            np.add.at(total, (shingle_sets(batch.column(0), width)[0] % np.uint64(COUNTERS)).astype(np.int64), 1)
        if total.any():
            parts = [p.astype(np.min_scalar_type(p.max())) for p in total.reshape(-1, PART)]
            yield pa.RecordBatch.from_pydict({"part": list(range(len(parts))), "counts": [p.tobytes() for p in parts]})

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                total[part] = total.get(part, 0) + np.frombuffer(counts, f"u{len(counts) // PART}").astype(np.int64)
        for part, counts in total.items():
            classes = np.minimum(8 * np.log2(1 + counts), 255).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"part": [part], "counts": [classes.tobytes()]})

    counted = docs.select("text").mapInArrow(count, "part long, counts binary")
    classes = counted.repartition(COUNTERS // PART, "part").mapInArrow(add, "part long, counts binary")
    out = np.zeros(COUNTERS, np.uint8).reshape(-1, PART)
    for row in classes.collect():
        out[row["part"]] = np.frombuffer(row["counts"], np.uint8)
    return out.reshape(-1)


def parts_of(size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Into how many parts a set is dealt: a power of two that fits ``size``.

    Alike sets near a limit could get different numbers, so these have a second one, of which
    they share one with each set they can be alike with; else the second is 0.
    """

    def fitting(n):
        return 1 << np.maximum(np.round(np.log2(np.maximum(n, 1) / PART_SHINGLES)), 0).astype(np.int64)

    few, many = fitting(size * percent / 100 * (1 - 1e-9)), fitting(size * 100 / percent * (1 + 1e-9))
    return few, np.where(many > few, many, 0)


def part_prefixes(shingles: np.ndarray, at: np.ndarray, common: np.ndarray, percent: int):
    """Parts of sets: how many each set has, their sizes, sketches and prefixes as keys to join on."""
    few, many = parts_of(np.diff(at), percent)
    doc = np.repeat(np.arange(len(at) - 1), np.diff(at))
    place = (shingles >> np.uint64(32)).astype(np.int64)
    # A part's number holds its set, how many parts that has, and which of them it is.
    of = []
    for count in (few, many):
        own = np.flatnonzero(count[doc] > 0)
        of.append((own, doc[own], count[doc[own]], place[own] % count[doc[own]]))
    row, doc, count, which = (np.concatenate(x) for x in zip(*of))
    token = shingles[row]
    order = np.lexsort((token, common[row], which, count, doc))
    doc, count, which, token = doc[order], count[order], which[order], token[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (count[1:] != count[:-1]) | (which[1:] != which[:-1])
    start = np.flatnonzero(new)
    size = np.diff(np.append(start, len(doc)))
    part = np.repeat(np.arange(len(start)), size)
    kept = np.arange(len(doc)) - start[part] < (size - (percent * size + 99) // 100 + 1)[part]
    keys = token[kept] * np.uint64(0x9E3779B97F4A7C15) + (count[kept] * 0x10001 + which[kept]).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    # Each shingle flips one bit, so two sketches differ in at most as many bits as the parts in shingles.
    bit = (token & np.uint64(SKETCH_BITS - 1)).astype(np.int64)
    flips = np.bincount(part * SKETCH_BITS + bit, minlength=len(start) * SKETCH_BITS) & 1
    sketch = np.packbits(flips.astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1)
    return np.searchsorted(doc[start], np.arange(len(at))), size, sketch, keys, np.searchsorted(part[kept], np.arange(len(start) + 1))


def prefixes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: size of its shingle set, a digest of the set, and the set's parts."""
    shared = docs.sparkSession.sparkContext.broadcast(count_classes(docs, width))

    def run(batches):
        for batch in slices(batches, "text", SLICE_BYTES):
            shingles, at = shingle_sets(batch.column("text"), width)
            digest = [xxhash.xxh3_128_digest(shingles[a:b]) for a, b in zip(at, at[1:])]
            common = shared.value[(shingles % np.uint64(COUNTERS)).astype(np.int64)]
            of_doc, size, sketch, keys, of_part = part_prefixes(shingles, at, common, percent)
            sketches = binary_array(sketch.reshape(-1), np.arange(len(size) + 1) * SKETCH_BITS // 8).cast(pa.binary())
            found = [pa.array(size), sketches, list_array(pa.array(keys.view(np.int64)), of_part)]
            parts = pa.StructArray.from_arrays(found, ["size", "sketch", "keys"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(at)), pa.array(digest, pa.binary()), list_array(parts, of_doc)],
                names=["doc_id", "n_shingles", "set_key", "parts"],
            )

    schema = "doc_id long, n_shingles long, set_key binary, parts array<struct<size: long, sketch: binary, keys: array<long>>>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def alike_parts(key: np.ndarray, size: np.ndarray, sketch: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows of equal ``key`` that may be alike by size and sketch.

    Rows must be sorted by key. The links connect all such rows, directly or over others.
    """

    def alike(i, j):
        # The sets differ in at most this many shingles if they are alike.
        unlike = (100 - percent) * (size[i] + size[j])
        near = 100 * np.minimum(size[i], size[j]) >= percent * np.maximum(size[i], size[j])
        return near & ((100 + percent) * np.bitwise_count(sketch[i] ^ sketch[j]).sum(-1, dtype=np.int64) <= unlike)

    start = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    count = np.diff(np.append(start, len(key)))
    end = np.repeat(start + count, count)
    few = np.flatnonzero(np.repeat(count <= FEW, count))
    links = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for step in range(1, FEW):
        few = few[few + step < end[few]]
        links.append((few, few + step))
        links[-1] = tuple(x[alike(few, few + step)] for x in links[-1])
    # In a large group, each row is compared only with those that no link has reached yet.
    for first, n in zip(start[count > FEW].tolist(), count[count > FEW].tolist()):
        left, reached = np.arange(first + 1, first + n), [first]
        while len(left):
            if not reached:
                reached, left = [int(left[0])], left[1:]
            row = reached.pop()
            found = alike(row, left)
            links.append((np.full(found.sum(), row), left[found]))
            reached += left[found].tolist()
            left = left[~found]
    return np.concatenate([a for a, _ in links]), np.concatenate([b for _, b in links])


def alike_groups(leaders: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between groups that share a prefix shingle and pass the filters."""
    parts = leaders.select("id", F.posexplode("parts").alias("part", "p"))
    keys = parts.select("id", "part", F.explode("p.keys").alias("key"))
    # One shuffle by key finds the shared keys along with their rows. Rows that repeat a document count once.
    same = Window.partitionBy("key")
    held = keys.withColumns({"n": F.count("*").over(same), "first": F.min("id").over(same), "last": F.max("id").over(same)}).where("first < last")
    blocks = F.ceil(F.col("n") / GROUP_ROWS).cast("int")
    shared = cut_lineage(held.select("id", "part", "key", blocks.alias("blocks"), F.expr("id = first").alias("is_first")).distinct())
    tasks = max(1, math.ceil(shared.where("is_first").count() / TASK_KEYS))
    found = shared.join(parts.select("id", "part", "p.size", "p.sketch").distinct(), ["id", "part"])
    # The rows of a very common key are dealt into blocks, and each pair of blocks is a group of its own.
    block = F.pmod(F.xxhash64("id"), "blocks")
    found = found.select("id", "size", "sketch", "key", block.alias("i"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"))
    found = found.withColumn("key", F.xxhash64("key", F.least("i", "j"), F.greatest("i", "j"))).drop("i", "j")

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by([("key", "ascending"), ("id", "ascending")])
        ids = group.column("id").to_numpy()
        sketch = text_buffer(group.column("sketch").combine_chunks())[0].view(np.uint64).reshape(len(ids), -1)
        a, b = alike_parts(group.column("key").to_numpy(), group.column("size").to_numpy(), sketch, percent)
        pairs = np.unique(np.stack([ids[a], ids[b]], 1), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return found.groupBy(F.pmod("key", F.lit(tasks)).alias("task")).applyInArrow(run, "a long, b long")


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document its number of distinct shingles and the smallest doc_id it is linked with.

    Two documents are linked if ``100 * intersection >= percent * union`` of their sets of
    ``width``-word shingles; ``component_id`` is the smallest doc_id reached over links, the
    document's own included. Null texts and texts without words have no shingles and no
    links, and neither have rows without a doc_id. Rows that repeat a doc_id are one
    document. Returns ``doc_id``, ``n_shingles`` and ``component_id`` for every row.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = cut_lineage(prefixes(docs, width, percent).withColumn("group", F.xxhash64("parts", "n_shingles")))
    named = found.where("n_shingles > 0 and doc_id is not null")
    sets = cut_lineage(
        named.groupBy("set_key").agg(
            F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("n_shingles").alias("size"), F.first("group").alias("group")
        )
    )
    groups = sets.groupBy("group").agg(F.min("id").alias("leader"))
    leaders = named.join(checked_broadcast(groups.select(F.col("leader").alias("doc_id")))[0], "doc_id", "left_semi")
    links = alike_groups(leaders.select(F.col("doc_id").alias("id"), "parts"), percent)
    members = sets.join(groups, "group").where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b"))
    cluster = connected_components(links.unionByName(members)).withColumnRenamed("node", "id")
    links = link_clusters(docs.withColumnRenamed("doc_id", "id"), sets.select("id", "size"), cluster, width, percent)
    component = connected_components(links).withColumnRenamed("node", "id")
    joined = (
        sets.join(component, "id", "left")
        .where("copies > 1 or component is not null")
        .select("set_key", F.coalesce("component", "id").alias("component"))
    )
    linked = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.join(joined, "set_key", "left").select("doc_id", "n_shingles", linked.alias("component_id"))
