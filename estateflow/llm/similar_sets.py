"""Exact links between texts whose sets of word shingles are alike.

Candidates arrive as rows that share a key. Rows joined by keys form clusters; each
cluster is cut into blocks of similar set size, and one task compares two blocks. No pair
of rows is ever written: a task returns one link per row at most.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estateflow.llm.components import connected_components
from estateflow.llm.texts import WHITE_SPACE, byte_table, gather, words
from estateflow.session import checked_broadcast, cut_lineage

IN_WORD = ~byte_table(WHITE_SPACE)
# Shingles per block; one task holds two blocks.
BLOCK_SHINGLES = 1_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word, and where each text's words start.

    Words are runs without white space, with A-Z in lower case.
    """
    found, at = words(texts, IN_WORD)
    coded = found.dictionary_encode()
    of_word = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()] or [0], np.uint64)
    return of_word[coded.indices.to_numpy()] if len(found) else np.zeros(0, np.uint64), at


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as ascending 64-bit hashes, and where each text's start.

    A text of fewer than ``width`` words has all its words as the one shingle; one without
    words has none.
    """
    return sets_of_codes(*word_codes(texts), width)


def sets_of_codes(code: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """:func:`shingle_sets` for word hashes."""
    length = np.diff(at)
    doc = np.repeat(np.arange(len(length)), np.maximum(length - width + 1, length > 0))
    begin = np.arange(len(doc)) - np.searchsorted(doc, doc) + at[doc]
    size = np.minimum(length, width)[doc]
    shingle = np.full(len(doc), 0x2545F4914F6CDD1D, np.uint64) + size.astype(np.uint64)
    code = np.append(code, np.zeros(width, np.uint64))
    for k in range(width):
        shingle = np.where(k < size, _mix(shingle * np.uint64(0x9E3779B97F4A7C15) + code[begin + k]), shingle)
    order = np.lexsort((shingle, doc))
    doc, shingle = doc[order], shingle[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (shingle[1:] != shingle[:-1])
    return shingle[new], np.searchsorted(doc[new], np.arange(len(length) + 1))


def link_sets(shingles: np.ndarray, at: np.ndarray, block: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set of its component among those with a Jaccard similarity of ``percent``.

    Only sets of different blocks are compared, or all if there is one block.
    """
    n = len(at) - 1
    size = np.diff(at)
    _, token = np.unique(shingles, return_inverse=True)
    owner = np.repeat(np.arange(n), size)
    order = np.argsort(token, kind="stable")
    holders, token_at = owner[order], np.concatenate([[0], np.cumsum(np.bincount(token))])
    # Shingles of one set alone don't add to any intersection.
    shared = np.diff(token_at)[token] > 1
    one_block = len(block) == 0 or (block == block[0]).all()
    root = np.arange(n)

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for i in range(n - 1):
        own = slice(at[i], at[i + 1])
        others, _ = gather(holders, token_at, token[own][shared[own]])
        # Only holders of a shared shingle can be alike; few of them are counted by sorting.
        j, common = np.unique(others[others > i], return_counts=True)
        alike = 100 * common >= percent * (size[i] + size[j] - common)
        if not one_block:
            alike &= block[j] != block[i]
        for j in j[alike].tolist():
            a, b = sorted((top(i), top(j)))
            root[b] = a
    return np.array([top(i) for i in range(n)], np.int64)


def candidate_clusters(keys: DataFrame) -> DataFrame:
    """Clusters of rows that are joined by keys, as ``id`` and ``component``.

    ``keys`` has ``id`` (long) and ``key``. Keys of one row alone are dropped by a first
    aggregation, so only rows that have a partner are joined.
    """
    shared = keys.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last").select("key", "a")
    shared, _ = checked_broadcast(cut_lineage(shared))
    return connected_components(keys.join(shared, "key").select("a", F.col("id").alias("b"))).withColumnRenamed("node", "id")


def link_clusters(texts: DataFrame, sizes: DataFrame, cluster: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all texts whose sets are at least ``percent`` alike.

    ``texts`` has ``id`` and ``text``, ``sizes`` has ``id`` and ``size`` of its set; two texts
    that are alike must be in one of the clusters. Links may run over other texts that are
    alike, so that components are exact but not every pair is listed.
    """
    cluster = cluster.join(sizes, "id")

    # Sets can only be alike if the smaller has at least ``percent`` of the larger's size.
    # Bands of sizes are as wide as that, so partners lie in one band or in neighbours. A
    # cluster that fits in one block is one band.
    total = cluster.groupBy("component").agg(F.sum("size").alias("total"))
    ratio = math.log(100 / percent) + 1e-9
    band = F.when(F.col("total") > BLOCK_SHINGLES, F.floor(F.log("size") / ratio)).otherwise(0)
    cluster = cluster.join(total, "component").select("id", "component", "size", band.alias("band"))
    volume = cluster.groupBy("component", "band").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    larger = volume.select("component", (F.col("band") - 1).alias("band"), F.col("blocks").alias("next_blocks"))
    smaller = volume.select("component", (F.col("band") + 1).alias("band"), F.col("blocks").alias("last_blocks"))
    volume = volume.join(larger, ["component", "band"], "left").join(smaller, ["component", "band"], "left").fillna(0)
    cluster = cluster.join(volume, ["component", "band"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    members = texts.join(checked_broadcast(cut_lineage(cluster))[0], "id")

    # A cell holds two blocks: of one band, or of a band and the next larger one.
    def cells(low, i, high, j):
        return F.struct(low.cast("long").alias("low"), i.cast("long").alias("i"), high.cast("long").alias("high"), j.cast("long").alias("j"))

    band, block = F.col("band"), F.col("block")
    own = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda j: cells(band, F.least(block, j), band, F.greatest(block, j)))

    def across(count: str, make):
        some = F.transform(F.sequence(F.lit(1).cast("long"), F.greatest(F.col(count), F.lit(1).cast("long"))), make)
        return F.when(F.col(count) > 0, some).otherwise(F.slice(some, 1, 0))

    larger = across("next_blocks", lambda j: cells(band, block, band + 1, j - 1))
    smaller = across("last_blocks", lambda i: cells(band - 1, i - 1, band, block))
    dealt = members.select("component", "id", "text", "band", "block", F.explode(F.concat(own, larger, smaller)).alias("cell"))
    return dealt.groupBy("component", "cell").applyInArrow(_compare(width, percent), "a long, b long")


def _compare(width: int, percent: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids = group.column("id").to_numpy()
        text = group.column("text").combine_chunks()
        shingles, at = shingle_sets(text, width)
        block = group.column("band").to_numpy() * 1_000_003 + group.column("block").to_numpy()
        first = link_sets(shingles, at, block, percent)
        linked = first != np.arange(len(first))
        return pa.table({"a": ids[first[linked]], "b": ids[linked]})

    return run
