"""Mixtures of sources: which words of a corpus to take so that each source has its weight.

Every source is cut into shards and every shard into blocks of equally many words. Seats,
one per block to take, go to the sources by the highest quotients (Sainte-Laguë), then from
each source to its shards in the same way. Within a shard the blocks are drawn by a seeded
random choice; a shard with more seats than blocks is taken whole first, as often as they last.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estateflow.llm.texts import WHITE_SPACE, byte_table, list_array, slices, text_buffer
from estateflow.session import cut_lineage

IN_WORD = ~byte_table(WHITE_SPACE)
BLOCK_WORDS = 32
# Words and documents per shard at most, on average; one task draws the blocks of one shard.
SHARD_WORDS = 8_000_000
SHARD_DOCS = 500_000


def source_targets(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight, giving no source over ``most`` times its size.

    What a source can't take is shared among the others by weight, until none is above.
    """
    target = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size and weights[i] > 0]
    left = float(sum(sizes))
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * share > most * sizes[i]]
        for i in full or open_:
            target[i] = float(most * sizes[i]) if full else weights[i] * share
        if not full:
            break
        left -= sum(target[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return target


def apportion(weights: list[float], seats: int, limits: list[int]) -> list[int]:
    """Give ``seats`` to the highest quotients weight / 1, weight / 3, weight / 5 and so on.

    Nobody gets more than their limit; ties go to the earlier one. Rounding each fair share
    gives the result for nearly that many seats, so only the difference is dealt one by one.
    """
    total = sum(weights)
    seats = min(seats, sum(m for w, m in zip(weights, limits) if w > 0))
    if not total or seats <= 0:
        return [0] * len(weights)
    given = [min(math.floor(w * seats / total + 0.5), m) for w, m in zip(weights, limits)]
    missing = seats - sum(given)
    if missing > 0:
        queue = [(-w / (2 * g + 1), i) for i, (w, g, m) in enumerate(zip(weights, given, limits)) if g < m and w > 0]
        heapq.heapify(queue)
        for _ in range(missing):
            _, i = heapq.heappop(queue)
            given[i] += 1
            if given[i] < limits[i]:
                heapq.heappush(queue, (-weights[i] / (2 * given[i] + 1), i))
    else:
        queue = [(w / (2 * g - 1), -i) for i, (w, g) in enumerate(zip(weights, given)) if g]
        heapq.heapify(queue)
        for _ in range(-missing):
            _, i = heapq.heappop(queue)
            given[-i] -= 1
            if given[-i]:
                heapq.heappush(queue, (weights[-i] / (2 * given[-i] - 1), i))
    return given


def count_words(texts: pa.Array) -> np.ndarray:
    """Number of runs without white space in each text; null texts have none."""
    data, at = text_buffer(texts)
    inside = IN_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = at[:-1][at[:-1] < at[1:]]
    first[starts] = inside[starts]
    return np.diff(np.searchsorted(np.flatnonzero(first), at))


def draw_blocks(sizes: np.ndarray, seats: int, block: int, most: int, rng: np.random.Generator) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Draw ``seats`` blocks from documents laid end to end.

    Returns how often all of them are taken whole, and the further passages: number of the
    document and the first and the end word in it.
    """
    end = np.cumsum(sizes)
    words = int(end[-1]) if len(end) else 0
    none = np.zeros(0, np.int64)
    if not words or not seats:
        return 0, none, none, none
    whole, rest = divmod(min(seats * block, most * words), words)
    full = words // block
    count = (rest + block // 2) // block
    if count > full or whole == most:
        # The words behind the last full block decide between one more pass and none.
        return min(whole + (2 * rest > words), most), none, none, none
    chosen = np.zeros(full + 1, bool)
    chosen[rng.choice(full, count, replace=False)] = True
    edge = np.flatnonzero(np.diff(chosen, prepend=False)) * block
    cuts = np.unique(np.concatenate([edge, end - sizes]))
    cuts = cuts[cuts < words]
    stop = np.append(cuts[1:], words)
    taken = chosen[cuts // block]
    doc = np.searchsorted(end, cuts[taken], side="right")
    return whole, doc, cuts[taken] - (end - sizes)[doc], stop[taken] - (end - sizes)[doc]


def mix_sources(docs: DataFrame, weights: list[float], most: int = 3, block: int = BLOCK_WORDS, seed: int = 7) -> DataFrame:
    """Choose words of all documents so that the sources' shares follow ``weights``.

    ``docs`` has ``doc_id``, ``source`` and ``text``. The sources in code-point order, null
    last, take the weights in turn, from the first again after the last. The mix is as large
    as the corpus, and no document is taken more than ``most`` times. Returns one row for
    each row of ``docs``: ``doc_id``, ``source``, ``size`` (its words; 0 for null and empty
    texts), ``source_size``, ``target`` (words due to its source), ``repeats`` (how often the
    whole text is taken) and ``spans`` (passages taken once more, as ``first`` and ``end``
    word from 0). The same documents and seed give the same mix. One row per source and per
    shard goes to the driver; texts are read once and never shuffled.
    """

    def measure(batches):
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(count_words(batch.column(2)))], names=["doc_id", "source", "size"])

    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text"))
    sized = cut_lineage(docs.mapInArrow(measure, "doc_id long, source string, size long"))
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("docs")).collect(), key=lambda r: (r["source"] is None, r["source"]))
    words = [r["words"] for r in sources]
    target = source_targets(words, [weights[i % len(weights)] for i in range(len(words))], most)
    seats = apportion(target, round(sum(words) / block), [math.ceil(most * w / block) for w in words])
    shards = [math.ceil(max(r["words"] / SHARD_WORDS, r["docs"] / SHARD_DOCS)) for r in sources]
    names = spark.createDataFrame(
        [(r["source"], i, words[i], target[i], shards[i]) for i, r in enumerate(sources)],
        "name string, number int, source_size long, target double, shards int",
    )
    key = F.xxhash64("doc_id", F.lit(seed))
    dealt = sized.join(F.broadcast(names), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    dealt = dealt.withColumn("key", key).withColumn("shard", F.pmod("key", "shards"))

    of_source: dict[int, list] = {i: [] for i in range(len(words))}
    for r in dealt.groupBy("number", "shard").agg(F.sum("size").alias("words")).collect():
        of_source[r["number"]].append((r["shard"], r["words"]))
    quota = []
    for i, parts in of_source.items():
        parts.sort()
        sizes = [n for _, n in parts]
        given = apportion(sizes, seats[i], [math.ceil(most * n / block) for n in sizes])
        quota += [(i, shard, n) for (shard, _), n in zip(parts, given)]
    quota = spark.createDataFrame(quota, "number int, shard long, seats long")

    def draw(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by([("key", "ascending"), ("doc_id", "ascending"), ("size", "ascending")])
        number, shard, given = (group.column(c)[0].as_py() for c in ("number", "shard", "seats"))
        rng = np.random.default_rng([seed, number, shard])
        whole, doc, first, end = draw_blocks(group.column("size").to_numpy(), given, block, most, rng)
        at = np.searchsorted(doc, np.arange(len(group) + 1))
        spans = pa.StructArray.from_arrays([pa.array(first), pa.array(end)], ["first", "end"])
        kept = group.select(["doc_id", "source", "size", "source_size", "target"])
        return kept.append_column("repeats", pa.array(np.full(len(group), whole, np.int32))).append_column("spans", list_array(spans, at))

    return dealt.join(F.broadcast(quota), ["number", "shard"]).groupBy("number", "shard").applyInArrow(
        draw, "doc_id long, source string, size long, source_size long, target double, repeats int, spans array<struct<first: long, end: long>>"
    )
