"""Benchmark decontamination with suffix arrays of the training text.

Each task builds suffix arrays over shards of the documents it reads: the word positions
of a shard, sorted by the words that follow. Every suffix of the benchmark items is then
looked up by binary search, which gives all places that hold it word for word. Matches
that continue each other are joined to the longest common passage.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estateflow.llm.texts import byte_table, list_array, slices, with_columns, words

IN_WORD = byte_table(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
WINDOW = 10
# Benchmark text that tasks hold at once, in bytes; a larger benchmark is searched in blocks.
BLOCK_BYTES = 32 << 20


class BenchmarkSuffixes:
    """The words of benchmark items and all their suffixes that hold a whole window."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        found, at = words(texts, IN_WORD)
        coded = found.dictionary_encode()
        self.window, self.vocabulary = window, coded.dictionary
        length = np.diff(at)
        need = np.minimum(length, window)
        self.shortest = int(need[length > 0].min()) if (length > 0).any() else 0
        # Suffixes that start at word p of an item, for all p with a window's words to come.
        count = np.where(length > 0, length - need + 1, 0)
        self.item = np.repeat(np.arange(len(length)), count)
        self.start = np.arange(len(self.item)) - np.repeat(np.cumsum(count) - count, count)
        self.need = need[self.item]
        self.item_ids = item_ids
        column = np.arange(window)
        code = np.append(coded.indices.to_numpy().astype(np.int64) + 1, np.zeros(window, np.int64))
        rows = code[(at[self.item] + self.start)[:, None] + column]
        inside = column < self.need[:, None]
        self.low = as_keys(np.where(inside, rows, 0))
        self.high = as_keys(np.where(inside, rows, 2**32 - 1))


def as_keys(word_rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort alike."""
    return np.ascontiguousarray(word_rows.astype(">u4")).view(f"S{4 * word_rows.shape[1]}").ravel()


def match_shard(texts: pa.Array, bench: BenchmarkSuffixes) -> tuple[np.ndarray, dict[str, np.ndarray], np.ndarray]:
    """Words per text, the longest passages shared with the benchmark, and where each text's begin."""
    found, at = words(texts, IN_WORD)
    n_words = np.diff(at)
    known = pc.fill_null(pc.index_in(found, value_set=bench.vocabulary), -1).to_numpy() + 1
    # One unknown word behind each text keeps matches inside it.
    known = np.insert(known, at[1:], 0)
    at = at + np.arange(len(at))
    # A position followed by fewer benchmark words than the shortest window can't match.
    gap = np.append(np.flatnonzero(known == 0), len(known))
    position = np.flatnonzero(known)
    position = position[gap[np.searchsorted(gap, position)] - position >= max(bench.shortest, 1)]
    known = np.append(known, np.zeros(bench.window, known.dtype))
    keys = as_keys(known[position[:, None] + np.arange(bench.window)]) if len(position) else np.zeros(0, "S1")
    order = np.argsort(keys)
    suffixes, keys = position[order], keys[order]
    low, high = np.searchsorted(keys, bench.low, "left"), np.searchsorted(keys, bench.high, "right")
    hit = np.flatnonzero(high > low)
    place, run_at = ranges(suffixes, low[hit], high[hit])
    query = np.repeat(hit, np.diff(run_at))
    # Matches one word further on in both texts belong to one passage.
    item, start, need = bench.item[query], bench.start[query], bench.need[query]
    order = np.lexsort((place, place - start, item))
    place, item, start, need = place[order], item[order], start[order], need[order]
    new = np.ones(len(place), bool)
    new[1:] = (item[1:] != item[:-1]) | (place[1:] != place[:-1] + 1) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(place))) + need[first] - 1
    doc = np.searchsorted(at, place[first], "right") - 1
    order = np.lexsort((place[first], doc))
    doc, first, length = doc[order], first[order], length[order]
    passages = {"item": item[first], "item_start": start[first], "doc_start": place[first] - at[doc], "n_words": length}
    return n_words, passages, np.searchsorted(doc, np.arange(len(texts) + 1))


def ranges(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values[low:high]`` of all ranges, one after the other, and where each starts."""
    length = high - low
    at = np.concatenate([[0], np.cumsum(length)])
    return values[np.arange(at[-1]) + np.repeat(low - at[:-1], length)], at


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add the number of words of each text and its passages that stand in the benchmark.

    ``benchmark`` has the columns ``item_id`` and ``text``. Words are runs of ASCII letters
    and digits and of characters beyond ASCII, with A-Z in lower case. A passage has at
    least ``window`` consecutive words of an item, or all words of a shorter item; items
    without words match nothing. ``passages`` holds item id, first word in the item and in
    the document (from 0) and number of words, longest matches only, in document order.
    Null texts have no words. Columns of ``docs`` named like an added one are replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    passage = T.StructType([T.StructField("item_id", items.schema["item_id"].dataType), *(T.StructField(c, T.IntegerType()) for c in ("item_start", "doc_start", "n_words"))])
    out = docs.drop("n_words", "passages")
    schema = T.StructType([*out.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("passages", T.ArrayType(passage))])
    out = out.select("*", F.lit(0).cast("long").alias("n_words"), F.array().cast(T.ArrayType(passage)).alias("passages"))
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k) if blocks > 1 else items
        table = part.toArrow().combine_chunks()
        ids, texts = (table.column(c).combine_chunks() if table.num_rows else pa.array([], table.schema.field(c).type) for c in ("item_id", "text"))
        out = out.mapInArrow(_search(spark.sparkContext.broadcast(BenchmarkSuffixes(ids, texts, window)), text, k), schema)
    return out


def _search(shared, text: str, block: int):
    def run(batches):
        bench = shared.value
        for batch in slices(batches, text):
            n_words, found, at = match_shard(batch.column(text), bench)
            kind = batch.schema.field("passages").type.value_type
            columns = [bench.item_ids.take(pa.array(found["item"])), *(pa.array(found[c].astype(np.int32)) for c in ("item_start", "doc_start", "n_words"))]
            passages = list_array(pa.StructArray.from_arrays([c.cast(f.type) for c, f in zip(columns, kind)], fields=list(kind)), at)
            if block:
                earlier = batch.column("passages").to_pylist()
                passages = pa.array([a + b for a, b in zip(earlier, passages.to_pylist())], pa.list_(kind))
            rest = batch.drop_columns(["n_words", "passages"])
            yield with_columns(rest, {"n_words": pa.array(n_words), "passages": passages})

    return run


def words_in_passages() -> F.Column:
    """How many words of a document lie in at least one of its ``passages``."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(done, p):
        end = p["doc_start"] + p["n_words"]
        new = F.greatest(F.lit(0), end - F.greatest(done["end"], p["doc_start"]))
        return F.struct(F.greatest(done["end"], end).alias("end"), (done["n"] + new).alias("n"))

    in_order = F.array_sort("passages", lambda a, b: a["doc_start"] - b["doc_start"])
    return F.aggregate(in_order, start, add, lambda done: done["n"])
