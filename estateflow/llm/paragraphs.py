"""Repeated passages, found by MinHash banding of paragraphs.

Texts are cut into paragraphs at line and sentence ends, and long sentences also at places
that the words there decide, so that a passage copied into the middle of another text still
gives the same paragraphs. Paragraphs whose MinHash values
agree in a band are compared exactly; those alike form clusters, of which the first
occurrence stays and the others are removals.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estateflow.llm.components import connected_components
from estateflow.llm.similar_sets import IN_WORD, candidate_clusters, link_clusters, sets_of_codes, word_codes
from estateflow.llm.texts import byte_table, list_array, slices, text_buffer
from estateflow.session import checked_broadcast, cut_lineage

WIDTH = 5
PERCENT = 80
# A line or sentence with fewer words may be joined with the next one to a paragraph.
SENTENCE_WORDS = 12
# A sentence with more words, or a text without sentence ends, is cut further.
LONG_WORDS = 40
# Repeated paragraphs in a row count as a passage from this many words on.
PASSAGE_WORDS = 20
BAND_ROWS = 3
RECALL = 0.98
SENTENCE_END = byte_table(b".!?")
CLOSING = byte_table(b"\"')]}*_")


def _byte_codes(chars: str) -> np.ndarray:
    return np.array([int.from_bytes(c.encode(), "big") for c in chars], np.uint32)


# The same for characters of two or three bytes.
WIDE_END = _byte_codes("…。！？｡।॥؟۔։።។။")
WIDE_CLOSING = _byte_codes("»«”“’‘›‹」』）】》")


def bands_for(percent: int = PERCENT, rows: int = BAND_ROWS, recall: float = RECALL) -> int:
    """Bands needed to bring pairs at the threshold together with a probability of ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - (percent / 100) ** rows))


def _ends_sentence(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which words, given by their first and last bytes, end a sentence, closing quotes and brackets aside."""
    found, at, word = np.zeros(len(last), bool), last, np.arange(len(last))
    while len(word):
        byte = data[at]
        end, step = SENTENCE_END[byte], CLOSING[byte].astype(np.int64)
        wide = np.flatnonzero((byte >= 128) & (at > first[word]))
        two = data[at[wide] - 1].astype(np.uint32) << 8 | byte[wide]
        three = np.where(at[wide] - 1 > first[word[wide]], data[at[wide] - 2], 0).astype(np.uint32) << 16 | two
        end[wide] = np.isin(two, WIDE_END) | np.isin(three, WIDE_END)
        step[wide] = np.where(np.isin(two, WIDE_CLOSING), 2, np.where(np.isin(three, WIDE_CLOSING), 3, 0))
        found[word] = end
        more = (step > 0) & (at - step >= first[word])
        at, word = (at - step)[more], word[more]
    return found


def _cuts_in_long_sentences(code: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Words behind which sentences of more than ``LONG_WORDS`` words are cut; ``stop`` has their last words.

    A cut is where the hash of two words is the least among its neighbours, so it depends on
    the words around it alone. No part is too short for a paragraph.
    """
    begin = np.append(0, stop[:-1] + 1)[: len(stop)]
    long = stop + 1 - begin > LONG_WORDS
    begin, places = begin[long] + WIDTH, (stop - begin)[long] - 2 * WIDTH
    if not len(begin):
        return begin
    at = np.arange(places.sum()) + np.repeat(begin - np.cumsum(places) + places, places)
    pair = (code ^ np.append(code[1:], code[:1]) >> np.uint64(7)) * np.uint64(0x9E3779B97F4A7C15)
    least = np.ones(len(at), bool)
    for k in range(1, WIDTH + 1):
        least &= (pair[at] < pair[at - k]) & (pair[at] <= pair[at + k])
    return at[least]


def cut_paragraphs(texts: pa.Array, code: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Paragraphs of all texts: text number, first and last word, start and end in code points.

    ``code`` has a hash per word, and ``starts`` says where each text's words start.
    Paragraphs of fewer than six words are left out.
    """
    data, at = text_buffer(texts)
    inside = IN_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    first = np.flatnonzero(inside & (edge[:-1] | np.append(True, ~inside[:-1])[: len(data)]))
    last = np.flatnonzero(inside & (edge[1:] | np.append(~inside[1:], True)[: len(data)]))
    line = np.cumsum((data == 10) | edge[:-1]) if len(data) else np.zeros(0, np.int64)
    line_end = np.append(line[first[1:]] != line[last[:-1]], True)[: len(last)]
    stop = np.flatnonzero(_ends_sentence(data, first, last) | line_end)
    inner = _cuts_in_long_sentences(code, stop)
    # Whether a paragraph ends with a sentence depends on that sentence alone, so that the
    # same passage is cut alike wherever it stands.
    length = np.diff(np.append(-1, stop))
    ends_text = np.isin(stop + 1, starts)
    stop = stop[(length >= SENTENCE_WORDS) | (code[stop] & np.uint64(1) == 1) | ends_text]
    stop = np.sort(np.append(stop, inner))
    begin = np.append(0, stop[:-1] + 1)[: len(stop)]
    kept = stop + 1 - begin >= WIDTH + 1
    a, b = begin[kept], stop[kept]
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    text = np.searchsorted(starts, a, "right") - 1
    before = characters[at[text]]
    return {"text": text, "first": a, "last": b, "start": characters[first[a]] - before, "end": characters[last[b] + 1] - before}


def paragraphs(docs: DataFrame) -> DataFrame:
    """Paragraphs of ``doc_id`` and ``text``, with a content hash ``id`` and one key per band."""
    bands = bands_for()
    factor = np.random.default_rng(11).integers(1, 2**63, bands * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches):
        for batch in slices(batches, "text"):
            code, at = word_codes(batch.column("text"))
            found = cut_paragraphs(batch.column("text"), code, at)
            n = len(found["text"])
            # Words between paragraphs are left out of both.
            word_at = np.column_stack([found["first"], found["last"] + 1]).reshape(-1)
            sets, set_at = sets_of_codes(code, np.append(word_at, len(code)), WIDTH)
            owner = np.repeat(np.arange(len(set_at) - 1), np.diff(set_at)) % 2 == 0
            size = np.diff(set_at)[: 2 * n : 2]
            sets = sets[owner & (np.arange(len(sets)) < set_at[2 * n])] if n else sets[:0]
            place = np.cumsum(size) - size
            keys = np.zeros((n, bands), np.uint64)
            for k, f in enumerate(factor if n else ()):
                least = np.minimum.reduceat(sets * f ^ (sets >> np.uint64(32)), place)
                keys[:, k // BAND_ROWS] = (keys[:, k // BAND_ROWS] + least) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k)
            ids = np.array([xxhash.xxh3_64_intdigest(code[a : b + 1]) for a, b in zip(found["first"], found["last"])], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(found["text"])),
                    pa.array(ids.view(np.int64)),
                    *(pa.array(x.astype(np.int64)) for x in (found["start"], found["end"], found["last"] + 1 - found["first"], size)),
                    list_array(pa.array(keys.reshape(-1).view(np.int64)), np.arange(n + 1) * bands),
                ],
                names=["doc_id", "id", "start", "end", "n_words", "size", "bands"],
            )

    return docs.mapInArrow(run, "doc_id long, id long, start long, end long, n_words long, size long, bands array<long>")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Paragraphs of passages that stand in several documents.

    Paragraphs are alike from a Jaccard similarity of 0.8 of their five-word shingles.
    Returns ``doc_id``, ``start`` and ``end`` in code points, ``n_words``, ``component_id`` of
    the cluster, and ``kept``, which is true for the cluster's first occurrence by doc_id and
    start; the others may be removed. Repeats within one document alone don't count. Null
    texts and rows without a doc_id have no passages.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    found = cut_lineage(paragraphs(docs))
    cluster = cut_lineage(candidate_clusters(found.select("id", F.explode("bands").alias("key"))))

    # One occurrence of each candidate is enough to compare its text.
    candidates, _ = checked_broadcast(cluster.select("id"))
    one = found.join(candidates, "id", "left_semi").groupBy("id").agg(F.min(F.struct("doc_id", "start", "end", "size")).alias("at"))
    one = cut_lineage(one.select("id", "at.*"))
    length = (F.col("end") - F.col("start")).cast("int")
    texts = docs.join(checked_broadcast(one)[0], "doc_id").select("id", F.substring("text", F.col("start").cast("int") + 1, length).alias("text"))
    links = link_clusters(texts, one.select("id", "size"), cluster, WIDTH, PERCENT)
    component = connected_components(links).withColumnRenamed("node", "id")

    found = found.select("doc_id", "id", "start", "end", "n_words").join(component, "id", "left").withColumn("component_id", F.coalesce("component", "id"))
    shared = found.groupBy("component_id").agg(F.min(F.struct("doc_id", "start")).alias("at"), F.max("doc_id").alias("last")).where("at.doc_id < last")
    repeated = found.join(shared, "component_id").withColumn("kept", F.struct("doc_id", "start") == F.col("at"))

    # Repeated paragraphs with nothing but white space between them are one passage.
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    new = F.coalesce((F.col("start") > F.lag("end").over(in_order) + 2).cast("int"), F.lit(1))
    passage = Window.partitionBy("doc_id", "passage")
    repeated = repeated.withColumn("new", new).withColumn("passage", F.sum("new").over(in_order))
    repeated = repeated.withColumn("passage_words", F.sum("n_words").over(passage)).where(F.col("passage_words") >= PASSAGE_WORDS)
    return repeated.select("doc_id", "start", "end", "n_words", "component_id", "kept")
