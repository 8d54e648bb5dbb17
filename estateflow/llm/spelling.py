"""Groups of spelling variants: words that differ by one letter, led by their most frequent form.

Words are rows of padded code-point matrices, one aligned to the left and one to the right.
Comparing two blocks of rows gives the common prefix and suffix of every pair; where these
reach the longer length minus one, the words differ by a single edit. Only words that agree
outside of two places are compared: an edit at these places leaves all letters before them
and all behind them alike. There are fewer than 10,000 words with such a frame in common,
whatever the size of the corpus, so no block of work grows with it.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estateflow.llm.texts import LOWER, binary_array, byte_table, gather, slices, text_buffer
from estateflow.session import cut_lineage

ASCII_LETTERS = byte_table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
# U+00C0 to U+00FF are this byte and one more in UTF-8.
LATIN_LEAD = 0xC3
PLACES = 2
# Rows of a tile, and letters compared at once in one task.
TILE_ROWS = 64
TILE_CELLS = 1 << 24
TASK_ROWS = 400_000
# Longer words are hashed one by one.
SHORT = 64

CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    CRC = np.where(CRC & 1, np.uint32(0xEDB88320) ^ (CRC >> 1), CRC >> 1).astype(np.uint32)


def checksums(data: np.ndarray, start: np.ndarray, length: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of each run of bytes, continued from the checksum ``before``."""
    state = ~before.astype(np.uint32)
    left = np.flatnonzero((length > 0) & (length <= SHORT))
    step = 0
    while len(left):
        state[left] = CRC[(state[left] ^ data[start[left] + step]) & 0xFF] ^ (state[left] >> 8)
        step += 1
        left = left[length[left] > step]
    found = ~state
    for i in np.flatnonzero(length > SHORT).tolist():
        found[i] = zlib.crc32(data[start[i] : start[i] + length[i]].tobytes(), int(before[i]))
    return found


def latin_words(texts: pa.Array, salts: list[str], drop_one_in: int, least: int) -> pa.Array:
    """Runs of Latin letters of at least ``least`` letters, one byte (its code point) a letter.

    A-Z are in lower case. With ``drop_one_in``, a word whose CRC-32 behind the text's salt
    is divisible by it loses the letter at the place that the remainder of the checksum by
    the word's length names.
    """
    data, at = text_buffer(texts)
    data = LOWER[data]
    lead = data == LATIN_LEAD
    second = np.zeros(len(data), bool)
    second[1:] = lead[:-1]
    inside = ASCII_LETTERS[data] | lead | second
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    first, last = inside & edge[:-1], inside & edge[1:]
    first[1:] |= inside[1:] & ~inside[:-1]
    last[:-1] |= inside[:-1] & ~inside[1:]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    # Places in the text with one byte a letter: the lead bytes are left out.
    shift = np.concatenate([[0], np.cumsum(lead)])
    letters = (data + (second * np.uint8(0x40)))[~lead]
    begin, stop = start - shift[start], end - shift[end]
    kept = np.ones(len(letters), bool)
    if drop_one_in:
        salt = np.array([zlib.crc32(s.encode()) for s in salts] or [0], np.uint32)
        check = checksums(data, start, end - start, salt[np.searchsorted(at, start, side="right") - 1])
        hit = check % drop_one_in == 0
        kept[begin[hit] + (check[hit] % (stop - begin)[hit].astype(np.uint32)).astype(np.int64)] = False
        gone = np.concatenate([[0], np.cumsum(~kept)])
        letters, begin, stop = letters[kept], begin - gone[begin], stop - gone[stop]
    long = np.flatnonzero(stop - begin >= least)
    bounds = np.stack([begin[long], stop[long]], 1).reshape(-1)
    found, offsets = gather(letters, np.append(bounds, 0), np.arange(0, len(bounds), 2))
    return binary_array(found, offsets)


def count_words(docs: DataFrame, least: int = 7, at_least: int = 2, drop_one_in: int = 0) -> DataFrame:
    """How often each word of Latin letters occurs in all texts, as ``word`` (code points as bytes) and ``n``."""

    def run(batches):
        for batch in slices(batches, "text", 8 << 20):
            salts = [f"{'' if i is None else i}:" for i in batch.column("doc_id").to_pylist()]
            counts = latin_words(batch.column("text"), salts, drop_one_in, least).cast(pa.binary()).value_counts()
            yield pa.RecordBatch.from_arrays([counts.field(0), counts.field(1)], names=["word", "n"])

    docs = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= at_least)


def _matrices(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' letters aligned to the left and to the right, padded with different values, and their lengths."""
    data, at = text_buffer(words)
    length = np.diff(at)
    width = int(length.max(initial=1))
    row = np.repeat(np.arange(len(length)), length)
    place = np.arange(len(data)) - at[:-1][row]
    left = np.zeros((len(length), width), np.uint8)
    right = np.zeros((len(length), width), np.uint8)
    left[row, place] = data
    right[row, length[row] - 1 - place] = data
    return left, right, length


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal leading columns for every pair of rows of the blocks ``a`` and ``b``."""
    unlike = a[:, :, None, :] != b[:, None, :, :]
    return np.where(unlike.any(-1), unlike.argmax(-1), a.shape[-1])


def single_edits(words: pa.Array, frame: np.ndarray, size: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with equal ``frame`` whose words differ by one edit at ``place`` or the one behind it.

    ``size`` is the length of the longer word of the pair, so that pairs of two shorter ones
    are left to their own frame. Rows must be sorted by ``frame``.
    """
    left, right, length = _matrices(words)
    start = np.flatnonzero(np.diff(frame, prepend=frame[0] + np.uint64(1)) != 0) if len(frame) else np.zeros(0, np.int64)
    count = np.diff(np.append(start, len(frame)))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    rows = 2
    while rows <= TILE_ROWS:
        fits = (count > rows // 2) & ((count <= rows) | (rows == TILE_ROWS)) & (count > 1)
        # Blocks of a frame's rows, and every pair of its blocks.
        blocks = -(-count[fits] // rows)
        pairs = [(s + i * rows, s + j * rows, s + n) for s, n, k in zip(start[fits].tolist(), count[fits].tolist(), blocks.tolist()) for i in range(k) for j in range(i, k)]
        pairs = np.array(pairs, np.int64).reshape(-1, 3)
        at_once = max(1, TILE_CELLS // (rows * rows * left.shape[1]))
        for k in range(0, len(pairs), at_once):
            part = pairs[k : k + at_once]
            a, b = part[:, :1] + np.arange(rows), part[:, 1:2] + np.arange(rows)
            valid = (a < part[:, 2:])[:, :, None] & (b < part[:, 2:])[:, None, :] & (a[:, :, None] < b[:, None, :])
            a, b = np.minimum(a, len(length) - 1), np.minimum(b, len(length) - 1)
            longer = np.maximum(length[a][:, :, None], length[b][:, None, :])
            shorter = np.minimum(length[a][:, :, None], length[b][:, None, :])
            prefix = np.minimum(_common(left[a], left[b]), shorter)
            suffix = np.minimum(_common(right[a], right[b]), shorter)
            edit = valid & (longer - shorter <= 1) & (prefix + suffix >= longer - 1) & (prefix < longer)
            # A pair may share several frames; it counts in the one that its first unlike letter names.
            edit &= (longer == size[a][:, :, None]) & (prefix // PLACES == place[a][:, :, None] // PLACES)
            tile, i, j = np.nonzero(edit)
            found.append((a[tile, i], b[tile, j]))
        rows *= 2
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near ones: their number ``n_near``, and the most frequent as ``best`` and ``best_n``.

    ``words`` has distinct ``word`` (code points as bytes) and ``n``; two words are near if
    they differ by one letter, inserted, deleted or replaced. Ties go to the first word in
    code-point order.
    """
    length = F.octet_length("word")

    def frames(size):
        # An edit at the places p and p + 1 of a word of ``size`` letters leaves the rest alike.
        def frame(p):
            behind = F.greatest(size - p - PLACES, F.lit(0))
            key = F.xxhash64(size, p, F.substring("word", F.lit(1), p), F.substring("word", length - behind + 1, behind))
            return F.struct(key.alias("frame"), size.alias("size"), p.alias("place"))

        return F.transform(F.sequence(F.lit(0), size - 1, F.lit(PLACES)), frame)

    framed = words.select("word", "n", F.inline(F.concat(frames(length), frames(length + 1))))
    tasks = max(1, math.ceil(words.count() * 10 / TASK_ROWS))

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("frame")
        frame = group.column("frame").to_numpy().view(np.uint64)
        word, n = group.column("word").combine_chunks(), group.column("n").to_numpy()
        a, b = single_edits(word, frame, group.column("size").to_numpy(), group.column("place").to_numpy())
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        return pa.table({"word": word.take(pa.array(a)), "near": word.take(pa.array(b)), "near_n": n[b]})

    pairs = framed.groupBy(F.pmod("frame", F.lit(tasks)).alias("task")).applyInArrow(compare, "word binary, near binary, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    return pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")).select("word", "n_near", F.col("best.near").alias("best"), (-F.col("best.n")).alias("best_n"))


def spelling_groups(words: DataFrame, times: int = 10) -> DataFrame:
    """Lead every word to its usual spelling.

    ``words`` is the result of :func:`count_words`. A word's ``form`` is its most frequent near
    word, if that occurs at least ``times`` as often, else null; ``root`` is where following
    the forms ends, the word itself without one. Returns ``word``, ``form`` and ``root`` as
    text, ``n``, ``n_near`` (0 without near words) and ``form_n``.
    """
    words = cut_lineage(words)
    near = cut_lineage(near_words(words))
    led = near.join(words, "word").where(F.col("best_n") >= times * F.col("n")).select("word", F.col("best").alias("form"), F.col("best_n").alias("form_n"))
    led = cut_lineage(led)
    # Each round doubles the way that a word has gone; the counts grow at every step, so it ends.
    root = led.select("word", F.col("form").alias("root"))
    while True:
        onward = root.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = cut_lineage(root.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        root = further.select("word", "root")
        if further.where("moved").isEmpty():
            break

    def text(c):
        return F.decode(c, "ISO-8859-1")

    out = words.join(near.select("word", "n_near"), "word", "left").join(led, "word", "left").join(root, "word", "left")
    return out.select(
        text("word").alias("word"),
        text("form").alias("form"),
        text(F.coalesce("root", "word")).alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        "form_n",
    )
