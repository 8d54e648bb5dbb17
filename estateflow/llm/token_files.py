"""Token ids in files compressed by Re-Pair grammars.

Documents are encoded in ascending order of their id and cut into shards. In each shard,
the most frequent neighbouring ids are repeatedly replaced by new symbols. A file holds the
rules, the length that each symbol expands to and every document's symbols, so any
document, or any stretch of one, is read without expanding the rest.
"""

from __future__ import annotations

import io
import json
import os
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estateflow.llm.shared_files import open_read, write_once
from estateflow.llm.texts import LOWER, WHITE_SPACE, binary_array, byte_table, gather, slices, text_buffer

# Ids per shard. A document is never divided, so one that is longer has its own shard.
SHARD_IDS = 2_000_000
RULES_PER_ROUND = 4096
LEAST_COUNT = 64
# Words whose ids a worker remembers.
REMEMBERED_WORDS = 1_000_000
# Words encoded as one text. The library takes longer for each word of a longer text.
WORDS_AT_ONCE = 50
SPACE = list(WHITE_SPACE)
IS_SPACE = byte_table(WHITE_SPACE)
MAGIC = b"REPAIR1\n"


class WordEncoder:
    """Encodes whole texts with a tokenizer of the tokenizers library, each word once.

    Made for tokenizers that leave out white space and the case of letters, and encode each
    digit alone; so do the words that are looked up. Texts are only cut where such a
    tokenizer always starts anew: at white space, and between ASCII letters, digits and
    punctuation.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # The words encoded so far, their ids, and where each word's ids start.
        self.known, self.ids, self.at = pa.array([], pa.large_binary()), np.zeros(0, np.uint32), np.zeros(1, np.int64)
        kind = np.zeros(256, int)
        kind[[9, 10, 11, 12, 13, 32]] = 1
        for k, chars in enumerate((b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"), 2):
            kind[np.frombuffer(chars, np.uint8)] = k
        left, right = kind[:, None], kind[None, :]
        cut = (left > 1) & (right == 1) | (left > 1) & (right > 1) & ((left != right) | (left == 3))
        cut[[*range(65, 91), *range(97, 123), *range(48, 58)], ord("'")] = True
        # Special tokens are looked for in the raw text, so they are kept whole.
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        whole, *parts = (self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("Ab \t\n cD.42 ", "ab", "cd", ".", "4", "2"))
        if whole != sum(parts, []) or not self.special or any(c.isspace() for t in self.special for c in t):
            raise ValueError(f"{path} keeps white space, case or numbers, or has no special token, so its words can't be encoded apart")
        cut[SPACE] = cut[:, SPACE] = True
        for text in self.special:
            raw = text.encode()
            for a, b in zip(raw, raw[1:]):
                cut[a, b] = False
        self.joined = ~cut.reshape(-1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts as flat array, and where each text's ids start."""
        found, at = self._words(texts)
        coded = found.dictionary_encode()
        words = coded.dictionary
        rows = pc.index_in(words, value_set=self.known)
        if len(self.known) + rows.null_count > REMEMBERED_WORDS:
            # The older half goes. A word of these texts may be in it.
            half = len(self.known) // 2
            self.known, self.ids, self.at = pa.concat_arrays([self.known[half:]]), self.ids[self.at[half] :], self.at[half:] - self.at[half]
            rows = pc.index_in(words, value_set=self.known)
        missing = rows.is_null()
        rows = rows.fill_null(0).to_numpy().astype(np.int64)
        rows[missing.to_numpy(zero_copy_only=False)] = self._learn(words.filter(missing))
        values, id_at = gather(self.ids, self.at, rows[coded.indices.to_numpy()])
        return values, id_at[at]

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Words of all texts with A-Z in lower case, and where each text's words start."""
        data, at = text_buffer(texts)
        lower = LOWER[data]
        # A letter may form one character with a mark behind it, for some letters in one case only.
        marked = np.flatnonzero(data[1:] > 127)
        lower[marked] = data[marked]
        raw, low = data.tobytes(), lower.tobytes()
        if any(raw.count(t) != low.count(t) for t in map(str.encode, self.special)):
            lower = data
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = ~self.joined[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        cut[at] = True
        solid = ~IS_SPACE[data]
        place = np.concatenate([[0], np.cumsum(solid)])
        starts = place[cut]
        starts = starts[np.append(True, starts[1:] != starts[:-1])]
        return binary_array(lower[solid], starts), np.searchsorted(starts, place[at])

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode many words in one text, with a special token behind each; returns their places in ``known``."""
        texts = words.cast(pa.large_string())
        special = np.zeros(len(words), bool)
        for t in self.special:
            special |= pc.match_substring(texts, t).to_numpy(zero_copy_only=False)
        plain = texts.filter(pa.array(~special)).to_pylist()
        mark = self.special[0]
        parts = [mark.join([*plain[i : i + WORDS_AT_ONCE], ""]) for i in range(0, len(plain), WORDS_AT_ONCE)]
        ids = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.uint32), *ids])
        ends = np.flatnonzero(ids == self.tokenizer.token_to_id(mark))
        apart = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in texts.filter(pa.array(special)).to_pylist()]
        length = np.concatenate([np.diff(ends, prepend=-1) - 1, np.array([len(x) for x in apart], np.int64)])
        place = np.empty(len(words), np.int64)
        place[np.argsort(special, kind="stable")] = np.arange(len(self.known), len(self.known) + len(words))
        self.known = pa.concat_arrays([self.known, words.filter(pa.array(~special)), words.filter(pa.array(special))])
        self.ids = np.concatenate([self.ids, np.delete(ids, ends), np.array(sum(apart, []), np.uint32)])
        self.at = np.concatenate([self.at, self.at[-1] + np.cumsum(length)])
        return place


def _hash(key: np.ndarray) -> np.ndarray:
    """Twenty bits that differ for most pairs of symbols."""
    return (key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)


def compress(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Fewer symbols for the given ones, the pairs that new ones stand for, and the first new one.

    Goes on until no pair occurs ``LEAST_COUNT`` times. Symbol 0 ends a document. No rule takes it in, so symbols never run over to the next document.
    """
    symbols = symbols.astype(np.int64)
    first = int(symbols.max()) + 1 if len(symbols) else 1
    rules = [np.zeros((0, 2), np.int64)]
    following = first
    while True:
        key = symbols[:-1] << 32 | symbols[1:]
        ordered = np.sort(key)
        start = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, np.int64)
        count, pair = np.diff(np.append(start, len(ordered))), ordered[start]
        often = (count >= LEAST_COUNT) & (pair >> 32 > 0) & (pair & 0xFFFFFFFF > 0)
        count, pair = count[often], pair[often]
        if not len(pair):
            break
        pair = np.sort(pair[np.argsort(-count, kind="stable")[:RULES_PER_ROUND]])
        # Most places hold none of the pairs; a small table of hashes leaves them out.
        listed = np.zeros(1 << 20, bool)
        listed[_hash(pair)] = True
        at = np.flatnonzero(listed[_hash(key)])
        rule = np.minimum(np.searchsorted(pair, key[at]), len(pair) - 1)
        equal = pair[rule] == key[at]
        at, rule = at[equal], rule[equal]
        # Of pairs that overlap, every other one is replaced, from the left.
        order = np.arange(len(at))
        run = np.append(True, at[1:] != at[:-1] + 1)
        other = (order - np.maximum.accumulate(np.where(run, order, 0))) % 2 == 0
        at = at[other]
        symbols[at] = following + rule[other]
        symbols = np.delete(symbols, at + 1)
        rules.append(np.column_stack([pair >> 32, pair & 0xFFFFFFFF]))
        following += len(pair)
    return symbols.astype(np.uint32), np.concatenate(rules).astype(np.uint32), first


class Shard:
    """A file of compressed documents, opened for reading."""

    def __init__(self, source):
        if source.read(len(MAGIC)) != MAGIC:
            raise ValueError("Not a file of compressed token ids")
        head = json.loads(source.read(int.from_bytes(source.read(4), "little")))
        self.first = head["first"]
        unpack = zstandard.ZstdDecompressor().decompress
        arrays = {name: np.frombuffer(unpack(source.read(size)), kind) for name, kind, size in head["arrays"]}
        self.doc_ids, self.named, self.at = arrays["doc_ids"], arrays["named"], arrays["at"]
        self.symbols, self.rules, self.length = arrays["symbols"], arrays["rules"].reshape(-1, 2), arrays["length"]
        # What new symbols stand for, from the first rules to those that use them.
        self.values = np.arange(-1, self.first - 1).astype(np.uint32)
        self.values[0] = head["end_id"]
        self.offsets = np.arange(self.first + 1)
        done = 0
        while done < len(self.rules):
            known = self.first + done
            ready = np.flatnonzero((self.rules[done:] >= known).any(axis=1))
            stop = done + int(ready[0]) if len(ready) else len(self.rules)
            more, at = gather(self.values, self.offsets, self.rules[done:stop].reshape(-1).astype(np.int64))
            self.offsets = np.concatenate([self.offsets, len(self.values) + at[2::2]])
            self.values = np.concatenate([self.values, more])
            done = stop

    def read(self, doc: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the document at place ``doc`` of the shard."""
        symbols = self.symbols[self.at[doc] : self.at[doc + 1]].astype(np.int64)
        ends = np.cumsum(self.length[symbols])
        stop = int(ends[-1]) if stop is None else min(stop, int(ends[-1]))
        a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        before = int(ends[a - 1]) if a else 0
        return gather(self.values, self.offsets, symbols[a:b])[0][start - before : stop - before]

    def read_all(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the documents at places ``start`` to ``stop``, and where each one's ids start."""
        at = self.at[start : stop + 1]
        ids, places = gather(self.values, self.offsets, self.symbols[at[0] : at[-1]].astype(np.int64))
        return ids, places[at - at[0]]


def save_shard(out, doc_ids: list[int | None], symbols: np.ndarray, end_id: int) -> None:
    """Write documents, given as their ids plus 1, each with a 0 behind it that stands for ``end_id``."""
    symbols, rules, first = compress(symbols)
    length = np.ones(first + len(rules), np.int64)
    for k, (a, b) in enumerate(rules.tolist()):
        length[first + k] = length[a] + length[b]
    at = np.append(0, np.flatnonzero(symbols == 0) + 1)
    arrays = {
        "doc_ids": np.array([x or 0 for x in doc_ids], np.int64),
        "named": np.array([x is not None for x in doc_ids], np.uint8),
        "at": at.astype(np.int64),
        "symbols": symbols,
        "rules": rules.reshape(-1),
        "length": length.astype(np.uint32),
    }
    pack = zstandard.ZstdCompressor(level=1).compress
    packed = {name: pack(x.tobytes()) for name, x in arrays.items()}
    head = json.dumps({"first": first, "end_id": end_id, "arrays": [[name, arrays[name].dtype.str, len(packed[name])] for name in arrays]}).encode()
    out.write(MAGIC + len(head).to_bytes(4, "little") + head)
    for data in packed.values():
        out.write(data)


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    """One encoder per worker, so that later tasks find the words of earlier ones."""
    return WordEncoder(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode ``doc_id`` and ``text`` in ascending doc_id order and write shards under ``folder``.

    Null texts are empty; each document ends with ``end_id``. Rows without a doc_id come
    first, and rows that repeat one are ordered by their text. Returns the stored list of shards: ``path``,
    ``n_docs``, ``n_ids`` and ``start``, the number of ids in all shards before.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    order = ["doc_id", F.xxhash64("text")]

    def run(batches):
        encoder = load_encoder(tokenizer_path)
        part, names, ids, size, number = TaskContext.get().partitionId(), [], [], 0, 0

        def write():
            path = f"{folder}/ids-{uuid.uuid4().hex}.repair"
            with write_once(path) as out:
                save_shard(out, names, np.concatenate(ids), end_id)
            return pa.RecordBatch.from_pydict({"part": [part], "number": [number], "path": [path], "n_docs": [len(names)], "n_ids": [size]})

        for batch in slices(batches, "text", 8 << 20):
            values, at = encoder.encode(batch.column("text"))
            names += batch.column("doc_id").to_pylist()
            ids.append(np.insert(values + 1, at[1:], 0))
            size += len(ids[-1])
            if size >= SHARD_IDS:
                yield write()
                names, ids, size, number = [], [], 0, number + 1
        if names:
            yield write()

    ordered = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(run, "part long, number long, path string, n_docs long, n_ids long").write.parquet(f"{folder}/shards")
    shards = docs.sparkSession.read.parquet(f"{folder}/shards")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return shards.select("path", "n_docs", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def read_token_files(shards: DataFrame) -> DataFrame:
    """Documents of the shards: ``doc_id``, ``start`` and ``ids`` as little-endian 32-bit integers."""

    def run(batches):
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                with open_read(path) as source:
                    shard = Shard(io.BytesIO(source.read()))
                for low in range(0, len(shard.doc_ids), 1000):
                    high = min(low + 1000, len(shard.doc_ids))
                    ids, at = shard.read_all(low, high)
                    names = pa.array(shard.doc_ids[low:high], mask=shard.named[low:high] == 0)
                    raw = binary_array(ids.astype("<u4").view(np.uint8), 4 * at).cast(pa.binary())
                    yield pa.RecordBatch.from_arrays([names, pa.array(start + at[:-1]), raw], ["doc_id", "start", "ids"])
                    start += int(at[-1])

    return shards.select("path", "start").repartition(max(1, shards.count())).mapInArrow(run, "doc_id long, start long, ids binary")
