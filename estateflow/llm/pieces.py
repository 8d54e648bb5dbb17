"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

The characters of many words lie in one flat array. In each round, every word finds its
best-ranked neighbouring pair by a segmented minimum, all words merge at once, and the
array is compacted; words without a pair leave it. The rounds end when no word is left.

The result equals that of the sentencepiece library for models that leave the text as it
is except for the space put in front of it (``identity`` normalisation).
"""

from __future__ import annotations

import heapq
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from estateflow.llm.texts import binary_array, gather, list_array, segments, slices, text_buffer, with_columns

NONE = np.int32(2**31 - 1)
SPACE = "▁"
# Characters in a row, all of which may merge with their neighbours, above which a heap is used.
LONG_PART = 4096


class PieceModel:
    """Merge tables of a SentencePiece BPE model."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        spec = proto.normalizer_spec
        kinds = {p.type for p in proto.pieces}
        if proto.trainer_spec.model_type != 2 or spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix or not spec.escape_whitespaces or kinds - {1, 2, 3, 6}:
            raise ValueError("Only BPE models with identity normalisation and without user-defined pieces are supported")
        self.end_id = next(i for i, p in enumerate(proto.pieces) if p.piece == proto.trainer_spec.eos_piece)
        self.unknown_id = next(i for i, p in enumerate(proto.pieces) if p.type == 2)
        normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == 1}
        in_bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == 6}
        self.byte_ids = np.array([in_bytes.get(b, self.unknown_id) for b in range(256)], np.int32)
        self.byte_fallback = bool(in_bytes)

        # Symbols are the pieces and, behind them, characters that only occur inside pieces.
        symbols = dict(normal)
        for piece in normal:
            for c in piece:
                symbols.setdefault(c, len(proto.pieces) + len(symbols) - len(normal))
        self.n_pieces, self.n_symbols = len(proto.pieces), len(proto.pieces) + len(symbols) - len(normal)
        self.char_symbol = np.full(0x110000, -1, np.int32)
        for c, s in symbols.items():
            if len(c) == 1:
                self.char_symbol[ord(c)] = s
        self.char_symbol[0x20] = self.char_symbol[ord(SPACE)]

        # Pieces with equal scores have equal ranks.
        scores = sorted({proto.pieces[i].score for i in normal.values()}, reverse=True)
        rank_of = {s: r for r, s in enumerate(scores)}
        pairs = sorted(
            (symbols[a] * self.n_symbols + symbols[b], rank_of[proto.pieces[i].score], i)
            for piece, i in normal.items()
            for k in range(1, len(piece))
            if (a := piece[:k]) in symbols and (b := piece[k:]) in symbols
        )
        self.pair_key, self.pair_rank, self.pair_piece = (np.array(x, t) for x, t in zip(zip(*pairs), (np.int64, np.int32, np.int32)))

        # A merge may be made at all its places in a word at once if no pair that it makes
        # possible comes before it; else only the leftmost place is merged in a round.
        of_rank = np.zeros(len(scores), np.int64)
        for i in normal.values():
            of_rank[rank_of[proto.pieces[i].score]] += 1
        self.at_once = of_rank == 1
        rank_of_symbol = np.full(self.n_symbols, -1, np.int32)
        for piece, i in normal.items():
            rank_of_symbol[i] = rank_of[proto.pieces[i].score]
        for part in (self.pair_key // self.n_symbols, self.pair_key % self.n_symbols):
            early = rank_of_symbol[part] >= self.pair_rank
            self.at_once[rank_of_symbol[part][early]] = False

        # Neighbouring characters that no piece holds side by side are never merged across.
        together = {(a, b) for piece in normal for a, b in zip(piece, piece[1:])}
        self.together = np.array(sorted((ord(a) << 32) | ord(b) for a, b in together), np.int64)
        joined = np.ones((256, 256), bool)
        joined[:128, :128] = False
        for a, b in together:
            a, b = (0x20 if x == SPACE else ord(x) for x in (a, b))
            if a < 128 and b < 128:
                joined[a, b] = True
        joined[32, 128:] = joined[:128, 128:] = joined[128:, :128] = True
        if not any(a != SPACE and b == SPACE for a, b in together):
            joined[128:, 32] = False
            joined[SPACE.encode()[-1], 32] = True  # a written-out space sign before a space
        self.joined = joined.reshape(-1)

        text_of = [p.piece.replace(SPACE, " ").encode() if p.type == 1 else b"" for p in proto.pieces]
        for b, i in in_bytes.items():
            text_of[i] = bytes([b])
        text_of[self.unknown_id] = " ⁇ ".encode()
        self.piece_at = np.concatenate([[0], np.cumsum([len(x) for x in text_of])])
        self.piece_bytes = np.frombuffer(b"".join(text_of), np.uint8)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece that each pair of symbols merges to; ``NONE`` if it doesn't."""
        key = left.astype(np.int64) * self.n_symbols + right
        at = np.minimum(np.searchsorted(self.pair_key, key), len(self.pair_key) - 1)
        hit = (self.pair_key[at] == key) & (left >= 0) & (right >= 0)
        return np.where(hit, self.pair_rank[at], NONE), self.pair_piece[at]

    def encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and where each word's ids start."""
        data, at = text_buffer(texts)
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
        lead = (data & 0xC0) != 0x80
        char_at = np.concatenate([[0], np.cumsum(lead)])[at]
        word = np.repeat(np.arange(len(at) - 1), np.diff(char_at))
        chars = np.where(chars == 0x20, ord(SPACE), chars)
        symbol = self.char_symbol[chars]
        # Unknown characters are kept as negative symbols, which never merge.
        symbol = np.where(symbol < 0, -1 - chars, symbol)
        if len(chars):
            key = (chars[:-1] << 32) | chars[1:]
            near = self.together[np.minimum(np.searchsorted(self.together, key), len(self.together) - 1)] == key
            part = np.concatenate([[0], np.cumsum(~near | (word[1:] != word[:-1]))])
        else:
            part = np.zeros(0, np.int64)
        symbol, part = self._merge(symbol, part)
        # Parts of a word follow each other, so each part knows its word by its first character.
        first = np.concatenate([[True], part[1:] != part[:-1]]) if len(part) else np.zeros(0, bool)
        word_of_part = word[np.concatenate([[True], ~near | (word[1:] != word[:-1])])] if len(chars) else word
        word = word_of_part[np.cumsum(first) - 1]
        return self._ids(symbol, word, len(at) - 1)

    def _merge_long(self, symbol: np.ndarray) -> np.ndarray:
        """Merge one very long part pair by pair, from a heap, in time that grows with its length.

        Rounds would pass over the whole part for each merge of a long run of spaces.
        """
        rank, piece = (x.tolist() for x in self.ranks(symbol[:-1], symbol[1:]))
        symbol, n = symbol.tolist(), len(symbol)
        left, right = list(range(-1, n - 1)), [*range(1, n), -1]
        heap = [(r, i, symbol[i], symbol[i + 1], p) for i, (r, p) in enumerate(zip(rank, piece)) if r != NONE]
        heapq.heapify(heap)
        pair_of = lru_cache(None)(lambda a, b: tuple(int(x[0]) for x in self.ranks(np.array([a]), np.array([b]))))
        while heap:
            _, i, a, b, p = heapq.heappop(heap)
            j = right[i]
            if symbol[i] != a or j < 0 or symbol[j] != b:
                continue
            symbol[i], symbol[j], right[i] = p, None, right[j]
            if right[j] >= 0:
                left[right[j]] = i
            for x, y in ((left[i], i), (i, right[i])):
                if x >= 0 and y >= 0:
                    r, q = pair_of(symbol[x], symbol[y])
                    if r != NONE:
                        heapq.heappush(heap, (r, x, symbol[x], symbol[y], q))
        return np.array([x for x in symbol if x is not None])

    def _merge(self, symbol: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        done_symbol, done_part = [], []
        size = np.bincount(part) if len(part) else part
        for k in np.flatnonzero(size > LONG_PART):
            done_symbol.append(self._merge_long(symbol[part == k]))
            done_part.append(np.full(len(done_symbol[-1]), k))
        if done_part:
            short = size[part] <= LONG_PART
            symbol, part = symbol[short], part[short]
        rank, piece = self.ranks(symbol[:-1], symbol[1:]) if len(symbol) else (symbol, symbol)
        rank = np.append(np.where(part[:-1] == part[1:], rank, NONE), NONE)[: len(symbol)]
        piece = np.append(piece, 0)[: len(symbol)]
        while len(symbol):
            start = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            length = np.diff(np.append(start, len(part)))
            best = np.minimum.reduceat(rank, start)
            over = best == NONE
            if over.any():
                out = np.repeat(over, length)
                done_symbol.append(symbol[out])
                done_part.append(part[out])
                symbol, part, rank, piece = (x[~out] for x in (symbol, part, rank, piece))
                if not len(symbol):
                    break
                best, length = best[~over], length[~over]
            at = np.flatnonzero(rank == np.repeat(best, length))
            # Of places that overlap, every other one is merged, from the left.
            run = np.concatenate([[True], at[1:] != at[:-1] + 1])
            order = np.arange(len(at))
            order -= np.maximum.accumulate(np.where(run, order, 0))
            first = np.concatenate([[True], part[at[1:]] != part[at[:-1]]])
            at = at[np.where(self.at_once[rank[at]], order % 2 == 0, first)]
            symbol[at] = piece[at]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            new_at = at - np.arange(len(at))
            symbol, part, rank, piece = (x[keep] for x in (symbol, part, rank, piece))
            near = np.zeros(len(symbol), bool)
            near[new_at] = near[new_at[new_at > 0] - 1] = True
            changed = np.flatnonzero(near)
            right = np.minimum(changed + 1, len(symbol) - 1)
            rank[changed], piece[changed] = self.ranks(symbol[changed], symbol[right])
            rank[changed[(part[changed] != part[right]) | (changed == right)]] = NONE
        if not done_part:
            return symbol, part
        symbol, part = np.concatenate(done_symbol), np.concatenate(done_part)
        order = np.argsort(part, kind="stable")
        return symbol[order], part[order]

    def _ids(self, symbol: np.ndarray, word: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Symbols that are no piece become the ids of their bytes, or the unknown id."""
        odd = (symbol < 0) | (symbol >= self.n_pieces)
        if odd.any():
            code = np.where(symbol < 0, -1 - symbol, 0)
            inner = symbol >= self.n_pieces
            if inner.any():
                back = {int(self.char_symbol[c]): c for c in np.flatnonzero(self.char_symbol >= self.n_pieces)}
                code[inner] = [back[int(s)] for s in symbol[inner]]
            width = np.ones(len(symbol), np.int64)
            if self.byte_fallback:
                width[odd] = 1 + (code[odd] > 0x7F) + (code[odd] > 0x7FF) + (code[odd] > 0xFFFF)
            out = np.repeat(symbol, width)
            if self.byte_fallback:
                raw = np.frombuffer(code[odd].astype(np.uint32).tobytes().decode("utf-32-le").encode(), np.uint8)
                out[np.repeat(odd, width)] = self.byte_ids[raw]
            else:
                out[odd] = self.unknown_id
            symbol, word = out, np.repeat(word, width)
        return symbol.astype(np.int32), np.searchsorted(word, np.arange(n_words + 1))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts with an end id behind each, and where each text's ids start."""
        data, at = text_buffer(texts)
        full = np.flatnonzero(np.diff(at))
        at_full = at[full] + np.arange(len(full))
        spaced = np.insert(data, at[full], 0x20)
        parts, start = segments(binary_array(spaced, np.append(at_full, len(spaced))), self.joined)
        coded = parts.dictionary_encode()
        values, offsets = self.encode_words(coded.dictionary)
        ids, id_at = gather(values, offsets, coded.indices.to_numpy())
        # Texts without characters have only the end id.
        ends = np.zeros(len(at), np.int64)
        ends[full + 1] = np.diff(id_at[start])
        ends = np.cumsum(ends)
        return np.insert(ids, ends[1:], self.end_id), ends + np.arange(len(at))

    def decode(self, ids: np.ndarray, at: np.ndarray) -> pa.Array:
        """Texts of id sequences, without the space that encoding put in front."""
        data, byte_at = gather(self.piece_bytes, self.piece_at, ids)
        at = byte_at[at]
        full = np.diff(at) > 0
        lead = at[:-1][full]
        lead = lead[data[lead] == 0x20]
        drop = np.zeros(len(at), np.int64)
        drop[1:] = np.isin(at[:-1], lead) & full
        out = binary_array(np.delete(data, lead), at - np.cumsum(drop))
        try:
            return out.cast(pa.large_string())
        except pa.ArrowInvalid:  # ids that no text gives
            return pa.array([x.as_py().decode(errors="replace") for x in out], pa.large_string())


@lru_cache(maxsize=2)
def load_model(path: str, modified: float) -> PieceModel:
    with open(path, "rb") as f:
        return PieceModel(f.read())


def encode_decode(docs: DataFrame, model_path: str, text: str = "text", ids: str = "piece_ids", decoded: str = "decoded_text") -> DataFrame:
    """Add each text's SentencePiece ids, with an end id, and the text that they decode to.

    ``model_path`` names the model file, which every executor can read. Null and empty
    texts have the end id alone and decode to an empty text. All columns of ``docs`` are
    kept; a column named like an added one is replaced.
    """
    docs = docs.drop(ids, decoded)
    schema = T.StructType([*docs.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False)), T.StructField(decoded, T.StringType())])

    def run(batches):
        model = load_model(model_path, os.path.getmtime(model_path))
        for batch in slices(batches, text):
            values, at = model.encode(batch.column(text))
            yield with_columns(batch, {ids: list_array(pa.array(values), at), decoded: model.decode(values, at).cast(pa.string())})

    return docs.mapInArrow(run, schema)
