"""Encodes texts with a SentencePiece vocabulary, and decodes them.

Texts are cut into units that no piece spans, and each distinct unit is encoded once. The
units of a batch are laid end to end and indexed by a suffix array. A binary search finds
the range of suffixes that begin with a piece, which is every place where it occurs. These
occurrences are the edges of a graph over text positions. They are sorted by position and
relaxed from left to right: a piece extends the encoding that ends where it begins if the
merge rules leave it apart from the piece before. Exactly one encoding reaches each
position, the one that merging the whole unit step by step ends in.

Characters that are in no piece become the pieces of their bytes. Decoding gives every text
back, but for the sign that pieces write for a space, which comes back as a space. A null
text stays null, an empty one has no pieces; repeated rows are encoded alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelens.llm.corpus import table, vocabulary_file
from pricelens.llm.fertility import WordTokens, spread
from pricelens.llm.text_arrays import Splitter, among, text_slices
from pricelens.session import ship_package

SPACE = "▁"
BATCH = 50_000


class Vocabulary:
    """The pieces of a model of the merging kind, with byte pieces for other characters."""

    def __init__(self, model: bytes):
        import sentencepiece

        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(reader.get_piece_size())
        self.plain = [i for i in ids if not (reader.is_byte(i) or reader.is_control(i) or reader.is_unknown(i) or reader.is_unused(i))]
        self.pieces = {i: reader.id_to_piece(i) for i in self.plain}
        self.number = {piece: i for i, piece in self.pieces.items()}
        self.score = {piece: reader.get_score(i) for piece, i in self.number.items()}
        self.bytes = np.array([reader.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.size = len(ids)
        self.longest = max(map(len, self.number))
        alphabet = sorted({ord(c) for piece in self.number for c in piece})
        self.sign = np.full(0x110000, len(alphabet) + 1, np.uint16)
        self.sign[alphabet] = np.arange(1, len(alphabet) + 1)
        self.other = len(alphabet) + 1
        self.single = np.full(self.other + 1, -1)
        for c in alphabet:
            self.single[self.sign[c]] = self.number.get(chr(c), -1)
        self.length = np.array([len(self.pieces[i]) for i in self.plain])
        self.keys = self.padded([self.pieces[i] for i in self.plain], 0)
        self.ends = self.padded([self.pieces[i] for i in self.plain], 0xFFFF)
        raw = [self.pieces[i].replace(SPACE, " ").encode() if i in self.pieces else b"" for i in ids]
        for b in range(256):
            raw[self.bytes[b]] = bytes([b])
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        self.raw_length = np.array(list(map(len, raw)))
        self.raw_begin = np.cumsum(self.raw_length) - self.raw_length
        #: Single bytes that no piece of several characters holds: texts can be cut around them.
        inside = {c for piece in self.number if len(piece) > 1 for c in piece}
        self.apart = bytes(b for b in range(1, 128) if chr(b) not in inside and b != 32)
        self.pairs, self.stay = np.zeros(0, np.int64), np.zeros(0, bool)

    def padded(self, pieces: list[str], filler: int) -> np.ndarray:
        signs = np.full((len(pieces), self.longest), filler, ">u2")
        for row, piece in zip(signs, pieces):
            row[: len(piece)] = self.sign[list(map(ord, piece))]
        return signs.view(f"S{2 * self.longest}").ravel()

    def merged(self, text: str) -> list[str]:
        """What merging the best-scored neighbours, leftmost first, makes of a short text."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether merging keeps these pairs of pieces as they are; before the first piece stands -1, for an unknown sign -2."""
        free = (before < 0) & (after < 0)
        keys = (before + 2).astype(np.int64) * (self.size + 2) + after + 2
        distinct = np.unique(keys[~free])
        new = distinct[~among(distinct, self.pairs)]
        if len(new):
            verdicts = []
            for key in new.tolist():
                a, b = (self.pieces.get(k - 2, "") for k in divmod(key, self.size + 2))
                verdicts.append(self.merged(a + b) == [piece for piece in (a, b) if piece])
            order = np.argsort(pairs := np.concatenate([self.pairs, new]))
            self.pairs, self.stay = pairs[order], np.concatenate([self.stay, verdicts])[order]
        result = np.ones(len(keys), bool)
        result[~free] = self.stay[np.searchsorted(self.pairs, keys[~free])]
        return result

    def encode(self, units: list[str]) -> list[list[int]]:
        return [tokens for at in range(0, len(units), BATCH) for tokens in self.encode_batch(units[at : at + BATCH])]

    def encode_batch(self, units: list[str]) -> list[list[int]]:
        text = "\0".join(units).replace(" ", SPACE) + "\0"
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        signs = self.sign[points]
        ends = np.cumsum([len(u) + 1 for u in units]) - 1
        begins = np.append(0, ends[:-1] + 1)
        around = np.concatenate([signs, np.zeros(self.longest, np.uint16)]).astype(">u2")
        suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(around, self.longest)[: len(signs)]).view(f"S{2 * self.longest}").ravel()
        order = np.argsort(suffixes)
        ranked = suffixes[order]
        low, high = np.searchsorted(ranked, self.keys), np.searchsorted(ranked, self.ends, side="right")
        count = high - low
        start = order[spread(low, count)]
        piece, length = np.repeat(self.plain, count), np.repeat(self.length, count)
        unknown = np.flatnonzero(self.single[signs] < 0)
        unknown = unknown[~among(unknown, ends)]
        start = np.concatenate([start, unknown])
        piece = np.concatenate([piece, np.full(len(unknown), -2)])
        length = np.concatenate([length, np.ones(len(unknown), np.int64)])

        depth = start - begins[np.searchsorted(begins, start, side="right") - 1]
        by_depth = np.argsort(depth, kind="stable")
        start, piece, length = start[by_depth], piece[by_depth], length[by_depth]
        last = np.full(len(signs) + 1, -3)
        last[begins] = -1
        cuts = np.flatnonzero(np.diff(depth[by_depth], prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(start)]):
            s, p, n = start[a:b], piece[a:b], length[a:b]
            reached = last[s] != -3
            s, p, n = s[reached], p[reached], n[reached]
            fits = self.stay_apart(last[s], p)
            last[s[fits] + n[fits]] = p[fits]

        steps = np.ones(self.size + 3, np.int64)
        steps[self.plain] = self.length
        at, unit, found = ends.copy(), np.arange(len(units)), []
        going = at > begins
        at, unit = at[going], unit[going]
        while len(at):
            token = last[at]
            at = at - steps[token]
            found.append((unit, at, token))
            going = at > begins[unit]
            at, unit = at[going], unit[going]
        if not found:
            return [[] for _ in units]
        unit, at, token = (np.concatenate(side) for side in zip(*found))
        token, unit = token[np.argsort(at)], unit[np.argsort(at)]
        at = np.sort(at)
        lists = [part.tolist() for part in np.split(token, np.cumsum(np.bincount(unit, minlength=len(units)))[:-1])]
        for k in np.unique(unit[token == -2]):
            places = iter(at[unit == k])
            lists[k] = [i for t, p in zip(lists[k], places) for i in ([t] if t >= 0 else self.bytes[list(text[p].encode("utf-8", "replace"))].tolist())]
        return lists


@lru_cache(maxsize=1)
def vocabulary(model: bytes) -> Vocabulary:
    """One per worker process, so that what it has learned about pairs serves all its tasks."""
    return Vocabulary(model)


def encode_texts(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    """Batches of texts, the first column, with their pieces and whether decoding restores them in its place."""
    words = vocabulary(model)
    store, hasher = WordTokens(words.encode), Splitter(b"")
    apart = np.isin(np.arange(256), list(words.apart))
    for batch in batches:
        for rows, data, offsets in text_slices(batch.column(0)):
            filled = np.flatnonzero(np.diff(offsets))
            spaced = np.insert(data, offsets[filled], 32)
            moved = offsets + np.searchsorted(filled, np.arange(len(offsets)))
            space, alone = spaced == 32, apart[spaced]
            first = alone | space
            first[1:] &= ~(space[1:] & space[:-1])
            first[1:] |= alone[:-1]
            first[moved[filled]] = True
            starts = np.flatnonzero(first)
            ends = np.append(starts[1:], len(spaced))[: len(starts)]
            begin, count = store.of(hasher.hashes(spaced, starts), spaced, starts, ends)
            pieces = store.tokens[spread(begin, count)]
            total = np.concatenate([[0], np.cumsum(count)])[np.searchsorted(starts, moved)]
            lists = pa.ListArray.from_arrays(pa.array(total.astype(np.int32)), pa.array(pieces))
            back = words.raw[spread(words.raw_begin[pieces], words.raw_length[pieces])]
            bounds = np.concatenate([[0], np.cumsum(words.raw_length[pieces])])[total]
            same = [np.array_equal(back[a:b], spaced[c:d]) for a, b, c, d in zip(bounds, bounds[1:], moved, moved[1:])]
            lists = pc.if_else(batch.column(0)[rows].is_null(), None, lists)
            yield pa.RecordBatch.from_arrays([lists, pa.array(same), *batch[rows].columns[1:]], names=["pieces", "restored", *batch.schema.names[1:]])


def decode_pieces(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) of (doc_id, pieces) batches."""
    words = vocabulary(model)
    for batch in batches:
        texts = []
        for pieces in batch.column(1):
            if pieces.is_valid:
                ids = np.array(pieces.values, np.int64)
                texts.append(words.raw[spread(words.raw_begin[ids], words.raw_length[ids])].tobytes()[1:].decode("utf-8", "replace"))
            else:
                texts.append(None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])


def encoded(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with the columns ``pieces`` and ``restored``, which tells that decoding gives the text back."""
    ship_package(docs.sparkSession)
    names = [f"own_{k}" for k in range(len(docs.columns))]
    own = docs.select(F.col("text"), *(F.col(f"`{name}`").alias(own) for name, own in zip(docs.columns, names)))
    schema = StructType([*StructType.fromDDL("pieces array<int>, restored boolean"), *own.schema[1:]])
    found = own.mapInArrow(lambda b: encode_texts(b, model), schema)
    kept = (F.col(own).alias(name) for own, name in zip(names, docs.columns) if name not in ("pieces", "restored"))
    return found.select(*kept, "pieces", "restored")


def decoded(pieces: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, text) of (doc_id, pieces) rows."""
    ship_package(pieces.sparkSession)
    return pieces.select("doc_id", "pieces").mapInArrow(lambda b: decode_pieces(b, model), "doc_id long, text string")


def run_encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document."""
    return encoded(table(spark, folder, "documents").select("doc_id", "text"), vocabulary_file("piece_bpe_32k.model")).drop("text")
