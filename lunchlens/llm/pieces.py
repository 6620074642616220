"""SentencePiece encoding and decoding of whole tables, with the ids that the library gives.

Texts fall into chunks (a word and the spaces before it) that no piece crosses, and chunks recur,
so each task encodes a chunk once. The new chunks of a batch are joined and indexed with a suffix
array; a binary search for every piece gives the range of suffixes that start with it, that
is all places where the piece occurs. These edges are sorted by position and relaxed from left to right.

In a byte-pair model the pieces of a text are also the pieces of its beginnings, but for the last
one, and whether a piece may follow another depends on the two alone. So of all edges that end at a
place exactly one fits the edge before it, and the relaxation keeps that one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lunchlens.llm.text import schema_with

SPACE = "▁"
CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
SLICE_CHARACTERS = 2 << 20
INDEX_CHARACTERS = 200_000  # of new chunks that are indexed together
MAX_CACHED = 300_000  # chunks whose ids a Python worker remembers, the first that it met
NEVER = 1 << 40


def _merge(text: str, rank: dict[str, int]) -> list[str]:
    """Byte-pair encoding as defined: the best pair is merged, the leftmost of equals, until none is left."""
    parts = list(text)
    while len(parts) > 1:
        best, at = min((rank.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if best == NEVER:
            break
        if len(parts) == 2:
            return parts
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


@dataclass
class PieceModel:
    """What a byte-pair SentencePiece model says, as arrays. Pieces are numbered anew."""

    pieces: list[str]
    ids: np.ndarray  # the model's id of each piece
    rank: np.ndarray  # order in which pieces are merged; -1 for single characters
    left: np.ndarray  # the two pieces that each is merged from
    right: np.ndarray
    pairs: np.ndarray  # pairs of pieces that merge, as left * number of pieces + right, sorted
    pair_rank: np.ndarray
    byte_ids: np.ndarray
    surface: list[bytes]  # text of each of the model's ids

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """Load a model file. It is read here, on the driver, and sent to the tasks."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        text = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
        is_byte = [model.is_byte(i) for i in range(size)]
        if sum(is_byte) != 256 or model.encode(f"a{SPACE * 2}b") != model.encode("a  b") or any(re.search(f"[^{SPACE}]{SPACE}", t) for t in text):
            raise ValueError("only byte-pair models with byte fallback, unchanged spaces and pieces within words are supported")
        usual = [i for i in range(size) if not special[i] and not is_byte[i]]
        order = np.unique([-model.get_score(i) for i in usual], return_inverse=True)[1]
        rank = {text[i]: int(r) for i, r in zip(usual, order, strict=True)}
        halves = {text[i]: _merge(text[i], rank) for i in usual}
        usual = [i for i in usual if len(halves[text[i]]) <= 2]  # others are never reached
        pieces = [text[i] for i in usual]
        number = {p: k for k, p in enumerate(pieces)}
        pairs = {number[p[:i]] * len(pieces) + number[p[i:]]: rank[p] for p in pieces for i in range(1, len(p)) if p[:i] in number and p[i:] in number}
        keys = np.array(sorted(pairs), dtype=np.int64)
        surface = [b"" if special[i] else bytes([int(t[3:5], 16)]) if is_byte[i] else t.replace(SPACE, " ").encode() for i, t in enumerate(text)]
        return cls(
            pieces,
            np.array(usual),
            np.array([rank[p] if len(p) > 1 else -1 for p in pieces]),
            np.array([number[halves[p][0]] for p in pieces]),
            np.array([number[halves[p][-1]] for p in pieces]),
            keys,
            np.array([pairs[k] for k in keys.tolist()]),
            np.flatnonzero(is_byte),
            surface,
        )

    def follows(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether the pieces ``before`` and ``after`` stay apart when they meet.

        The merges that made the two are undone, the latest first. They stay apart if at no time
        the pieces at their border would have merged before the next merge within them.
        Numbers past the last piece stand for characters without one; these never merge.
        """
        fits, n = np.ones(len(before), dtype=bool), len(self.pieces)
        todo, a, b, limit = np.arange(len(before)), before, after, np.full(len(before), NEVER)
        todo = todo[(a < n) & (b < n)]
        a, b, limit = a[todo], b[todo], limit[todo]
        while len(todo):
            at = np.minimum(np.searchsorted(self.pairs, a * n + b), len(self.pairs) - 1)
            meets = np.where(self.pairs[at] == a * n + b, self.pair_rank[at], NEVER) < limit
            fits[todo[meets]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            on = ~meets & ((rank_a >= 0) | (rank_b >= 0))
            undo_a = rank_a > rank_b
            limit = np.where(undo_a, rank_a, rank_b + 1)[on]
            a, b, todo = np.where(undo_a, self.right[a], a)[on], np.where(undo_a, b, self.left[b])[on], todo[on]
        return fits


def find_pieces(codes: np.ndarray, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every place where a piece occurs in a text: positions and piece numbers.

    ``codes`` holds the text's characters as code points plus one; 0 separates its parts.
    """
    letters, text = np.unique(np.append(codes, 0), return_inverse=True)
    longest = max(map(len, pieces))
    bits = int(len(letters)).bit_length()
    width = 62 // bits  # characters that fit one number
    columns = -(-longest // width)
    padded = np.concatenate((text, np.zeros(width * columns, dtype=np.int64)))
    packed = np.zeros(len(padded) - width + 1, dtype=np.int64)
    for k in range(width):
        packed = (packed << bits) | padded[k : k + len(packed)]
    keys = [packed[width * c : width * c + len(codes)] for c in range(columns)]
    suffixes = np.lexsort(keys[::-1])
    keys = [k[suffixes] for k in keys]

    points = np.frombuffer("".join(pieces).encode("utf-32-le"), dtype="<u4").astype(np.int64) + 1
    size = np.array([len(p) for p in pieces])
    known = np.logical_and.reduceat(np.isin(points, letters), np.cumsum(size) - size)
    points, some, size = points[np.repeat(known, size)], np.flatnonzero(known), size[known]
    cell = np.repeat(np.arange(len(some)) * width * columns - (np.cumsum(size) - size), size) + np.arange(len(points))
    bounds = []
    for rest in (0, (1 << bits) - 1):  # the first suffix not below the piece, and the first past its continuations
        table = np.full(len(some) * width * columns, rest, dtype=np.int64)
        table[cell] = np.searchsorted(letters, points)
        table = table.reshape(len(some), columns, width)
        wanted = [np.bitwise_or.reduce(table[:, c] << (bits * np.arange(width - 1, -1, -1)), axis=1) for c in range(columns)]
        low, high = np.zeros(len(some), np.int64), np.full(len(some), len(codes))
        while (low < high).any():
            middle = np.minimum((low + high) // 2, len(codes) - 1)
            below, same = np.zeros(len(some), bool), np.ones(len(some), bool)
            for key, want in zip(keys, wanted, strict=True):
                here = key[middle]
                below |= same & (here < want)
                same &= here == want
            below |= same & (rest > 0)
            move = low < high
            low, high = np.where(move & below, middle + 1, low), np.where(move & ~below, middle, high)
        bounds.append(low)
    count = bounds[1] - bounds[0]
    place = np.repeat(bounds[0] - (np.cumsum(count) - count), count) + np.arange(count.sum())
    return suffixes[place], np.repeat(some, count)


def encode_chunks(model: PieceModel, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all chunks, one after another, and how many each has."""
    length = np.array([len(c) for c in chunks])
    first = np.cumsum(length + 1) - (length + 1)  # a separator follows each chunk
    chunk = np.repeat(np.arange(len(chunks)), length)
    points = np.frombuffer("".join(chunks).encode("utf-32-le"), dtype="<u4").astype(np.int64) + 1
    codes = np.zeros(len(points) + len(chunks), dtype=np.int64)
    at = np.arange(len(points)) + chunk
    codes[at] = points
    start, piece = find_pieces(codes, model.pieces)
    size = np.array([len(p) for p in model.pieces])[piece]
    bare = np.ones(len(codes), dtype=bool)
    bare[start[size == 1]] = False
    bare = at[bare[at]]  # characters without a piece are edges too
    n = len(model.pieces)
    start, piece = np.concatenate((start, bare)), np.concatenate((piece, n + codes[bare] - 1))
    size = np.concatenate((size, np.ones(len(bare), np.int64)))

    owner = np.zeros(len(codes), dtype=np.int64)
    owner[at] = chunk
    reach = start + size - first[owner[start]]  # where an edge ends within its chunk
    order = np.argsort(reach, kind="stable")
    start, piece, size, reach = start[order], piece[order], size[order], reach[order]
    last, back = np.full(len(codes) + 1, -1), np.zeros(len(codes) + 1, dtype=np.int64)
    initial = np.zeros(len(codes) + 1, dtype=bool)
    initial[first] = True
    for lo, hi in zip(*(lambda e: (e[:-1], e[1:]))(np.searchsorted(reach, np.arange(1, length.max() + 2))), strict=True):
        s, p = start[lo:hi], piece[lo:hi]
        fits = initial[s]
        inner = np.flatnonzero(~fits & (last[s] >= 0))
        fits[inner] = model.follows(last[s[inner]], p[inner])
        end = s[fits] + size[lo:hi][fits]
        last[end], back[end] = p[fits], size[lo:hi][fits]

    place, active = first + length, np.arange(len(chunks))
    found, steps = [], 0
    while len(active):  # from the end of every chunk back to its start
        if (last[place] < 0).any():
            raise ValueError("the model's merges are not in order, so its pieces cannot be matched from the left")
        found.append((active, np.full(len(active), -steps), last[place]))
        place = place - back[place]
        on = place > first[active]
        active, place, steps = active[on], place[on], steps + 1
    owner, turn, piece = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((turn, owner))
    owner, piece = owner[order], piece[order]
    ids = model.ids[np.minimum(piece, n - 1)]
    if (piece >= n).any():  # characters without a piece become the bytes of their UTF-8 form
        as_bytes = {p: model.byte_ids[list(chr(p - n).encode())] for p in np.unique(piece[piece >= n]).tolist()}
        width = np.ones(len(piece), dtype=np.int64)
        for p, b in as_bytes.items():
            width[piece == p] = len(b)
        to = np.cumsum(width) - width
        spread = np.repeat(ids, width)
        for p, b in as_bytes.items():
            for k, byte in enumerate(b):
                spread[to[piece == p] + k] = byte
        ids, owner = spread, np.repeat(owner, width)
    return ids, np.bincount(owner, minlength=len(chunks))


class Numbering(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


@dataclass
class Encoder:
    """Encodes texts and remembers the ids of chunks."""

    model: PieceModel
    number: Numbering = field(default_factory=Numbering)
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    size: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and how many each has."""
        number, known, places, counts = self.number, len(self.number), [], []
        for text in texts:
            chunks = CHUNK.findall(SPACE + text.replace(" ", SPACE)) if text else []
            places += map(number.__getitem__, chunks)
            counts.append(len(chunks))
        new = list(islice(number, known, None))
        bounds = np.searchsorted(np.cumsum([len(c) for c in new]), np.arange(0, sum(map(len, new)), INDEX_CHARACTERS))
        parts = [encode_chunks(self.model, new[a:b]) for a, b in pairwise([*np.unique(bounds).tolist(), len(new)]) if a < b]
        if parts:
            self.ids = np.concatenate([self.ids, *(ids.astype(np.int32) for ids, _ in parts)])
            self.size = np.concatenate([self.size, *(size for _, size in parts)])
        places = np.array(places, dtype=np.int64)
        start, size = (np.cumsum(self.size) - self.size)[places], self.size[places]
        total = np.concatenate(([0], np.cumsum(size)))
        ids = self.ids[np.repeat(start - total[:-1], size) + np.arange(total[-1])]
        if len(number) > MAX_CACHED:  # frequent chunks come early, so the last ones go
            for _ in range(len(number) - MAX_CACHED):
                number.popitem()
            self.size = self.size[:MAX_CACHED].copy()
            self.ids = self.ids[: self.size.sum()].copy()
        return ids, np.diff(total[np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))])


_encoder: list[Encoder] = []  # of this Python worker, kept for its next tasks


def _encoder_for(model: PieceModel) -> Encoder:
    if not _encoder or _encoder[0].model.surface != model.surface or not np.array_equal(_encoder[0].model.rank, model.rank):
        _encoder[:] = [Encoder(model)]
    return _encoder[0]


def encode_text(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of the whole ``text``, in place of a column of that name.

    Empty texts have no ids; missing texts have missing ids.
    """
    docs = docs.drop("token_ids").withColumn("text", F.col("text").cast("string"))
    return docs.mapInArrow(partial(_encode, model=model), schema_with(docs, "token_ids array<int>"))


def _encode(batches: Iterator[pa.RecordBatch], model: PieceModel) -> Iterator[pa.RecordBatch]:
    encoder = _encoder_for(model)
    for batch in batches:
        texts = batch.column("text").to_pylist()
        first = 0
        while first < len(texts):
            last, size = first, 0
            while last < len(texts) and (last == first or size + len(texts[last] or "") <= SLICE_CHARACTERS):
                size += len(texts[last] or "")
                last += 1
            ids, counts = encoder.encode([t or "" for t in texts[first:last]])
            at = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            missing = pa.array([t is None for t in texts[first:last]])
            lists = pa.ListArray.from_arrays(pa.array(at), pa.array(ids, pa.int32()), mask=missing)
            yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns, lists], [*batch.schema.names, "token_ids"])
            first = last


def decode_ids(tokens: DataFrame, model: PieceModel) -> DataFrame:
    """``tokens`` with ``decoded``, the text of ``token_ids``, in place of a column of that name.

    This is the text that was encoded, except that the character U+2581 comes back as a space.
    Bytes that are no UTF-8 become replacement characters. Missing ids have a missing text.

    Pieces are looked up in an array that Spark makes once from one string; they are joined as
    hexadecimal digits, since a piece may be a part of a character.
    """
    surface = F.split(F.lit(",".join(s.hex() for s in model.surface)), ",")
    text = F.unhex(F.array_join(F.transform("token_ids", lambda i: F.get(surface, i)), ""))
    # the space that encoding puts before a text goes
    return tokens.withColumn("decoded", F.substring(F.make_valid_utf8(text.cast("string")), 2, 2**31 - 1))
