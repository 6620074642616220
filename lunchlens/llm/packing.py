"""Packing tokenised documents into training sequences with next to no padding.

Documents are dealt at random into groups of bounded size. Each group is packed by itself with
first-fit decreasing: the largest pieces come first, and each goes to the first sequence with room
for it, found in a tournament tree of the room left. What stays free is then filled with pieces
cut from the emptiest sequences.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEQUENCE_BITS = 32  # the lower bits of a sequence's number count within its group
KNOWN_WORDS = 1_000_000  # words and parts of words whose ids an executor's Python process remembers
ROWS = 500  # documents encoded at a time
#: Texts of white space, ASCII and Latin letters. Their lower case is plain, and so is what counts as a letter.
PLAIN = re.compile(r"[\t-\r -~\xA0À-įı-ſ]*")
#: How tokenizers that lower-case and drop white space split a plain word.
PARTS = re.compile(r"[a-zß-öø-ſ]+|[0-9]|'s|'t|'re|'ve|'m|'ll|'d|[^a-z0-9ß-öø-ſ]+")


def byte_letters() -> str:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves, the others from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in own else next(others)) for b in range(256))


class WordEncoder:
    """Encodes texts with a byte-pair tokenizer that lower-cases, drops white space and splits words as ``PARTS`` does.

    The ids equal the tokenizer's own. Each new part of a plain word is encoded once and remembered, as
    the same words come back all the time. Texts that aren't plain are left to the tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.tokenizer, self.pairs, self.letters = tokenizer, tokenizer.model, byte_letters()
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit numbers."""
        if not PLAIN.fullmatch(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words = text.split()
        if len(self.words) + len(self.parts) > KNOWN_WORDS:
            self.words.clear()
            self.parts.clear()
        for word in set(words).difference(self.words):
            self.words[word] = b"".join(map(self._part, PARTS.findall(word.lower())))
        return b"".join(map(self.words.__getitem__, words))

    def _part(self, part: str) -> bytes:
        if part not in self.parts:
            letters = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
            self.parts[part] = b"".join([t.id.to_bytes(4, "little") for t in self.pairs.tokenize(letters)])
        return self.parts[part]


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """The encoder for a tokenizer's JSON, kept for the next task of the same process."""
    return WordEncoder(Tokenizer.from_str(tokenizer))


def encoded_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int, groups: int) -> DataFrame:
    """Every document as pieces of ``length`` tokens and a last one of the rest, each dealt to a group.

    ``tokenizer`` is the content of a tokenizer's JSON file. Returns ``doc_id``, ``start``, ``tokens``,
    ``doc_tokens`` and ``group``. The group follows from a piece's content, so that a task that is run
    again deals alike; repeats of one piece count on, so that they spread as well.
    """
    source = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    schema = source.select("doc_id").schema.add("start", "long").add("tokens", "binary").add("doc_tokens", "long").add("group", "long")
    return source.mapInArrow(partial(_encode, tokenizer=tokenizer, end_id=end_id, length=length, groups=groups), schema)


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, length: int, groups: int) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    encoder, seen = word_encoder(tokenizer), Counter()
    end = np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            ids, pieces = part.column("doc_id"), []
            for row, tokens in enumerate(map(encoder.encode, part.column("text").to_pylist())):
                tokens += end
                for start in range(0, len(tokens), 4 * length):
                    piece = tokens[start : start + 4 * length]
                    content = zlib.crc32(piece, zlib.crc32(f"{ids[row]} {start}".encode()))
                    seen[content] += 1
                    group = zlib.crc32(f"{content} {seen[content]}".encode()) % groups
                    pieces.append((row, start // 4, piece, len(tokens) // 4, group))
            rows, *columns = zip(*pieces)
            columns = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), *columns], ["doc_id", "start", "tokens", "doc_tokens", "group"])


def first_fit(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item, taken in order: the first bin with room for it.

    The bins are the leaves of a tournament tree whose nodes hold the most room below them.
    """
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    bins = []
    for size in sizes:
        node = 1
        while node < leaves:
            node *= 2
            node += room[node] < size
        bins.append(node - leaves)
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def fill_gaps(bins: list[list[tuple[int, int, int]]], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Move tokens from the emptiest bins into the room of the others, until one bin at most isn't full.

    A bin is a list of pieces (item, first token, number of tokens). What the last bin holds is dealt
    to bins whose sizes are powers of two, which need no padding either.
    """
    size = lambda pieces: sum(n for _, _, n in pieces)
    full = [b for b in bins if size(b) == capacity]
    rest = sorted((b for b in bins if size(b) < capacity), key=size)
    loose = [piece for b in rest for piece in b]  # the emptiest bins' pieces come first
    n_full, left = divmod(size(loose), capacity)
    keep = rest[len(rest) - n_full :] if n_full else []
    loose = loose[: len(loose) - sum(map(len, keep))][::-1]
    powers = [1 << bit for bit in reversed(range(left.bit_length())) if left >> bit & 1]
    for pieces, goal in zip([*keep, *([] for _ in powers)], [capacity] * n_full + powers):
        gap = goal - size(pieces)
        while gap:
            item, first, n = loose.pop()
            taken = min(n, gap)
            pieces.append((item, first, taken))
            if taken < n:
                loose.append((item, first + taken, n - taken))
            gap -= taken
        full.append(pieces)
    return full


def _pack(group: pa.Table, length: int) -> pa.Table:
    group = group.append_column("size", pa.array([len(t) // 4 for t in group["tokens"].to_pylist()], pa.int64()))
    group = group.sort_by([("size", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
    sizes, starts, tokens = (group[c].to_pylist() for c in ("size", "start", "tokens"))
    whole = sum(s == length for s in sizes)  # these come first and fill a sequence each
    bins: dict[int, list] = {}
    for item, b in enumerate(first_fit(sizes[whole:], length), whole):
        bins.setdefault(b, []).append((item, 0, sizes[item]))
    sequences = [[(item, 0, length)] for item in range(whole)] + fill_gaps(list(bins.values()), length)
    number = group["group"][0].as_py() << SEQUENCE_BITS
    rows = []
    for k, pieces in enumerate(sequences):
        offset = 0
        for item, first, n in pieces:
            rows.append((item, starts[item] + first, tokens[item][4 * first : 4 * (first + n)], number + k, offset))
            offset += n
    items, start, cut, sequence, offset = zip(*rows)
    found = group.select(["doc_id", "doc_tokens"]).take(pa.array(items))
    columns = [found["doc_id"], pa.array(start, pa.int64()), pa.array(cut, pa.binary()), found["doc_tokens"], pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())]
    return pa.table(columns, ["doc_id", "start", "tokens", "doc_tokens", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048, group_bytes: int = 16 << 20) -> DataFrame:
    """Pack the tokens of all ``docs`` into sequences of at most ``length`` tokens.

    ``tokenizer`` is the content of a tokenizer's JSON file; ``end_id`` ends every document. All sequences
    hold ``length`` tokens, but for a few in each group of documents, whose sizes are powers of two.
    A group holds about ``group_bytes`` of text. Documents longer than a sequence are cut, others only to fill gaps.

    Returns one row per piece: ``doc_id``, ``start`` (the tokens of its document before it), ``tokens``
    (little-endian unsigned 32-bit ids, as ``numpy.frombuffer`` reads them), ``doc_tokens`` (all tokens of the
    document), ``sequence_id`` and ``offset`` (its place in the sequence). Missing and empty texts
    have only the end token. Rows without ``doc_id``, or with the same one, are documents of their own; other columns
    are ignored. An empty table has no sequences. A text's tokens are held by one task, 4 bytes each.
    """
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    pieces = encoded_pieces(docs, tokenizer, end_id, length, 1 + size // group_bytes)
    schema = pieces.select("doc_id", "start", "tokens", "doc_tokens").schema.add("sequence_id", "long").add("offset", "long")

    def pack(group: pa.Table) -> pa.Table:
        return _pack(group, length)

    return pieces.groupBy("group").applyInArrow(pack, schema)
