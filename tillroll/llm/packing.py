"""Harmonic packing of tokenised documents into training sequences.

Pieces of documents are sorted into reciprocal-capacity classes: class k takes
pieces longer than capacity / (k + 1) and up to capacity / k, and a sequence of
that class is full when it holds k pieces. Cuts are free, so documents are cut at
the upper ends of the classes, where k pieces fill a sequence exactly. Each task
fills sequences on its own, with at most one open sequence a class, so nothing is
shuffled and memory stays bounded. What its open sequences hold at the end is
laid end to end, which leaves one sequence a task that may be short.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.llm.common import read_columns

#: Tokens of a sequence, and the id that ends each document.
CAPACITY, END_ID = 2048, 1
#: Below capacity / FINE a piece is not cut any more.
FINE = 32

#: How the vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The vocabulary's one added token, which has an id of its own wherever a text holds it.
MARK, MARK_ID = "<|endoftext|>", 50256

_KNOWN: dict[str, Callable[[str], bytes]] = {}


class _Spaced(dict):
    """Token ids, as bytes, of a word after a single space; None if the word's ends leave them open."""

    def __init__(self, encode: Callable[[str], bytes], limit: int = 400_000):
        self.encode, self.limit = encode, limit

    def __missing__(self, word: str) -> bytes | None:
        if len(self) >= self.limit:
            self.clear()
        open_end = not word or word[0].isspace() or word[-1].isspace()
        found = self[word] = None if open_end else self.encode(" " + word)
        return found


def token_encoder(ranks_file: str) -> Callable[[str], bytes]:
    """Text to token ids, 4 little-endian bytes each, by a byte-level BPE rank file; MARK is one token.

    A space between two visible characters always starts a new piece of text, so
    words are encoded once and then looked up.
    """
    if ranks_file not in _KNOWN:
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        plain = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

        def encode(text: str) -> bytes:
            ids = plain.encode_ordinary(text)
            return struct.pack(f"<{len(ids)}I", *ids)

        spaced = _Spaced(encode)

        def encode_words(text: str) -> bytes:
            first, *rest = text.split(" ")
            if not first or first[-1].isspace():
                return encode(text)
            try:
                return encode(first) + b"".join([spaced[w] for w in rest])
            except TypeError:  # white space beside a space: its pieces depend on both sides
                return encode(text)

        mark = struct.pack("<I", MARK_ID)
        _KNOWN[ranks_file] = lambda text: mark.join(map(encode_words, text.split(MARK)))
    return _KNOWN[ranks_file]


def cut_lengths(n: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces of a document of ``n`` tokens."""
    out = [capacity] * (n // capacity)
    rest = n % capacity
    while rest * FINE > capacity:
        out.append(capacity // -(-capacity // rest))
        rest -= out[-1]
    return out + [rest] * (rest > 0)


def fill(pieces: Iterator[tuple], capacity: int = CAPACITY) -> Iterator[list[tuple]]:
    """Pack (..., start, ids) pieces, where ids has 4 bytes a token, into sequences of at most ``capacity`` tokens."""
    waiting: dict[int, list[tuple]] = {}
    for piece in pieces:
        k = capacity * 4 // len(piece[-1])
        group = waiting.setdefault(k, [])
        group.append(piece)
        if len(group) == k:
            yield waiting.pop(k)
    last, room = [], capacity * 4
    for *key, start, ids in (piece for k in sorted(waiting) for piece in waiting[k]):
        while ids:
            last.append((*key, start, ids[:room]))
            start, ids, room = start + len(last[-1][-1]) // 4, ids[room:], room - len(last[-1][-1])
            if not room:
                yield last
                last, room = [], capacity * 4
    if last:
        yield last


def padded_length(n: int, capacity: int = CAPACITY) -> int:
    """Sequences are padded to the capacity, except those whose length is a power of two."""
    return n if n & (n - 1) == 0 else capacity


def pack_documents(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text",
                   capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenise and pack every document; one row a piece.

    Columns: the id, start (the document's tokens before the piece), length,
    token_ids (little-endian unsigned 32-bit integers; ``numpy.frombuffer(x, "<u4")``),
    doc_tokens, sequence_id, offset (the piece's place in its sequence) and
    padded_length of the sequence. A null text is empty and holds only the end id.
    Rows with equal or null ids are packed as they come.
    """
    whole = T.LongType()
    schema = (T.StructType().add("id", docs.schema[id_column].dataType).add("start", whole).add("length", whole)
              .add("token_ids", T.BinaryType()).add("doc_tokens", whole).add("sequence_id", whole)
              .add("offset", whole).add("padded_length", whole))
    arrow_schema = to_arrow_schema(schema)
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(ranks_file)
        number = TaskContext.get().partitionId() << 33

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                for key, text in zip(batch[0].to_pylist(), batch[1], strict=True):
                    ids, start = encode(text.as_py() or "") + end, 0
                    for n in cut_lengths(len(ids) // 4, capacity):
                        yield key, len(ids) // 4, start, ids[4 * start: 4 * (start + n)]
                        start += n

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(zip(*rows, strict=True), arrow_schema, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in columns], schema=arrow_schema)

        rows: list[tuple] = []
        for sequence in fill(pieces(), capacity):
            offset, whole = 0, padded_length(sum(len(p[-1]) for p in sequence) // 4, capacity)
            for key, total, start, ids in sequence:
                rows.append((key, start, len(ids) // 4, ids, total, number, offset, whole))
                offset += len(ids) // 4
            number += 1
            if len(rows) > 4096:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    return docs.select(F.col(id_column).alias("id"), text_column).mapInArrow(pack, schema).withColumnRenamed("id", id_column)


def vocabulary_file(folder: str | None = None) -> str:
    """The rank file of the 50,000-entry byte-level vocabulary; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences; a checksum stands for the ids of each piece."""
    packed = pack_documents(read_columns(spark, data_dir, "documents", "doc_id", "text"), vocabulary_file())
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "padded_length")
