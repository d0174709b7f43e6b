"""Language-model scores of texts by context-tree weighting over bytes.

A byte is eight binary choices. For each choice, every context (the last 0 to DEPTH
bytes) has a Krichevsky-Trofimov estimate from its counts, and context-tree weighting
(Willems et al., 1995) mixes the estimates of all depths by how well each has coded
the corpus so far.

The tree grows with the training text, so no task holds all of it. Texts are packed
in parts, and each part lists its distinct byte runs. Runs whose contexts end alike
meet in one group, which has their branch of the tree and sends each part the
probabilities of its own runs. Only the two shortest depths are mixed in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import WORD, id_remainder, read_columns, stored

#: Longest context in bytes. A choice that came up less often than LEAST_COUNT after a context shares
#: one estimate with its siblings, which also stands for contexts never seen.
DEPTH, LEAST_COUNT = 5, 2
#: Bytes of text in a part, and groups of contexts by their last two bytes.
PART, GROUPS = 1 << 25, 256
#: Stands before and after each text. UTF-8 never has this byte.
EDGE = 255

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PIECE = 1 << 21


def framed(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts as lower-case (A to Z) bytes, DEPTH edges before each and one after, with their offsets.

    Comes in parts of about two megabytes, at least one text each.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    buffer, at = np.frombuffer(column.buffers()[2] or b"", np.uint8), 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + _PIECE, "right")) - 1)
        lengths = np.diff(ends[at: to + 1])
        starts = np.concatenate([[0], np.cumsum(lengths + DEPTH + 1)])
        out = np.full(starts[-1], EDGE, np.uint8)
        place = np.repeat(starts[:-1] + DEPTH - (ends[at: to] - ends[at]), lengths) + np.arange(lengths.sum())
        out[place] = _LOWER[buffer[ends[at]: ends[to]]]
        yield out, starts
        at = to


def run_codes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each byte of the texts with the DEPTH bytes before it, latest lowest, as one number."""
    codes = text[DEPTH:].astype(np.uint64)
    for back in range(1, DEPTH + 1):
        codes |= text[DEPTH - back: len(text) - back].astype(np.uint64) << np.uint64(8 * back)
    keep = np.ones(len(text), bool)
    for k in range(DEPTH):
        keep[starts[:-1] + k] = False
    return codes[keep[DEPTH:]]


def _sum_runs(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct codes, the sum of ``n`` for each, and where each given code went."""
    found, at = np.unique(codes, return_inverse=True)
    return found, np.bincount(at, n, len(found)).astype(np.int64), at


def pack_numbers(x: np.ndarray) -> bytes:
    """The numbers byte by byte: all first bytes, then all second ones. Sorted codes and small counts compress far better so."""
    return np.ascontiguousarray(x.view(np.uint8).reshape(-1, x.itemsize).T).tobytes()


def unpack_numbers(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers of all packed pieces, in order."""
    width = np.dtype(kind).itemsize
    pieces = [np.frombuffer(x, np.uint8).reshape(width, -1).T for x in column.to_pylist()]
    return np.ascontiguousarray(np.concatenate([np.zeros((0, width), np.uint8), *pieces])).view(kind).ravel()


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= PART:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def pack_parts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(part, grp, codes, n, docs): the rows in parts, and each part's distinct byte runs by group.

    ``n`` counts a run in the rows where ``training`` holds. The row of a part that has
    its documents has no group.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, table in enumerate(_in_parts(batches), TaskContext.get().partitionId() << 32):
            codes, n = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for batch in table.to_batches():
                for learn in (True, False):
                    for text, starts in framed(batch.filter(pa.compute.equal(batch["training"], learn))["text"]):
                        found, times = np.unique(run_codes(text, starts), return_counts=True)
                        codes.append(found)
                        n.append(times * learn)
            codes, n, _ = _sum_runs(np.concatenate(codes), np.concatenate(n))
            group = ((codes >> np.uint64(8) & np.uint64(255)) * np.uint64(31) + (codes >> np.uint64(16) & np.uint64(255))) % np.uint64(GROUPS)
            order = np.argsort(group, kind="stable")
            groups, starts = np.unique(group[order], return_index=True)
            cut = lambda x: [pack_numbers(piece) for piece in np.split(x[order], starts[1:])] if len(x) else []
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_table(table)
            none = [None] * len(groups)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k] * (len(groups) + 1), pa.int64()), pa.array([*groups.tolist(), None], pa.int32()), pa.array([*cut(codes), None], pa.binary()),
                 pa.array([*cut(n.astype(np.int32)), None], pa.binary()), pa.array([*none, sink.getvalue().to_pybytes()], pa.binary())],
                ["part", "grp", "codes", "n", "docs"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    return rows.mapInArrow(pack, "part long, grp int, codes binary, n binary, docs binary")


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5, by Stirling's series."""
    shift = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(shift)


def _code_length(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return (ones + 0.5) / (zeros + ones + 1)


class Level(NamedTuple):
    """Contexts of one length, each with one binary choice: ``node`` is 256 x context + choice."""

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    coded: np.ndarray  # logarithm of the probability that the tree from here on gave the corpus
    stop: np.ndarray  # weight of the own estimate against those of longer contexts
    rest: np.ndarray  # probability of a one after longer contexts without an estimate of their own


def shorter(level: Level, depth: int) -> tuple[Level, np.ndarray]:
    """The contexts of ``depth`` bytes, one less than in ``level``, and the row of each longer one's parent."""
    node, parent = np.unique(level.node & ((1 << 8 * (depth + 1)) - 1), return_inverse=True)
    total = lambda x: np.bincount(parent, x, len(node))
    own = level.zeros + level.ones >= LEAST_COUNT
    zeros, ones = total(level.zeros), total(level.ones)
    rest_zeros, rest_ones = total(level.zeros * ~own), total(level.ones * ~own)
    here = _code_length(zeros, ones)
    both = np.logaddexp(here, total(level.coded * own) + _code_length(rest_zeros, rest_ones)) + np.log(0.5)
    split = total(own) > 0
    return Level(node, zeros, ones, np.where(split, both, here), np.where(split, np.exp(here + np.log(0.5) - both), 1.0),
                 _estimate(rest_zeros, rest_ones)), parent


def longer(above: np.ndarray, level: Level) -> np.ndarray:
    """Mixed estimate, weight left for longer contexts, and probability of a one, from the same of each parent."""
    mixed = above[0] + above[1] * level.stop * _estimate(level.zeros, level.ones)
    left = above[1] * (1 - level.stop)
    return np.where(level.zeros + level.ones >= LEAST_COUNT, [mixed, left, mixed + left * level.rest], above)


def branches(codes: np.ndarray, n: np.ndarray) -> Iterator[tuple[list[Level], list[np.ndarray], np.ndarray]]:
    """For each of a byte's eight choices: the levels from DEPTH to 2 bytes, the parents between them, and the bit of each code.

    The first parents lead from the codes to the contexts of DEPTH bytes.
    """
    codes = codes.astype(np.int64)
    for k in range(8):
        bit = codes >> (7 - k) & 1
        node, at = np.unique(codes & ~255 | 1 << k | (codes & 255) >> (8 - k), return_inverse=True)
        zeros, ones = np.bincount(at, n * (1 - bit), len(node)), np.bincount(at, n * bit, len(node))
        levels, parents = [Level(node, zeros, ones, _code_length(zeros, ones), np.ones(len(node)), np.full(len(node), 0.5))], [at]
        for depth in range(DEPTH - 1, 1, -1):
            level, parent = shorter(levels[-1], depth)
            levels.append(level)
            parents.append(parent)
        yield levels, parents, bit


def _runs(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return _sum_runs(unpack_numbers(table["codes"], np.uint64), unpack_numbers(table["n"], np.int32))


def _branch_tops(table: pa.Table) -> pa.Table:
    codes, n, _ = _runs(table)
    tops = [levels[-1] for levels, _, _ in branches(codes, n)]
    return pa.table({name: np.concatenate([getattr(top, name) for top in tops]) for name in Level._fields})


def mix_shortest(tops: Level) -> np.ndarray:
    """What ``longer`` gives for every context of one byte, at 256 x context + choice."""
    one, _ = shorter(tops, 1)
    none, parent = shorter(one, 0)
    start = np.stack([np.zeros(len(none.node)), np.ones(len(none.node)), np.full(len(none.node), 0.5)])
    out = np.zeros((3, 1 << 16))
    out[:, one.node] = longer(longer(start, none)[:, parent], one)
    return out


def run_log10(codes: np.ndarray, n: np.ndarray, shortest: np.ndarray) -> np.ndarray:
    """log10 of the probability of each code's last byte after the others."""
    found = np.zeros(len(codes))
    for levels, parents, bit in branches(codes, n):
        state = longer(shortest[:, levels[-1].node & 0xFFFF], levels[-1])
        for level, parent in zip(levels[-2::-1], parents[:0:-1], strict=True):
            state = longer(state[:, parent], level)
        one = state[2][parents[0]]
        found += np.log10(np.where(bit, one, 1 - one))
    return found


def score_framed(text: np.ndarray, starts: np.ndarray, codes: np.ndarray, log10: np.ndarray) -> np.ndarray:
    """log10 of the probability of each framed text, its end included, given that of each run in sorted ``codes``."""
    sizes = np.diff(starts) - DEPTH
    return np.add.reduceat(log10[np.searchsorted(codes, run_codes(text, starts))], np.cumsum(sizes) - sizes)


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score, n_bytes) of each row: log10 of the text's probability, and its bytes with the end.

    The model learns from every row where ``training`` holds; a null text is empty.
    Without such rows all bytes are equally likely.
    """
    parts = stored(pack_parts(docs, training, id_column, text_column), "text-parts")
    runs = parts.where("grp is not null").select("part", "grp", "codes", "n")
    tops = runs.groupBy("grp").applyInArrow(_branch_tops, "node long, zeros double, ones double, coded double, stop double, rest double").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(mix_shortest(Level(*[tops[name].to_numpy() for name in Level._fields])))

    def send(table: pa.Table) -> pa.Table:
        codes, n, at = _runs(table)
        log10 = run_log10(codes, n, shared.value).astype(np.float32)[at]
        ends = np.cumsum([len(x) // 8 for x in table["codes"].to_pylist()])[:-1]
        return pa.table({"part": table["part"], "codes": table["codes"], "log10": pa.array([pack_numbers(x) for x in np.split(log10, ends)], pa.binary())})

    def score(texts: pa.Table, sent: pa.Table) -> pa.Table:
        codes, log10 = unpack_numbers(sent["codes"], np.uint64), unpack_numbers(sent["log10"], np.float32)
        order = np.argsort(codes)
        codes, log10, ids, scores, sizes = codes[order], log10[order].astype(float), [], [], []
        for batch in pa.ipc.open_stream(texts["docs"][0].as_buffer()):
            ids.append(batch["id"])
            for text, starts in framed(batch["text"]):
                scores.append(score_framed(text, starts, codes, log10))
                sizes.append(np.diff(starts) - DEPTH)
        return pa.table({"id": pa.chunked_array(ids), "score": np.concatenate(scores), "n_bytes": np.concatenate(sizes)})

    sent = runs.groupBy("grp").applyInArrow(send, "part long, codes binary, log10 binary")
    texts = parts.where("grp is null").select("part", "docs")
    id_type = docs.schema[id_column].dataType.simpleString()
    return (texts.groupBy("part").cogroup(sent.groupBy("part")).applyInArrow(score, f"id {id_type}, score double, n_bytes long")
            .withColumnRenamed("id", id_column))


def _tokens(text: Column) -> Column:
    """Hashes of the words, A to Z in lower case, then one end."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(lower, WORD.replace("^", "")), lambda w: w != "")
    return F.concat(F.transform(words, lambda w: F.xxhash64(w)), F.array(F.lit(0).cast("long")))


def word_baseline(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text",
                  smoothing: float = 0.1) -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score): a smoothed word-frequency model, for comparison.

    Words that make up a fixed share of the training tokens are few, so their
    counts go to every task. All other words are rare, and are joined by shuffle.
    """
    tokens = docs.select(F.col(id_column).alias("id"), training.alias("training"), F.explode(_tokens(F.col(text_column))).alias("token"))
    counts = stored(tokens.where("training").groupBy("token").agg(F.count(F.lit(1)).alias("c")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    common = F.broadcast(counts.where(F.col("c") >= F.lit(total) / 50_000))  # at most 50,000 rows
    rare = counts.where(F.col("c") < F.lit(total) / 50_000)
    part = F.log10((F.coalesce("c", F.lit(0)) + smoothing) / (total + smoothing * (distinct + 1)))
    sums = lambda joined: joined.groupBy("id").agg(F.count(F.lit(1)).alias("n_tokens"), F.count("c").alias("n_known"),
                                                   F.sum(part).alias("base_score"))
    seldom = tokens.drop("training").join(common, "token", "left_anti").join(rare, "token", "left")
    both = sums(tokens.drop("training").join(common, "token")).union(sums(seldom))
    return (both.groupBy("id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score")])
            .withColumn("train_tokens", F.lit(total).cast("long")).withColumnRenamed("id", id_column))


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of nine tenths of them, with the word-frequency baseline."""
    # Every row has a number, as ids may be null or repeat.
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    held_out = F.coalesce(id_remainder("doc_id", 10) == 0, F.lit(False))
    base = word_baseline(docs, ~held_out, "row")
    return (docs.select("row", "doc_id").join(score_texts(docs, ~held_out, "row"), "row").join(base, "row")
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "n_bytes"))
