"""Near copies of documents: a Jaccard join on word n-grams, found by MinHash bands.

1. Texts with the same words are one node, however many rows hold them.
2. A node's n-grams give MinHash values. Values are cut into bands of equal
   length; nodes that agree in a whole band share a bucket. The number of bands
   follows from the similarity and the recall asked for.
3. Buckets join nodes into clusters, and the full n-gram sets of each cluster are
   compared in blocks (see :mod:`tillroll.llm.linking`).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read_columns, stored, word_hashes
from tillroll.llm.linking import candidate_clusters, label_rows, links_in_clusters

#: Words of an n-gram, and the least Jaccard similarity of a link.
N_WORDS, SIMILARITY = 5, 0.8

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SLICE = 1 << 20


def choose_bands(similarity: float, recall: float, rows: int = 7) -> int:
    """Bands of ``rows`` values each, so that a pair just at ``similarity`` shares one with ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of ``n`` neighbouring word hashes."""
    out = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        out *= _MIX
        out += words[k: len(words) - n + 1 + k]
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(29)
    return out


def band_hashes(words: np.ndarray, starts: np.ndarray, n: int, bands: int, rows: int) -> np.ndarray:
    """One row of ``bands`` bucket numbers for each text; ``starts`` are offsets in ``words``, with the end."""
    grams = ngram_hashes(words, n)
    within = np.ones(len(grams), bool)
    for k in range(1, n):  # runs that reach into the next text
        within[starts[1:-1] - k] = False
    grams, first = grams[within], starts[:-1] - (n - 1) * np.arange(len(starts) - 1)
    factors = np.random.default_rng(0).integers(0, 2**63, (bands * rows + 1) // 2, np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.empty((2 * len(factors), len(first)), np.uint64)
    for k, factor in enumerate(factors):  # each product gives two values, its upper and its lower half
        product = grams * factor
        least[2 * k] = np.minimum.reduceat((product >> np.uint64(32)).astype(np.uint32), first)
        least[2 * k + 1] = np.minimum.reduceat(product.astype(np.uint32), first)
    out = np.empty((len(first), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(first), band + 1, np.uint64) * _MIX
        for row in least[band * rows: (band + 1) * rows]:
            key = (key ^ row) * np.uint64(0xD6E8FEB86659FD93)
            key ^= key >> np.uint64(32)
        out[:, band] = key
    return out


def jaccard_matcher(n: int, similarity: float):
    """Links between texts, given their word hashes, whose n-gram sets are at least so alike."""

    def grams_of(texts: list) -> list[np.ndarray]:
        return [np.unique(ngram_hashes(np.asarray(t, np.int64).view(np.uint64), n)) for t in texts]

    def match(left: list, right: list) -> np.ndarray:
        a, b = grams_of(left), grams_of(right)
        seen, number = np.unique(np.concatenate(a + b), return_inverse=True)
        row = np.repeat(np.arange(len(a) + len(b)), [len(x) for x in a + b])
        order = np.argsort(number, kind="stable")
        number, row = number[order], row[order]
        common = np.zeros((len(a), len(b)), np.float32)
        for low in range(0, len(seen), 4096):  # n-grams in slices, so that memory stays bounded
            part = slice(*np.searchsorted(number, (low, low + 4096)))
            has = np.zeros((len(a) + len(b), 4096), np.float32)
            has[row[part], number[part] - low] = 1
            common += has[: len(a)] @ has[len(a):].T
        sizes = np.array([len(x) for x in a])[:, None] + np.array([len(x) for x in b])[None]
        return common >= similarity * (sizes - common) - 1e-6

    return match


def link_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     n: int = N_WORDS, similarity: float = SIMILARITY, recall: float = 0.999,
                     rows: int = 7) -> DataFrame:
    """(id, n_links, component_id) for each row of ``docs``; ids are integers.

    n_links counts the other rows whose n-gram sets are at least ``similarity``
    alike, component_id is the smallest id reachable over links. Words are
    lower-case runs of letters and digits; a text of fewer than ``n`` words is a
    single n-gram, and texts without any word (null, empty) are copies of each
    other. Rows may repeat, each counts; a null id never becomes a component's
    id unless all its rows have none.
    """
    bands = choose_bands(similarity, recall, rows)
    words = word_hashes(F.col(text_column))
    hashed = docs.select(F.col(id_column).alias("id"), words.alias("words")).select(
        "id", F.xxhash64("words", F.size("words")).alias("node"),
        F.concat("words", F.array_repeat(F.lit(0).cast("long"), F.greatest(F.lit(0), n - F.size("words")))).alias("words"))

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < len(batch):  # about a million words at a time, at least one text
                ends = np.asarray(batch["words"].slice(at).offsets)
                count = max(1, int(np.searchsorted(ends, ends[0] + _SLICE, "right")) - 1)
                part = batch.slice(at, min(count, len(batch) - at))
                starts = np.asarray(part["words"].offsets).astype(np.int64)[: len(part) + 1]
                values = np.asarray(part["words"].values)[starts[0]: starts[-1]].view(np.uint64)
                keys = band_hashes(values, starts - starts[0], n, bands, rows).view(np.int64)
                lists = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * bands, keys.ravel())
                yield pa.RecordBatch.from_arrays([part["id"], part["node"], lists], ["id", "node", "bands"])
                at += len(part)

    signed = stored(hashed.select(F.col("id").cast("long"), "node", "words")
                    .mapInArrow(signatures, "id long, node long, bands array<long>"), "signatures")
    buckets = signed.select("node", F.explode("bands").alias("bucket")).distinct()
    clusters = stored(candidate_clusters(buckets), "clusters")
    lowest = F.lit(-2**63)
    chosen = (signed.groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min(F.coalesce("id", lowest)).alias("one"))
              .join(clusters, "node"))
    members = (hashed.withColumn("one", F.coalesce(F.col("id").cast("long"), lowest)).join(chosen, ["node", "one"])
               .select("node", "cluster", "copies", F.col("words").alias("payload")))
    links = links_in_clusters(members, jaccard_matcher(n, similarity))
    return label_rows(signed.select("id", "node"), links, "id").withColumnRenamed("id", id_column)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents: doc_id, n_links, component_id."""
    return link_near_copies(read_columns(spark, data_dir, "documents", "doc_id", "text"))
