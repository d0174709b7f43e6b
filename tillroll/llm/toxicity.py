"""Toxicity scores from character n-grams.

Words are bags of character n-grams, and each n-gram has an embedding. The mean
embedding of a window of a few words goes through a linear softmax; a document is as
toxic as its worst window. Embeddings and softmax are trained together on labelled
documents. Unseen spellings share n-grams with known words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import id_remainder, read_columns, stored

#: Lengths of n-grams in bytes, words of a window, and slots for hashed n-grams.
LENGTHS, WINDOW, SLOTS = (3, 4, 5), 6, 1 << 19
#: N-grams in fewer training documents say nothing: they would only let the model learn documents by heart.
LEAST_HOLDERS = 3
#: Most labelled documents of each class that training reads.
SAMPLE = 1500
#: Scores from here on count as toxic.
THRESHOLD = 0.3

#: Characters scored at a time, and most words of a text; the latter is a multiple of WINDOW.
_PIECE, _MOST_WORDS = 1 << 20, WINDOW << 16


def prepared(text: Column) -> Column:
    """Lower-case words with one space before and after each."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), F.lit(" "))


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all n-grams of the words, with a space at either end, and the number of each one's word."""
    text = np.frombuffer(f" {'  '.join(words)} ".encode(), np.uint8)
    space = text == 32
    word = (np.cumsum(space) - 1) // 2
    slots, owners = [], []
    total = text.astype(np.uint64)
    key, factor = total.copy(), 1
    inner = np.zeros(len(text), bool)  # a space within the n-gram, at neither end
    for n in range(2, max(LENGTHS) + 1):
        factor = factor * 0x100000001B3 % 2**64
        key = key[:-1] + total[n - 1:] * np.uint64(factor)
        inner = inner[:-1] | space[n - 2: -1] if n > 2 else inner[:-1]
        if n in LENGTHS:
            at = np.flatnonzero(~inner)
            mixed = (key[at] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            slots.append((mixed >> np.uint64(45)).astype(np.int32))
            owners.append(word[at].astype(np.int32))
    return np.concatenate(slots), np.concatenate(owners)


class Windows:
    """Texts as numbers of their distinct words, cut into windows; ``first`` has the first window of each text."""

    def __init__(self, texts: Iterable[str]):
        number: defaultdict[str, int] = defaultdict()
        number.default_factory = number.__len__
        ids = [np.fromiter(map(number.__getitem__, t.split(" ")[1:]), np.int32) for t in texts]
        lengths = np.array([len(x) for x in ids])
        self.first = np.concatenate([[0], np.cumsum(-(-lengths // WINDOW))])[:-1]
        self.texts, self.words = ids, np.concatenate(ids)
        self.starts = np.concatenate([np.arange(0, n, WINDOW) + at for n, at in zip(lengths, np.cumsum(lengths) - lengths, strict=True)])
        self.slots, self.owners = word_grams(list(number))
        self.grams = np.bincount(self.owners, minlength=len(number))
        self.sizes = np.maximum(np.add.reduceat(self.grams[self.words], self.starts), 1)

    def means(self, grams: np.ndarray) -> np.ndarray:
        """The mean score of each window's n-grams."""
        words = np.bincount(self.owners, grams[self.slots], len(self.grams))
        return np.add.reduceat(words[self.words], self.starts) / self.sizes

    def pull(self, windows: np.ndarray) -> np.ndarray:
        """What each slot gets if every n-gram of a window gets the window's value."""
        each = np.repeat(windows, np.diff(self.starts, append=len(self.words)))
        words = np.bincount(self.words, each, len(self.grams))
        return np.bincount(self.slots, words[self.owners], SLOTS)

    def holders(self) -> np.ndarray:
        """How many texts hold each slot."""
        order = np.argsort(self.owners, kind="stable")
        slots, ends = self.slots[order], np.cumsum(self.grams)
        out = np.zeros(SLOTS, np.int32)
        for words in map(np.unique, self.texts):
            n = self.grams[words]
            out[np.unique(slots[np.repeat(ends[words] - np.cumsum(n), n) + np.arange(n.sum())])] += 1
        return out


class SubwordSoftmax:
    """Embeddings of n-grams under a linear softmax of two classes, by full-batch Adam."""

    def __init__(self, size: int = 8, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.embeddings = rng.normal(0, 0.05, (SLOTS, size)).astype(np.float32)
        self.weights = rng.normal(0, 1, size).astype(np.float32)  # class 1 minus class 0
        self.bias = np.float32(-2)

    def fit(self, texts: list[str], labels: np.ndarray, shares: np.ndarray, turns: int = 45) -> None:
        """``texts`` are prepared, ``shares`` weigh them. The worst windows gain weight from turn to turn."""
        windows = Windows(texts)
        first, owner = windows.first, np.repeat(np.arange(len(texts)), np.diff(windows.first, append=len(windows.starts)))
        common = np.flatnonzero(windows.holders() >= LEAST_HOLDERS)
        embeddings, grams = self.embeddings[common], np.zeros(SLOTS, np.float32)
        state = [[np.zeros_like(p), np.zeros_like(p)] for p in (embeddings, self.weights, self.bias)]
        for turn in range(1, turns + 1):
            grams[common] = embeddings @ self.weights
            sharp, z = min(8.0, 0.3 * 1.1 ** turn), windows.means(grams)
            weight = np.exp(sharp * (z - np.maximum.reduceat(z, first)[owner]))
            weight /= np.add.reduceat(weight, first)[owner]
            error = shares * (1 / (1 + np.exp(-np.add.reduceat(weight * z, first) - self.bias)) - labels)
            pull, total = windows.pull(error[owner] * weight / windows.sizes), error.sum()
            pull = pull[common].astype(np.float32)
            steps = (pull[:, None] * self.weights + 1e-7 * embeddings, embeddings.T @ pull, np.float32(total))
            new = []
            for p, g, s in zip((embeddings, self.weights, self.bias), steps, state, strict=True):
                s[0] = 0.9 * s[0] + 0.1 * g
                s[1] = 0.99 * s[1] + 0.01 * g * g
                new.append(np.asarray(p - 0.05 * (s[0] / (1 - 0.9 ** turn)) / (np.sqrt(s[1] / (1 - 0.99 ** turn)) + 1e-7), np.float32))
            embeddings, self.weights, self.bias = new
        self.embeddings[:] = 0
        self.embeddings[common] = embeddings

    def gram_scores(self) -> np.ndarray:
        """What each n-gram adds to a window's score; the mean is linear, so this is all that scoring needs."""
        return (self.embeddings @ self.weights).astype(np.float32)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", sample: int = SAMPLE) -> SubwordSoftmax:
    """Train on at most ``sample`` labelled documents of each class, chosen by a hash of the id.

    Null ids and labels do not count. An id with several labels has the highest, one
    with several texts the first in order. Without documents of both classes the
    model is blank and finds nothing toxic.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    labelled = stored(labels.where(F.col(label_column).isNotNull()).groupBy(F.col(id_column).alias("id"))
                      .agg((F.max(label_column) > 0).cast("int").alias("label"))
                      .join(docs.select("id"), "id", "left_semi"), "labelled")
    totals = dict(labelled.groupBy("label").count().collect())
    model = SubwordSoftmax()
    if len(totals) < 2:
        model.embeddings[:] = 0
        return model
    clean, toxic = (labelled.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(sample) for k in (0, 1))
    chosen = docs.join(F.broadcast(clean.union(toxic)), "id").groupBy("id", "label").agg(F.min("text").alias("text"))
    taken = sorted(chosen.select("label", "id", prepared(F.col("text"))).collect())
    labels = np.array([label for label, _, _ in taken])
    shares = np.array([totals[k] for k in labels]) / np.bincount(labels)[labels] / sum(totals.values())
    model.fit([text for _, _, text in taken], labels, shares)
    return model


def worst_windows(texts: list[str], grams: np.ndarray) -> np.ndarray:
    """Score of the worst window of each prepared text, given what each n-gram adds."""
    windows = Windows(texts)
    return np.maximum.reduceat(windows.means(grams), windows.first)


def _parts(texts: Iterable[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts and their numbers, about a million characters at a time; a very long text is cut between windows."""
    rows, parts, size = [], [], 0
    for k, text in enumerate(texts):
        while text:
            rest = ""
            if text.count(" ") > _MOST_WORDS + 1:
                *words, rest = text.split(" ", _MOST_WORDS + 1)
                text, rest = " ".join(words), " " + rest
            rows.append(k)
            parts.append(text)
            size += len(text)
            if size > _PIECE:
                yield rows, parts
                rows, parts, size = [], [], 0
            text = rest
    if parts:
        yield rows, parts


def score_toxicity(docs: DataFrame, model: SubwordSoftmax, text_column: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every row; null and empty texts get the score of no words."""
    shared = docs.sparkSession.sparkContext.broadcast((model.gram_scores(), float(model.bias)))

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        grams, bias = shared.value
        for batch in texts:
            worst = np.full(len(batch), -np.inf)
            for rows, parts in _parts(batch):
                np.maximum.at(worst, rows, worst_windows(parts, grams))
            yield pd.Series(1 / (1 + np.exp(-worst - bias)))

    return docs.withColumn("toxicity", score(prepared(F.col(text_column))))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity labels, without those set aside to measure the model."""
    return read_columns(spark, data_dir, "labels", "doc_id", "toxic").where(id_remainder("doc_id", 4) != 2)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on the labelled ones that are not held out."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    scored = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, data_dir)))
    return scored.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
