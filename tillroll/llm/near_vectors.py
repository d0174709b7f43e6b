"""Near-duplicate embeddings by cross-polytope hashing.

A pseudo-random rotation (three rounds of random signs and a fast Hadamard
transform) turns the vector, and the axis nearest to the result is its hash
(Andoni et al., 2015). Several rotations make one bucket: their number grows with
the logarithm of the vectors, so that unrelated vectors hardly ever meet, however
many there are. Beside its own bucket a vector also enters those where one axis is
the second-nearest instead, so that few tables reach a high recall. All vectors
that meet are compared exactly, in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read_columns, stored
from tillroll.llm.linking import candidate_clusters, label_rows, links_in_clusters


def hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the length is a power of two."""
    n, width, half = len(x), x.shape[1], 1
    while half < width:
        x = x.reshape(n, -1, 2, half)
        x = np.concatenate([x[:, :, :1] + x[:, :, 1:], x[:, :, :1] - x[:, :, 1:]], axis=2)
        half *= 2
    return x.reshape(n, width)


def nearest_axes(x: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The nearest and the second-nearest signed axis of each row after one random rotation."""
    for _ in range(3):
        x = hadamard(x * rng.choice((-1.0, 1.0), x.shape[1])) / np.sqrt(x.shape[1])
    size = np.abs(x)
    rows = np.arange(len(x))
    axes = []
    for _ in range(2):
        axis = size.argmax(axis=1)
        axes.append(2 * axis + (x[rows, axis] < 0))
        size[rows, axis] = -1
    return axes[0], axes[1]


def choose_rotations(vectors: int, width: int) -> int:
    """Rotations in a bucket, so that chance puts far fewer than one other of ``vectors`` beside each."""
    return 2 + math.ceil(math.log(max(1, vectors)) / math.log(2 * _padded(width)))


def _padded(width: int) -> int:
    return max(2, 1 << (width - 1).bit_length())


def polytope_buckets(x: np.ndarray, tables: int, rotations: int) -> np.ndarray:
    """Bucket numbers of the rows of ``x``, one and another ``rotations`` for each table."""
    width = _padded(x.shape[1])
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    out = []
    for table in range(tables):
        rng = np.random.default_rng((table, width))
        factors = rng.integers(0, 2**63, rotations, np.uint64) * np.uint64(2) + np.uint64(1)
        own, steps = np.full(len(x), table, np.uint64), []
        for factor in factors:
            first, second = (axis.astype(np.uint64) * factor for axis in nearest_axes(x, rng))
            own += first
            steps.append(second - first)
        out += [own, *(own + step for step in steps)]
    return np.stack(out, axis=1).view(np.int64)


def _unit(vectors: list) -> np.ndarray:
    x = np.array([np.asarray(v, np.float64) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def cosine_matcher(similarity: float):
    return lambda left, right: _unit(left) @ _unit(right).T >= similarity


def link_near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                      label_column: str = "label", similarity: float = 0.98) -> DataFrame:
    """(id, n_links, component_id) for each row: vectors of one label with a cosine of ``similarity`` or more.

    A vector that is null, empty, zero or has a null or non-finite component links
    with nothing, as does one without a label or one of another length. Equal
    vectors of a label link; repeated rows each count.
    """
    v = F.col("vector")
    usable = (F.col("label").isNotNull() & v.isNotNull() & F.exists(v, lambda x: x != 0)
              & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    rows = stored(rows.withColumn("node", F.when(usable, F.xxhash64("label", "vector", F.size("vector")))), "vectors")
    nodes = (rows.where("node is not null").groupBy("node")
             .agg(F.count(F.lit(1)).alias("copies"), F.first("vector").alias("payload"), F.first("label").alias("label")))
    nodes = stored(nodes, "vector-nodes")
    count, width = nodes.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("payload")), F.lit(1))).first()
    rotations = choose_rotations(count, width)
    tables = rotations + 2  # a bucket of more rotations is missed more often

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, part in rows.groupby(rows.payload.map(len)):
                yield pd.DataFrame({"node": part.node, "own": [*polytope_buckets(_unit(list(part.payload)), tables, rotations)]})

    own = nodes.select("node", "payload").mapInPandas(hashed, "node long, own array<long>")
    buckets = (own.join(nodes.select("node", "label", F.size("payload").alias("width")), "node")
               .select("node", "label", "width", F.explode("own").alias("own"))
               .select("node", F.xxhash64("label", "width", "own").alias("bucket")))
    clusters = candidate_clusters(stored(buckets, "vector-buckets"))
    links = links_in_clusters(nodes.join(clusters, "node"), cosine_matcher(similarity))
    return label_rows(rows.select("id", "node"), links, "id").withColumnRenamed("id", id_column)


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all embeddings of a label; the smallest id of each component is kept."""
    found = link_near_vectors(read_columns(spark, data_dir, "embeddings", "vec_id", "embedding", "label"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
