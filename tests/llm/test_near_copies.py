"""Near copies of texts and vectors, against brute force on small rows."""

import random

import numpy as np
import pytest

from tillroll.llm import near_copies, near_vectors
from tillroll.llm.linking import connected_components, links_in_clusters


def grams(text):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else {()}


def expected(rows, linked):
    """n_links and smallest reachable id by id, by comparing all pairs."""
    links = {a: {b for b in rows if b != a and linked(rows[a], rows[b])} for a in rows}
    out = {}
    for a in rows:
        seen, todo = {a}, [a]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[a] = (len(links[a]), min(seen))
    return out


def test_near_copies_match_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [[rng.choice(vocabulary) for _ in range(rng.choice((3, 40, 120)))] for _ in range(12)]
    texts = {0: None, 1: "", 2: " ... ", 3: "one two", 4: "One, two!", 5: "one two three four five"}
    for i in range(6, 120):
        words = list(rng.choice(base))
        for _ in range(rng.choice((0, 0, 1, 2, 6))):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts[i] = " ".join(words)
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, n_links int")

    def alike(a, b):
        a, b = grams(a), grams(b)
        return len(a & b) >= 0.8 * len(a | b)

    found = {r.doc_id: (r.n_links, r.component_id) for r in near_copies.link_near_copies(docs).collect()}
    assert found == expected(texts, alike)


def test_near_copies_of_no_rows_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_copies.link_near_copies(spark.createDataFrame([], schema)).count() == 0
    twice = spark.createDataFrame([(7, "a b c"), (7, "a b c"), (None, "a b c"), (None, "x")], schema)
    found = sorted(near_copies.link_near_copies(twice).collect(), key=str)
    assert [(r.doc_id, r.n_links, r.component_id) for r in found] == [(7, 2, 7), (7, 2, 7), (None, 0, None), (None, 2, 7)]


def test_blocks_of_a_large_cluster_find_the_same_links(spark, monkeypatch):
    monkeypatch.setattr(links_in_clusters, "__defaults__", (7,))
    rows = [(i, " ".join(f"w{k}" for k in range(60)) + f" end{i}") for i in range(50)]
    found = near_copies.link_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(49, 0)}


def test_bands_reach_the_recall():
    bands = near_copies.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**7) ** bands >= 0.999 > 1 - (1 - 0.8**7) ** (bands - 1)


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 24))
    rows = {i: (list(map(float, centres[i % 6] + rng.normal(size=24) * rng.choice((0, 0.1, 0.15)))), i % 2) for i in range(90)}
    rows |= {100: ([0.0] * 24, 0), 101: (None, 0), 102: (rows[0][0], None), 103: ([float("nan")] * 24, 0), 104: ([1.0], 0), 105: ([], 1)}

    def linked(a, b):
        if a[1] is None or a[1] != b[1] or not a[0] or not b[0] or len(a[0]) != len(b[0]):
            return False
        x, y = np.array(a[0]), np.array(b[0])
        size = np.linalg.norm(x) * np.linalg.norm(y)
        return bool(size > 0 and x @ y / size >= 0.98)

    df = spark.createDataFrame([(i, *r) for i, r in rows.items()], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.link_near_vectors(df).collect()}
    assert found == expected(rows, linked)


def test_buckets_find_vectors_just_alike_enough():
    rng = np.random.default_rng(2)
    x, other = rng.normal(size=(2, 2000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    other -= (other * x).sum(axis=1, keepdims=True) * x
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    y = 0.98 * x + np.sqrt(1 - 0.98**2) * other
    for vectors in (1000, 10**6, 10**9):
        rotations = near_vectors.choose_rotations(vectors, 64)
        a, b = (near_vectors.polytope_buckets(v, rotations + 2, rotations) for v in (x, y))
        assert np.mean([bool(np.intersect1d(p, q).size) for p, q in zip(a, b, strict=True)]) > 0.995


def test_unrelated_vectors_hardly_ever_share_a_bucket():
    for vectors in (1000, 8000):
        x = np.random.default_rng(3).normal(size=(vectors, 64))
        rotations = near_vectors.choose_rotations(vectors, 64)
        shared = np.unique(near_vectors.polytope_buckets(x, rotations + 2, rotations), return_counts=True)[1]
        assert (shared - 1).sum() < 0.1 * vectors


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 91)], "a long, b long")
    found = dict(connected_components(edges).collect())
    assert found == dict.fromkeys(range(41), 0) | {90: 90, 91: 90}


@pytest.mark.parametrize("width", [2, 8, 64])
def test_hadamard_keeps_lengths(width):
    x = np.random.default_rng(0).normal(size=(5, width))
    assert np.allclose(near_vectors.hadamard(near_vectors.hadamard(x)) / width, x)
