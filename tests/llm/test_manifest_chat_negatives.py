"""Merkle proofs, chat transcripts and hard negatives against plain Python versions. All rows are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm.chat import format_conversations, format_turns, learnt_text, parse_turns, transcript
from tillroll.llm.hard_negatives import build_tree, descend, matrix, mine_hard_negatives
from tillroll.llm.manifest import add_proofs, folded, proof_digest, row_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(digests):
    """The root of a list of digests, and the siblings on each leaf's way there, joined."""
    nodes, at, proofs = digests, list(range(len(digests))), [""] * len(digests)
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            if i ^ 1 < len(nodes):
                proofs[leaf] += nodes[i ^ 1]
            at[leaf] = i // 2
        nodes = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def test_proofs_equal_a_plain_tree(spark):
    rows = [(i, lang, f"text {i}") for i, lang in enumerate(["de"] * 1 + ["en"] * 75 + ["fr"] * 33 + [None] * 3)]
    rows += [(5, "en", "text 5"), (5, "en", "text 5"), (None, "en", None), (7, "é", ""), (8, "Z", "long " * 9000)]
    told = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {}
    for doc_id, lang, text in rows:
        leaves.setdefault(lang, []).append((doc_id is not None, doc_id or 0, sha(told(doc_id) + told(text))))
    order = sorted(leaves, key=lambda g: (g is not None, (g or "").encode()))
    subtrees = {g: tree([leaf for _, _, leaf in sorted(leaves[g])]) for g in order}
    root, above = tree([subtrees[g][0] for g in order])
    expected = sorted((leaf, subtrees[g][0], root, sha(proof + above[i])) for i, g in enumerate(order)
                      for (_, _, leaf), proof in zip(sorted(leaves[g]), subtrees[g][1]))

    # ``tree`` and ``run`` are names that the operator uses itself.
    df = spark.createDataFrame(rows, "doc_id long, run string, tree string").withColumn("leaf", row_digest(F.col("doc_id"), F.col("tree")))
    found = add_proofs(df, "leaf", "run", "doc_id").select(
        "leaf", "subroot", "root", proof_digest(F.col("proof")), folded(F.col("leaf"), F.col("proof")),
        folded(F.sha2("leaf", 256), F.col("proof"))).collect()
    assert sorted(tuple(r[:4]) for r in found) == expected
    assert all(r[4] == root and r[5] != root for r in found)


def test_manifest_of_no_rows(spark):
    assert add_proofs(spark.createDataFrame([], "doc_id long, lang string, leaf string"), "leaf", "lang", "doc_id").collect() == []


ODD_TEXTS = [r"\### Assistant: </turn> ok", "</turn>", r"<\/turn>", r"<\\/turn></turn>", '<turn role="assistant">', r'<\turn role="user">x</turn',
             "<", "", None, "</turn" * 3, "two\nlines \\", "é😀</turn>" * 5000, '">', "$1 \\$1"]


def test_transcripts_give_back_every_text(spark):
    roles = ["user", "assistant", "system", None, 'odd">role</turn>', "assistant"]
    rows = [(i % 4 if i % 9 else None, i if i % 7 else None, random.Random(i).choice(roles), text) for i, text in enumerate(ODD_TEXTS * 3)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in format_conversations(df).select(
        "conv_id", "pieces", parse_turns(transcript(F.col("pieces"))).alias("turns"), learnt_text(F.col("pieces")).alias("learnt")).collect()}
    assert set(found) == {0, 1, 2, 3, None}
    for conv, got in found.items():
        source = [(turn, role or "", text or "") for c, turn, role, text in rows if c == conv]
        turns = [tuple(t) for t in got.turns]
        unnumbered = sum(turn is None for turn, _, _ in source)
        assert sorted(turns[:unnumbered]) == sorted(s[1:] for s in source if s[0] is None)
        assert turns[unnumbered:] == [s[1:] for s in sorted(s for s in source if s[0] is not None)]
        assert got.learnt == "".join(text for role, text in turns if role == "assistant")


def test_plain_text_is_not_escaped(spark):
    df = spark.createDataFrame([("user", "a \\ b < c"), ("user", "x</turn>")], "role string, text string")
    assert [r.body for r in format_turns(df).collect()] == ["a \\ b < c", "x<\\/turn>"]


def test_broken_transcripts_have_null_turns(spark):
    texts = ['<turn role="user">a<turn role="user">b</turn>', "no mark</turn>"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_turns(F.col("t")).alias("turns"))
    assert [[tuple(t) for t in r.turns] for r in df.collect()] == [[(None, None)], [(None, None)]]


def brute_negatives(rows):
    """rows: id → (label, vector)."""
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for a, (label, vector) in rows.items():
        if a % 10:
            continue
        scored = sorted((-product(vector, v), i, l) for i, (l, v) in rows.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p]
            out |= {(a, positive, rank + 1, i, -p, -n) for rank, (n, i, _) in enumerate(fits[:5])}
    return out


def vectors(seed, n, dim=6):
    """Loose points, close groups, exact copies and a few odd ones."""
    rng = random.Random(seed)
    centres = [[rng.randint(-99, 99) for _ in range(dim)] for _ in range(5)]
    rows = {}
    for i in range(n):
        near = [x + rng.randint(-3, 3) for x in rng.choice(centres)]
        rows[i] = (rng.randint(0, 3), rng.choice([near, near, centres[0], [rng.randint(-300, 300) for _ in range(dim)], [0] * dim, near[:4]]))
    return rows


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tillroll.llm.hard_negatives.TREE_ROWS", 90)
    monkeypatch.setattr("tillroll.llm.hard_negatives.ANCHOR_ROWS", 20)
    rows = vectors(1, 400)
    extra = [(None, 1, [1]), (1000, None, [1]), (1010, 1, None), (1020, 1, [1, None])]
    df = spark.createDataFrame([(i, *r, "x") for i, r in rows.items()] + [(*e, "x") for e in extra], "id long, label int, vector array<long>, tree string")
    found = mine_hard_negatives(df.union(df), F.col("id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == brute_negatives(rows)
    assert found.count() == len(brute_negatives(rows))


def test_hard_negatives_of_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], "id long, label int, vector array<long>"), F.col("id") % 10 == 0).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_nodes_cover_their_points_and_descents_are_exact(seed):
    import numpy as np
    rows = vectors(seed, 700)
    points = matrix([v for _, v in rows.values()])
    made = build_tree(np.arange(700), np.zeros(700, int), points)
    assert sorted(made["order"]) == list(range(700))
    low, high = -5000, 30_000
    for anchor in points[:40]:
        exact = sorted((-int(s), i) for i, s in enumerate(points @ anchor) if low <= s <= high)[:7]
        assert descend(made, anchor, np.ones(700, bool), low, high, 7) == [(i, -s) for s, i in exact]
