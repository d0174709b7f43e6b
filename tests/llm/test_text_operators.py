"""Scans, fingerprints, scores and licences on small made-up rows."""

import random
import re
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import fingerprints, language_model, licences, secret_scan, toxicity

ODD = [(1, None), (2, ""), (2, ""), (None, "é " * 30), (4, "plain words only"), (5, "word " * 60_000)]
DOCS = "doc_id long, text string"


def test_pattern_spans_match_python(spark):
    # All credentials here are made up for this test.
    texts = ['é token = "abcdef12" x', "secret=pwd token: a.b-c_d/e+f=", "AKIA" + "Z9" * 8 + " AKIAshort", "f" * 23 + "g" + "0a" * 12,
             'PassWord"  :  \'hunter2hunter2 api-key=zzzzzzz api_key:=1 apikey=' + "ab12" * 9, "", "token=token=abcdefg"]
    assign = re.compile(secret_scan.ASSIGN, re.A)

    def expected(text):
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])

    found = secret_scan.scan_secrets(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    for row in found:
        assert [(s["start"], s["rank"], s["end"]) for s in row.spans if s["kind"] != "random"] == expected(texts[row.doc_id])


def test_a_hex_dump_is_scanned_in_passable_time(spark):
    text = " ".join(f"{k:032x}" for k in range(100_000))
    start = time.monotonic()
    spans = secret_scan.scan_secrets(spark.createDataFrame([(1, text)], DOCS)).first().spans
    assert [(s["start"], s["end"]) for s in spans] == [(33 * k, 33 * k + 32) for k in range(100_000)]
    assert time.monotonic() - start < 60


def test_many_and_overlapping_spans_are_masked_as_in_python(spark):
    rng = random.Random(8)
    text = "".join(rng.choice("aé😀 b") for _ in range(9000))
    spans = sorted((at, at + rng.randrange(1, 30)) for at in rng.sample(range(8900), 700))
    expected, done = "", 0
    for start, end in spans:
        expected += text[done:start] + "[SECRET]" if start >= done else ""
        done = max(done, end)
    rows = spark.createDataFrame([(text, spans), (text, spans[:256]), ("plain", [])],
                                 "text string, spans array<struct<start:long,end:long>>")
    first, second, third = (r.t for r in rows.select(secret_scan.redact(F.col("text"), F.col("spans")).alias("t")).collect())
    assert first == expected + text[done:] and third == "plain"
    assert second.endswith(text[max(end for _, end in spans[:256]):]) and first.startswith(second[:1000])


def test_random_strings_are_found_and_names_are_not(spark):
    # The first two are random strings made up for this test.
    texts = ["key ghpAb3dE5fGh1JkL9mNoPq7rStUvWx2z end", "key a8f3k2m9x7c4b1n6v5z0q3w8 end", "see internationalization_of_things",
             "ThisIsAVeryLongCamelCaseClassNameForTests", "donaudampfschifffahrtsgesellschaft", "12345678901234567890123"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    found = secret_scan.scan_secrets(docs)
    assert sorted(r.doc_id for r in found.where("size(spans) > 0").collect()) == [0, 1]
    clean = docs.join(found, "doc_id").select("doc_id", secret_scan.redact(F.col("text"), F.col("spans")).alias("t"))
    assert [t for _, t in sorted(clean.collect())] == ["key [SECRET] end", "key [SECRET] end", *texts[2:]]


def test_fingerprints_tell_edits_from_other_texts(spark):
    rng = np.random.default_rng(1)
    texts = [" ".join(f"t{k}" for k in rng.integers(0, 900, 120)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    lexicon = fingerprints.fit_lexicon(docs)
    edit = F.concat(F.substring("text", 1, 450), F.lit(" new end"))
    prints = docs.select("doc_id", fingerprints.fingerprint(F.col("text"), lexicon).alias("a"), fingerprints.fingerprint(edit, lexicon).alias("b"),
                         fingerprints.fingerprint(F.concat(F.upper("text"), F.lit("!")), lexicon).alias("same"))
    other = prints.select((F.col("doc_id") + 1).alias("doc_id"), F.col("a").alias("c"))
    rows = prints.join(other, "doc_id", "left").select("*", fingerprints.likeness(F.col("a"), F.col("b")).alias("near"), fingerprints.likeness(
        F.col("a"), F.coalesce("c", F.lit(""))).alias("far")).collect()
    assert len(rows) == 200 and all(r.a == r.same and r.far < r.near < 1 for r in rows)
    assert np.mean([r.near for r in rows]) > 0.3 and np.mean([r.far for r in rows]) < 0.03
    assert len({r.a for r in rows}) == len(rows)
    odd = spark.createDataFrame(ODD, DOCS).select(fingerprints.fingerprint(F.col("text"), []).alias("f")).collect()
    assert [r.f == "" for r in odd] == [True, True, True, False, False, False]


def test_context_tree_is_a_distribution_and_learns(spark):
    texts = ["the cat sat on the mat", "tac eht tas no eht tam"]
    rows = [(i, "the cat sat on the mat " * 20, True) for i in range(20)] + [(*row, True) for row in ODD[:4]]
    docs = spark.createDataFrame(rows + [(100 + k, text, False) for k, text in enumerate(texts)] + [(*row, None) for row in ODD], f"{DOCS}, learn boolean")
    found = language_model.score_texts(docs, F.col("learn")).collect()
    scores = {r.doc_id: r.score for r in found}
    assert scores[100] > scores[101] + 5
    assert len(found) == docs.count() and all(r.score < 0 for r in found)
    assert language_model.score_texts(docs.limit(0), F.col("learn")).count() == 0
    even = language_model.score_texts(docs, F.lit(False)).collect()
    assert all(r.score == pytest.approx(r.n_bytes * np.log10(1 / 256)) for r in even)


def every_byte_after(contexts, texts):
    """Probabilities of all bytes after each context of five bytes, learnt from ``texts``."""
    codes, n = np.unique(np.concatenate([language_model.run_codes(*x) for x in language_model.framed(pa.array(texts))]), return_counts=True)
    asked = np.array([int.from_bytes(c, "big") << 8 | b for c in contexts for b in range(256)], np.uint64)
    codes, n, at = language_model._sum_runs(np.concatenate([codes, asked]), np.concatenate([n, np.zeros(len(asked), int)]))
    tops = [levels[-1] for levels, _, _ in language_model.branches(codes, n)]
    shortest = language_model.mix_shortest(language_model.Level(*map(np.concatenate, zip(*tops, strict=True))))
    return 10 ** language_model.run_log10(codes, n, shortest)[at[-len(asked):]].reshape(-1, 256)


def test_rare_contexts_of_a_large_corpus_keep_their_own_estimate():
    rng = np.random.default_rng(4)
    common = ["".join(rng.choice(list("abcdefgh"), 1_000_000))]
    found = every_byte_after([b"vwxyz", b"abcab", b"?!?!?"], common + ["vwxyzq"] * 8)
    assert np.allclose(found.sum(axis=1), 1)
    assert found[0, ord("q")] > 0.5 and found[1, ord("q")] < 0.01


def test_word_baseline_matches_its_formula(spark):
    docs = spark.createDataFrame([(0, "A b b"), (1, "b c"), (2, None)], DOCS)
    found = {r.doc_id: r for r in language_model.word_baseline(docs, F.col("doc_id") != 1).collect()}
    counts, n = {"a": 1, "b": 2, "end": 2}, 5
    part = lambda *words: sum(np.log10((counts.get(w, 0) + 0.1) / (n + 0.1 * 4)) for w in words)
    assert found[1].base_score == pytest.approx(part("b", "c", "end")) and (found[1].n_tokens, found[1].n_known) == (3, 2)
    assert found[0].base_score == pytest.approx(part("a", "b", "b", "end")) and found[2].base_score == pytest.approx(part("end"))


def test_every_document_is_scored_once(spark, tmp_path):
    spark.createDataFrame(ODD, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    found = language_model.document_language_scores(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == [(0, 31), (1, 1), (2, 1), (2, 1), (4, 4), (5, 60_001)]


def test_numbers_survive_packing():
    column = lambda *pieces: pa.chunked_array([pa.array([language_model.pack_numbers(p) for p in pieces], pa.binary())])
    x = np.array([0, 1, 2**48 - 1, 77], np.uint64)
    assert language_model.unpack_numbers(column(x[:3], x[:0], x[3:]), np.uint64).tolist() == x.tolist()
    assert language_model.unpack_numbers(column(), np.int32).tolist() == []


def test_toxicity_learns_word_parts(spark):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(300):
        words = [f"ab{k}cd" for k in rng.integers(0, 500, 40)]
        if i % 3 == 0:  # a made-up insult with changing endings
            words[rng.integers(40)] = "grubbel" + rng.choice(["a", "ine", "ox", "ut"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    rows += [(None, "ab1cd", 1), (1, rows[1][1], None), (900, "a label without a text of its own", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled.drop("toxic"), labelled.drop("text"))
    test = spark.createDataFrame([(1, "ab3cd ab9cd grubbelist ab7cd"), (2, "ab3cd ab9cd ab77cd"), *ODD], DOCS)
    scores = [r.toxicity for r in toxicity.score_toxicity(test, model).collect()]
    assert scores[0] >= 0.3 > max(scores[1:]) and min(scores) >= 0
    blank = toxicity.fit_toxicity(test, spark.createDataFrame([(1, None)], "doc_id long, toxic int"))
    assert {r.toxicity < 0.3 for r in toxicity.score_toxicity(test, blank).collect()} == {True}


def test_very_long_texts_score_as_a_whole(monkeypatch):
    grams = np.random.default_rng(3).normal(size=toxicity.SLOTS).astype(np.float32)
    texts = [f" {' '.join(map(str, range(k, k + n)))} " for k, n in enumerate([1, 5, 6, 7, 40, 600])]
    whole = toxicity.worst_windows(texts, grams)
    monkeypatch.setattr(toxicity, "_MOST_WORDS", 2 * toxicity.WINDOW)
    worst = np.full(len(texts), -np.inf)
    for rows, parts in toxicity._parts(texts):
        np.maximum.at(worst, rows, toxicity.worst_windows(parts, grams))
    assert worst == pytest.approx(whole)


def test_licences_ignore_case_copyright_lines_and_spelling(spark):
    mit = "Copyright (c) 1999 A. Person\n\n" + licences.KNOWN[0][1].upper().replace("SUBLICENSE", "sublicence").replace("\n", " ")
    docs = spark.createDataFrame([(1, mit), (2, "text\nReleased under the MIT licence!\nmore"), *ODD], DOCS)
    known = spark.createDataFrame(licences.KNOWN, "licence string, text string")
    found = licences.find_licences(docs, known).collect()
    assert len(found) == len(ODD) + 2
    assert [(r.licence, r.notices) for r in found if r.doc_id == 1 and r.licence] == [("MIT", ["MIT"])]
    assert [r.doc_id for r in found if not r.licence and r.notices == ["MIT"]] == [2]


def test_long_lines_of_digits_and_blank_lines(spark):
    texts = ["1 0 " * 50_000, "\n" * 100_000, " - \n" * 50_000 + "Released under the MIT License.", "copyright " + "\n" * 50_000 + "1 - " * 50_000]
    start = time.monotonic()
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), DOCS), spark.createDataFrame(licences.KNOWN, "licence string, text string"))
    assert sorted((r.doc_id, r.notices) for r in found.collect()) == [(0, []), (1, []), (2, ["MIT"]), (3, [])]
    assert time.monotonic() - start < 30


def test_complete_licence_files_are_found(spark):
    texts = dict(reversed(licences.known_licences()))
    mit, apache = licences.KNOWN[0][1], texts["Apache-2.0"]
    # The holders are made up for this test.
    files = [("MIT", f"{top}\n\n{mit}\n") for top in ("MIT License", "The MIT License (MIT)\n\nCopyright (c) 2020 Jane Doe", "Copyright Jane Doe 2020", "Copyright The Doe Authors.")]
    files += [("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2020, Jane Doe\nAll rights reserved.\n\n" + texts["BSD-3-Clause"]),
              ("Apache-2.0", (Path(licences.__file__).parent / "licence_texts/Apache-2.0.txt").read_text().replace("[yyyy] [name of copyright owner]", "2020 Jane Doe"))]
    files += [(name, texts[name]) for name in ("BSD-2-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0")] + [("Apache-2.0", apache), (None, mit + " Not.")]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(files)], DOCS)
    known = spark.createDataFrame(licences.known_licences(), "licence string, text string")
    found = {r.doc_id: r.licence for r in licences.find_licences(docs, known).collect()}
    assert [found[k] for k in range(len(files))] == [name for name, _ in files]
