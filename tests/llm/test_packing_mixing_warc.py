"""Exact round trips of packing and archives, and the laws of a mix."""

import os
import struct
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll.llm import mixing, packing, warc

TEXTS = ["one <|endoftext|> two<|endoftext|><|endoftext|>\n three  <|endoftext|>", "<|endoftext|>", "", None, "plain words", "two  spaces\n and <|endoftext|> \n\n x ", " lead", "tab\t end ", "é " * 3000, "word " * 9000, "a  b"]


def test_pieces_join_to_the_tokens_of_each_document(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame(list(enumerate(TEXTS * 3)), "doc_id long, text string").coalesce(1)
    rows = packing.pack_documents(docs, packing.vocabulary_file()).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.token_ids))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(r.token_ids) == 4 * r.length
    for i, text in enumerate(TEXTS * 3):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert b"".join(x for _, x in sorted(pieces[i])) == struct.pack(f"<{len(ids)}I", *ids)
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
    fills = sorted(sum(n for _, n in parts) for parts in sequences.values())
    assert fills[-1] <= 2048 and sum(n < 2000 for n in fills) <= 1
    assert packing.pack_documents(docs.limit(0), packing.vocabulary_file()).count() == 0


def test_archives_read_back_as_written(spark, tmp_path):
    rows = [(1, "http://a/", "x"), (2, "http://a/b c", "x"), (3, None, None), (4, "http://e/\r\nX: y", ""), (5, "u", "é\r\n\r\n" * 99), (None, "v", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, str(tmp_path))
    found = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), 5: ("response", None), None: ("revisit", 1)}
    for page, _, html in rows:
        data = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(data), warc.sha1_base32(data))
        assert found[page].payload in (None, data)
    assert warc.read_archives(warc.write_archives(pages.limit(0), str(tmp_path))).count() == 0


def test_damaged_records_are_refused():
    record = next(warc.members(open_bytes(warc.record_bytes(1, "u", b"payload", None, "2024-01-01T00:00:00Z"))))
    assert warc.parse_record(record)[2] == b"payload"
    with pytest.raises(ValueError, match="does not match"):
        warc.parse_record(record.replace(b"payload\r\n\r\n", b"PAYLOAD\r\n\r\n"))
    with pytest.raises(ValueError, match="framed"):
        warc.parse_record(record[:-6])


def open_bytes(data):
    import io

    return io.BytesIO(data)


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i * i % 37), (None, "a", "b", "c", "é")[i % 5]) for i in range(600)] + [(900, None, "d"), (901, "x", "a"), (901, "x", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("extra"))
    mix = mixing.mix_sources(docs).toPandas()
    assert len(mix) == len(rows) and mix.copies.between(0, 2).all()
    by = mix.assign(taken=mix.copies * mix["size"]).groupby(["source_size", "target"]).agg({"taken": "sum", "size": "sum"}).reset_index()
    assert (by["size"] == by.source_size).all() and (abs(by.taken - by.target) <= 2).all()
    assert by.target.sum() == pytest.approx(1.5 * by["size"].sum()) and (by.target <= 2 * by.source_size).all()
    again = mixing.mix_sources(docs.repartition(5)).toPandas()
    key = ["doc_id", "size", "copies"]
    assert mix.sort_values(key)[key].reset_index(drop=True).equals(again.sort_values(key)[key].reset_index(drop=True))
    assert mixing.mix_sources(docs.limit(0)).count() == 0
