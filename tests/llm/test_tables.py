"""Operators over whole tables: archives, token files, near copies, benchmark passages and the pipeline.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from storecast.llm import decontamination, simhash, token_files, warc
from storecast.llm.components import connected_components
from storecast.llm.queries import BYTE_BPE, tokenizer_file
from storecast.session import scratch_path


def test_archives_store_each_payload_once(spark):
    pages = [(5, "http://a", "same"), (3, None, "same"), (9, "http://ü/ \n", "same"), (4, "x", ""), (2, "y", None), (7, "z", "é" * 9)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    folder = scratch_path(spark, "archive")
    warc.write_archives(table.repartition(3), folder)
    rows = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {
        3: ("response", None), 5: ("revisit", 3), 9: ("revisit", 3), 2: ("response", None), 4: ("revisit", 2), 7: ("response", None)}
    assert all(warc.payload_digest((h or "").encode()) == rows[k].payload_digest and rows[k].payload_bytes == len((h or "").encode())
               for k, _, h in pages)
    assert rows[7].payload == ("é" * 9).encode() and rows[5].payload is None
    folder = scratch_path(spark, "archive")
    warc.write_archives(table, folder, min_bytes=5)
    assert {r.record_type for r in warc.read_archives(spark, folder).collect()} == {"response"}
    folder = scratch_path(spark, "archive")
    warc.write_archives(table.limit(0), folder)
    assert warc.read_archives(spark, folder).count() == 0


def test_token_files_follow_ids(spark):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer_file(BYTE_BPE))
    texts = {i: "word " * (i % 5) + str(i) for i in range(60, 0, -1)} | {0: None}
    folder = scratch_path(spark, "tokens")
    token_files.write_tokens(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), folder,
                             tokenizer_file(BYTE_BPE), 2)
    at = 0
    for r in sorted(token_files.read_tokens(spark, folder).collect()):
        ids = [*library.encode(texts[r.id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, np.frombuffer(r.tokens, "<u4").tolist()) == (at, ids)
        at += len(ids)
    folder = scratch_path(spark, "tokens")
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), folder, tokenizer_file(BYTE_BPE), 2)
    assert token_files.read_tokens(spark, folder).count() == 0


def test_token_files_without_ids_and_with_a_large_vocabulary(spark, monkeypatch):
    rows = spark.createDataFrame([(None, "one"), (3, "x" * 5000), (3, "x" * 5000)], "doc_id long, text string")
    sizes = []
    for largest in (60_000, 70_000):
        monkeypatch.setattr(token_files, "largest_id", lambda _, n=largest: n)
        folder = scratch_path(spark, "tokens")
        sizes += [r.dtype for r in token_files.write_tokens(rows, folder, tokenizer_file(BYTE_BPE), 2).limit(1).collect()]
        found = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r.start)
        assert [r.id for r in found] == [None, 3, 3] and found[1].tokens == found[2].tokens
    assert sizes == ["<u2", "<u4"] and token_files.largest_id("") == 70_000


def test_near_links_are_complete_with_and_without_crowds(spark):
    r = random.Random(5)
    seeds = [r.getrandbits(64) for _ in range(40)]
    prints = {s ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 5))) for s in seeds for _ in range(12)}
    prints = [simhash._signed(p) for p in prints]
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in prints:
        for b in prints:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    expected = {(p, find(p)) for p in prints if find(p) != p}
    table = spark.createDataFrame([(p,) for p in prints], "fp long")
    for crowded in (1000, 2):
        found = connected_components(simhash.find_links(table, 2, crowded))
        assert {(x.node, x.component) for x in found.collect() if x.node != x.component} == expected


def test_components_of_a_long_chain_and_of_nothing(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain)
    assert found.count() == 301 and found.agg(F.max("component")).first()[0] == 0
    assert connected_components(chain.limit(0)).count() == 0


def test_odd_texts_have_fingerprints(spark):
    texts = [(1, None), (2, ""), (3, "A b\tC"), (4, "a B c"), (5, "word"), (5, "word")]
    found = sorted(tuple(r) for r in simhash.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect())
    assert [r[1:] for r in found[:2]] == [(0, 1), (0, 1)] and found[2][1:] == found[3][1:] and len(found) == 6


def brute_force(documents, items, window):
    """Words in any occurrence of a window, by trying every position."""
    windows: dict = {}
    for item, text in items:
        words = decontamination.words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[i:i + window]), set()).add(str(item))
    found = {}
    for doc, text in documents:
        words, hit, names = decontamination.words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if names_here := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    names |= names_here
        found[doc] = (len(words), len(hit), sorted(names))
    return found


def test_passages_equal_brute_force(spark):
    r = random.Random(11)
    words = ["the", "of", "and", "Über", "x1", "tree", "River"]

    def text(n):
        return "".join(r.choice(words) + r.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([0, 1, 2, 5, 9, 14, 14, 30])] + [(8, None), (9, "tree RIVER x1 of the")]
    documents = [(i, text(r.randint(0, 80)) + (r.choice(items)[1] or "") + text(3)) for i in range(60)] + [(60, None), (61, "!")]
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for window in (6, 13):
        found = {x.doc_id: (x.n_words, x.n_hit, x["items"]) for x in decontamination.find_passages(docs, bench, window=window).collect()}
        assert found == brute_force(documents, items, window)
    clean = decontamination.find_passages(docs, bench.limit(0))
    assert clean.agg(F.sum("n_hit"), F.count("*")).first()[:] == (0, 62)


def test_pipeline_keeps_clean_documents_once(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{data}/documents.parquet")
    kept = {r.doc_id: len(r.ids) for r in corpus_pipeline.run(spark, data).collect()}
    twice = docs.limit(5).unionByName(docs.limit(5)).unionByName(spark.createDataFrame([(-1, None), (-1, None)], "doc_id long, text string"), True)
    single = corpus_pipeline.drop_near_duplicates(spark, twice, data)
    assert single.columns == docs.columns and single.groupBy("doc_id").count().where("count > 1").count() == 0 < single.count()
    by_text: dict = {}
    for r in docs.where("text is not null").collect():
        by_text.setdefault(hashlib.sha256(r.text.encode()).digest(), set()).add(r.doc_id)
    assert all(len(ids & set(kept)) <= 1 for ids in by_text.values())
    assert 0.8 * len(by_text) < len(kept) <= len(by_text) and min(kept.values()) > 0
