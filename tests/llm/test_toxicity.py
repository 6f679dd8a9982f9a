"""Toxicity scores on held-out texts.  All texts, insults included, are made up for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from storecast.llm import toxicity
from storecast.llm.queries import document_toxicity
from storecast.llm.toxicity import feature_places

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "ro") for b in ("na", "ti", "so", "ve", "ga", "ré")]


def text(r, toxic, words=60):
    out = r.choices(WORDS, k=words)
    if toxic:
        for _ in range(3):
            out.insert(r.randrange(len(out)), r.choice(["zorg", "Frubb", "plonk"]))
    return " ".join(out)


@pytest.fixture(scope="module")
def tables(spark):
    r = random.Random(8)
    rows = [(i, text(r, i % 8 == 0), int(i % 8 == 0)) for i in range(1200)]
    documents = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(5000, None, 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(5000, 0), (6000, 1), (7, None)], "doc_id long, toxic int")
    return documents, labels


def test_held_out_texts_are_told_apart(spark, tables):
    documents, labels = tables
    model = toxicity.train(documents, labels.where("doc_id % 3 != 1"))
    assert len(model.places) < 300
    held = documents.where("doc_id % 3 = 1").withColumn("p", toxicity.toxicity("text", model)).collect()
    right = [(r.p >= 0.3) == (r.doc_id % 8 == 0) for r in held]
    assert sum(right) >= 0.97 * len(right) and len(right) == 400


def test_odd_texts_and_repeats(spark, tables):
    model = toxicity.train(*tables)
    r = random.Random(1)
    long = text(r, False, 100_000)
    texts = [None, "", "123 _ !", long, f"{long} zorg zorg plonk frubb", "zorg frubb plonk", "zorg frubb plonk"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").withColumn("p", toxicity.toxicity("text", model))
    p = [x.p for x in rows.orderBy("i").collect()]
    assert p[0] == p[1] == p[2] < 0.3 and p[5] == p[6] > 0.5 and p[4] > p[3] and all(0 <= x <= 1 for x in p)


def test_sample_is_bounded_and_repeatable(spark, tables):
    one, two = (toxicity.train(*tables, training_rows=300) for _ in range(2))
    assert (one.places == two.places).all() and (one.weights == two.weights).all() and one.bias == two.bias


def test_without_labels_every_score_is_a_half(spark, tables):
    documents, labels = tables
    for none in (labels.limit(0), labels.where("doc_id = 6000")):
        model = toxicity.train(documents, none)
        assert documents.limit(3).select(toxicity.toxicity("text", model)).distinct().collect() == [(0.5,)]
    assert documents.limit(0).select(toxicity.toxicity("text", model)).count() == 0


def test_hashes_don_t_depend_on_place_or_length_of_the_text():
    alone = set(feature_places("Word").tolist())
    assert len(alone) == 1
    for around in ("a ", "x" * 300 + " ", "é, " * 40_000):
        assert alone <= set(feature_places(f"{around}word!").tolist())
    # Three words give three words, two neighbours and one pair with a gap.
    assert len(np.unique(feature_places("one two three"))) == 6
    assert set(feature_places("one two three").tolist()) != set(feature_places("three two one").tolist())


def test_report_learns_nothing_from_held_out_labels(spark, tables, tmp_path):
    documents, labels = tables
    held_out = {i for i in [*range(1200), 5000] if zlib.crc32(str(i).encode()) % 4 == 2}
    found = []
    for name, label in (("right", "toxic"), ("wrong", "1 - toxic")):
        folder = tmp_path / name
        documents.write.parquet(f"{folder}/documents.parquet")
        changed = F.when(F.col("doc_id").isin(held_out), F.expr(label)).otherwise(F.col("toxic"))
        labels.withColumn("toxic", changed).write.parquet(f"{folder}/labels.parquet")
        found.append({r.doc_id: r for r in document_toxicity(spark, str(folder)).collect()})
    rows = found[0]
    assert len(rows) == 1201 and {i for i, r in rows.items() if r.held_out} == held_out
    assert all(r.predicted == (r.score >= 0.3) and r.score == pytest.approx(found[1][i].score) for i, r in rows.items())
    assert sum(rows[i].predicted == (i % 8 == 0 and i < 1200) for i in held_out) >= 0.97 * len(held_out)
