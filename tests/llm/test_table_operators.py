"""Sharding, mixing, neighbour search, quality model and the pipeline.  All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from offerlens.llm import mixing, neighbours, quality, sharding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, taken string"


def documents(n: int = 400) -> list[tuple]:
    r, out = random.Random(5), []
    for i in range(n):
        text = " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 9))) for _ in range(r.randint(5, 80)))
        out.append((i, text, r.choice(["en", "de", None]), "hot" if i % 3 == 0 else r.choice(["a", "b", None]), len(text), "clash"))
    return [*out, (n, None, None, None, None, None), (n + 1, "", "en", "empty", 0, None), out[0], out[0]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


@pytest.mark.parametrize("n_shards", [1, 7])
def test_shards_are_gapless_and_near_equal(docs, n_shards):
    rows = sharding.shard_rows(docs.withColumn("bytes", sharding.document_bytes()), "bytes", ["lang", "source", "n_chars"], n_shards=n_shards).collect()
    assert len(rows) == docs.count()
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.bytes
    assert sorted(slots) == list(range(n_shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 4 * max(r.bytes for r in rows)


def test_mix_meets_targets_and_repeats_itself(docs):
    described = quality.describe([(text or "").encode() for _, text, *_ in documents()])
    model = quality.fit(described, np.arange(len(described)) % 2.0)
    mix = lambda: mixing.mix_sources(mixing.with_words(docs.drop("taken"), model), "__size", "__weight")
    rows = mix().collect()
    assert sorted(rows, key=str) == sorted(mix().collect(), key=str)
    of = defaultdict(list)
    for r in rows:
        of[r.source].append(r)
        assert 0 <= r.taken <= 3 * r["__size"]
    total = sum(r["__size"] for r in rows)
    assert sum(own[0].target for own in of.values()) == pytest.approx(total)
    for own in of.values():
        assert own[0].source_size == sum(r["__size"] for r in own)
        assert own[0].target <= 3 * own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 4


def reshared_targets(sizes: list[int]) -> list[float]:
    """Share by weight, then reshare what exceeds three times a source, until nothing does."""
    weights, targets, full = [i % 3 + 1 for i in range(len(sizes))], [0.0] * len(sizes), set()
    while True:
        left, open_ones = sum(sizes) - sum(3 * sizes[i] for i in full), [i for i in range(len(sizes)) if i not in full]
        for i in range(len(sizes)):
            targets[i] = 3 * sizes[i] if i in full else left * weights[i] / sum(weights[j] for j in open_ones)
        over = {i for i in open_ones if targets[i] > 3 * sizes[i]}
        if not over:
            return targets
        full |= over


def test_targets_equal_repeated_resharing(spark):
    r = random.Random(6)
    cases = [[10, 20, 30, 10], [100, 500, 900, 100], [0, 0], [5], [0, 7, 0]] + [[r.choice([0, 10, 20, 30, 1000]) for _ in range(r.randint(1, 9))] for _ in range(12)]
    for sizes in cases:
        table = spark.createDataFrame([(chr(97 + i), n) for i, n in enumerate(sizes)], "source string, source_size long").coalesce(1)
        got = [x.target for x in mixing.source_targets(table).orderBy("source").collect()]
        assert got == pytest.approx(reshared_targets(sizes)), sizes
        assert sum(got) == pytest.approx(sum(sizes)) and min(got) >= 0


def test_mix_prefers_documents_of_high_quality(spark, tmp_path):
    r = random.Random(2)
    good = lambda: " ".join("".join(r.choices("aeiourstln", k=r.randint(2, 8))) for _ in range(30)) + "."
    rows = [(i, good() if i % 2 else "same " * 30, "ab"[i // 2 % 2]) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    # Source a has more words than its target, so some of its documents are left out.
    taken = [x.doc_id for x in mixing.source_mix_job(spark, str(tmp_path)).where("taken > 0").collect()]
    mixed = [x.doc_id for x in corpus_pipeline.mix(spark, table, str(tmp_path)).collect()]
    for ids in (taken, mixed):
        assert {i for i, _, source in rows if source == "a" and i % 2} <= set(ids)
        assert len(set(ids)) < 400


def test_neighbours_against_all_inner_products(spark):
    r = np.random.default_rng(2)
    vectors = [x.tolist() for x in r.normal(size=(600, 8))]
    vectors += [vectors[0]] * 30 + [[0.0] * 8, None, [], [float("nan")] * 8, [1.0, None] * 4]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for row in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, top=20).orderBy("query_id", "rank").collect():
        got[row.query_id].append((row.vec_id, row.score))
    usable = np.array(vectors[:630])
    hits = 0
    for q, found in got.items():
        scores = usable @ usable[q]
        best = [i for i in np.lexsort((np.arange(630), -scores)) if i != q][:20]
        hits += len(set(best) & {i for i, _ in found})
        assert len(found) == 20 and all(s == pytest.approx(scores[i]) for i, s in found)
    assert sorted(got) == list(range(0, 630, 20))
    assert hits >= 0.95 * 20 * len(got)


def test_quality_model_on_held_out_rows(spark):
    r = random.Random(1)
    good = lambda: " ".join("".join(r.choices("aeiourstln", k=r.randint(2, 8))) for _ in range(60)) + "."
    rows = [(i, good() if i % 4 else good().upper().replace(" ", "!! "), int(i % 4 > 0)) for i in range(800)]
    table = spark.createDataFrame([*rows, (800, None, None), (801, "", 1)], "doc_id long, text string, quality int")
    model = quality.train_quality_model(table.drop("quality"), table.drop("text"))
    scored = quality.with_quality(table, model).where(quality.is_held_out() | (F.col("doc_id") >= 800)).collect()
    assert all(0 <= x.score <= 1 for x in scored)
    known = [x for x in scored if x.text]
    assert len(known) > 100
    assert np.mean([(x.score >= quality.MIN_SCORE) == bool(x.quality) for x in known]) > 0.98


def test_quality_model_without_rows():
    assert quality.fit(np.zeros((0, len(quality.FEATURES))), np.zeros(0)).predict(quality.describe([b"", b"one text"])).tolist() == [0.5, 0.5]


def test_pipeline_stages_keep_columns_and_clean_documents(spark, docs, tmp_path):
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(300)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, documents()[7][1])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = docs
    for name, apply in corpus_pipeline.STAGES[:3]:
        kept = apply(spark, kept, folder)
        assert kept.columns == docs.columns, name
    # Repeated rows become one, and the benchmark's own document goes.
    assert {r.doc_id for r in kept.select("doc_id").collect()} == set(range(402)) - {7}
    final = corpus_pipeline.run(spark, folder)
    assert final.columns == [*docs.columns, "shard", "slot"]


def test_pipeline_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
