"""Spelling variants and fingerprints against plain versions.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from offerlens.llm import fingerprints, spelling


def made_up_texts() -> list[tuple]:
    r = random.Random(3)
    stems = ["".join(r.choices("abé", k=r.randint(4, 9))) for _ in range(120)]
    texts = [" ".join(r.choices(stems, k=r.randint(1, 60))) for _ in range(150)]
    return [*enumerate(texts), (None, texts[0]), (900, None), (901, ""), (902, "x" * 50_000 + " aaaaa AAAAA"), (903, "42 ×÷×÷× É" + "ü" * 6), (0, texts[0])]


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_counts(rows: list[tuple], typo_every: int) -> Counter:
    counts = Counter()
    for key, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{'' if key is None else key}:{run}".encode())
            if typo_every and h % typo_every == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += len(run) >= 5
    return +counts


@pytest.mark.parametrize("block_cells", [spelling.BLOCK_CELLS, 60])
def test_variants_against_all_pairs(spark, monkeypatch, block_cells):
    monkeypatch.setattr(spelling, "BLOCK_CELLS", block_cells)
    rows = made_up_texts()
    counts = spelling.word_counts(spark.createDataFrame(rows, "doc_id long, text string"), typo_every=7)
    n = plain_counts(rows, 7)
    assert {r.word: r.n for r in counts.collect()} == n
    near = {a: [b for b in n if one_edit(a, b)] for a in n}
    form = {a: min(near[a], key=lambda b: (-n[b], b)) for a in n if near[a]}
    form = {a: b for a, b in form.items() if n[b] >= 2 * n[a]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(counts).collect()}
    assert got == {a: (form.get(a), root(a), n[a], len(near[a]), n.get(form.get(a))) for a in n}


def test_variants_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(spelling.word_counts(docs)).count() == 0


def test_edits_follow_the_order_of_keys(spark):
    rows = [(i * i, text) for i, text in enumerate(["a b c", "", None, "é" * 10, "one two three four five six seven " * 40, "a b c"] * 20)]
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(spark.createDataFrame([(*x, 1) for x in rows], "doc_id long, text string, n_chars int")).collect()}
    texts = [text or "" for _, text in reversed(rows)]
    for i, (key, _) in enumerate(reversed(rows)):
        text, following = texts[i], texts[(i + 1) % len(texts)]
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert (got[key].n_chars, got[key].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[key].near_edited <= 1 and 0 <= got[key].near_next <= 1
        if edited == text:
            assert got[key].near_edited == 1 and got[key].edited_fingerprint == got[key].fingerprint
    assert len({got[key].fingerprint for key, text in rows if text == "a b c"}) == 1


def test_odd_keys_keep_their_rows(spark):
    rows = [(None, "null key"), (5, "b"), (5, "a"), (5, "a"), (7, "seven seven")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.n_chars) for r in fingerprints.edited_fingerprints(table).collect())
    assert got == [(-1, 8), (5, 1), (5, 1), (5, 1), (7, 11)]
    # A single document is its own next one.
    assert fingerprints.edited_fingerprints(table.where("doc_id = 7")).first().near_next == 1
    assert fingerprints.edited_fingerprints(table.where("false")).count() == 0


def test_fingerprints_estimate_containment(spark):
    r = random.Random(1)
    words = [str(r.random()) for _ in range(20_000)]
    share = lambda n: " ".join(words[:n])
    table = spark.createDataFrame([(share(20_000), share(1000)), (share(3000) + " x" + share(0), " ".join(words[1500:4500]))], "a string, b string")
    table = fingerprints.with_fingerprint(fingerprints.with_fingerprint(table, "a", "fa"), "b", "fb")
    whole, half = (x[0] for x in table.select(fingerprints.likeness("fa", "fb")).collect())
    assert whole == 1
    assert half == pytest.approx(0.5, abs=0.12)
