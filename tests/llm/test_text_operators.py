"""Operators on texts against brute-force versions.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from itertools import combinations

import numpy as np
import pytest

from offerlens.llm import decontamination, licenses, near_duplicates, passages, pieces, urls

WORDS = "river stone letter garden window paper silver market engine winter bridge candle forest ladder signal harbor".split()


def texts(seed: int, n: int = 60) -> list[tuple]:
    """Random texts, exact and near copies, shared passages and odd rows."""
    r = random.Random(seed)
    out = [" ".join(r.choices(WORDS, k=r.randint(1, 60))) for _ in range(n)]
    shared = " ".join(r.choices(WORDS, k=20))
    for _ in range(n):
        words = r.choice(out).split()
        for _ in range(r.randint(0, 3)):
            words[r.randrange(len(words))] = r.choice(WORDS)
        out.append(" ".join(words) + (" " + shared if r.random() < 0.3 else ""))
    out += [None, "", " \n", "One", "one", "é" * 80, "x" + "é" * 80, "ab " * 400, "ab " * 300, " ".join(r.choices(WORDS, k=20_000))]
    return [(i, t, "clash") for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(1), "doc_id long, text string, node string")


def shingles(text: str | None, k: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def components(rows: list[tuple], k: int) -> dict[int, tuple]:
    """Groups by comparing all pairs of texts."""
    sets = {i: shingles(t, k) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("k", [2, 5])
def test_near_duplicates_are_the_components_of_all_pairs(docs, k):
    got = {r[0]: tuple(r)[1:] for r in near_duplicates.near_duplicates(docs, words=k).collect()}
    assert got == components(texts(1), k)


@pytest.mark.parametrize("block_shingles", [near_duplicates.BLOCK_SHINGLES, 4000])
def test_texts_close_to_a_large_group_find_their_few_links(spark, monkeypatch, block_shingles):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block_shingles)
    r = random.Random(8)
    base, rows = [str(r.random()) for _ in range(100)], []
    for i in range(400):
        # Some copies are linked with the common text, some with each other only, most of the rest with nothing.
        words = list(base if i % 9 or not rows else rows[r.randrange(len(rows))][1].split())
        for at in r.sample(range(100), r.choice([1, 2, 5, 6, 8, 12, 13])):
            words[at] = f"new{r.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    expected = components(rows, 2)
    assert 20 < len({group for _, group, _ in expected.values()}) < 380
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=2).collect()
    assert {x[0]: tuple(x)[1:] for x in got} == expected


def test_one_document_of_each_group_stays(spark):
    long = " ".join(WORDS)
    rows = [(1, long), (1, long), (2, long), (3, None), (4, None), (None, long), (5, "other words")]
    kept = near_duplicates.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(kept.collect(), key=str) == sorted([(1, long), (3, None), (4, None), (None, long), (5, "other words")], key=str)


def test_passages_of_earlier_documents_go(docs):
    data = {i: (t or "").encode() for i, t, _ in texts(1)}
    first: dict[bytes, int] = {}
    for i, t in data.items():
        for j in range(len(t) - 49):
            first.setdefault(t[j : j + 50], i)
    got = {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    assert got.keys() == data.keys()
    for i, t in data.items():
        gone = {b for j in range(len(t) - 49) if first[t[j : j + 50]] < i for b in range(j, j + 50)}
        assert bytes(got[i].kept) == bytes(c for b, c in enumerate(t) if b not in gone)
        assert {b for s in got[i].removed for b in range(s.start, s.end)} == gone


def test_passages_with_null_and_repeated_keys(spark):
    long = " ".join(WORDS)
    rows = [(7, long), (7, long), (7, "x" * 60), (None, long), (9, "a " + long)]
    got = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), bytes(r.kept).decode()) for r in got) == sorted([("7", long), ("7", long), ("7", "x" * 60), ("None", long), ("9", "a ")])


@pytest.mark.parametrize(("other", "n_repeats"), [(5, 1), (5 + 2**40, 0), (5 - 2**63, 0)])
def test_repeated_strings_agree_in_all_bits_of_their_hash(other, n_repeats):
    runs = {"anchor": [1, 1], "string": [5, other], "doc": [0, 1], "text": [0, 0], "start": [0, 0], "windows": [1, 1]}
    packed = passages.packed_rows({name: np.array(x) for name, x in runs.items()}, passages.RUNS, 1)
    assert sum(b.num_rows for b in passages._repeats(iter([packed]))) == n_repeats


def test_leaks_are_found_verbatim_and_with_other_values(spark):
    item = "A baker in Paris sells 12 rolls every hour for 3 euros and wants to know how much he earns in 8 hours of work"
    other = "A baker in Rome sells 15 rolls every hour for 4 euros and wants to know how much he earns in 9 hours of work"
    mixed = "A baker in Rome sells 12 rolls every hour for 12 euros and wants to know how much he earns in 8 hours of work"
    benchmark = spark.createDataFrame([(0, item), (1, None), (2, "")], "item_id long, text string")
    rows = [(0, f"Some words first. {item} And after."), (1, f"Read this: {other}"), (2, " ".join(WORDS * 3)), (3, None), (4, ""), (5, mixed)]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    got = {(r.doc_id, r.item_id): r.verbatim for r in found.collect()}
    assert got[0, 0] is True and got[1, 0] is False
    assert not {2, 3, 4} & {d for d, _ in got}


def leaks(spark, item: str, *passages: str) -> list[int]:
    """Places of the made-up passages, each inside a longer text, that hold the item."""
    rows = [(i, f"{' '.join(WORDS[:9])}. {p} {' '.join(WORDS[5:])}") for i, p in enumerate(passages)]
    benchmark = spark.createDataFrame([(0, item)], "item_id long, text string")
    return sorted(r.doc_id for r in decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect())


def test_leaks_with_a_word_added_or_left_out(spark):
    item = "a train leaves the old station at noon and reaches the coast after crossing two long valleys"
    added = item.replace("noon", "noon sharp")
    left_out = item.replace("noon ", "")
    half = "a train leaves the old station at noon " + " ".join(WORDS)
    assert leaks(spark, item, item, added, left_out, half) == [0, 1, 2]


def test_leaks_with_other_names_at_sentence_starts(spark):
    item = "Tom has 3 apples. Tom eats 2 of them. How many apples does Tom have left?"
    anna = "Anna has 7 apples. Anna eats 4 of them. How many apples does Anna have left?"
    assert leaks(spark, item, item, anna, anna.replace("Anna", "Mary Ann"), item.lower(), item.upper()) == [0, 1, 2, 3, 4]


def test_leaks_of_items_shorter_than_a_window(spark):
    item = "What is the capital of France?"
    assert leaks(spark, item, item, "What is the size of France?") == [0]


def test_leaks_of_items_made_mostly_of_numbers(spark):
    item = "What is 12 + 34 + 56 + 78 + 90 + 11?"
    numbers = "In 12 + 34 + 56 + 78 + 90 + 11"
    assert leaks(spark, item, item, "What is 13 + 35 + 57 + 79 + 91 + 12?", "What is 13 + 35 + 57?", numbers) == [0, 1]


@pytest.mark.parametrize("item", ["Paris", "the capital", "12 5"])
def test_items_of_a_word_or_two_are_no_leaks(spark, item):
    assert leaks(spark, item, item, f"we saw {item} last year") == []


def test_leaks_beside_very_long_names_and_numbers(spark):
    item = "how many rolls does a baker sell in one day of work"
    # Made-up texts: one name of 100,000 words, one number of 50,000 groups.
    assert leaks(spark, item, f"{'Alpha Beta ' * 50_000} {item}", f"{'1.2,' * 50_000} {item}") == [0, 1]


def test_leaks_of_and_in_nothing(spark):
    docs, items = spark.createDataFrame([(0, "one two three four")], "doc_id long, text string"), spark.createDataFrame([(0, "one two three four")], "item_id long, text string")
    assert decontamination.find_leaks(docs, items).count() == 1
    assert decontamination.find_leaks(docs.where("false"), items).count() == 0
    assert decontamination.find_leaks(docs, items.where("false")).count() == 0


def test_licence_names_and_notices(spark):
    rows = [
        (0, "Released under the MIT License; see CC-BY and the GNU General Public License."), (1, None), (2, "mit licenses by cc"),
        (3, "Redistribution and use in source and binary forms, with or without changes, are permitted provided that the following conditions are met"),
    ]
    got = {r.doc_id: r.f for r in spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", licenses.license_spans("text").alias("f")).collect()}
    assert [(s.label, s.first_word, s.last_word) for s in got[0].spans if s.kind == "phrase"] == [("mit", 3, 4), ("cc-by", 6, 7), ("gpl", 10, 13)]
    assert (got[1].n_words, got[1].spans) == (0, []) and got[2].spans == []
    assert [(s.label, s.kind) for s in got[3].spans] == [("bsd-notice", "template")]


def test_each_licence_notice_has_its_own_label():
    automaton = licenses.LicenceAutomaton(licenses.PHRASES, licenses.TEMPLATES)
    labels = lambda text: [s["label"] for s in automaton.spans(licenses.split_words(text)) if s["kind"] == "template"]
    for label, text in licenses.TEMPLATES.items():
        assert labels(text) == [label]
        assert labels(f"Header of ours. {text} And more. {text}") == [label, label]
    lesser = licenses.TEMPLATES["lgpl-notice"]
    assert labels(lesser.replace("library", "program")) == ["lgpl-notice"]
    assert labels(lesser.replace("2.1", "3").replace("library", "program")) == ["lgpl-3-notice"]
    assert labels(lesser + licenses.TEMPLATES["isc-notice"]) == ["lgpl-notice", "isc-notice"]
    assert labels("") == labels("the terms of the license " * 5000) == []


def test_urls_take_the_longest_listed_entry(spark):
    rules = spark.sql("select * from values " + ", ".join(map(str, urls.DEFAULT_RULES)) + " as rules(host, path, verdict)")
    cases = {
        "http://A.Example.NET/en/1?q=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"), "https://x.net": ("x.net", "", None, "allow"),
        "https://x.net/": ("x.net", "/", "net/", "block"), "ftp://example.com/de/#t": ("example.com", "/de/", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in urls.filter_urls(pages, rules).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_piece_counts_equal_greedy_longest_match():
    vocabulary = [bytes([b]) for b in range(256)] + [b"ab", b"abc", b"bcd", b"abcde", b"cdx", b"aaaa"]
    counter, r = pieces.PieceCounter(vocabulary), random.Random(3)
    for _ in range(2000):
        word = "".join(r.choices("abcdex", k=r.randint(0, 12)))
        at = n = 0
        while at < len(word):
            at += max(len(v) for v in vocabulary if word.encode()[at:].startswith(v))
            n += 1
        assert counter[word] == n, word


def test_piece_counts_of_the_public_vocabulary():
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
    if not os.path.exists(path):
        pytest.skip("no vocabulary file")
    counter = pieces.PieceCounter(pieces.read_vocabulary(path))
    assert counter[" the"] == 1 and counter[""] == 0
