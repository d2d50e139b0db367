"""Licence scan: a generalised suffix automaton over the words of licence texts.

Documents stream through the automaton, which tells after each word how long the
longest passage is that ends there and also stands in some licence text.  Long
passages of one licence text in their right order form a chain; a chain that
covers most of the text is a find, also if words were changed, added or left out.
Where finds of several licences overlap, as their notices share most words, the
best-covered one counts.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.license_texts import PHRASES, TEMPLATES
from offerlens.llm.tables import read_table

# Letters and digits; everything outside ASCII counts as a letter.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}

MIN_MATCH = 3
MAX_GAP = 8
MIN_COVERAGE = 0.75

SPANS = "array<struct<label:string, kind:string, first_word:long, last_word:long, coverage:double>>"


def split_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(ASCII_LOWER))


class LicenceAutomaton:
    """Suffix automaton of several word sequences.

    ``step[v]`` leads from state v over a word, ``link[v]`` to the state of its
    longest suffix that occurs in more places, ``length[v]`` is its longest passage.
    """

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]):
        self.step: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[str, int]] = [{}]
        self.words = {label: split_words(text) for label, text in templates.items()}
        for label, words in self.words.items():
            self._add(words, label)
        for phrase in phrases:
            self._add(phrase.split(), None)
        by_length = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        # Where a state's passages end in each template: also where longer ones do.
        for v in reversed(by_length):
            for label, end in self.ends[v].items():
                self.ends[self.link[v]].setdefault(label, end)
        # Phrases that end wherever a state's longest passage ends.
        self.phrases: list[list[tuple[int, str]]] = [[] for _ in self.link]
        for phrase, label in phrases.items():
            v = 0
            for word in phrase.split():
                v = self.step[v][word]
            self.phrases[v].append((len(phrase.split()), label))
        for v in by_length:
            self.phrases[v] = self.phrases[v] + self.phrases[self.link[v]]

    def _state(self, length: int, step: dict[str, int], link: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.link) - 1

    def _split(self, v: int, word: str) -> int:
        """The target of v over a word, made to hold passages one longer than v's."""
        old = self.step[v][word]
        if self.length[old] == self.length[v] + 1:
            return old
        new = self._state(self.length[v] + 1, dict(self.step[old]), self.link[old])
        self.link[old] = new
        while v >= 0 and self.step[v].get(word) == old:
            self.step[v][word] = new
            v = self.link[v]
        return new

    def _add(self, words: list[str], label: str | None) -> None:
        last = 0
        for at, word in enumerate(words):
            if word in self.step[last]:
                last = self._split(last, word)
            else:
                new, v = self._state(self.length[last] + 1, {}, 0), last
                while v >= 0 and word not in self.step[v]:
                    self.step[v][word] = new
                    v = self.link[v]
                self.link[new] = self._split(v, word) if v >= 0 else 0
                last = new
            if label is not None:
                self.ends[last].setdefault(label, at)

    def spans(self, words: list[str]) -> list[dict]:
        """Phrases and covered templates of one document, by their place."""
        step, link, length, phrases = self.step, self.link, self.length, self.phrases
        known = set(step[0])
        found, passages = [], defaultdict(list)
        v = n = 0
        for at, word in enumerate(words):
            if word not in known:
                if n >= MIN_MATCH:
                    self._keep(passages, v, n, at - 1)
                v = n = 0
                continue
            if word not in step[v]:
                if n >= MIN_MATCH:
                    self._keep(passages, v, n, at - 1)
                while word not in step[v]:
                    v = link[v]
                n = length[v]
            v, n = step[v][word], n + 1
            for size, label in phrases[v]:
                if size <= n:
                    found.append({"label": label, "kind": "phrase", "first_word": at - size + 1, "last_word": at, "coverage": 1.0})
        if n >= MIN_MATCH:
            self._keep(passages, v, n, len(words) - 1)
        found += self._best_covered([span for label, pieces in passages.items() for span in self._chains(label, pieces)])
        return sorted(found, key=lambda s: (s["first_word"], s["last_word"], s["label"]))

    def _keep(self, passages: dict[str, list], v: int, n: int, at: int) -> None:
        for label, end in self.ends[v].items():
            passages[label].append((at - n + 1, at, end - n + 1, end))

    def _best_covered(self, spans: list[dict]) -> list[dict]:
        """The spans left when, of any two that overlap, the one with less coverage goes.

        At equal coverage the longer notice stays, then the smaller label: a notice with
        a word more than another ("Affero") holds all words of the other.
        """
        kept: list[tuple[int, int]] = []
        best = []
        for s in sorted(spans, key=lambda s: (-s["coverage"], -len(self.words[s["label"]]), s["label"], s["first_word"])):
            # Kept spans lie apart, so only the neighbours in their order can overlap.
            place = (s["first_word"], s["last_word"])
            at = bisect(kept, place)
            if (at and kept[at - 1][1] >= place[0]) or (at < len(kept) and kept[at][0] <= place[1]):
                continue
            kept.insert(at, place)
            best.append(s)
        return best

    def _chains(self, label: str, pieces: list[tuple[int, int, int, int]]) -> Iterator[dict]:
        """Runs of passages that keep the template's order and cover most of it."""
        size, chain, covered = len(self.words[label]), [], 0
        for piece in [*pieces, None]:
            follows = chain and piece and piece[2] > chain[-1][2] and piece[0] - chain[-1][1] <= MAX_GAP
            if chain and not follows:
                if covered >= MIN_COVERAGE * size:
                    yield {
                        "label": label, "kind": "template", "first_word": chain[0][0], "last_word": chain[-1][1],
                        "coverage": covered / size,
                    }
                chain, covered = [], 0
            if piece:
                covered += piece[3] - max(piece[2] - 1, chain[-1][3] if chain else -1)
                chain.append(piece)


def license_spans(text: Column, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> Column:
    """Number of words of a text and the licence phrases and notices it holds.

    A struct of ``n_words`` and ``spans``; each span has label, kind (phrase or
    template), first_word and last_word (counted from 0) and coverage (share of
    the notice found).  Of notices that overlap, the best-covered one is reported.
    Null and empty texts have no words and no spans; a phrase or notice that occurs
    several times is reported each time.
    """
    automaton = LicenceAutomaton(phrases, templates)

    @F.pandas_udf(f"struct<n_words:long, spans:{SPANS}>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            words = split_words(t)
            rows.append((len(words), automaton.spans(words)))
        return pd.DataFrame(rows, columns=["n_words", "spans"])

    return scan(text)


def document_licenses_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences stated in every document.

    ``base_labels`` come from licence names alone, ``labels`` also from notices;
    ``score`` is the largest share of a name or notice that the document covers.
    """
    docs = read_table(spark, source_dir, "documents")
    found = docs.select("doc_id", license_spans(F.col("text")).alias("f")).select("doc_id", "f.*")
    base = F.filter("spans", lambda s: s["kind"] == "phrase")
    starts = F.transform(base, lambda s: s["first_word"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"),
    )
