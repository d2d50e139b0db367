"""Token counts by greedy longest match, without building the tokens.

The vocabulary is a trie.  Each node knows how many tokens are complete once no
branch fits the next byte, and the node at which the rest goes on.  So one step
for each byte counts the tokens of a word in linear time.
"""

from __future__ import annotations

import base64
import os
import uuid
from array import array

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.tables import read_table

# How the vocabulary's tokenizer parts a text: contractions, words, numbers, signs, white space.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Counts of frequent words are kept; the store starts anew at this many.
KEPT_WORDS = 500_000


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Tokens of a rank file (base64 and rank on each line), by default the one in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class PieceCounter(dict):
    """Number of tokens for each word, worked out when first asked for.

    ``vocabulary`` must hold every single byte, so that every word can be parted.
    """

    def __init__(self, vocabulary: list[bytes]):
        super().__init__()
        tokens = set(vocabulary)
        if any(bytes([b]) not in tokens for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        self.child: dict[int, int] = {}
        ends = {0: False}
        for token in tokens:
            node = 0
            for byte in token:
                node = self.child.setdefault(node << 8 | byte, len(ends))
                ends.setdefault(node, False)
            ends[node] = True
        # Tokens that are complete when a node fails, and where the rest goes on.
        self.popped, self.rest = array("l", bytes(8 * len(ends))), array("l", bytes(8 * len(ends)))
        level = [(0, b, self.child[b]) for b in range(256)]
        branches: dict[int, list[tuple[int, int]]] = {}
        for edge, node in self.child.items():
            branches.setdefault(edge >> 8, []).append((edge & 255, node))
        while level:
            for parent, byte, node in level:
                if ends[node]:
                    self.popped[node], self.rest[node] = 1, 0
                else:
                    count, at = self.popped[parent], self.rest[parent]
                    while at << 8 | byte not in self.child:
                        count, at = count + self.popped[at], self.rest[at]
                    self.popped[node], self.rest[node] = count, self.child[at << 8 | byte]
            level = [(node, b, below) for _, _, node in level for b, below in branches.get(node, ())]

    def __missing__(self, word: str) -> int:
        child, node, count = self.child, 0, 0
        for byte in word.encode():
            while (after := child.get(node << 8 | byte)) is None:
                count += self.popped[node]
                node = self.rest[node]
            node = after
        while node:
            count += self.popped[node]
            node = self.rest[node]
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = count
        return count


# The automaton that a Python worker used last, by the name of its vocabulary.
_worker: dict[str, PieceCounter] = {}


def piece_counts(spark: SparkSession, text: Column, vocabulary: list[bytes], pattern: str = WORD_PATTERN) -> Column:
    """A struct of ``n_words`` and ``n_pieces`` for a text.

    Null and empty texts have none.  The vocabulary is sent to each executor once;
    each Python worker builds its automaton when it first needs it.
    """
    shared, name = spark.sparkContext.broadcast(vocabulary), uuid.uuid4().hex

    @F.pandas_udf("struct<n_words:long, n_pieces:long>")
    def count(texts: pd.Series) -> pd.DataFrame:
        if name not in _worker:
            _worker.clear()
            _worker[name] = PieceCounter(shared.value)
        pieces, find = _worker[name], regex.compile(pattern).findall
        rows = []
        for t in texts:
            words = find(t or "")
            rows.append((len(words), sum(map(pieces.__getitem__, words))))
        return pd.DataFrame(rows, columns=["n_words", "n_pieces"])

    return count(text)


def document_piece_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document under the vocabulary in TOKENIZER_DIR."""
    docs = read_table(spark, source_dir, "documents")
    counted = docs.select("doc_id", F.col("source"), piece_counts(spark, F.col("text"), read_vocabulary()).alias("c"))
    return counted.select("doc_id", "source", "c.n_words", "c.n_pieces")
