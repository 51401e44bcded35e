"""Token counts by greedy longest match, in time linear in the text.

A vocabulary of byte strings is held as a trie. Every trie node also stores
what happens when no longer match exists: how many tokens the bytes read so
far give up from their left end, and the node that the bytes left over lead
to (the failure link). Counting the tokens of a word then reads each byte
once and adds stored numbers; the tokens themselves are never built.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable

import regex
from pyspark.sql import DataFrame

from ratingkit.llm.frames import append_columns, text_bytes

#: How texts fall into words before the longest match: contractions, letters,
#: digits or symbols with one leading blank, and runs of white space.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words whose counts a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


def read_rank_file(lines: Iterable[str]) -> list[bytes]:
    """The tokens of a rank file: per line a base64 token, a blank and its rank."""
    return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class LongestMatchCounter(dict):
    """Maps a word to its number of tokens; remembers the words it has met."""

    def __init__(self, vocabulary: Iterable[bytes]):
        super().__init__()
        # Bytes outside the vocabulary become tokens of their own.
        tokens = {t for t in vocabulary if t} | {bytes([b]) for b in range(256)}
        self.children: list[dict[int, int]] = [{}]
        terminal = [False]
        for token in tokens:
            node = 0
            for b in token:
                after = self.children[node].get(b)
                if after is None:
                    after = len(self.children)
                    self.children[node][b] = after
                    self.children.append({})
                    terminal.append(False)
                node = after
            terminal[node] = True
        self.link = [-1] * len(terminal)
        self.popped = [0] * len(terminal)
        level = [0]
        while level:  # breadth first: a link leads to a shorter string
            below = []
            for parent in level:
                for b, node in self.children[parent].items():
                    below.append(node)
                    if terminal[node]:
                        self.link[node], self.popped[node] = 0, 1
                        continue
                    at, count = self.link[parent], self.popped[parent]
                    while b not in self.children[at]:
                        count += self.popped[at]
                        at = self.link[at]
                    self.link[node], self.popped[node] = self.children[at][b], count
            level = below

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        count = self.count(word.encode())
        if len(word) <= 64:
            self[word] = count
        return count

    def count(self, word: bytes) -> int:
        children, link, popped = self.children, self.link, self.popped
        node = total = 0
        for b in word:
            while (after := children[node].get(b)) is None:
                total += popped[node]
                node = link[node]
            node = after
        while node:
            total += popped[node]
            node = link[node]
        return total


def with_token_counts(docs: DataFrame, vocabulary: list[bytes], text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_pieces`` and ``n_bytes`` (all BIGINT) of each whole text.

    ``n_pieces`` counts the words that ``WORD_PATTERN`` cuts the text into,
    ``n_tokens`` the vocabulary tokens that greedy longest match gives them.
    Null and empty texts have zeros. Repeated rows each keep their own row.
    The vocabulary is a fixed file, so it travels with the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        counter, words = LongestMatchCounter(shared.value), regex.compile(WORD_PATTERN)

        def compute(batch):
            tokens, pieces, sizes = [], [], []
            for raw in text_bytes(batch, text):
                found = words.findall(raw.decode())
                tokens.append(sum(map(counter.__getitem__, found)))
                pieces.append(len(found))
                sizes.append(len(raw))
            return [tokens, pieces, sizes]

        return compute

    return append_columns(docs, "n_tokens bigint, n_pieces bigint, n_bytes bigint", start)
