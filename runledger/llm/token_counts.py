"""Token counts by a linear longest-match automaton.

Words are split greedily into the longest pieces of a vocabulary.  The
vocabulary's trie has a failure link at every node: where the match goes on
once the pieces decided so far are taken off, and how many pieces those are.
One pass over a word then gives its number of pieces, without building any.
"""

from __future__ import annotations

import pickle
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.shipping import ship_to_workers
from runledger.llm.columns import id_and
from runledger.llm.sharing import shared_object
from runledger.llm.vocabulary import WORD_START, read_pieces

SLICE_CHARS = 1 << 22


class PieceAutomaton:
    """Trie with failure links; ``popped`` counts the pieces that a link takes off."""

    def __init__(self, pieces: list[str]):
        self.children: list[dict[str, int]] = [{}]
        ends = set()
        for piece in pieces:
            node = 0
            for c in piece:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                node = self.children[node][c]
            ends.add(node)
        self.fail, self.popped = [-1] * len(self.children), [0] * len(self.children)
        level = [0]
        while level:
            following = []
            for parent in level:
                for c, node in self.children[parent].items():
                    following.append(node)
                    if node in ends:
                        self.fail[node], self.popped[node] = 0, 1
                        continue
                    back, n = self.fail[parent], self.popped[parent]
                    while back >= 0 and c not in self.children[back]:
                        n += self.popped[back]
                        back = self.fail[back]
                    if back >= 0:
                        self.fail[node], self.popped[node] = self.children[back][c], n
            level = following

    def count(self, word: str) -> int:
        """Pieces of ``word``; 0 if it can't be split into pieces."""
        node = n = 0
        for c in word:
            while c not in self.children[node]:
                n += self.popped[node]
                node = self.fail[node]
                if node < 0:
                    return 0
            node = self.children[node][c]
        while node:
            n += self.popped[node]
            node = self.fail[node]
            if node < 0:
                return 0
        return n


def text_slices(text: str):
    """``text`` in slices of about ``SLICE_CHARS``, cut at white space."""
    at = 0
    while at < len(text):
        end = at + SLICE_CHARS
        while end < len(text) and not text[end].isspace():
            end += 1
        yield text[at:end]
        at = end


def _count(batches, shared):
    automaton = pickle.loads(shared.value)
    for batch in batches:
        numbers: dict[str, int] = {}  # each distinct word of the batch is counted once
        texts = []
        for text in batch.column(1):
            parts = [[numbers.setdefault(w, len(numbers)) for w in part.split()] for part in text_slices(text.as_py() or "")]
            texts.append(np.concatenate([np.array(x, np.int32) for x in [[], *parts]]))
        pieces = np.array([automaton.count(WORD_START + w) for w in numbers], np.int64)
        rows = [(len(n), int(np.maximum(n, 1).sum()), int((n == 0).sum())) for n in (pieces[text] for text in texts)]
        columns = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array(x, pa.int64()) for x in columns]], ["id", "n_words", "n_tokens", "n_unknown"]
        )


def count_tokens(
    docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, n_words, n_tokens, n_unknown.

    Words are split at white space and begin with the vocabulary's word mark.
    A word with a part that no piece fits is one unknown token, counted in
    ``n_tokens`` as well.  NULL and empty texts have no tokens.  Other columns
    are not read.  ``vocabulary`` is a sentencepiece file.
    """
    ship_to_workers(sys.modules[__name__])
    shared = shared_object(docs.sparkSession, PieceAutomaton(read_pieces(vocabulary)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = id_and(texts, "n_words bigint, n_tokens bigint, n_unknown bigint")
    return texts.mapInArrow(lambda batches: _count(batches, shared), schema).withColumnRenamed("id", id_col)
