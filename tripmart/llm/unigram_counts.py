"""Token counts under a unigram model, sharing work between words with equal beginnings.

The best cut of a word into vocabulary pieces has the highest summed score.
It is found from left to right: the best score up to each character follows
from those before it.  Distinct words are taken in alphabetical order, which
walks the trie of their characters: scores of a beginning shared with the word
before are kept, and each node of the trie is computed once.  The count at a
word's end is stored for all its occurrences.

Scores come from the order of the pieces in the tokenizer file: by Zipf's law
the piece of rank r has a probability in proportion to 1 / r.  A character
that no piece covers costs more than any piece and counts as its UTF-8 bytes.
Among equal scores the cut with the longest last piece is taken.

A null or empty text has 0 tokens.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripmart.llm.encoding import WordMemory
from tripmart.llm.texts import add_text_columns, sums_by_text, words_of

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0


def piece_scores(path: str) -> dict[str, float]:
    """Log-probability of each ordinary piece of a sentencepiece file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ranks = [i for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    total = math.log(sum(1 / r for r in range(1, len(ranks) + 1)))
    return {model.id_to_piece(i): -math.log(r) - total for r, i in enumerate(ranks, 1)}


class TrieCounter:
    """Counts pieces of words; keeps the scores along the current path of the trie."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.memory = WordMemory(self.count_words)

    def in_order(self, words: list[str]) -> Iterator[int]:
        """Number of pieces of each word; ``words`` are in alphabetical order."""
        scores, longest = self.scores, self.longest
        best, count, before = [0.0], [0], ""
        for word in words:
            word = WORD_START + word
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :], count[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top = best[end - 1] + self.unknown
                pieces = count[end - 1] + len(word[end - 1].encode("utf-8", "replace"))
                for start in range(end - 1, max(end - longest, 0) - 1, -1):
                    score = scores.get(word[start:end])
                    if score is not None and best[start] + score >= top:
                        top, pieces = best[start] + score, count[start] + 1
                best.append(top)
                count.append(pieces)
            before = word
            yield count[-1]

    def count_words(self, words: list[str]) -> list[bytes]:
        order = sorted(range(len(words)), key=words.__getitem__)
        counts = np.zeros(len(words), np.uint32)
        counts[order] = np.fromiter(self.in_order([words[i] for i in order]), np.uint32, len(words))
        return [c.tobytes() for c in counts]

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Words and tokens of each text."""
        words = words_of(texts)
        counts, starts = self.memory.ids(words)
        return words.counts, sums_by_text(counts.astype(np.int64), starts)


def count_tokens(docs: DataFrame, scores: dict[str, float], text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``n_tokens`` of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(scores)
    fields = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def make():
        counter = TrieCounter(shared.value)
        return lambda texts: dict(zip(fields.names, counter.count(texts)))

    return add_text_columns(docs, text, fields, make)
