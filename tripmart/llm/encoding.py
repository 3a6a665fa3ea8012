"""Encoding many texts by encoding each distinct word once."""

from __future__ import annotations

import os
from typing import Callable, Iterable

import numpy as np
import pyarrow as pa

from tripmart.llm.texts import Words

# A task remembers the encodings of this many words, and of as many that came before them.
REMEMBERED = 400_000


class WordMemory:
    """Token ids of words, asking ``encode`` only for words not seen before.

    ``encode`` takes a list of words and returns the ids of each as the bytes
    of little-endian unsigned 32-bit integers.  When ``known`` is full it
    becomes ``older`` and is filled anew, so frequent words stay.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        self.encode = encode
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def ids(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text starts (with the end of the last)."""
        vocab = words.vocab.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        new = [w for w in vocab if w not in self.known]
        if self.older:
            self.known.update((w, self.older[w]) for w in new if w in self.older)
            new = [w for w in new if w not in self.older]
        self.known.update(zip(new, self.encode(new)))
        pieces = [self.known[w] for w in vocab]
        size = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        flat = np.frombuffer(b"".join(pieces), np.uint32)
        first = np.cumsum(size) - size
        length = size[words.codes]
        ends = np.concatenate((np.zeros(1, np.int64), np.cumsum(length)))
        take = np.arange(ends[-1]) + np.repeat(first[words.codes] - ends[:-1], length)
        return flat[take], ends[words.starts]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_text(path: str) -> str:
    """A tokenizer file, read where the job starts; tasks get its text, so they need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def load_tokenizer(text: str):
    """The tokenizer of a file's text, working on one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(text)


def id_lists(ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A list array with the ids of each text."""
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids.astype(np.int32)))
