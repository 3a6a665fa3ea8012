"""Byte-pair encoding by speculation and verification, and decoding.

The tokenizer file describes a vocabulary whose words end in a suffix.  Each
distinct word is first cut greedily into the longest known tokens.  That guess
is the true encoding exactly if no merge would ever have joined tokens across
a cut, which numpy tests for all adjacent pairs of all words together: the two
tokens are taken apart again, latest merge first, and at each step the parts
that touch must have no merge that would have come earlier.  Only words with
a failing pair go through the merges one by one.

Null texts count as empty and have no ids; rows are encoded one by one, so
ties and repeated rows need no care.
"""

from __future__ import annotations

import hashlib
import heapq
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripmart.llm.encoding import WordMemory, id_lists, load_tokenizer, read_text
from tripmart.llm.texts import add_text_columns, words_of

# Words of these characters alone are split here; others by the tokenizers library's own normalizer.
PLAIN = regex.compile(r"[!-~¡-ɏ]*")
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
NEVER = np.iinfo(np.int64).max


class BpeEncoder:
    """Encodes words with the vocabulary and merges of a tokenizer file."""

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        self.library = load_tokenizer(file_text)
        self.suffix = spec["model"]["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.any_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.longest = max(map(len, self.ids))
        n = max([*self.ids.values(), *self.special.values()]) + 1
        self.tokens = [""] * n
        for token, i in [*self.ids.items(), *self.special.items()]:
            self.tokens[i] = token
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        parts = np.array([(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        self.n = n
        # By token: the place of the merge that makes it (-1 for single characters) and its two parts.
        self.rank, self.left, self.right = np.full(n, -1), np.arange(n), np.arange(n)
        for column, values in ((self.rank, np.arange(len(parts))), (self.left, parts[:, 0]), (self.right, parts[:, 1])):
            column[parts[::-1, 2]] = values[::-1]
        self.merge = {(a, b): (r, c) for r, (a, b, c) in reversed(list(enumerate(parts.tolist())))}
        key = parts[:, 0] * n + parts[:, 1]
        self.pair_order = np.argsort(key, kind="stable")
        self.pair_keys = key[self.pair_order]
        self.letters = _byte_letters()
        self.memory = WordMemory(self.encode_words)

    def pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Place of the merge that joins ``a`` and ``b``; ``NEVER`` without one."""
        key = a * self.n + b
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_order[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For adjacent tokens, whether no merge joins anything across the cut between them."""
        good = np.ones(len(a), bool)
        open_ = np.arange(len(a))
        until_a, until_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(open_):
            r = self.pair_rank(a, b)
            # At equal rank the merge further left comes first.
            joined = (r < until_a) & (r <= until_b) & (r < NEVER)
            good[open_[joined]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            undo_a = rank_a > rank_b
            on = ~joined & ((rank_a >= 0) | (rank_b >= 0))
            until_a, until_b = np.where(undo_a, rank_a, until_a)[on], np.where(undo_a, until_b, rank_b)[on]
            a, b = np.where(undo_a, self.right[a], a)[on], np.where(undo_a, b, self.left[b])[on]
            open_ = open_[on]
        return good

    def guess(self, piece: str) -> list[int]:
        """The longest known tokens from left to right."""
        ids, out, at, n = self.ids, [], 0, len(piece)
        while at < n:
            rest = piece[at:] + self.suffix
            if len(rest) <= self.longest and rest in ids:
                out.append(ids[rest])
                break
            end = min(n - 1 if self.suffix else n, at + self.longest)
            while end > at + 1 and piece[at:end] not in ids:
                end -= 1
            out.append(ids[piece[at : max(end, at + 1)]])
            at = max(end, at + 1)
        return out

    def merged(self, piece: str) -> list[int]:
        """The exact encoding: the earliest merge first, leftmost first among equals."""
        ids = [self.ids[c] for c in piece[:-1]] + [self.ids[piece[-1] + self.suffix]]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(*self.merge[p], i, *p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.merge]
        heapq.heapify(heap)
        while heap:
            _, made, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j] = made, -1
            after[i] = after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(ids) and (p := (ids[k], ids[after[k]])) in self.merge:
                    heapq.heappush(heap, (*self.merge[p], k, *p))
        return [i for i in ids if i >= 0]

    def pieces(self, word: str) -> list[str | int]:
        """A word's separately encoded pieces in the byte alphabet; special tokens as ids."""
        if self.any_special and "<" in word and self.any_special.search(word):
            out: list[str | int] = []
            for part in self.any_special.split(word):
                out += [self.special[part]] if part in self.special else self.pieces(part)
            return out
        if PLAIN.fullmatch(word):
            found = PIECES.findall(word.lower())
            return found if word.isascii() else [p if p.isascii() else p.encode().decode("latin-1").translate(self.letters) for p in found]
        return [p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(word))]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as the bytes of unsigned 32-bit integers."""
        pieces = [self.pieces(w) for w in words]
        unique = list({p: None for word in pieces for p in word if isinstance(p, str)})
        guesses = [self.guess(p) for p in unique]
        size = np.fromiter(map(len, guesses), np.int64, len(guesses))
        flat = np.fromiter((i for g in guesses for i in g), np.int64, int(size.sum()))
        owner = np.repeat(np.arange(len(unique)), size)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(flat[inside] * self.n + flat[inside + 1], return_inverse=True)
        good = self.compatible(pairs // self.n, pairs % self.n)[which]
        for k in np.unique(owner[inside[~good]]):
            guesses[k] = self.merged(unique[k])
        encoded: dict[str | int, bytes] = {p: np.array(g, np.uint32).tobytes() for p, g in zip(unique, guesses)}
        encoded |= {i: np.array([i], np.uint32).tobytes() for i in self.special.values()}
        return [encoded[w[0]] if len(w) == 1 else b"".join([encoded[p] for p in w]) for w in pieces]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text starts."""
        return self.memory.ids(words_of(texts))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids: its tokens, parted by spaces."""
        tokens = pa.array(self.tokens).take(ids.values)
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), " ")


def _byte_letters() -> dict[int, str]:
    """Printable stand-ins of the 256 bytes: visible Latin-1 characters stand for themselves."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def _in_tasks(docs: DataFrame, path: str, column: str, fields: T.StructType, compute) -> DataFrame:
    """Columns made by ``compute(encoder, texts)`` with one encoder per task."""
    shared = docs.sparkSession.sparkContext.broadcast(read_text(path))

    def make():
        encoder = BpeEncoder(shared.value)
        return lambda texts: compute(encoder, texts)

    return add_text_columns(docs, column, fields, make)


def encode_texts(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with the ids of each text in ``token_ids``."""
    fields = T.StructType([T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return _in_tasks(docs, path, text, fields, lambda e, texts: {"token_ids": id_lists(*e.encode(texts))})


def _round_trip(encoder: BpeEncoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    ids, starts = encoder.encode(texts)
    return ids, starts, encoder.decode(id_lists(ids, starts))


def normalize_texts(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded``, the text that the ids stand for."""
    fields = T.StructType(
        [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    )

    def compute(encoder: BpeEncoder, texts: pa.Array) -> dict:
        ids, starts, decoded = _round_trip(encoder, texts)
        return {"token_ids": id_lists(ids, starts), "decoded": decoded}

    return _in_tasks(docs, path, text, fields, compute)


def encoding_digests(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and SHA-256 digests of the ids and the decoded text.

    The ids are digested as little-endian unsigned 32-bit integers.
    """
    fields = T.StructType(
        [
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids_sha256", T.StringType()),
            T.StructField("decoded_sha256", T.StringType()),
        ]
    )

    def compute(encoder: BpeEncoder, texts: pa.Array) -> dict:
        ids, starts, decoded = _round_trip(encoder, texts)
        ids = ids.astype("<u4", copy=False)
        return {
            "n_tokens": np.diff(starts),
            "ids_sha256": [hashlib.sha256(ids[a:b]).hexdigest() for a, b in zip(starts[:-1], starts[1:])],
            "decoded_sha256": [
                hashlib.sha256(t).hexdigest() for t in decoded.cast(pa.binary()).to_numpy(zero_copy_only=False)
            ],
        }

    return _in_tasks(docs, path, text, fields, compute)
