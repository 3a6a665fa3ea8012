"""Benchmark decontamination: find texts that repeat or paraphrase test items.

1. Texts are seen as overlapping passages of ``2 * STEP`` words.  The words of
   the benchmark are weighted by TF-IDF, with document frequencies counted over
   all texts.
2. A distributed randomised SVD of the passages' TF-IDF matrix ``A`` gives a
   latent space: executors sum up ``A' A R`` for a random ``R`` of ``RANK``
   columns, whose orthonormal basis spans the leading directions.  Cosines don't
   depend on how that basis is turned, so it needs no further step.
3. Passages and items are compared by cosine in that space.  A passage covers
   too little of a long item to be like all of it, so such an item is also
   searched for by overlapping pieces of a passage's length.  Where an item or a
   piece is over ``MIN_COSINE``, the longest common subsequence of words decides:
   it must cover ``MIN_OVERLAP`` of the whole item, and of its answer (its last
   sentence) ``MIN_ANSWER``.

All items share one latent space, so what is found in a text doesn't depend on
how they are searched: in blocks of about ``PIECES`` pieces, one pass over the
texts each.  The space tells terms apart by ``SLOTS`` slots of their hashes.  So
what is broadcast or sent to Spark's driver is bounded, however long the benchmark.
Null or empty items and texts match nothing; an item that occurs twice in the
benchmark is reported under each of its ids.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from typing import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.texts import Words, add_text_columns, plain_array, text_hashes, text_slices, words_of

STEP = 24
RANK = 64
# Terms in more than this share of all texts tell little; each piece of an item keeps its MIN_TERMS rarest ones at least.
MAX_SHARE = 0.01
MIN_TERMS = 8
SLOTS = 1 << 17
PIECES = 10_000
MIN_COSINE = 0.5
MIN_OVERLAP = 0.6
MIN_ANSWER = 0.5
PUNCTUATION = ".,;:!?\"'()[]"


@dataclass
class Items:
    """A block of benchmark items; words are given by their hashes."""

    ids: list[int]
    words: list[np.ndarray]
    answers: list[dict[int, int]]
    places: list[dict[int, int]] = field(init=False)
    pieces: list[np.ndarray] = field(init=False)
    owners: np.ndarray = field(init=False)

    def __post_init__(self):
        self.places = [word_places(w) for w in self.words]
        pieces = [pieces_of(w) for w in self.words]
        self.pieces = [piece for own in pieces for piece in own]
        self.owners = np.repeat(np.arange(len(pieces)), [len(own) for own in pieces])


@dataclass
class LatentSpace:
    """Numbers of the benchmark's terms by slot, and for each number its TF-IDF-weighted vector.

    All other words have the last number and no direction.
    """

    numbers: np.ndarray
    vectors: np.ndarray

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        return self.numbers[slots_of(hashes)]


def slots_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(SLOTS)).astype(np.int64)


def pieces_of(words: np.ndarray) -> list[np.ndarray]:
    """An item's words and, if they are more than a passage holds, those of overlapping pieces up to its end."""
    last = len(words) - 2 * STEP
    return [words] + [words[a : a + 2 * STEP] for a in [*range(0, last, STEP), last] if last > 0]


def _word_hashes(words: Words) -> np.ndarray:
    return text_hashes(pc.utf8_trim(words.vocab, PUNCTUATION))


def _hashed(text: str) -> np.ndarray:
    words = words_of(pc.ascii_lower(plain_array(pa.array([text]))))
    return _word_hashes(words)[words.codes]


def item_blocks(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> Iterator[Items]:
    """The benchmark's items, one block after the other; its answer is an item's last sentence."""
    rows = benchmark.where(F.col(item).isNotNull() & (F.trim(text) != "")).select(F.col(item).cast("long"), text)
    batch: list[tuple[int, str]] = []
    pieces = 0
    for row in rows.orderBy(item, text).toLocalIterator():
        batch.append(tuple(row))
        pieces += 1 + len(row[1].split()) // STEP
        if pieces >= PIECES:
            yield _items(batch)
            batch, pieces = [], 0
    if batch:
        yield _items(batch)


def _items(rows: list[tuple[int, str]]) -> Items:
    answers = [re.split(r"(?<=[.!?])\s+", text.strip())[-1] for _, text in rows]
    return Items([i for i, _ in rows], [_hashed(text) for _, text in rows], [word_places(_hashed(a)) for a in answers])


def _steps(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch of ``STEP`` words starts, and the number of its text."""
    n = -(-words.counts // STEP)
    text = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    return words.starts[:-1][text] + STEP * place, text


def _passages(space: np.ndarray, terms: np.ndarray, starts: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Summed term vectors of each stretch and the next one of its text."""
    out = np.zeros((len(starts), space.shape[1]), np.float32)
    at = np.flatnonzero(space.any(axis=1)[terms])
    if len(at):
        stretch = np.searchsorted(starts, at, "right") - 1
        first = np.flatnonzero(np.concatenate(([True], np.diff(stretch) > 0)))
        out[stretch[first]] = np.add.reduceat(space[terms[at]], first, axis=0)
        follows = np.flatnonzero(text[1:] == text[:-1])
        out[follows] += out[follows + 1]
    return out


def _per_task(docs: DataFrame, text: str, shape: tuple[int, int], add) -> np.ndarray:
    """A matrix summed over all texts: ``add(total, texts)`` in each task, sums of columns by Spark."""
    names = [f"c{i}" for i in range(shape[1])]

    def run(batches):
        total = np.zeros(shape)
        for batch in batches:
            for part in text_slices(batch, "text"):
                add(total, plain_array(part["text"]))
        at = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(at)] + [pa.array(total[at, i]) for i in range(shape[1])], ["row", *names])

    parts = docs.select(F.col(text).alias("text")).mapInArrow(run, "row long, " + ", ".join(f"{n} double" for n in names))
    table = parts.groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    out = np.zeros(shape)
    out[np.asarray(table["row"])] = np.column_stack([np.asarray(table[n]) for n in names])
    return out


def _chosen_slots(benchmark: DataFrame, text: str, choose: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The slots that ``choose`` takes from those of any piece of the benchmark, in order."""

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                pieces = [p for t in plain_array(part["text"]).to_pylist() for p in pieces_of(_hashed(t))]
                yield pa.RecordBatch.from_pydict({"slot": np.unique(np.concatenate([choose(slots_of(p)) for p in pieces]))})

    chosen = benchmark.select(F.col(text).alias("text")).mapInArrow(run, "slot long").distinct().toArrow()
    return np.sort(np.asarray(chosen["slot"]))


def latent_space(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text", seed: int = 11) -> LatentSpace:
    """The latent space of the benchmark's terms in the passages of ``docs``."""
    spark = docs.sparkSession
    slots = _chosen_slots(benchmark, item_text, np.unique)
    n = len(slots)
    numbers = np.full(SLOTS, n)
    numbers[slots] = np.arange(n)
    if not n:
        return LatentSpace(numbers, np.zeros((1, RANK), np.float32))
    shared = spark.sparkContext.broadcast(numbers)

    def frequencies(total: np.ndarray, texts: pa.Array) -> None:
        words = words_of(pc.ascii_lower(texts))
        terms = shared.value[slots_of(_word_hashes(words))][words.codes]
        known = terms < n
        keys = np.sort(words.text_of_word()[known] * n + terms[known])
        first = np.concatenate((keys[:1] >= 0, np.diff(keys) > 0))
        total[:n, 0] += np.bincount(keys[first] % n, minlength=n)
        total[n, 0] += len(texts)

    counts = _per_task(docs, text, (n + 1, 1), frequencies)[:, 0]
    by_number = spark.sparkContext.broadcast(counts)

    def rarest(piece: np.ndarray) -> np.ndarray:
        own = np.unique(piece)
        return own[np.argsort(by_number.value[shared.value[own]], kind="stable")[:MIN_TERMS]]

    telling = counts[:n] <= MAX_SHARE * counts[n]
    telling[numbers[_chosen_slots(benchmark, item_text, rarest)]] = True
    idf = np.append(np.where(telling, np.log((counts[n] + 2) / (counts[:n] + 1)), 0), 0)
    random = np.random.default_rng(seed).normal(size=(n + 1, RANK)) * idf[:, None]
    weighted = spark.sparkContext.broadcast(random.astype(np.float32))

    def sketch(total: np.ndarray, texts: pa.Array) -> None:
        words = words_of(pc.ascii_lower(texts))
        if not len(words.codes):
            return
        terms = shared.value[slots_of(_word_hashes(words))][words.codes]
        starts, text_of = _steps(words)
        passages = _passages(weighted.value, terms, starts, text_of)
        at = np.flatnonzero(idf[terms])
        stretch = np.searchsorted(starts, at, "right") - 1
        for i in range(RANK):
            total[:, i] += np.bincount(terms[at], passages[stretch, i], n + 1)

    sums = _per_task(docs, text, (n + 1, RANK), sketch) * idf[:, None]
    basis, _ = np.linalg.qr(sums + 1e-9 * random)
    return LatentSpace(numbers, (basis * idf[:, None]).astype(np.float32))


def word_places(words: np.ndarray) -> dict[int, int]:
    """For each word the places where it stands, as bits."""
    places: dict[int, int] = {}
    for i, word in enumerate(words.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    return places


def common_subsequence(text: list[int], places: dict[int, int]) -> int:
    """Length of the longest common subsequence of a text and an item given by its ``word_places``."""
    full = free = sum(places.values())
    for word in text:
        if (at := places.get(word)) and (here := at & free):
            free = ((free + here) | (free - here)) & full
    return (full ^ free).bit_count()


LEAK = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("cosine", T.DoubleType()),
        T.StructField("overlap", T.DoubleType()),
    ]
)
LEAKS = T.StructType([T.StructField("leaks", T.ArrayType(LEAK))])


def _search(texts: pa.Array, items: Items, space: LatentSpace, wanted: np.ndarray) -> list[list[dict]]:
    found: list[dict[int, dict]] = [{} for _ in range(len(texts))]
    words = words_of(pc.ascii_lower(texts))
    if not len(words.codes):
        return [[] for _ in found]
    hashes = _word_hashes(words)
    starts, text_of = _steps(words)
    passages = _passages(space.vectors, space.term_numbers(hashes)[words.codes], starts, text_of)
    passages /= np.maximum(np.linalg.norm(passages, axis=1), 1e-9)[:, None]
    height = max(1, (8 << 20) // len(wanted))
    for begin in range(0, len(starts), height):
        cosines = passages[begin : begin + height] @ wanted.T
        at, which = np.divmod(np.flatnonzero(cosines >= MIN_COSINE), len(wanted))
        # An item counts once for each passage, with its most similar piece.
        pairs, pair = np.unique(at * len(items.words) + items.owners[which], return_inverse=True)
        best = np.zeros(len(pairs), np.float32)
        np.maximum.at(best, pair, cosines[at, which])
        at, which = np.divmod(pairs, len(items.words))
        for k, i, cosine in zip((begin + at).tolist(), which.tolist(), best.tolist()):
            text, item = int(text_of[k]), items.words[i]
            known = found[text].get(i)
            if known and known["overlap"] == 1:
                continue
            first = max(starts[k] - len(item), words.starts[text])
            near = hashes[words.codes[first : min(starts[k] + 2 * STEP + len(item), words.starts[text + 1])]].tolist()
            overlap = common_subsequence(near, items.places[i]) / len(item)
            if overlap < MIN_OVERLAP or known and overlap <= known["overlap"]:
                continue
            answer = items.answers[i]
            if common_subsequence(near, answer) >= MIN_ANSWER * sum(map(int.bit_count, answer.values())):
                found[text][i] = {"item_id": items.ids[i], "cosine": cosine, "overlap": overlap}
    return [list(f.values()) for f in found]


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """A row for each row of ``docs`` and benchmark item it contains: columns of ``docs`` without
    ``text``, ``item_id``, the ``cosine`` of the passage and the ``overlap``, its share of the item's words."""
    spark = docs.sparkSession
    parts = []
    space = latent_space(docs, benchmark, text)
    for items in item_blocks(benchmark):
        wanted = np.stack([space.vectors[space.term_numbers(w)].sum(0) for w in items.pieces])
        wanted /= np.maximum(np.linalg.norm(wanted, axis=1), 1e-9)[:, None]
        shared = spark.sparkContext.broadcast((items, space, wanted))
        search = lambda texts, shared=shared: {"leaks": pa.array(_search(texts, *shared.value), pa.list_(LEAK_TYPE))}
        parts.append(add_text_columns(docs, text, LEAKS, lambda search=search: search))
    if not parts:
        parts = [docs.withColumn("leaks", F.array().cast(LEAKS["leaks"].dataType)).where("false")]
    kept = [c for c in docs.columns if c not in (text, "leaks", *LEAK.names)]
    rows = [p.select(*kept, F.explode("leaks").alias("leak")).select(*kept, "leak.*") for p in parts]
    out = rows[0]
    for more in rows[1:]:
        out = out.unionByName(more)
    return out


LEAK_TYPE = pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("overlap", pa.float64())])


def remove_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item; null keys stay."""
    leaking = find_leaks(docs.select(key, text), benchmark, text).select(key).distinct()
    return docs.join(leaking, key, "left_anti").select(docs.columns)
