"""Scoring of texts with a gated recurrent language model over words.

Words are lower-cased (A-Z) runs without white space; every text ends with one
more token, its end.  Two things are learned:

* counts of all words in all training texts, as a distributed table;
* a gated recurrent unit (GRU) over the ``CLASSES * CLASS_WORDS`` most
  frequent words, trained in numpy by back-propagation through windows of
  ``WINDOW`` words on every word of all training texts.

The texts are dealt over ``ROUNDS`` rounds and, in each, over tasks of about
``TASK_WORDS`` words.  All tasks of a round start from the same weights; the
next round starts from their mean, weighted by words.  A task with few words
goes over them repeatedly, until it has made its share of ``UPDATES`` updates.

The output is factored by classes: the network gives the probability of a
class and, inside it, of the word.  All other words share one class, in which
a word counted c times has a share in proportion to c + 1 (1 if never seen).
The state is carried on from window to window, so a score is the
log-probability of the complete text.

Words with more than one ``HEAVY``-th of all training words number fewer than
``HEAVY``, so their counts fit in a broadcast of known size; those of rarer
words are joined.  A null text is an empty one, whose only token is its end.
"""

from __future__ import annotations

import copy
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.storage import stored
from tripmart.llm.texts import add_text_columns, plain_array, sums_by_text, text_hashes, text_slices, words_of

CLASSES, CLASS_WORDS = 32, 32
HIDDEN = 24
WINDOW = 32
STREAMS = 64
HEAVY = 2_000_000
UPDATES = 500
ROUNDS = 4
TASK_WORDS = 500_000
# Training words are stored in pieces of this many, weights are averaged in so many parts.
PIECE, PARTS = 4_096, 32
# So many words are scored at once, whose arrays fit in a processor's cache.
BLOCK = 2_048
LN10 = np.log(10)
# The end of a text is counted like a word; no word is empty.
END = text_hashes(pa.array([""])).astype(np.int64)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct tokens, the number of each token in them, and where each text starts.  Ends come last."""
    words = words_of(pc.ascii_lower(texts))
    hashes = np.concatenate((text_hashes(words.vocab).astype(np.int64), END))
    return hashes, np.insert(words.codes, words.starts[1:], len(hashes) - 1), words.starts + np.arange(len(words.starts))


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)``: how often each token occurs in all texts, by hash."""

    def count(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                hashes, codes, _ = tokens_of(plain_array(part["text"]))
                yield pa.RecordBatch.from_pydict({"word": hashes, "n": np.bincount(codes, minlength=len(hashes))})

    found = docs.select(F.col(text).alias("text")).mapInArrow(count, "word long, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")


@dataclass
class Vocabulary:
    """The heavy words in the order of their hashes, with their counts and places by frequency."""

    words: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    total: int
    distinct: int

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each token is heavy, its count, and its number in the network (``SHARED`` if it has none)."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        heavy = self.words[at] == hashes
        return heavy, np.where(heavy, self.counts[at], 0), np.where(heavy, np.minimum(self.places[at], SHARED), SHARED)


SHARED = CLASSES * CLASS_WORDS


def vocabulary(counts: DataFrame) -> Vocabulary:
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    table = counts.where(F.col("n") * HEAVY > total).toArrow()
    words, n = np.asarray(table["word"]), np.asarray(table["n"])
    if END[0] not in words:
        words, n = np.append(words, END), np.append(n, 0)
    order = np.argsort(words)
    words, n = words[order], n[order]
    places = np.empty(len(words), np.int64)
    places[np.lexsort((words, -n, words != END[0]))] = np.arange(len(words))
    return Vocabulary(words, n, places, total, distinct)


def _lse(x: np.ndarray) -> np.ndarray:
    top = x.max(0)
    return top + np.log(np.exp(x - top).sum(0))


def _gate(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class GatedModel:
    """GRU with word inputs and class-factored output; texts start from the end token and a zero state.

    States, gates and scores have a column per text, so that numpy works along long rows.
    """

    def __init__(self, vocab: Vocabulary, seed: int = 5):
        rng = np.random.default_rng(seed)
        top = np.full(SHARED, -1.0)
        inside = vocab.places < SHARED
        top[vocab.places[inside]] = vocab.counts[inside]
        used = top >= 0
        self.shared_mass = vocab.total + vocab.distinct + 1 - (top[used] + (top[used] > 0)).sum()
        mass = np.append(np.where(used, top + 1, 0).reshape(CLASSES, -1).sum(1), self.shared_mass)
        small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        self.p = {
            "input": small(SHARED + 1, 3 * HIDDEN),
            "state": small(HIDDEN, 3 * HIDDEN),
            "class": small(HIDDEN, CLASSES + 1),
            "class_bias": np.log(np.maximum(mass, 1e-9)).astype(np.float32),
            "word": small(CLASSES, HIDDEN, CLASS_WORDS),
            "word_bias": np.where(used, np.log(np.maximum(top, 0) + 1), -1e4).reshape(CLASSES, -1).astype(np.float32),
        }
        self.used = used.reshape(CLASSES, -1)

    def step(self, x: np.ndarray, h: np.ndarray) -> tuple:
        """Next state, with what the way back needs."""
        s = self.p["state"].T @ h
        zr = _gate(x[: 2 * HIDDEN] + s[: 2 * HIDDEN])
        z, r = zr[:HIDDEN], zr[HIDDEN:]
        n = np.tanh(x[2 * HIDDEN :] + r * s[2 * HIDDEN :])
        return n + z * (h - n), z, r, n, s[2 * HIDDEN :]

    def log_probs(self, h: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Natural log-probability of each word's class and of the word inside it, after the state in its row of ``h``."""
        h, kind, out = h.T, words // CLASS_WORDS, np.empty(len(words), np.float32)
        for a in range(0, len(words), BLOCK):
            scores = self.p["class"].T @ h[:, a : a + BLOCK] + self.p["class_bias"][:, None]
            out[a : a + BLOCK] = scores[kind[a : a + BLOCK], np.arange(scores.shape[1])] - _lse(scores)
        order = np.argsort(kind, kind="stable")
        edges = np.searchsorted(kind[order], np.arange(CLASSES + 1))
        for c in range(CLASSES):
            at = order[edges[c] : edges[c + 1]]
            if len(at):
                scores = self.p["word"][c].T @ h.take(at, 1) + self.p["word_bias"][c][:, None]
                out[at] += scores[words[at] % CLASS_WORDS, np.arange(len(at))] - _lse(scores)
        return out

    def score(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log-probability of each text's sequence of network words; the longest texts run on alone."""
        length = np.diff(starts)
        order = np.argsort(-length, kind="stable")
        first, length = starts[:-1][order], length[order]
        total = np.zeros(len(order))
        h = np.zeros((HIDDEN, len(order)), np.float32)
        inputs = np.ascontiguousarray(self.p["input"].T)
        last = np.zeros(len(order), np.int64)
        alive = np.searchsorted(-length, -np.arange(length.max(initial=0)), side="left")
        for begin in range(0, len(alive), WINDOW):
            states, wanted, owners = [], [], []
            for t in range(begin, min(begin + WINDOW, len(alive))):
                n = alive[t]
                h = self.step(inputs.take(last[:n], 1), h[:, :n])[0]
                last = words[first[:n] + t]
                states.append(h)
                wanted.append(last)
                owners.append(np.arange(n))
            found = self.log_probs(np.concatenate(states, 1).T, np.concatenate(wanted))
            total += np.bincount(np.concatenate(owners), found, len(total))
        out = np.empty(len(total))
        out[order] = total
        return out

    def learn(self, stream: np.ndarray, turn: int = 0, turns: int = 1) -> None:
        """Adam on windows of parallel stretches of ``stream``; states are carried on, gradients end at a window.

        Every word is predicted from the one before it.  The last stretch is filled up with the first words.
        The learning rate falls over all ``turns``, of which this is number ``turn``.
        """
        if not len(stream):
            return
        width = -(-len(stream) // STREAMS)
        filled = np.resize(stream, STREAMS * width)
        inputs, targets = (x.reshape(STREAMS, width).T for x in (np.roll(filled, 1), filled))
        begins = list(range(0, width, WINDOW))
        begins *= max(1, UPDATES // turns // len(begins))
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        h = np.zeros((HIDDEN, STREAMS), np.float32)
        for update, begin in enumerate(begins, 1):
            if begin == 0:
                h = np.zeros_like(h)
            gradient, h = self.gradient(inputs[begin : begin + WINDOW], targets[begin : begin + WINDOW], h)
            rate = 0.01 * (1 - (turn + update / (len(begins) + 1)) / turns)
            for k, g in gradient.items():
                np.clip(g, -1, 1, out=g)
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.p[k] -= rate / (1 - 0.9**update) * first[k] / (np.sqrt(second[k] / (1 - 0.99**update)) + 1e-6)

    def gradient(self, inputs: np.ndarray, targets: np.ndarray, h: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradient of the mean loss over one window, and the state after it."""
        p, steps, states = self.p, [], [h]
        for words in inputs:
            steps.append(self.step(p["input"][words].T, states[-1]))
            states.append(steps[-1][0])
        both, words = np.concatenate(states, 1), targets.ravel()
        before, after = both[:, : len(words)], both[:, -len(words) :]
        n, kind, place = len(words), words // CLASS_WORDS, words % CLASS_WORDS
        g = {k: np.zeros_like(v) for k, v in p.items()}
        error = _surprise(p["class"].T @ after + p["class_bias"][:, None], kind) / n
        g["class"], g["class_bias"] = after @ error.T, error.sum(1)
        back = p["class"] @ error
        order = np.argsort(kind, kind="stable")
        edges = np.searchsorted(kind[order], np.arange(CLASSES + 1))
        order = order[: edges[-1]]
        own, parts = after.take(order, 1), [(c, slice(*edges[c : c + 2])) for c in np.flatnonzero(np.diff(edges))]
        scores, deeper = np.empty((CLASS_WORDS, len(order)), np.float32), np.empty_like(own)
        for c, at in parts:
            scores[:, at] = p["word"][c].T @ own[:, at] + p["word_bias"][c][:, None]
        error = _surprise(scores, place[order]) / n
        for c, at in parts:
            g["word"][c], g["word_bias"][c] = own[:, at] @ error[:, at].T, error[:, at].sum(1) * self.used[c]
            deeper[:, at] = p["word"][c] @ error[:, at]
        back[:, order] += deeper
        back = back.reshape(HIDDEN, len(inputs), -1)
        gates, inner = np.empty((3 * HIDDEN, *inputs.shape), np.float32), np.empty_like(back)
        later = np.zeros_like(h)
        for t in reversed(range(len(inputs))):
            _, z, r, new, s = steps[t]
            d = back[:, t] + later
            keep, found = d * z, d - d * z
            found *= 1 - new * new
            gates[:HIDDEN, t] = (states[t] - new) * keep * (1 - z)
            found_r = found * r
            gates[HIDDEN : 2 * HIDDEN, t] = found_r * s * (1 - r)
            gates[2 * HIDDEN :, t] = found_r
            inner[:, t] = found
            later = keep + p["state"] @ gates[:, t]
        g["state"] = before @ gates.reshape(-1, n).T
        gates[2 * HIDDEN :] = inner
        order = np.argsort(inputs.ravel(), kind="stable")
        used, first = np.unique(inputs.ravel()[order], return_index=True)
        g["input"][used] = np.add.reduceat(gates.reshape(-1, n).take(order, 1), first, axis=1).T
        return g, states[-1]


def _surprise(scores: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Probabilities from each column of scores, less one for the right choice."""
    out = np.exp(scores - scores.max(0))
    out /= out.sum(0)
    out[right, np.arange(len(right))] -= 1
    return out


def network_words(docs: DataFrame, vocab: Vocabulary, text: str = "text") -> DataFrame:
    """``(words, turn)``: the network's numbers of all tokens of ``docs`` in pieces, dealt evenly over the rounds."""
    shared = docs.sparkSession.sparkContext.broadcast(vocab)

    def cut(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                hashes, codes, _ = tokens_of(plain_array(part["text"]))
                found = shared.value.look_up(hashes)[2].astype(np.int16)[codes]
                pieces = [found[a : a + PIECE].tobytes() for a in range(0, len(found), PIECE)]
                yield pa.RecordBatch.from_pydict({"words": pa.array(pieces, pa.binary())})

    pieces = docs.select(F.col(text).alias("text")).mapInArrow(cut, "words binary")
    number = F.monotonically_increasing_id() + F.spark_partition_id()
    return pieces.withColumn("turn", F.pmod(number, F.lit(ROUNDS)).cast("int"))


def train_model(docs: DataFrame, vocab: Vocabulary, text: str = "text") -> GatedModel:
    """A model fitted to all texts of ``docs``, whose words ``vocab`` has counted."""
    model = GatedModel(vocab)
    pieces = stored(network_words(docs, vocab, text), "network-words")
    tasks = -(-vocab.total // (TASK_WORDS * ROUNDS))
    for turn in range(ROUNDS if vocab.total else 0):
        _learn_round(model, pieces.where(F.col("turn") == turn).select("words").repartition(tasks), turn, math.isqrt(tasks))
    return model


def _learn_round(model: GatedModel, pieces: DataFrame, turn: int, teams: int) -> None:
    """Train copies of ``model`` on the partitions of ``pieces`` and give it their mean weights.

    Means of ``teams`` of tasks come first, so that no task gathers the weights of all others.
    """
    shared = pieces.sparkSession.sparkContext.broadcast(model)

    def learn(batches):
        found = [np.frombuffer(w, np.int16) for batch in batches for w in batch.column("words").to_pylist()]
        if found:
            stream, own = np.concatenate(found).astype(np.int64), copy.deepcopy(shared.value)
            own.learn(stream, turn, ROUNDS)
            parts = [w.tobytes() for w in np.array_split(np.concatenate([v.ravel() for v in own.p.values()]), PARTS)]
            yield pa.RecordBatch.from_pydict({"part": range(PARTS), "n": [len(stream)] * PARTS, "weights": parts})

    learned = pieces.mapInArrow(learn, WEIGHTS).withColumn("team", F.spark_partition_id() % teams)
    means = learned.groupBy("part", "team").applyInArrow(mean_weights, WEIGHTS)
    rows = means.groupBy("part").applyInArrow(mean_weights, WEIGHTS).collect()
    if not rows:
        return
    flat = np.frombuffer(b"".join(bytes(r.weights) for r in sorted(rows)), np.float32)
    ends = np.cumsum([v.size for v in model.p.values()])
    model.p = {k: w.reshape(v.shape).copy() for (k, v), w in zip(model.p.items(), np.split(flat, ends[:-1]))}


WEIGHTS = "part long, n long, weights binary"


def mean_weights(table: pa.Table) -> pa.Table:
    """One row for rows of the same part of the weights: their mean by the words ``n`` they were learned from."""
    n = np.asarray(table["n"])
    weights = np.stack([np.frombuffer(w, np.float32) for w in table["weights"].to_pylist()])
    found = np.average(weights, axis=0, weights=n).astype(np.float32)
    return pa.table({"part": table["part"][:1], "n": [n.sum()], "weights": [found.tobytes()]})


PARTIAL = T.StructType(
    [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("_known", T.LongType()),
        T.StructField("_base", T.DoubleType()),
        T.StructField("_score", T.DoubleType()),
        T.StructField("_rare", T.ArrayType(T.LongType())),
    ]
)


SCORES = ("n_tokens", "n_known", "train_tokens", "base_score", "score")


def score_texts(docs: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text`` but with base-10 log-probabilities, learned from ``training``.

    ``score`` is the network's, ``base_score`` that of independent words with
    add-one smoothing; ``n_tokens`` and ``n_known`` count the text's tokens and
    those that occur in the training texts, ``train_tokens`` all of the latter.
    Columns of ``docs`` with these names are replaced.
    """
    spark = docs.sparkSession
    counts = stored(count_words(training, text), "word-counts")
    vocab = vocabulary(counts)
    shared = spark.sparkContext.broadcast((vocab, train_model(training, vocab, text)))

    def compute(texts: pa.Array) -> dict:
        vocab, model = shared.value
        hashes, codes, starts = tokens_of(texts)
        heavy, n, place = vocab.look_up(hashes)
        logs = np.log10(n + 1.0)
        place, rare = place[codes], ~heavy[codes]
        outside = place == SHARED
        base = sums_by_text(logs[codes], starts)
        inside = sums_by_text(np.where(outside, logs[codes] - np.log10(model.shared_mass), 0.0), starts)
        ends = np.concatenate((np.zeros(1, np.int32), np.cumsum(rare, dtype=np.int32)))[starts]
        return {
            "n_tokens": np.diff(starts),
            "_known": sums_by_text((n > 0)[codes].astype(np.int64), starts),
            "_base": base,
            "_score": model.score(place, starts) / LN10 + inside,
            "_rare": pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[codes[rare]])),
        }

    kept = {c: f"column{i}" for i, c in enumerate(docs.columns) if c not in (text, *SCORES)}
    numbered = docs.select(F.col(text).alias("text"), *(F.col(c).alias(name) for c, name in kept.items()))
    numbered = numbered.withColumn("_row", F.monotonically_increasing_id())
    partial = stored(add_text_columns(numbered, "text", PARTIAL, lambda: compute).drop("text"), "heavy-scores")
    rare = partial.select("_row", F.explode("_rare").alias("word"))
    found = rare.join(counts, "word").groupBy("_row").agg(
        F.count("*").alias("_more"), F.sum(F.log10(F.col("n") + 1)).alias("_logs")
    )
    more, logs = F.coalesce("_more", F.lit(0)), F.coalesce("_logs", F.lit(0.0))
    floor = float(np.log10(vocab.total + vocab.distinct + 1))
    return (
        partial.drop("_rare")
        .join(found, "_row", "left")
        .withColumn("n_known", F.col("_known") + more)
        .withColumn("train_tokens", F.lit(vocab.total).cast("long"))
        .withColumn("base_score", F.col("_base") + logs - F.col("n_tokens") * floor)
        .withColumn("score", F.col("_score") + logs)
        .select(*(F.col(name).alias(c) for c, name in kept.items()), *SCORES)
    )
