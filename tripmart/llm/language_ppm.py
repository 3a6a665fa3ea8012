"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to ``ORDER`` bytes with the
counts of the bytes that followed.  A byte costs ``-log2 P`` bits: its share
in the longest context if it was seen there, otherwise the cost of an escape
and that of the byte in the next shorter context (method C; below the empty
context all 256 bytes are alike).  Statistics are frozen after learning, so
the code length of a text is exact and doesn't depend on other texts.  The
language with the shortest code wins.

Texts are lower-cased, and each run of ASCII characters other than letters
counts as one space.  Texts that are null or have no letter are ``und`` with
score 0; so are all texts if no language was learned.  Languages with equal
code lengths resolve to the first in alphabetical order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.texts import add_text_columns, plain_array, text_slices

ORDER = 3
# Texts learned from per language, chosen by a hash of the row.
TEXTS_PER_LANGUAGE = 300
SLICES = 16
COUNTING_TASKS = 8
UNDETERMINED = "und"
SLICE_BYTES = 2 << 20
# Bytes: 0xFF never occurs in UTF-8 and parts the texts.
_BORDER = 0xFF
_PLAIN = np.full(256, 32, np.uint8)
_PLAIN[97:123] = np.arange(97, 123)
_PLAIN[128:] = np.arange(128, 256)


def byte_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The simplified bytes of all texts, each after a border and a space, and the position of each border."""
    lower = pc.utf8_lower(texts).cast(pa.binary())
    joined = pc.binary_join_element_wise(pa.scalar(b"\xff "), lower, pa.scalar(b""))
    data = _PLAIN[np.frombuffer(b"".join(joined.to_numpy(zero_copy_only=False)), np.uint8)]
    kept = np.ones(len(data), bool)
    kept[1:] = (data[1:] != 32) | (data[:-1] != 32)
    data = data[kept]
    return data, np.flatnonzero(data == _BORDER)


def grams(data: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes that end at each position, as one number; those before a border count as spaces."""
    out = data.astype(np.uint64)
    inside = data != _BORDER
    for back in range(1, size):
        earlier = np.concatenate((np.full(back, 32, np.uint8), data[:-back]))[: len(data)]
        inside = inside & (earlier != _BORDER)
        out |= np.where(inside, earlier, 32).astype(np.uint64) << np.uint64(8 * back)
    return out


@dataclass
class ContextTrees:
    """Costs in bits for all languages together.

    ``keys[n]`` are the learned sequences of n bytes in ascending order;
    ``costs[n]`` what their last byte costs after the others, and
    ``escapes[n]`` what it costs to leave the context of these n bytes.
    """

    languages: list[str]
    keys: list[np.ndarray]
    costs: list[np.ndarray]
    escapes: list[np.ndarray]

    def bits(self, data: np.ndarray) -> np.ndarray:
        """Cost of each byte in each language."""
        return self._bits([grams(data, n) for n in range(1, len(self.keys))], len(self.keys) - 1)

    def _bits(self, sequences: list[np.ndarray], size: int) -> np.ndarray:
        if size == 0:
            return np.full((len(self.languages), len(sequences[0])), 8, np.float32)
        at, known = self.find(size, sequences[size - 1])
        out = self.costs[size][:, at]
        if not known.all():
            rest = [s[~known] for s in sequences]
            context = (rest[size - 1] >> np.uint64(8)) if size > 1 else np.zeros(len(rest[0]), np.uint64)
            left, seen = self.find(size - 1, context)
            out[:, ~known] = self.escapes[size - 1][:, left] * seen + self._bits(rest, size - 1)
        return out

    def find(self, size: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = self.keys[size]
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return at, keys[at] == wanted


def context_trees(languages: list[str], language: np.ndarray, size: np.ndarray, gram: np.ndarray, count: np.ndarray) -> ContextTrees:
    """Trees from counted byte sequences; ``language`` indexes ``languages``."""
    trees = ContextTrees(languages, [np.zeros(1, np.uint64)], [np.zeros((len(languages), 1), np.float32)], [])
    n_sizes = int(size.max(initial=0))
    for n in range(1, n_sizes + 1):
        mine = size == n
        keys = np.unique(gram[mine])
        table = np.zeros((len(languages), len(keys)))
        np.add.at(table, (language[mine], np.searchsorted(keys, gram[mine])), count[mine])
        # Totals and distinct followers of each context of n - 1 bytes.
        at, _ = trees.find(n - 1, keys >> np.uint64(8) if n > 1 else np.zeros(len(keys), np.uint64))
        total, kinds = np.zeros((2, len(languages), len(trees.keys[n - 1])))
        for i in range(len(languages)):
            total[i] = np.bincount(at, table[i], len(trees.keys[n - 1]))
            kinds[i] = np.bincount(at, table[i] > 0, len(trees.keys[n - 1]))
        seen = total > 0
        escape = np.where(seen, np.log2(np.where(seen, total + kinds, 1)) - np.log2(np.where(seen, kinds, 1)), 0)
        shorter = 8.0
        if n > 1:
            suffix, _ = trees.find(n - 1, keys & np.uint64((1 << (8 * (n - 1))) - 1))
            shorter = trees.costs[n - 1][:, suffix]
        known = table > 0
        cost = np.where(known, np.log2((total + kinds)[:, at].clip(1)) - np.log2(np.where(known, table, 1)), escape[:, at] + shorter)
        trees.keys.append(keys)
        trees.costs.append(cost.astype(np.float32))
        trees.escapes.append(escape.astype(np.float32))
    return trees


def _summed(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two sorted lists of byte sequences with their counts, as one."""
    found, place = np.unique(np.concatenate((one[0], other[0])), return_inverse=True)
    return found, np.bincount(place, np.concatenate((one[1], other[1])), len(found)).astype(np.int64)


def learn_languages(docs: DataFrame, text: str = "text", language: str = "lang") -> ContextTrees:
    """Context trees of every language with a text among ``docs``.

    ``TEXTS_PER_LANGUAGE`` different texts stand for each language; executors count
    their byte sequences, and only the summed counts reach Spark's driver.
    """
    rows = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(language).alias("language"), F.col(text).alias("text"), F.xxhash64(text).alias("draw")
    )
    # The smallest draws of a language are among the smallest of its slices, which many tasks can rank.
    chosen = rows.select("language", "draw", F.pmod("draw", F.lit(SLICES)).alias("slice")).distinct()
    for group in (["language", "slice"], ["language"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("draw"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= TEXTS_PER_LANGUAGE)
    sample = rows.join(F.broadcast(chosen.select("language", "draw")), ["language", "draw"])
    sample = sample.dropDuplicates(["language", "draw"])

    def count(batches):
        counts: dict[tuple[str, int], tuple] = {}
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                names = np.asarray(part.column("language").to_pylist(), object)
                for name in set(names):
                    data, _ = byte_stream(plain_array(part.column("text").filter(pa.array(names == name))))
                    inside = data != _BORDER
                    for n in range(1, ORDER + 2):
                        found = np.unique(grams(data, n)[inside], return_counts=True)
                        counts[name, n] = _summed(counts[name, n], found) if (name, n) in counts else found
        for (name, n), (found, times) in counts.items():
            columns = [pa.array([name] * len(found)), pa.array([n] * len(found), pa.int32())]
            columns += [pa.array(found.astype(np.int64)), pa.array(times.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["language", "size", "gram", "n"])

    # The sample is bounded, so a few tasks can count it; with more, each would return most sequences again.
    sample = sample.select("language", "text").repartition(COUNTING_TASKS)
    counted = sample.mapInArrow(count, "language string, size int, gram long, n long")
    table = counted.groupBy("language", "size", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages, index = np.unique(np.asarray(table["language"].to_pylist(), str), return_inverse=True)
    columns = [np.asarray(table[c]) for c in ("size", "gram", "n")]
    return context_trees([str(x) for x in languages], index, columns[0], columns[1].astype(np.uint64), columns[2])


PREDICTION = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


def predict_languages(docs: DataFrame, trees: ContextTrees, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's share in the texts' total probability."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def compute(texts: pa.Array) -> dict:
        trees = shared.value
        lettered = np.asarray(pc.match_substring_regex(texts, r"\p{L}")) & bool(trees.languages)
        if not lettered.any():
            return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
        data, borders = byte_stream(texts)
        bits = trees.bits(data)
        bits[:, borders] = 0
        length = np.add.reduceat(bits, borders, axis=1, dtype=np.float64)
        best = length.argmin(0)
        share = 1 / np.exp2(-np.minimum(length - length.min(0), 1000)).sum(0)
        names = np.where(lettered, np.asarray(trees.languages, object)[best], UNDETERMINED)
        return {"lang_pred": names, "score": np.where(lettered, share, 0.0)}

    return add_text_columns(docs, text, PREDICTION, lambda: compute, SLICE_BYTES)
