"""Removal of lines that earlier texts already hold, with two Bloom filters.

A line's key is the line without white space at its ends, in lower case (A-Z
only).  Keys of ``min_chars`` characters or more that two texts hold stay in
the text with the smallest id and go from all others; other lines stay.

1. Each task enters the hashes of its texts' keys into a filter of keys seen
   once; a key that is already in there enters a second one, of keys seen
   twice.  Tasks hand on the places they set.  Added up over all tasks, a place
   that two of them set for the first filter belongs to the second.
2. Only keys in the second filter may be repeated.  They alone are shuffled, and
   the smallest id of each is found exactly.  A line that every text holds
   costs one row per task.
3. A text drops the keys in the second filter that aren't its own to keep.

The filters have a fixed size, whatever the input.  With more than ``BITS``
different keys they fill up and more keys are shuffled, up to all of them; the
result is exact at any size.  Keys are compared by 128-bit hashes.
"""

from __future__ import annotations

import hashlib
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.storage import stored
from tripmart.llm.texts import Words, add_text_columns, lines_of, plain_array, text_slices

# Places of a filter (16 MB), places that a key sets, and places that are added up together.
BITS = 2**27
PLACES = 3
SEGMENT = 2**16

BLANKS = " \t\n\v\f\r"
DIGEST = np.dtype([("low", "<u8"), ("high", "<u8")])


def key_digests(lines: Words, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """The digest of each different line's key, and whether the key is long enough to count."""
    keys = pc.ascii_lower(pc.utf8_trim(lines.vocab, characters=BLANKS))
    long = np.asarray(pc.greater_equal(pc.utf8_length(keys), min_chars))
    digests = np.zeros(len(keys), DIGEST)
    found = [xxhash.xxh3_128_digest(k) for k in keys.filter(pa.array(long)).to_pylist()]
    digests[long] = np.frombuffer(b"".join(found), DIGEST)
    return digests, long


def places(digests: np.ndarray) -> np.ndarray:
    """The places of a filter that each key sets, one row per key."""
    steps = np.arange(PLACES, dtype=np.uint64)
    return (digests["low"][:, None] + steps * (digests["high"][:, None] | np.uint64(1))) % np.uint64(BITS)


class Filter:
    """A Bloom filter of ``BITS`` places in packed bits."""

    def __init__(self, packed: np.ndarray | None = None):
        self.packed = np.zeros(BITS // 8, np.uint8) if packed is None else packed

    def add(self, at: np.ndarray) -> None:
        at = at.ravel()
        np.bitwise_or.at(self.packed, at >> np.uint64(3), np.left_shift(1, at & np.uint64(7)).astype(np.uint8))

    def has(self, at: np.ndarray) -> np.ndarray:
        bits = np.right_shift(self.packed[at >> np.uint64(3)], (at & np.uint64(7)).astype(np.uint8)) & 1
        return bits.all(1)

    def segments(self) -> Iterator[tuple[int, np.ndarray]]:
        """The places set in each segment that has any, as offsets in it."""
        filled = np.flatnonzero(self.packed)
        byte, bit = np.nonzero(np.unpackbits(self.packed[filled, None], 1, bitorder="little"))
        at = filled[byte] * 8 + bit
        edges = np.flatnonzero(np.diff(at // SEGMENT, prepend=-1, append=BITS))
        for a, b in zip(edges[:-1], edges[1:]):
            yield int(at[a] // SEGMENT), (at[a:b] % SEGMENT).astype(np.uint16)


def _own_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filters of one task's texts; ``keys`` holds the digests of each text's different keys."""
    once, twice = Filter(), Filter()
    for batch in batches:
        digests = np.frombuffer(b"".join(batch.column("keys").to_pylist()), DIGEST)
        different, times = np.unique(digests, return_counts=True)
        at = places(different)
        twice.add(at[(times > 1) | once.has(at)])
        once.add(at)
    for second, filter in enumerate((once, twice)):
        found = list(filter.segments())
        if found:
            yield pa.RecordBatch.from_pydict(
                {
                    "segment": pa.array([s for s, _ in found], pa.int32()),
                    "second": pa.array([bool(second)] * len(found)),
                    "places": pa.array([at.tobytes() for _, at in found], pa.binary()),
                }
            )


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The second filter of all tasks, for the segments dealt to this one."""
    once: dict[int, np.ndarray] = {}
    twice: dict[int, np.ndarray] = {}
    for batch in batches:
        for segment, second, at in zip(*(batch.column(c).to_pylist() for c in ("segment", "second", "places"))):
            seen = once.setdefault(segment, np.zeros(SEGMENT, bool))
            again = twice.setdefault(segment, np.zeros(SEGMENT, bool))
            at = np.frombuffer(at, np.uint16)
            if second:
                again[at] = True
            else:
                again[at[seen[at]]] = True
                seen[at] = True
    bits = [np.packbits(b, bitorder="little").tobytes() for b in twice.values()]
    yield pa.RecordBatch.from_pydict({"segment": pa.array(list(twice), pa.int32()), "bits": pa.array(bits, pa.binary())})


def seen_twice(keys: DataFrame) -> Filter:
    """The filter that holds at least all keys that two rows of ``keys`` have."""
    own = keys.select("keys").mapInArrow(_own_filters, "segment int, second boolean, places binary")
    added = own.repartition("segment").mapInArrow(_added_up, "segment int, bits binary")
    packed = np.zeros((BITS // SEGMENT, SEGMENT // 8), np.uint8)
    for row in added.collect():
        packed[row.segment] = np.frombuffer(row.bits, np.uint8)
    return Filter(packed.ravel())


def _suspects(twice) -> callable:
    def run(batches):
        for batch in batches:
            lists = batch.column("keys").to_pylist()
            digests = np.frombuffer(b"".join(lists), DIGEST)
            ids = np.repeat(np.asarray(batch.column("id")), [len(k) // DIGEST.itemsize for k in lists])
            found = Filter(twice.value).has(places(digests))
            raw = digests[found].tobytes()
            key = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(raw) // 16, [None, pa.py_buffer(raw)])
            yield pa.RecordBatch.from_arrays([pa.array(ids[found], pa.int64()), key.cast(pa.binary())], ["id", "key"])

    return run


ADDED = T.StructType(
    [
        T.StructField("n_lines", T.LongType()),
        T.StructField("n_dropped", T.LongType()),
        T.StructField("clean_text", T.StringType()),
    ]
)


def _dropped(twice, min_chars: int) -> callable:
    """Takes ``row``, its ``text``, whether it is ``searched``, and ``own``: the keys that the text keeps."""

    def run(batches):
        seen = Filter(twice.value)
        for batch in batches:
            for part in text_slices(batch, "text"):
                lines = lines_of(plain_array(part.column("text")))
                digests, long = key_digests(lines, min_chars)
                suspect = np.zeros(len(long), bool)
                suspect[long] = seen.has(places(digests[long]))
                values = lines.vocab.to_numpy(zero_copy_only=False)
                searched, own = part.column("searched").to_pylist(), part.column("own").to_pylist()
                texts, dropped = [], []
                for i, (a, b) in enumerate(zip(lines.starts[:-1], lines.starts[1:])):
                    codes = lines.codes[a:b]
                    goes = suspect[codes] & searched[i]
                    if goes.any():
                        goes[goes] = ~np.isin(digests[codes[goes]], np.frombuffer(b"".join(own[i] or []), DIGEST))
                    dropped.append(int(np.count_nonzero(goes)))
                    texts.append("\n".join(values[codes[~goes]]))
                made = [np.diff(lines.starts), pa.array(dropped, pa.int64()), pa.array(texts, pa.string())]
                row = part.column("row")
                yield pa.RecordBatch.from_arrays(row.flatten() + [pa.array(m) for m in made], row.type.names + ADDED.names)

    return run


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``n_lines``, ``n_dropped`` and the remaining lines as ``clean_text``.

    Keys are integers; rows with equal keys count as one text, and a row with
    a null key takes no part and keeps its lines.  A null or empty text is one
    empty line.  Columns named like the new ones are replaced.
    """
    fields = T.StructType([T.StructField("keys", T.BinaryType())])

    def own_keys(texts: pa.Array) -> dict:
        lines = lines_of(texts)
        digests, long = key_digests(lines, min_chars)
        pairs = zip(lines.starts[:-1], lines.starts[1:])
        different = (np.unique(lines.codes[a:b]) for a, b in pairs)
        return {"keys": [np.unique(digests[c[long[c]]]).tobytes() for c in different]}

    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    keys = stored(add_text_columns(rows, "text", fields, lambda: own_keys).drop("text"), "line-keys")
    twice = docs.sparkSession.sparkContext.broadcast(seen_twice(keys).packed)

    suspects = keys.mapInArrow(_suspects(twice), "id long, key binary")
    keepers = suspects.groupBy("key").agg(F.min("id").alias("id")).groupBy("id").agg(F.collect_list("key").alias("own"))
    kept = [f for f in docs.schema.fields if f.name not in ADDED.names]
    row = F.struct(*[F.col(f"`{f.name}`") for f in kept])
    searched = F.col(key).isNotNull()
    marked = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), row.alias("row"), searched.alias("searched"))
    # Rows without a key have nothing to meet; their hashes spread them over the tasks.
    marked = marked.withColumn("part", F.when(F.col("searched"), 0).otherwise(F.xxhash64("text")))
    marked = marked.join(keepers.withColumn("part", F.lit(0).cast("long")), ["id", "part"], "left")
    return marked.select("row", "text", "searched", "own").mapInArrow(_dropped(twice, min_chars), T.StructType(kept + ADDED.fields))


def line_digests(docs: DataFrame, min_chars: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, line counts and the SHA-256 of what ``drop_repeated_lines`` leaves of each text."""
    kept = drop_repeated_lines(docs.select(key, text), min_chars, key, text)
    return kept.select(key, "n_lines", "n_dropped", F.sha2("clean_text", 256).alias("kept_sha256"))
