"""Arrow helpers shared by the text operators.

Texts reach Python as Arrow batches and are handled as arrays: the words of
many texts are numbered by one dictionary, so that costly work is done once
per distinct word and spread back over all words with numpy indexing.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Texts are handled in slices of about this many bytes, which bounds a worker's memory.
SLICE_BYTES = 8 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


@dataclass
class Words:
    """The words of a list of texts: ``vocab[codes[starts[i]:starts[i + 1]]]`` are those of text ``i``."""

    codes: np.ndarray
    starts: np.ndarray
    vocab: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def text_of_word(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)


def plain_array(column) -> pa.Array:
    """One contiguous array without offset, nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.string()), "")


def _numbered(lists: pa.Array, empty: bool) -> Words:
    """List values numbered by their first occurrence; ``empty`` values stay or are left out."""
    starts = np.asarray(lists.offsets).astype(np.int64)
    values = lists.values[starts[0] : starts[-1]]
    starts = starts - starts[0]
    filled = np.asarray(pc.binary_length(values)) > 0
    if not empty and not filled.all():
        starts = np.concatenate(([0], np.cumsum(filled)))[starts]
        values = values.filter(pa.array(filled))
    coded = values.dictionary_encode()
    return Words(np.asarray(coded.indices).astype(np.int64), starts, coded.dictionary)


def words_of(texts: pa.Array) -> Words:
    """The words of each text."""
    return _numbered(pc.ascii_split_whitespace(texts), empty=False)


def lines_of(texts: pa.Array) -> Words:
    """The lines of each text, split at line feeds."""
    return _numbered(pc.split_pattern(texts, "\n"), empty=True)


def text_hashes(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each value, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)), np.uint64, len(values))


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all their bits."""
    h = hashes ^ (hashes >> _HALF)
    h = h * _MIX
    h = h ^ (h >> _HALF)
    return h * _MIX


def window_starts(words: Words, size: int) -> np.ndarray:
    """Positions at which a window of ``size`` words fits into its text."""
    ends = np.repeat(words.starts[1:], words.counts)
    return np.flatnonzero(np.arange(len(words.codes)) + size <= ends)


def window_hashes(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """From the hash of each word, one of the ``size`` words from each position in ``at`` on, in order."""
    h = np.zeros(len(at), np.uint64)
    for k in range(size):
        h = h * _ODD + hashes[at + k]
    return mixed(h)


def distinct_by_text(codes: np.ndarray, starts: np.ndarray, n_codes: int) -> np.ndarray:
    """How many different codes below ``n_codes`` each text's stretch of ``codes`` has."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    keys = np.sort(text * n_codes + codes)
    first = np.concatenate((keys[:1] >= 0, np.diff(keys) > 0))
    return np.bincount(keys[first] // max(n_codes, 1), minlength=len(starts) - 1)


def sums_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of each text's stretch of ``values``; 0 for an empty stretch."""
    total = np.concatenate((np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)))
    return total[starts[1:]] - total[starts[:-1]]


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` holding about ``limit`` bytes of text, one row at least."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)).astype(np.int64)
    part = np.cumsum(sizes) // limit
    edges = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [batch.num_rows]))
    for a, b in zip(edges[:-1], edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def add_text_columns(
    docs: DataFrame,
    column: str,
    fields: T.StructType,
    make: Callable[[], Callable[[pa.Array], dict]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """``docs`` with columns computed from the whole texts in ``column``.

    ``make`` runs once per task and returns the function from texts (nulls as
    empty texts) to ``{field name: values}``.  An existing column named like
    a new one is replaced.
    """
    if column not in docs.columns:
        raise ValueError(f"no column {column!r} among {docs.columns}")
    kept = [f for f in docs.schema.fields if f.name not in fields.names]
    schema = T.StructType(kept + fields.fields)
    names, new = [f.name for f in kept], to_arrow_schema(fields)

    def run(batches):
        compute = make()
        for batch in batches:
            for part in text_slices(batch, column, slice_bytes):
                made = compute(plain_array(part.column(column)))
                arrays = [part.column(n) for n in names] + [pa.array(made[f.name]).cast(f.type) for f in new]
                yield pa.RecordBatch.from_arrays(arrays, names + fields.names)

    return docs.mapInArrow(run, schema)
