"""Token ids in flat binary files that can be memory-mapped.

A folder holds, for each partition ``k`` of the written table,

* ``tokens-k.bin``: all its token ids, unsigned 16- or 32-bit integers;
* ``starts-k.bin``: 64-bit place of each document in that file, and its end;
* ``keys-k.bin``: the 64-bit key of each document (``NO_KEY`` for a null key);

all little-endian, and ``index.json`` with the width of an id and for each
partition its documents and its base, the number of tokens in all partitions
before it.  Bases are prefix sums of the partitions' totals, the only thing
that the writer gathers.  Documents are in ascending order of their keys, nulls
first, equal keys in the order of their texts.

Every file is written under another name and then renamed, so a repeated task
replaces its files by equal ones, and readers never see half a file.  A null
text is an empty document, which still has its end mark.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from contextlib import ExitStack, contextmanager
from itertools import chain
from typing import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.encoding import WordMemory, load_tokenizer, read_text
from tripmart.llm.texts import Words, plain_array, text_slices

NO_KEY = np.iinfo(np.int64).min
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def chunks_of(texts: pa.Array) -> Words:
    """Each text cut before its white space, where byte-level tokens never reach across.

    A cut needs a character before it that is surely no white space: ASCII,
    or a letter of two bytes.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    white = _WHITE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = white[1:] & ~white[:-1] & (data[:-1] < 0x80)
    cut[2:-1] |= white[2:] & (data[1:-1] >= 0x80) & (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    cut[offsets] = True
    cut[-1] = False
    at = np.flatnonzero(cut)
    edges = pa.py_buffer(np.append(at, len(data)).astype(np.int32))
    coded = pa.StringArray.from_buffers(len(at), edges, pa.py_buffer(data.tobytes())).dictionary_encode()
    return Words(np.asarray(coded.indices).astype(np.int64), np.searchsorted(at, offsets), coded.dictionary)


class ByteLevelEncoder:
    """Encodes with the tokenizers library, each distinct chunk once."""

    def __init__(self, file_text: str):
        self.library = load_tokenizer(file_text)
        self.memory = WordMemory(self._encode)

    def _encode(self, chunks: list[str]) -> Iterator[bytes]:
        found = self.library.encode_batch_fast(chunks, add_special_tokens=False)
        return (np.array(e.ids, np.uint32).tobytes() for e in found)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text starts."""
        return self.memory.ids(chunks_of(texts))


@contextmanager
def _stored(folder: str, *names: str) -> Iterator[list]:
    """Open files to write to, which get their names when all of them are complete."""
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    drafts = [f"{root}/.{name}-{uuid.uuid4().hex}" for name in names]
    with ExitStack() as stack:
        yield [stack.enter_context(files.open_output_stream(draft, buffer_size=1 << 20)) for draft in drafts]
    for draft, name in zip(drafts, names):
        files.move(draft, f"{root}/{name}")


def _load(folder: str, name: str, kind: str) -> np.ndarray:
    """A file's integers, memory-mapped where the file system allows it."""
    files, root = fs.FileSystem.from_uri(folder)
    path = f"{root}/{name}"
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)
    with files.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text", partitions: int | None = None
) -> dict:
    """Encode every text, add ``end_id`` and store the ids in ``folder``; returns the index.

    ``folder`` is a URI or absolute path that all executors reach.  The rows
    are range-partitioned by key, so partitions hold about equally many.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_text(tokenizer))
    size = load_tokenizer(shared.value).get_vocab_size()
    width = "<u2" if max(size, end_id + 1) <= 1 << 16 else "<u4"

    def write(batches):
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encoder, part, n_docs, total = ByteLevelEncoder(shared.value), TaskContext.get().partitionId(), 0, 0
        # Everything goes to the files as it comes, so memory doesn't grow with the partition.
        with _stored(folder, *(f"{kind}-{part}.bin" for kind in ("tokens", "starts", "keys"))) as (tokens, starts, keys):
            starts.write(np.zeros(1, "<i8").tobytes())
            for batch in chain([first], batches):
                for rows in text_slices(batch, "text"):
                    found, at = encoder.encode(plain_array(rows["text"]))
                    ends = at[1:] + np.arange(1, len(at))
                    with_end = np.full(len(found) + len(at) - 1, end_id, width)
                    inside = np.ones(len(with_end), bool)
                    inside[ends - 1] = False
                    with_end[inside] = found
                    tokens.write(with_end.tobytes())
                    starts.write((total + ends).astype("<i8").tobytes())
                    keys.write(np.asarray(rows["key"].fill_null(int(NO_KEY))).astype("<i8").tobytes())
                    total, n_docs = total + len(with_end), n_docs + len(rows)
        yield pa.RecordBatch.from_pydict({"part": [part], "docs": [n_docs], "tokens": [total]})

    count = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange(count, "key").sortWithinPartitions("key", "text")
    parts = sorted(tuple(r) for r in ordered.mapInArrow(write, "part long, docs long, tokens long").collect())
    bases = np.cumsum([0] + [tokens for _, _, tokens in parts]).tolist()
    index = {"width": width, "parts": [{"part": p, "docs": n, "base": b} for (p, n, _), b in zip(parts, bases)], "tokens": bases[-1]}
    with _stored(folder, "index.json") as (file,):
        file.write(json.dumps(index).encode())
    return index


def read_index(folder: str) -> dict:
    files, root = fs.FileSystem.from_uri(folder)
    with files.open_input_file(f"{root}/index.json") as file:
        return json.loads(file.read())


def open_part(folder: str, index: dict, place: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, global starts (with the end) and ids of one partition."""
    part = index["parts"][place]
    keys, starts = _load(folder, f"keys-{part['part']}.bin", "<i8"), _load(folder, f"starts-{part['part']}.bin", "<i8")
    return keys, part["base"] + starts, _load(folder, f"tokens-{part['part']}.bin", index["width"])


def map_documents(
    spark: SparkSession, folder: str, schema: str, compute: Callable[[np.ndarray, np.ndarray, np.ndarray], dict]
) -> DataFrame:
    """A table made from stored ids, a partition of the files per task.

    ``compute`` gets what ``open_part`` returns and gives the columns of ``schema``.
    """
    index = read_index(folder)

    def read(batches):
        for batch in batches:
            for place in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_pydict(compute(*open_part(folder, index, place)))

    n = len(index["parts"])
    return spark.range(0, n, 1, max(n, 1)).mapInArrow(read, schema)


def token_checksums(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Of each stored document its start among all tokens, its length and the CRC-32 of its ids.

    The ids are summed up as little-endian unsigned 32-bit integers.
    """

    def compute(keys: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> dict:
        local = starts - starts[0]
        sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(local[:-1], local[1:])]
        return {
            key: pa.array(keys, mask=np.asarray(keys) == NO_KEY),
            "start": starts[:-1],
            "n_tokens": np.diff(starts),
            "ids_crc32": np.array(sums, np.int64),
        }

    return map_documents(spark, folder, f"{key} long, start long, n_tokens long, ids_crc32 long", compute)
