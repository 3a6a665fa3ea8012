"""Near-duplicate groups by an exact Jaccard join over word shingles.

A text is the set of its distinct runs of ``size`` words.  Two texts link when
the intersection of their sets is at least ``percent`` % of the union; groups
are what links connect.  The join follows the token-group matrix:

1. Texts with equal sets form one class and go on as one.
2. A text that links to any other has at most ``1 - percent / 100`` of its
   shingles to itself.  A sample of shingles, the same ones in all texts, is
   counted over all classes; classes with too many that occur nowhere else are
   done.  The sample of a text is larger than what it may lack, by eight
   standard deviations at least, so no link is lost.
3. The rest is partitioned into groups of similar texts (equal most
   frequent shingle).  Every text is compared with one of its group, the first.
   Those that link to it are held together by it and needn't be compared with
   each other; with thousands of near copies that leaves one comparison each.
4. Groups are cut into blocks of about ``BLOCK``, those texts apart from the
   others.  The matrix lists the blocks in which each sampled shingle occurs.
   Each text looks up its rarest shared shingles, as many as it takes to meet
   every block it may have a link into.
5. For the blocks found, whole sets are compared: first with the union of all
   sets in the block, which bounds every similarity, then with its members.
   Only as many links are returned as hold the texts together.

Shingles are 63-bit hashes.  A text of fewer words than ``size`` is one
shingle; a null, empty or blank one has none and links to nothing.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.components import smallest_reachable
from tripmart.llm.storage import stored
from tripmart.llm.texts import add_text_columns, text_hashes, window_hashes, window_starts, words_of

BLOCK = 256
# Width of the safety margin of a sample, in shares of the square root of its text's size.
MARGIN = 4.0
NO_CORE = -1


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    words = words_of(pc.ascii_lower(texts))
    hashes = text_hashes(words.vocab)[words.codes]
    at = window_starts(words, size)
    edges = np.searchsorted(at, words.starts)
    runs = window_hashes(hashes, at, size) >> np.uint64(1)
    for i, n in enumerate(words.counts):
        if 0 < n < size:
            whole = window_hashes(hashes, words.starts[i : i + 1], n) >> np.uint64(1)
            yield whole.astype(np.int64)
        else:
            yield np.unique(runs[edges[i] : edges[i + 1]]).astype(np.int64)


def sample_limit(n: float, percent: int) -> int:
    """Shingles of a text with ``n`` of them are in its sample if they are smaller than this."""
    return int(min(1.0, 1 - percent / 100 + MARGIN / max(n, 1) ** 0.5) * (2**63 - 1))


SAMPLE = T.StructType(
    [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("_set", T.BinaryType()),
        T.StructField("_own", T.IntegerType()),
        T.StructField("_sample", T.ArrayType(T.LongType())),
    ]
)


def _sampled(texts: pa.Array, size: int, percent: int) -> dict:
    made: dict[str, list] = {name: [] for name in SAMPLE.names}
    for s in shingle_sets(texts, size):
        # Partners may be smaller, with larger samples; those shingles are listed for them as well.
        listed = s[: np.searchsorted(s, sample_limit(len(s) * percent / 100, percent), "right")]
        made["n_shingles"].append(len(s))
        made["_set"].append(xxhash.xxh3_128_digest(s.tobytes()))
        made["_own"].append(int(np.searchsorted(s, sample_limit(len(s), percent), "right")))
        made["_sample"].append(listed)
    return made


def _links(queries: pa.Table, members: pa.Table, percent: int) -> pa.Table:
    """Links between two blocks that connect all texts of them that any links connect."""
    ids = np.asarray(members["id"])
    sets = members["shingles"].combine_chunks()
    sizes = np.asarray(sets.value_lengths()).astype(np.int64)
    order = np.argsort(np.asarray(sets.flatten()), kind="stable")
    tokens, owners = np.asarray(sets.flatten())[order], np.repeat(np.arange(len(ids)), sizes)[order]
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    found = []
    for query, mine in zip(queries["id"].to_pylist(), queries["shingles"].combine_chunks()):
        mine = np.asarray(mine.values)
        first, last = np.searchsorted(tokens, mine), np.searchsorted(tokens, mine, "right")
        times = last - first
        if 100 * np.count_nonzero(times) < percent * len(mine):
            continue
        hits = np.arange(times.sum()) + np.repeat(first - (np.cumsum(times) - times), times)
        common = np.bincount(owners[hits], minlength=len(ids))
        for other in ids[100 * common >= percent * (len(mine) + sizes - common)].tolist():
            if root(query) != root(other):
                parent[root(query)] = root(other)
                found.append((query, other))
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _compared(visits: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links found by ``visits(id, block)`` to the members ``(id, block)`` of blocks.

    Each block is opened once for about ``BLOCK`` visiting texts.
    """
    turns = visits.groupBy("block").agg(F.ceil(F.count("*") / BLOCK).alias("turns"))
    visits = visits.join(turns, "block").select("id", "block", F.pmod(F.xxhash64("id"), "turns").alias("turn"))
    opened = visits.select("block", "turn").distinct().join(members, "block").join(sets, "id")
    opened = opened.select("block", "turn", "id", "shingles").toDF("opened", "at", "id", "shingles")
    pairs = visits.join(sets, "id").groupBy("block", "turn").cogroup(opened.groupBy("opened", "at"))
    return pairs.applyInArrow(lambda q, m: _links(q, m, percent), "a long, b long")


def _equal_keys(sampled: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between the classes of rows with the same key."""
    repeated = sampled.where("id IS NOT NULL").groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id")
    theirs = sampled.join(repeated, "id").select(F.col("id").alias("key"), "_set").join(classes.select("_set", "id"), "_set")
    least = theirs.groupBy("key").agg(F.min("id").alias("b"))
    return theirs.join(least, "key").where("id <> b").select(F.col("id").alias("a"), "b")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_shingles, component_id)`` of every row: the smallest key that links connect it with.

    Keys are integers.  A row with a null key can be in no group and gets a
    null component; rows with equal keys are one text with several versions,
    each of which can link.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("_version"))
    sampled = stored(add_text_columns(rows, "text", SAMPLE, lambda: lambda t: _sampled(t, size, percent)).drop("text"), "samples")
    found = sampled.where("n_shingles > 0 AND id IS NOT NULL").groupBy("_set")
    first = F.min(F.struct("id", "_version")).alias("first")
    classes = found.agg(first, *(F.first(c).alias(c) for c in ("n_shingles", "_own", "_sample")))
    classes = stored(classes.withColumn("id", F.monotonically_increasing_id()), "classes")

    listed = classes.select("id", "_own", F.posexplode("_sample").alias("place", "shingle"))
    listed = listed.select("shingle", "id", (F.col("place") < F.col("_own")).alias("own"))
    shared = listed.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(listed.join(shared, "shingle"), "shared-shingles")

    lacking = F.floor((100 - percent) * F.col("n_shingles") / 100)
    counted = shared.where("own").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("rarest"))
    spare = lacking - (F.col("_own") - F.size("rarest"))
    open_ = classes.select("id", "first", "n_shingles", "_own").join(counted, "id").where(spare >= 0)
    open_ = open_.select(
        "id",
        "first",
        "n_shingles",
        F.element_at("rarest.shingle", -1).alias("group"),
        F.slice("rarest.shingle", 1, (spare + 1).cast("int")).alias("probes"),
    )
    open_ = stored(open_, "open-classes")

    whole = T.StructType([T.StructField("shingles", T.ArrayType(T.LongType()))])
    wanted = open_.select(F.col("id").alias("class"), F.col("first.id").alias("id"), F.col("first._version").alias("_version"))
    texts = rows.join(wanted, ["id", "_version"]).dropDuplicates(["id", "_version"]).select(F.col("class").alias("id"), "text")
    sets = add_text_columns(texts, "text", whole, lambda: lambda t: {"shingles": list(shingle_sets(t, size))}).drop("text")
    sets = stored(sets, "shingle-sets")

    heads = open_.groupBy("group").agg(F.min("id").alias("head"), F.count("*").alias("in_group")).where("in_group > 1")
    followers = open_.select("id", F.col("group").alias("block")).join(heads.select(F.col("group").alias("block"), "head"), "block")
    near = _compared(followers.where("id <> head").select("id", "block"), heads.select(F.col("head").alias("id"), F.col("group").alias("block")), sets, percent)
    near = stored(near, "links-to-heads")

    # A text's core is the head that it links to, or NO_CORE.
    cores = near.select(F.col("a").alias("id"), F.col("b").alias("core"))
    cores = cores.union(near.select("b", "b").distinct())
    placed = open_.join(cores, "id", "left").fillna(NO_CORE, ["core"])
    placed = placed.join(placed.groupBy("group", "core").agg(F.count("*").alias("alike")), ["group", "core"])
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("alike") / BLOCK))
    placed = stored(placed.withColumn("block", F.xxhash64("group", "core", part)), "placed-classes")

    matrix = shared.join(placed.select("id", "n_shingles", "block", "core"), "id").groupBy("shingle", "block")
    matrix = matrix.agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"), F.first("core").alias("its_core"))
    probes = placed.select("id", "n_shingles", "alike", "core", F.col("block").alias("home"), F.explode("probes").alias("shingle"))
    n = F.col("n_shingles")
    fits = (100 * F.col("most") >= percent * n) & (percent * F.col("least") <= 100 * n)
    apart = (F.col("core") == NO_CORE) | (F.col("core") != F.col("its_core"))
    # A link is found from both of its ends, so one direction is enough.
    direction = (F.col("home") < F.col("block")) | ((F.col("home") == F.col("block")) & (F.col("alike") > 1))
    visits = stored(probes.join(matrix, "shingle").where(fits & apart & direction).select("id", "block").distinct(), "visits")
    links = _compared(visits, placed.select("id", "block"), sets, percent)
    components = smallest_reachable(links.union(near).union(_equal_keys(sampled, classes)))

    keys = classes.select("_set", "id", F.col("first.id").alias("first"))
    linked = components.withColumnRenamed("node", "id").join(keys, "id")
    linked = linked.join(linked.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    groups = keys.join(linked.select("id", "component_id"), "id", "left")
    groups = groups.select("_set", F.coalesce("component_id", "first").alias("component_id"))
    result = sampled.select("id", "n_shingles", "_set").join(groups, "_set", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return result.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only one row of the smallest key from each group; rows with a null key stay."""
    found = near_duplicates(docs, size, percent, key, text)
    extra = found.where(F.col(key) != F.col("component_id")).select(key).distinct()
    kept = docs.join(extra, key, "left_anti").select(docs.columns)
    repeated = docs.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1").select(key)
    repeated = stored(repeated, "repeated-keys")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, key, "left_semi").dropDuplicates([key])
    return kept.join(repeated, key, "left_anti").select(docs.columns).union(once.select(docs.columns))
