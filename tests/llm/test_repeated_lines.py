"""Removal of repeated lines against a plain search for every line's first text."""

from __future__ import annotations

import collections
import string

import numpy as np

from tripmart.llm import repeated_lines

BLANKS = " \t\n\v\f\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plainly(rows, min_chars=10):
    """``{id: (lines, lines dropped, remaining text)}``."""
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    holders = collections.defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or min(holders.get(key(x), {i})) == i]
        out.append((str(i), len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def test_lines_stay_in_the_first_text_that_holds_them(spark):
    """Made-up texts: common lines, copies, odd white space, other scripts, a text of 50,000 lines, repeated and null ids."""
    common = "Subscribe to our newsletter"
    rows = [(i, f"{common}\nline {i} of its own\n\n{'a shared line' if i % 3 else 'short'}\r") for i in range(5, 60)]
    rows += [(3, None), (4, ""), (70, f"  {common.upper()}\t\n{common}"), (71, "İstanbul güzel bir şehir"), (72, "i̇stanbul güzel bir şehir")]
    rows += [(73, "日本語のとても長い行です\n短い"), (74, "日本語のとても長い行です"), (75, "nine char\nnine char"), (76, "nine char")]
    rows += [(1, "\n".join(f"entry number {i}" for i in range(50_000))), (2, "entry number 7\nentry number x")]
    rows += [(80, "twice the same row\ntwice the same row")] * 2 + [(None, f"{common}\nno id here"), (None, "no id here")]
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, n_lines int, own string")
    found = repeated_lines.drop_repeated_lines(table.repartition(5))
    assert found.columns == ["doc_id", "text", "own", "n_lines", "n_dropped", "clean_text"]
    assert sorted((str(r.doc_id), r.n_lines, r.n_dropped, r.clean_text) for r in found.collect()) == plainly(rows)
    assert repeated_lines.drop_repeated_lines(table.where("false")).count() == 0


def test_second_filter_holds_repeated_keys_and_few_others(spark):
    """A made-up table of 40,000 keys in 8 tasks; every tenth is in two texts."""
    digests = np.random.default_rng(1).integers(0, 2**63, (40_000, 2)).astype("<u8").view(repeated_lines.DIGEST).ravel()
    texts = [digests[i::100].tobytes() for i in range(100)] + [digests[::10].tobytes()]
    keys = spark.createDataFrame([(bytearray(t),) for t in texts], "keys binary").repartition(8)
    held = repeated_lines.seen_twice(keys).has(repeated_lines.places(digests))
    assert held[::10].all() and np.count_nonzero(held) < 4_010
