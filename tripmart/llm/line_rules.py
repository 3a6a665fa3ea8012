"""Quality rules on lines: clean a text line by line, then judge what is left.

Every line is tested on its own.  It fails if

* punctuation: many of its words end in symbols, or it is shouted in capitals;
* navigation: it is a row of short entries between bars;
* boilerplate: it repeats few words over and over, repeats an earlier line of
  the text, or asks for cookies, scripts or a login.

Long lines can hold a whole article or book, so they don't fail as one.  Each
stretch of ``STRETCH`` words is tested on its own, and a phrase of web page
furniture in a line of more than ``whole_line`` words costs only its sentence.

What failed is removed.  A text is rejected if it loses more than
``max_lost`` of its characters, if it has fewer than ``min_words`` words, or
if more than ``max_repeated`` of its words lie in repeated 8-word windows.

A null or empty text has no words and is rejected.  Texts are judged one by
one, so repeated rows get equal results; an empty table gives an empty one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.texts import (
    Words,
    add_text_columns,
    distinct_by_text,
    lines_of,
    mixed,
    sums_by_text,
    text_hashes,
    window_hashes,
    window_starts,
    words_of,
)

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
# Phrases of web page furniture in English, German, French and Spanish.
PHRASES = (
    r"enable javascript|accept (all )?cookies|cookie policy|sign in to continue|all rights reserved",
    r"javascript aktivieren|cookies akzeptieren|cookie-richtlinie|anmelden, um fortzufahren|alle rechte vorbehalten",
    r"activer javascript|accepter (tous )?les cookies|politique de cookies|connectez-vous pour continuer|tous droits réservés",
    r"activar javascript|aceptar (todas )?las cookies|política de cookies|inicia sesión para continuar|todos los derechos reservados",
)
BOILERPLATE = "(?i)" + "|".join(PHRASES)
STRETCH = 500
_STRETCHES = re.compile(r"\s*(?:\S+\s*){1,%d}" % STRETCH, re.ASCII)
_PHRASES = re.compile(BOILERPLATE)
# A sentence is looked for within this many characters on each side of a phrase.
SENTENCE = 300


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are fractions of a line's words or a text's characters."""

    min_words: int = 20
    max_repeated: float = 0.30
    max_symbols_per_word: float = 0.5
    max_capitals: float = 0.4
    min_entries: int = 3
    min_distinct: float = 0.3
    long_line: int = 12
    whole_line: int = 50
    max_lost: float = 0.3


RESULT = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("word_chars", T.LongType()),
        T.StructField("n_symbols", T.LongType()),
        T.StructField("n_dup_lines", T.LongType()),
        T.StructField("n_repeat_words", T.LongType()),
        T.StructField("base_failed", T.BooleanType()),
        T.StructField("kept", T.BooleanType()),
        T.StructField("clean_text", T.StringType()),
    ]
)


def repeated_words(words: Words, size: int = REPEAT_WINDOW) -> np.ndarray:
    """Per text, its words inside windows of ``size`` words that occur twice or more in it."""
    at = window_starts(words, size)
    text = words.text_of_word()
    hashes = window_hashes(text_hashes(words.vocab)[words.codes], at, size)
    hashes = hashes ^ mixed(text[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(hashes)
    same = np.concatenate(([False], np.diff(hashes[order]) == 0)) if len(at) else np.zeros(0, bool)
    twice = at[order[same | np.concatenate((same[1:], [False]))]] if len(at) else at
    n = len(words.codes) + 1
    edges = np.bincount(twice, minlength=n) - np.bincount(twice + size, minlength=n)
    return sums_by_text((np.cumsum(edges[:-1]) > 0).astype(np.int64), words.starts)


def earlier_in_text(lines: Words) -> np.ndarray:
    """For each line, whether its text has an equal line before it."""
    key = lines.text_of_word() * (len(lines.vocab) + 1) + lines.codes
    seen = np.ones(len(key), bool)
    seen[np.unique(key, return_index=True)[1]] = False
    return seen


def failed_stretches(vocab: pa.Array, rules: LineRules) -> np.ndarray:
    """For each distinct stretch of text, whether its symbols, capitals, bars or few words remove it."""
    words = words_of(vocab)
    n = np.maximum(words.counts, 1)
    count = lambda pattern: np.asarray(pc.count_substring_regex(vocab, pattern)).astype(np.int64)
    chars = np.asarray(pc.utf8_length(vocab)).astype(np.int64)
    distinct = distinct_by_text(words.codes, words.starts, len(words.vocab))
    punctuation = (count(SYMBOLS) > rules.max_symbols_per_word * n) | (
        (n >= 3) & (count(r"\p{Lu}") > rules.max_capitals * chars)
    )
    navigation = count(r"[|»›·]") + 1 >= np.maximum(rules.min_entries, n / 4)
    looping = (n >= rules.long_line) & (distinct < rules.min_distinct * n)
    return punctuation | navigation | looping


def without_phrases(line: str) -> str:
    """``line`` without the sentences that hold a phrase of web page furniture; only the phrase goes if they are very long."""
    kept, done = [], 0
    for phrase in _PHRASES.finditer(line):
        begin, end = phrase.span()
        if begin < done:
            continue
        first = max(done, begin - SENTENCE)
        stop = max(line.rfind(mark, first, begin) for mark in ".!?") + 1
        if stop or first == done:
            begin = stop or first
        stops = [at for mark in ".!?" if (at := line.find(mark, end, end + SENTENCE)) >= 0]
        if stops or end + SENTENCE >= len(line):
            end = min(stops) + 1 if stops else len(line)
        kept.append(line[done:begin])
        done = end
    return "".join(kept) + line[done:]


def clean_lines(vocab: pa.Array, rules: LineRules) -> tuple[pa.Array, np.ndarray]:
    """What the rules on its own words leave of each distinct line, and whether that is nothing."""
    n = words_of(vocab).counts
    phrase = np.asarray(pc.match_substring_regex(vocab, BOILERPLATE))
    short = n <= STRETCH
    failed = np.zeros(len(vocab), bool)
    failed[short] = failed_stretches(vocab.filter(pa.array(short)), rules)
    failed |= phrase & (n <= rules.whole_line)
    partly = ~failed & (phrase | ~short)
    if not partly.any():
        return vocab, failed
    stretches = [_STRETCHES.findall(line) for line in vocab.filter(pa.array(partly)).to_pylist()]
    # Stretches of lines that fit into one have passed already.
    tested = [x for own in stretches if len(own) > 1 for x in own]
    bad = iter(failed_stretches(pa.array(tested, pa.string()), rules).tolist())
    left = ["".join(x for x in own if len(own) == 1 or not next(bad)) for own in stretches]
    left = [without_phrases(line) if found else line for line, found in zip(left, phrase[partly])]
    failed[partly] = [not line.strip() for line in left]
    return pc.replace_with_mask(vocab, pa.array(partly), pa.array(left, vocab.type)), failed


def judge(texts: pa.Array, rules: LineRules) -> dict:
    """Counts, verdict and cleaned text of each text."""
    words, lines = words_of(texts), lines_of(texts)
    chars = np.asarray(pc.utf8_length(words.vocab)).astype(np.int64)[words.codes]
    word_chars = sums_by_text(chars, words.starts)
    blank = words_of(lines.vocab).counts == 0
    filled = ~blank[lines.codes]
    again = earlier_in_text(lines) & filled
    repeats = repeated_words(words)
    cleaned, nothing = clean_lines(lines.vocab, rules)
    failed = (nothing[lines.codes] & filled) | again
    size, left = (np.asarray(pc.utf8_length(x)).astype(np.int64)[lines.codes] * filled for x in (lines.vocab, cleaned))
    total = sums_by_text(size, lines.starts)
    lost = total - sums_by_text(left * ~failed, lines.starts)
    base_failed = (words.counts < rules.min_words) | (repeats > rules.max_repeated * words.counts)
    kept_before = np.concatenate(([0], np.cumsum(~failed))).astype(np.int32)
    kept_lines = pa.ListArray.from_arrays(kept_before[lines.starts], cleaned.take(pa.array(lines.codes[~failed])))
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.asarray(pc.count_substring_regex(texts, SYMBOLS)).astype(np.int64),
        "n_dup_lines": sums_by_text(again.astype(np.int64), lines.starts),
        "n_repeat_words": repeats,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost <= rules.max_lost * total),
        "clean_text": pc.binary_join(kept_lines, "\n"),
    }


def judge_texts(docs: DataFrame, rules: LineRules = LineRules(), text: str = "text") -> DataFrame:
    """``docs`` with the counts, the verdict ``kept`` and the ``clean_text`` without failed lines."""
    return add_text_columns(docs, text, RESULT, lambda: lambda texts: judge(texts, rules))


def keep_good_texts(docs: DataFrame, rules: LineRules = LineRules(), text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text the rules keep, unchanged."""
    hidden = T.StructType([T.StructField("_kept", T.BooleanType())])
    judged = add_text_columns(docs, text, hidden, lambda: lambda texts: {"_kept": judge(texts, rules)["kept"]})
    return judged.where(F.col("_kept")).drop("_kept")
