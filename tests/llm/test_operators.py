"""Text operators against plain statements of what they compute, on made-up texts with odd rows."""

from __future__ import annotations

import collections
import glob
import gzip
import hashlib
import io
import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tripmart.llm import (
    gated_lm,
    language_ppm,
    latent_leaks,
    line_rules,
    pairwise_quality,
    shingle_join,
    token_files,
    unigram_counts,
    warc,
    word_bpe,
)
from tripmart.llm.encoding import load_tokenizer, read_text, tokenizer_file
from tripmart.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER, WORD_TOKENIZER
from tripmart.llm.texts import plain_array

SCHEMA = "doc_id long, text string, score string, n_words int"


def prose(seed: int, n: int, syllables: str = "ta ri mo ne lu sa ki do ve pa") -> str:
    """Made-up sentences of ``n`` words."""
    r = random.Random(seed)
    words = ["".join(r.choices(syllables.split(), k=r.randint(1, 4))) for _ in range(n)]
    return " ".join(w.capitalize() if i % 9 == 0 else w + "." * (i % 9 == 8) for i, w in enumerate(words))


ODD = [None, "", " \n\t ", "one", "İΣ ß <|endoftext|>x \x85a\xa0b", "é " * 30, "x" * 5000, "It's 12% | $5\r\n\r\nΟΔΟΣ", "日本語 テスト"]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: odd ones, prose, exact and near copies; two columns have names that results use."""
    texts = ODD + [prose(i, 60 + 40 * i) for i in range(12)]
    texts += [texts[12], texts[12], texts[15] + " more", "% ".join(texts[13].split())]
    return spark.createDataFrame([(i, t, "s", i) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def words(text):
    return (text or "").encode().split()


def test_line_rules(docs, none):
    found = by_id(line_rules.judge_texts(docs))
    assert len(found) == docs.count() and "score" in found[0]
    for r in docs.collect():
        w, got = words(r.text), found[r.doc_id]
        grams = collections.Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        inside = {j for i in range(len(w) - 7) if grams[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (got.n_words, got.n_repeat_words) == (len(w), len(inside))
        assert got.base_failed == (len(w) < 20 or 100 * len(inside) > 30 * len(w))
    assert found[10].kept and not found[24].kept and not found[0].kept
    assert line_rules.keep_good_texts(docs).columns == docs.columns
    assert line_rules.judge_texts(none).count() == 0


def test_clean_text_loses_failed_lines_only():
    text = "A first line of text.\nHome | News | Shop | Help\n\nA first line of text.\nThe last line."
    out = line_rules.judge(pa.array([text]), line_rules.LineRules())
    assert out["clean_text"].to_pylist() == ["A first line of text.\n\nThe last line."]


@pytest.mark.parametrize(
    "line",
    ["© 2024 All rights reserved.", "Alle Rechte vorbehalten.", "TOUS DROITS RÉSERVÉS", "Política de cookies", "Accepter les cookies"],
)
def test_page_furniture_is_removed_in_every_language(line):
    """A line of furniture goes as a whole; in a long line of made-up prose only its sentence does."""
    judged = line_rules.judge(pa.array([f"{prose(1, 45)}\n{line}", f"{prose(1, 90)} {line}"]), line_rules.LineRules())
    assert [t.strip() for t in judged["clean_text"].to_pylist()] == [prose(1, 45), prose(1, 90)]


def test_long_lines_lose_failed_stretches_only():
    """Made-up articles and a book, each on one line."""
    article = prose(1, 90) + " All rights reserved. " + prose(2, 90)
    book = " ".join(random.Random(3).choices([f"word{i}" for i in range(9_000)], k=60_000))
    half = prose(4, 1_000) + " " + "$ # | " * 500
    loop = " ".join(random.Random(5).choices(["buy", "now", "best", "price", "here"], k=5_000))
    out = line_rules.judge(pa.array([article, book, half, loop, "Shop. All rights reserved. " + prose(6, 30)]), line_rules.LineRules())
    assert out["kept"].tolist() == [True, True, False, False, False]
    clean = out["clean_text"].to_pylist()
    assert clean[0] == article.replace(" All rights reserved.", "") and clean[1] == book
    assert clean[2].strip() == prose(4, 1_000) and clean[3:] == ["", ""]


def test_quality_classifier_learns_preferences(spark, docs, none):
    good = [(i, prose(i, 80), 1) for i in range(60)]
    bad = [(100 + i, "# ".join(prose(i, 80).split()), 0) for i in range(60)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = pairwise_quality.fit_quality(rows.drop("quality"), rows.where("doc_id % 2 = 0").drop("text"))
    scored = pairwise_quality.score_quality(rows, model).where("doc_id % 2 = 1").collect()
    assert sum(r.predicted == r.quality for r in scored) >= 0.95 * len(scored)
    assert all(0 <= r.score <= 1 for r in pairwise_quality.score_quality(docs, model).collect())
    unlabelled = pairwise_quality.fit_quality(docs, rows.where("false"))
    assert {r.predicted for r in pairwise_quality.score_quality(docs, unlabelled).collect()} == {1}
    assert pairwise_quality.score_quality(none, model).count() == 0


def test_language_costs_follow_the_counts(spark, docs, none):
    rows = [(prose(i, 50), "aa") for i in range(20)] + [(prose(i, 50, "sch ung eit zer bra wir"), "bb") for i in range(20)]
    trees = language_ppm.learn_languages(spark.createDataFrame(rows + [(None, "cc"), ("x", None)], "text string, lang string"))
    assert trees.languages == ["aa", "bb"]
    # Each context's probabilities of all next bytes sum to at most 1.
    for context in (b"  t", b"tar", b"zzz"):
        data = np.frombuffer(b"".join(context + bytes([b]) for b in range(255)), np.uint8)
        bits = trees.bits(data)[:, 3::4]
        assert (np.exp2(-bits).sum(1) <= 1.001).all()
    held_out = spark.createDataFrame([(1, prose(99, 30)), (2, prose(99, 30, "sch ung eit zer bra wir"))], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language_ppm.predict_languages(held_out, trees).collect()} == {1: "aa", 2: "bb"}
    found = by_id(language_ppm.predict_languages(docs, trees))
    assert [found[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3
    assert language_ppm.predict_languages(none, trees).count() == 0


def test_copies_of_a_text_count_once_for_its_language(spark):
    """Made-up texts, one of them with 400 copies."""
    texts = [("a", prose(i, 40)) for i in range(20)] + [("b", prose(90, 40, "xu qe zy"))]
    learn = lambda rows: language_ppm.learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    once, often = learn(texts), learn(texts + texts[:1] * 400)
    assert all(np.array_equal(x, y) for x, y in zip(once.costs, often.costs, strict=True))


def test_word_bpe_equals_the_library(docs, none):
    path = tokenizer_file(WORD_TOKENIZER)
    library = load_tokenizer(read_text(path))
    found, digests = by_id(word_bpe.normalize_texts(docs, path)), by_id(word_bpe.encoding_digests(docs, path))
    for r in docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert found[r.doc_id].token_ids == ids and found[r.doc_id].decoded == decoded
        assert digests[r.doc_id].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    assert word_bpe.encode_texts(none, path).count() == 0


def test_token_files_round_trip(spark, docs, none, scratch):
    path = tokenizer_file(BYTE_TOKENIZER)
    library = load_tokenizer(read_text(path))
    token_files.write_tokens(docs, f"{scratch}/all", path, 2, partitions=4)
    found, start = by_id(token_files.token_checksums(spark, f"{scratch}/all")), 0
    for r in sorted(docs.collect()):
        ids = library.encode(r.text or "", add_special_tokens=False).ids + [2]
        got = found[r.doc_id]
        assert (got.start, got.n_tokens, got.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.write_tokens(none, f"{scratch}/none", path, 2)["tokens"] == 0
    assert token_files.token_checksums(spark, f"{scratch}/none").count() == 0


def test_language_model(docs, none):
    scored = by_id(gated_lm.score_texts(docs, docs.where("doc_id % 5 != 0")))
    tokens = lambda text: [w.lower() for w in words(text)] + [None]
    rows = docs.collect()
    counts = collections.Counter(w for r in rows if r.doc_id % 5 for w in tokens(r.text))
    total = sum(counts.values()) + len(counts) + 1
    for r in rows:
        w, got = tokens(r.text), scored[r.doc_id]
        assert (got.n_tokens, got.n_known) == (len(w), sum(counts[x] > 0 for x in w))
        assert got.base_score == pytest.approx(sum(math.log10((counts[x] + 1) / total) for x in w))
        assert got.score < 0
    assert {r.score for r in gated_lm.score_texts(docs, none).collect()} != set()


def test_language_model_keeps_columns_named_like_its_own(docs):
    rows = docs.selectExpr("text", "doc_id AS _row", "'x' AS _known", "n_words AS column0")
    scored = gated_lm.score_texts(rows, rows)
    assert scored.columns == ["_row", "_known", "column0", *gated_lm.SCORES]
    assert sorted(r._row for r in scored.collect()) == sorted(r.doc_id for r in docs.collect())


def test_mean_weights_do_not_depend_on_the_teams():
    rows = [(n, np.random.default_rng(n).normal(size=50).astype(np.float32)) for n in (1, 5, 20, 300)]
    table = lambda rows: pa.table({"part": [3] * len(rows), "n": [n for n, _ in rows], "weights": [w.tobytes() for _, w in rows]})
    teams = pa.concat_tables([gated_lm.mean_weights(table(rows[:1])), gated_lm.mean_weights(table(rows[1:]))])
    found = gated_lm.mean_weights(teams).to_pylist()[0]
    assert (found["part"], found["n"]) == (3, 326)
    expected = sum(n * w for n, w in rows) / 326
    assert np.frombuffer(found["weights"], np.float32) == pytest.approx(expected, abs=1e-5)


def test_network_learns_from_texts_after_a_very_long_one(spark):
    """Made-up texts: one of over a million words, then short ones with an order of their own."""
    texts = ["one two three four " * 260_000] + ["up down " * 50] * 300
    rows = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA).coalesce(1)
    scored = gated_lm.score_texts(rows.where("doc_id > 299"), rows).first()
    assert scored.score > scored.base_score / 2


def test_network_probabilities_sum_to_one():
    places = np.arange(2000)
    vocab = gated_lm.Vocabulary(places, 3000 - places, places, 5_000_000, 9000)
    model = gated_lm.GatedModel(vocab)
    model.learn(np.random.default_rng(1).integers(0, gated_lm.SHARED + 1, 20_000))
    state = np.random.default_rng(2).normal(size=(1, gated_lm.HIDDEN)).astype(np.float32)
    each = model.log_probs(np.repeat(state, gated_lm.SHARED + 1, 0), np.arange(gated_lm.SHARED + 1))
    assert np.exp(each).sum() == pytest.approx(1, abs=1e-3)


def test_network_gradient_is_the_slope_of_its_scores():
    places = np.arange(2000)
    model = gated_lm.GatedModel(gated_lm.Vocabulary(places, 3000 - places, places, 5_000_000, 9000))
    words = np.random.default_rng(3).integers(0, gated_lm.SHARED + 1, (12, 40))
    before = np.vstack([np.zeros((1, 40), int), words[:-1]])
    gradient, state = model.gradient(before, words, np.zeros((gated_lm.HIDDEN, 40), np.float32))
    assert state.shape == (gated_lm.HIDDEN, 40)

    def loss() -> float:
        return -model.score(words.T.ravel(), np.arange(0, words.size + 1, 12)).sum() / words.size

    for name, slope in gradient.items():
        steepness, start, found = np.linalg.norm(slope), model.p[name], []
        for step in (0.05, -0.05):
            model.p[name] = start + np.float32(step) * slope / steepness
            found.append(loss())
        model.p[name] = start
        assert (found[0] - found[1]) / 0.1 == pytest.approx(steepness, rel=0.02), name


def test_unigram_counts_equal_the_library(docs, none):
    from tokenizers import models

    scores = unigram_counts.piece_scores(tokenizer_file(PIECE_TOKENIZER))
    library = models.Unigram([("<unk>", -1e3), *scores.items()], 0, False)
    found = by_id(unigram_counts.count_tokens(docs, scores))
    for r in docs.collect():
        if (r.text or "").isascii():
            assert found[r.doc_id].n_tokens == sum(len(library.tokenize("▁" + w.decode())) for w in words(r.text))
    assert unigram_counts.count_tokens(none, scores).count() == 0


def test_near_duplicates_equal_brute_force(spark, docs, none):
    base = prose(7, 300).split()
    near = [(100 + i, " ".join(w if j % 97 != i else "new" for j, w in enumerate(base)), "", 0) for i in range(30)]
    rows = docs.union(spark.createDataFrame(near, SCHEMA))
    texts = {r.doc_id: [w.lower() for w in words(r.text)] for r in rows.collect()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set() for i, w in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = by_id(shingle_join.near_duplicates(rows))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert shingle_join.near_duplicates(none).count() == 0


def test_repeated_keys_link_with_every_version(spark):
    """Made-up texts: key 5 has two versions, one near a text of key 2, the other near one of key 3; key 7 has two equal rows."""
    one, two = prose(1, 200), prose(2, 200)
    rows = [(5, one), (5, two), (3, two + " more"), (2, one + " more"), (7, prose(3, 90)), (7, prose(3, 90)), (None, one), (None, one)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = shingle_join.near_duplicates(table).where("doc_id IS NOT NULL").collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(2, 2), (3, 2), (5, 2), (7, 7)}
    kept = shingle_join.keep_one_of_each_group(table).collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 0, 2, 7]


def test_near_copies_are_compared_once_each(spark, monkeypatch):
    """Made-up groups of 300 and 1,200 near copies: the comparisons grow with the group, not with its square."""
    shipped = []
    whole = shingle_join._compared

    def counting(visits, *rest):
        shipped.append(visits.count())
        return whole(visits, *rest)

    monkeypatch.setattr(shingle_join, "_compared", counting)
    base = prose(9, 250).split()
    for n in (300, 1_200):
        copies = [(i, " ".join([*base[: i % 240], f"w{i}", *base[i % 240 :]])) for i in range(n)]
        found = shingle_join.near_duplicates(spark.createDataFrame(copies, "doc_id long, text string"))
        assert {r.component_id for r in found.collect()} == {0}
    assert sum(shipped[:2]) <= 1.5 * 300 and sum(shipped[2:]) <= 1.5 * 1_200


def test_leaks_are_found_also_when_paraphrased(spark, docs, none):
    items = [(i, prose(500 + i, 30)) for i in range(6)] + [(9, None), (10, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    changed = " ".join(w for i, w in enumerate(items[1][1].split()) if i % 7)
    more = [(200, prose(1, 90) + " " + items[0][1] + " " + prose(2, 90), "", 0), (201, prose(3, 50) + " " + changed, "", 0)]
    rows = docs.union(spark.createDataFrame(more, SCHEMA))
    assert {(r.doc_id, r.item_id) for r in latent_leaks.find_leaks(rows, benchmark).collect()} == {(200, 0), (201, 1)}
    assert latent_leaks.remove_leaks(rows, benchmark).count() == docs.count()
    assert latent_leaks.find_leaks(none, benchmark).count() == 0
    assert latent_leaks.find_leaks(docs, benchmark.where("false")).count() == 0


def common_words(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, by the textbook table."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b):
            before, row[j + 1] = row[j + 1], before + 1 if x == y else max(row[j + 1], row[j])
    return row[-1]


def test_paraphrases_are_found_like_by_brute_force(spark, monkeypatch):
    """Made-up items, each in one made-up text with every fifth word replaced, two words swapped or one left out."""
    items = [prose(700 + i, 24 + 2 * i) for i in range(12)]
    texts = [prose(i, 70) for i in range(60)]
    for i, item in enumerate(items):
        own = item.split()
        own = [[f"new{k}" if k % 5 == 2 else w for k, w in enumerate(own)], own[:6] + own[7:], own[1::-1] + own[2:]][i % 3]
        texts[i] = f"{prose(800 + i, 30)} {' '.join(own)} {prose(900 + i, 30)}"
    plain = lambda text: [w.strip(".").lower() for w in text.split()]
    expected = {
        (t, i) for t, text in enumerate(texts) for i, item in enumerate(items)
        if common_words(plain(text), plain(item)) >= 0.6 * len(plain(item))
    }
    rows = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.cosine for r in latent_leaks.find_leaks(rows, benchmark).collect()}
    assert expected >= {(i, i) for i in range(12)} and found.keys() <= expected
    assert len(found) >= 0.9 * len(expected)
    monkeypatch.setattr(latent_leaks, "PIECES", 5)
    again = {(r.doc_id, r.item_id): r.cosine for r in latent_leaks.find_leaks(rows, benchmark).collect()}
    assert again == pytest.approx(found, abs=1e-5)


def test_long_items_are_found(spark):
    """Made-up items of 300 and 500 rare words in made-up texts; a text with a single piece of one isn't a leak."""
    items = [(i, " ".join(f"item{i}word{k}" for k in range(n))) for i, n in enumerate((300, 500, 300))]
    part = " ".join(items[2][1].split()[100:160])
    texts = [prose(i, 60) for i in range(400)]
    texts += [f"{prose(50 + i, 200)} {x} {prose(60 + i, 200)}" for i, x in enumerate([items[0][1], items[1][1], part])]
    rows = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)
    found = latent_leaks.find_leaks(rows, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.overlap) for r in found} == {(400, 0, 1.0), (401, 1, 1.0)}


def test_archives_round_trip(spark, scratch):
    warc.register(spark)
    pages = [(3, "http://a.example/ü x", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b.example", None), (5, "u", ""), (4, "v", "z" * 9000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.records_of_pages(table).write.format("warc").mode("append").save(scratch)
    records = spark.read.format("warc").load(scratch)
    found = {r.record_id: r for r in records.collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        "<urn:page:1>": ("response", None),
        "<urn:page:2>": ("response", None),
        "<urn:page:3>": ("revisit", "<urn:page:1>"),
        "<urn:page:4>": ("response", None),
        "<urn:page:5>": ("revisit", "<urn:page:2>"),
    }
    assert bytes(found["<urn:page:1>"].payload).decode() == "<p>é</p>" and found["<urn:page:3>"].payload_length == 9
    assert found["<urn:page:1>"].payload_digest == warc.payload_digest("<p>é</p>".encode())
    assert records.where("record_type = 'revisit' AND record_id = '<urn:page:5>'").count() == 1


@pytest.fixture
def archive(spark, scratch):
    """An archive of three made-up pages and the path of its only file."""
    warc.register(spark)
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", f"<p>{prose(i, 3_000)}</p>") for i in range(3)], "page_id long, url string, html string")
    warc.records_of_pages(pages).coalesce(1).write.format("warc").mode("append").save(scratch)
    return scratch, glob.glob(f"{scratch}/*.warc.gz")[0]


def test_damaged_payloads_are_errors_when_payloads_are_read(spark, archive):
    folder, path = archive
    data = gzip.decompress(open(path, "rb").read())
    at = data.index(b"<p>") + 500
    with open(path, "wb") as file:
        file.write(warc.compressed(data[:at] + b"?" + data[at + 1 : data.index(b"WARC/1.1", at)]))
    headers = spark.read.format("warc").schema("record_id string, payload_length long")
    assert headers.load(folder).count() == 1
    for reader in (headers.option("verify", "true"), spark.read.format("warc")):
        with pytest.raises(Exception, match="differs from its header"):
            reader.load(folder).collect()


def test_archives_of_other_writers_can_be_read(spark, archive):
    folder, path = archive
    data = open(path, "rb").read()
    records = [b"WARC/1.1" + r for r in gzip.decompress(data).split(b"WARC/1.1")[1:]]
    with open(f"{folder}/plain.warc", "wb") as file:
        file.write(b"".join(records))
    with open(f"{folder}/other.warc.gz", "wb") as file:
        file.write(b"".join(gzip.compress(r) for r in records))
    found = spark.read.format("warc").load(folder).drop("date").distinct()
    assert spark.read.format("warc").load(folder).count() == 9 and found.count() == 3
    assert spark.read.format("warc").load(folder).where("record_id = '<urn:page:2>'").count() == 3


def test_selecting_headers_passes_over_payloads(archive):
    """Less than half of the file is read when only the last record is wanted."""
    _, path = archive
    with open(path, "rb") as file:
        read = []
        whole = warc.Member.readinto
        counted = type("Counted", (warc.Member,), {"readinto": lambda self, b: read.append(n := whole(self, b)) or n})
        member = counted(file)
        with io.BufferedReader(member, 512) as record:
            warc.read_record(record, {"record_id": {"none"}}, True)
            member.leave()
        assert file.tell() == member.end and sum(read) <= 1024


def test_learned_costs_do_not_depend_on_the_number_of_tasks(spark):
    rows = spark.createDataFrame([("ab"[i % 2], prose(i, 60)) for i in range(200)], "lang string, text string")
    few, many = (language_ppm.learn_languages(rows.repartition(parts)) for parts in (2, 60))
    assert all(np.array_equal(x, y) for x, y in zip(few.costs, many.costs, strict=True))
