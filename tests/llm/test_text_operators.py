"""Operators on texts against plain-Python statements of the same results.

All texts, credentials and personal data here are made up for the tests.
"""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopstream.llm import (bpe, language_id, line_dedup, ngram_join, packing, passage_dedup, pii, secret_scan, spans,
                            tokenizer)

SCHEMA = "doc_id long, text string, words string, id int"  # the last two clash with names used inside
WORDS = "the of and river stone cloud green bright window over under seven naïve café 東京 running".split()


def prose(seed, count):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(40)) for _ in range(count))


LONG = prose(0, 6000)
TEXTS = [prose(1, 80), prose(1, 80), prose(1, 78) + " other end", prose(2, 60) + "\n" + prose(3, 70), "x\n" + prose(3, 70) + "\ny",
         LONG, LONG + " more", "", None, "  \n ", "one", "é😀\t<|endoftext|> it's", "12 34", prose(4, 3)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "w", 1) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "w", 1), (None, TEXTS[0], None, None), (None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_ids_are_those_of_the_tokenizers_library(docs):
    file = tokenizer.default_file()
    plain = Tokenizer.from_file(file)
    encoded = bpe.encode(docs, file)
    for row in encoded.collect():
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == plain.encode(row["text"] or "", add_special_tokens=False).ids
    for row in bpe.decode(encoded, file).collect():
        assert row["decoded_text"] == (row["text"] or "")
    assert bpe.encode(docs.limit(0), file).count() == 0


def test_packed_pieces_cover_every_document_once(docs):
    pieces = packing.pack(docs, tokenizer.default_file(), window=64).collect()
    filled = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0) and len(p["token_ids"]) == 4 * p["length"]
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert all(n == 64 or n & (n - 1) == 0 for n in filled.values())
    sizes = bpe.encode(docs, tokenizer.default_file()).select(F.sum(F.length("token_ids") / 4 + 1)).first()[0]
    assert sum(filled.values()) == sizes
    assert packing.pack(docs.limit(0), tokenizer.default_file()).count() == 0


def test_pieces_join_to_the_ids_of_their_documents(docs):
    file = tokenizer.default_file()
    plain = Tokenizer.from_file(file)
    expected = {r["doc_id"]: plain.encode(r["text"] or "", add_special_tokens=False).ids + [0] for r in docs.collect() if r["doc_id"] is not None}
    unique = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    joined = {}
    for p in sorted(packing.pack(unique, file, window=64).collect(), key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] == len(joined.setdefault(p["doc_id"], [])) and p["doc_tokens"] == len(expected[p["doc_id"]])
        joined[p["doc_id"]] += np.frombuffer(p["token_ids"], "<u4").tolist()
    assert joined == expected


def test_fitted_counts_use_what_is_there():
    histogram = np.zeros(65, np.int64)
    histogram[[10, 54, 20, 24, 64]] = [100, 90, 40, 20, 7]
    plan = packing.plan_windows(histogram, 64)
    assert plan["loose"][64] == 7 and plan["loose"][10] >= 85 and plan["loose"][54] >= 85
    assert (plan["loose"] <= histogram).all()


def test_languages_of_whole_and_mixed_texts(spark):
    english, german = "the house and the garden with this water ", "das Haus und der Garten mit diesem Wasser "
    model = language_id.train(spark.createDataFrame([(english * 3, "en"), (german * 3, "de"), (None, "en"), ("x", None)], "text string, lang string"))
    rows = [(english,), (german,), (english * 3 + german * 3,), ("12 34",), ("",), (None,), ("Ωμέγα",)]
    found = language_id.identify(spark.createDataFrame(rows, "text string"), model).collect()
    assert [r["lang_pred"] for r in found[:2]] == ["en", "de"]
    assert [s["lang"] for s in found[2]["lang_spans"]] == ["en", "de"]
    assert [(r["lang_pred"], r["lang_score"]) for r in found[3:6]] == [("und", 0.0)] * 3
    assert 0 <= found[6]["lang_score"] <= 0.5
    empty = language_id.train(spark.createDataFrame([], "text string, lang string"))
    assert {r["lang_pred"] for r in language_id.identify(spark.createDataFrame(rows, "text string"), empty).collect()} == {"und"}


def test_two_languages_win_over_a_third_that_is_best_overall():
    scores = np.array([[15.0, -40.0, 0.0], [-40.0, 15.0, 0.0]])
    assert language_id.label_words(scores, np.array([0, 2]), 20.0)[0].tolist() == [0, 1]


def test_word_labels_are_the_best_of_all():
    chosen = np.random.default_rng(8)
    for words in [1, 2, 3, 5, 6] * 12:
        scores = chosen.normal(0, 10, (words, 3))
        value = lambda path: scores[np.arange(words), path].sum() - 12.0 * np.count_nonzero(np.diff(path))
        best = max(value(np.array(path)) for path in itertools.product(range(3), repeat=words))
        assert value(language_id.label_words(scores, np.array([0, words]), 12.0)[0]) == pytest.approx(best)


def grams(text, n=5):
    words = re.findall(r"[^\t-\r ]+", text or "")
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def classes(sets, similarity=0.8):
    """Links of each set and the first member of its component, by comparing all pairs."""
    linked = [[i != j and len(a & b) >= similarity * len(a | b) > 0 for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    root = list(range(len(sets)))
    for _ in sets:
        root = [min([root[i], *(root[j] for j in range(len(sets)) if linked[i][j])]) for i in range(len(sets))]
    return [sum(row) for row in linked], root


def test_documents_link_like_all_pairs(docs, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 2)  # several blocks in a group
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    links, root = classes([grams(t) for _, t in rows])
    known = lambda i: [rows[j][0] for j in range(len(rows)) if root[j] == root[i] and rows[j][0] is not None]
    expected = sorted(((rows[i][0], min(known(i), default=None), links[i]) for i in range(len(rows))), key=str)
    assert rows_of(ngram_join.link_documents(docs), "doc_id", "class_id", "n_links") == expected
    assert ngram_join.link_documents(docs.limit(0)).count() == 0


def test_bands_reach_the_recall():
    bands, rows = ngram_join.choose_bands(0.8, 0.995)
    assert bands * rows <= 128 and 1 - (1 - 0.8**rows)**bands >= 0.995


def test_one_of_similar_lines_stays(spark):
    line = prose(9, 40)
    texts = [(1, f"{line}\nshort\n\nown one"), (2, f"{line[:-1]}!\nshort\n\nown two 2 2 2"), (3, line), (4, ""), (5, None), (5, None)]
    found = line_dedup.deduplicate(spark.createDataFrame(texts, "doc_id long, text string"))
    clean = {r[0]: r[1] for r in found.select("doc_id", line_dedup.without_dropped().alias("text")).collect()}
    assert clean == {1: texts[0][1], 2: "\nown two 2 2 2", 3: "", 4: "", 5: None}
    assert line_dedup.deduplicate(found.limit(0)).count() == 0


@pytest.mark.parametrize("one_band", [False, True])
def test_dropped_lines_like_all_pairs(spark, monkeypatch, one_band):
    if one_band:  # every line shares a band with all others, most of which aren't like its first or last
        monkeypatch.setattr(line_dedup, "band_values", lambda lines: lines.withColumn("bands", F.array(F.lit(1).cast("long"))))
        monkeypatch.setattr(line_dedup, "BLOCK_LINES", 8)
    chosen = random.Random(12)
    kinds = [prose(i, 12) for i in range(300, 330)]
    vary = lambda line: line if chosen.random() < 0.4 else line + chosen.choice(["!", "?", " x"])
    texts = ["\n".join(vary(chosen.choice(kinds)) for _ in range(6)) for _ in range(25)]
    at = [(i, k) for i, text in enumerate(texts) for k in range(len(text.split("\n")))]
    lines = [texts[i].split("\n")[k] for i, k in at]
    sets = [{line[j:j + 8] for j in range(len(line) - 7)} for line in lines]
    _, root = classes(sets)
    expected = {i: [k for (j, k), r, own in zip(at, root, range(len(at))) if j == i and r != own] for i in range(len(texts))}
    found = line_dedup.deduplicate(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["dropped_lines"] for r in found} == expected


def test_lines_of_a_bucket_are_compared_without_python(spark, capsys):
    line = prose(13, 12)
    texts = spark.createDataFrame([(1, line), (2, line + "!"), (3, line + "?"), (4, prose(14, 12))], "line_hash long, line string")
    members = texts.select(F.lit(7).alias("band"), "line_hash")
    groups = spark.createDataFrame([(1, 1), (2, 1)], "id long, component long")
    found = line_dedup.remaining_links(members, groups, texts, 0.8)
    found.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Arrow" not in plan and "Python" not in plan
    assert [tuple(r) for r in found.collect()] == [(3, 1)]


def test_suffixes_are_chosen_like_one_by_one():
    words = np.random.default_rng(4).integers(0, 9, 400).astype(np.uint64)  # few different words: many equal runs
    first = np.array([0, 3, 180, 400])
    last = np.repeat(first[1:], np.diff(first))
    order = passage_dedup.hash_ranges(words, np.arange(400), np.minimum(np.arange(400) + passage_dedup.CHOOSING, last))
    starts, chosen = passage_dedup.choose_suffixes(words, first, 50)
    assert starts.tolist() == [i for i in range(400) if i + 50 <= last[i]]
    assert chosen.tolist() == [min(range(i, i + passage_dedup.SPREAD), key=lambda k: (order[k], k)) for i in starts]


def test_short_lines_that_differ_near_the_end_are_found(spark):
    ends = [("Posted by admin on %d March 2024 at 10:31", "Posted by admin on %d March 2024 at 10:32"),
            ("Number of comments on article %d: 5", "Number of comments on article %d: 7")]
    kinds = [(a % i, b % i) for i in range(10, 40) for a, b in ends]
    pairs = spark.createDataFrame([(i, *pair) for i, pair in enumerate(kinds)], "i int, a string, b string")
    bands = [line_dedup.band_values(pairs.select("i", F.col(c).alias("line"))).select("i", F.col("bands").alias(c)).collect() for c in "ab"]
    met = [bool(set(x["a"]) & set(y["b"])) for x, y in zip(*map(sorted, bands))]
    assert np.mean(met) > 0.9


def test_repeated_passages_like_all_windows(docs):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    holders = {}
    for i, (_, text) in enumerate(rows):
        words = re.findall(r"[^\t-\r ]+", text or "")
        for k in range(len(words) - 49):
            holders.setdefault(tuple(words[k:k + 50]), set()).add(i)
    expected = set()
    for i, (key, text) in enumerate(rows):
        at = [m.span() for m in re.finditer(r"[^\t-\r ]+", text or "")]
        words = [text[a:b] for a, b in at]
        for k in range(len(words) - 49):
            if len(holders[tuple(words[k:k + 50])]) > 1:
                expected |= {(key, c) for c in range(at[k][0], at[k + 49][1])}
    found = passage_dedup.repeated_passages(docs).collect()
    assert {(r["doc_id"], c) for r in found for c in range(r["start"], r["end"])} == expected
    assert passage_dedup.repeated_passages(docs.limit(0)).count() == 0


def test_copies_of_a_text_give_its_suffixes_once(spark, monkeypatch):
    tables, stored = {}, passage_dedup.stored
    monkeypatch.setattr(passage_dedup, "stored", lambda df, label: tables.setdefault(label, stored(df, label)))
    text = prose(7, 120)
    rows = [(i, text) for i in range(40)] + [(99, text + " and its own end")]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert rows_of(found, "doc_id", "start", "end") == sorted([(i, 0, len(text)) for i in range(40)] + [(99, 0, len(text))], key=str)
    suffixes = tables["passage-suffixes"]
    assert suffixes.count() == suffixes.select("text_hash", "suffix").distinct().count() > 0


def pieces(seed, parts, count=300):
    chosen = random.Random(seed)
    return ["".join(chosen.choice(parts) for _ in range(chosen.randrange(25))) for _ in range(count)] + ["", None]


def listed(found):
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def compare_spans(df, column, kinds, texts, plain):
    base = F.filter(column, lambda s: s["kind"].isin(kinds))
    got = {r[0]: r[1] for r in df.select("doc_id", spans.listed(base)).collect()}
    assert got == {i: listed(plain(t or "")) for i, t in enumerate(texts)}


def test_secrets_of_known_shape(spark):
    texts = pieces(5, ["token", "=", ":", '"', "'", " ", "Secret", "API_KEY", "abc", "0123456789abcdef", "AKIA", "ABCDEF0123456789", "é😀", "\n"])

    def plain(t):
        assign = re.finditer(r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", t)
        return [(m.start(), 0, m.end(), "assign") for m in assign if len(m[2]) > 5] \
            + [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) > 19] \
            + [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", t) if len(m[0]) > 23]

    found = secret_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    compare_spans(found, "secrets", ["assign", "access", "hex"], texts, plain)


def test_random_strings_stand_out(spark):
    chosen = random.Random(3)
    keys = ["".join(chosen.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(40)) for _ in range(60)]
    names = [f"release_notes_for_version_{i}_of_the_tool" for i in range(60)]
    scores = spark.createDataFrame([(x,) for x in keys + names], "s string").select(secret_scan.randomness(F.col("s"))).collect()
    assert np.mean([r[0] > 0.05 for r in scores[:60]]) > 0.8 and max(r[0] for r in scores[60:]) < 0.05


def test_personal_data_spans_and_clean_text(spark):
    texts = pieces(3, ["a", "b.c", "@", "1", "23", "255.", "4111 1111 1111 1111", "-", " ", "+", "(", ")", ".", "_x", "é😀", "10.0.0.1", "12345678901"])

    def luhn(value):
        digits = [int(c) for c in value if c.isdigit()][::-1]
        return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0

    def plain(t):
        size = lambda m: sum(c.isdigit() for c in m[0])
        return [(m.start(), 0, m.end(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t)] \
            + [(m.start(), 1, m.end(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", t) if max(map(int, m[0].split("."))) < 256] \
            + [(m.start(), 2, m.end(), "card") for m in re.finditer(r"[0-9]([ -]?[0-9])+", t) if 14 <= size(m) <= 19 and luhn(m[0])] \
            + [(m.start(), 3, m.end(), "phone") for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", t) if 10 <= size(m) <= 15]

    found = pii.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    compare_spans(found, "private", pii.KINDS, texts, plain)
    clean = pii.sanitise(spark.createDataFrame([("é write to a.b@c.org or 10.0.0.1.",), (None,)], "text string")).collect()
    assert [r["text"] for r in clean] == ["é write to <email> or <ip>.", None]


def test_words_that_reveal_an_identifier_go(spark):
    around = [f"{prose(i, 12)} captain bluebeard77 reads x@y.org and {prose(i + 50, 12)}" for i in range(12)]
    found = pii.sanitise(spark.createDataFrame([(t,) for t in around + [prose(i + 100, 30) for i in range(40)]], "text string"))
    first = found.collect()[0]
    assert "bluebeard77" not in first["text"] and "<email>" in first["text"]


def test_two_independent_texts_are_enough_to_reveal(spark):
    others = [prose(i + 200, 60) for i in range(400)]
    far = [f"Bluebeard {prose(i, 100)} mail x@y.org {prose(i + 50, 9)}" for i in range(2)]
    copy = f"{prose(60, 100)} greybeard mail z@y.org {prose(61, 9)}"
    near = [copy, copy + " end", copy + " other end", "new " + copy]  # one text in four versions proves nothing
    once = [f"{prose(70, 40)} redbeard mail v@y.org {prose(71, 9)}"]
    found = pii.sanitise(spark.createDataFrame([(t,) for t in far + near + near + once + others], "text string")).collect()
    assert [r["text"] for r in found[:2]] == [t.replace("Bluebeard", "").replace("x@y.org", "<email>") for t in far]
    assert [r["text"] for r in found[2:]] == [t.replace("z@y.org", "<email>").replace("v@y.org", "<email>") for t in near + near + once + others]


def test_each_identifier_of_the_same_texts_is_judged(spark):
    def mention(address, i, alike):  # mentions with the same surroundings count as one
        return f"correspondence department {address} answers throughout weekdays" if alike else f"{prose(i, 9)} {address} {prose(i + 50, 9)}"

    both = [f"{prose(i + 300, 30)} {mention('zed@y.org', i, i < 3)} {prose(i + 400, 30)} {mention('abe@y.org', i + 20, i > 1)}" for i in range(6)]
    both[:2] = [f"Bluebeard {t}" for t in both[:2]]  # independent for abe@y.org only, which is rarer on the whole
    others = [prose(i + 500, 60) for i in range(800)]
    found = pii.sanitise(spark.createDataFrame([(t,) for t in both + others], "text string")).collect()
    assert not any("Bluebeard" in r["text"] for r in found)
