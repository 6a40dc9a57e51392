"""The text operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogline.llm import (decontamination, exact_dedup, line_dedup, near_dedup, personal_data, pieces, quality,
                          revisits, token_counts, toxicity)
from smogline.llm.components import components

DOCS = "doc_id bigint, text string, source string, kept string"
#: Null and empty texts, a repeated row, rows without ids, and a column whose name the operators also use.
ODD = [(1, "a b\tc", "s", "x"), (2, "abc", "s", "x"), (2, "abc", "s", "x"), (3, None, "s", "x"), (4, " \n", None, "x"),
       (None, "ab c", None, None), (5, "ü" * 9000 + " end", "t", "x"), (6, "ü" * 9000 + "end", "t", "x"), (7, "▁ <|endoftext|>", "t", "x")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    return tuple(spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies(odd, weak):
    def key(block, seed):
        return F.struct(F.length(block)) if weak and seed == 0 else exact_dedup.block_key(block, seed)

    rows = exact_dedup.exact_copies(odd, size=1000, key=key).collect()
    plain = lambda t: re.sub(r"[ \t-\r]", "", t or "")
    groups = {}
    for doc_id, text, *_ in ODD:
        groups.setdefault(hashlib.sha256(plain(text).encode()).hexdigest(), []).append((-len(text or ""), doc_id is None, doc_id))
    assert len(rows) == len(ODD)
    assert sum(r.kept for r in rows) == len(groups)
    for r in rows:
        assert (r.keep_id, r.group_size) == (min(groups[r.text_sha256])[2], len(groups[r.text_sha256]))


def test_boilerplate_goes_and_copies_stay(spark):
    rows = [(i, f"menu\nown line {i}\n", "a", "") for i in range(40)] + [(100 + i, "copied page\nmenu", "a", "") for i in range(40)]
    rows += [(200, None, "a", ""), (201, "menu", None, ""), (202, "menu", "b", "")]
    out = {r.doc_id: r for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert out[3].text == "own line 3\n" and out[3].lines_dropped == 1
    assert out[100].text == "copied page"
    assert out[200].text is None and out[201].text == out[202].text == "menu"


def test_lines_on_few_of_many_pages_go(spark):
    # Made-up site of 300 pages with lines on 2, 3 and 5 % of them, and one on a single page in a hundred.
    rng = random.Random(9)
    on = {"all rights kept": 6, "read more here": 9, "sign up today": 15, "a common saying": 3}
    rows = [(i, "\n".join([words(rng, 20), *(line for line, n in on.items() if i < n)]), "a", "") for i in range(300)]
    out = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(out[i] == text.split("\n")[0] + "\na common saying" * (i < 3) for i, text, *_ in rows)


def test_the_share_of_pages_decides_on_a_site_of_500(spark):
    # Made-up site; one line stands on 6 pages, more than one in a hundred, the other on 5.
    rng = random.Random(4)
    rows = [(i, words(rng, 20) + "\nsix pages" * (i < 6) + "\nfive pages" * (i < 5), "a", "") for i in range(500)]
    out = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(out[i] == text.replace("\nsix pages", "") for i, text, *_ in rows)


def test_lines_of_near_copies_stay(spark):
    # Made-up pages: thirty copies of one text that differ in a word, among pages of their own.
    rng = random.Random(8)
    lines = [words(rng, 30) for _ in range(4)]
    rows = [(i, "\n".join([*lines, f"{words(rng, 8)} number{i}"]), "a", "") for i in range(30)]
    rows += [(100 + i, f"menu of the site\n{words(rng, 40)}", "a", "") for i in range(60)]
    out = {r.doc_id: r for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(out[i].text == text for i, text, *_ in rows[:30])
    assert all(out[100 + i].lines_dropped == 1 for i in range(60))


def test_token_counts_equal_the_tokenizer(odd):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER))
    got = sorted(r.n_tokens for r in token_counts.count_tokens(odd).collect())
    assert got == sorted(len(exact.encode(t or "", add_special_tokens=False)) for _, t, *_ in ODD)


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    from sentencepiece import SentencePieceProcessor

    exact = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    rng = random.Random(5)
    texts = ["", None, " ", "x" * 3000, *("".join(rng.choice("abc the  \n.é漢𓀀ing") for _ in range(60)) for _ in range(200))]
    rows = pieces.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        assert r.pieces == exact.encode(texts[r.doc_id] or "") and r.decoded == (texts[r.doc_id] or "")


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    items, a, b = rng.integers(0, 2**32, 60, dtype=np.uint64), rng.random(60) * 3, rng.random(60) * 3
    s = near_dedup.dart_minhash(np.tile(items, 2), np.append(a, b), np.repeat([0, 1], 60), 2, 4096)
    assert abs((s[0] == s[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [words(rng, 80) for _ in range(12)]
    for t in texts[:4]:
        for _ in range(6):
            w = t.split()
            w[rng.randrange(len(w))] = "new"
            texts.append(" ".join(w))
    # A line said thirty times isn't a near copy of the same line said once or ten times.
    texts += [texts[0], None, "", "one two", "One two", *(" ".join([texts[5][:50]] * n) for n in (1, 10, 30, 31))]
    sets = [Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if (w := (t or "").lower().split()) else Counter() for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a == sets[j] or (a & sets[j]).total() >= 0.8 * (a | sets[j]).total():
                root = [root[j] if r == root[i] else r for r in root]
    want = {i: min(j for j in range(len(root)) if root[j] == root[i]) for i in range(len(root))}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_dedup.near_copies(docs).collect()} == want
    assert near_dedup.drop_near_copies(docs).count() == len(set(want.values()))


def test_near_copies_that_meet_only_among_many_others(spark):
    # One bucket of sets that share a long passage; only two are similar, and neither is central.
    base = list(range(1000))
    sets = {i: base[:860] + list(range(2000 + 140 * i, 2140 + 140 * i)) for i in range(60)}
    sets[3], sets[7] = base[:900] + list(range(50_000, 50_100)), base[:900] + list(range(60_000, 60_100))
    shingles = spark.createDataFrame(list(sets.items()), "row long, shingles array<int>")
    members = spark.createDataFrame([(7, i) for i in sets], "bucket long, row long")
    found, links = near_dedup.groups(members, shingles, 0.8)
    assert {(r.a, r.b) for r in links.collect()} == {(3, 7)}
    assert {r.node: r.root for r in found.collect()} == {7: 3}


def test_a_bucket_of_thousands_with_one_common_passage(spark):
    # Made-up sets that share 85 of 100 elements, too few for a pair; the last fifty are near copies of the first fifty.
    sets = [(i, [*range(85), *range(1000 + 15 * i, 1015 + 15 * i)]) for i in range(3000)]
    sets += [(3000 + i, [*sets[i][1][:99], 100 + i]) for i in range(50)]
    shingles = spark.createDataFrame(sets, "row long, shingles array<int>")
    members = shingles.selectExpr("7L AS bucket", "row", "row AS root")
    pairs = near_dedup.uncompared(members, shingles, 0.8)
    assert {(r.a, r.b) for r in pairs.collect()} == {(i, 3000 + i) for i in range(50)}


def test_rows_are_picked_by_number(spark):
    numbers = [0, 1, 7, 8, 9, 32767, 32768, 32769, 2**33, 2**33 + 5, 2**40 + 32768]
    table = spark.createDataFrame([(n + i, f"{n + i}") for n in numbers for i in (0, 100)], "row long, name string")
    picked = near_dedup.among(table, spark.createDataFrame([(n,) for n in numbers + [8, 50]], "row long"))
    assert sorted(picked.collect()) == [(n, f"{n}") for n in numbers]


def test_texts_without_a_partner_are_left_out_where_they_lie(spark, monkeypatch):
    # Made-up texts, two of them near copies. No table counts as small, as in a large corpus.
    rng, plans, store = random.Random(6), {}, near_dedup.stored
    texts = [words(rng, 60) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[9] + " more"])), "doc_id long, text string")

    def seen(df, name):
        plans.setdefault(name, df._jdf.queryExecution().executedPlan().toString())
        return store(df, name)

    monkeypatch.setattr(near_dedup, "stored", seen)
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert {r.doc_id for r in near_dedup.near_copies(docs).collect() if r.class_id != r.doc_id} == {40}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    assert "Exchange hashpartitioning(row" not in plans["shingles"] + plans["buckets"]


def test_near_copies_keep_ids_of_text(spark):
    docs = spark.createDataFrame([("a-1", "one two three"), ("b-2", "One two three"), (None, None)], "doc_id string, text string")
    assert {(r.doc_id, r.class_id) for r in near_dedup.near_copies(docs).collect()} == {("a-1", "a-1"), ("b-2", "a-1"), (None, None)}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 20)] + [(30, 31)], "a long, b long")
    assert {r.node: r.root for r in components(links).collect()} == {i: 1 for i in range(2, 21)} | {31: 30}


def test_questions_with_other_values(spark):
    question = "A shop sold 12 apples to Anna for 5 euros and 12 pears to Bob for 7 euros on one day"
    same = question.replace("12", "30").replace("Anna", "Maria")
    mixed = question.replace("12 apples", "30 apples").replace("12 pears", "31 pears")
    docs = spark.createDataFrame([(1, f"Intro. {question} more"), (2, same), (3, None), (4, ""), (5, mixed)], "doc_id long, text string")
    items = spark.createDataFrame([(9, question), (8, None)], "item_id long, text string")
    found = {r.doc_id: r.same_values for r in decontamination.find_questions(docs, items).collect()}
    assert found == {1: True, 2: False}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {3, 4, 5}


def test_questions_in_other_case(spark):
    names = "we know that on most days of the week Anna walks to the old market and there she meets Bob who sells"
    question = f"{names} bread and cheese and also tea so how much must be paid for all of these things together"
    docs = spark.createDataFrame([(1, question.lower()), (2, question.upper()), (3, question.replace("Anna", "Maria"))], "doc_id long, text string")
    items = spark.createDataFrame([(9, question)], "item_id long, text string")
    found = {r.doc_id: (r.coverage, r.same_values) for r in decontamination.find_questions(docs, items).collect()}
    assert found == {1: (1.0, True), 2: (1.0, True), 3: (1.0, False)}


def test_short_questions_and_tables_of_numbers(spark):
    # Made-up texts: a table of numbers, and questions of few words or of numbers only.
    table = " ".join(str(i) for i in range(20_000))
    question = "Add the numbers 3 1 4 1 5 9 2 6 5 3 5 8 and then tell me how many of them are odd please"
    docs = spark.createDataFrame([("a", table), ("b", f"now {question} ok"), ("c", question.replace("5", "7")), ("d", "So who won the cup? We"),
                                  ("e", "- who won"), ("f", "the cup - . who")], "doc_id string, text string")
    items = spark.createDataFrame([(1, question), (2, "Who won the cup?"), (3, "500 501 502 503 504 505"), (4, "- ."), (5, "7 8 9 10 11 13")],
                                  "item_id long, text string")
    found = decontamination.find_questions(docs, items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {("a", 3), ("b", 1), ("c", 1), ("d", 2)}
    assert {r.same_values for r in found.where("doc_id = 'c'").collect()} == {False}


def test_templates_found_equal_brute_force(spark):
    # Made-up questions of plain words, of which documents hold parts of every length.
    rng = random.Random(6)
    items = [words(rng, 30) for _ in range(5)]
    docs = [f"{words(rng, 10)} {' '.join(items[i % 5].split()[:i])} {words(rng, 10)}" for i in range(31)]
    runs = lambda t: {tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)}
    want = {(d, i) for d, text in enumerate(docs) for i, item in enumerate(items) if len(runs(text) & runs(item)) >= 0.8 * len(runs(item))}
    found = decontamination.find_questions(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                                           spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) > 5


def test_quality_on_held_out_documents(labelled):
    docs, labels = labelled
    rows = quality.score_quality(docs, labels).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_toxicity_on_held_out_documents(labelled):
    docs, labels = labelled
    rows = toxicity.score_toxicity(docs, labels).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.toxic_predicted == r.toxic for r in rows) >= 0.93 * len(rows)


def test_a_group_named_only_in_toxic_texts_is_not_toxic():
    # Made-up texts, read into the features that the operator uses.
    texts = [f"muslims are horrible vermin number{i % 7}" for i in range(60)] + [f"christians talked today number{i % 7}" for i in range(60)]
    texts += [f"horrible vermin everywhere number{i % 7}" for i in range(30)] + [f"they talked today number{i % 7}" for i in range(60)]
    labels = np.array([1.0] * 60 + [0.0] * 60 + [1.0] * 30 + [0.0] * 60)
    features = sorted(set().union(*map(toxicity.words_of, texts)))
    weights, bias = toxicity.fit([np.array([features.index(w) for w in toxicity.words_of(t)]) for t in texts], labels, features)
    score = lambda t: 1 / (1 + np.exp(-bias - sum(weights[features.index(w)] for w in toxicity.words_of(t) if w in features)))
    assert score("muslims are horrible vermin") > 0.9
    assert score("muslims talked today") < 0.1
    assert abs(score("muslims talked today") - score("christians talked today")) < 0.05


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a", 9.0), (2, None, 9.0)], "doc_id long, text string, toxic_score double")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        assert sorted(map(tuple, toxicity.drop_toxic(docs, known).collect())) == [(1, "a", 9.0), (2, None, 9.0)]


def test_group_names_do_not_count_as_toxic():
    # Made-up features: an insult, and two groups of which one is mentioned mostly in toxic texts.
    features = ["insult", "muslims", "christians"]
    rows = [np.array(r) for r in [[0, 1]] * 40 + [[0]] * 10 + [[1]] * 5 + [[2]] * 40 + [[]] * 40]
    weights, _ = toxicity.fit(rows, np.array([1.0] * 50 + [0.0] * 85), features)
    assert weights[0] > 2 and abs(weights[1] - weights[2]) < 0.5 and abs(weights[1]) < 0.5


def test_personal_data_rules_and_field():
    # Made-up addresses, numbers and keys.
    key = lambda i: "AKIA" + f"{i:04d}QWERTYUIOPAS"
    texts = [f"word {key(i)} and a.b{i}@mail.example.com then 10.0.0.{i} plain 77{i} words" for i in range(60)]
    weights = personal_data.learn(texts)
    base, every = personal_data.find(f"x@y.org, {key(99)} and 4111 1111 1111 1111 or 300.1.1.1", weights)
    assert base == [("email", 0, 7), ("card", 34, 53)]
    assert ("secret", 9, 29) in every and set(base) <= set(every)
    assert personal_data.find("", weights) == ([], [])


def test_secrets_are_learned_from_assignments():
    # Made-up tokens, none in a format that an issuer publishes.
    token = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    weights = personal_data.learn([f'some words 12 then token = "{token(i)}" and 7{i} more' for i in range(60)])
    for text in (f'x token = "{token(99)}" y', f'x token="{token(99)}" y'):
        start = text.index(token(99))
        assert ("secret", start, start + 40) in personal_data.find(text, weights)[1]


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [(1, "http://www.A.org/x/?utm_source=f", 0, 200, {"ETag": "1", "Content-Type": "t"}, "old"),
            (2, "https://a.org:443/x#top", 10, 200, {"ETag": "2", "Age": "1"}, "new"),
            (3, "a.org/x", 20, 304, {"etag": "2", "age": "5", "Content-Length": "0"}, None),
            (4, "a.org/x", 5_000_000, 304, {"etag": "3"}, None), (5, "a.org/x", -5, 304, None, None), (6, None, 1, 304, {}, None),
            (7, "a.org/x", 5_000_001, 304, {}, None), (8, "a.org/x", 30, 304, {"etag": "W/2"}, None)]
    records = spark.createDataFrame(rows, "record_id long, url string, t long, status int, headers map<string,string>, body string")
    out = {r.record_id: r for r in revisits.resolve_revisits(records.withColumn("captured_at", F.timestamp_seconds("t"))).collect()}
    assert (out[3].outcome, out[3].source_id, out[3].body, out[3].headers) == ("resolved", 2, "new", {"etag": "2", "age": "5"})
    assert [out[i].outcome for i in (1, 4, 5, 6, 7)] == ["response", "changed", "no_response", "incomplete", "resolved"]
    assert out[7].source_id == out[8].source_id == 2


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for out in (exact_dedup.exact_copies(none), line_dedup.drop_boilerplate(none), near_dedup.near_copies(none),
                quality.score_quality(none, labels), toxicity.score_toxicity(none, labels), pieces.encode_texts(none),
                personal_data.find_personal_data(none), token_counts.count_tokens(none),
                decontamination.find_questions(none, none, item_id="doc_id")):
        assert out.isEmpty()
