"""Search operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogline.llm import hard_negatives as hn
from smogline.llm import lexical_search, token_files

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


# Hard negatives ---------------------------------------------------------------------------------


def brute_negatives(rows, is_anchor):
    """All scores at once: ``rows`` are ``id, label, vector`` without odd ones."""
    rows = [(i, label, np.floor(np.array(v, float) * 256).astype(int)) for i, label, v in rows]
    out = []
    for i, label, v in rows:
        if not is_anchor(i):
            continue
        scored = sorted((-int(v @ w), j, other) for j, other, w in rows if j != i)
        for s, j, _ in [x for x in scored if x[2] == label][:5]:
            fit = [(k, -t) for t, k, other in scored if other != label and 30 * -s <= 100 * -t <= 90 * -s]
            out += [(i, j, r + 1, k, -s, t) for r, (k, t) in enumerate(fit[:10])]
    return sorted(out)


SCHEMA = "vec_id bigint, embedding array<float>, label int, anchor_id string, rank int, score int"


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hn, "ANCHORS", 8)  # several passes
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 19))
    rows = [(i, int(i % 4), [float(x) for x in np.float32(centres[i % 3] + rng.normal(size=19) * 0.7)]) for i in range(240)]
    rows += [(300 + i, 1, rows[5][2]) for i in range(4)]  # equal scores
    odd = [(900, None, rows[0][2]), (910, 1, None), (920, 1, [1.0, None]), (930, 1, [float("nan")] * 19),
           (940, 1, [float("inf")] * 19), (None, 1, rows[0][2])]
    table = spark.createDataFrame([(i, v, label, "x", 7, 7) for i, label, v in rows + odd], SCHEMA).repartition(5)
    found = hn.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = brute_negatives(rows, lambda i: i % 10 == 0)
    assert len(expected) > 500
    assert sorted(map(tuple, found.collect())) == expected


def test_hard_negatives_of_nothing(spark):
    table = spark.createDataFrame([(1, [0.5], 1, "x", 7, 7)], SCHEMA)
    assert hn.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hn.hard_negatives(table, F.lit(False)).count() == 0
    assert hn.hard_negatives(table, F.lit(True)).count() == 0


@pytest.mark.parametrize("size", [1, 300, 2**20, 2**40])
def test_table_scores_are_inner_products(size):
    rng = np.random.default_rng(size)
    a, b = rng.integers(-size, size, (7, 21)), rng.integers(-size, size, (40, 21))
    assert (hn.scores(hn.bit_planes(b), hn.subset_sums(a)) == b @ a.T).all()


# Token files ------------------------------------------------------------------------------------


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 5000])
def test_wavelet_matrix_equals_a_plain_array(size):
    ids = np.random.default_rng(size).integers(0, 40, size)
    matrix = token_files.WaveletMatrix.of(ids)
    assert (matrix.access(np.arange(size)) == ids).all()
    assert (matrix.numbers() == ids).all()
    for number in (0, 1, 17, 39, 40, 63, 64, -1):
        assert (matrix.places(number) == np.flatnonzero(ids == number)).all()
        low, high = size // 3, size // 2
        assert matrix.count(number, low, high) == (ids[low:high] == number).sum()
        assert (matrix.places(number, low, high) == low + np.flatnonzero(ids[low:high] == number)).all()


def test_token_files_hold_what_the_library_gives(spark, scratch, monkeypatch):
    from tokenizers import Tokenizer

    texts = ["Hello WORLD's 1234 tests", "a\tb c\x1cd\r\ne", "", None, "<|endoftext|> x <|startoftext|>", "ΣΑΣ e\u0301 \u0301e é", "Éa\xa0ªº²½ µSS\xad ß÷ÿ it's 'Re' n''t-- İi <|x|>",
             "word " * 3000, "x" * 20_000, "same", "same"]
    docs = spark.createDataFrame([(100 - i, t, 5, "x") for i, t in enumerate(texts)] + [(None, "no id", 5, "x"), (100, texts[0], 5, "x")],
                                 "doc_id bigint, text string, start int, tokens string").repartition(3)
    token_files.write_tokens(docs, f"{scratch}/tokens")
    got = sorted(token_files.read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r["start"])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))

    def tokens(text):
        return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()

    assert [r["doc_id"] for r in got] == [None, *range(90, 101), 100]
    assert sorted((r["doc_id"] or 0, bytes(r["tokens"])) for r in got) == sorted((d["doc_id"] or 0, tokens(d["text"])) for d in docs.collect())
    assert [r["start"] for r in got] == [sum(len(x["tokens"]) // 4 for x in got[:i]) for i in range(len(got))]
    crc = token_files.read_tokens(spark, f"{scratch}/tokens").selectExpr("doc_id", "crc32(tokens)").collect()
    assert dict(crc)[91] == zlib.crc32(tokens("same"))


def test_tokens_are_found_without_decoding(spark, scratch, monkeypatch):
    docs = spark.createDataFrame([(i, "the cat " * (i % 4)) for i in range(50)], "doc_id bigint, text string")
    token_files.write_tokens(docs, f"{scratch}/tokens")
    every = token_files.read_tokens(spark, f"{scratch}/tokens").collect()
    expected = [(t, r["doc_id"], n) for r in every for n, t in enumerate(np.frombuffer(r["tokens"], "<u4").tolist())]
    wanted = [2, expected[1][0], 40_000]
    got = token_files.find_tokens(spark, f"{scratch}/tokens", wanted).collect()
    assert sorted(map(tuple, got)) == sorted(x for x in expected if x[0] in wanted)


def test_token_files_of_an_empty_table(spark, scratch):
    token_files.write_tokens(spark.createDataFrame([], "doc_id bigint, text string"), f"{scratch}/tokens")
    assert token_files.read_tokens(spark, f"{scratch}/tokens").count() == 0


# Lexical search ---------------------------------------------------------------------------------


def brute_ranking(docs, queries, k=10):
    held = [(i, Counter(words(t))) for i, t in docs if words(t)]
    total, holding = sum(sum(c.values()) for _, c in held), Counter(w for _, c in held for w in c)
    out = []
    for item, text in queries:
        scored = []
        for i, c in held:
            norm = 25 + 75 * sum(c.values()) * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holding[w] + 1))) * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * norm))
                        for w in words(text))
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k])]
    return sorted(out, key=str)


def test_ranking_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES", 7)  # several passes
    rng = np.random.default_rng(5)
    vocabulary = np.array([f"wörd{i}" for i in range(400)])
    docs = [(i, " ".join(vocabulary[np.minimum(rng.geometric(0.02, rng.integers(1, 80)), 399)])) for i in range(700)]
    docs += [(1000 + i, docs[3][1]) for i in range(30)]  # equal scores
    docs += [(2000, None), (2001, ""), (2002, "-- ..."), (None, docs[3][1]), (2003, "WÖRD5 Wörd5_wörd6 " * 3000)]
    queries = [(i, docs[i * 7][1]) for i in range(20)] + [(3, docs[3][1]), (3, docs[3][1]), (None, "wörd7 wörd7"), (50, None), (51, "unknown")]
    found = lexical_search.rank_documents(
        spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id bigint, text string, item_id string, score int").repartition(4),
        spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id int, text string, doc_id int"))
    assert sorted(map(tuple, found.collect()), key=str) == brute_ranking(docs, queries)


def test_blocks_are_skipped_without_losing_documents(monkeypatch):
    """A document that shares a query's rare word must not hide behind a block of others."""
    rng = np.random.default_rng(1)
    size, n = 300, 2000
    subject = rng.permutation(n) % 20 * 15
    rows = [np.unique(np.append(s + rng.integers(0, 15, 20), rng.integers(0, size, 2))) for s in subject]
    entries, starts = np.concatenate(rows), np.append(0, np.cumsum([len(r) for r in rows]))
    part = lexical_search.Part(np.arange(n), starts, entries, rng.integers(1, 1000, len(entries)), size)
    asked = [np.unique(q % 20 * 15 + rng.integers(0, 15, 6)) for q in range(30)]
    queries = lexical_search.Queries(np.arange(30), asked, [np.ones(6, np.int64)[:len(a)] for a in asked], np.ones(size, np.int64), n, n)
    scored = []
    monkeypatch.setattr(part, "score", lambda docs, wanted, plain=part.score: scored.append(len(docs)) or plain(docs, wanted))
    full = np.array([[part.values[a:b][np.isin(entries[a:b], q)].sum() for a, b in zip(starts, starts[1:])] for q in asked])
    queries.least = np.sort(full, axis=1)[:, -20]
    best = lexical_search.Best(30, 10)
    lexical_search.search_part(part, queries, best)
    for query in range(30):
        expected = sorted((-s, i) for i, s in enumerate(full[query].tolist()))[:10]
        here = best.group == query
        assert sorted(zip((-best.score[here]).tolist(), best.id[here].tolist())) == expected
    assert sum(scored) < 0.9 * (full > 0).sum()


def test_ranking_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert lexical_search.rank_documents(docs.limit(0), queries).count() == 0
    assert lexical_search.rank_documents(docs, queries.limit(0)).count() == 0
