"""Ranked search for words, with posting lists blocked by likeness of their documents.

A word's posting list holds the documents with that word. It is cut into blocks of
documents that are alike, and each block keeps the greatest value of every word
among its documents. The sum of a query's words over that summary is a bound that no
document of the block exceeds. A block is skipped only if its bound is below the
score of the query's last place so far; the documents of all others are scored in full.

Documents are read once, a few thousand at a time, and each such part has posting
lists of its own. A query looks only at the lists of its telling words: documents that
hold none of these can't reach its last place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.llm.ranking import Best
from smogline.llm.words import spread
from smogline.plans.session import ship_package, stored

#: Queries that are sent to all machines at a time. More queries take more passes over the documents.
QUERIES = 2000
#: Documents, about, that are scored in full first, so that every query starts with a score to beat.
FIRST = 10_000
#: Entries of documents (words with their counts) that have posting lists together, and documents in a block.
PART, BLOCK = 500_000, 32
#: Random directions onto which documents are projected to see which are alike.
DIRECTIONS = 48
#: Cells of summaries that are worked out at a time.
CELLS = 4_000_000
#: Every byte in lower case if it belongs to a word, a blank if not: words are made of ASCII letters, digits and all other signs.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, with repeats."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split(b" ")


def count_words(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, words, counts``: the words of each text in all, and how often it holds those of ``vocabulary``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, words, counts = [], [], []
            for text in batch["text"].to_pylist():
                found = words_of(text)
                n.append(len(found) - found.count(b""))
                known, times = np.unique(np.array([vocabulary[w] for w in found if w in vocabulary], np.int32), return_counts=True)
                words.append(known)
                counts.append(times)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(words, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n", "words", "counts"])

    return docs.mapInArrow(count, "doc_id bigint, n bigint, words array<int>, counts array<bigint>")


class Queries:
    """The words of each query with their counts, and the score that a document needs."""

    def __init__(self, rows: np.ndarray, words: list[np.ndarray], counts: list[np.ndarray], weights: np.ndarray,
                 documents: int, length: int) -> None:
        self.rows, self.words, self.counts, self.weights = rows, words, counts, weights
        self.documents, self.length = documents, length
        self.least = np.ones(len(words), np.int64)

    def values(self, words: np.ndarray, counts: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What an entry adds to the score: the word's weight, and a share that grows with its count and shrinks with the text's length."""
        norm = 25 + 75 * n * self.documents // max(self.length, 1)
        return self.weights[words] * (1_000_000_000 * counts // (1000 * counts + 8 * norm))

    def telling(self, query: int, most: np.ndarray) -> np.ndarray:
        """The query's words without those that even together can't reach the score needed; ``most`` is each word's greatest value."""
        words = self.words[query]
        gain = self.counts[query] * most[words]
        order = np.argsort(gain, kind="stable")
        return words[order[np.cumsum(gain[order]) >= self.least[query]]]


class Part:
    """Some documents with their entries, sorted by document."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, words: np.ndarray, values: np.ndarray, size: int) -> None:
        self.ids, self.starts, self.words, self.values, self.size = ids, starts, words, values, size

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of these documents' entries, and where each document's begin among them."""
        sizes = self.starts[docs + 1] - self.starts[docs]
        return spread(self.starts[docs], sizes), np.cumsum(sizes) - sizes

    def score(self, docs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The exact score of each document, none of them empty; ``wanted`` is the query's count of every word."""
        places, starts = self.entries(docs)
        return np.add.reduceat(wanted[self.words[places]] * self.values[places], starts) if len(docs) else np.zeros(0, np.int64)

    def alike(self) -> np.ndarray:
        """For each document the pivot that it is most like; the pivots are documents drawn by chance."""
        chance, n = np.random.default_rng(0), len(self.ids)
        owner = np.repeat(np.arange(n), np.diff(self.starts))
        sides = chance.choice([-1.0, 1.0], (DIRECTIONS, self.size))
        point = np.stack([np.bincount(owner, side[self.words] * self.values, n) for side in sides], axis=1)
        point /= np.maximum(np.linalg.norm(point, axis=1, keepdims=True), 1e-9)
        return (point @ point[chance.choice(n, -(-n // BLOCK), replace=False)].T).argmax(axis=1)

    def blocks(self, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The posting lists of ``telling`` words: documents, where each block starts among them, and its word."""
        owner = np.repeat(np.arange(len(self.ids)), np.diff(self.starts))
        listed = telling[self.words]
        words, docs = self.words[listed], owner[listed]
        order = np.lexsort((self.alike()[docs], words))
        words, docs = words[order], docs[order]
        place = np.arange(len(words)) - np.searchsorted(words, words)
        starts = np.flatnonzero(place % BLOCK == 0)
        return docs, starts, words[starts]

    def summaries(self, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """``blocks x words``: the greatest value of every word among a block's documents."""
        places, begin = self.entries(docs)
        block = np.repeat(np.arange(len(starts)), np.diff(begin[starts], append=len(places)))
        out = np.zeros(len(starts) * self.size, np.int64)
        np.maximum.at(out, block * self.size + self.words[places], self.values[places])
        return out.reshape(len(starts), self.size)


def search_part(part: Part, queries: Queries, best: Best) -> None:
    """Add the part's documents to ``best`` where they may be among a query's first."""
    most = np.zeros(part.size, np.int64)
    np.maximum.at(most, part.words, part.values)
    by_word: dict[int, list[int]] = {}
    for query in range(len(queries.words)):
        for word in queries.telling(query, most).tolist():
            by_word.setdefault(word, []).append(query)
    telling = np.zeros(part.size, bool)
    telling[list(by_word)] = True
    docs, starts, words = part.blocks(telling)
    ends = np.append(starts[1:], len(docs))
    opened: dict[int, list[np.ndarray]] = {}
    step = max(CELLS // max(part.size, 1), 1)
    for first in range(0, len(starts), step):
        some = slice(first, first + step)
        held = part.summaries(docs[starts[first]:ends[some][-1]], starts[some] - starts[first])
        runs: dict[int, list[int]] = {}
        for block, word in enumerate(words[some].tolist()):
            for query in by_word[word]:
                runs.setdefault(query, []).append(block)
        for query, blocks in runs.items():
            blocks = np.array(blocks)
            bound = held[blocks[:, None], queries.words[query]] @ queries.counts[query]
            chosen = first + blocks[bound >= queries.least[query]]
            if len(chosen):
                opened.setdefault(query, []).append(docs[spread(starts[chosen], ends[chosen] - starts[chosen])])
    wanted = np.zeros(part.size, np.int64)
    for query, found in opened.items():
        found = np.unique(np.concatenate(found))
        wanted[queries.words[query]] = queries.counts[query]
        score = part.score(found, wanted)
        wanted[queries.words[query]] = 0
        good = score >= queries.least[query]
        best.add(np.full(good.sum(), query), score[good], part.ids[found[good]])
    queries.least = np.maximum(queries.least, best.least)


def search(counted: DataFrame, queries: Queries, k: int, skip_blocks: bool = True) -> DataFrame:
    """``query, doc_id, score``: the first ``k`` documents of each task for every query."""
    size = len(queries.weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries.words), k)
        for batch in batches:
            ends = np.cumsum(batch["words"].value_lengths().to_numpy())
            cuts = np.unique(np.append(np.searchsorted(ends, np.arange(PART, ends.max(initial=0), PART)) + 1, len(ends)))
            for start, stop in zip(np.append(0, cuts), cuts):
                some = batch.slice(start, stop - start)
                n, sizes = some["n"].to_numpy(), some["words"].value_lengths().to_numpy().astype(np.int64)
                words = some["words"].flatten().to_numpy()
                values = queries.values(words, some["counts"].flatten().to_numpy(), np.repeat(n, sizes))
                part = Part(some["doc_id"].to_numpy(), np.append(0, np.cumsum(sizes)), words, values, size)
                if skip_blocks:
                    search_part(part, queries, best)
                    continue
                for query, (asked, times) in enumerate(zip(queries.words, queries.counts)):
                    wanted = np.zeros(size, np.int64)
                    wanted[asked] = times
                    score = np.add.reduceat(wanted[words] * values, part.starts[:-1])
                    good = score >= max(best.least[query], 1)
                    best.add(np.full(good.sum(), query), score[good], part.ids[good])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (queries.rows[best.group], best.id, best.score)], ["query", "doc_id", "score"])

    held = counted.where("doc_id is not null and size(words) > 0")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    found = held.mapInArrow(run, "query bigint, doc_id bigint, score bigint")
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def prepared(docs: DataFrame, rows: np.ndarray, texts: list[str | None], k: int) -> tuple[DataFrame, Queries]:
    """The documents' counts of the words in ``texts``, and queries that know the corpus and a first score to beat."""
    vocabulary: dict[bytes, int] = {}
    asked = [np.unique([vocabulary.setdefault(w, len(vocabulary)) for w in words_of(t) if w], return_counts=True) for t in texts]
    counted = stored(count_words(docs, vocabulary), "word-counts")
    documents, length = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for word, found in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        holding[word] = found
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(x) + 1))) for x in holding], np.int64)
    queries = Queries(rows, [w.astype(np.int64) for w, _ in asked], [c for _, c in asked], weights, documents, length)
    some = counted.where(F.pmod(F.xxhash64("doc_id"), F.lit(-(-documents // FIRST) or 1)) == 0)
    last = {r["query"]: r["score"] for r in search(some, queries, k, skip_blocks=False).where(F.col("rank") == k).collect()}
    queries.least = np.array([last.get(r, 1) for r in rows.tolist()], np.int64)
    return counted, queries


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, text: str = "text", doc_id: str = "doc_id",
                   query_text: str = "text", query_id: str = "item_id") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for every row of ``queries``, by BM25 in whole numbers.

    Words are runs of digits, letters and signs beyond ASCII; only A to Z are taken
    for their small letters. A word weighs more the fewer documents hold it, and
    counts less in a long text. A query's repeated words count each time. All
    documents take part. Only scores above 0 are returned; of equal ones, the
    smaller ``doc_id`` comes first.

    Null texts have no words. Document ids are whole numbers; documents without one
    count towards the weights, but aren't returned, and repeated ones are returned
    each. Repeated queries are answered each. An empty table on either side gives
    an empty result. Other columns are not looked at.
    """
    ship_package(docs.sparkSession)
    asked = stored(queries.select(F.monotonically_increasing_id().alias("query"), F.col(query_id).alias("item_id"),
                                  F.col(query_text).alias("asked")), "queries")
    texts = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    passes = max(-(-asked.count() // QUERIES), 1)
    found = []
    for number in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == number).select("query", "asked").toArrow()
        found.append(search(*prepared(texts, rows["query"].to_numpy(), rows["asked"].to_pylist(), k), k))
    return reduce(DataFrame.unionByName, found).join(asked, "query").select("item_id", "rank", "doc_id", "score")
