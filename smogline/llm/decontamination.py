"""Benchmark questions in documents, re-parameterised ones included.

Numbers, names and units are replaced with typed placeholders, so that a
question with other numbers or names has the same template. Names are known by
their capital letter, so a second template keeps them as words, for copies in
other case. Runs of five
template words of the benchmark are joined with those of the documents. In a
passage that matches, every value of the question must stand for one value of
the document throughout; otherwise the passage only has a similar form. Runs of
nothing but placeholders, as in tables of numbers, say nothing about a question
and are left out, unless it has no others; then their values must be the same.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.words import WINDOW, WordCodes, chunks, windows
from smogline.plans.session import ship_package, stored

#: The part of a question's template that a document must hold.
COVERAGE = 0.8
NUMBERS = frozenset("one two three four five six seven eight nine ten eleven twelve twenty thirty fifty hundred thousand half".split())
UNITS = frozenset("mm cm m km inch inches foot feet ft yard yards mile miles mg g kg gram grams ounce ounces pound pounds lb"
                  " ml l litre litres liter liters gallon gallons second seconds minute minutes min hour hours day days week"
                  " weeks month months year years cent cents dollar dollars euro euros usd eur percent degrees".split())
#: Signs around a word that aren't part of it, and those that end a sentence.
SIGNS, ENDS = string.punctuation + "“”„«»‘’…–—¿¡€£", (".", "!", "?", ":")
WORD, PLACE, CAPITAL, LAST = 0, 1, 2, 4
#: Bits of the filter that documents are checked against before the join: 512 KB, whatever the benchmark's size.
FILTER_BITS = 22
SCHEMA = "{}, width int, bare boolean, window bigint, place int, slots array<bigint>"


def word_code(word: str) -> int:
    """61 bits for the word, and in the last three what kind of word it is. A place with a capital is a unit."""
    core = word.strip(SIGNS)
    plain, kind = core.lower(), WORD
    if core is not word and word.rstrip("\"')”’»").endswith(ENDS):
        kind = LAST
    if core[:1].isdigit() or plain in NUMBERS:
        kind |= PLACE
    elif plain in UNITS:
        kind |= PLACE | CAPITAL
    elif core[:1].isupper() and core[1:].islower():
        kind |= CAPITAL
    return xxhash.xxh3_64_intdigest(plain) & ~7 | kind


@cache
def template_codes() -> WordCodes:
    """Codes of template words, kept by a worker from task to task."""
    return WordCodes(word_code)


NAME, NUMBER, UNIT, SIGN = (np.uint64(xxhash.xxh3_64_intdigest(word) & ~7) for word in ("<name>", "<number>", "<unit>", ""))


def templates(found: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The template's words and which of them are placeholders; then the same with names as words.

    A capitalised word is a name unless it begins a sentence.
    """
    kind = found & np.uint64(PLACE | CAPITAL)
    begins = np.ones(len(found), bool)
    begins[1:] = (found[:-1] & np.uint64(LAST)) > 0
    begins[ends[ends < len(found)]] = True
    named, slots = (kind == CAPITAL) & ~begins, (kind & np.uint64(PLACE)) > 0
    words = np.where(slots, np.where(kind == PLACE, NUMBER, UNIT), found & ~np.uint64(7))
    yield np.where(named, NAME, words), named | slots
    yield words, slots


def held_by(places: np.ndarray, width: int, which: np.ndarray) -> np.ndarray:
    """How many of the words marked in ``which`` are in the window at each place."""
    before = np.concatenate([[0], np.cumsum(which)])
    return before[np.minimum(places + width, len(which))] - before[places]


def template_windows(key: str, kind: str, widths: list[int], wanted: np.ndarray | None = None):
    """A function for ``mapInArrow`` from ``key, text`` to its template windows of these widths.

    With the filter ``wanted``, only those that pass it. Without, texts are
    questions: one of fewer than ``WINDOW`` words gives one window, of all its words.
    ``bare`` windows hold only placeholders and signs, and are coded by their values.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found, ends in chunks(batch["text"].to_pylist(), template_codes()):
                starts, values = np.concatenate([[0], ends]), found & ~np.uint64(7)
                lengths = np.diff(starts)
                for width in widths:
                    exact, text, at = windows(values, ends, width)
                    fits = lengths == width if wanted is None and width < WINDOW else lengths >= width
                    possible, before = fits[text] & (held_by(at, width, values == SIGN) < width), None
                    for words, slots in templates(found, ends):
                        bare = held_by(at, width, slots | (values == SIGN)) == width
                        code = np.where(bare, exact, windows(words, ends, width)[0])
                        # Windows without names are the same in both templates.
                        new = possible if before is None else possible & (code != before)
                        before = code
                        if wanted is not None:
                            bit = (code >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                            new = new & ((wanted[bit >> 3] >> (bit & 7).astype(np.uint8) & 1) > 0)
                        span = at[new][:, None] + np.arange(width)
                        held = np.where(slots[span], values[span] >> np.uint64(1) | np.uint64(1), np.uint64(0)).view(np.int64)
                        n = len(held)
                        yield pa.RecordBatch.from_arrays([
                            batch[key].take(pa.array(text[new] + first)), pa.array(np.full(n, width, np.int32)), pa.array(bare[new]),
                            pa.array(code[new].view(np.int64)), pa.array((at[new] - starts[text[new]]).astype(np.int32)),
                            pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width), pa.array(held.ravel())),
                        ], [key, "width", "bare", "window", "place", "slots"])

    return run, SCHEMA.format(f"{key} {kind}")


def window_filter(questions: DataFrame) -> np.ndarray:
    """One bit per value of the first ``FILTER_BITS`` bits of the benchmark's windows."""
    bits = questions.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).cast("int").alias("bit")).distinct()
    found = bits.toPandas()["bit"].to_numpy(np.int64)
    wanted = np.zeros(1 << FILTER_BITS >> 3, np.uint8)
    np.bitwise_or.at(wanted, found >> 3, np.left_shift(1, found & 7).astype(np.uint8))
    return wanted


def find_questions(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, text: str = "text",
                   doc_id: str = "doc_id", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The benchmark questions that documents hold: ``doc_id, text_hash, item_id, coverage, same_values``.

    One row per document and question of which the document holds ``coverage``
    or more of the template. ``same_values`` tells a verbatim question from one
    with other numbers or names, by the longest passage. White space, case and signs around words make
    no difference. Null and empty texts hold nothing. A question of fewer than five
    words is found wherever a document has those words in a row, so leave very
    short ones out of ``benchmark``. In a run of more than five values, those in its midst aren't
    compared. Repeated rows count once.
    """
    ship_package(docs.sparkSession)
    item, doc = (table.schema[name].dataType.simpleString() for table, name in ((benchmark, item_id), (docs, doc_id)))
    read = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    questions = stored(read.mapInArrow(*template_windows("item_id", item, list(range(1, WINDOW + 1)))), "questions")
    sizes = questions.groupBy("item_id").agg(F.count_distinct(F.when(~F.col("bare"), F.col("place"))).alias("telling"),
                                             F.count_distinct("place").alias("every"))
    questions = stored(questions.join(sizes, "item_id").where("not bare or telling = 0").select(
        "item_id", "width", "window", "place", "slots", F.expr("if(telling > 0, telling, every)").alias("size")), "questions")
    widths = sorted(r["width"] for r in questions.select("width").distinct().collect())
    source = docs.select(F.struct(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash")).alias("doc"),
                         F.col(text).alias("text"))
    wanted = window_filter(questions)
    found = source.mapInArrow(*template_windows("doc", f"struct<doc_id: {doc}, text_hash: bigint>", widths, wanted))
    found = found.select("doc", "width", "window", F.col("place").alias("at"), F.col("slots").alias("held"))
    values = F.filter(F.arrays_zip("slots", "held"), lambda x: x["slots"] != 0)
    # A passage is a run of windows that keep their distance; its values must agree with one another.
    passages = (found.join(questions, ["width", "window"]).groupBy("doc", "item_id", "size", (F.col("at") - F.col("place")).alias("shift"))
                .agg(F.collect_set("place").alias("places"), F.array_distinct(F.flatten(F.collect_set(values))).alias("values")))
    fits = F.size("values") == F.size(F.array_distinct("values.slots"))
    items = passages.where(fits).groupBy("doc", "item_id", "size").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("n"),
        F.max_by(F.forall("values", lambda x: x["slots"] == x["held"]), F.size("places")).alias("same_values"))
    return items.where(F.col("n") >= coverage * F.col("size")).select(
        "doc.doc_id", "doc.text_hash", "item_id", (F.col("n") / F.col("size")).alias("coverage"), "same_values")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that hold a benchmark question, all columns as they were."""
    found = find_questions(docs, benchmark, text=text, doc_id=doc_id).select("doc_id", "text_hash").distinct()
    found = stored(found, "contaminated")
    same = docs[doc_id].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs[text]) == found["text_hash"])
    return docs.join(found, same, "left_anti")
