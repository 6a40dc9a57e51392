"""Near duplicates by DartMinHash.

A text is a weighted set: its runs of five words, each weighted with how often
the text has it. Darts
are thrown at the set by hash, so that every text sees the same darts in the
same regions. Each dart lands in a region of one element, at a height below
its weight or above, has a rank, and belongs to one of the signature's
coordinates. The signature keeps the earliest dart of each coordinate. Two
sets agree on a coordinate with a probability equal to their weighted Jaccard
similarity. Only darts up to a rank that fills the coordinates are thrown, so
a long text costs little more than a look at each element.

Signatures are joined by bands. Members of a band's bucket are compared with
the bucket's most central member and, where that leaves different groups, with
one drawn by chance. Members of buckets that hold different groups even then
are joined by their rarest elements, since similar sets must share one of those.
Every comparison is of the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.components import components
from smogline.llm.words import WINDOW, WordCodes, chunks, mixed, spread, windows
from smogline.plans.session import ship_package, stored

SIMILARITY = 0.8
#: 32 bands of 4 coordinates find a pair of similarity 0.8 but for one in ten million.
BANDS, ROWS = 32, 4
#: Words that are sketched at a time, and words whose codes a worker remembers at most. Several workers share an executor's memory.
SKETCHED_WORDS, REMEMBERED_WORDS = 50_000, 150_000


def dart_minhash(elements: np.ndarray, weights: np.ndarray, sets: np.ndarray, n_sets: int, size: int) -> np.ndarray:
    """Signatures of ``size`` coordinates for ``n_sets`` weighted sets, as ranks of the earliest darts.

    ``elements``, ``weights`` and ``sets`` say which element is in which set
    with what weight. Sets without elements get infinite ranks.
    """
    total = np.bincount(sets, weights, n_sets)
    units = np.ceil(weights).astype(np.int64)
    owner = np.repeat(np.arange(len(elements)), units)
    unit = spread(np.zeros(len(elements), np.int64), units)
    region = mixed(elements[owner] + np.uint64(0x9E3779B97F4A7C15) * (unit.astype(np.uint64) + np.uint64(1)))
    room, member = weights[owner] - unit, sets[owner]
    earliest = np.full(n_sets * size, np.inf)
    reach = np.where(total > 0, size * (np.log(size) + 3) / np.maximum(total, 1e-12), 0)
    open_sets = total > 0
    while open_sets.any():
        live = np.flatnonzero(open_sets[member])
        rank, dart = np.zeros(len(live)), region[live]
        while len(live):
            # The darts at a region come one after the other, at random distances in rank.
            dart = mixed(dart + np.uint64(0x9E3779B97F4A7C15))
            rank = rank - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            near = rank < reach[member[live]]
            live, rank, dart = live[near], rank[near], dart[near]
            where = mixed(dart ^ np.uint64(0xA5A5A5A5A5A5A5A5))
            height = (where >> np.uint64(32)).astype(np.float64) * 2.0**-32
            hit = height < room[live]
            slot = member[live[hit]] * size + (where[hit] & np.uint64(0xFFFFFFFF)).astype(np.int64) % size
            np.minimum.at(earliest, slot, rank[hit])
        open_sets = np.isinf(earliest.reshape(n_sets, size)).any(axis=1) & (total > 0)
        reach = reach * 2
    return earliest.reshape(n_sets, size)


def band_codes(signatures: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One code per band of ``rows`` coordinates; the band's number is part of it."""
    parts = signatures.view(np.uint64).reshape(len(signatures), -1, rows)
    code = np.broadcast_to(np.arange(1, parts.shape[1] + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(rows):
        code = mixed(code + parts[:, :, i])
    return code


@cache
def lower_codes() -> WordCodes:
    """Codes of words without regard to case, kept by a worker from task to task."""
    return WordCodes(lambda word: xxhash.xxh3_64_intdigest(word.lower()), REMEMBERED_WORDS)


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, text_hash, text`` to ``doc_id, text_hash, words_hash, shingles, bands``.

    A run of words that a text has several times is in ``shingles`` under a new
    code each time, so that plain set operations give weighted similarity.
    """
    codes = lower_codes()
    for batch in batches:
        for first, found, ends in chunks(batch["text"].to_pylist(), codes, SKETCHED_WORDS):
            n = len(ends)
            shingles, text, _ = windows(found, ends, WINDOW)
            distinct, times = np.unique((text.astype(np.uint64) << np.uint64(32)) | (shingles >> np.uint64(32)), return_counts=True)
            text, shingles = (distinct >> np.uint64(32)).astype(np.int64), distinct & np.uint64(0xFFFFFFFF)
            signatures = dart_minhash(shingles, times.astype(float), text, n, BANDS * ROWS)
            again = spread(np.zeros(len(times), np.int64), times).astype(np.uint64)
            text, shingles = np.repeat(text, times), np.repeat(shingles, times)
            shingles = np.where(again > 0, mixed(shingles | again << np.uint64(32)) & np.uint64(0xFFFFFFFF), shingles)
            bounds = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n))]).astype(np.int32)
            starts = np.concatenate([[0], ends[:-1]])
            hashes = [xxhash.xxh3_128_digest(found[a:b].tobytes()) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(first, n), batch["text_hash"].slice(first, n), pa.array(hashes, pa.binary()),
                pa.ListArray.from_arrays(pa.array(bounds), pa.array(shingles.astype(np.uint32).view(np.int32))),
                pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS),
                                         pa.array(band_codes(signatures).ravel().view(np.int64))),
            ], ["doc_id", "text_hash", "words_hash", "shingles", "bands"])


def among(table: DataFrame, rows: DataFrame) -> DataFrame:
    """What ``table`` has on ``rows``, both with a ``row`` number, without a shuffle of ``table``.

    Every task gets the wanted numbers as bits, 4 KB for 32,768 successive rows.
    """
    part, bit = F.bitmap_bucket_number("row"), F.bitmap_bit_position("row")
    wanted = stored(rows.select(part.alias("part"), bit.alias("bit")).repartition("part").groupBy("part").agg(
        F.bitmap_construct_agg("bit").alias("wanted")), "wanted")
    byte = F.conv(F.hex(F.substring("wanted", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return table.join(F.broadcast(wanted), part == wanted["part"]).where(
        F.getbit(byte, (bit % 8).cast("int")) == 1).select(*table.columns)


def similar(pairs: DataFrame, shingles: DataFrame, at_least: float) -> DataFrame:
    """Those pairs ``a, b`` whose sets have this Jaccard similarity or more."""
    a, b = (shingles.select(F.col("row").alias(x), F.col("shingles").alias(f"in_{x}")) for x in "ab")
    common = F.size(F.array_intersect("in_a", "in_b"))
    return pairs.join(a, "a").join(b, "b").where(
        common >= at_least * (F.size("in_a") + F.size("in_b") - common)).select("a", "b")


def uncompared(members: DataFrame, shingles: DataFrame, at_least: float) -> DataFrame:
    """Distinct pairs ``a, b`` of different groups, every similar one among them, from ``bucket, row, root``.

    Taken are the rows whose bucket holds several groups. Their elements are put
    in order: first those that only one group has, then from rare to common. The
    first element that two sets share has all other shared ones behind it, so in
    both enough elements must be left from there on; in the smaller set more than
    in the larger. Most sets have no such element and drop out.
    """
    at_least -= 1e-9
    several = members.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    rows = members.join(several, "bucket", "left_semi").select("row", "root").distinct()
    sets = stored(rows.join(shingles, "row").select("row", "root", "shingles"), "mixed")
    elements = sets.select("row", "root", F.size("shingles").alias("size"), F.explode("shingles").alias("element"))
    shared = elements.groupBy("element").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    order = elements.join(shared.where("low < high"), "element").groupBy("row", "root", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "element")))["element"].alias("shared"))
    # ``left`` counts the elements from this one on.
    placed = order.where(F.size("shared") >= at_least * F.col("size")).select(
        "row", "root", "size", F.size("shared").alias("left"), F.posexplode("shared").alias("place", "element")).withColumn(
        "left", F.col("left") - F.col("place")).where(F.col("left") >= at_least * F.col("size")).drop("place")
    placed = stored(placed, "rare-elements")
    # Members of an element's largest group aren't paired with each other.
    largest = placed.groupBy("element", "root").agg(F.count("*").alias("n")).groupBy("element").agg(
        F.max(F.struct("n", "root"))["root"].alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    placed = stored(placed.join(largest, "element").withColumn("other", F.col("root") != F.col("largest")), "rare-elements")
    part = at_least / (1 + at_least)
    smaller = placed.where(F.col("left") >= 2 * part * F.col("size")).alias("a")
    fits = ((F.col("a.element") == F.col("b.element")) & (F.col("a.root") != F.col("b.root"))
            & (F.struct("a.size", "a.row") < F.struct("b.size", "b.row"))
            & (F.least("a.left", "b.left") >= part * (F.col("a.size") + F.col("b.size"))))
    pairs = smaller.where("other").join(placed.alias("b"), fits).select("a.row", "b.row").toDF("a", "b").unionByName(
        smaller.where("not other").join(placed.where("other").alias("b"), fits).select("a.row", "b.row").toDF("a", "b"))
    return stored(pairs.distinct(), "pairs")


def groups(members: DataFrame, shingles: DataFrame, at_least: float) -> tuple[DataFrame, DataFrame]:
    """``node, root`` and the links between different texts, from ``bucket, row``.

    First every member of a bucket is compared with the most central one, which
    settles most groups. Then those not in its group are compared with a member
    drawn by chance, another one in each bucket. Last, members of buckets that
    still hold different groups are compared if they share a rare element. So every
    two similar texts that share a bucket are compared, or known to be in one group.
    """
    sizes = stored(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    # One row for each text, so that a text's group is looked up once and not in each of its buckets.
    rows = stored(members.join(sizes, "bucket").groupBy("row").agg(
        F.sum("n").alias("weight"), F.collect_list("bucket").alias("buckets")), "members")
    shingles = stored(among(shingles.select("row", "shingles"), rows), "shingles")
    members = rows.select("row", "weight", F.explode("buckets").alias("bucket"))
    first = members.groupBy("bucket").agg(F.max(F.struct("weight", "row"))["row"].alias("pivot"))
    links = stored(similar(compared(members, first), shingles, at_least), "similar")
    found = components(links)
    members = grouped(rows, found)
    drawn = members.groupBy("bucket").agg(
        F.min(F.struct(F.xxhash64("bucket", "row"), "row", "root")).alias("drawn"), F.min("root").alias("low"),
        F.max("root").alias("high")).where("low < high").select("bucket", "drawn.row", "drawn.root").toDF("bucket", "pivot", "other")
    more = stored(similar(compared(members, drawn, "root <> other"), shingles, at_least), "similar")
    links = links.unionByName(more).distinct()
    if not more.isEmpty():
        found = components(links)
        members = grouped(rows, found)
    rest = stored(similar(uncompared(members, shingles, at_least), shingles, at_least), "similar")
    return (found if rest.isEmpty() else components(links.unionByName(rest))), links.unionByName(rest).distinct()


def grouped(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``row, root, bucket`` for each bucket of each row."""
    rows = stored(rows.join(found, rows["row"] == found["node"], "left").select("row", F.coalesce("root", "row").alias("root"), "buckets"), "grouped")
    return rows.select("row", "root", F.explode("buckets").alias("bucket"))


def compared(members: DataFrame, pivots: DataFrame, where: str = "true") -> DataFrame:
    """The distinct pairs ``a, b`` of each bucket's members with its pivot."""
    pairs = members.join(stored(pivots, "pivots"), "bucket").where("row <> pivot").where(where)
    return stored(pairs.select(F.least("row", "pivot").alias("a"), F.greatest("row", "pivot").alias("b")).distinct(), "pairs")


def near_copies(docs: DataFrame, at_least: float = SIMILARITY, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Groups of near duplicates: ``doc_id, class_id, class_size, links, kept`` and ``text_hash``, a row for each row.

    Texts are near duplicates if the Jaccard similarity of their runs of five
    words (in lower case), each counted as often as it occurs, is ``at_least`` that. Groups are closed over such
    links. ``class_id`` is the smallest ``doc_id`` of the group, whose row
    stays; ``links`` is the number of different texts that were compared with
    this one and found similar. Texts without words, null ones too, are copies
    of each other. Rows without an id take part, and stay only if no row of
    their group has one. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                        F.col(text).alias("text"))
    sketches = stored(texts.mapInArrow(
        sketch, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, text_hash bigint, words_hash binary, shingles array<int>, bands array<bigint>",
    ).withColumn("row", F.monotonically_increasing_id()), "sketches")
    same = stored(sketches.groupBy("words_hash").agg(F.min("row").alias("node")), "texts")
    members = among(sketches.where(F.size("shingles") > 0).select("row", "bands"), same.select(F.col("node").alias("row")))
    found, links = groups(members.select("row", F.explode("bands").alias("bucket")), sketches, at_least)
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
    same = stored(same.join(found, "node", "left").join(degree, "node", "left").select(
        "words_hash", F.coalesce("root", "node").alias("root"), F.coalesce("links", F.lit(0)).alias("links")), "texts")
    rows = stored(sketches.select("row", "doc_id", "text_hash", "words_hash").join(same, "words_hash").drop("words_hash"), "rows")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    classes = stored(rows.groupBy("root").agg(first, F.count("*").alias("class_size")), "classes")
    return rows.join(classes, "root").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size", "links",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_hash")


def drop_near_copies(docs: DataFrame, at_least: float = SIMILARITY, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, all columns as they were."""
    kept = stored(near_copies(docs, at_least, text, doc_id).where("kept").select("doc_id", "text_hash"), "kept")
    same = docs[doc_id].eqNullSafe(kept["doc_id"]) & (F.xxhash64(docs[text]) == kept["text_hash"])
    return docs.join(kept, same, "left_semi").dropDuplicates([doc_id, text])
