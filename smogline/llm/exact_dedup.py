"""Exact duplicates by naming blocks.

Every text, stripped of white space, is cut into blocks of a fixed size. The
distinct blocks are sorted and get integer names. Adjacent names are then
paired and the distinct pairs named in turn, which halves the number of names
of every text, until each text has one. Two texts have the same name exactly
when they are equal.

Blocks meet their names by a 128-bit key, so that a text crosses the network
once, without its copies, and not again for each lookup. The keys are checked:
were two different blocks of the corpus to share one, all would get keys from
another seed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.plans.session import stored

#: The white space that makes no difference between texts.
SPACES = " \t\n\v\f\r"
BLOCK_CHARS = 8192


def without_spaces(text: Column) -> Column:
    """``text`` without white space; null counts as empty."""
    return reduce(lambda t, s: F.replace(t, F.lit(s), F.lit("")), SPACES, F.coalesce(text, F.lit("")))


def blocks(text: Column, size: int) -> Column:
    """``text`` in blocks of ``size`` characters; an empty text is one empty block."""
    last = F.floor(F.greatest(F.length(text) - 1, F.lit(0)) / size).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(text, i * size + 1, F.lit(size)))


def block_key(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("a"), F.xxhash64(F.lit(2 * seed + 1), block).alias("b"))


def named(distinct: DataFrame, *by: str) -> DataFrame:
    """The rows, sorted in each partition, with an integer name each."""
    return distinct.sortWithinPartitions(*by).withColumn("name", F.monotonically_increasing_id())


def block_names(texts: DataFrame, size: int, key: Callable[[Column, int], Column]) -> tuple[DataFrame, int]:
    """The name of every distinct block by its key, and the seed that gives each block a key of its own."""
    every = texts.select(F.explode(blocks(F.col("text"), size)).alias("block"))
    for seed in count():
        distinct = every.select(key(F.col("block"), seed).alias("key"), "block").distinct()
        names = stored(named(distinct, "key", "block").select("key", "name"), "block-names")
        if names.groupBy("key").count().where("count > 1").isEmpty():
            return names, seed


def text_names(parts: DataFrame, most: int) -> DataFrame:
    """One ``(level, name)`` per row from its ``n`` names in order of ``place``; ``most`` is the largest ``n``."""
    done = parts.where("n = 1").select("row", F.lit(0).alias("level"), "name")
    for level in range(1, (most - 1).bit_length() + 1):
        pairs = parts.where("n > 1").groupBy("row", "n", F.expr("place div 2").alias("place")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"))
        pairs = stored(pairs, "name-pairs")
        names = stored(named(pairs.select("left", "right").distinct(), "left", "right"), "pair-names")
        parts = stored(pairs.join(names, ["left", "right"])
                       .select("row", F.ceil(F.col("n") / 2).cast("int").alias("n"), "place", "name"), "names")
        done = done.unionByName(parts.where("n = 1").select("row", F.lit(level).alias("level"), "name"))
    return done


def exact_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = BLOCK_CHARS,
                 key: Callable[[Column, int], Column] = block_key) -> DataFrame:
    """Which documents have equal texts, and the one of each group that stays.

    Texts are equal if they are identical without white space; a null text
    counts as empty, and empty texts are equal. Of each group the row with the
    longest original text stays, then the one with the smallest id; a row
    without an id comes last, and of rows that agree in all that, one stays.
    Returns one row per row of ``docs``: ``doc_id, keep_id, group_size, kept,
    text_sha256`` (of the text without white space). An empty table gives an
    empty result. Other columns are not read.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.length(F.coalesce(F.col(text), F.lit(""))).alias("chars"),
                        without_spaces(F.col(text)).alias("text"))
    names, seed = block_names(texts, size, key)
    slim = stored(texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "chars", F.sha2("text", 256).alias("text_sha256"),
        F.transform(blocks(F.col("text"), size), lambda b: key(b, seed)).alias("keys")), "texts")
    parts = slim.select("row", F.size("keys").alias("n"), F.posexplode("keys").alias("place", "key"))
    parts = stored(parts.join(names, "key").select("row", "n", "place", "name"), "names")
    most = slim.agg(F.max(F.size("keys"))).first()[0] or 1
    rows = stored(slim.drop("keys").join(text_names(parts, most), "row"), "named-texts")
    first = F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id", "row")
    groups = stored(rows.groupBy("level", "name").agg(F.count("*").alias("group_size"), F.min(first).alias("first")),
                    "copies")
    return rows.join(groups, ["level", "name"]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")
