"""Hard negatives for contrastive training, with exact integer scores by table lookup.

For an anchor, its positives are the rows of its label that are most similar to
it. A positive's hard negatives are the rows of other labels that score best
against the anchor, but not so close to the positive that they may be mislabelled.

Scores are inner products of rounded vectors, worked out by the method of the Four
Russians. An anchor's components are taken in groups of eight, and the sums of
all 256 subsets of a group are tabulated once. A candidate's components are cut into
bit-planes; eight bits of a plane are a byte, and that byte is the index of their
sum. The lookups of all planes, each shifted by its place, add up to the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.llm.ranking import Best
from smogline.llm.words import spread
from smogline.plans.session import ship_package, stored

#: Anchors that are sent to all machines at a time. More anchors take more passes over the table.
ANCHORS = 4096
#: Candidates and anchors whose scores are worked out together, so that they fit into a processor's cache.
ROWS, COLUMNS = 1024, 128


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """``planes x groups x rows`` bytes of whole numbers in two's complement, the sign's plane first."""
    low, high = int(vectors.min(initial=0)), int(vectors.max(initial=0))
    count = max((~low).bit_length(), high.bit_length()) + 1
    return np.stack([np.packbits((vectors >> min(p, 63) & 1).astype(np.uint8), axis=1, bitorder="little").T
                     for p in reversed(range(count))])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``groups x 256 x anchors``: the sum of each subset of eight neighbouring components."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    tables = np.zeros((padded.shape[1] // 8, 1, len(anchors)), np.int64)
    for bit in range(8):
        tables = np.concatenate([tables, tables + padded[:, bit::8].T[:, None, :]], axis=1)
    return tables


def scores(planes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """``rows x anchors`` inner products, from ``bit_planes`` and ``subset_sums``. Sums beyond 64 bits wrap around."""
    total = np.zeros((planes.shape[2], tables.shape[2]), np.int64)
    for number, plane in enumerate(planes):
        total <<= 1
        for table, index in zip(tables, plane):
            total += table[index]
        if number == 0:
            np.negative(total, total)
    return total


def matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Vectors as the rows of a matrix; short ones end in zeros, and components past ``width`` are left out."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), max(int(sizes.max(initial=0)), width or 0)), np.int64)
    out[np.repeat(np.arange(len(sizes)), sizes), spread(np.zeros_like(sizes), sizes)] = vectors.flatten().to_numpy()
    return out[:, :width]


class Slots:
    """Places to be filled with the best rows: an anchor, the label it wants, and bounds on the score.

    ``partner`` and ``partner_score`` say which positive a place is for, if any.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        limits = np.iinfo(np.int64)
        self.low, self.high = np.full((len(ids), 1), limits.min), np.full((len(ids), 1), limits.max)
        self.partner = self.partner_score = np.zeros((len(ids), 1), np.int64)
        self.same_label = True

    def for_negatives(self, positives: list, most: int, percent: tuple[int, int]) -> "Slots":
        """A place for each ``anchor, row, score, rank`` of ``positives``, for rows of other labels."""
        out = Slots(self.ids, self.labels, self.vectors)
        shape = (len(self.ids), most)
        out.low, out.high = np.ones(shape, np.int64), np.zeros(shape, np.int64)
        out.partner, out.partner_score, out.same_label = np.zeros(shape, np.int64), np.zeros(shape, np.int64), False
        for anchor, row, score, rank in positives:
            place = anchor, rank - 1
            out.low[place], out.high[place] = -(-percent[0] * score // 100), percent[1] * score // 100
            out.partner[place], out.partner_score[place] = row, score
        return out

    def blocks(self) -> list[np.ndarray]:
        """The anchors' numbers in blocks of one label each."""
        order = np.argsort(self.labels, kind="stable")
        sorted_labels = self.labels[order]
        runs = np.split(order, np.flatnonzero(sorted_labels[1:] != sorted_labels[:-1]) + 1)
        return [run[i:i + COLUMNS] for run in runs for i in range(0, len(run), COLUMNS)]


def best_rows(table: DataFrame, slots: Slots, k: int) -> DataFrame:
    """``anchor, anchor_id, partner, partner_score, row, score, rank``: the ``k`` best rows of ``table`` for every place.

    Each task keeps its own best rows, so that few rows are shuffled. A row is never
    compared with an anchor of its id.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        per_anchor = slots.low.shape[1]
        blocks = [(at, subset_sums(slots.vectors[at]), Best(len(at) * per_anchor, k)) for at in slots.blocks()]
        for batch in batches:
            ids, labels = (batch[c].to_numpy(zero_copy_only=False) for c in ("id", "label"))
            vectors = matrix(batch["vector"], slots.vectors.shape[1])
            for at, tables, best in blocks:
                chosen = np.flatnonzero((labels == slots.labels[at[0]]) == slots.same_label)
                for first in range(0, len(chosen), ROWS):
                    part = chosen[first:first + ROWS]
                    found, hits = scores(bit_planes(vectors[part]), tables), []
                    for slot in range(per_anchor):
                        least = np.maximum(slots.low[at, slot], best.least[slot::per_anchor])
                        row, anchor = np.nonzero((found >= least) & (found <= slots.high[at, slot]))
                        other = ids[part[row]] != slots.ids[at[anchor]]
                        row, anchor = row[other], anchor[other]
                        hits.append((anchor * per_anchor + slot, found[row, anchor], ids[part[row]]))
                    best.add(*(np.concatenate(x) for x in zip(*hits)))
        for at, _, best in blocks:
            anchor, slot = at[best.group // per_anchor], best.group % per_anchor
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                anchor, slots.ids[anchor], slots.partner[anchor, slot], slots.partner_score[anchor, slot], slot, best.id, best.score)],
                ["anchor", "anchor_id", "partner", "partner_score", "slot", "row", "score"])

    found = table.mapInArrow(search, "anchor bigint, anchor_id bigint, partner bigint, partner_score bigint, slot bigint, row bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "row"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90),
                   scale: int = 256, vector_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows that ``is_anchor`` marks.

    Components are multiplied by ``scale`` and rounded down. An anchor's
    positives are its ``positives`` best other rows of the same label. For each,
    its negatives are the ``negatives`` best rows of other labels whose score is
    from ``percent[0]`` to ``percent[1]`` percent of the positive's. Of equal
    scores, the smaller id comes first. All rows are compared, none is sampled.

    Rows with a null id, label or vector, or with a component that is null or not
    finite, take no part. Ids are whole numbers. Rows that share an id are
    never compared with each other, and each takes a place of its own elsewhere.
    A vector longer than every anchor's is cut to their length, and a short one
    ends in zeros. An empty table, or one without anchors, gives an empty result.
    Other columns are not looked at.
    """
    ship_package(vectors.sparkSession)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(vector_id).isNotNull() & F.col(label).isNotNull() & finite)
    table = stored(usable.select(
        F.col(vector_id).cast("bigint").alias("id"), F.xxhash64(label).alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector")), "vectors")
    anchors = table.where("is_anchor").drop("is_anchor")
    passes = max(-(-anchors.count() // ANCHORS), 1)
    found = []
    for number in range(passes):
        rows = anchors.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toArrow().combine_chunks()
        slots = Slots(rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"].combine_chunks()))
        same = best_rows(table, slots, positives).select("anchor", "row", "score", "rank").collect()
        found.append(best_rows(table, slots.for_negatives(same, positives, percent), negatives).select(
            "anchor_id", F.col("partner").alias("positive_id"), "rank", F.col("row").alias("negative_id"),
            F.col("partner_score").alias("positive_score"), F.col("score").alias("negative_score")))
    return reduce(DataFrame.unionByName, found)
