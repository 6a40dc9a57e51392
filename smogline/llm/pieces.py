"""SentencePiece encoding and decoding of whole texts, for BPE models with byte fallback.

Pieces never reach across the start of a word, so each distinct word of a batch
is encoded once. The words are written one after the other and all their
suffixes sorted. A binary search for each piece then gives the range of its
occurrences, which are the edges of a graph over the positions. Sorted by end,
the edges are relaxed from left to right. An edge holds if its piece stays
apart from the piece before it when both are merged from characters; for each
position exactly one edge does, and the path back from a word's end is what
merging the whole word gives.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.words import spread
from smogline.plans.session import ship_package

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Characters of text that are encoded at a time, and words and pairs of pieces that a worker remembers.
CHUNK_CHARS, MOST_WORDS, MOST_PAIRS = 1_000_000, 150_000, 500_000


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Parts of a text that no piece reaches across: spaces, then characters that meet within pieces, or any other one."""
    kinds: list[set[str]] = []
    for chars in {frozenset(p.lstrip(SPACE)) for p in pieces if len(p.lstrip(SPACE)) > 1}:
        meet = [k for k in kinds if k & chars]
        kinds = [k for k in kinds if not k & chars] + [chars.union(*meet)]
    runs = "".join(f"[{re.escape(''.join(sorted(k)))}]+|" for k in sorted(kinds, key=len, reverse=True))
    return re.compile(f"{SPACE}*(?:{runs}.)", re.DOTALL)


class Pieces:
    """The pieces of one model, and the words encoded so far."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.text = {i: model.id_to_piece(i) for i in plain}
        self.rank = {self.text[i]: -model.get_score(i) for i in plain}
        self.history: dict[int, list[tuple[str, str, float]]] = {}
        # A piece that merging its own characters doesn't give is never used.
        own = sorted((t, i) for i, t in self.text.items() if self.steps(i)[-1][0] == t)
        self.sorted, self.ids = np.array([t for t, _ in own]), np.array([i for _, i in own])
        self.lengths = np.array([len(t) for t, _ in own])
        self.decoded = {i: t.encode() for i, t in self.text.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.word = word_pattern(self.text.values())
        self.apart: dict[int, bool] = {}
        self.forget()

    def forget(self) -> None:
        """Start without words. ``known`` has the ids of all words in a row, and ``ends`` where each word's end."""
        self.words, self.known, self.ends = Numbers(), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def steps(self, piece: int) -> list[tuple[str, str, float]]:
        """First part, last part and rank of the next merge, as the piece is merged from its characters."""
        if piece not in self.history:
            parts, found = list(self.text[piece]), []
            while len(parts) > 1:
                ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
                best = min(ranks)
                found.append((parts[0], parts[-1], best))
                i = ranks.index(best)
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.history[piece] = [*found, (parts[0], parts[-1], np.inf)]
        return self.history[piece]

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two pieces gives the two again: no merge across them is ever the next one."""
        before, after, i, j = self.steps(left), self.steps(right), 0, 0
        while True:
            (_, a, next_left), (b, _, next_right) = before[i], after[j]
            across = self.rank.get(a + b, np.inf)
            if across < next_left and across <= next_right:
                return False
            if next_left == next_right == np.inf:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def stay_apart(self, pairs: np.ndarray) -> np.ndarray:
        """``stays_apart`` for pairs of pieces, each written as one number."""
        distinct, which = np.unique(pairs, return_inverse=True)
        distinct = distinct.tolist()
        for pair in distinct:
            if pair not in self.apart:
                self.apart[pair] = self.stays_apart(pair >> 32, pair & 0xFFFFFFFF)
        return np.fromiter(map(self.apart.__getitem__, distinct), bool, len(distinct))[which]

    def edges(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and id of every piece's occurrences, by a sorted index of all suffixes."""
        width = self.lengths.max()
        padded = np.append(chars, np.zeros(width, np.uint32))
        suffixes = np.lib.stride_tricks.sliding_window_view(padded, width)[:len(chars)]
        suffixes = np.ascontiguousarray(suffixes).view(f"U{width}").ravel()
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        low = np.searchsorted(suffixes, self.sorted)
        high = np.searchsorted(suffixes, np.char.add(self.sorted, "\U0010ffff"))
        counts = high - low
        return order[spread(low, counts)], np.repeat(self.lengths, counts), np.repeat(self.ids, counts)

    def merge_all(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's end."""
        chars = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.array([len(w) for w in words])
        first = np.cumsum(lengths + 1) - lengths - 1
        offset = np.arange(len(chars)) - np.repeat(first, lengths + 1)
        start, length, piece = self.edges(chars)
        known = np.zeros(len(chars), bool)
        known[start[length == 1]] = True
        # A character that is no piece is an edge of its own; it becomes bytes in the end.
        other = np.flatnonzero(~known & (offset < np.repeat(lengths, lengths + 1)))
        start, length = np.append(start, other), np.append(length, np.ones(len(other), int))
        piece = np.append(piece, np.full(len(other), -1))
        end = offset[start] + length
        by_end = np.argsort(end, kind="stable")
        start, length, piece = start[by_end], length[by_end], piece[by_end]
        bounds = np.searchsorted(end[by_end], np.arange(1, lengths.max() + 2))
        # last[i] and back[i]: the last piece of a word's part that ends before i, and where it begins.
        last, back = np.full(len(chars) + 1, -1), np.full(len(chars) + 1, -1)
        for a, b in zip(bounds, bounds[1:]):
            s, p = start[a:b], piece[a:b]
            before = np.where(offset[s] > 0, last[s], -1)
            holds = (before < 0) | (p < 0)
            ask = np.flatnonzero(~holds)
            holds[ask] = self.stay_apart((before[ask] << 32) | p[ask])
            at = (s + length[a:b])[holds]
            last[at], back[at] = p[holds], s[holds]
        ends, at, begin = np.zeros(len(chars) + 1, bool), first + lengths, first
        while len(at):
            ends[at] = True
            at = back[at]
            going = at > begin
            at, begin = at[going], begin[going]
        places = np.flatnonzero(ends)
        found = last[places]
        other = found < 0
        coded = [[self.bytes[x] for x in chr(c).encode("utf-8", "replace")] for c in chars[back[places[other]]].tolist()]
        sizes = np.ones(len(found), np.int64)
        sizes[other] = [len(x) for x in coded]
        ids = np.repeat(found, sizes)
        ids[ids < 0] = list(chain.from_iterable(coded))
        return ids.astype(np.int32), np.cumsum(sizes)[np.searchsorted(places, first + lengths)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin and the last one's end."""
        if len(self.words) > MOST_WORDS:
            self.forget()
        if len(self.apart) > MOST_PAIRS:
            self.apart.clear()
        split = [self.word.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        before = len(self.words)
        words = np.fromiter(map(self.words.__getitem__, chain.from_iterable(split)), np.int64)
        if len(self.words) > before:
            ids, ends = self.merge_all(list(islice(self.words, before, None)))
            self.ends = np.append(self.ends, ends + len(self.known))
            self.known = np.append(self.known, ids)
        starts = self.ends[words]
        counts = self.ends[words + 1] - starts
        total = np.append(0, np.cumsum(counts))
        return self.known[spread(starts, counts)], total[np.cumsum([0, *map(len, split)])]

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.decoded.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.replace(SPACE, " ")[1:]


@lru_cache(maxsize=1)
def pieces_of(path: str) -> Pieces:
    return Pieces(path)


def slices(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """The texts in runs of about ``CHUNK_CHARS`` characters, with the first one's place."""
    first, run, chars = 0, [], 0
    for place, text in enumerate(texts):
        run.append(text or "")
        chars += len(run[-1])
        if chars >= CHUNK_CHARS or place == len(texts) - 1:
            yield first, run
            first, run, chars = place + 1, [], 0


def encode_texts(docs: DataFrame, folder: str | None = None, file: str = MODEL, text: str = "text",
                 doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, pieces, n_pieces, decoded``: each whole text's piece ids, and the text that they decode to.

    The ids are those of the ``sentencepiece`` library, without begin and end.
    A null text counts as empty, which has no pieces. The decoded text is the
    text itself, but for the sign ``▁``, which stands for a space. ``folder`` holds the
    model on every machine; it defaults to ``TOKENIZER_DIR`` there.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(os.path.join(folder or os.environ["TOKENIZER_DIR"], file))
        for batch in batches:
            for first, texts in slices(batch["text"].to_pylist()):
                ids, ends = pieces.encode(texts)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(first, len(texts)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                    pa.array(np.diff(ends), pa.int32()), pa.array(map(pieces.decode, np.split(ids, ends[1:-1])), pa.string()),
                ], ["doc_id", "pieces", "n_pieces", "decoded"])

    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id bigint, pieces array<int>, n_pieces int, decoded string")
