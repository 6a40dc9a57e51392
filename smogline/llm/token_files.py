"""Token ids of a corpus in binary files that can be searched without decoding them.

Each file holds the tokens of a run of documents as a wavelet matrix. The ids are
cut into bit-planes, from the highest bit to the lowest. After each plane, the
tokens whose bit is 0 move before those whose bit is 1. A count of the ones before each
machine word makes it quick to follow a token from plane to plane. So one file
gives the token at any place, the number of times that a token occurs in any
range, and the places where it does.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline.plans.session import ship_package, stored

TOKENIZER = "word_bpe_49k.json"
#: The id that ends every document.
END = 2
#: Tokens after which a file ends with its document. A longer document has a file of its own.
FILE_TOKENS = 2_000_000
#: Pieces of text whose tokens a worker remembers at most, about 200 MB of them; past that they are encoded anew.
REMEMBERED = 1_200_000
#: How the tokenizer splits a text before merging: contractions, words, single digits, other signs.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: The signs that stand for bytes in its vocabulary: bytes that are no visible Latin-1 signs are numbered on from 256.
BYTE_SIGNS = {b: 256 + n for n, b in enumerate([*range(33), *range(127, 161), 173])}
#: What a file's first line says, as whole numbers: the run of documents it belongs to, the tokens
#: of that run before this file, its documents, tokens and bit-planes, and the bytes that follow.
HEADER = ("part", "before", "documents", "tokens", "planes", "bytes")


class WaveletMatrix:
    """A sequence of whole numbers, from its ``planes x words`` of bits and its length."""

    def __init__(self, planes: np.ndarray, size: int) -> None:
        self.planes, self.size = planes, size
        counts = np.cumsum(np.bitwise_count(planes), axis=1, dtype=np.int64)
        #: Ones before each word of a plane.
        self.ones = np.pad(counts, ((0, 0), (1, 0)))
        #: Zeros of each plane: where the ones begin in the next.
        self.zeros = size - self.ones[:, -1]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        size, most, planes = len(ids), int(ids.max(initial=0)), []
        ids = ids.astype(np.min_scalar_type(most))
        for bit in reversed(range(max(most.bit_length(), 1))):
            one = ids & ids.dtype.type(1 << bit) != 0
            packed = np.zeros(size // 64 + 1, "<u8")
            packed.view(np.uint8)[:-(-size // 8)] = np.packbits(one, bitorder="little")
            planes.append(packed)
            ids = np.concatenate([ids[~one], ids[one]])
        return cls(np.stack(planes), size)

    def _ones_before(self, plane: int, places: np.ndarray) -> np.ndarray:
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        below = self.planes[plane, word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.ones[plane, word] + np.bitwise_count(below)

    def access(self, places: np.ndarray) -> np.ndarray:
        """The numbers at these places."""
        found = np.zeros(len(places), np.int64)
        for plane, zeros in enumerate(self.zeros):
            one = (self.planes[plane, places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
            ones = self._ones_before(plane, places)
            places = np.where(one, zeros + ones, places - ones)
            found = found << 1 | one
        return found

    def numbers(self) -> np.ndarray:
        """All numbers in order, put back plane by plane, which is faster than to follow each."""
        found = np.zeros(self.size, np.uint32)
        for plane in reversed(range(len(self.planes))):
            one = np.unpackbits(self.planes[plane].view(np.uint8), count=self.size, bitorder="little").astype(bool)
            after, found = found, np.empty_like(found)
            found[~one] = after[:self.zeros[plane]]
            found[one] = after[self.zeros[plane]:] | np.uint32(1 << len(self.planes) - 1 - plane)
        return found

    def _range(self, number: int, start: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of ``number`` within ``start`` to ``stop`` stand after the last plane."""
        if number < 0 or number >> len(self.planes):
            return 0, 0
        ends = np.array([start, stop])
        for plane, zeros in enumerate(self.zeros):
            ones = self._ones_before(plane, ends)
            ends = zeros + ones if number >> (len(self.planes) - 1 - plane) & 1 else ends - ones
        return int(ends[0]), int(ends[1])

    def count(self, number: int, start: int = 0, stop: int | None = None) -> int:
        """How often ``number`` occurs from ``start`` up to ``stop``."""
        low, high = self._range(number, start, self.size if stop is None else stop)
        return high - low

    def places(self, number: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """All places of ``number`` from ``start`` up to ``stop``, in order."""
        places = np.arange(*self._range(number, start, self.size if stop is None else stop))
        for plane in reversed(range(len(self.planes))):
            one = number >> (len(self.planes) - 1 - plane) & 1
            places = self._select(plane, places - self.zeros[plane] if one else places, one)
        return places

    def _select(self, plane: int, nth: np.ndarray, one: int) -> np.ndarray:
        """Where the ``nth`` bits of this kind are, counted from 0: first the word, then halves of it."""
        before = self.ones[plane] if one else np.arange(self.ones.shape[1]) * 64 - self.ones[plane]
        word = np.searchsorted(before, nth, side="right") - 1
        left, bits = nth - before[word], self.planes[plane, word]
        bits, place = bits if one else ~bits, word * 64
        for half in (32, 16, 8, 4, 2, 1):
            low = np.bitwise_count(bits & np.uint64((1 << half) - 1))
            upper = left >= low
            left, place = np.where(upper, left - low, left), place + half * upper
            bits = np.where(upper, bits >> np.uint64(half), bits)
        return place


class TokenBytes(dict):
    """The tokens of each piece of text between blanks, as little-endian 32-bit numbers."""

    def __init__(self, tokenizer) -> None:
        self.tokenizer, self.model = tokenizer, tokenizer.model

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if piece.isascii() and piece.isalpha() and piece.islower():
            ids = [t.id for t in self.model.tokenize(piece)]
        elif piece.isprintable() and max(piece, default="") < "\u0100" and "<|" not in piece:
            # Such signs need no normalising but for their case, so the model can merge each word at once.
            words = PRE_TOKEN.findall(piece.lower())
            if words != [piece]:
                self[piece] = found = b"".join([self[w] for w in words])
                return found
            ids = [t.id for t in self.model.tokenize(piece.encode().decode("latin-1").translate(BYTE_SIGNS))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        self[piece] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, text: str) -> bytes:
        """All tokens of a text. No token of this vocabulary reaches across a blank, so the pieces are encoded apart."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def token_bytes(path: str) -> TokenBytes:
    from tokenizers import Tokenizer

    return TokenBytes(Tokenizer.from_file(path))


def pack(part: int, before: int, doc_ids: list[int | None], tokens: list[bytes]) -> bytes:
    """The content of one file: a line with its ``HEADER``, then ids, ends and bit-planes, compressed."""
    matrix = WaveletMatrix.of(np.frombuffer(b"".join(tokens), "<u4"))
    ids = np.array([d or 0 for d in doc_ids], "<i8")
    named = np.array([d is not None for d in doc_ids], "<i8")
    ends = np.cumsum([len(t) // 4 for t in tokens], dtype="<i8")
    held = pa.compress(b"".join(x.tobytes() for x in (ids, named, ends, matrix.planes)), codec="zstd", asbytes=True)
    line = " ".join(map(str, (part, before, len(ids), matrix.size, len(matrix.planes), len(held))))
    return line.encode() + b"\n" + held


def unpack(content: bytes) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """Document ids, where each document's tokens start and end, and the tokens, from a file's content."""
    line, rest = content.split(b"\n", 1)
    _, _, documents, size, planes, length = map(int, line.split())
    words = 3 * documents + planes * (size // 64 + 1)
    held = np.frombuffer(pa.decompress(rest[:length], decompressed_size=8 * words, codec="zstd", asbytes=True), "<u8")
    ids, named, ends = held[:3 * documents].view("<i8").reshape(3, -1)
    doc_ids = [int(d) if n else None for d, n in zip(ids, named)]
    return doc_ids, np.concatenate([[0], ends]), WaveletMatrix(held[3 * documents:].reshape(planes, -1), size)


def write_tokens(docs: DataFrame, path: str, folder: str | None = None, file: str = TOKENIZER, end: int = END,
                 text: str = "text", doc_id: str = "doc_id") -> None:
    """Encode every text, with ``end`` after each, and write all tokens to new files under ``path`` in order of ``doc_id``.

    The tokens are those that the ``tokenizers`` library gives for the whole text
    without added begin or end tokens. A null text counts as empty. Ids are whole
    numbers; rows without one come first, and rows that share one are all
    written. An empty table writes no tokens. Other columns are not written.
    ``folder`` holds the vocabulary file on every machine; it defaults to
    ``TOKENIZER_DIR`` there. It fails if ``path`` exists.
    """
    ship_package(docs.sparkSession)

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, last = token_bytes(os.path.join(folder or os.environ["TOKENIZER_DIR"], file)), np.array([end], "<u4").tobytes()
        part, before, ids, tokens, held = 0, 0, [], [], 0
        for batch in batches:
            for part, doc, whole in zip(*(batch[c].to_pylist() for c in ("part", "doc_id", "text"))):
                ids.append(doc)
                tokens.append(codes.encode(whole) + last)
                held += len(tokens[-1]) // 4
                if held >= FILE_TOKENS:
                    yield pa.RecordBatch.from_arrays([pa.array([pack(part, before, ids, tokens)])], ["content"])
                    before, ids, tokens, held = before + held, [], [], 0
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array([pack(part, before, ids, tokens)])], ["content"])

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    # The text writer puts the bytes of each row into a file as they are, with a line end after them.
    rows.mapInArrow(files, "content binary").select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def token_files(spark: SparkSession, path: str) -> DataFrame:
    """``start, content`` of the files under ``path``; ``start`` is the number of tokens in all files before."""
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    line = F.split(F.substring_index(F.substring("content", 1, 100).cast("string"), "\n", 1), " ")
    files = files.select("content", *(line[i].cast("bigint").alias(name) for i, name in enumerate(HEADER)))
    parts = stored(files.groupBy("part").agg(F.sum("tokens").alias("size")), "token-parts")
    starts = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("first"))
    return files.join(starts, "part").select((F.col("first") + F.col("before")).alias("start"), "content")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, tokens`` of every document in the files under ``path``.

    ``tokens`` are its ids as little-endian 32-bit numbers, its end included;
    ``start`` is the number of tokens in all documents before it.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, content in zip(batch["start"], batch["content"]):
                doc_ids, ends, matrix = unpack(content.as_py())
                tokens = matrix.numbers().astype("<u4", copy=False)
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, pa.int64()), pa.array(ends[:-1] + start.as_py()),
                    pa.array([tokens[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())], ["doc_id", "start", "tokens"])

    return token_files(spark, path).mapInArrow(read, "doc_id bigint, start bigint, tokens binary")


def find_tokens(spark: SparkSession, path: str, wanted: list[int]) -> DataFrame:
    """``token, doc_id, place`` of all occurrences of the ``wanted`` ids in the files under ``path``.

    ``place`` counts the document's tokens from 0. The other tokens are not decoded.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                doc_ids, ends, matrix = unpack(content.as_py())
                for token in wanted:
                    places = matrix.places(token)
                    doc = np.searchsorted(ends, places, side="right") - 1
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(doc), token, np.int64)), pa.array([doc_ids[d] for d in doc], pa.int64()),
                        pa.array(places - ends[doc])], ["token", "doc_id", "place"])

    return token_files(spark, path).select("content").mapInArrow(find, "token bigint, doc_id bigint, place bigint")
