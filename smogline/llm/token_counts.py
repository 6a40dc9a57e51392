"""Token counts of whole texts under a byte-level BPE vocabulary.

Most of a text's pre-tokens are vocabulary entries that encode alone as one
token. Which entries do is proved once per worker, by encoding every one of
them. Such pre-tokens count as one without being merged; only the rest go
through the tokenizer, each distinct one once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.plans.session import ship_package

TOKENIZER = "byte_bpe_50k.json"
#: How byte-level BPE splits a text before merging: contractions, words, numbers, other signs, white space.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class TokenCounts(dict):
    """The number of tokens of each pre-token; pre-tokens not seen before are merged when asked for."""

    #: Merged pre-tokens that are remembered at most; past that they are merged anew.
    MOST = 500_000

    def __init__(self, tokenizer) -> None:
        self.tokenizer = tokenizer
        special = tokenizer.get_added_tokens_decoder().values()
        self.special = regex.compile("|".join(regex.escape(t.content) for t in special) or r"(?!)")
        entries = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
        whole = [t for t in dict.fromkeys(entries) if t and "�" not in t and PRE_TOKEN.fullmatch(t)]
        self.single = {t: 1 for t, e in zip(whole, tokenizer.encode_batch(whole, add_special_tokens=False)) if len(e) == 1}
        self.update(self.single)

    def __missing__(self, pre_token: str) -> int:
        if len(self) > len(self.single) + self.MOST:
            self.clear()
            self.update(self.single)
        self[pre_token] = n = len(self.tokenizer.encode(pre_token, add_special_tokens=False))
        return n

    def count(self, text: str) -> int:
        """Tokens of ``text``; the strings of special tokens count as one each."""
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, PRE_TOKEN.findall(p))) for p in parts)


@lru_cache(maxsize=2)
def counts_of(path: str) -> TokenCounts:
    from tokenizers import Tokenizer

    return TokenCounts(Tokenizer.from_file(path))


def count_tokens(docs: DataFrame, limit: int = 1024, folder: str | None = None, file: str = TOKENIZER,
                 text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row: its text's size in UTF-8 and in tokens.

    The counts are those that the ``tokenizers`` library gives for the whole
    text without added begin or end tokens. A null text counts as empty, which
    has no tokens; repeated rows are counted each. ``folder`` holds the vocabulary
    file on every machine; it defaults to ``TOKENIZER_DIR`` there.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("bigint")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = counts_of(os.path.join(folder or os.environ["TOKENIZER_DIR"], file))
        for texts in batches:
            yield texts.map(counts.count).astype("int64")

    whole = F.coalesce(F.col(text), F.lit(""))
    counted = docs.select(F.col(doc_id).alias("doc_id"), F.octet_length(whole).cast("bigint").alias("n_bytes"),
                          tokens(whole).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
