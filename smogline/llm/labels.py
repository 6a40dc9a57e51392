"""Labelled documents for training, apart from those held out for testing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One document in this many is held out.
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by a checksum of its id; one without an id is."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))
