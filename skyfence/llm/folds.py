"""A fixed division of labelled documents, by a checksum of their ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS = 5


def fold_of(doc_id: Column) -> Column:
    """0 to 4. Models never see the labels of fold 0, which is left for measuring them."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS
