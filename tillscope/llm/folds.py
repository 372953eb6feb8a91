"""Division of documents into folds by their ids, so that every job holds out the same ones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(id_column: str | Column, parts: int) -> Column:
    """CRC-32 of the id as text, modulo ``parts``; 0 where the id is NULL."""
    column = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.coalesce(F.crc32(column.cast("string")) % parts, F.lit(0))
