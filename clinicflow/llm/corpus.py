"""Reading a corpus folder, and the word and split rules that several jobs share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than the space and the five control characters from tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{table}.parquet"))


def words(text: Column) -> Column:
    """The words of a text, in order; an empty array for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def remainder(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of an id's decimal text, modulo ``modulus``: a stable split of documents that no row order changes.
    A null id counts as the empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus


def text_bytes(docs: DataFrame, column: str = "text") -> int:
    """Size of all texts in UTF-8 bytes, to choose how many tasks share them."""
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
