"""Helpers that the training-data operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir
from tillroll.sources.tables import read_table

#: Runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_columns(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, table).select(*columns)


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path below the checkpoint folder, which every executor reaches."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    This cuts the lineage, and the table survives the loss of any executor.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(column: str, modulus: int) -> Column:
    """crc32 of the id as text, modulo ``modulus``: a stable way to set rows aside."""
    return F.crc32(F.col(column).cast("string")) % modulus


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the text's lower-case runs of letters and digits, in order."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]
