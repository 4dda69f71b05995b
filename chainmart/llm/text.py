"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.session import shared_dir

#: Words are runs of characters other than blank, tab, line feed, vertical tab, form feed and return.
SPACE = r"[ \t\n\x0B\f\r]+"
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def split_words(text: Column) -> Column:
    """The words of a text, in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def count_words(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")


def count_characters(text: Column, characters: str) -> Column:
    """How many of the text's code points are one of ``characters``."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later jobs and lost executors reread it."""
    spark: SparkSession = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint()
