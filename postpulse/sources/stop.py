"""The stop-word file: one hand-kept entry per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import TOKEN_PATTERN, full_match


def stop_terms(entries: DataFrame, entry_col: str = "entry") -> DataFrame:
    """Distinct lower-cased entries as ``term``.  Entries are not trimmed: one with a stray space
    stays distinct and can match no token."""
    return entries.select(F.lower(F.col(entry_col)).alias("term")).distinct()


def read_stop_file(spark: SparkSession, path: str) -> DataFrame:
    """A stop-word text file as ``entry`` rows, one per line."""
    return spark.read.text(path).select(F.col("value").alias("entry"))


def default_stop_terms(spark: SparkSession) -> DataFrame:
    """Spark's English stop words with apostrophes removed, as tokens never hold one."""
    from pyspark.ml.feature import StopWordsRemover

    words = sorted({w.replace("'", "") for w in StopWordsRemover.loadDefaultStopWords("english")})
    return spark.createDataFrame([(w,) for w in words], "term STRING")


def unmatchable_stop_entries(entries: DataFrame, entry_col: str = "entry") -> DataFrame:
    """Lower-cased entries that no token can equal, with the number of lines giving each."""
    lowered = entries.select(F.lower(F.col(entry_col)).alias("entry"))
    return (
        lowered.where(~full_match(F.col("entry"), TOKEN_PATTERN))
        .groupBy("entry")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
