"""Prefix maxima over a global order without a single-task window.

"The greatest value among rows that came strictly earlier" is a running maximum over the whole
table.  A window ordered over all rows would run in one task, so the maximum is built in three
levels of time buckets instead:

1. per distinct order value, its largest value (a partial aggregate absorbs hot values);
2. per minute, the maximum of all earlier minutes (one row per minute of the time span);
3. per second, the maximum of earlier seconds of the same minute (at most 60 rows per minute);
4. per order value, the maximum of earlier values in the same second (at most one row per
   distinct microsecond, so bounded however many rows share that second).

The answer for a row is the greatest of the three earlier-maxima of its order value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.time import floor_div
from postpulse.session import work_root


def prior_max(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: max of ``value_col`` over rows whose ``order_col`` is strictly smaller
    (NULL for the earliest rows).  ``order_col`` is a TIMESTAMP."""
    work_root(df.sparkSession)
    # One row per distinct order value; it feeds all three levels, so it is computed once.
    values = df.groupBy(F.col(order_col).alias("_o")).agg(F.max(value_col).alias("_v")).withColumns(
        {"_sec": floor_div(F.unix_micros("_o"), 1_000_000)}
    ).withColumn("_min", floor_div(F.col("_sec"), 60)).checkpoint()

    minutes = values.groupBy("_min").agg(F.max("_v").alias("_mv")).withColumn(
        "_before_min", F.max("_mv").over(Window.orderBy("_min").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_min", "_before_min")
    seconds = values.groupBy("_min", "_sec").agg(F.max("_v").alias("_sv")).withColumn(
        "_before_sec",
        F.max("_sv").over(Window.partitionBy("_min").orderBy("_sec").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_sec", "_before_sec")
    within = values.withColumn(
        "_before_in_sec",
        F.max("_v").over(Window.partitionBy("_sec").orderBy("_o").rowsBetween(Window.unboundedPreceding, -1)),
    )
    prior = (
        within.join(seconds, "_sec", "left")
        .join(minutes, "_min", "left")
        .select(
            F.col("_o"),
            F.greatest("_before_min", "_before_sec", "_before_in_sec").alias(out_col),
        )
    )
    return df.join(prior, df[order_col] == prior["_o"], "left").drop("_o")
