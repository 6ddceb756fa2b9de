"""Repeatable made-up demographics and replay times for archive posts.

Archive posts carry no age, gender or usable time.  Each is assigned from a seeded 64-bit hash of
the row's identifying columns, so equal inputs always get equal values, any executor computes the
same answer after a retry, and the values spread uniformly: age 15 to 60 inclusive, gender f, m or
o, and a whole-second time in the replay span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_AGE, MAX_AGE = 15, 60
GENDERS = ["f", "m", "o"]


def _bucket(key_cols: list[str], seed: int, salt: str, n: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), *key_cols), F.lit(n))


def with_demographics(df: DataFrame, key_cols: list[str], seed: int = 42) -> DataFrame:
    """Add ``age`` (15..60) and ``gender`` ('f', 'm', 'o'), each from its own salted hash."""
    ages = MAX_AGE - MIN_AGE + 1
    return df.withColumns({
        "age": (F.lit(MIN_AGE) + _bucket(key_cols, seed, "age", ages)).cast("int"),
        "gender": F.element_at(F.array(*[F.lit(g) for g in GENDERS]), (_bucket(key_cols, seed, "gender", 3) + 1).cast("int")),
    })


def with_squeezed_time(df: DataFrame, key_cols: list[str], start_s: int, span_s: int, seed: int = 42) -> DataFrame:
    """Add ``ts``: a whole second in ``[start, start + span_s)``."""
    return df.withColumn("ts", F.timestamp_seconds(F.lit(start_s) + _bucket(key_cols, seed, "time", span_s)))


def with_arrival_time(df: DataFrame, arrival_col: str | None = None, out_col: str = "ts") -> DataFrame:
    """Stamp each row with its arrival time: the given column (such as a topic record's broker
    time) or, without one, the time the query runs.  Windows then follow arrival, not post, time."""
    stamp = F.col(arrival_col) if arrival_col else F.current_timestamp()
    return df.withColumn(out_col, stamp)


def with_age_band(df: DataFrame, age_col: str = "age", out_col: str = "age_band") -> DataFrame:
    """Add the decade band of the age ('10s' .. '60s', NULL from 70)."""
    from postpulse.functions.text import age_band

    return df.withColumn(out_col, age_band(F.col(age_col)))
