"""Parsing post lines: five tab-separated fields ``time, user, text, age, gender``.

A line is valid when, after all trailing tabs are removed, it splits on tabs into exactly five
fields; the first is a real date-time written ``yyyy-MM-dd HH:mm:ss`` (read as UTC), the fourth an
optional '-' and decimal digits within INT range, and the fifth non-empty.  User name and text are
kept unchanged, inner spaces and newlines included.  The checks run in a fixed order so that a
rejected line always names the first rule it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import full_match

TIME_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
AGE_PATTERN = r"-?[0-9]+"
POST_COLUMNS = ["ts", "user_name", "text", "age", "gender"]
# Reasons for rejecting a record, in the order they are checked.
REJECT_REASONS = ["tombstone", "field_count", "bad_time", "bad_age"]


def _typed_fields(fields: Column) -> dict[str, Column]:
    t, age_text = F.get(fields, 0), F.get(fields, 3)
    ts = F.when(
        full_match(t, TIME_PATTERN),
        F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )
    age = F.when(full_match(age_text, AGE_PATTERN), age_text.try_cast("int"))
    return {"ts": ts, "user_name": F.get(fields, 1), "text": F.get(fields, 2), "age": age, "gender": F.get(fields, 4)}


def _reason(line: Column, fields: Column, ts: Column, age: Column) -> Column:
    return (
        F.when(line.isNull(), "tombstone")
        .when(F.size(fields) != 5, "field_count")
        .when(ts.isNull(), "bad_time")
        .when(age.isNull(), "bad_age")
    )


def with_post_fields(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the typed post fields and ``reject_reason`` to every row.

    The line is split once and each field typed once.  The results leave through a one-row
    ``inline`` (a generator): a filter on them then stays above it, instead of being rewritten
    into the scan with the split and the regular expressions repeated for every condition.
    """
    line = F.col(line_col)
    split = df.withColumn("_fields", F.split(F.regexp_replace(line, r"\t+\z", ""), "\t", -1))
    typed = split.select("*", *[c.alias(f"_{n}") for n, c in _typed_fields(F.col("_fields")).items()])
    reason = _reason(line, F.col("_fields"), F.col("_ts"), F.col("_age"))
    names = ["ts", "user_name", "text", "age", "gender"]
    out = F.struct(*[F.col(f"_{n}").alias(n) for n in names], reason.alias("reject_reason"))
    return typed.select(*df.columns, F.inline(F.array(out)))


def parse_post_lines(df: DataFrame, line_col: str = "line", on_error: str = "drop") -> DataFrame:
    """Typed posts from post lines.

    ``on_error`` is ``drop`` (keep valid lines only), ``flag`` (keep all rows with
    ``reject_reason``) or ``fail`` (raise if any line is malformed; this runs a job).
    """
    parsed = with_post_fields(df, line_col)
    if on_error == "flag":
        return parsed
    if on_error == "fail":
        bad = parsed.where(F.col("reject_reason").isNotNull()).limit(1).collect()
        if bad:
            raise ValueError(f"malformed post line ({bad[0]['reject_reason']}): {bad[0][line_col]!r}")
    elif on_error != "drop":
        raise ValueError(f"on_error must be drop, flag or fail, not {on_error!r}")
    return parsed.where(F.col("reject_reason").isNull()).drop("reject_reason")
