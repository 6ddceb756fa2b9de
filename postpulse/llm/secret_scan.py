"""Find secrets in every version of every file, scanning each content once per rule.

Contents are addressed by their SHA-256.  A ledger records which rules, by version, have seen which
content and what they found.  A run scans only the pairs of content and rule version that the ledger lacks,
appends its findings, and joins all findings back to every path that has the content.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import fresh_folder, path_exists

#: Each rule: its name, its pattern, the group whose length counts and the least length.  ASCII letters only.
RULES = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    ("code_host", r"gh[opsu]_[A-Za-z0-9]+", 0, 40),
    ("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30),
)

SPANS = "array<struct<start: long, end: long, rule: string>>"
LEDGER = f"blob string, rules array<string>, found {SPANS}"


def rule_versions(rules: tuple = RULES) -> list[str]:
    """A name for each rule that changes with anything in the rule."""
    return [f"{r[0]}-{hashlib.sha256(repr(r).encode()).hexdigest()[:12]}" for r in rules]


def find_spans(text: str, rules: dict[str, tuple]) -> list[dict]:
    """Leftmost matches of each rule that do not overlap and are long enough, as code-point offsets."""
    found = []
    for version, (_, pattern, group, least) in rules.items():
        for match in re.finditer(_faster(pattern, least) if group == 0 else pattern, text, re.ASCII):
            if len(match[group]) >= least:
                found.append({"start": match.start(), "end": match.end(), "rule": version})
    return found


def _faster(pattern: str, least: int) -> str:
    """For a pattern that is one repeated class, leave out short runs at once; the matches stay the same."""
    return f"{pattern[:-1]}{{{least},}}" if re.fullmatch(r"\[[^\]]+\]\+", pattern) else pattern


def scan(docs: DataFrame, ledger: str | None = None, rules: tuple = RULES) -> DataFrame:
    """``doc_id, blob, spans`` for every row of ``docs``: all that the given rules find in its text.

    ``ledger`` is a folder in shared storage that earlier runs have filled, or None for a new one.  A span has
    ``kind, start, end`` in code points, end exclusive, by start and then in the order of the rules.  A null
    text is scanned as an empty one.  Rows with the same content, or the same id, each get their spans.
    """
    spark = docs.sparkSession
    ledger = ledger or fresh_folder(spark, "secret-ledger")
    versions = rule_versions(rules)
    texts = docs.select(F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    wanted = F.array(*map(F.lit, versions))

    # One document for each content, with the rules that have not seen it; only ids and addresses are grouped.
    owners = texts.groupBy("blob").agg(F.min("doc_id").alias("doc_id")).withColumn("unseen", wanted)
    if path_exists(spark, ledger):
        known = spark.read.schema(LEDGER).parquet(ledger).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("known"))
        owners = owners.join(known, "blob", "left").withColumn("unseen", F.array_except("unseen", F.coalesce("known", F.array().cast("array<string>")))).drop("known")
    owners = owners.where(F.size("unseen") > 0)
    unseen = texts.alias("t").join(owners.alias("o"), F.expr("t.doc_id <=> o.doc_id AND t.blob = o.blob")).select("t.blob", "o.unseen", "t.text")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_version = dict(zip(versions, rules, strict=True))
        for batch in batches:
            found = [find_spans(text.as_py(), {v: by_version[v] for v in missing.as_py()}) for missing, text in zip(batch.column(1), batch.column(2))]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("rule", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, kind)], ["blob", "rules", "found"])

    unseen.mapInArrow(search, LEDGER).write.mode("append").parquet(ledger)

    # A content has one ledger row for each run that added rules; a row scanned twice adds nothing new.
    order = F.create_map(*[F.lit(x) for i, version in enumerate(versions) for x in (version, i)])
    kinds = F.array(*[F.lit(r[0]) for r in rules])
    rows = spark.read.schema(LEDGER).parquet(ledger).select("blob", F.explode("found").alias("s"))
    ranked = rows.select("blob", F.struct("s.start", order[F.col("s.rule")].alias("rank"), "s.end").alias("s")).where("s.rank IS NOT NULL")
    spans = ranked.distinct().groupBy("blob").agg(F.sort_array(F.collect_list("s")).alias("spans"))
    found = texts.select("doc_id", "blob").join(spans, "blob", "left")
    named = F.transform("spans", lambda s: F.struct(F.get(kinds, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", "blob", F.coalesce(named, F.array().cast("array<struct<kind: string, start: long, end: long>>")).alias("spans"))
