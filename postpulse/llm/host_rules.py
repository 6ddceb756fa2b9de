"""Quality rules that judge a document by its own text and by the other documents of its host.

Plain counts decide whether a document fails by itself.  Failures are then summed by host.  A host with few
documents says little, so its failure rate is drawn towards the rate of all hosts by a beta prior whose
strength comes from how much hosts differ.  A host whose shrunk rate is too high loses all its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.session import work_root

#: White space that separates words: the space and the control characters from tab to carriage return.
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Words in a window that counts as repeated when it occurs again in the same text.
WINDOW = 5


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(words: Column) -> Column:
    """Words inside some ``WINDOW`` consecutive words that occur more than once, the first time included."""
    count = F.size(words) - (WINDOW - 1)
    runs = _once(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda codes: F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.xxhash64(*[F.get(codes, i + k) for k in range(WINDOW)])),
    )

    def covered(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))

        def places(ordered: Column) -> Column:
            def same(i: Column, step: int) -> Column:
                return F.coalesce(F.get(ordered, i)["run"] == F.get(ordered, i + step)["run"], F.lit(False))

            twice = F.filter(ordered, lambda _, i: same(i, 1) | F.when(i > 0, same(i, -1)).otherwise(False))
            return F.sort_array(F.transform(twice, lambda x: x["at"]))

        def total(places: Column) -> Column:
            steps = F.transform(places, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - at, F.lit(WINDOW))))
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        return _once(_once(ordered, places), total)

    return F.when(count < 2, 0).otherwise(
        _once(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))
    )


def _once(value: Column, use) -> Column:
    """Apply ``use`` to a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_counts(docs: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id, host`` and the counts that the rules need, from every whole text; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    base = docs.select(
        "doc_id", F.col(host).cast("string").alias("host"), text.alias("text"),
        F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(_without(line, SPACES)) > 0)
    return base.select(
        "doc_id", "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(_without(F.col("text"), SPACES)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        _once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )


def host_rates(judged: DataFrame) -> DataFrame:
    """``host, n_docs, n_failed, shrunk_rate`` from ``host, base_failed``; rows without a host are left out.

    The prior's mean is the failure rate of all documents.  Its strength is the number of documents whose
    chance differences would be as large as the hosts' real ones; with one host, or hosts that differ no more
    than by chance, it outweighs any host.
    """
    hosts = judged.where("host IS NOT NULL").groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    sums = hosts.agg(
        F.sum("n_docs").alias("n"), F.sum("n_failed").alias("failed"), F.count("*").alias("hosts"),
        F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n_docs")).alias("squares"),
    ).first()
    mean = (sums["failed"] or 0) / (sums["n"] or 1)
    spread = mean * (1 - mean)
    # The weighted variance of the hosts' rates, less what chance alone gives.
    between = ((sums["squares"] or 0) - spread * sums["hosts"]) / (sums["n"] or 1) - mean * mean
    strength = min(1e9, max(1.0, spread / between - 1)) if between > 1e-12 else 1e9
    return hosts.withColumn("shrunk_rate", (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength))


def judge_documents(docs: DataFrame, host: str = "source", most_failures: float = 0.5) -> DataFrame:
    """The counts of ``text_counts`` with ``base_failed``, the host's ``shrunk_rate`` and ``kept``, a row per document.

    A document fails by itself with under 10 words, or with over a fifth of its words in repeated windows.
    Others are dropped only if their host's shrunk failure rate is above ``most_failures``.  A document
    without a host is judged by itself.  Repeated rows are judged one by one; an empty table gives none.
    """
    work_root(docs.sparkSession)
    counts = text_counts(docs, host)
    judged = counts.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).checkpoint()
    rates = host_rates(judged).select("host", "shrunk_rate")
    return judged.join(rates, "host", "left").withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("shrunk_rate", F.lit(0.0)) <= most_failures)
    )
