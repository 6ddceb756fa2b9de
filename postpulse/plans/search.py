"""The search box: what to suggest after two typed words or once a second word has begun, and which word was meant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.ranking import top_k
from postpulse.plans.inputs import TopicInputs
from postpulse.session import fresh_folder, work_root

#: Files of a written index.  Each typed text lies in one of them.
INDEX_PARTS = 64
_SUGGESTIONS = "shape STRING, typed STRING, rank INT, suggestion STRING, total BIGINT"


def suggestions(tokenized: DataFrame, n: int = 5, longest_part: int = 3) -> DataFrame:
    """``shape, typed, rank, suggestion, total``: the ``n`` most frequent continuations of each typed text.

    ``two_words`` are two words with the next one, ``word_and_part`` a word and the first letters of the next.
    """
    t = F.col("tokens")
    # Each place of two tokens with the one after them, NULL at the end of a post.
    places = F.transform(F.slice(t, 2, F.greatest(F.size(t) - 1, F.lit(0))), lambda b, i: F.struct(
        F.get(t, i).alias("a"), b.alias("b"), F.get(t, i + 2).alias("c")))
    triples = tokenized.select(F.explode(places).alias("p")).groupBy("p.a", "p.b", "p.c").agg(F.count(F.lit(1)).alias("total"))
    following = triples.where("c IS NOT NULL").select(
        F.lit("two_words").alias("shape"), F.concat_ws(" ", "a", "b").alias("typed"), F.col("c").alias("suggestion"), "total")
    lengths = F.sequence(F.lit(1), F.least(F.length("b"), F.lit(longest_part)))
    begun = triples.groupBy("a", "b").agg(F.sum("total").alias("total")).select("a", "b", "total", F.explode(lengths).alias("length")).select(
        F.lit("word_and_part").alias("shape"), F.concat_ws(" ", "a", F.col("b").substr(F.lit(1), F.col("length"))).alias("typed"),
        F.col("b").alias("suggestion"), "total")
    best = top_k(following.unionByName(begun), ["shape", "typed"], [F.desc("total"), F.asc("suggestion")], n)
    return best.select("shape", "typed", F.col("rank").cast("int").alias("rank"), "suggestion", "total")


def _part(typed: Column) -> Column:
    return F.pmod(F.xxhash64(typed), F.lit(INDEX_PARTS)).cast("int")


def write_index(rows: DataFrame, path: str) -> None:
    """Write suggestions in ``INDEX_PARTS`` files, each sorted by typed text."""
    placed = rows.withColumn("part", _part(F.col("typed"))).repartition(INDEX_PARTS, "part")
    placed.sortWithinPartitions("part", "typed", "shape", "rank").write.mode("errorifexists").partitionBy("part").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SUGGESTIONS}, part INT").parquet(path)


def look_up(spark: SparkSession, path: str, typed: str) -> DataFrame:
    """``shape, rank, suggestion, total`` for a typed text, in any letter case; one file is read."""
    wanted = F.lit(typed.lower())
    rows = read_index(spark, path).where((F.col("part") == _part(wanted)) & (F.col("typed") == wanted))
    return rows.select("shape", "rank", "suggestion", "total").orderBy("shape", "rank")


def search_suggestion_index(spark: SparkSession, tables_dir: str, n: int = 5, out_root: str | None = None) -> DataFrame:
    """Build and write the search box's index from all posts of the topic."""
    path = f"{out_root or fresh_folder(spark, 'search')}/suggestions"
    write_index(suggestions(TopicInputs(spark, tables_dir).tokenized(), n), path)
    return read_index(spark, path).drop("part")


def _without(word: Column, at: Column) -> Column:
    """``word`` without its character at ``at``, counted from 1; the whole word for 0."""
    return F.concat(F.substr(word, F.lit(1), at - 1), F.substr(word, at + 1))


def corrections(words: DataFrame, least_length: int = 4, ratio: int = 10) -> DataFrame:
    """``typed, suggestion, typed_uses, suggestion_uses`` for each rare word one edit away from a much more common one.

    ``words.word`` has a row for each use.  An edit inserts, deletes or replaces a character or swaps two neighbours.  Two
    words one edit apart are equal once a character is taken out of one or of both, so they meet under a hash of what is
    left, at most a few dozen words a character, and no two words are compared otherwise.
    """
    work_root(words.sparkSession)
    uses = words.groupBy("word").agg(F.count(F.lit(1)).alias("uses")).checkpoint()
    cuts = F.transform(F.sequence(F.lit(0), F.length("word")), lambda at: F.struct(
        F.xxhash64(_without(F.col("word"), at)).alias("left"), at.alias("at"), F.when(at > 0, F.substr("word", at, F.lit(1))).alias("letter")))
    rare = uses.where(F.length("word") >= least_length).select(F.col("word").alias("typed"), F.col("uses").alias("typed_uses"), F.inline(cuts))
    common = uses.where(F.col("uses") >= ratio).select(
        F.col("word").alias("suggestion"), F.col("uses").alias("suggestion_uses"), F.inline(cuts)).withColumnsRenamed({"at": "at2", "letter": "letter2"})
    one_edit = (
        ((F.col("at") == 0) != (F.col("at2") == 0)) | ((F.col("at") > 0) & (F.col("at") == F.col("at2")))
        | ((F.abs(F.col("at") - F.col("at2")) == 1) & (F.col("letter") == F.col("letter2")))
    )
    same = _without(F.col("typed"), F.col("at")) == _without(F.col("suggestion"), F.col("at2"))
    close = rare.join(common, "left").where((F.col("suggestion_uses") >= ratio * F.col("typed_uses")) & one_edit & same)
    best = F.min(F.struct((-F.col("suggestion_uses")).alias("rank"), "suggestion", "suggestion_uses")).alias("best")
    return close.groupBy("typed", "typed_uses").agg(best).select("typed", "best.suggestion", "typed_uses", "best.suggestion_uses")


def search_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling help from the words of all posts of the topic."""
    return corrections(TopicInputs(spark, tables_dir).words(keep=[]))
