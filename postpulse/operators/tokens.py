"""From post text to terms: cleaning, tokenizing, stop terms and adjacent pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import clean_text, tokens_of
from postpulse.session import BROADCAST_ROW_LIMIT


def with_clean_text(posts: DataFrame, text_col: str = "text") -> DataFrame:
    return posts.withColumn("clean_text", clean_text(F.col(text_col)))


def with_tokens(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``tokens``: the ordered well-formed tokens of the cleaned text, repeats kept."""
    return posts.withColumn("tokens", tokens_of(clean_text(F.col(text_col))))


def explode_tokens(posts: DataFrame, keep: list[str]) -> DataFrame:
    """One row per token occurrence with its 1-based position ``pos`` and the ``keep`` columns."""
    # An inner explode would drop posts without tokens before a stream's watermark sees their time.
    return posts.select(*keep, F.posexplode_outer("tokens").alias("pos0", "term")).where("term IS NOT NULL").select(
        *keep, (F.col("pos0") + 1).alias("pos"), "term"
    )


def remove_stop_terms(terms: DataFrame, stop: DataFrame, term_col: str = "term") -> DataFrame:
    """Drop rows whose term is a stop term (exact match against the lower-cased stop set).

    The stop set is broadcast only after its size is checked; a larger set is shuffled.
    """
    stop_terms = stop.select(F.col("term").alias(term_col))
    n = stop_terms.count()
    if n <= BROADCAST_ROW_LIMIT:
        stop_terms = F.broadcast(stop_terms)
    return terms.join(stop_terms, term_col, "left_anti")


def post_terms(posts: DataFrame, stop: DataFrame, keep: list[str]) -> DataFrame:
    """Non-stop token occurrences of tokenized posts: ``keep`` columns, ``pos`` and ``term``."""
    return remove_stop_terms(explode_tokens(posts, keep), stop)


def post_bigrams(posts: DataFrame, keep: list[str]) -> DataFrame:
    """Ordered adjacent token pairs; ``pos`` is word1's 1-based position.  Stop words stay and
    dropped tokens are skipped over, so a post with k tokens gives max(k - 1, 0) pairs."""
    t = F.col("tokens")
    k = F.greatest(F.size(t) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(t, 1, k), F.slice(t, 2, k), lambda a, b: F.struct(a.alias("word1"), b.alias("word2")))
    return posts.select(*keep, F.posexplode(pairs).alias("pos0", "pair")).select(
        *keep, (F.col("pos0") + 1).alias("pos"), F.col("pair.word1").alias("word1"), F.col("pair.word2").alias("word2")
    )
