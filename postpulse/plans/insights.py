"""Analyses over the whole topic: minute trends, bursts, completion, association, clusters,
sketches and the watch-list series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.text import age_band
from postpulse.functions.time import epoch_seconds, pane_end, ts_literal
from postpulse.operators.graph import connected_components
from postpulse.operators.ranking import top_k
from postpulse.operators.windows import WINDOW_SIZE_S, WINDOW_SLIDE_S, interval, tumbling_counts, window_counts
from postpulse.plans.inputs import TopicInputs
from postpulse.session import BROADCAST_ROW_LIMIT, work_root
from postpulse.sources.feed import RECORD_KEY


def _seconds(col: str):
    return F.unix_seconds(F.col(col))


def minute_trends_by_age_band(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` words of every whole minute for each age band (70 and over is the NULL band)."""
    t = TopicInputs(spark, tables_dir)
    words = t.words(keep=["ts", "age"]).withColumn("age_band", age_band(F.col("age")))
    counts = tumbling_counts(words, ["age_band", "word"])
    best = top_k(counts, ["minute_end", "age_band"], [F.desc("count"), F.asc("word")], n)
    return best.select("minute_end", "age_band", "rank", "word", "count")


def _minute_word_counts(t: TopicInputs) -> DataFrame:
    return tumbling_counts(t.words(keep=["ts"]), ["word"])


def term_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's count per minute, its count in the minute before (0 if none) and the change.

    The previous minute is a range frame of exactly one minute back, so a gap gives 0, and the
    window per word holds at most one row per minute of the span.
    """
    counts = _minute_word_counts(TopicInputs(spark, tables_dir))
    w = Window.partitionBy("word").orderBy(_seconds("minute_end")).rangeBetween(-60, -60)
    prev = F.coalesce(F.sum("count").over(w), F.lit(0)).cast("long")
    return counts.withColumn("previous", prev).withColumn("growth", F.col("count") - F.col("previous")).select(
        "minute_end", "word", "count", "previous", "growth"
    )


def trending_bursts(spark: SparkSession, tables_dir: str, min_count: int = 20, factor: float = 3.0,
                    history_minutes: int = 10) -> DataFrame:
    """Words whose count in a minute is at least ``min_count`` and ``factor`` times their mean over
    the preceding ``history_minutes`` minutes (a minute without the word counting 0)."""
    counts = _minute_word_counts(TopicInputs(spark, tables_dir))
    w = Window.partitionBy("word").orderBy(_seconds("minute_end")).rangeBetween(-60 * history_minutes, -60)
    baseline = F.coalesce(F.sum("count").over(w), F.lit(0)) / float(history_minutes)
    return (
        counts.withColumn("baseline", baseline.cast("double"))
        .where((F.col("count") >= min_count) & (F.col("count") >= factor * F.col("baseline")))
        .select("minute_end", "word", "count", "baseline")
    )


def emerging_terms(spark: SparkSession, tables_dir: str, first_seen_after: str = "2026-05-04 17:30:00",
                   min_total: int = 20) -> DataFrame:
    """Words first used at or after ``first_seen_after`` that reach ``min_total`` uses."""
    words = TopicInputs(spark, tables_dir).words(keep=["ts"])
    per_word = words.groupBy("word").agg(F.min("ts").alias("first_seen"), F.count(F.lit(1)).alias("total"))
    return per_word.where((F.col("first_seen") >= ts_literal(epoch_seconds(first_seen_after))) & (F.col("total") >= min_total))


def prefix_completion(spark: SparkSession, tables_dir: str, max_prefix: int = 3, n: int = 5) -> DataFrame:
    """For every prefix of 1 to ``max_prefix`` characters of a word, the ``n`` most used words."""
    totals = TopicInputs(spark, tables_dir).words(keep=[]).groupBy("word").agg(F.count(F.lit(1)).alias("total"))
    lengths = F.sequence(F.lit(1), F.least(F.length("word"), F.lit(max_prefix)))
    prefixes = totals.select(F.explode(lengths).alias("len"), "word", "total").select(
        F.col("word").substr(F.lit(1), F.col("len")).alias("prefix"), "word", "total"
    )
    best = top_k(prefixes, ["prefix"], [F.desc("total"), F.asc("word")], n)
    return best.select("prefix", "rank", "word", "total")


def _pair_counts(t: TopicInputs) -> DataFrame:
    return t.bigrams(keep=[]).groupBy("word1", "word2").agg(F.count(F.lit(1)).alias("pairs"))


def next_word_table(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """For every token, its ``n`` most frequent next tokens over the whole topic."""
    pairs = _pair_counts(TopicInputs(spark, tables_dir))
    best = top_k(pairs, ["word1"], [F.desc("pairs"), F.asc("word2")], n)
    return best.select("word1", "rank", "word2", "pairs")


def phrase_completion_chain(spark: SparkSession, tables_dir: str, board: str = "live_plot", steps: int = 5) -> DataFrame:
    """From each watched word, follow the most frequent next word (ties by word, never revisiting
    a word of the same chain) for up to ``steps`` steps.

    A chain of ``steps`` steps excludes at most ``steps`` words, so the ``steps + 1`` best
    followers of every word are enough to find each step exactly.
    """
    t = TopicInputs(spark, tables_dir)
    work_root(spark)
    followers = top_k(_pair_counts(t), ["word1"], [F.desc("pairs"), F.asc("word2")], steps + 1).select(
        F.col("word1").alias("word"), F.col("rank").alias("f_rank"), "word2"
    ).checkpoint()
    seeds = t.watch_terms(board).select(F.col("term").alias("seed"))
    small = seeds.count() <= BROADCAST_ROW_LIMIT
    chains = seeds.select("seed", F.lit(0).alias("step"), F.col("seed").alias("word"), F.array("seed").alias("seen")).checkpoint()
    out = chains.select("seed", "step", "word")
    frontier = chains
    for step in range(1, steps + 1):
        nxt = (
            (F.broadcast(frontier) if small else frontier).join(followers, "word")
            .where(~F.array_contains(F.col("seen"), F.col("word2")))
            .groupBy("seed", "seen")
            .agg(F.min_by("word2", "f_rank").alias("word"))
            .select("seed", F.lit(step).alias("step"), "word", F.array_append("seen", F.col("word")).alias("seen"))
        ).checkpoint()
        if nxt.limit(1).count() == 0:
            break
        out = out.unionByName(nxt.select("seed", "step", "word"))
        frontier = nxt
    return out


def item_pairs(sets: DataFrame, items: str, first: str, second: str) -> DataFrame:
    """Each pair of one row's sorted items; they are listed item by item, so a long post needs no long array."""
    each = sets.select(items, F.posexplode(items).alias("at", first))
    later = F.slice(items, F.col("at") + 2, F.greatest(F.size(items) - F.col("at") - 1, F.lit(0)))
    return each.select(first, F.explode(later).alias(second))


def word_pmi(spark: SparkSession, tables_dir: str, min_pair_posts: int = 10) -> DataFrame:
    """Pointwise mutual information of terms used in the same posts.

    ``pmi = log10(P * c(x, y) / (c(x) * c(y)))`` over posts with at least one term.  Since
    ``c(x, y) <= min(c(x), c(y))``, only terms in ``min_pair_posts`` or more posts can form a
    reported pair; each post's term set is cut to those before its pairs are listed, which keeps
    the result exact while removing the long tail of rare terms.
    """
    t = TopicInputs(spark, tables_dir)
    work_root(spark)
    # Each post's distinct terms feed the term counts, the post count and the pairs: made once.
    post_terms = t.terms(keep=RECORD_KEY).select(*RECORD_KEY, "term").distinct().checkpoint()
    term_posts = post_terms.groupBy("term").agg(F.count(F.lit(1)).alias("c"))
    total_posts = post_terms.select(*RECORD_KEY).distinct().count()
    frequent = term_posts.where(F.col("c") >= min_pair_posts)
    kept = post_terms.join(frequent.select("term"), "term", "left_semi")
    sets = kept.groupBy(*RECORD_KEY).agg(F.array_sort(F.collect_list("term")).alias("terms"))
    pairs = item_pairs(sets, "terms", "term_x", "term_y")
    pair_posts = pairs.groupBy("term_x", "term_y").agg(F.count(F.lit(1)).alias("pair_posts")).where(
        F.col("pair_posts") >= min_pair_posts
    )
    cx = frequent.select(F.col("term").alias("term_x"), F.col("c").alias("cx"))
    cy = frequent.select(F.col("term").alias("term_y"), F.col("c").alias("cy"))
    scored = pair_posts.join(cx, "term_x").join(cy, "term_y")
    return scored.select(
        "term_x", "term_y", "pair_posts",
        F.log10(F.lit(float(total_posts)) * F.col("pair_posts") / (F.col("cx") * F.col("cy"))).alias("pmi"),
    )


def tag_topic_clusters(spark: SparkSession, tables_dir: str, min_posts: int = 3) -> DataFrame:
    """Hashtags grouped into connected sets of tags used together in at least ``min_posts`` posts."""
    t = TopicInputs(spark, tables_dir)
    post_tags = t.tags(keep=RECORD_KEY).select(*RECORD_KEY, "tag").distinct()
    nodes = post_tags.select(F.col("tag").alias("node")).distinct()
    sets = post_tags.groupBy(*RECORD_KEY).agg(F.array_sort(F.collect_list("tag")).alias("tags")).where(F.size("tags") > 1)
    pairs = item_pairs(sets, "tags", "src", "dst")
    edges = pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("posts")).where(F.col("posts") >= min_posts)
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("tag"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def approx_top_words_per_window(spark: SparkSession, tables_dir: str, n: int = 10, max_items: int = 10_000,
                                size_s: int = WINDOW_SIZE_S, slide_s: int = WINDOW_SLIDE_S) -> DataFrame:
    """Approximate ``n`` most used words of every sliding window with a bounded frequent-items
    sketch per window (``approx_top_k``): estimates never fall below the true count and exceed
    it by a small fraction of the window's total."""
    words = TopicInputs(spark, tables_dir).words(keep=["ts"])
    w = F.window("ts", interval(size_s), interval(slide_s))
    sketched = words.groupBy(w.alias("window")).agg(F.expr(f"approx_top_k(word, {n}, {max_items})").alias("top"))
    items = sketched.select(F.col("window.end").alias("window_end"), F.explode("top").alias("it")).select(
        "window_end", F.col("it.item").alias("word"), F.col("it.count").cast("long").alias("estimate")
    )
    best = top_k(items, ["window_end"], [F.desc("estimate"), F.asc("word")], n)
    return best.select("window_end", F.col("rank").cast("int").alias("rank"), "word", "estimate")


def approx_distinct_posters_per_tag(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct posters of each hashtag per whole minute (HyperLogLog++ sketches)."""
    tags = TopicInputs(spark, tables_dir).tags(keep=["ts", "user_name"])
    return tags.groupBy(pane_end(F.col("ts"), 60).alias("minute_end"), "tag").agg(
        F.approx_count_distinct("user_name", rsd).alias("users")
    )


def watch_series_backfill(spark: SparkSession, tables_dir: str, board: str = "live_plot",
                          start: str = "2026-05-04 17:00:05", end: str = "2026-05-04 20:00:00",
                          size_s: int = WINDOW_SIZE_S, slide_s: int = WINDOW_SLIDE_S) -> DataFrame:
    """Zero-filled per-window counts of every watched term of a board on the grid from ``start``
    to ``end``.  The grid is generated per target (no join of all pairs), and counts come only
    from posts inside the grid's span whose terms are targets."""
    t = TopicInputs(spark, tables_dir)
    start_s, end_s = epoch_seconds(start), epoch_seconds(end)
    targets = t.watch_terms(board)
    if targets.count() <= BROADCAST_ROW_LIMIT:
        targets = F.broadcast(targets)
    posts = t.posts.where((F.col("ts") >= ts_literal(start_s - size_s)) & (F.col("ts") < ts_literal(end_s)))
    occ = t.terms(posts, keep=["ts"]).join(targets, "term", "left_semi")
    counts = window_counts(occ, ["term"], size_s=size_s, slide_s=slide_s)
    grid = targets.select(
        "term",
        F.explode(F.sequence(ts_literal(start_s), ts_literal(end_s), F.expr(f"INTERVAL {slide_s} SECONDS"))).alias("window_end"),
    )
    return grid.join(counts, ["window_end", "term"], "left").select(
        "window_end", "term", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def poster_activity_rate(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most active user names of every whole minute, with their share of that minute's
    posts, to spot accounts (relays, bots) that dominate the feed.  Re-sent copies count."""
    posts = TopicInputs(spark, tables_dir).posts.select(pane_end(F.col("ts"), 60).alias("minute_end"), "user_name")
    per_user = posts.groupBy("minute_end", "user_name").agg(F.count(F.lit(1)).alias("posts"))
    totals = per_user.groupBy("minute_end").agg(F.sum("posts").alias("all_posts"))
    best = top_k(per_user, ["minute_end"], [F.desc("posts"), F.asc("user_name")], n)
    return best.join(totals, "minute_end").select(
        "minute_end", F.col("rank").cast("int").alias("rank"), "user_name", "posts",
        (F.col("posts") / F.col("all_posts")).alias("share"),
    )


def tag_share_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hashtag's uses per whole hour and age band, and its share of all tag uses of that
    hour and band: which audiences carry a tag."""
    tags = TopicInputs(spark, tables_dir).tags(keep=["ts", "age"]).withColumn("age_band", age_band(F.col("age")))
    uses = tags.groupBy(pane_end(F.col("ts"), 3600).alias("hour_end"), "age_band", "tag").agg(F.count(F.lit(1)).alias("uses"))
    # Totals per hour and band are a small table; joining them avoids a window over all tags of a band.
    totals = uses.groupBy(F.col("hour_end").alias("t_hour"), F.col("age_band").alias("t_band")).agg(
        F.sum("uses").alias("all_uses")
    )
    # The NULL band (70 and over) is a group of its own, so the bands are matched null-safely.
    same = (F.col("hour_end") == F.col("t_hour")) & F.col("age_band").eqNullSafe(F.col("t_band"))
    return uses.join(totals, same, "left").select(
        "hour_end", "age_band", "tag", "uses", (F.col("uses") / F.col("all_uses")).alias("share")
    )
