"""Edge cases of post-line parsing, text cleaning, tokenizing, stop terms and age bands."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.functions.text import TOKEN_PATTERN, age_band, clean_text, tokens_of
from postpulse.operators.parse import parse_post_lines
from postpulse.operators.tokens import post_bigrams, with_tokens
from postpulse.plans import topic
from postpulse.sources.archive import archive_posts
from postpulse.sources.stop import stop_terms, unmatchable_stop_entries
from tests.conftest import feed_rows, write_tables

T = "2024-01-01 00:00:01"

# Post lines made up for the test, most of them deliberately malformed.
PARSE_CASES = [
    (f"{T}\tann\thi\t21\tf", None),
    (f"{T}\tann\t\t21\tf", None),
    (f"{T}\tann\thi\t21\tf\t\t", None),
    (f"{T}\tann\thi\t21\t", "field_count"),
    (f"{T}\tann\thi\tthere\t21\tf", "field_count"),
    (f"{T}\tann\thi\told\tf", "bad_age"),
    (f"yesterday\tann\thi\t21\tf", "bad_time"),
    (f"{T}\tann\thi\t 21\tf", "bad_age"),
    (f"{T}\tann\thi\t+21\tf", "bad_age"),
    (f"{T}\tann\thi\t95\tF", None),
    (f"{T}\tann\thi\t2147483648\tf", "bad_age"),
    ("2024-02-30 00:00:01\tann\thi\t21\tf", "bad_time"),
    ("2024-1-01 00:00:01\tann\thi\t21\tf", "bad_time"),
    (f"{T}\tann\tline one\nline two\t21\tm", None),
    ("", "field_count"),
]


def test_parse_rules(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(PARSE_CASES)], "id INT, line STRING")
    got = {r["id"]: r["reject_reason"] for r in parse_post_lines(df, on_error="flag").collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(PARSE_CASES)}


def test_parse_keeps_fields(spark):
    df = spark.createDataFrame([(f"{T}\tann\t  two  spaces \t21\tf\t\t",)], "line STRING")
    row = parse_post_lines(df).collect()[0]
    assert (row.user_name, row.text, row.age, row.gender) == ("ann", "  two  spaces ", 21, "f")
    assert row.ts.strftime("%Y-%m-%d %H:%M:%S") == T


def test_parse_fail_mode(spark):
    df = spark.createDataFrame([("garbage",)], "line STRING")
    with pytest.raises(ValueError):
        parse_post_lines(df, on_error="fail")


def test_records_split_into_posts_and_quarantine(spark):
    # Made up for the test: a tombstone and a payload with a deliberately invalid UTF-8 byte.
    lines = [line for line, _ in PARSE_CASES] + [None, b"2024-01-01 00:00:09\tb\\xe9\tcaf\xe9\t30\to"]
    folder = write_tables(spark, {"feed_records": feed_rows(lines)})
    posts = {r.msg_offset for r in topic.parse_feed_posts(spark, folder).collect()}
    from postpulse.sources.feed import rejected_records
    from postpulse.sources.tables import read_table

    bad = {r.msg_offset: r.reason for r in rejected_records(read_table(spark, folder, "feed_records")).collect()}
    assert posts.isdisjoint(bad) and posts | set(bad) == set(range(len(lines)))
    assert bad[len(lines) - 2] == "tombstone"
    assert len(lines) - 1 in posts


TOKEN_CASES = [
    ("Good morning, WORLD!", ["good", "morning", "world"]),
    ("@bob don't re-run snake_case", ["bob", "dont", "rerun", "snakecase"]),
    ("see http://t.co/Ab1 &amp; more", ["see", "httptcoab1", "amp", "more"]),
    ("#F1 #2009 #1a ##go a#b c# #a#b #", ["#f1", "##go", "a#b"]),
    ("2day 2009 b4", ["2day", "b4"]),
    ("nice café today", ["nice", "today"]),
    ("it’s fine", ["fine"]),
    ("wait...what", ["waitwhat"]),
    ("!!!", []),
    ("", []),
    ("tab\there\nnew\x0bline", ["tab", "here", "new", "line"]),
    ("no\u00a0break and x\u2028y", ["and"]),
]


def test_tokenizer_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKEN_CASES] + [(None,)], "text STRING")
    got = [r.tokens for r in with_tokens(df).collect()]
    assert got == [toks for _, toks in TOKEN_CASES] + [None]


def test_clean_text_keeps_ends_and_other_spaces(spark):
    df = spark.createDataFrame([("  Hi,\t\tThere! X ",)], "text STRING")
    assert df.select(clean_text(F.col("text"))).first()[0] == " hi there x "


ascii_text = st.text(alphabet=st.characters(min_codepoint=9, max_codepoint=0x2030), max_size=60)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(ascii_text, min_size=1, max_size=8))
def test_tokens_and_pairs_properties(spark, texts):
    import re

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id INT, text STRING")
    tok = with_tokens(df)
    rows = {r.id: r.tokens for r in tok.collect()}
    for toks in rows.values():
        assert all(re.fullmatch(TOKEN_PATTERN, t) for t in toks)
    pairs = post_bigrams(tok, ["id"]).groupBy("id").count().collect()
    counts = {r.id: r["count"] for r in pairs}
    for i, toks in rows.items():
        assert counts.get(i, 0) == max(len(toks) - 1, 0)


def test_bigrams_bridge_dropped_tokens(spark):
    df = with_tokens(spark.createDataFrame([(1, "nice café today the end")], "id INT, text STRING"))
    got = [(r.pos, r.word1, r.word2) for r in post_bigrams(df, ["id"]).orderBy("pos").collect()]
    assert got == [(1, "nice", "today"), (2, "today", "the"), (3, "the", "end")]


def test_stop_terms(spark):
    entries = spark.createDataFrame([("The",), ("the",), ("THE",), ("don't",), ("",), ("a ",), ("#tag",)], "entry STRING")
    assert sorted(r.term for r in stop_terms(entries).collect()) == ["", "#tag", "a ", "don't", "the"]
    odd = {r.entry: r.occurrences for r in unmatchable_stop_entries(entries).collect()}
    assert odd == {"don't": 1, "": 1, "a ": 1}


def test_stop_terms_remove_exact_tokens_only(spark):
    from postpulse.operators.tokens import post_terms

    posts = with_tokens(spark.createDataFrame([(1, "The dont #the don't")], "id INT, text STRING"))
    stop = stop_terms(spark.createDataFrame([("The",), ("the",), ("don't",)], "entry STRING"))
    assert [r.term for r in post_terms(posts, stop, ["id"]).orderBy("pos").collect()] == ["dont", "#the", "dont"]


def test_age_bands(spark):
    df = spark.createDataFrame([(a,) for a in [5, 19, 20, 29, 59, 60, 69, 70, 95, -3]], "age INT")
    got = [r[0] for r in df.select(age_band(F.col("age"))).collect()]
    assert got == ["10s", "10s", "20s", "20s", "50s", "60s", "60s", None, None, "10s"]


# Archive export lines made up for the test.
ARCHIVE_CASES = [
    ('"a","b","c","d","ann","  Work,   today "', ("ann", "Work, today")),
    ('"a","b","c","d","bob","say ""hi"" now"', ("bob", "say hi now")),
    ('"a","b","c","d","cy","one","two"', ("cy", "one")),
    ('"a","b","c","d","dee"', None),
    ('"post_id","created_at","lang","client","user_name","text"', ("user_name", "text")),
    ('"a","b","c","d","\u00a0 eve\u3000","x\u2028\u2028y"', ("eve", "x y")),
]


def test_archive_lines(spark):
    df = spark.createDataFrame([("f", line) for line, _ in ARCHIVE_CASES], "source_file STRING, line STRING")
    got = [(r.user_name, r.text) for r in archive_posts(df).collect()]
    assert got == [exp for _, exp in ARCHIVE_CASES if exp is not None]


def test_tokens_of_matches_python(spark):
    import re

    texts = ["Hello World #Tag a#b ##x 123 x2 _y_ done.", "\tlead and trail  "]
    df = spark.createDataFrame([(t,) for t in texts], "text STRING")
    got = [r[0] for r in df.select(tokens_of(clean_text(F.col("text")))).collect()]
    punct = "!\"$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
    for text, toks in zip(texts, got):
        clean = re.sub(r"[ \t\n\x0b\f\r]+", " ", "".join(c for c in text if c not in punct)).lower()
        assert toks == [t for t in clean.split(" ") if re.fullmatch(TOKEN_PATTERN, t)]
