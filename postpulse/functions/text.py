"""Column expressions for decoding, cleaning and classifying post text.

All of them are Spark built-ins, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 31 ASCII punctuation characters other than '#', deleted from post text:
# ! " $ % & ' ( ) * + , - . / : ; < = > ? @ [ \ ] ^ _ ` { | } ~
PUNCTUATION_EXCEPT_HASH = r"""[!"$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]"""
# ASCII white space that separates tokens: space, tab, newline, vertical tab, form feed, return.
ASCII_SPACE_RUN = r"[ \t\n\x0B\f\r]+"
# A well-formed token: optional letters or digits, optional '#'s, then a letter and more.
TOKEN_PATTERN = r"[a-z0-9]*#*[a-z][a-z0-9]*"
# A word is a token without '#'; a tag is '#' followed by a letter and letters or digits.
WORD_PATTERN = r"[a-z0-9]*[a-z][a-z0-9]*"
TAG_PATTERN = r"#[a-z][a-z0-9]*"


def full_match(col: Column, pattern: str) -> Column:
    """True when the whole string matches ``pattern``.

    ``rlike`` finds substrings and ``$`` also matches before a final line terminator, so the
    pattern is wrapped in ``\\A`` and ``\\z``.
    """
    return col.rlike(rf"\A(?:{pattern})\z")


def utf8_text(payload: Column) -> Column:
    """Bytes decoded as UTF-8, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def is_utf8(payload: Column) -> Column:
    return F.is_valid_utf8(payload.cast("string"))


def latin1_text(payload: Column) -> Column:
    """Bytes decoded as ISO-8859-1: every byte is one character."""
    return F.decode(payload, "ISO-8859-1")


def clean_text(text: Column) -> Column:
    """Delete punctuation other than '#', turn each run of ASCII white space into one space,
    lower-case.  The ends are not trimmed and other white space (U+00A0) is kept."""
    return F.lower(F.regexp_replace(F.regexp_replace(text, PUNCTUATION_EXCEPT_HASH, ""), ASCII_SPACE_RUN, " "))


def tokens_of(clean: Column) -> Column:
    """The space-separated pieces of cleaned text that are well-formed tokens, in order."""
    return F.filter(F.split(clean, " "), lambda t: full_match(t, TOKEN_PATTERN))


def is_word(term: Column) -> Column:
    """Words among tokens.  A token is ``x #* y`` with x, y free of '#', so it is a word
    exactly when it holds no '#'."""
    return F.instr(term, "#") == 0


def is_tag(term: Column) -> Column:
    """Tags among tokens: a token is a tag exactly when it starts with one '#' and not two."""
    return term.startswith("#") & ~term.startswith("##")


def age_band(age: Column) -> Column:
    """Decade bands '10s' (under 20) to '60s'; 70 and over gives NULL."""
    return (
        F.when(age < 20, "10s")
        .when(age < 30, "20s")
        .when(age < 40, "30s")
        .when(age < 50, "40s")
        .when(age < 60, "50s")
        .when(age < 70, "60s")
    )


def gender_label(gender: Column) -> Column:
    """Display label of the three known genders; any other value gives NULL."""
    return F.when(gender == "f", "female").when(gender == "m", "male").when(gender == "o", "other")
