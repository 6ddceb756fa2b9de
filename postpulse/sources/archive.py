"""The quoted CSV archive export of older posts.

Lines are ``"post id","created at","lang","client","user name","text"``.  Splitting on the three
characters ``","`` (not a CSV reader, whose quote handling differs) keeps the export's own
behaviour: a text holding ``","`` splits into more pieces and only its first part is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it: Unicode White_Space plus the separators 0x1C-0x1F.
UNICODE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def tidy_piece(piece: Column) -> Column:
    """Delete every double quote, strip white space at both ends, collapse inner runs to one space."""
    no_quotes = F.regexp_replace(piece, '"', "")
    stripped = F.regexp_replace(no_quotes, rf"\A{UNICODE_SPACE}+|{UNICODE_SPACE}+\z", "")
    return F.regexp_replace(stripped, rf"{UNICODE_SPACE}+", " ")


def archive_posts(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """``user_name`` and ``text`` of archive lines with at least six pieces; others are skipped.
    Header lines are not special: they have six pieces too."""
    keep = keep if keep is not None else ["source_file"]
    pieces = F.split(F.col(line_col), '","', -1)
    return lines.where(F.size(pieces) >= 6).select(
        *keep,
        tidy_piece(F.get(pieces, 4)).alias("user_name"),
        tidy_piece(F.get(pieces, 5)).alias("text"),
    )
