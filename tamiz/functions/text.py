"""Text normalisation as native Column expressions (no Python UDF).

Spark's ``\\w`` and ``\\s`` are ASCII-only, so word characters and whitespace
are spelled out with Unicode classes that follow Python's ``str`` definitions:
a word character is a letter, a digit or numeric character, or ``_``; a
whitespace character is a control space, an information separator, NEL or any
Unicode separator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CLASS = r"\p{L}\p{N}_"
SPACE_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"

WORD = f"[{WORD_CLASS}]"
SPACE = f"[{SPACE_CLASS}]"
NON_SPACE = f"[^{SPACE_CLASS}]"

URL_PATTERN = f"http{NON_SPACE}+|www\\.{NON_SPACE}+"
MENTION_PATTERN = f"@{WORD}+"
# Anything that is not a word character, whitespace or '#'.
JUNK_PATTERN = f"[^{WORD_CLASS}{SPACE_CLASS}#]"
# TF-IDF tokens: maximal runs of two or more word characters.
TOKEN_PATTERN = f"{WORD}{{2,}}"
WIDE_CHAR = r"[^\x00-\xFF]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repair_mojibake(text: Column | str) -> Column:
    """Undo UTF-8 that was read as Latin-1, for the whole string or not at all.

    A character above U+00FF blocks the repair; bytes that are not valid UTF-8
    keep the input. NULL becomes ''.
    """
    t = _col(text)
    decoded = F.try_validate_utf8(F.encode(t, "ISO-8859-1").cast("string"))
    return F.coalesce(F.when(~t.rlike(WIDE_CHAR), decoded), t, F.lit(""))


def remove_urls(text: Column | str) -> Column:
    """Replace ``http…`` and ``www.…`` runs of non-whitespace with a space."""
    return F.regexp_replace(_col(text), URL_PATTERN, " ")


def remove_mentions(text: Column | str) -> Column:
    """Replace ``@`` followed by word characters with a space."""
    return F.regexp_replace(_col(text), MENTION_PATTERN, " ")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse runs of Unicode whitespace to one space and trim."""
    return F.trim(F.regexp_replace(_col(text), f"{SPACE}+", " "))


def strip_text(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, like ``str.strip()``."""
    return F.regexp_replace(_col(text), f"^{SPACE}+|{SPACE}+$", "")


def clean_text(text: Column | str) -> Column:
    """Full normalisation for models.

    NULL → '', repair mojibake, lowercase, remove URLs and mentions, replace
    every character that is not a word character, whitespace or '#' with a
    space, then collapse whitespace and trim.
    """
    t = F.lower(repair_mojibake(text))
    t = remove_mentions(remove_urls(t))
    t = F.regexp_replace(t, JUNK_PATTERN, " ")
    return normalize_whitespace(t)


def word_count(clean: Column | str) -> Column:
    """Whitespace tokens of an already cleaned text (single spaces, trimmed)."""
    c = _col(clean)
    return F.when(c == "", F.lit(0)).otherwise(F.size(F.split(c, " ")))


def whitespace_tokens(clean: Column | str) -> Column:
    """Tokens of an already cleaned text; an empty text has none."""
    c = _col(clean)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, " "))


def tfidf_tokens(clean: Column | str) -> Column:
    """Unigram tokens for TF-IDF: runs of two or more word characters."""
    return F.regexp_extract_all(_col(clean), F.lit(TOKEN_PATTERN), 0)


def with_bigrams(tokens: Column) -> Column:
    """Unigrams followed by the bigrams of adjacent tokens joined by a space."""
    bigrams = F.zip_with(tokens, F.slice(tokens, 2, 1 << 30), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(tokens, F.filter(bigrams, lambda x: x.isNotNull()))


def is_invalid_text(text: Column | str) -> Column:
    """NULL, blank after stripping, or the words nan / none / null in any case."""
    t = _col(text)
    stripped = F.lower(strip_text(t.cast("string")))
    return t.isNull() | stripped.isin("", "nan", "none", "null")
