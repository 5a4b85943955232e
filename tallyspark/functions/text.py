"""Words, case folding and whole-word matching.

A word is a maximal run of Unicode letters, Unicode numbers and underscores.
Java's ``\\w`` is ASCII-only, so the class is spelled out with Unicode
properties; ``lower`` is Spark's locale-independent Unicode lower-casing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character class of word characters: Unicode letters, numbers, underscore.
WORD_CHARS = r"[\p{L}\p{N}_]"
_WORD_RUN = WORD_CHARS + "+"
_NOT_AFTER_WORD = r"(?<![\p{L}\p{N}_])"
_NOT_BEFORE_WORD = r"(?![\p{L}\p{N}_])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_case(c: Column | str) -> Column:
    """Unicode default lower-casing."""
    return F.lower(_col(c))


def tokenize(c: Column | str) -> Column:
    """Array of the words of ``c`` in order, never holding an empty word."""
    return F.regexp_extract_all(_col(c), F.lit(_WORD_RUN), 0)


def tokenize_then_fold(c: Column | str) -> Column:
    """Split into words first, then lower-case each word.

    The order matters: lower-casing can produce characters that are not word
    characters (``İ`` becomes ``i`` plus a combining dot), and this order keeps
    such a word whole.
    """
    return F.transform(tokenize(c), lambda w: F.lower(w))


def _single_word(term: Column) -> Column:
    return term.rlike("^" + _WORD_RUN + "$")


def has_token(c: Column | str, word: str) -> Column:
    """True when the lower-cased ``word`` is one of the words of the
    lower-cased line (lower-case first, then split).

    Expressed as a bounded regular-expression search on the lower-cased line
    instead of materialising the word array; a cheap substring test runs
    first.  A term that is not a single word matches nothing.
    """
    if word is None or word == "":
        raise ValueError("a non-empty search word is required")
    term = F.lower(F.lit(word))
    line = F.lower(_col(c))
    pattern = F.concat(F.lit(_NOT_AFTER_WORD + r"\Q"), term, F.lit(r"\E" + _NOT_BEFORE_WORD))
    found = F.when(_single_word(term), line.contains(term) & F.regexp_like(line, pattern))
    return F.coalesce(found, F.lit(False)) & _col(c).isNotNull()


def matches_word(c: Column | str, pattern: str) -> Column:
    """True when some match of ``pattern`` (alternatives grouped) lies between
    word boundaries, ignoring case for all Unicode letters.

    The boundary is: previous character absent or not a word character, and
    next character absent or not a word character.
    """
    if pattern is None or pattern == "":
        raise ValueError("a non-empty pattern is required")
    regex = "(?iu)" + _NOT_AFTER_WORD + "(?:" + pattern + ")" + _NOT_BEFORE_WORD
    return F.coalesce(_col(c).rlike(regex), F.lit(False))
