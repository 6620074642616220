"""Menu text cleaning as ``Column -> Column`` functions.

All steps are built-in regular-expression and array functions, so they run inside the
JVM with whole-stage code generation and never leave for Python. Java's ``\\s`` is
ASCII-only by default; ``(?U)`` makes it follow the Unicode ``White_Space`` property, so a
no-break space ends a link and counts as a word boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder texts the menu scraper stores when there is no real menu:
# "no lunch list found for this day" and "closed". Matched as case-sensitive substrings.
NO_MENU_MARKERS = ["Lounaslistaa ei löytynyt tälle päivälle", "SULJETTU"]

# Restaurant-specific words left out of the word counts, compared after lemmatization.
DOMAIN_STOP_WORDS = ["sulo", "brgr", "burger", "salaattipöytä"]

# Letters kept in menu words besides ASCII: the Finnish and Swedish vowels.
EXTRA_LETTERS = "äÄöÖåÅ"

# White space around links and notes includes the separators U+001C to U+001F.
URL_PATTERN = r"(?U)http[^\s\x1C-\x1F]+"
BRACKETED_NOTE_PATTERN = r"(?U)[\s\x1C-\x1F]*\([^)]*\)"
NON_WORD_CHAR_PATTERN = rf"[^a-zA-Z{EXTRA_LETTERS}\p{{Nd}}]"
DIGITS_ONLY_PATTERN = r"^\p{Nd}+$"
BLANK_PATTERN = r"(?U)^\s*$"
WHITESPACE_RUN_PATTERN = r"(?U)\s+"


def strip_urls(text: Column) -> Column:
    """Delete ``http`` and the run of non-whitespace after it (a touching ``)`` goes too)."""
    return F.regexp_replace(text, URL_PATTERN, "")


def strip_parentheses(text: Column) -> Column:
    """Replace each ``(...)`` note, with the whitespace before it, by one space; no nesting."""
    return F.regexp_replace(text, BRACKETED_NOTE_PATTERN, " ")


def keep_alphanumeric(text: Column) -> Column:
    """Replace every character other than ASCII letters, ``äÄöÖåÅ`` and digits by a space."""
    return F.regexp_replace(text, NON_WORD_CHAR_PATTERN, " ")


def lowercase(text: Column) -> Column:
    """Lower-case the text."""
    return F.lower(text)


def normalize_menu_text(text: Column) -> Column:
    """Links, then bracketed notes, then other characters removed; lower-cased last."""
    return lowercase(keep_alphanumeric(strip_parentheses(strip_urls(text))))


def tokenize(text: Column) -> Column:
    """Split normalized text at runs of spaces into an ordered word array."""
    return F.array_remove(F.split(text, " +"), "")


def is_digits(token: Column) -> Column:
    """Made only of (Unicode) decimal digits."""
    return token.rlike(DIGITS_ONLY_PATTERN)


def is_blank(token: Column) -> Column:
    """Empty or made only of (Unicode) whitespace."""
    return token.rlike(BLANK_PATTERN)


def clean_words(text: Column) -> Column:
    """Whitespace-separated pieces stripped to letters and digits, case kept.

    Pieces that are only whitespace or exactly ``,`` are dropped first; characters other
    than ASCII letters, ``äÄöÖåÅ`` and digits are deleted (not replaced), and pieces left
    empty are dropped.
    """
    pieces = F.filter(F.split(text, WHITESPACE_RUN_PATTERN), lambda p: (p != F.lit("")) & (p != F.lit(",")))
    stripped = F.transform(pieces, lambda p: F.regexp_replace(p, NON_WORD_CHAR_PATTERN, ""))
    return F.filter(stripped, lambda p: p != F.lit(""))


def array_to_string(words: Column, sep: str = ",") -> Column:
    """Join a word array with ``sep``; an empty array gives the empty string."""
    return F.array_join(words, sep)


def display_label(name: Column, prefix: str = "") -> Column:
    """``prefix`` plus the name with its first character in title case and the rest lower-cased.

    The rest is taken from the whole name in lower case, as some letters depend on those before them.
    """
    first = F.substring(name, 1, 1)
    rest = F.substr(F.lower(name), F.char_length(F.lower(first)) + 1)
    return F.concat(F.lit(prefix), F.initcap(first), rest)


def is_usable_menu(text: Column, markers: list[str] = NO_MENU_MARKERS) -> Column:
    """Not NULL, not empty and holding none of the placeholder markers."""
    cond = text.isNotNull() & (text != F.lit(""))
    for marker in markers:
        cond = cond & ~text.contains(marker)
    return cond


def matches(text: Column, pattern: str) -> Column:
    """Case-sensitive SQL ``LIKE``: ``%`` and ``_`` are wildcards, anything else is literal."""
    return text.like(pattern)


# Array forms of the token filters, for word lists held in an array column. They keep
# order and repeats. The word-statistics jobs apply the same rules to exploded tokens,
# where the stop list and lexicon can be tables of any size.


def drop_stop_words(tokens: Column, words: list[str]) -> Column:
    """Remove tokens equal to one of ``words`` (exact comparison)."""
    return F.filter(tokens, lambda t: ~t.isin(*words))


def drop_non_words(tokens: Column) -> Column:
    """Remove blank tokens and tokens made only of digits."""
    return F.filter(tokens, lambda t: ~is_blank(t) & ~is_digits(t))


def drop_blank_tokens(tokens: Column) -> Column:
    """Remove empty and whitespace-only tokens."""
    return F.filter(tokens, lambda t: ~is_blank(t))


def drop_domain_words(tokens: Column, words: list[str] = DOMAIN_STOP_WORDS) -> Column:
    """Remove the domain stop words; unlike ``array_except`` repeats of other words stay."""
    return F.filter(tokens, lambda t: ~t.isin(*words))
