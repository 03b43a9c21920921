"""Text cleaning as built-in Spark column expressions.

Two cleaners exist and they are deliberately different:

* ``scrub`` is the ingest cleaner: one left-to-right regex pass that deletes
  links, short links, retweet markers and handles, then trims spaces.
* ``normalize`` is the general normaliser used before storing or training:
  seven steps in a fixed order, after which texts longer than the limit are
  dropped (not cut).

Every step is a JVM-side expression, so a whole cleaning chain stays inside one
whole-stage-codegen span.  No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Python's str.isspace() characters: U+0009-000D, U+001C-0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000 (29 code points).
PY_WHITESPACE = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
PY_WHITESPACE_CHARS = "".join(chr(c) for c in PY_WHITESPACE)

# The same set as a regex class body, usable by Java regex and RE2 alike.
PY_WHITESPACE_CLASS = (
    r"\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)

# ASCII whitespace (space, U+0009-000D): what the ingest scrub treats as a gap.
ASCII_WHITESPACE_CLASS = r"\x{9}-\x{d} "

# A handle in the ingest scrub: '@', an ASCII letter, then one or more ASCII
# letters, digits, '_' or '-'.
SCRUB_HANDLE = r"@[A-Za-z][A-Za-z0-9_-]+"

# The ingest scrub, tried in this order at each position: a link starting with
# 'http', a 'bit.ly' short link, a retweet marker 'RT <ws><handle>', a handle.
SCRUB_PATTERN = "|".join(
    [
        rf"http[^{ASCII_WHITESPACE_CLASS}]+",
        rf"bit\.ly[^{ASCII_WHITESPACE_CLASS}]+",
        rf"RT[{ASCII_WHITESPACE_CLASS}]{SCRUB_HANDLE}",
        SCRUB_HANDLE,
    ]
)

# Normaliser patterns: a link is 'http' plus one or more non-whitespace
# characters (Python whitespace); a mention is '@' plus ASCII word characters.
URL_PATTERN = rf"http[^{PY_WHITESPACE_CLASS}]+"
MENTION_PATTERN = r"@[A-Za-z0-9_]+"

# Characters stripped from both ends right after line feeds are deleted.
COLON_SPACE = ": "

NBSP = "\u00a0"
MAX_CHARS = 280

# A token for keyword rules: a maximal run of letters (any script), decimal
# digits and '_'.
TOKEN_CLASS = r"\p{L}\p{Nd}_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- ingest scrub


def scrub_noise(text: Column | str) -> Column:
    """Delete links, short links, retweet markers and handles in one pass, then
    trim spaces.  One alternation keeps the single-pass semantics: a deletion
    can neither create nor destroy a later match."""
    return trim_spaces(F.regexp_replace(_col(text), F.lit(SCRUB_PATTERN), F.lit("")))


def trim_spaces(text: Column | str) -> Column:
    """Trim U+0020 only; tabs, line feeds and no-break spaces stay."""
    return F.btrim(_col(text), F.lit(" "))


# ----------------------------------------------------------- normaliser steps


def remove_newlines(text: Column | str) -> Column:
    """Delete every U+000A, joining the pieces without a space."""
    return F.replace(_col(text), F.lit("\n"), F.lit(""))


def strip_colons(text: Column | str) -> Column:
    """Strip any run of ':' and ' ' from both ends."""
    return F.btrim(_col(text), F.lit(COLON_SPACE))


def strip_whitespace(text: Column | str) -> Column:
    """Strip Python whitespace (the 29 code points above) from both ends."""
    return F.btrim(_col(text), F.lit(PY_WHITESPACE_CHARS))


def remove_urls(text: Column | str) -> Column:
    """Delete 'http' (lower case) plus the non-whitespace run after it."""
    return F.regexp_replace(_col(text), F.lit(URL_PATTERN), F.lit(""))


def unescape_ampersand(text: Column | str) -> Column:
    """Replace each '&amp;' with '&', once, left to right."""
    return F.replace(_col(text), F.lit("&amp;"), F.lit("&"))


def remove_mentions(text: Column | str) -> Column:
    """Delete '@' plus one or more ASCII letters, digits or '_'."""
    return F.regexp_replace(_col(text), F.lit(MENTION_PATTERN), F.lit(""))


def remove_nbsp(text: Column | str) -> Column:
    """Delete every U+00A0."""
    return F.replace(_col(text), F.lit(NBSP), F.lit(""))


def normalize(text: Column | str) -> Column:
    """The seven normaliser steps, in their fixed order.  The order matters:
    stripping comes before deletion, so the result may start or end with a
    space and the function is not idempotent."""
    out = _col(text)
    for step in (
        remove_newlines,
        strip_colons,
        strip_whitespace,
        remove_urls,
        unescape_ampersand,
        remove_mentions,
        remove_nbsp,
    ):
        out = step(out)
    return out


def fits(text: Column | str, max_chars: int = MAX_CHARS) -> Column:
    """True when the text has at most ``max_chars`` code points; NULL for NULL."""
    return F.length(_col(text)) <= F.lit(max_chars)


def with_cleaned_text(df: DataFrame, cleaned: Column, max_chars: int | None = MAX_CHARS,
                      column: str = "text") -> DataFrame:
    """Replace ``column`` by ``cleaned`` and, when ``max_chars`` is given, keep
    only rows whose cleaned text is not NULL and fits.

    The cleaned value is produced by a one-element generator so that the
    optimizer cannot push the length predicate below the projection, which
    would evaluate the whole regex chain twice per row.
    """
    others = [F.col(c) for c in df.columns if c != column]
    order = df.columns
    out = df.select(*others, F.explode(F.array(cleaned)).alias(column)).select(*order)
    if max_chars is not None:
        out = out.where(fits(F.col(column), max_chars))
    return out


def normalize_frame(df: DataFrame, column: str = "text", max_chars: int | None = MAX_CHARS) -> DataFrame:
    """Normalise ``column`` and drop rows that are NULL or too long after it."""
    return with_cleaned_text(df, normalize(F.col(column)), max_chars, column)


def scrub_then_normalize_frame(df: DataFrame, column: str = "text",
                               max_chars: int | None = MAX_CHARS) -> DataFrame:
    """The streamed-text path: ingest scrub, then the normaliser and the limit."""
    return with_cleaned_text(df, normalize(scrub_noise(F.col(column))), max_chars, column)


# ------------------------------------------------------------- keyword rules


def rule_predicate(text: Column | str, lang: Column | str, keyword: str, language: str | None) -> Column:
    """The rule as a filter condition (NULL where text or language is NULL).

    The language test comes first as a plain equality, so a Parquet scan can
    skip row groups by it before any text is split."""
    hit = F.array_contains(lower_tokens(text), F.lower(F.lit(keyword)))
    if language is not None:
        hit = (_col(lang) == F.lit(language)) & hit
    return hit


def matches_rule(text: Column | str, lang: Column | str, keyword: str, language: str | None) -> Column:
    """A post matches when some token equals the keyword ignoring case and its
    language equals ``language`` exactly (``None`` accepts any language).
    NULL text or language never matches: the result is never NULL."""
    return F.coalesce(rule_predicate(text, lang, keyword, language), F.lit(False))


def lower_tokens(text: Column | str) -> Column:
    """Distinct lower-cased tokens of a text, for joining against many rules."""
    return F.array_distinct(
        F.transform(F.regexp_extract_all(_col(text), F.lit(f"[{TOKEN_CLASS}]+"), F.lit(0)), F.lower)
    )
