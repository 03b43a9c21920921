"""SQL spellings of the text cleaners, used to state query results in plain SQL
for engines other than Spark (the test suite checks the Spark jobs against them).

They follow the same definitions as ``postmood.functions.text`` and use only
standard string functions plus RE2/Java-compatible regex classes.
"""

from __future__ import annotations

from postmood.functions.text import (
    MAX_CHARS,
    MENTION_PATTERN,
    PY_WHITESPACE,
    SCRUB_PATTERN,
    TOKEN_CLASS,
    URL_PATTERN,
)

WS_CHARS_SQL = " || ".join(f"chr({c})" for c in PY_WHITESPACE)


def scrub_sql(expr: str) -> str:
    return f"trim(regexp_replace({expr}, '{SCRUB_PATTERN}', '', 'g'), ' ')"


def normalize_sql(expr: str) -> str:
    s = f"replace({expr}, chr(10), '')"
    s = f"trim({s}, ': ')"
    s = f"trim({s}, {WS_CHARS_SQL})"
    s = f"regexp_replace({s}, '{URL_PATTERN}', '', 'g')"
    s = f"replace({s}, '&amp;', '&')"
    s = f"regexp_replace({s}, '{MENTION_PATTERN}', '', 'g')"
    s = f"replace({s}, chr(160), '')"
    return s


def fits_sql(expr: str, max_chars: int = MAX_CHARS) -> str:
    return f"length({expr}) <= {max_chars}"


def rule_sql(text: str, lang: str, keyword: str, language: str) -> str:
    kw = keyword.lower().replace("'", "''")
    return (
        f"coalesce(regexp_matches(lower({text}), '(^|[^{TOKEN_CLASS}]){kw}([^{TOKEN_CLASS}]|$)') "
        f"AND {lang} = '{language}', false)"
    )


def count_char_sql(expr: str, ch: str) -> str:
    return f"(length({expr}) - length(replace({expr}, '{ch}', '')))"


def fixed_sentiment_sql(expr: str) -> str:
    return f"CAST(CASE WHEN {count_char_sql(expr, 'i')} > {count_char_sql(expr, 'a')} THEN 1 ELSE 0 END AS BIGINT)"
