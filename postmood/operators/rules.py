"""Keyword-and-language rules, evaluated as row predicates.

A post matches keyword K and language L when some token of its text equals K
ignoring case (tokens are maximal runs of letters of any script, decimal digits
and '_') and its language equals L exactly; NULL never matches.  So '#Bitcoin'
and "bitcoin's" match 'bitcoin' while 'bitcoins' does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.functions.text import lower_tokens, rule_predicate


def rule_filter(posts: DataFrame, keyword: str, language: str | None,
                text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Rows matching one rule, without a shuffle."""
    return posts.where(rule_predicate(F.col(text_col), F.col(lang_col), keyword, language))


def rule_match(posts: DataFrame, rules: DataFrame, text_col: str = "text",
               lang_col: str = "lang") -> DataFrame:
    """One row per (post row, rule) pair that matches.

    Rather than testing every post against every rule, each post's distinct
    lower-cased tokens are joined to the rules' lower-cased keywords: an
    equi-join whose cost grows with the tokens, not with posts x rules.  A
    rule with NULL language accepts any language, NULL included.  The output
    keeps all post columns plus ``rule_id`` and ``tag``; repeated post rows
    give repeated pairs.
    """
    r = rules.select(
        "rule_id", "tag", F.lower(F.col("keyword")).alias("__kw"), F.col("lang").alias("__rule_lang")
    )
    tokens = posts.withColumn("__tok", F.explode(lower_tokens(F.col(text_col))))
    joined = tokens.join(r, tokens["__tok"] == r["__kw"], "inner")
    lang_ok = F.col("__rule_lang").isNull() | (F.col(lang_col) == F.col("__rule_lang"))
    return joined.where(lang_ok).drop("__tok", "__kw", "__rule_lang")
