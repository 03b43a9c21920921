"""Class scores, argmax and the fixed stand-in scorer, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def char_count(text: Column, char: str) -> Column:
    """Occurrences of one character in a text (code points, case-sensitive)."""
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def fixed_logits(text: Column) -> Column:
    """The stand-in scorer: [number of 'a', number of 'i'] as doubles.

    It is a deterministic placeholder model with whole-number scores, so every
    scoring job can be checked exactly; it says nothing about real sentiment.
    """
    return F.array(char_count(text, "a").cast("double"), char_count(text, "i").cast("double"))


def argmax(logits: Column) -> Column:
    """Zero-based position of the largest score; the first maximum wins."""
    return (F.array_position(logits, F.array_max(logits)) - F.lit(1)).cast("bigint")


def fixed_sentiment(text: Column) -> Column:
    """Class of the stand-in scorer: 1 when 'i' outnumbers 'a', else 0."""
    return (
        F.when(text.isNull(), F.lit(None))
        .when(char_count(text, "i") > char_count(text, "a"), F.lit(1))
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))
