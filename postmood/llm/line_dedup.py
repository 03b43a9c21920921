"""Drop the lines that a site repeats on too many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.llm.staging import staged

#: A line is boilerplate where more than this share of a site's pages hold it,
RATIO = 0.1
#: and at least this many different ones, so that it does repeat.
MIN_PAGES = 3
#: Characters at either end of a line by which an edited copy of it is known.
END = 16


def _fingerprint(line: Column) -> Column:
    """96 bits of a line, so that different lines don't meet by chance."""
    return F.struct(F.xxhash64(line).alias("a"), F.hash(line).alias("b"))


def _read_line(line: Column) -> Column:
    """A line's fingerprint and hashes of its two ends."""
    return F.struct(_fingerprint(line).alias("line"), F.xxhash64(F.substring(line, 1, END)).alias("head"), F.xxhash64(F.substring(line, -END, END)).alias("tail"))


def boilerplate_lines(docs: DataFrame, ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site (``source``), the fingerprints of its boilerplate lines.

    Lines are compared without white space at their ends; blank lines don't
    count.  A site has fewer than (lines per page / ``ratio``) such lines.

    An article that a site holds many times must not pass for boilerplate.  So
    pages with the same lines count once, and a frequent line must also have its
    share of the pages with a line of their own: one that isn't frequent and
    neither starts nor ends like a frequent one, as an edited line would."""
    lines = F.filter(F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: _read_line(F.trim(x))), lambda x: x["line"] != _fingerprint(F.lit("")))
    pages = docs.where(F.col("source").isNotNull()).select(F.col("source").alias("site"), F.array_distinct(lines).alias("lines"))
    pages = staged(pages.dropDuplicates(), "site-pages")
    frequent = (
        pages.select("site", F.explode("lines").alias("x"))
        .groupBy("site", "x")
        .agg(F.count("*").alias("holding"))
        .where(F.col("holding") >= min_pages)
        .join(pages.groupBy("site").agg(F.count("*").alias("pages")), "site")
        .where(F.col("holding") > ratio * F.col("pages"))
        .groupBy("site")
        .agg(F.collect_list("x").alias("frequent"))
    )
    known = lambda x, part: F.array_contains(F.col(f"frequent.{part}"), x[part])
    own = pages.join(staged(frequent, "frequent-lines"), "site").where(F.exists("lines", lambda x: ~(known(x, "line") | known(x, "head") | known(x, "tail"))))
    held = F.filter("lines.line", lambda x: F.array_contains("frequent.line", x))
    counts = own.select("site", F.explode(held).alias("line")).groupBy("site", "line").agg(F.count("*").alias("holding"))
    return (
        counts.join(own.groupBy("site").agg(F.count("*").alias("pages")), "site")
        .where((F.col("holding") >= min_pages) & (F.col("holding") > ratio * F.col("pages")))
        .groupBy("site")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def drop_boilerplate(docs: DataFrame, ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, plus the number
    of lines taken out in ``n_dropped`` (which replaces a column of that name).

    Every row and every other column stays.  A document of nothing but
    boilerplate keeps its row with an empty text; a document without text or
    without ``source`` is left as it is."""
    found = staged(boilerplate_lines(docs, ratio, min_pages), "boilerplate")
    lines = F.split("page.text", "\n")
    kept = F.when(
        F.col("boilerplate").isNotNull(),
        F.filter(lines, lambda x: ~F.array_contains(F.col("boilerplate"), _fingerprint(F.trim(x)))),
    ).otherwise(lines)
    cleaned = docs.select(F.struct("*").alias("page")).join(found, F.col("page.source") == F.col("site"), "left").select("page", kept.alias("kept"))
    others = [F.col(f"page.`{c}`") if c.lower() != "text" else F.array_join("kept", "\n").alias("text") for c in docs.columns if c.lower() != "n_dropped"]
    return cleaned.select(*others, F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).alias("n_dropped"))
