"""The labelled corpus as CSV: headerless, ISO-8859-1, six quoted fields.

Three entry points, with the same rules:

* ``parse_corpus_files`` reads CSV files that are held as rows of a table
  (``file_name``, ``body``);
* ``read_corpus_csv`` reads CSV files from a path, each file whole;
* ``read_large_csv`` divides every file over many tasks.

All keep malformed records out of the result and hand them to a quarantine
with the file name and the raw record text.

CSV rules: records end at LF or CRLF outside quotes, and a CR elsewhere is text;
blank lines are no records.  Fields are separated by ','.  A quote opens a quoted
field only at the field's start; the field may hold commas and line breaks, and
'""' inside it is one '"'.  A quote elsewhere is text, as is backslash.  An empty
field, quoted or not, is NULL, while 'NA' and 'null' stay text.  A record is
rejected when it has other than six fields or its label or time is not an integer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.schemas import CORPUS_ROWS

ENCODING = "ISO-8859-1"

# What a quoted field holds, up to a quote that isn't doubled.  All quantifiers are
# possessive, so that long texts can't make the regex engine backtrack.
_BODY = r'[^"]*+(?:""[^"]*+)*+'
# A CR that isn't part of a line end.
_CR = r"\r(?!\n|\z)"
_FIELD = rf'(?:"{_BODY}(?:"|\z))?+(?:[^,\r\n]++|{_CR})*+'
RECORD_PATTERN = rf"(?=[^\r\n]|{_CR}){_FIELD}(?:,{_FIELD})*+"
# One field of a record that was given a comma in front.
FIELD_PATTERN = rf',((?:"{_BODY}(?:"|\z))?+[^,]*+)'

FIELD_NAMES = [f.name for f in CORPUS_ROWS.fields]


@dataclass
class ParsedCorpus:
    """Accepted records (typed, with ``file_name``) and rejected ones."""

    rows: DataFrame
    rejects: DataFrame


def _unquote(field):
    body = F.regexp_extract(field, rf'\A"({_BODY})', 1)
    rest = F.regexp_extract(field, rf'(?s)\A"{_BODY}"(.*)\z', 1)
    value = F.when(field.startswith('"'), F.concat(F.replace(body, F.lit('""'), F.lit('"')), rest)).otherwise(field)
    return F.nullif(value, F.lit(""))


def _is_integer(s):
    return s.rlike(r"\A[+-]?[0-9]+\z")


def parse_corpus_files(files: DataFrame) -> ParsedCorpus:
    """Parse every file body, in the task that holds its row."""
    decoded = files.select("file_name", F.decode(F.col("body"), ENCODING).alias("body"))
    records = decoded.select(
        "file_name",
        F.explode(F.regexp_extract_all(F.col("body"), F.lit(RECORD_PATTERN), F.lit(0))).alias("record"),
    )
    return _typed(records)


def _typed(records: DataFrame) -> ParsedCorpus:
    """Split records into fields and type them."""
    fields = records.select(
        "file_name",
        "record",
        F.transform(
            F.regexp_extract_all(F.concat(F.lit(","), "record"), F.lit(FIELD_PATTERN), F.lit(1)), _unquote
        ).alias("f"),
    )
    n = F.size("f")
    label_s, time_s = F.get("f", F.lit(0)), F.get("f", F.lit(1))
    ok = (n == 6) & F.coalesce(_is_integer(label_s) & _is_integer(time_s), F.lit(False))
    label = label_s.try_cast("int")
    time = time_s.try_cast("bigint")
    ok = ok & label.isNotNull() & time.isNotNull()
    tagged = fields.withColumn("__ok", ok)
    rows = tagged.where("__ok").select(
        "file_name",
        label.alias("label"),
        time.alias("time"),
        *[F.get("f", F.lit(i)).alias(name) for i, name in enumerate(FIELD_NAMES) if i >= 2],
    )
    rejects = tagged.where(~F.col("__ok")).select(
        "file_name", n.cast("int").alias("fields"), "record"
    )
    return ParsedCorpus(rows, rejects)


def _file_name(path):
    """The file's own name, or that in a ``file_name=`` folder around it."""
    partition = F.regexp_extract(path, r"/file_name=([^/]*)/[^/]*\z", 1)
    return F.coalesce(F.nullif(F.url_decode(partition), F.lit("")), F.element_at(F.split(path, "/"), -1))


def read_corpus_csv(spark: SparkSession, path: str) -> ParsedCorpus:
    """Read corpus CSV files under ``path`` with the same rules.

    Each file is read whole (``binaryFile``) and parsed by the task that holds
    it, so files are parsed in parallel and quoted line breaks never straddle
    a split; a single file must fit in one task's memory.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(_file_name(F.col("path")).alias("file_name"), F.col("content").alias("body"))
    )
    return parse_corpus_files(files)


_CLOSED_FIELD = rf'(?:"{_BODY}"|(?!"))[^,]*+'
_CLOSED_LINE = re.compile(rf"{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+")
_CLOSED_REST = re.compile(rf"[^,]*+(?:,{_CLOSED_FIELD})*+")
_QUOTED_REST = re.compile(_BODY)


def quote_open_after(line: str, quote_open: bool) -> bool:
    """Whether a quoted field goes on after ``line``, given whether one was open before it."""
    if '"' not in line:
        return quote_open
    if not quote_open:
        return _CLOSED_LINE.fullmatch(line) is None
    end = _QUOTED_REST.match(line).end()
    return end == len(line) or _CLOSED_REST.fullmatch(line, end + 1) is None


def _lines(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple[str, int], str]]:
    for batch in batches:
        yield from zip(zip(batch["file_name"], batch["block"]), batch["line"])


def _summarise_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each block: the quote state after it for both states before it, and
    whether a record starts in it if a quote was open before it."""
    blocks: dict[tuple[str, int], tuple[bool, bool, bool]] = {}
    for key, line in _lines(batches):
        if_closed, if_open, starts = blocks.get(key, (False, True, False))
        blocks[key] = (quote_open_after(line, if_closed), quote_open_after(line, if_open), starts or not if_open)
    rows = [(*key, *state) for key, state in blocks.items()]
    yield pd.DataFrame(rows, columns=["file_name", "block", "if_closed", "if_open", "starts"])


def read_large_csv(spark: SparkSession, path: str) -> ParsedCorpus:
    """Read corpus CSV files of any size, each divided over many tasks.

    Whether a line starts a record depends on all quotes before it.  So a first
    pass tells for every block of a file how it changes the quote state.  These
    summaries, a few bytes for each block (``spark.sql.files.maxPartitionBytes``),
    are put in order by the driver.  A second pass cuts the blocks into records;
    only records that cross a block's edge are shuffled, to join their parts.  A
    quote that is never closed makes the rest of its file one record."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.decode(F.col("value").cast("binary"), ENCODING).alias("line"),
    )
    summaries = lines.mapInPandas(
        _summarise_blocks, "file_name STRING, block BIGINT, if_closed BOOLEAN, if_open BOOLEAN, starts BOOLEAN"
    )
    # For each block: is a quote open before it, and in which block did that record start?
    before: dict[tuple[str, int], tuple[bool, int]] = {}
    file_name = None
    for b in sorted(summaries.collect()):
        if b.file_name != file_name:
            file_name, is_open, owner = b.file_name, False, b.block
        before[b.file_name, b.block] = (is_open, owner)
        owner = b.block if b.starts or not is_open else owner
        is_open = b.if_open if is_open else b.if_closed

    def cut_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Whole records have no owner; parts name the block where their record starts."""
        for batch_rows in _record_parts(batches, before):
            yield pd.DataFrame(batch_rows, columns=["file_name", "owner", "block", "record"]).astype({"owner": "Int64"})

    parts = lines.mapInPandas(cut_records, "file_name STRING, owner BIGINT, block BIGINT, record STRING")
    in_order = F.array_sort(F.collect_list(F.struct("block", "record")))
    joined = parts.where("owner IS NOT NULL").groupBy("file_name", "owner").agg(
        F.array_join(F.transform(in_order, lambda p: p.getField("record")), "\n").alias("record")
    )
    records = parts.where("owner IS NULL").select("file_name", "record").unionByName(joined.select("file_name", "record"))
    records = records.withColumn("record", F.regexp_replace("record", r"\r\z", ""))
    return _typed(records.where("record != ''"))


def _record_parts(batches, before, rows_at_once: int = 10_000) -> Iterator[list[tuple]]:
    out: list[tuple] = []
    key, owner, is_open, held = None, None, False, []
    for next_key, line in _lines(batches):
        if next_key != key:
            if held:
                out.append((key[0], key[1] if owner is None else owner, key[1], "\n".join(held)))
            key, held = next_key, []
            is_open, first_owner = before[key]
            owner = first_owner if is_open else None
        held.append(line)
        is_open = quote_open_after(line, is_open)
        if not is_open:
            out.append((key[0], owner, key[1], "\n".join(held)))
            owner, held = None, []
            if len(out) >= rows_at_once:
                yield out
                out = []
    if held:
        out.append((key[0], key[1] if owner is None else owner, key[1], "\n".join(held)))
    yield out
