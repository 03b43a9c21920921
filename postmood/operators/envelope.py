"""Decoding topic messages into posts.

A message value is UTF-8 JSON as the feed service sends it.  Decoding keeps
every message: bad payloads (keep-alive lines, cut-off JSON, error payloads,
top-level arrays, wrong member names) give a NULL text and stay, so that the
row count always equals the message count and nothing is silently lost.

All of this is ``from_json`` against a narrow declared schema, which works the
same on a batch of messages and on a stream.  The other members are read as
variants, so that a number can be told from a string of digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.functions.text import matches_rule, scrub_noise
from postmood.schemas import AUTHORED_AND_END, DELIVERED_POSTS, ENVELOPE_AND_END

POSITION = ["topic", "partition", "offset"]

# created_at values taken as UTC: YYYY-MM-DDTHH:MM:SS, optional fraction, 'Z'.
CREATED_AT_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?\z"

# Numbers with a fraction or exponent, as parsed and as a payload may spell them.
PARSED_NUMBER = r'\A(-?[0-9]+\.[0-9]+(E-?[0-9]+)?|"-?Infinity")\z'
WRITTEN_NUMBER = r'"text"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*[,}]'

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_value(value: Column) -> Column:
    """Bytes to a UTF-8 string; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def _as_written(text: Column, body: Column) -> Column:
    """A number's own characters: the JSON parser gives 1.50 as 1.5.

    They are looked up in the payload, where the member is a number of that value."""
    number = lambda c: F.replace(c, F.lit('"'), F.lit("")).try_cast("double")
    spelled = F.regexp_extract_all(body, F.lit(WRITTEN_NUMBER), F.lit(1))
    same = F.try_element_at(F.filter(spelled, lambda c: number(c) == number(text)), F.lit(-1))
    return F.when(text.rlike(PARSED_NUMBER), F.coalesce(same, text)).otherwise(text)


def post_data(value: Column, envelope: str = ENVELOPE_AND_END) -> Column:
    """The payload's ``data`` object as a struct of ``text`` and the variants
    ``id``, ``lang`` and ``created_at``, or what else ``envelope`` declares; NULL
    unless the whole value is one JSON object.

    A JSON parser stops at the end of the first value and would accept anything
    after it.  So the value is parsed as the first of two array elements, and
    counts only if the second is the end mark.  The mark is a hash of the value,
    which a payload can't bring along itself."""
    body = decode_value(value)
    mark = F.xxhash64(body).cast("string")
    pair = F.from_json(F.concat(F.lit("["), body, F.lit(',{"end":"'), mark, F.lit('"}]')), envelope, STRICT_JSON)
    whole = (F.size(pair) == 2) & (F.get(pair, F.lit(1)).getField("end") == mark)
    data = F.get(pair, F.lit(0)).getField("data")
    return F.when(whole, data.withField("text", _as_written(data.getField("text"), body)))


def post_text(data: Column) -> Column:
    """A string as it is; a number, boolean, object or array as its JSON text."""
    return data.getField("text")


def string_member(data: Column, name: str) -> Column:
    """The member when it is a JSON string, else NULL."""
    member = data.getField(name)
    return F.when(F.schema_of_variant(member) == "STRING", member.cast("string"))


def parse_envelope(messages: DataFrame) -> DataFrame:
    """One row per message with its position and the post text (or NULL)."""
    return messages.select(*POSITION, post_text(post_data(F.col("value"))).alias("text"))


def given_id(data: Column, name: str = "id") -> Column:
    """The payload's own post id, or another id that it gives: an integer or a
    string of decimal digits, within BIGINT range; else NULL."""
    member = data.getField(name)
    digits = string_member(data, name)
    return F.when(F.schema_of_variant(member) == "BIGINT", F.try_variant_get(member, "$", "bigint")).when(
        digits.rlike(r"\A[0-9]+\z"), digits.try_cast("bigint")
    )


def post_id(data: Column, topic: Column, partition: Column, offset: Column) -> Column:
    """The payload's own id, or else a 64-bit hash of the message position, which
    a replayed read reproduces exactly.  Never NULL."""
    return F.coalesce(given_id(data), F.xxhash64(topic, partition, offset))


def created_time(created_at: Column, broker_ts: Column) -> Column:
    """``created_at`` read as UTC when it has the ISO form, else the broker time."""
    # One explicit 'Z' makes the parse UTC whatever the session time zone.
    iso = F.concat(F.regexp_replace(created_at, F.lit(r"Z\z"), F.lit("")), F.lit("Z"))
    parsed = F.when(created_at.rlike(CREATED_AT_PATTERN), iso.try_cast("timestamp"))
    return F.coalesce(parsed, broker_ts)


def identify(messages: DataFrame) -> DataFrame:
    """Parse each message once and derive text, id, timestamp and lang.

    Output columns: topic, partition, offset, text (unscrubbed), id, timestamp,
    lang, plus ``broker_ts`` and ``value``, the original bytes for side outputs.
    """
    data = F.col("data")
    return messages.withColumn("data", post_data(F.col("value"))).select(
        *POSITION,
        "broker_ts",
        "value",
        post_text(data).alias("text"),
        post_id(data, F.col("topic"), F.col("partition"), F.col("offset")).alias("id"),
        created_time(string_member(data, "created_at"), F.col("broker_ts")).alias("timestamp"),
        string_member(data, "lang").alias("lang"),
    )


def delivered_posts(messages: DataFrame) -> DataFrame:
    """The posts that ``messages`` deliver, with the columns of DELIVERED_POSTS:
    one row for each message with a post id of its own and a text, scrubbed.

    A post that is delivered again has several rows.  The condition is part of a
    generator, as a filter would be pushed down and parse each payload again."""
    data = F.col("data")
    columns = {
        "text": scrub_noise(post_text(data)),
        "id": given_id(data),
        "timestamp": created_time(string_member(data, "created_at"), F.col("broker_ts")),
        "lang": string_member(data, "lang"),
        "author_id": given_id(data, "author_id"),
    }
    post = F.struct(*[columns.get(name, F.col(name)).alias(name) for name in DELIVERED_POSTS.fieldNames()])
    whole = F.filter(F.array(post), lambda p: p.getField("id").isNotNull() & p.getField("text").isNotNull())
    return messages.withColumn("data", post_data(F.col("value"), AUTHORED_AND_END)).select(F.inline(whole))


def newest_deliveries(posts: DataFrame) -> DataFrame:
    """One row per post id: the one that the broker took last, and of those at the
    same moment the one with the greatest topic, partition and offset.

    The maximum is taken before the shuffle too, so a post that is delivered
    again and again sends one row per task."""
    order = ["broker_ts", *POSITION]
    others = [c for c in posts.columns if c not in ("id", *order)]
    newest = posts.groupBy("id").agg(F.max(F.struct(*order, *others)).alias("post"))
    return newest.select("id", "post.*").select(*posts.columns)


def row_identity(messages: DataFrame) -> DataFrame:
    """Position, stable post id, creation time and language of every message."""
    return identify(messages).select(*POSITION, "id", "timestamp", "lang")


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages whose payload yields no post text, with their value unchanged."""
    return messages.where(post_text(post_data(F.col("value"))).isNull()).select(*POSITION, "value")


def matching_messages(messages: DataFrame, keyword: str = "bitcoin", language: str | None = "en") -> DataFrame:
    """Messages whose post text and language match the keyword rule, unchanged."""
    data = post_data(F.col("value"))
    hit = matches_rule(post_text(data), string_member(data, "lang"), keyword, language)
    return messages.where(hit)
