"""Envelope decoding and post identity against a plain-Python decoder."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postmood.operators import envelope
from postmood.plans import feed

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?$")


def _text_of(value: bytes | None):
    if value is None:
        return None
    try:
        doc = json.loads(value.decode("utf-8", "replace"))
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("data"), dict):
        return None
    t = doc["data"].get("text")
    if t is None:
        return None
    return t if isinstance(t, str) else json.dumps(t, separators=(",", ":"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def drop(request, tables):
    return os.path.join(os.path.dirname(tables), request.param)


def test_parse_envelope_matches_python(spark, drop):
    got = {(r.partition, r.offset): r.text for r in feed.message_texts(spark, drop).collect()}
    rows = pq.read_table(f"{drop}/feed_messages.parquet").to_pylist()
    assert len(got) == len(rows)
    for r in rows:
        assert got[(r["partition"], r["offset"])] == _text_of(r["value"]), r["value"]


def test_quarantine_is_exactly_the_null_texts(spark, drop):
    q = feed.unreadable_messages(spark, drop)
    texts = feed.message_texts(spark, drop)
    assert q.count() == texts.where(F.col("text").isNull()).count()
    msgs = feed.messages(spark, drop).select("topic", "partition", "offset", F.col("value").alias("orig"))
    back = q.join(msgs, ["topic", "partition", "offset"])
    assert back.count() == q.count()
    assert back.where(F.col("value") != F.col("orig")).count() == 0


def test_row_identity_laws(spark, drop):
    ident = {(r.partition, r.offset): r for r in feed.message_identity(spark, drop).collect()}
    rows = pq.read_table(f"{drop}/feed_messages.parquet").to_pylist()
    ids = [r.id for r in ident.values()]
    assert None not in ids
    for r in rows:
        got = ident[(r["partition"], r["offset"])]
        try:
            doc = json.loads((r["value"] or b"").decode("utf-8", "replace"))
            data = doc.get("data") if isinstance(doc, dict) else None
        except ValueError:
            data = None
        data = data if isinstance(data, dict) else {}
        pid = data.get("id")
        if isinstance(pid, str) and pid.isdigit() and int(pid) < 2**63:
            assert got.id == int(pid)
        ca = data.get("created_at")
        if isinstance(ca, str) and ISO.match(ca):
            assert got.timestamp.replace(tzinfo=None) == dt.datetime.fromisoformat(ca.rstrip("Z")).replace(tzinfo=None)
        elif not (isinstance(ca, str) and ISO.match(ca)):
            assert got.timestamp.replace(tzinfo=None) == r["broker_ts"].replace(tzinfo=None)
        lang = data.get("lang")
        assert got.lang == (lang if isinstance(lang, str) else None)


def test_hashed_ids_are_stable_and_distinct(spark, drop):
    a = feed.message_identity(spark, drop)
    b = feed.message_identity(spark, drop).repartition(3)
    assert a.exceptAll(b).count() == 0
    msgs = feed.messages(spark, drop)
    fallback = msgs.where(envelope.given_id(envelope.post_data(F.col("value"))).isNull())
    hashed = envelope.row_identity(fallback)
    assert hashed.select("id").distinct().count() == hashed.count()


def _messages(spark, payloads):
    return spark.createDataFrame(
        [("posts", 0, i, dt.datetime(2026, 3, 1), None, p) for i, p in enumerate(payloads)],
        "topic string, partition int, offset bigint, broker_ts timestamp, key binary, value binary",
    )


def test_identity_follows_json_types(spark):
    # Invented payloads: the member, and the id or language it must give (None: made up or NULL).
    ids = [(b"7", 7), (b'"7"', 7), (b"-5", -5), (b'"-5"', None), (b'"7\\n"', None), (b"7.0", None),
           (b"9223372036854775808", None), (b'"9223372036854775807"', 2**63 - 1), (b"true", None), (b"null", None)]
    df = _messages(spark, [b'{"data":{"id":' + raw + b"}}" for raw, _ in ids])
    got = df.select("offset", envelope.given_id(envelope.post_data(F.col("value"))).alias("id")).collect()
    assert {r.offset: r.id for r in got} == {i: want for i, (_, want) in enumerate(ids)}
    langs = [(b'"en"', "en"), (b"5", None), (b'["en"]', None), (b'""', "")]
    df = _messages(spark, [b'{"data":{"lang":' + raw + b"}}" for raw, _ in langs])
    got = {r.offset: r.lang for r in envelope.row_identity(df).collect()}
    assert got == {i: want for i, (_, want) in enumerate(langs)}


def test_golden_payloads(spark):
    # Invented payloads covering the bad kinds.
    payloads = [
        (b'{"data":{"id":"1","text":"hi"}}', "hi"),
        (b'{"data":{"text":5}}', "5"),
        (b'{"data":{}}', None),
        (b'{"errors":[1]}', None),
        (b'{"Data":{"text":"x"}}', None),
        (b'[{"data":{"text":"x"}}]', None),
        (b"{oops", None),
        (b"\r\n", None),
        (b'{"data":{"text":"caf\\u00e9"}}', "café"),
        (b'{"data":{"text":"x"}} tail', None),
        (b'{"data":{"text":"x"}}] x', None),
        (b'{"data":{"text":"x"}},{"end":"1"}]', None),
        (b'{"data":{"text":"x"}', None),
        (b"{'data':{'text':'x'}}", None),
        (b'{"data":{"text":NaN}}', None),
        (b'{"data":{"text":"x"},"a":1,"a":2}', "x"),
        (b' {"data":{"text":[1,"b"]}}\r\n', '[1,"b"]'),
        (b'{"data":{"text":1.50}}', "1.50"),
        (b'{"data":{"text" : 1e3 }}', "1e3"),
        (b'{"data":{"text":-0.10,"x":{"text":2.50}}}', "-0.10"),
        (b'{"data":{"text":"1.5"}}', "1.5"),
        (b'{"data":{"text":1E400}}', "1E400"),
        (b'{"data":{"text":' + b"123" * 17 + b"}}", "123" * 17),
        (b'{"data":{"text":{"b":1,"a":2}}}', '{"b":1,"a":2}'),
        (b'{"data":{"text":{"a":1,"a":2}}}', '{"a":1,"a":2}'),
    ]
    df = _messages(spark, [p for p, _ in payloads])
    got = {r.offset: r.text for r in envelope.parse_envelope(df).collect()}
    assert [got[i] for i in range(len(payloads))] == [t for _, t in payloads]
