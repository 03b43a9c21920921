"""Post times and hourly groups do not depend on the session time zone."""

from __future__ import annotations

from postmood.plans import feed, scoring


def _instants(rows, key, col):
    return {key(r): (getattr(r, col).timestamp() if getattr(r, col) else None) for r in rows}


def test_results_are_zone_independent(spark, tables):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        ident_utc = feed.message_identity(spark, tables).collect()
        hours_utc = scoring.hourly_sentiment(spark, tables).collect()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        ident_ist = feed.message_identity(spark, tables).collect()
        hours_ist = scoring.hourly_sentiment(spark, tables).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    def pos(r):
        return (r.partition, r.offset)

    assert _instants(ident_utc, pos, "timestamp") == _instants(ident_ist, pos, "timestamp")
    a = sorted((h.hour.timestamp() if h.hour else -1, h.rows) for h in hours_utc)
    b = sorted((h.hour.timestamp() if h.hour else -1, h.rows) for h in hours_ist)
    assert a == b
    assert all(h.hour is None or h.hour.timestamp() % 3600 == 0 for h in hours_ist)
