"""Later deliveries: of posts over the topic, and of labelled posts for the corpus."""

from __future__ import annotations

import datetime as dt
import json
import os

import duckdb
import pytest

from postmood.operators.envelope import delivered_posts
from postmood.schemas import  TOPIC_MESSAGE
from postmood.streaming.latest import LatestPosts, start_latest_posts

DAY = dt.datetime(2022, 5, 1)


class Stopped(RuntimeError):
    """Raised by a test in the place of a crash."""


def newest(posts) -> dict:
    """Each post's newest delivery, by id."""
    found = {}
    for p in posts:
        order = lambda r: (r["broker_ts"], r["topic"], r["partition"], r["offset"])
        if p["id"] not in found or order(p) > order(found[p["id"]]):
            found[p["id"]] = p
    return found


def made_up_messages(spark, payloads):
    """Messages invented for the test: (minute, payload) in the order of offsets."""
    rows = [("posts", 0, k, DAY + dt.timedelta(minutes=m), None, bytearray(p if isinstance(p, bytes) else json.dumps(p).encode()))
            for k, (m, p) in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC_MESSAGE)


def test_only_messages_with_an_id_and_a_text_deliver_a_post(spark):
    data = lambda **members: {"data": members}
    messages = made_up_messages(spark, [
        (0, data(id="7", text="a https://t.co/x", lang="en", author_id="12")),
        (1, data(id=8, text="", author_id=13)),
        (2, data(id="9", text="b", lang=5, author_id="x1")),
        (3, data(id="10", text="c", author_id="9" * 30)),
        (4, data(id="11", text=None)),
        (5, data(id="-1", text="d")),
        (6, data(id=1.5, text="d")),
        (7, data(text="d")),
        (8, b""),
        (9, b'{"data": {"id": "12", "text": "cut'),
    ])
    got = {r["id"]: (r["text"], r["lang"], r["author_id"]) for r in delivered_posts(messages).collect()}
    assert got == {7: ("a", "en", 12), 8: ("", None, 13), 9: ("b", None, None), 10: ("c", None, None)}


def stop_at_changes(swap):
    def stopping(self, df, old):
        if self.path.endswith("changes"):
            raise Stopped("Stopped")
        swap(self, df, old)

    return stopping


def test_latest_posts_of_an_empty_topic(spark, scratch_dir):
    assert LatestPosts(os.path.join(scratch_dir, "latest")).read(spark).count() == 0
