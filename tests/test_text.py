"""Golden cases for both text cleaners and the keyword rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postmood.functions import text as tx

NB = "\u00a0"  # no-break space

# (input, scrub, normalise, scrub then normalise); invented post texts.
CASES = [
    ("RT @alice: up &amp; away https://t.co/x", ": up &amp; away", "RT : up & away ", "up & away"),
    ("RT @a: hi", "RT @a: hi", "RT : hi", "RT : hi"),
    ("@a hi", "@a hi", " hi", " hi"),
    ("@1st hi", "@1st hi", " hi", " hi"),
    ("@ann-lee hi", "hi", "-lee hi", "hi"),
    ("see bit.ly/z now", "see  now", "see bit.ly/z now", "see  now"),
    ("mail bob@example.org", "mail bob.org", "mail bob.org", "mail bob.org"),
    ("one\ntwo", "one\ntwo", "onetwo", "onetwo"),
    ("http://a.b\nnext word", "\nnext word", " word", "next word"),
    (f"http://a.b{NB}next word", "word", "next word", "word"),
    (f"ht{NB}tp://x", f"ht{NB}tp://x", "http://x", "http://x"),
    ("\t: hi :\t", "\t: hi :\t", ": hi :", ": hi :"),
    ("good :", "good :", "good", "good"),
    ("&amp;amp; &lt;", "&amp;amp; &lt;", "&amp; &lt;", "&amp; &lt;"),
    ("HTTP://A.B http", "HTTP://A.B http", "HTTP://A.B http", "HTTP://A.B http"),
    ("@bobhttp://x.y z", "://x.y z", " z", "//x.y z"),
    ("https://t.co/x", "", "", ""),
    (None, None, None, None),
]


@pytest.fixture(scope="module")
def cases(spark):
    return spark.createDataFrame(
        [(i, c[0]) for i, c in enumerate(CASES)], "i int, text string"
    )


def test_cleaners_match_golden_cases(cases):
    got = {
        r.i: (r.s, r.n, r.sn)
        for r in cases.select(
            "i",
            tx.scrub_noise("text").alias("s"),
            tx.normalize("text").alias("n"),
            tx.normalize(tx.scrub_noise("text")).alias("sn"),
        ).collect()
    }
    for i, c in enumerate(CASES):
        assert got[i] == c[1:], (c[0], got[i])


def test_length_filter_counts_code_points(spark):
    rows = ["", "a" * 280, "\U0001F600" * 280, "a" * 281, None]
    df = spark.createDataFrame([(r,) for r in rows], "text string")
    kept = [r.text for r in df.where(tx.fits("text")).collect()]
    assert sorted(kept, key=len) == ["", "a" * 280, "\U0001F600" * 280]


def test_normalize_frame_drops_long_and_null(spark):
    df = spark.createDataFrame([(1, "x" * 281), (2, None), (3, "  ok"), (4, "\n" + "y" * 280)], "id int, text string")
    got = sorted(tuple(r) for r in tx.normalize_frame(df).collect())
    assert got == [(3, "ok"), (4, "y" * 280)]


def test_whitespace_set_is_pythons():
    assert len(tx.PY_WHITESPACE) == 29
    assert all(chr(c).isspace() for c in tx.PY_WHITESPACE)
    assert sum(1 for c in range(0x110000) if chr(c).isspace()) == 29


@pytest.mark.parametrize(
    "text,lang,hit",
    [
        ("#Bitcoin to the moon", "en", True),
        ("BITCOIN", "en", True),
        ("bitcoin's price", "en", True),
        ("bitcoins", "en", False),
        ("bitcoin_fan", "en", False),
        ("mybitcoin", "en", False),
        ("bitcoin", "de", False),
        ("bitcoin", None, False),
        (None, "en", False),
        ("éBitcoin", "en", False),
        ("1bitcoin", "en", False),
        ("bitcoin!", "en", True),
    ],
)
def test_keyword_rule(spark, text, lang, hit):
    df = spark.createDataFrame([(text, lang)], "text string, lang string")
    got = df.select(tx.matches_rule(F.col("text"), F.col("lang"), "bitcoin", "en").alias("m")).first().m
    assert got is hit
