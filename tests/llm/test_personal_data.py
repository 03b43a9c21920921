"""Personal data in texts against plain patterns and every possible segmentation.

All addresses and numbers here are made up for the test."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from postmood.llm import personal_data
from postmood.llm.span_model import Passage, SpanModel

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(c) * (2 if k % 2 else 1) for k, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def by_patterns(text: str) -> list[tuple[str, int, int]]:
    valid = {
        "email": lambda m: True,
        "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d),
        "phone": lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15,
    }
    return [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if valid[kind](m[0])]


def odd_texts() -> list[str]:
    draw = random.Random(4)
    parts = ["a", "b.c", "@", "@x.y", ".", "-", "+", " ", "1", "25", "+1 ", "4111 1111 1111 1111", "192.168.0.1", "256.1.1.1", "(", ")", "é", "\n", "_", "%", "٣"]
    return ["".join(draw.choice(parts) for _ in range(draw.randint(0, 25))) for _ in range(4000)] + ["", "@", "a@b.c@d.e", "@b.c@d.e", "1.2.3.4.5.6.7.8", "007.1.1.1"]


def test_plain_forms_equal_the_patterns():
    for text in odd_texts() + [personal_data.made_up_text(random.Random(k))[0] for k in range(300)]:
        assert personal_data.plain_spans(text) == by_patterns(text), text


def test_best_segmentation_equals_trying_all():
    draw = np.random.default_rng(2)
    for _ in range(60):
        model = SpanModel(draw.normal(size=(4, 2)), float(draw.normal()))
        spans = [(i, n, tuple(bool(b) for b in draw.integers(0, 2, 4))) for i in range(6) for n in range(1, 4) if i + n <= 6 and draw.random() < 0.5]

        def total(chosen):
            sums = 0.0
            for k, (i, n, x) in enumerate(chosen):
                sums += (np.array(x, dtype=float) @ model.weights).max()
                sums += model.following if k and chosen[k - 1][0] + chosen[k - 1][1] == i else 0
            return sums

        ways = [c for size in range(7) for c in itertools.combinations(spans, size) if all(a[0] + a[1] <= b[0] for a, b in zip(c, c[1:]))]
        features = {(i, n): x for i, n, x in spans}
        found = [(i, n, features[i, n]) for i, n, _ in model.best(Passage(6, spans))]
        assert total(found) == pytest.approx(max(map(total, ways)))


def test_model_finds_other_spellings_in_held_out_lines():
    draw, model = random.Random(77), personal_data.learned_model()
    right = found = true = 0
    for _ in range(600):
        text, spans = personal_data.made_up_text(draw)
        got = {s[:3] for s in personal_data.find_spans(text, model)}
        right, found, true = right + len(got & set(spans)), found + len(got), true + len(spans)
    assert right / found > 0.95 and right / true > 0.95


@pytest.mark.parametrize("text,spans", [
    ("Write to ann.lee (at) example.com today.", ["email:9:33"]),
    ("Ring (555) 010-4477 or not", ["phone:5:19"]),
    ("4111111111111111 4012888888881881", ["card:0:16", "card:17:33"]),
    ("On 2024-05-06 we sold 1200 at noon for $4500.20, order 4111111111111112.", []),
])
def test_spans_beside_the_plain_forms(text, spans):
    assert [f"{k}:{a}:{b}" for k, a, b, _ in personal_data.find_spans(text, personal_data.learned_model())] == spans


def test_every_row_is_told(spark):
    long = "wort " * 60_000 + "x@example.org" + " 12" * 2000
    rows = [(1, "é +1 (555) 010-4477", "s"), (1, "é +1 (555) 010-4477", "s"), (None, None, None), (3, "", "s"), (4, long, "s"), (5, "9" * 50_000, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = sorted((r["doc_id"] or 0, [(s["kind"], s["start"], s["end"], s["plain"]) for s in r["spans"]]) for r in personal_data.find_personal_data(docs).collect())
    phone, address = [("phone", 2, 19, True)], [("email", 300_000, 300_013, True)]
    assert got == [(0, []), (1, phone), (1, phone), (3, []), (4, address), (5, [])]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0
