"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.llm.span_model import LONGEST, Passage, SpanModel, learn_spans
from postmood.llm.staging import ship_package

KINDS = ("email", "ip", "card", "phone")

# The plain forms.  None can begin in the middle of a run of its characters, so
# a text is read in one pass however long such runs are.
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Where other spellings may be: digits, at signs and their substitutes.
_SIGN = re.compile(r"[0-9@]+|[ (\[]dot[ )\]]|[(\[] ?at ?[)\]] ?", re.IGNORECASE)
#: Characters looked at on either side of a sign, and most in an entity.
REACH, WIDEST = 64, 90
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\S")
_DOT = r"(?:\.| ?[(\[] ?(?:dot|\.) ?[)\]] ?| dot )"
_AT = r"(?:@| ?[(\[] ?(?:at|@) ?[)\]] ?| at )"
_ADDRESS = re.compile(rf"[A-Za-z0-9][A-Za-z0-9._%+-]*{_AT}[A-Za-z0-9-]+(?:{_DOT}[A-Za-z0-9-]+)*{_DOT}[A-Za-z]{{2,}}", re.IGNORECASE)
_MORE = re.compile(rf"{_DOT}[A-Za-z0-9]", re.IGNORECASE)
_FOUR = re.compile(rf"[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}", re.IGNORECASE)
_DATE = re.compile(r"(?<![0-9])(?:[0-9]{4}([-/. ])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-/. ])[0-9]{1,2}\2[0-9]{2,4})(?![0-9])")
_ZEROS = str.maketrans("123456789", "0" * 9)
#: Characters that tie a span to what stands next to it.
_JOINING = "._%+-@/:=#[("
_CALL = re.compile(r"(?:tel|phone|call|fax|mobile|cell)\W*$", re.IGNORECASE)
_COUNT = re.compile(r"(?:no|nr|id|order|ref|isbn|invoice|number|version|[$€£#])\W*$", re.IGNORECASE)


def checksum_holds(digits: str) -> bool:
    """The check that the last digit of a card number must pass."""
    return sum(int(c) for c in digits[-1::-2]) % 10 == -sum(sum(divmod(2 * int(c), 10)) for c in digits[-2::-2]) % 10


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of everything in a plain form, by kind and start."""
    found, done = [], 0
    for m in _HOST.finditer(text):
        start = m.start()
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            done = m.end()
        else:
            done = max(done, m.start())
    small = lambda part: len(part.lstrip("0")) <= 3 and int(part) <= 255
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(small, m[0].split(".")))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and checksum_holds(d)]
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


@lru_cache(maxsize=1 << 16)
def _form(shape: str) -> tuple[bool, bool, int, tuple[bool, ...]]:
    """What a span's form tells, with 0 for every digit: whether it may be a
    card number or four numbers with dots, its digits, and further features."""
    groups = [len(g) for g in re.findall("0+", shape)]
    n, letters = sum(groups), any(map(str.isalpha, shape))
    address, four = bool(_ADDRESS.fullmatch(shape)), bool(_FOUR.fullmatch(shape))
    known = (
        letters and not address and not four,
        address,
        n < 9 and not address and not four,
        n in (9, 10, 11, 12) and not letters,
        shape[0] == "+",
        shape[0] == "(",
        groups[-3:] == [3, 3, 4],
        len(groups) == 1,
        len(set(groups)) == 1 and len(groups) > 2,
        any(c in shape for c in ":,;=$€£%#*'\"|<>"),
        shape.count("(") != shape.count(")") or shape.count("[") != shape.count("]"),
        bool(_DATE.search(shape)),
    )
    return 13 <= n <= 19 and not letters, four, n, known


def _features(span: str) -> tuple[bool, ...]:
    """What is known of a whole span."""
    card, four, n, known = _form(span.translate(_ZEROS))
    checked = card and checksum_holds(_digits(span))
    four = four and all(int(g) <= 255 for g in re.findall("[0-9]+", span))
    return True, checked, n >= 13 and not checked, four, 9 < n < 16 and span.startswith("00"), *known


def _regions(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of whole words around signs, joined where they meet."""
    start = end = -1
    for sign in _SIGN.finditer(text):
        worded = sign[0][-1] not in "0123456789@"
        left, right = sign.start(), sign.end()
        if right > end:
            words = text[max(0, left - REACH) : left].split(" ")
            low = left - len(" ".join(words[-4:] if worded else words[-1:]))
            stop = text.find(" ", right, right + REACH)
            high = stop if stop >= 0 else min(len(text), right + REACH)
            if low > end + 4 or text[end:low].lower().strip(" -") not in ("", "at", "dot"):
                if end >= 0:
                    yield start, end
                start = low
            end = max(end, high)
    if end >= 0:
        yield start, end


def _passage(text: str, start: int, end: int) -> tuple[Passage, list[tuple[int, int]]]:
    """The spans of a region that may be entities, and the tokens' places."""
    tokens = [m.span() for m in _TOKEN.finditer(text, start, end)]
    counts, marks = [0], [0]
    for a, b in tokens:
        word = text[a:b]
        counts.append(counts[-1] + (b - a if word[0] in "0123456789" else 0))
        marks.append(marks[-1] + (word == "@" or word.lower() == "at"))
    joined = lambda c: c.isalnum() or c in _JOINING
    ends = [(joined(text[b : b + 1] or " ") and joined(text[b + 1 : b + 2] or " "), bool(_MORE.match(text, b))) for _, b in tokens]
    spans = []
    for i, (a, _) in enumerate(tokens):
        if not (text[a].isalnum() or text[a] in "+("):
            continue
        before = text[max(0, a - 12) : a]
        start = (joined(before[-1:] or " "), bool(_CALL.search(before)), bool(_COUNT.search(before)))
        for j in range(i, min(len(tokens), i + LONGEST)):
            b, digits, marked = tokens[j][1], counts[j + 1] - counts[i], marks[j + 1] > marks[i]
            if b - a > WIDEST or digits > 40:
                break
            if text[b - 1].isalnum() and (marked or digits >= 9 or (digits >= 4 and j - i >= 6)):
                spans.append((i, j + 1 - i, (*_features(text[a:b]), *start, *ends[j])))
    return Passage(len(tokens), spans), tokens


def made_up_text(draw: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    """An invented line with personal data in various spellings, numbers that
    only look like it, and where the personal data is."""
    some = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    word = lambda: "".join(draw.choice("aeiounrstlmdkp") for _ in range(draw.randint(2, 8)))
    cut = lambda digits, sizes, mark: mark.join(digits[sum(sizes[:k]) : sum(sizes[: k + 1])] for k in range(len(sizes)))

    def card(good: bool) -> str:
        digits = next(d for d in iter(lambda: some(16), None) if checksum_holds(d) == good)
        return cut(digits, [4] * 4, draw.choice(["", " ", "-", ".", " - ", "  "]))

    def ip() -> str:
        return draw.choice([".", ".", "[.]", "(.)", " dot "]).join(str(draw.randint(0, 255)) for _ in range(4))

    def email() -> str:
        at, dot = draw.choice([("@", "."), ("@", "."), (" (at) ", "."), ("[at]", "[dot]"), (" at ", " dot "), ("(at)", ".")])
        return word() + draw.choice(["", ".", "_"]) + draw.choice([some(2), word()]) + at + dot.join([word() + some(draw.randint(0, 1)), draw.choice(["example" + dot + "com", "org", "net"])])

    def phone() -> str:
        n = some(10)
        return draw.choice([
            f"+{some(1)} ({n[:3]}) {n[3:6]}-{n[6:]}", f"({n[:3]}) {n[3:6]}-{n[6:]}", f"{n[:3]}-{n[3:6]}-{n[6:]}", f"+{some(2)} {n[:3]} {n[3:]}",
            f"00{some(2)} {n[:3]} {n[3:]}", f"{n[:3]}.{n[3:6]}.{n[6:]}", f"+{some(2)}/{n[:3]}/{n[3:]}",
        ])

    def other() -> str:
        return draw.choice([
            card(False), some(draw.randint(1, 12)), f"{draw.randint(256, 999)}.{some(3)}.{some(2)}.{some(1)}",
            f"20{some(2)}-0{some(1)}-1{some(1)}", f"1{some(1)}/0{some(1)}/20{some(2)}", f"1{some(1)}:{some(2)}:{some(2)}", f"{some(2)}.{some(2)}", f"{some(1)},{some(3)},{some(3)}",
            f"v{some(1)}.{some(1)}.{some(2)}", f"${some(4)}.{some(2)}", f"{some(4)}-{some(4)}", f"{word()} at {word()}", f"@{word()}{some(2)}", f"{word()}{some(5)}{word()}", f"20{some(2)} 20{some(2)} 20{some(2)}",
        ])

    text, true = "", []
    for _ in range(draw.randint(1, 4)):
        text += draw.choice([" ", " ", ", ", "\n"]) + "".join(word() + " " for _ in range(draw.randint(0, 3)))
        kind = draw.choice([*KINDS, *[None] * 4])
        if kind is None:
            text += draw.choice(["", "", "order ", "no. "]) + other()
        else:
            text += draw.choice(["", "", "", "tel: " if kind == "phone" else ""])
            made = {"email": email, "ip": ip, "card": lambda: card(True), "phone": phone}[kind]()
            true.append((kind, len(text), len(text) + len(made)))
            text += made
    return text + draw.choice(["", ".", " " + word(), ", " + word()]), true


@lru_cache(maxsize=1)
def learned_model(examples: int = 400, seed: int = 13) -> SpanModel:
    """The model, learned from invented lines; the same on each call."""
    draw, passages = random.Random(seed), []
    for _ in range(examples):
        text, true = made_up_text(draw)
        for start, end in _regions(text):
            passage, tokens = _passage(text, start, end)
            names = {(a, b): KINDS.index(kind) for kind, a, b in true}
            labels = [names.get((tokens[i][0], tokens[i + n - 1][1]), -1) for i, n, _ in passage.spans]
            if passage.spans:
                passages.append(Passage(passage.size, passage.spans, labels))
    return learn_spans(passages, len(KINDS))


def find_spans(text: str, model: SpanModel) -> list[tuple[str, int, int, bool]]:
    """Kind, start, end and whether in a plain form, by kind and start.

    What the model finds is added where no plain form lies."""
    plain = plain_spans(text)
    taken = sorted((a, b) for _, a, b in plain)
    found = [(*s, True) for s in plain]
    k = 0
    for start, end in _regions(text):
        passage, tokens = _passage(text, start, end)
        for i, n, label in model.best(passage):
            a, b = tokens[i][0], tokens[i + n - 1][1]
            while k < len(taken) and taken[k][1] <= a:
                k += 1
            if not any(x < b and y > a for x, y in taken[k : k + len(KINDS) + 1]):
                found.append((KINDS[label], a, b, False))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans`` (kind, start, end, plain) for every row of ``docs``
    (doc_id, text), in code points, the end exclusive, by kind and start.

    E-mail addresses, IP addresses, card numbers (with a valid checksum) and
    international phone numbers in their plain forms are always found.  A model
    adds other spellings, such as ``ann (at) example.com`` or phone numbers
    without a country code.  It weighs whole spans and chooses kinds and
    boundaries together.  A null or empty text has no spans; rows with a
    repeated or null doc_id are told one by one."""
    ship_package(docs.sparkSession)
    shipped = docs.sparkSession.sparkContext.broadcast(learned_model())

    @F.pandas_udf("array<struct<kind: string, start: long, end: long, plain: boolean>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, names = shipped.value, ("kind", "start", "end", "plain")
        for texts in batches:
            yield pd.Series([[dict(zip(names, s)) for s in find_spans(t, model)] for t in texts], dtype=object)

    return docs.select("doc_id", spans(F.coalesce("text", F.lit(""))).alias("spans"))
