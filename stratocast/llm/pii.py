"""Personal data in texts: strict formats, and a classifier for the loose ones.

Email addresses, IP addresses, payment cards and international phone numbers in strict form are always
reported. Generators with high recall also propose looser spans (a spelled-out email address, a number
in national form), which may overlap. Boosted trees judge each by its format and the words around it, and a
threshold for each kind, calibrated on held-out examples, picks those to redact.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame

from stratocast.llm.boosting import BoostedTrees
from stratocast.llm.frames import with_text_columns

KINDS = ("email", "ip", "card", "phone")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_SPELLED = re.compile(
    r"(?<![\w.])[A-Za-z0-9._-]{2,64}\x20?(?:@|[(\[]at[)\]]|\x20at\x20)\x20?[A-Za-z0-9-]{2,63}"
    r"(?:\x20?(?:\.|[(\[]dot[)\]]|\x20dot\x20)\x20?[A-Za-z0-9-]{2,63}){1,4}(?!\w)"
)
#: Numbers in groups of any length, and those without single digits, which may be a number of their own beside it.
_NUMBERS = (
    re.compile(r"(?<![\w.,/-])(?:\([0-9]{1,5}\)|[0-9]++)(?:[\x20./-]{0,2}(?:\([0-9]{1,5}\)|[0-9]++)){0,18}(?![\w/-])"),
    re.compile(r"(?<![\w.,/-])(?:\([0-9]{2,5}\)|[0-9]{2,}+)(?:[\x20./-]{0,2}[0-9]{2,}+){0,7}(?![\w/-])"),
)

#: Words that tend to stand before personal numbers, and before other numbers.
PERSONAL = (
    "phone", "tel", "telephone", "call", "mobile", "cell", "fax", "contact", "reach", "whatsapp", "card", "visa", "amex", "mail", "email", "write",
    "telefon", "handy", "anrufen", "karte", "tél", "téléphone", "appelez", "portable", "carte", "teléfono", "móvil", "llame", "tarjeta", "correo",
)
OTHER = ("order", "invoice", "version", "ticket", "item", "isbn", "page", "pages", "year", "total", "article", "part", "serial", "section", "build", "id", "from", "between", "on", "since")
#: Dates, times and spans of years.
_DATE = re.compile(r"(?<![0-9])(?:[0-9]{1,2}([./-])[0-9]{1,2}\1(?:[0-9]{4}|[0-9]{2})|(?:19|20)[0-9]{2}([./-])[0-9]{1,2}\2[0-9]{1,2})(?![0-9])")
_YEAR = re.compile(r"(?<![0-9])(?:1[5-9]|20)[0-9]{2}(?![0-9])")

#: A span is redacted where the classifier was right at least this often on held-out examples of its kind, and is at least
#: this sure of it.
PRECISION, LEAST_SURE = 0.97, 0.6
#: Invented examples that the classifier learns from.
EXAMPLES = 6000

FOUND = (
    "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, "
    "personal array<struct<kind:string,start:int,end:int,probability:double>>"
)


def _luhn(digits: str) -> bool:
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every address, found from its @ outwards, in time linear in the text."""
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
            floor = domain.end()
        at = text.find("@", max(at + 1, floor))


def _strict(text: str) -> list[tuple[int, int, int]]:
    """(place of the kind, start, end) of personal data in strict form."""
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) < 4 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub(r"[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _proposed(text: str) -> list[tuple[int, int, int]]:
    """Loose spans worth a closer look, some proposed as more than one kind."""
    found = []
    if "@" in text or re.search(r"(?:\bat\b).{2,70}(?:\.|\bdot\b)", text):
        found += [(0, *m.span()) for m in _SPELLED.finditer(text)]
    for start, end in sorted({m.span() for pattern in _NUMBERS for m in pattern.finditer(text)}):
        digits = sum(map(str.isdigit, text[start:end]))
        if 7 <= digits <= 12:
            found.append((3, start, end))
        if 12 <= digits <= 19:
            found.append((2, start, end))
    return found


def _features(text: str, kind: int, start: int, end: int) -> list[float]:
    span = text[start:end]
    before = re.findall(r"[^\W\d_]+", text[max(0, start - 40) : start].lower())[-4:]
    groups = re.findall(r"[0-9]+", span)
    digits = "".join(groups)
    sizes = [len(g) for g in groups] or [0]
    return [
        kind,
        len(span),
        len(digits),
        len(groups),
        max(sizes),
        min(sizes),
        sizes[-1],
        span.count("("),
        span.count("."),
        span.count("-"),
        span.count(" "),
        span.count("@"),
        bool(re.search(r"[(\[](?:at|dot)[)\]]", span)),
        bool(re.search(r"\x20dot\x20", span)),
        len(re.split(r"[\W_]+", span.rstrip(".)]"))[-1]) if kind == 0 else 0,
        len(digits) >= 12 and _luhn(digits),
        digits[:1] in ("3", "4", "5"),
        any(w in PERSONAL for w in before),
        any(w in OTHER for w in before),
        text[end : end + 1].isalnum(),
        bool(_DATE.search(span)),
        len(_YEAR.findall(span)),
        sizes.count(2),
        digits[:1] == "0",
        digits[:1] in ("6", "7", "8", "9"),
    ]


def _example(draw: random.Random) -> tuple[str, bool]:
    """An invented sentence part with one span, and whether the span is personal."""
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    word = lambda: "".join(draw.choice("abcdefghilmnorstu") for _ in range(draw.randint(2, 9)))
    personal = draw.random() < 0.5
    shape = draw.randrange(3)
    if shape == 0:
        at, dot = draw.choice([(" (at) ", " (dot) "), (" [at] ", " [dot] "), (" at ", " dot "), ("(at)", "."), (" @ ", ".")])
        span = f"{word()}.{word()}{at}{word()}{dot}{draw.choice(['com', 'org', 'net', 'de', 'fr'])}"
        if not personal:
            span = f"{word()} at {word()}{draw.choice(['. ', ' . '])}{word().capitalize()}"
    elif shape == 1:
        a, b, c, two = digits(3), digits(3), digits(4), lambda: digits(2)
        year, month, day = draw.randint(1500, 2099), f"{draw.randint(1, 12):02}", f"{draw.randint(1, 28):02}"
        national = [
            f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"1-{a}-{b}-{c}", f"1.{a}.{b}.{c}", f"1 ({a}) {b}-{c}",
            f"0{a[:2]} {b}{c}", f"0{a}/{b}{c}", f"0{a[:2]}/{b}{c[:2]}-{c[3]}", f"0{a} {b} {two()} {two()}",
            *(f"0{draw.choice('123456789')}{gap}{two()}{gap}{two()}{gap}{two()}{gap}{two()}" for gap in " ."),
            *(f"{draw.choice('6789')}{first} {second}" for first, second in ((a[:2], f"{b} {digits(3)}"), (a[:2], f"{two()} {two()} {two()}"))),
        ]
        other = [
            f"{year}-{month}-{day}", f"{day}.{month}.{year}", f"{month}/{day}/{year}", f"{year}-{month}-{day} {draw.randint(0, 23):02}",
            f"{year}-{year + draw.randint(1, 9)}", f"{year}/{year + 1}", f"{year} - {year + draw.randint(1, 90)}", f"{day}.{month}.{str(year)[2:]} {digits(2)}",
            digits(draw.randint(7, 12)), f"{a}-{b}{c}", f"{draw.choice('12345')}{a[:2]} {b} {digits(3)}", f"{a}.{b}.{digits(2)}", f"{draw.choice('12345')} {a} {b}",
            f"{a[0]}-{b}-{c}{a[1]}-{c[0]}", f"{a[0]}.{b[0]}.{c[0]}.{digits(5)}", " ".join(digits(8)),
        ]
        span = draw.choice(national if personal else other)
    else:
        number = draw.choice("345") + digits(draw.choice([12, 13, 14]))
        number += next(d for d in "0123456789" if _luhn(number + d) == personal)
        span = draw.choice([number, " ".join(number[i : i + 4] for i in range(0, len(number) // 4 * 4 - 4, 4)) + " " + number[len(number) // 4 * 4 - 4 :]])
    cue = draw.choice(PERSONAL if personal else OTHER) if draw.random() < 0.6 else word()
    return f"{word()} {word()} {cue}{draw.choice([' ', ': '])}{span}{draw.choice(['', ',', '.'])} {word()}", personal


def fit(examples: int = EXAMPLES, precision: float = PRECISION, seed: int = 7) -> tuple[BoostedTrees, np.ndarray]:
    """A classifier of proposed spans and a threshold for each kind, learned from ``examples`` invented ones.

    A fifth of them is held out. A kind's threshold is the lowest, from ``LEAST_SURE`` on, at which its held-out spans at or
    above it are personal with at least the wanted ``precision``.
    """
    draw = random.Random(seed)
    made = [(text, personal) for text, personal in (_example(draw) for _ in range(examples))]
    rows = [(_features(text, *span), personal) for text, personal in made for span in _proposed(text)]
    x, y = np.array([r[0] for r in rows], float), np.array([r[1] for r in rows], float)
    held = np.arange(len(y)) % 5 == 0
    model = BoostedTrees().fit(x[~held], y[~held])
    thresholds = np.ones(len(KINDS))
    for kind in range(len(KINDS)):
        mine = held & (x[:, 0] == kind)
        scores = model.predict(x[mine])
        order = np.argsort(-scores, kind="stable")
        right = np.cumsum(y[mine][order]) / np.arange(1, len(order) + 1)
        good = np.flatnonzero(right >= precision)
        thresholds[kind] = max(LEAST_SURE, scores[order[good[-1]]]) if len(good) else 1.0
    return model, thresholds


def _join(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def _finder(model: BoostedTrees, thresholds: np.ndarray):
    def find(text: str | None):
        text = text or ""
        base = sorted(_strict(text))
        chosen = dict.fromkeys(base, 1.0)
        if loose := [span for span in _proposed(text) if span not in chosen]:
            covered = bytearray(len(text))
            for _, start, end in base:
                covered[start:end] = b"\1" * (end - start)
            scores = model.predict(np.array([_features(text, *span) for span in loose], float))
            for score, span in sorted(zip(scores.tolist(), loose, strict=True), reverse=True):
                kind, start, end = span
                if score >= thresholds[kind] and covered.find(1, start, end) < 0:
                    chosen[span] = score
                    covered[start:end] = b"\1" * (end - start)
        every = sorted(chosen)
        counts = [sum(kind == k for kind, _, _ in base) for k in range(len(KINDS))]
        found = [{"kind": KINDS[k], "start": a, "end": b, "probability": chosen[k, a, b]} for k, a, b in every]
        return *counts, sha256(_join(base).encode()).hexdigest(), _join(every), found

    return find


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the personal data of each whole text.

    The counts and ``base_sha256`` (of the spans as text) cover strict forms. ``spans`` and ``personal`` add
    the loose ones that the classifier picks, best first where proposals overlap. Spans are
    in code points, end exclusive, ordered by kind and start. A null text is an empty one.
    """
    model, thresholds = fit()
    return with_text_columns(documents, text, FOUND, lambda: _finder(model, thresholds))
