"""Personal data against Python's own regular expressions, and strings found by their context."""

from __future__ import annotations

import random
import re

from fareband.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str | None) -> list[tuple[int, int, int]]:
    spans = []
    for kind, (name, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if name == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if name == "card" and not (12 <= len(digits) <= 19 and luhn(digits)) or name == "phone" and not 9 <= len(digits) <= 15:
                continue
            spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def test_fixed_forms(spark):
    # Made-up identifiers; the card numbers are public test numbers.
    parts = ["a.b@c.de", "x@y", "@", "+1 (383) 555-6083", "+49", "4111 1111 1111 1111", "4111-1111-1111-1112", "1.2.3.4", "1.2.3.4.5.6.7.8",
             "999.1.1.1", "0001.02.255.256", "é", "\U0001f600", " ", "\n", "5555555555554444", "-", ".", "%", "word", "12", "+", "a@b.c%d@e.f"]
    rng = random.Random(6)
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(400)]
    texts += [None, "", "7" * 30000, "a" * 30000 + "@b." + "c." * 9000 + "d", "a@b.cd " * 3000, "1 " * 20000, "+1" * 5000]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    got = {r.doc_id: r for r in pii.personal_data(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert [tuple(s) for s in got[i].base] == plain_spans(text), text[:200]
        assert set(map(tuple, got[i].base)) <= set(map(tuple, got[i].spans))
    assert pii.personal_data(docs.limit(0)).count() == 0


def test_context_finds_more(spark):
    rng, rows = random.Random(7), []
    for i in range(40):
        digits = next(d for d in iter(lambda: "4" + "".join(rng.choices("0123456789", k=15)), "") if luhn(d))
        rows.append((i, f"some words card {digits} and room 12a7{i}"))
    rows += [(50, "my card 4111111111111112 was wrong"), (51, "number 4111111111111112"), (51, "number 4111111111111112")]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in pii.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[50] == [(8, 4, 24)] and got[51] == []
    assert all(len(got[i]) == 1 for i in range(40))


def test_context_of_identifiers_with_spaces(spark):
    # Made-up phone numbers, and card numbers that only pass the checksum.
    rng, rows = random.Random(8), []
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    for i in range(20):
        digits = next(d for d in iter(lambda: "4" + number(15), "") if luhn(d))
        rows.append((i, f"please call +1 ({number(3)}) {number(3)}-{number(4)}, or so"))
        rows.append((100 + i, f"with card {digits[:4]} {digits[4:8]} {digits[8:12]} {digits[12:]}."))
    more = {200: ("call ", "(788) 555-2942", " now"), 201: ("then call ", "788 555 2942", "."), 202: ("call ", "1 788-555-2942", ", yes"),
            203: ("my card ", "4111 1111 1111 1112", "!"), 204: ("card ", "4111-1111-1111-1112", "")}
    rows += [(i, "".join(parts)) for i, parts in more.items()] + [(205, "room 788 555 2942"), (206, "call 12 times")]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in pii.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, (ahead, found, _) in more.items():
        assert got[i] == [(len(ahead), 4, len(ahead) + len(found))], more[i]
    assert got[205] == [] and got[206] == []


def test_context_finds_secrets(spark):
    # Made-up keys and passwords.
    rng, rows, want = random.Random(9), [], {}
    words = ["stone", "river", "lamp", "quiet", "orange", "window", "paper", "garden", "metal", "cloud"]
    make = {"hex": lambda: ('token = "', "".join(rng.choices("0123456789abcdef", k=40)), '"'),
            "password": lambda: ("password=", "".join(rng.choices("0123456789abcdef", k=18)), ""),
            "prefix": lambda: ("", "QRZK" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16)), "")}
    for i in range(240):
        lead, secret, end = make[["hex", "password", "prefix"][i % 3]]()
        ahead = " ".join(rng.choices(words, k=9)) + " " + lead
        rows.append((i, ahead + secret + end + " " + " ".join(rng.choices(words, k=5))))
        want[i] = (len(ahead), 4, len(ahead) + 40 - 22 * (i % 3 == 1) - 20 * (i % 3 == 2))
    rows += [(300 + i, f"{rng.choice(words)} version {i}.0 of chapter{i} and 12th{i % 5}") for i in range(60)]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in pii.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(want[i] in got[i] for i in want) >= 228
    assert not any(got[i] for i in range(300, 360))
