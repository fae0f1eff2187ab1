"""Fixed kinds of personal data against a plain search, on texts made up for the test."""

from __future__ import annotations

import random
import re

from casekit.llm.personal import SLICE, personal_spans


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(p) <= 255 for p in v.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda v, d: 13 <= len(d) <= 19 and luhn(d)),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15)]
    return [(kind, m.start(), m.end()) for kind, pattern, valid in kinds for m in re.finditer(pattern, text)
            if valid(m[0], re.sub("[^0-9]", "", m[0]))]


def test_fixed_kinds_equal_a_plain_search(spark):
    rng = random.Random(6)
    parts = ["a@b.example", "x.y@", "@", "10.0.0.1", "1.2.3.4.5.6.7.8", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "12", "7", "+1 (201) 555-0100", "+", "-", ".", " ", " ", " ", "\n", "é", "\U0001f600", "word", "0" * 14]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(1500)]
    texts += [" x ".join(["10.0.0.1", "c@d.example"] * (SLICE + n)) for n in (-1, 0, 1)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_spans(rows).collect():
        text = texts[row["doc_id"]]
        assert [(s["kind"], s["start"], s["end"]) for s in row["base"]] == plain_spans(text), text
