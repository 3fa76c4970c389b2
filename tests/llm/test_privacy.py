"""Personal data against plain patterns, and terms that reveal an entity."""

from __future__ import annotations

import random
import re

from sensorkit.llm import privacy as P


def plain_spans(text):
    digits = lambda s: [int(c) for c in s if c.isdigit()]
    luhn = lambda d: sum(x if k % 2 == 0 else 2 * x - 9 * (x > 4) for k, x in enumerate(d[::-1])) % 10 == 0
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    return [(k, *m.span()) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m[0])]


def test_spans_equal_plain_patterns():
    rng = random.Random(2)
    parts = ["a", "b.c", "@", "@x.de", ".", "-", "+", " ", "1", "12", "255", "256", "007", "(", "é", "_", "4111 1111 1111 1111",
             "+49 (30) 1234-567", "10.0.0.1", "%"]  # made up for the test
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert P.entity_spans(text) == plain_spans(text), text
    assert P.entity_spans("7" * 100_000 + "a" * 100_000) == []


def test_revealing_terms(make_docs):
    # invented names: "Quillon" is only ever found near one address, "meeting" everywhere
    rows = [(k, f"note {'abcdef'[k]}aa the meeting with Quillon at quill@mail.example today") for k in range(6)]
    rows += [(k, f"note the meeting with others today number {k}") for k in range(10, 200)] + [(300, None), (300, ""), (None, "x@y.zz")]
    docs = make_docs(rows)
    got = {(r.doc_id, tuple(tuple(s) for s in r.spans)) for r in P.personal_spans(docs).collect()}
    text = rows[0][1]
    mail, name = text.index("quill@"), text.index("Quillon")
    assert (0, (("email", mail, mail + 18), ("term", name, name + 7))) in got
    assert (10, ()) in got and (300, ()) in got and (None, (("email", 0, 6),)) in got
    clean = {r.doc_id: r.text for r in P.without_personal_data(docs).collect()}
    assert clean[0] == "note aaa the meeting with  at [EMAIL] today" and clean[10] == rows[6][1] and clean[None] == "[EMAIL]"
    assert P.personal_spans(make_docs([])).collect() == []


def test_revealing_terms_far_from_the_entity(make_docs):
    # invented names
    far = " ".join(["the meeting went on with others"] * 20)
    rows = [(k, f"{'abcdef'[k]}aa wrote to quill@mail.example today {far} said Quillon") for k in range(6)]
    rows += [(k, f"the meeting went on with others today, wrote and said number {k}") for k in range(10, 200)]
    rows += [(300, "others said that Quillon wrote")]
    clean = {r.doc_id: r.text for r in P.without_personal_data(make_docs(rows)).collect()}
    assert clean[0] == f"aaa wrote to [EMAIL] today {far} said " and clean[300] == "others said that  wrote"
    assert clean[10] == rows[6][1]
