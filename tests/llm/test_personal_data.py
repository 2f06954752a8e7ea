"""Personal data: spans against a plain search, and identifiers found by what comes before them."""

from __future__ import annotations

import hashlib
import random
import re

from popflow.llm import personal_data
from tests.llm.rows import documents, odd_documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_search(text: str) -> list[tuple[int, int, int]]:
    found = []
    for kind, (name, form) in enumerate(PLAIN.items()):
        for m in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True,
                "ip": name == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if valid[name]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def known(row) -> list[tuple[int, int, int]]:
    return [(s.start, s.kind, s.end) for s in row.known]


def test_same_spans_as_a_plain_search(spark):
    # Text made up for the test from parts of addresses and numbers.
    rng = random.Random(4)
    parts = ["a", ".", "@", "b.org", "1", "4111 1111 1111 1111", "10.0.0.7", "256", "+", "+49 (30) 1234-567", "-", " ", "é", "_"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(14)))) for i in range(1500)]
    rows += [(5001, "1" * 30_000 + " " + "a" * 30_000), (5002, "a@b" + ".c" * 20_000), (5003, "4" + "-1" * 20_000)]
    found = {r.doc_id: known(r) for r in personal_data.find_personal_data(documents(spark, rows)).collect()}
    assert found == {i: plain_search(text) for i, text in rows}


def test_patterns_lead_to_identifiers_of_unknown_form(spark):
    # Identifiers made up for the test.
    rows = [(i, f"the visitor left. Contact: someone{i}@mail.example the end") for i in range(40)]
    rows += [(100 + i, f"the visitor left. Contact: K{i}77X the end, the 3rd") for i in range(5)]
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, rows)).collect()}
    assert all([s.found for s in found[100 + i].inferred] == [f"K{i}77X"] for i in range(5))
    assert all(not found[i].inferred for i in range(40))


def test_random_strings_lead_to_other_secrets(spark):
    # Tokens made up for the test.
    token = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'set token = "{token(i)}" and go on') for i in range(30)] + [(50, 'set token = "pass-4-me" and go on'), (51, f"the file {token(51)} is new"), (52, "room 12 is free")]
    found = {r.doc_id: [(s.kind, s.found) for s in r.inferred] for r in personal_data.find_personal_data(documents(spark, rows)).collect()}
    secret = personal_data.KINDS.index("secret")
    assert all(found[i] == [(secret, token(i))] for i in range(30))
    assert found[50] == [(secret, "pass-4-me")] and found[51] == found[52] == []


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = personal_data.find_personal_data(docs).collect()
    assert len(found) == docs.count() and not any(r.known or r.inferred for r in found)
    assert personal_data.find_personal_data(documents(spark, [])).count() == 0
