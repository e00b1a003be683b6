"""Secrets in texts. All passwords, keys and tokens are made up for the tests."""

from __future__ import annotations

import base64
import random
import re

from tidewater.llm import secrets

SYLLABLES = "the of and ri ver sto ne light un der walk with se ven old trees near wa ter song in ter na tio nal counter re vo lu get do cu ment ele by id schiff fahrt dampf ge sell schaft jump quick box zip my lazy dog us local share ap pli ca tions 1 20 375 4 68 9".split()


def prose(n: int, pick: random.Random) -> str:
    """Words of one to three syllables, some with a capital."""
    words = ("".join(pick.choices(SYLLABLES, k=pick.randint(1, 3))) for _ in range(n))
    return " ".join(x.capitalize() if pick.random() < 0.1 else x for x in words)


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """The formats as they are defined, one match after another."""
    name = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_key", "apikey"))
    out = [(m.start(), 0, m.end()) for m in re.finditer(rf"({name})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text) if len(m.group(2)) >= 6]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m.group()) >= 20]
    out += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m.group()) >= 24]
    return sorted(out)


def test_formats_equal_their_definitions():
    pick = random.Random(4)
    parts = ["password", "TOKEN", "toKen", "ſecret", "api_key", "apiKey", "=", ":", " ", "  ", '"', "'", "AKIA", "ABC123", "0123456789ab", "a", "é", "x.y/z", "deadbeefdeadbeefdeadbeef", "\n", "-"]
    for _ in range(20_000):
        text = "".join(pick.choice(parts) for _ in range(pick.randrange(14)))
        assert secrets.format_spans(text) == [(secrets.KINDS[k], a, b) for a, k, b in plain_spans(text)]


def test_random_strings_are_found_and_words_are_left(spark):
    pick = random.Random(7)
    keys = [base64.b64encode(pick.randbytes(30)).decode() for _ in range(200)] + [f"{pick.getrandbits(128):032X}" for _ in range(100)]
    plain = ["Donaudampfschifffahrtsgesellschaft", "getDocumentElementById", "/usr/local/share/applications", "1234567890123456789", "under_seven_old_trees", "A" * 40, "abab" * 10]
    rows = [(i, f"{prose(40, pick)} {key} {prose(40, pick)}") for i, key in enumerate(keys)]
    rows += [(1000 + i, f"{prose(30, pick)} {plain[i % len(plain)]} {prose(30, pick)}") for i in range(700)]
    rows += [(5000, None), (5001, ""), (5002, "token = 'abcdefgh'"), (5002, "token = 'abcdefgh'"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'a' AS spans", "'b' AS strict")
    found = secrets.find_secrets(docs).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    hits = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind == "random"] for r in found}
    assert sum(hits[i] == [key] for i, key in enumerate(keys)) >= 0.95 * len(keys)
    assert sum(len(hits[1000 + i]) for i in range(700)) <= 7
    assert [[tuple(s) for s in r.spans] for r in found if r.doc_id == 5002] == [[("assign", 0, 17)]] * 2
    assert hits[5000] == hits[5001] == hits[None] == []
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_a_random_string_overlaps_no_format(spark):
    text = "api_key: 'Zm9vYmFyQmF6UXV4MTIz.Zm9vYmFyQmF6UXV4MTIz' AKIA" + "Q7" * 12
    (row,) = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [s.kind for s in row.spans] == ["assign", "access"] and row.spans == row.strict


def test_very_long_runs(spark):
    text = "0123456789" * 300_000 + " password=" + " " * 300_000 + "k" * 300_000
    (row,) = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [s.kind for s in row.strict] == ["hex", "assign"]
