"""Names that differ by one typing error, against all pairs. The names of the second test are made up."""

from __future__ import annotations

import random
from collections import defaultdict

from helpers import assert_same_rows
from tidewater.operators.records import typing_errors
from tidewater.plans import records


def _errors(name: str, letters: str) -> set[str]:
    out = {name[:i] + name[i + 1 :] for i in range(len(name))}
    out |= {name[:i] + c + name[i + gone :] for i in range(len(name) + 1) for c in letters for gone in (0, 1)}
    return out | {name[:i] + name[i + 1] + name[i] + name[i + 2 :] for i in range(len(name) - 1)}


def _want(rows):
    people = defaultdict(set)
    for person, name in rows:
        people[name.strip().lower()].add(person)
    letters = "".join(sorted({c for name in people for c in name}))
    pairs = {tuple(sorted((a, b), key=str.encode)) for a in people for b in _errors(a, letters) if b in people and a != b}
    return [(a, b, len(people[a]), len(people[b])) for a, b in pairs]


def test_names_of_the_tables(spark, sf001, odd):
    for tables in (sf001, odd):
        people = spark.read.parquet(f"{tables}/people.parquet").select("person_id", "name").collect()
        assert_same_rows(records.people_name_typos(spark, tables).collect(), _want(people))


def test_short_names_of_few_letters(spark):
    random.seed(3)
    rows = [(i % 300, "".join(random.choices("aabB\u00e9\U0001f600 ", k=random.randrange(6)))) for i in range(500)]
    rows += [(900, "\u2003aab\u3000"), (901, "")]
    assert_same_rows(typing_errors(spark.createDataFrame(rows, "person_id long, name string")).collect(), _want(rows))


def test_names_are_never_gathered_in_one_place(spark, sf001, capsys):
    records.people_name_typos(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 3
    assert "Broadcast" not in plan
