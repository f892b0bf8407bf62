import random
import re

import pytest

from cardwatch.llm import licenses
from cardwatch.llm.license_rules import KINDS, PHRASES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
STATEMENTS = [
    "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.", "Released under the MIT License.",
    "Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: BSD-3-Clause", "© 2020 all rights reserved",
    "GPLv2 or later, or the Mozilla Public License 2.0", "cc by cc by", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "GNU General Public License as published by the Foundation, either version 3 of the License, or (at your option) any later version", "mit licensed", "CC-BY-SA",
]


def plainly(text, phrases=PHRASES, kinds=KINDS):
    """The same scan by loops, comparing every two matches."""
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    joined = " " + " ".join(words) + " "
    number = lambda at: joined.count(" ", 0, at) - 1
    base = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + phrase.count(" ") + 1] == phrase.split()]
    matches = [
        (number(m.start()), number(m.end()), kind, n, label, certainty)
        for kind, (rules, certainty) in enumerate(kinds) for n, (label, keyword, pattern) in enumerate(rules)
        if keyword in joined for m in re.finditer(f"(?<= )(?:{pattern})(?= )", joined)
    ]

    def covers(a, b):
        return a is not b and a[2] <= b[2] and a[0] <= b[0] and b[1] <= a[1] and (a[:2] != b[:2] or a[2:4] < b[2:4])

    kept = [b for b in matches if not any(covers(a, b) for a in matches)]
    starts, labels = [i for i, _ in base], {label for _, label in base}
    return (
        len(words), len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)),
        ",".join(sorted(labels | {m[4] for m in kept})), max([m[5] for m in kept] + [licenses.PHRASE_CERTAINTY] * bool(base), default=0.0),
    )


@pytest.fixture(scope="module")
def statements(texts):
    rng = random.Random(5)
    mixed = [" ".join(rng.choices(STATEMENTS + [t for t in texts if t and len(t) < 200], k=rng.randint(1, 8))) for _ in range(150)]
    return [*STATEMENTS, *texts, *mixed, "mit license " * 3000]


def test_scan_equals_comparing_all_matches(spark, statements):
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(statements)], "doc_id long, text string, words string, rules int")
    found = {r["doc_id"]: tuple(r)[1:8] for r in licenses.scan_licenses(table).collect()}
    assert found == {i: plainly(t) for i, t in enumerate(statements)}


def test_versions_hide_their_family(spark):
    table = spark.createDataFrame(list(enumerate(STATEMENTS[:5])), "doc_id long, text string")
    labels = [r["labels"] for r in licenses.scan_licenses(table).orderBy("doc_id").collect()]
    assert labels == ["gpl,gpl-3.0", "cc-by,cc-by-nc-4.0", "mit", "apache,apache-2.0", "bsd-3-clause"]


def test_overlapping_phrases_and_other_rules(spark):
    table = spark.createDataFrame([(None, "a b a b a"), (1, None), (1, None)], "doc_id long, text string")
    rows = licenses.scan_licenses(table, {"a b a": "x"}, [([("y", "b", "b a")], 0.5)]).collect()
    assert sorted(tuple(r)[1:8] for r in rows if r["doc_id"] is None) == [(5, 2, 0, 2, "x", "x,y", 0.7)]
    assert [tuple(r)[1:8] for r in rows if r["doc_id"] == 1] == [(0, 0, None, None, "", "", 0.0)] * 2
    assert licenses.scan_licenses(table.limit(0)).count() == 0
