from __future__ import annotations

import random

from tessera.operators.spelling import nearest_listed


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(5)
    letters = "abé😀"
    word = lambda n: "".join(rng.choice(letters) for _ in range(n))
    cities = [word(rng.randint(1, 7)) for _ in range(25)] + ["Ab ", "ab", None, " ", "Montréal"]
    values = {word(rng.randint(0, 10)) for _ in range(120)} | {"AB", "a", " b", "MONTREAL", "x" * 5000, "", "mon tréal"}
    listed = {}
    for city in sorted(c for c in cities if c and c.strip(" ")):
        listed.setdefault(city.strip(" ").lower(), city)
    expected = set()
    for value in values:
        key = value.strip(" ").lower()
        if key and key not in listed and len(key) < 100:
            far = {city: distance(key, city) for city in listed}
            nearest = min(far.values())
            expected |= {(value, 7, listed[city], d) for city, d in far.items() if d == nearest <= 2}
    rows = nearest_listed(
        spark.createDataFrame([(v, 7) for v in [*values, None]], "geo string, posts int"),
        spark.createDataFrame([(c,) for c in cities], "city string"), "geo", "city",
    ).select("geo", "posts", "city", "distance").collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
    assert ("MONTREAL", 7, "Montréal", 1) in expected


def test_no_listed_names(spark):
    values = spark.createDataFrame([("a",)], "geo string")
    assert nearest_listed(values, spark.createDataFrame([], "city string"), "geo", "city").collect() == []
