from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from tessera.operators.bursts import bursts

FIRST = dt.date(2026, 3, 1)


def best_runs(with_term, posts):
    """Every choice of separate runs tried: the best by gain, then by days."""
    n, share = len(posts), sum(with_term) / sum(posts)
    gain = [r * math.log(2) - d * math.log1p(share) for r, d in zip(with_term, posts)]
    best = None
    for chosen in itertools.product([0, 1], repeat=n):
        runs = [[day for day, _ in group] for on, group in itertools.groupby(enumerate(chosen), lambda x: x[1]) if on]
        total = sum(gain[day] for run in runs for day in run) - math.log(n) * len(runs)
        key = (round(total, 9), -sum(chosen))
        if best is None or key > best[0]:
            best = (key, [(run[0], run[-1], sum(with_term[d] for d in run), sum(gain[d] for d in run)) for run in runs])
    return best[1]


def test_equals_trying_every_choice(spark):
    rng = random.Random(3)
    posts = [rng.choice([0, 5, 40, 60]) for _ in range(9)]
    posts[0], posts[-1] = 30, 50
    terms = {f"t{i}": [rng.choice([0, 0, rng.randint(0, d)]) for d in posts] for i in range(40)}
    terms["everywhere"] = posts
    terms = {term: used for term, used in terms.items() if any(used)}
    day = lambda i: FIRST + dt.timedelta(i)
    uses = spark.createDataFrame(
        [(t, day(i), r) for t, used in terms.items() for i, r in enumerate(used) if r], "term string, day date, posts bigint"
    )
    totals = spark.createDataFrame([(day(i), d) for i, d in enumerate(posts) if d], "day date, posts bigint")
    expected = {(t, day(a), day(b)): (r, pytest.approx(g)) for t, used in terms.items() for a, b, r, g in best_runs(used, posts)}
    got = {tuple(r[:3]): tuple(r[3:]) for r in bursts(uses, totals, "term").collect()}
    assert got == expected
    assert len({key[0] for key in got}) < len(got) and not any(key[0] == "everywhere" for key in got)


def test_no_posts(spark):
    uses = spark.createDataFrame([], "term string, day date, posts bigint")
    assert bursts(uses, uses.drop("term"), "term").collect() == []
