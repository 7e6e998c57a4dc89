"""Running counts, last states and runs over one order, against plain loops; one key holds most rows."""

import random
from itertools import groupby

from loadstar.operators.ordered import latest_before, number_runs, with_running_count
from loadstar.sources.jdbc import even_key_ranges, range_predicates


def test_running_count(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(300), k, rng.random() < 0.3) for k in range(3000)]
    df = spark.createDataFrame(rows, "a long, b long, yes boolean").repartition(7)
    got = with_running_count(df, ["a", "b"], "n", df["yes"]).collect()
    n = 0
    for row, (a, b, yes) in zip(sorted(got), sorted(rows)):
        n += yes
        assert (row.a, row.b, row.n) == (a, b, n)
    assert sorted(r.n for r in with_running_count(df, ["a"], "n").collect()) == list(range(1, 3001))
    assert with_running_count(df.limit(0), ["a"], "n").count() == 0


def test_latest_before(spark):
    rng = random.Random(2)
    by = lambda: rng.choice(["busy"] * 8 + ["a", "b", None])
    states = [(k, by(), rng.randrange(400)) for k in range(800)]
    events = [(k, by() if k else "unknown", rng.randrange(-5, 400)) for k in range(500)]
    got = latest_before(spark.createDataFrame(events, "e long, c string, at long"), spark.createDataFrame(states, "s long, c string, since long"), "c", ("e", "at"), ("s", "since"))
    expected = {}
    for e, c, at in events:
        before = [(since, s) for s, d, since in states if d == c and since <= at]
        expected[e] = max(before)[1] if before else None
    assert dict(map(tuple, got.collect())) == expected


def test_runs(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1] * 9 + [2, 3, 4]), k // 7, k % 7, rng.choice(["x", "x", "x", "y", None])) for k in range(2000)]
    df = spark.createDataFrame(rows, "key long, batch long, seq long, v string").repartition(9)
    got = {(r.key, r.run): (r.batch, r.seq, r.v, r.n_rows, r.next and tuple(r.next)) for r in number_runs(df, "key", ["batch", "seq"], ["v"]).collect()}
    expected = {}
    for key, mine in groupby(sorted(rows, key=lambda r: r[:3]), key=lambda r: r[0]):
        runs = [list(run) for _, run in groupby(mine, key=lambda r: r[3])]
        for k, run in enumerate(runs):
            expected[key, k + 1] = (*run[0][1:], len(run), runs[k + 1][0][1:3] if k + 1 < len(runs) else None)
    assert got == expected
    assert number_runs(df.limit(0), "key", ["batch", "seq"], ["v"]).count() == 0


def test_key_ranges(spark):
    keys = [k * k for k in range(-3, 40) if k * k > 9 or k >= 0]
    df = spark.createDataFrame([(k,) for k in keys], "id long")
    plan = even_key_ranges(df, "id", 7)
    sizes = [df.where(p).count() for p in range_predicates(plan, "id")]
    assert sizes == [r.n_rows for r in plan.orderBy("range_no").collect()] == sorted(sizes, reverse=True)
    assert sum(sizes) == len(keys) and max(sizes) - min(sizes) <= 1
    assert [r.n_rows for r in even_key_ranges(df.limit(3), "id", 7).collect()] == [1, 1, 1]
    assert [tuple(r) for r in even_key_ranges(df.limit(0), "id", 7).collect()] == [(1, None, None, 0, 1000)]
