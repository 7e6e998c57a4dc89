"""Staged loads: shape checks, conforming, chunking, and both resumable load
jobs against a brute-force replay of the attempts, one row at a time."""

import random
import tempfile

import pytest

from helpers import assert_same_rows
from loadstar.plans import staging

SCHEMA = "load_id string, row_index bigint, keys array<string>, vals array<string>"
K = ["id", "name", "team", "score"]


def _staged(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_shape_rejects(spark):
    rows = [
        ("L", 0, K, ["1", "ada", "alpha", "1.5"]),
        ("L", 1, ["id", "team", "score"], ["2", "beta", "2"]),
        ("L", 2, None, ["3", "c", "gamma"]),
        ("L", 3, ["score", "team", "name", "id", "extra"], ["1", "t", "n", "4", "x"]),
        ("L", 4, K, ["5", None, "t", "1"]),
    ]
    got = staging.shape_rejects(_staged(spark, rows)).collect()
    assert sorted(tuple(r) for r in got) == [("L", 1, "missing:name"), ("L", 2, "width:3")]


def test_conform_by_name_and_position(spark):
    rows = [
        ("L", 0, ["score", "team", "name", "id"], [" 2.5 ", "t", " n ", "007"]),
        ("L", 1, None, ["8", "m", "u", "n/a", "extra"]),
        ("L", 2, ["id"], ["9.5"]),
    ]
    got = staging.conform_people(_staged(spark, rows)).collect()
    assert sorted(tuple(r) for r in got) == [
        ("L", 0, 7, " n ", "t", 2.5),
        ("L", 1, 8, "m", "u", None),
        ("L", 2, None, None, None, None),
    ]


def test_constraint_violations(spark):
    rows = [
        ("L", 0, K, ["1", "a", "t", "1"]),
        ("L", 1, K, ["1", None, "t", "1"]),
        ("L", 2, K, ["x", "c", "t", "1"]),
        ("M", 0, K, ["1", "a", "t", "1"]),
    ]
    got = staging.constraint_violations(_staged(spark, rows)).collect()
    assert sorted(tuple(r) for r in got) == [
        ("L", 1, "duplicate:id"), ("L", 1, "not_null:name"), ("L", 2, "not_null:id")
    ]


def test_chunks_and_progress(spark):
    rows = [("L", i, K, [str(i), "n", "t", "1"]) for i in range(25)]
    df = _staged(spark, rows)
    report = staging.progress_per_chunk(df, 10).orderBy("chunk_id").collect()
    assert [(r["rows_in_chunk"], r["rows_so_far"]) for r in report] == [(10, 10), (10, 20), (5, 25)]
    with pytest.raises(ValueError):
        staging.chunk_ids(df, 0)


def _is_int(s):
    try:
        int(s.strip(" "))
        return s.strip(" ").lstrip("+-").isdigit()
    except (ValueError, AttributeError):
        return False


def _is_num(s):
    try:
        float(s.strip(" "))
        return s.strip(" ").lower() not in ("nan", "inf", "-inf", "+inf", "infinity")
    except ValueError:
        return False


def _brute(rows, chunk):
    """Replay attempts row by row: bad rows, resume points, final counts."""
    out_resumable, out_complete = {}, {}
    by_load = {}
    for r in rows:
        by_load.setdefault(r[0], []).append(r)
    for load, lrows in by_load.items():
        lrows.sort(key=lambda r: r[1])

        def bad_reason(r, good_ids):
            keys, vals = r[2], r[3]
            if keys is not None:
                for k in K:
                    if k not in keys:
                        return f"missing:{k}"
                get = lambda k: vals[keys.index(k)] if keys.index(k) < len(vals) else None
            else:
                if len(vals) != 4:
                    return f"width:{len(vals)}"
                get = lambda k: vals[K.index(k)]
            if get("name") is None:
                return "not_null:name"
            if get("id") is None or not _is_int(get("id")):
                return "bad_id"
            if get("score") is not None and not _is_num(get("score")):
                return "bad_score"
            if int(get("id")) in good_ids:
                return "duplicate:id"
            return None

        good_ids, first_bad = set(), None
        for r in lrows:
            reason = bad_reason(r, good_ids)
            if reason is None:
                good_ids.add(int((r[3][r[2].index("id")] if r[2] else r[3][0])))
            elif first_bad is None:
                first_bad = (r[1], reason)
        n = len(lrows)
        if first_bad is None:
            out_resumable[load] = (n, -(-n // chunk), None, None, None)
        else:
            stop = first_bad[0] // chunk
            written = sum(1 for r in lrows if r[1] < stop * chunk)
            out_resumable[load] = (written, stop, first_bad[0], stop * chunk, first_bad[1])
        quarantined, attempts, start = set(), 0, 0
        while True:
            remaining = [r for r in lrows if r[1] >= start and r[1] not in quarantined]
            if not remaining:
                break
            attempts += 1
            good_ids = set()
            for r in lrows:
                if r[1] < start and r[1] not in quarantined:
                    good_ids.add(int((r[3][r[2].index("id")] if r[2] else r[3][0])))
            hit = None
            for r in remaining:
                reason = bad_reason(r, good_ids)
                if reason is None:
                    good_ids.add(int((r[3][r[2].index("id")] if r[2] else r[3][0])))
                else:
                    hit = r
                    break
            if hit is None:
                break
            quarantined.add(hit[1])
            start = (hit[1] // chunk) * chunk
        out_complete[load] = (n - len(quarantined), len(quarantined), max(attempts, 1))
    return out_resumable, out_complete


def _random_rows(seed, n_loads=4, n=37):
    rnd = random.Random(seed)
    rows = []
    for li in range(n_loads):
        for i in range(n):
            kind = rnd.random()
            ident = str(rnd.randint(1, 30))
            if kind < 0.05:
                rows.append((f"L{li}", i, ["id", "team", "score"], [ident, "t", "1"]))
            elif kind < 0.1:
                rows.append((f"L{li}", i, None, [ident, "n", "t"]))
            elif kind < 0.15:
                rows.append((f"L{li}", i, K, [ident, None, "t", "1"]))
            elif kind < 0.2:
                rows.append((f"L{li}", i, K, ["x" + ident, "n", "t", "1"]))
            elif kind < 0.25:
                rows.append((f"L{li}", i, K, [ident, "n", "t", "n/a"]))
            else:
                rows.append((f"L{li}", i, ["name", "id", "team", "score"], ["n", ident, "t", "2.5"]))
    return rows


@pytest.mark.parametrize("seed", [3, 4])
def test_resumable_loads_match_replay(spark, seed):
    rows = _random_rows(seed)
    resumable, complete = _brute(rows, chunk=10)
    df = _staged(spark, rows).repartition(3)
    run = tempfile.mkdtemp(prefix="loads-")
    got = staging.resumable_load(df, f"{run}/a", 10).report.collect()
    assert_same_rows(got, [(k, *v) for k, v in resumable.items()])
    done = staging.load_to_completion(df, f"{run}/b", 10)
    assert_same_rows(done.report.collect(), [(k, *v) for k, v in complete.items()])
    assert done.people.count() == sum(v[0] for v in complete.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_resumable_loads_match_replay_on_the_staged_table(spark, data_root, folder):
    import pyarrow.parquet as pq

    data_dir = f"{data_root}/{folder}"
    rows = [(r["load_id"], r["row_index"], r["keys"], r["vals"]) for r in pq.read_table(f"{data_dir}/staged_rows.parquet").to_pylist()]
    resumable, complete = _brute(rows, chunk=1000)
    assert_same_rows(staging.resumable_bulk_load(spark, data_dir).collect(), [(k, *v) for k, v in resumable.items()])
    assert_same_rows(staging.resume_until_complete(spark, data_dir).collect(), [(k, *v) for k, v in complete.items()])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shape_and_constraints_on_the_staged_table(spark, data_root, folder):
    import pyarrow.parquet as pq

    data_dir = f"{data_root}/{folder}"
    rows = pq.read_table(f"{data_dir}/staged_rows.parquet").to_pylist()
    shape, rules = [], []
    seen = {}
    for r in sorted(rows, key=lambda r: (r["load_id"], r["row_index"])):
        keys, vals = r["keys"], r["vals"]
        if keys is not None:
            missing = [k for k in K if k not in keys]
            if missing:
                shape.append((r["load_id"], r["row_index"], f"missing:{missing[0]}"))
            get = lambda k: vals[keys.index(k)] if k in keys and keys.index(k) < len(vals) else None
        else:
            if len(vals) != 4:
                shape.append((r["load_id"], r["row_index"], f"width:{len(vals)}"))
            get = lambda k: vals[K.index(k)] if K.index(k) < len(vals) else None
        ident = get("id")
        ident = int(ident.strip(" ")) if ident is not None and _is_int(ident) else None
        if ident is None:
            rules.append((r["load_id"], r["row_index"], "not_null:id"))
        if get("name") is None:
            rules.append((r["load_id"], r["row_index"], "not_null:name"))
        if ident is not None:
            if (r["load_id"], ident) in seen:
                rules.append((r["load_id"], r["row_index"], "duplicate:id"))
            else:
                seen[(r["load_id"], ident)] = r["row_index"]
    assert_same_rows(staging.validate_rows(spark, data_dir).collect(), shape)
    assert_same_rows(staging.check_constraints(spark, data_dir).collect(), rules)


def test_written_and_remaining_rows_cover_every_load(spark):
    rows = _random_rows(11)
    df = _staged(spark, rows)
    run = tempfile.mkdtemp(prefix="resume-")
    result = staging.resumable_load(df, run, 10)
    left = staging.remaining_rows(df, result.report)
    written = {r["load_id"]: r["rows_written"] for r in result.report.collect()}
    remaining = {}
    for r in left.collect():
        remaining[r["load_id"]] = remaining.get(r["load_id"], 0) + 1
    per_load = {}
    for r in rows:
        per_load[r[0]] = per_load.get(r[0], 0) + 1
    assert {k: written[k] + remaining.get(k, 0) for k in per_load} == per_load
    assert result.people.count() == sum(written.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_conform_on_the_staged_table(spark, data_root, folder):
    import pyarrow.parquet as pq

    data_dir = f"{data_root}/{folder}"
    expected = []
    for r in pq.read_table(f"{data_dir}/staged_rows.parquet").to_pylist():
        keys, vals = r["keys"], r["vals"]
        if keys is not None:
            get = lambda k: vals[keys.index(k)] if k in keys and keys.index(k) < len(vals) else None
        else:
            get = lambda k: vals[K.index(k)] if K.index(k) < len(vals) else None
        ident, score = get("id"), get("score")
        expected.append((
            r["load_id"], r["row_index"],
            int(ident.strip(" ")) if ident is not None and _is_int(ident) else None,
            get("name"), get("team"),
            float(score.strip(" ")) if score is not None and _is_num(score) else None,
        ))
    assert_same_rows(staging.conform(spark, data_dir).collect(), expected)
