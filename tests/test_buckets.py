"""Bucketed tables on small rows made up for the tests."""

import random

import pytest

from cauce.operators.merge import DuplicateKeyError
from cauce.sources.buckets import _manifest, read_buckets, upsert_buckets, write_buckets

COLUMNS = "place string, id long, name string, since int"


def _rows(df):
    return {(r.place, r.id): (r.name, r.since) for r in df.collect()}


def test_one_changed_key_rewrites_one_bucket(spark, tmp_path):
    rows = [(f"p{k % 7}", k, f"n{k}", k) for k in range(200)]
    first = write_buckets(spark.createDataFrame(rows, COLUMNS), ["place", "id"], 8, str(tmp_path / "1"))
    given = spark.createDataFrame([(p, k, "other" if k == 5 else n) for p, k, n, _ in rows[:50]], "place string, id int, name string")
    second = upsert_buckets(first, given, ["place", "id"], ["name"], str(tmp_path / "2"))
    before, after = _manifest(spark, first)[2], _manifest(spark, second)[2]
    assert len(before) == len(after) == 8 and sum(before[b] != after[b] for b in before) == 1
    want = {(p, k): (n, s) for p, k, n, s in rows}
    assert _rows(read_buckets(spark, first)) == want
    assert _rows(read_buckets(spark, second)) == want | {("p5", 5): ("other", 5)}

    third = upsert_buckets(second, given, ["place", "id"], ["name"], str(tmp_path / "3"))
    assert _manifest(spark, third)[2] == after and read_buckets(spark, third).count() == 200


def test_upserts_match_a_dictionary(spark, tmp_path):
    rng, want = random.Random(2), {}
    path = write_buckets(spark.createDataFrame([], COLUMNS), ["place", "id"], 4, str(tmp_path / "0"))
    assert read_buckets(spark, path).count() == 0
    for step in range(1, 4):
        keys = {(rng.choice(["a", "b", "", None]), rng.choice([None, *range(9)])) for _ in range(12)}
        given = [(*key, rng.choice([None, "x", "y"])) for key in keys]
        path = upsert_buckets(path, spark.createDataFrame(given, "place string, id long, name string"), ["place", "id"], ["name"], str(tmp_path / str(step)))
        want |= {(p, k): (name, None) for p, k, name in given}
        got = read_buckets(spark, path)
        assert _rows(got) == want and got.count() == len(want)
    twice = spark.createDataFrame([("a", 1, "x"), ("a", 1, "y")], "place string, id long, name string")
    with pytest.raises(DuplicateKeyError):
        upsert_buckets(path, twice, ["place", "id"], ["name"], str(tmp_path / "4"))
