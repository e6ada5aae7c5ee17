"""Generic operators against hand-worked values and brute-force versions."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cauce.functions import quantiles
from cauce.functions.quantiles import exact_quantiles
from cauce.operators.components import connected_components
from cauce.operators.dedupe import dedupe_by_key
from cauce.operators.impute import impute_median, impute_mode
from cauce.operators import merge
from cauce.operators.merge import DuplicateKeyError, assign_ids, find_orphans, insert_if_absent, upsert


def test_dedupe_keeps_lowest_order_and_null_keys_match(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, "a", 3), (None, "b", 9), (None, "b", 2), (2, None, 1)],
                               "k int, v string, pos int")
    got = sorted(dedupe_by_key(df, ["k"], ["pos"]).collect(), key=lambda r: (r.k is None, r.k or 0))
    assert [(r.k, r.v, r.pos) for r in got] == [(1, "a", 3), (2, None, 1), (None, "b", 2)]


def test_impute_mode_ties_to_smallest(spark):
    df = spark.createDataFrame([(1, "g", "b"), (2, "g", "a"), (3, "g", "b"), (4, "g", "a"), (5, "g", None),
                                (6, "h", None)], "i int, grp string, u string")
    got = {r.i: r.u for r in impute_mode(df, "u", ["grp"]).collect()}
    assert got == {1: "b", 2: "a", 3: "b", 4: "a", 5: "a", 6: None}


def test_impute_median_levels(spark):
    rows = [(1, "P", "A", 1.0), (2, "P", "A", None), (3, "P", "A", None), (4, "P", "B", 5.0), (5, "P", "B", 9.0),
            (6, "P", "C", None), (7, "Q", "A", 1.0), (8, "Q", "A", 2.0), (9, "Q", "A", 3.0), (10, "Q", "A", 10.0),
            (11, "Q", "A", None), (12, "R", "A", None)]
    df = spark.createDataFrame(rows, "i int, p string, d string, v double")
    got = {r.i: (r.v, r.o) for r in impute_median(df, "v", [["p", "d"], ["p"]], flag="o").collect()}
    assert got[2] == (1.0, 1) and got[3] == (1.0, 1)
    # C has no value: its parameter median is taken over A (1, 1, 1 after the
    # first fill) and B (5, 9), so it is 1, not 5.
    assert got[6] == (1.0, 2)
    assert got[11] == (2.0, 1)
    assert got[12] == (None, None)
    assert got[4] == (5.0, 0)


def test_upsert_overwrites_with_nulls_and_keeps_other_columns(spark):
    target = spark.createDataFrame([("k1", "a@x.co", True), ("k2", "b@x.co", False)], "k string, email string, pub boolean")
    source = spark.createDataFrame([("k1", None), ("k3", "c@x.co")], "k string, email string")
    got = {r.k: (r.email, r.pub) for r in upsert(target, source, ["k"], ["email"]).collect()}
    assert got == {"k1": (None, True), "k2": ("b@x.co", False), "k3": ("c@x.co", None)}
    again = upsert(upsert(target, source, ["k"], ["email"]), source, ["k"], ["email"])
    assert {r.k: (r.email, r.pub) for r in again.collect()} == got
    with pytest.raises(DuplicateKeyError):
        upsert(target, source.unionByName(source), ["k"], ["email"])


def test_insert_if_absent_and_orphans(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    source = spark.createDataFrame([("a", 9), ("b", 2)], "k string, v int")
    assert sorted(insert_if_absent(target, source, ["k"]).collect()) == [("a", 1), ("b", 2)]
    child = spark.createDataFrame([("a",), ("z",), (None,)], "k string")
    assert [r.k for r in find_orphans(child, target, ["k"]).collect()] == ["z"]


def test_assign_ids_dense_and_above_start(spark):
    df = spark.range(0, 1000).select(F.col("id").alias("key")).repartition(7)
    for partitions in (5, None):
        got = assign_ids(df, ["key"], 41, partitions=partitions).collect()
        assert sorted(r.id for r in got) == list(range(42, 1042))
        assert all(r.id == r.key + 42 for r in got)


def test_assign_ids_shuffles_once(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(merge, "materialize", lambda df: (plans.append(df._jdf.queryExecution().executedPlan().toString()), df)[1])
    assign_ids(spark.range(100).select(F.col("id").alias("key")), ["key"], 0)
    assert plans[0].count("Exchange") == 1 and "Window" not in plans[0]


@pytest.mark.parametrize("method", ["linear", "lower"])
def test_exact_quantiles_match_numpy(spark, method):
    rng = random.Random(7)
    rows = [("a", float(rng.randint(0, 50))) for _ in range(301)] + [("b", 1.0), ("b", 2.0), ("b", 3.0), ("b", 10.0),
                                                                     ("b", None), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs, method=method).collect()}
    assert set(got) == {"a", "b"}
    for g in ("a", "b"):
        vals = np.array(sorted(v for k, v in rows if k == g and v is not None))
        for i, q in enumerate(probs):
            if method == "linear":
                want = float(np.quantile(vals, q))
            else:
                want = float(vals[max(int(np.ceil(q * len(vals))) - 1, 0)])
            assert got[g][f"q{i}"] == pytest.approx(want)
        assert got[g]["n"] == len(vals)


def test_exact_quantiles_of_large_groups(spark, monkeypatch):
    """Groups large enough for the narrowest bounds, with ties, and bounds that miss."""
    rng = np.random.default_rng(5)
    values = {"spread": rng.normal(0, 9, 50_000), "ties": rng.integers(0, 4, 40_000).astype(float), "few": rng.normal(0, 1, 500)}
    df = spark.createDataFrame(pd.DataFrame([(k, x) for k, some in values.items() for x in some], columns=["g", "v"])).repartition(6)
    probs = [0.0, 0.0001, 0.25, 0.5, 0.75, 1.0]

    def check():
        for r in exact_quantiles(df, ["g"], "v", probs).collect():
            assert [r[f"q{i}"] for i in range(len(probs))] == pytest.approx(np.quantile(values[r.g], probs).tolist()) and r.n == len(values[r.g])

    check()
    widths, right = [], quantiles._bounds

    def wrong_at_first(present, keys, value, probs, tried):
        widths.append(tried)
        found = right(present, keys, value, probs, tried)
        return found if len(widths) > 1 else found.withColumn("_low2", F.lit(1e6)).withColumn("_high2", F.lit(2e6))

    monkeypatch.setattr(quantiles, "_bounds", wrong_at_first)
    check()
    assert len(widths) == 2


def test_only_values_near_the_ranks_are_counted_one_by_one(spark):
    df = spark.range(200_000).select(F.lit("a").alias("g"), (F.col("id") * 7919 % 200_003).cast("double").alias("v"))
    low, high = quantiles._bounds(df, ["g"], "v", [0.5], quantiles._WIDTHS).select("_low0", "_high0").first()
    assert 0 < high - low < 300


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = list(range(60))
    links = [(n, f"k{rng.randint(0, 40)}") for n in nodes for _ in range(rng.randint(0, 2))]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    by_key = {}
    for n, k in links:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    want = {n: min(members) for members in comp.values() for n in members}
    got = connected_components(spark.createDataFrame(links, "node long, key string"),
                               spark.createDataFrame([(n,) for n in nodes], "node long"))
    assert {r.node: r.label for r in got.collect()} == want
