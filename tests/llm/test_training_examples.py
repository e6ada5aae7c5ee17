"""Hard negatives and fill-in-the-middle texts against plain versions. All texts and vectors are invented."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cauce.llm import hard_negatives
from cauce.llm.fill_in_middle import FillInMiddle, exchange, fill_in_middle, rearrange, restore, restored_texts
from cauce.llm.hard_negatives import Block, Mining, Window, mine_hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int, rank int, id string"


def _expected(rows, is_anchor, rule, scale=256):
    """Every anchor against every row, sorted in full."""
    whole = [(k, y, np.floor(scale * np.array(v, np.float64)).astype(int)) for k, v, y, *_ in rows
             if k is not None and y is not None and v and None not in v and np.isfinite(v).all() and len(v) == 4]
    out = []
    for anchor, label, vector in whole:
        if not is_anchor(anchor):
            continue
        others = sorted((-int(vector @ v), k, y) for k, y, v in whole if k != anchor)
        for score, positive, _ in [x for x in others if x[2] == label][: rule.positives]:
            fits = [x for x in others if x[2] != label and rule.low * -score <= 100 * -x[0] <= rule.high * -score]
            out += [(anchor, positive, k, negative, -score, -s) for k, (s, negative, _) in enumerate(fits[: rule.negatives], 1)]
    return sorted(out)


def test_hard_negatives_equal_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_BLOCK", 60)
    rng = np.random.default_rng(3)
    coarse = rng.integers(-3, 4, (400, 4)) / 8  # many ties and repeated vectors
    rows = [(k, v.tolist(), int(y), 1, "x") for k, (v, y) in enumerate(zip(coarse, rng.choice([0, 0, 0, 1, 2], 400), strict=True))]
    rows += [(None, [1.0] * 4, 0, 1, "x"), (600, None, 0, 1, "x"), (610, [1.0, None, 0.0, 0.0], 0, 1, "x"), (620, [float("inf")] * 4, 1, 1, "x"),
             (630, [0.5] * 4, None, 1, "x"), (640, [0.5] * 3, 1, 1, "x"), (650, [], 1, 1, "x"), (660, [0.0] * 4, 1, 1, "x"), (670, [float("nan")] * 4, 1, 1, "x")]
    for rule in (Mining(), Mining(2, 7, 0, 100)):
        found = mine_hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(5), F.col("vec_id") % 10 == 0, rule)
        expected = _expected(rows, lambda k: k % 10 == 0, rule)
        assert len(expected) > 100 and sorted(map(tuple, found.collect())) == expected


def test_hard_negatives_of_few_rows(spark):
    empty = mine_hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") == 1)
    assert empty.collect() == [] and empty.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    alone = spark.createDataFrame([(1, [1.0], 0, 1, "x")], VECTORS)
    assert mine_hard_negatives(alone, F.col("vec_id") == 1).collect() == mine_hard_negatives(alone, F.lit(None).cast("boolean")).collect() == []


def test_search_ends_before_the_lists_do():
    values = np.stack([np.arange(5000), -np.arange(5000)], axis=1)
    block, best = Block(np.arange(5000), np.zeros(5000, np.int64), values), Window(3)
    assert block.search(np.array([2, -1]), np.ones(5000, bool), [best]) < 100
    assert best.ids.tolist() == [4999, 4998, 4997]


def _plain(text, key):
    words = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    one, other, stays, first = (int(words[k : k + 8], 16) for k in (0, 8, 16, 24))
    a, b = sorted((one % (len(text) + 1), other % (len(text) + 1)))
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or stays % 100 >= 90:
        return text, "plain", None, None
    if first % 100 < 20:
        return f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", "spm", a, b - a
    return f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "psm", a, b - a


def test_texts_are_rearranged_and_restored(spark):
    rng = random.Random(4)
    rows = [(k, "".join(rng.choices(["a", "é", "中", "😀", "<", ">", "<P", "S>", "\n", "\x00", "<M>"], [9] * 10 + [1], k=rng.choice([0, 1, 2, 30])))) for k in range(500)]
    rows += [(1000, None), (None, "no key"), (1001, "long é " * 300_000), (7, "repeated key"), (7, "repeated key")]
    docs = spark.createDataFrame([(*x, "clash", 1) for x in rows], "doc_id long, text string, output string, n int")
    found = restored_texts(fill_in_middle(docs)).collect()
    key = lambda x: (x[0] is None, x[0] or 0, x[-1])
    for (number, text), row in zip(sorted([(k, x or "") for k, x in rows], key=key), sorted(found, key=key), strict=True):
        output, form, prefix, middle = _plain(text, "" if number is None else number)
        assert row == (number, len(text), form, prefix, middle, output, text)
    assert {x.form for x in found} == {"plain", "psm", "spm"}
    assert restored_texts(fill_in_middle(docs.limit(0))).collect() == []


def test_parts_of_any_length_change_places():
    for size in range(7):
        for start in range(size + 1):
            for cut in range(start, size + 1):
                data = bytearray(range(size))
                exchange(data, start, cut, size)
                assert list(data) == [*range(start), *range(cut, size), *range(start, cut)]


def test_other_sentinels():
    rule = FillInMiddle(seed=5, percent=100, suffix_first=50, prefix="[prefix]", suffix="[suffix]", middle="[middle]")
    for key in range(50):
        output, form, *_ = rearrange("one two [pre fix]", key, rule)
        assert form != "plain" and restore(output, form, rule) == b"one two [pre fix]"
    for marks in (("", "b", "c"), ("ab", "ba", "c"), ("abc", "b", "d"), ("a", "a", "b")):
        with pytest.raises(ValueError):
            FillInMiddle(prefix=marks[0], suffix=marks[1], middle=marks[2])
