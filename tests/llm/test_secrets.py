"""Secret scans. All credentials are made up for the tests."""

import random
import re
import string

from cauce.llm.secrets import _CODES, find_secrets, labelled_strings, train

SYLLABLES = "con fig get user name file path index table row count value write read open close data base time zone".split()
PATTERN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)


def _identifier(rng):
    return rng.choice(["", "_", "-", "/"]).join(rng.choices(SYLLABLES, k=rng.randint(4, 6))) + rng.choice(["", "", "2"])


def _random(rng):
    return "".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(16, 40)))


def _expected(text):
    """The patterns as they are worded, matched over characters."""
    spans = [(m.start(), 0, m.end()) for m in PATTERN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(spans + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


def test_patterns_equal_their_wording(spark):
    rng = random.Random(6)
    parts = ["password", "PassWD", "ſecret", "secret", "Token", "toKen", "api_key", "APIKEY", "=", ":", " ", '"', "'", "AKIA", "AKIAB", "0123456789abcdef", "ab12", "XY34", "é", "中", "😀", "\n", ".-/", "12345678"]
    rows = [(k, "".join(rng.choices(parts, k=rng.choice([0, 3, 12, 60])))) for k in range(1500)] + [(2000, None), (None, "token=abcdefghijkl"), (2001, "é " * 500_000 + "token = abcdefghijklm")]
    docs = spark.createDataFrame([(*x, 1) for x in rows], "doc_id long, text string, spans int")
    found = {x.doc_id: x.spans for x in find_secrets(docs, train(labelled_strings(docs.limit(0)))).collect()}
    kinds, seen = ("assign", "access", "hex"), set()
    for key, text in rows:
        expected = [(kinds[kind], start, end) for start, kind, end in _expected(text or "")]
        assert [tuple(x) for x in found[key]] == expected, text
        seen |= {x[0] for x in expected}
    assert seen == set(kinds) and len(found) == len(rows)
    assert find_secrets(docs.limit(0), train(labelled_strings(docs.limit(0)))).collect() == []


def test_models_tell_unseen_random_strings_from_identifiers(spark):
    rng = random.Random(7)
    samples = [(_random(rng), True) for _ in range(1000)] + [(_identifier(rng), False) for _ in range(1000)] + [(None, True), ("x", None), ("é", True), ("", False)]
    models = train(spark.createDataFrame(samples, "text string, random boolean").repartition(4))

    def share(strings):
        return sum(models.score(_CODES[list(x.encode())]) > 12 for x in strings) / len(strings)

    assert share([_random(rng) for _ in range(1000)]) > 0.98
    assert share([_identifier(rng) for _ in range(1000)]) < 0.01


def test_labels_come_from_the_patterns(spark):
    docs = spark.createDataFrame([("api_key='Zx81kLmPq92Rt7' configuration_file_path aéconfiguration 123456789012", 1), (None, 1)], "text string, random int")
    assert {tuple(x) for x in labelled_strings(docs).collect()} == {("Zx81kLmPq92Rt7", True), ("configuration_file_path", False)}


def test_random_strings_are_added_to_those_of_the_patterns(spark):
    rng = random.Random(8)
    hidden = [_random(rng) for _ in range(40)]
    rows = [(k, f"é token: {_random(rng)} then {_identifier(rng)} {x} {_identifier(rng)}") for k, x in enumerate(hidden)] + [(k, " ".join(_identifier(rng) for _ in range(30))) for k in range(100, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {x.doc_id: x.spans for x in find_secrets(docs, train(labelled_strings(docs))).collect()}
    caught = 0
    for key, text in rows:
        added = [text[x.start : x.end] for x in found[key] if x.kind == "random"]
        assert len(found[key]) - len(added) == len(_expected(text))
        caught += key < 40 and added == [hidden[key]]
        assert key < 100 or not added
    assert caught >= 38
