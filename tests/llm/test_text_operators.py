"""Deduplication, decontamination, quality and packing against brute-force
versions. All texts are invented from random words."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cauce.llm import decontaminate, jobs, minhash, quality, repeats
from cauce.llm.decontaminate import drop_leaks, find_leaks
from cauce.llm.line_chunks import drop_repeated_chunks
from cauce.llm.packing import pack
from cauce.llm.quality import fit, score_quality
from cauce.llm.repeats import remove_repeats
from cauce.llm.token_counts import count_tokens

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(rng, n, size=400):
    return [f"{'aeiou'[k % 5]}w{k}{'é' if k % 7 == 0 else ''}" for k in rng.choices(range(size), k=n)]


def _docs(spark, rows):
    return spark.createDataFrame([(k, t, "en", "s", len(t or "")) for k, t in rows], DOCUMENTS)


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("crowd, block", [(20_000, 1 << 21), (1, 1 << 21), (20_000, 1000)])
def test_repeats_match_brute_force(spark, monkeypatch, crowd, block):
    monkeypatch.setattr(repeats, "_CROWD", crowd)
    monkeypatch.setattr(repeats, "_BLOCK", block)
    rng = random.Random(1)
    passages = [" ".join(_words(rng, 60)) for _ in range(5)]
    rows = [(0, None), (1, ""), (2, "x" * 199), (3, "x" * 200), (4, "y" * 201), (5, "ab" * 300)]
    for k in range(6, 60):
        text = " ".join(_words(rng, rng.randint(5, 120)))
        for _ in range(rng.randint(0, 2)):
            at, begin = rng.randint(0, len(text)), rng.randint(0, 60)
            text = text[:at] + rng.choice(passages)[begin : begin + rng.randint(190, 300)] + text[at:]
        rows.append((k, text))
    rows += [(None, rows[10][1]), (11, rows[11][1])]
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    want = []
    for (key, _), text in zip(rows, texts, strict=True):
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(x for x, y in zip(text, gone, strict=True) if not y)
        spans = sum(y and not (i and gone[i - 1]) for i, y in enumerate(gone))
        want.append((key, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(_docs(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("block", [4_000_000, 2500])
def test_near_copies_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "_BLOCK_SHINGLES", block)
    rng = random.Random(2)
    rows, base = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one  TWO")], [_words(rng, 120, 5000) for _ in range(6)]
    for k in range(5, 120):
        words = list(base[k % 6]) if k % 3 else _words(rng, rng.randint(1, 90), 5000)
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        rows.append((k, " ".join(words)))
    rows += [(5, rows[5][1]), (500, rows[5][1].upper())]
    sets = {}
    for k, text in rows:
        words = (text or "").encode().lower().split()
        sets[k] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    label = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    got = minhash.near_copies(_docs(spark, [*rows, (None, "x")]), minhash.NearCopies(words=3, percent=85)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {(k, len(sets[k]), label[k], k == label[k]) for k in sets}
    assert len(got) == len(rows) + 1


def test_band_keys_are_not_broadcast(spark, tmp_path):
    """The keys of a small file may be far more than its size suggests; collecting them once exhausted the driver's memory."""
    keys = F.transform(F.sequence(F.lit(0), F.lit(24)), lambda k: F.col("id") % 50 + k)
    spark.range(5000).select("id", keys.alias("bands"), F.lit("x").alias("signature")).write.parquet(str(tmp_path / "ones"))
    pairs = minhash._candidates(spark.read.parquet(str(tmp_path / "ones")))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert {(r.a, r.b) for r in pairs.where("a < 50").collect()} == {(a, b) for a in range(50) for b in range(max(0, a - 24), a + 1)}


def test_line_chunks_keep_the_first_and_shift(spark):
    rng = random.Random(3)
    passage = [" ".join(_words(rng, 8)) for _ in range(40)]
    rows = [(k, "\n".join([" ".join(_words(rng, 6, 10**6)) for _ in range(3 * k)] + passage)) for k in range(1, 6)] + [(7, None), (8, ""), (None, "a\n\nb")]
    docs = _docs(spark, rows)
    got = {r.doc_id: r.text for r in drop_repeated_chunks(docs).collect()}
    assert len(got) == len(rows) and all(got[k] == dict(rows)[k] for k in (1, 7, 8, None))
    for k in range(2, 6):
        lines = got[k].split("\n")
        assert lines[: 3 * k - 1] == dict(rows)[k].split("\n")[: 3 * k - 1] and len(set(lines) & set(passage)) <= 20


def _without_chunks(rows, everywhere):
    """Plain version of the removal. ``everywhere``: the rolling hash cuts between any two lines."""
    texts = {key: text.split("\n") for key, text in rows}
    filled = {key: [i for i, x in enumerate(lines) if x.strip()] for key, lines in texts.items()}
    pairs = {key: [tuple(texts[key][a : b + 1]) for a, b in zip(at, at[1:])] for key, at in filled.items()}
    often = Counter(p for found in pairs.values() for p in found)
    seen, result = set(), {}
    for key, lines in texts.items():
        at, n = filled[key], [often[p] if often[p] > 1 else 0 for p in pairs[key]]
        n = [0, *n, 0]  # n[i] and n[i + 1] are the pairs around line i
        repeated = [p for p in pairs[key] if often[p] > 1]
        circles = {p for i, p in enumerate(repeated) if p in repeated[i + 1 : i + 9]}
        cut = [x == 0 or x < n[i - 1] or x < n[i + 1] or everywhere or pairs[key][i - 1] in circles for i, x in enumerate(n)]
        gone, first = [], 0
        for i in range(len(at)):
            if not cut[i + 1]:
                continue
            begin, end, how = first, i, 0
            if first == i and n[i + 1] >= n[i]:
                end, how = i + 1, 1
            elif first == i:
                begin, how = i - 1, 2
            if n[i] or n[i + 1] or first < i:
                chunk = (how, *lines[at[begin] : at[min(end, len(at) - 1)] + 1])
                if chunk in seen:
                    gone.append((at[first], at[i]))
                seen.add(chunk)
            first = i + 1
        left = set(range(len(lines))) - {i for a, b in gone for i in range(a, b + 1)}
        for (_, a), (b, _) in zip(gone, gone[1:]):
            if not any(lines[i].strip() for i in range(a + 1, b)):
                left -= set(range(a + 1, b))
        result[key] = "\n".join(x for i, x in enumerate(lines) if i in left)
    return result


@pytest.mark.parametrize("mean_lines", [1, 1 << 40])
def test_repeated_chunks_match_a_plain_version(spark, mean_lines):
    rng = random.Random(6)
    pool = [" ".join(_words(rng, 5)) for _ in range(30)] + ["", " "]
    rows = [(None, "\n".join(pool[:3]))]
    for k in range(60):
        lines = [f"only {k} {i}" for i in range(rng.randint(0, 4))]
        for _ in range(rng.randint(0, 3)):
            at, begin = rng.randint(0, len(lines)), rng.randrange(len(pool))
            lines[at:at] = pool[begin : begin + rng.randint(1, 9)]
        rows.append((k, "\n".join(lines)))
    rows += [(100, "one\nsame line\ntwo"), (101, "three\n\nsame line\n\nfour"), (102, "\n".join("aaaaa")), (103, "x\n\ny"), (104, "z\nx\n\ny"), (105, "\n".join("ababababa"))]
    want = _without_chunks(rows, mean_lines == 1)
    assert want[102] == "a\na" and want[105] == "a\nb\na" and want[104] == "z" and want[101] == rows[-5][1]
    assert {r.doc_id: r.text for r in drop_repeated_chunks(_docs(spark, rows), mean_lines=mean_lines).collect()} == want


def test_repeated_passages_go_whole(spark):
    rng = random.Random(8)
    passages = [[f"passage {p} line {i} " + " ".join(_words(rng, 9)) for i in range(2 + 5 * p)] for p in range(8)]
    rows, want = [(0, "\n\n".join("\n".join(p) for p in passages))], {}
    for k in range(1, 40):
        own = [f"own {k} {i}" for i in range(4)]
        rows.append((k, "\n".join([*own[:2], *passages[k % 8], *own[2:]])))
        want[k] = "\n".join(own)
    got = {r.doc_id: r.text for r in drop_repeated_chunks(_docs(spark, rows)).collect()}
    assert got == {0: rows[0][1], **want}
    stitched = [(1, "a1\nb1"), (2, "b1\nc1"), (3, "a1\nb1\nc1")]
    assert {r.doc_id: r.text for r in drop_repeated_chunks(_docs(spark, stitched), mean_lines=1 << 40).collect()} == dict(stitched)


def test_leaks_are_found_wherever_they_stand(spark):
    rng = random.Random(4)
    items = [(k, " ".join(_words(rng, rng.randint(15, 60)))) for k in range(40)] + [(99, None), (98, "")]
    rows = [(k, " ".join(_words(rng, 300))) for k in range(30)] + [(50, None), (51, "")]
    leaked = []
    for k in range(0, 30, 3):
        words = rows[k][1].split()
        at = rng.randint(0, len(words))
        rows[k] = (k, " ".join([*words[:at], items[k][1].upper(), *words[at:]]))
        leaked.append((k, k))
    half = " ".join(items[1][1].split()[: len(items[1][1].split()) // 2])
    docs, table = _docs(spark, [*rows, (60, half)]), spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, table).collect()) == leaked
    assert drop_leaks(docs, table).count() == len(rows) + 1 - len(leaked)


def test_leak_scores_do_not_depend_on_shards(spark, monkeypatch):
    rng = random.Random(7)
    texts = [_words(rng, rng.randint(60, 80)) for _ in range(12)]
    items = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(texts)], "item_id long, text string")
    docs = _docs(spark, [(k, " ".join([*x[:10], "changed", *x[11:]])) for k, x in enumerate(texts)])
    whole = sorted(tuple(r) for r in find_leaks(docs, items).collect())
    monkeypatch.setattr(decontaminate, "_SHARD_BYTES", 1000)
    assert len(whole) == 12 and sorted(tuple(r) for r in find_leaks(docs, items).collect()) == whole


def test_leaks_of_a_large_benchmark(spark):
    items = [(k, " ".join(f"w{k}x{i}" for i in range(25))) for k in range(20_000)]
    docs = _docs(spark, [(k, f"before {items[k * 1999][1]} after") for k in range(10)])
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k * 1999) for k in range(10)]


def test_quality_on_held_out_documents(spark, medium):
    scores = jobs.document_quality(spark, medium).toPandas()
    labels = spark.read.parquet(f"{medium}/labels.parquet").toPandas()
    held = scores[scores.held_out].merge(labels, on="doc_id")
    assert len(held) > 80 and (held.predicted == held.quality).mean() > 0.93 and scores.score.between(0, 1).all()


def test_models_learn_from_the_smallest_hashes(spark, monkeypatch):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 9).cast("int")).alias("text"))
    labels, seen, right = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")), [], quality.fit
    monkeypatch.setattr(quality, "fit", lambda x, y: (seen.append((x.tolist(), y.tolist())), right(x, y))[1])
    for most in (100, 5000):
        score_quality(docs, labels, most)
        chosen = docs.where("crc32(string(doc_id)) % 3 <> 1").orderBy(F.xxhash64("doc_id")).limit(most).collect()
        assert seen.pop() == ([quality.statistics(r.text) for r in chosen], [r.doc_id % 2 for r in chosen])


def test_trees_learn_an_interaction():
    x = np.random.default_rng(0).random((3000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    assert ((fit(x[:2000], y[:2000]).probability(x[2000:]) > 0.5) == y[2000:]).mean() > 0.97


def test_packing_covers_every_id_once(spark):
    rng = random.Random(5)
    rows = [(k, " ".join(_words(rng, rng.choice([0, 3, 200, 5000])))) for k in range(40)] + [(41, None)]
    library = Tokenizer.from_file(_tokenizer("word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(_docs(spark, rows).repartition(4), _tokenizer("word_bpe_49k.json"), end_id=1).collect():
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert len(ids) == r.length
        pieces[r.doc_id].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for key, text in rows:
        parts = sorted(pieces[key])
        assert [x for _, ids in parts for x in ids] == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    for number, parts in sequences.items():
        ends = [0] + [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and (ends[-1] == 2048 or number == max(sequences))


def test_counts_are_cached_by_content(spark, tmp_path):
    rows = [(1, "Hello, world's <|endoftext|> end"), (2, None), (3, "a  b\n\n c é"), (4, "a  b\n\n c é"), (None, "x")]
    path, cache = _tokenizer("byte_bpe_50k.json"), str(tmp_path / "counts")
    library = Tokenizer.from_file(path)
    want = Counter((k, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for k, t in rows)
    for stored in (4, 4):
        assert Counter(tuple(r) for r in count_tokens(_docs(spark, rows), path, cache).collect()) == want
        assert spark.read.parquet(cache).count() == stored


def test_empty_tables_and_clashing_columns(spark):
    odd = spark.createDataFrame([], "doc_id long, text string, id long, label string, digest string, version int, content string, part int")
    labels, items = spark.createDataFrame([], "doc_id long, quality int"), spark.createDataFrame([], "item_id long, text string")
    path = _tokenizer("word_bpe_49k.json")
    for docs, n in ((odd, 0), (spark.createDataFrame([(1, "a b", 1, "x", "y", 2, "z", 3)], odd.schema), 1)):
        for result in (remove_repeats(docs), minhash.near_copies(docs), drop_repeated_chunks(docs), drop_leaks(docs, items), score_quality(docs, labels), pack(docs, path, 1)):
            assert result.count() == n
