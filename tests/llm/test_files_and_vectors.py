"""Archives, token files, encoders and vector search. All pages, texts and vectors are invented."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cauce.llm.permutation_index import nearest_neighbours
from cauce.llm.range_coder import decode, encode
from cauce.llm.token_files import _MAGIC, read_blocks, read_token_files, write_block, write_token_files
from cauce.llm.tokens import Encoder, read_spec
from cauce.llm.warc import read_archives, write_archives

ODD = ["a", "B", " ", "  ", "\n", "\t", "\x85", "\xa0", "\x1c", "　", "é", "é", "̸", "Σ", "1", "22", "'s", "'", "!", "...",
       "<|endoftext|>", "<", "|", "ß", "İ", "​", "中", "\r\n", "\x00", " of", "The"]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_the_whole_text(name):
    rng, code, library = random.Random(1), Encoder(read_spec(_path(name))), Tokenizer.from_file(_path(name))
    plain = [x for x in ODD if x.isascii() and "|" not in x]
    texts = ["".join(rng.choices(ODD if k % 2 else plain, k=rng.randint(0, 9))) for k in range(6000)]
    assert [np.frombuffer(x, code.dtype).tolist() for x in code.encode(texts)] == [library.encode(x, add_special_tokens=False).ids for x in texts]


@pytest.mark.parametrize("name, words", [("byte_bpe_50k.json", {"Été", " été", ",", "."}), ("word_bpe_49k.json", {"été", ",", "."})])
def test_words_with_accents_are_encoded_once(name, words):
    code, library = Encoder(read_spec(_path(name))), Tokenizer.from_file(_path(name))
    text = "Été, été. été, été"
    assert np.frombuffer(code.encode([text])[0], code.dtype).tolist() == library.encode(text, add_special_tokens=False).ids
    assert set(code.words) == words and not code.pieces


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_cut_together_keep_their_own_ids(name):
    rng, code, library = random.Random(4), Encoder(read_spec(_path(name))), Tokenizer.from_file(_path(name))
    common = ["'re", "'ve", "'ll", "'m", "'d", "'t", "'LL", "'r", "'", "x", "É", "ж", "«", " ", " ", "\n", "\t", "\x1c", "\x00", "12", "!", "e", "l"]
    texts = ["".join(rng.choices(common, k=rng.randint(0, 12))) for _ in range(6000)]
    got = code.encode(texts, most_characters=200)
    assert [np.frombuffer(x, code.dtype).tolist() for x in got] == [library.encode(x, add_special_tokens=False).ids for x in texts]
    assert not code.pieces


def test_words_of_many_texts_are_looked_up_once():
    class Counted(dict):
        looked_up = 0

        def __getitem__(self, word):
            self.looked_up += 1
            return super().__getitem__(word)

        def __missing__(self, word):
            self[word] = code.word(word)
            return self[word]

    code = Encoder(read_spec(_path("byte_bpe_50k.json")))
    code.words = Counted()
    assert len(set(code.encode(["one two, one two"] * 500))) == 1
    assert set(code.words) == {"one", " one", " two", ","} and code.words.looked_up <= 8


@pytest.mark.parametrize("count", [1, 2, 255, 700, 9000])
@pytest.mark.parametrize("vocabulary", [2, 50_257])
def test_range_coder_round_trip(count, vocabulary):
    rng = np.random.default_rng(count)
    for ids in (rng.integers(0, vocabulary, count), np.full(count, vocabulary - 1), np.arange(count) % 7 % vocabulary):
        assert (decode(*encode(ids, vocabulary), count, vocabulary) == ids).all()


def test_damaged_block_is_noticed():
    block = bytearray(_MAGIC + write_block([1, None], [np.arange(300), np.arange(5)], 400))
    (keys, ids), = read_blocks(pa.BufferReader(bytes(block)))
    assert keys == [1, None] and [len(x) for x in ids] == [300, 5]
    block[-3] ^= 1
    with pytest.raises(ValueError):
        list(read_blocks(pa.BufferReader(bytes(block))))


def test_token_files_keep_order_and_ids(spark, tmp_path):
    rng, library = random.Random(2), Tokenizer.from_file(_path("byte_bpe_50k.json"))
    rows = [(k, "".join(rng.choices(ODD, k=rng.choice([0, 5, 900])))) for k in rng.sample(range(1000), 60)] + [(2000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = read_token_files(write_token_files(docs, _path("byte_bpe_50k.json"), 2, str(tmp_path / "t"), block_ids=500)).orderBy("doc_id").collect()
    start = 0
    for r, (key, text) in zip(got, sorted(rows), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, r.n_tokens, np.frombuffer(r.token_ids, "<u4").tolist()) == (key, start, len(ids), ids)
        start += len(ids)


def test_archives_store_equal_pages_once(spark, tmp_path):
    rows = [(1, "http://a/\r\nx", "é" * 600), (2, None, "é" * 600), (3, "http://c/", "short"), (4, "http://d/", "short"), (5, "http://e/", None), (9, "http://f/", "é" * 600)]
    rows += [(k, f"http://g/{k}", f"<p>{k}</p>" * 200) for k in range(10, 60)]
    got = {r.page_id: r for r in read_archives(write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))).collect()}
    assert len(got) == len(rows) and {k for k, r in got.items() if r.record_type == "revisit"} == {1, 2} and got[1].refers_to == got[2].refers_to == 9
    for key, _, html in rows:
        raw, r = (html or "").encode(), got[key]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert r.payload == (None if r.record_type == "revisit" else raw)


def test_neighbours_reach_nine_tenths(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 32)).astype(np.float32)
    vectors[1::5] = vectors[1]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [1.0]), (5100, [None] * 32)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0).toPandas()
    wide, hits = vectors.astype(float), 0
    for query, some in found.groupby("query_id"):
        far = np.sqrt(((wide - wide[query]) ** 2).sum(1))
        far[query] = np.inf
        hits += len(set(np.lexsort((np.arange(3000), far))[:10]) & set(some.vec_id))
        assert np.allclose(some.sort_values("rank").score, far[some.sort_values("rank").vec_id], rtol=0, atol=1e-12)
    assert set(found.query_id) == set(range(0, 3000, 100)) and hits >= 0.9 * 300
