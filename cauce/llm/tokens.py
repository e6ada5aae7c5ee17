"""Encoding whole texts with a Hugging Face ``tokenizers`` file, inside tasks.

Byte-pair encoders split a text into words before merging, so no token spans
two words. Texts in common alphabets are cut into just these words, many texts
at once with numpy; Arrow finds the distinct ones, the library's model merges
each once and its ids are remembered. Texts with other characters are cut at
white space only, and the whole tokenizer encodes each distinct piece. A text's
ids are its pieces' ids in order. That equals encoding the whole text and is
several times faster. Where a cut would not be safe (another kind of
pre-tokenizer, or a text that may hold one of the special tokens) the whole
text is encoded.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import itertools
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cauce.llm.memory import can_free

#: The characters with the Unicode property White_Space, as the library's patterns see them.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: A word with the blank before it; or white space, of which the last character before a word stands alone.
_BLANK_BEFORE_WORD = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?=[{_SPACE}][^{_SPACE}])|[{_SPACE}]+")
_WORD = re.compile(f"[^{_SPACE}]+")

#: Latin and Cyrillic letters, and signs that are neither letters, numbers nor white space. Normalizing leaves them as they are.
_LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u017f\u0400-\u0481\u048a-\u04ff"
_SIGNS = "\xa1-\xa9\xab\xac\xae-\xb1\xb4\xb6-\xb8\xbb\xbf\xd7\xf7\u2010-\u2027"
_UNCOMMON = re.compile(f"[^\x00-\x7f{_LETTERS}{_SIGNS}]")

_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"

_EDGE = "\uffff"  # put between texts; Unicode keeps it free, and texts with it are not common ones
_OTHER, _LETTER, _DIGIT, _WHITE, _BORDER = range(5)


@functools.cache
def _kinds() -> np.ndarray:
    """Kind of each 16-bit character, as far as common texts have it."""
    kinds = np.full(1 << 16, _OTHER, np.uint8)
    low = "".join(map(chr, range(0x500)))
    for kind, pattern in ((_LETTER, _LETTERS), (_DIGIT, "0-9"), (_WHITE, "\t-\r ")):
        kinds[[ord(x) for x in re.findall(f"[{pattern}]", low)]] = kind
    kinds[ord(_EDGE)] = _BORDER
    return kinds


def _word_starts(text: np.ndarray, blanks: bool) -> np.ndarray:
    """Where words start in 16-bit characters that begin and end with an edge.

    These are the matches of the tokenizers' own patterns: an English ending, a
    run of letters, of digits or of other signs, and white space. With
    ``blanks``, a word has the blank before it, and the last white space before
    a word is apart from the rest; without, each digit is a word."""
    kind = _kinds().take(text)
    new = kind == _BORDER
    new[1:] |= kind[1:] != kind[:-1]
    if blanks:
        last = np.flatnonzero((kind[:-1] == _WHITE) & new[1:] & (kind[1:] != _BORDER))
        new[last] = True
        new[last[text[last] == ord(" ")] + 1] = False
    else:
        new |= kind == _DIGIT
    marks = np.flatnonzero(text == ord("'"))
    marks = marks[new[marks]]
    first, second = text[marks + 1], text.take(marks + 2, mode="clip")
    short = np.isin(first, [ord(x) for x in "stmd"])
    long = np.isin(first, [ord("r"), ord("v")]) & (second == ord("e")) | (first == ord("l")) & (second == ord("l"))
    new[marks[short | long] + 1] = False
    new[marks[short] + 2] = True
    new[marks[long] + 3] = True
    return new


def _cut_by(spec: dict) -> tuple[bool, re.Pattern] | None:
    """Whether words keep the blank before them under this tokenizer, and the pattern of other texts' pieces; None: texts can't be cut."""
    if spec["model"]["type"] != "BPE" or spec.get("post_processor") or spec.get("truncation") or spec.get("padding"):
        return None
    before, normalizer = spec.get("pre_tokenizer") or {}, spec.get("normalizer")
    if before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"] and not normalizer:
        return True, _BLANK_BEFORE_WORD
    steps = [x["type"] for x in (normalizer or {}).get("normalizers", [])]
    split, *others = before.get("pretokenizers") or [{}]
    known = split.get("type") == "Split" and split["behavior"] == "Removed" and split["invert"] and split["pattern"].get("Regex") == (
        _ENDINGS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
    bytes_next = [(x["type"], x.get("use_regex"), x.get("add_prefix_space")) for x in others] == [("ByteLevel", False, False)]
    return (False, _WORD) if known and bytes_next and steps == ["NFC", "Replace", "Lowercase"] else None


def _byte_letters() -> str:
    """The printable characters that stand for the 256 bytes in byte-level vocabularies."""
    shown, others = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}, itertools.count(256)
    return "".join(chr(x if x in shown else next(others)) for x in range(256))


class _Memory(dict):
    """Ids by piece of text. What is missing is encoded, and kept unless it is long."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(piece) <= 64:
            self[piece] = ids
        return ids


class Encoder:
    """Ids of texts, as little-endian bytes of ``dtype``."""

    def __init__(self, spec: str, most_pieces: int = 1_500_000):
        """``most_pieces``: after so many the memory starts anew, which changes speed only."""
        parsed = json.loads(spec)
        self.tokenizer, self.most_pieces = Tokenizer.from_str(spec), most_pieces
        self.blanks, self.piece = _cut_by(parsed) or (False, None)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # Special tokens are found anywhere in a text, also next to white space.
        self.markers = tuple({x["content"][:2] for x in parsed.get("added_tokens", [])})
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.words, self.pieces = _Memory(self.word), _Memory(self.whole)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype).tobytes()

    def word(self, word: str) -> bytes:
        """Ids of what the tokenizer would not split before merging."""
        size = self.dtype.itemsize
        spelled, _ = codecs.charmap_decode(word.encode(), "strict", self.letters)
        return b"".join([x.id.to_bytes(size, "little") for x in self.model.tokenize(spelled)])

    def encode(self, texts: list[str], most_characters: int = 1 << 20) -> list[bytes]:
        """The ids of each text. Common texts are cut together, up to ``most_characters`` or a single longer one."""
        found, common, held = [b""] * len(texts), ([], []), [0, 0]

        def flush(group: int) -> None:
            for i, ids in zip(common[group], self._common([texts[i] for i in common[group]]), strict=True):
                found[i] = ids
            common[group].clear()
            held[group] = 0

        for i, text in enumerate(texts):
            plain = text.isascii()
            if self.piece is None or any(x in text for x in self.markers):
                found[i] = self.whole(text)
            elif not plain and _UNCOMMON.search(text):
                self._forget()
                found[i] = b"".join(map(self.pieces.__getitem__, self.piece.findall(text)))
            else:
                # Texts with accents go by themselves: texts of one language share more words.
                if held[plain] + len(text) > most_characters:
                    flush(plain)
                common[plain].append(i)
                held[plain] += len(text)
        flush(False)
        flush(True)
        return found

    def _forget(self) -> None:
        if len(self.words) + len(self.pieces) > self.most_pieces:
            self.words.clear()
            self.pieces.clear()

    def _common(self, texts: list[str]) -> list[bytes]:
        """Ids of texts in common letters."""
        self._forget()
        joined = _EDGE.join(["", *(texts if self.blanks else [x.lower() for x in texts]), ""])
        text = np.frombuffer(joined.encode("utf-16-le"), "<u2")
        starts = np.flatnonzero(_word_starts(text, self.blanks))
        words = _binary(np.append(starts, len(text)) * 2, text).dictionary_encode()
        # The first distinct word is the edge, which has no ids; nor has white space where words go without.
        _, ends, spelled = words.dictionary.buffers()
        ends = (np.frombuffer(ends, np.int64, len(words.dictionary) + 1)[1:] // 2 - 1).tolist()
        spelled = str(memoryview(spelled)[2:], "utf-16-le")
        distinct = [spelled[a:b] for a, b in zip(ends, ends[1:], strict=False)]
        ids = [b"", *(map(self.words.__getitem__, distinct) if self.blanks else (self.words[x] if x.strip("\t\n\v\f\r ") else b"" for x in distinct))]
        _, ends, data = pa.array(ids, pa.large_binary()).take(words.indices).buffers()
        borders = np.frombuffer(ends, np.int64)[np.flatnonzero(text[starts] == ord(_EDGE))].tolist()
        data = memoryview(data or b"")
        return [bytes(data[a:b]) for a, b in zip(borders, borders[1:], strict=False)]


def _binary(ends: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    """The strings that lie one after the other in ``data``."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])


@functools.lru_cache(maxsize=2)
def encoder(spec: str) -> Encoder:
    """The encoder of this Python process for a tokenizer file's content."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    can_free(encoder.cache_clear)
    return Encoder(spec)


def read_spec(path: str) -> str:
    """Content of a tokenizer file (a few MB), read once where the job is planned; tasks get it with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def spec_digest(spec: str) -> str:
    return hashlib.sha256(spec.encode()).hexdigest()


def encoded(rows: DataFrame, spec: str, end_id: int) -> DataFrame:
    """Ids of every text with ``end_id`` appended.

    ``rows``: columns ``id`` and ``text``. Returns ``id``, ``part`` (the task
    that wrote the row), ``part_start`` (ids of the part's rows before it),
    ``n_tokens`` and ``ids`` (little-endian, two bytes each if the vocabulary
    fits, else four). A NULL text counts as empty and has the end id only.
    Write the result before use: parts are stable only once they are stored.
    """
    shared = rows.sparkSession.sparkContext.broadcast(spec)
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        code, part, start = encoder(shared.value), TaskContext.get().partitionId(), 0
        end = np.array([end_id], code.dtype).tobytes()
        for batch in batches:
            ids = [x + end for x in code.encode([x or "" for x in batch["text"].to_pylist()])]
            sizes = np.array([len(x) for x in ids], np.int64) // code.dtype.itemsize
            starts = start + np.cumsum(sizes) - sizes
            start += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.full(len(ids), part, np.int32)), pa.array(starts), pa.array(sizes), pa.array(ids, pa.binary())],
                ["id", "part", "part_start", "n_tokens", "ids"])

    return rows.select("id", "text").mapInArrow(run, f"id {kind}, part int, part_start long, n_tokens long, ids binary")


def part_offsets(stored: DataFrame) -> DataFrame:
    """Ids in all parts before each part: a running sum over one row per part."""
    from pyspark.sql import Window

    totals = stored.groupBy("part").agg(F.sum("n_tokens").alias("_total"))
    before = F.sum("_total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return totals.select("part", F.coalesce(before, F.lit(0)).alias("part_offset"))


def id_width(spec: str) -> str:
    """numpy type of the stored ids."""
    return encoder(spec).dtype.str
