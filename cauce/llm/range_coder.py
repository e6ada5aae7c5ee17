"""Context-mixing range coder for blocks of token ids, vectorised with numpy.

A block is cut into up to 4096 lanes that are coded in step, each with a range
coder of its own and all with one adaptive model, so that Python runs once a
step and not once an id. The model guesses each id three ways: the id that
last followed the two ids before it (order 2), the id that last followed the
one before it (order 1), and the ids' frequencies so far (order 0). How much
of the range each guess gets is learned for every pair of confidences in the
first two. Encoder and decoder update the model alike after each step; a new
block starts with an empty one.
"""

from __future__ import annotations

import numpy as np

_RANGE_BITS = 24  # the coder's resolution
_FREQ_BITS = 18  # slots shared by the order-0 frequencies; at least one for each id
_LANES, _STEPS = 4096, 256  # most lanes; ids a lane has at least before there is another
_SURE = 7  # highest confidence
_HASH_BITS = 18
_NEXT = np.array([1, 1, 1, 1, 2, 2, 3, 3, 1, 2, 3, 4, 5, 6, 7, 7], np.int32)  # confidence after a wrong guess, by the last one; after a right guess
_WORD = np.uint64(0xFFFFFFFF)
_U = np.uint64


class _Model:
    def __init__(self, vocabulary: int, lanes: int, finds: bool):
        """``finds``: whether ``find`` will be used."""
        if vocabulary > 1 << (_FREQ_BITS - 1):
            raise ValueError(f"at most {1 << (_FREQ_BITS - 1)} different ids")
        self.size, self.step, self.finds = vocabulary, 0, finds
        # By context, order 1 and order 2: the guessed id times eight plus the confidence in it. At first the guess is -1, which is no id.
        self.guesses = [np.full(vocabulary + 1, -8, np.int32), np.full(1 << _HASH_BITS, -8, np.int32)]
        self.last = np.full(lanes, vocabulary, np.int64)
        self.before = self.last.copy()
        self.seen = np.zeros(vocabulary, np.int64)
        self.pending: list[np.ndarray] = []
        self.outcomes = np.tile(np.array([2, 1, 1], np.int64), ((_SURE + 1) ** 2, 1))  # missed, order 1, order 2
        self._frequencies()

    def _frequencies(self) -> None:
        """Share out the order-0 slots by the ids seen so far."""
        if self.pending:
            self.seen += np.bincount(np.concatenate(self.pending), minlength=self.size)
            self.pending.clear()
        share = 1 + self.seen * ((1 << _FREQ_BITS) - self.size) // max(1, int(self.seen.sum()))
        share[np.argmax(share)] += (1 << _FREQ_BITS) - share.sum()
        ends = np.cumsum(share)
        self.bounds = ((ends - share) << 32 | ends).astype(_U)  # both ends of an id's slots in one number, read at once
        if self.finds:
            self.holder = np.repeat(np.arange(self.size, dtype=np.int32), share)

    def predict(self) -> None:
        """For each lane: the guessed ids, and where their parts of the range end."""
        self.at = [self.last, (self.before * 40503 + self.last * 2654435761 >> 5) & ((1 << _HASH_BITS) - 1)]
        self.found = [guesses.take(at) for guesses, at in zip(self.guesses, self.at, strict=True)]
        self.sure = [x & _SURE for x in self.found]
        self.context = (self.sure[1] * (_SURE + 1) + self.sure[0]).astype(np.int64)
        total = self.outcomes.sum(1)
        most = (1 << _RANGE_BITS) - (2 << _FREQ_BITS)  # leaves room for the order-0 slots
        second = self.outcomes[:, 2] * most // total
        first = second + self.outcomes[:, 1] * most // total
        self.second, self.first = second.astype(_U)[self.context], first.astype(_U)[self.context]
        self.rest = _U(1 << _RANGE_BITS) - self.first

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper end of each lane's id in the range."""
        slots = self.bounds.take(ids)
        low = self.first + (self.rest * (slots >> _U(32)) >> _U(_FREQ_BITS))
        high = self.first + (self.rest * (slots & _WORD) >> _U(_FREQ_BITS))
        self.fresh = ids.astype(np.int32) << 3  # as a guess without confidence
        self.right = [x - y == self.fresh for x, y in zip(self.found, self.sure, strict=True)]
        hit1, hit2 = self.right
        self.outcome = np.where(hit2, np.int8(2), hit1.view(np.int8))
        low, high = np.where(hit1, self.second, low), np.where(hit1, self.first, high)
        return np.where(hit2, _U(0), low), np.where(hit2, self.second, high)

    def find(self, place: np.ndarray) -> np.ndarray:
        """The id of each lane whose part of the range holds ``place``."""
        inside = np.maximum(place, self.first) - self.first
        slot = (((inside + _U(1)) << _U(_FREQ_BITS)) - _U(1)) // self.rest
        ids = self.holder.take(slot.view(np.int64), mode="clip")
        return np.where(place < self.second, self.found[1] >> 3, np.where(place < self.first, self.found[0] >> 3, ids))

    def update(self, ids: np.ndarray) -> None:
        """Learn the ids that ``interval`` was last asked for."""
        self.outcomes += np.bincount(self.context * 3 + self.outcome, minlength=self.outcomes.size).reshape(-1, 3)
        for guesses, at, old, right, sure in zip(self.guesses, self.at, self.found, self.right, self.sure, strict=True):
            # A guess stays while there is confidence in it; a right one is the id itself.
            guesses[at] = np.where(sure > 1, old - sure, self.fresh) + _NEXT.take(sure + (right.view(np.int8) << 3))
        self.before, self.last = self.last, ids
        self.pending.append(ids)
        self.step += 1
        if self.step & (self.step - 1) == 0 or self.step % 32 == 0:
            self._frequencies()


def _narrow(low: np.ndarray, width: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shrink each lane's range to [a, b); also says which lanes now have a finished 32-bit word."""
    unit = width >> _U(_RANGE_BITS)
    low, width = low + unit * a, unit * (b - a)
    return low, width, width <= _WORD


def _next_word(low: np.ndarray, width: np.ndarray, full: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges after the lanes in ``full`` have put out a word.

    A range that crosses the word's border is cut at the border, so that no
    carry reaches a word that is already out."""
    to_border = (~low & _WORD) + _U(1)
    return low << (full.astype(_U) << _U(5)), np.where(full, np.minimum(width, to_border) << _U(32), width)


def encode(ids: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit words of every lane, one lane after the other, and the number of words in each."""
    lanes = max(1, min(_LANES, len(ids) // _STEPS))
    steps = -(-len(ids) // lanes)
    table = np.zeros(lanes * steps, np.uint32)
    table[: len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    model = _Model(vocabulary, lanes, finds=False)
    low, width = np.zeros(lanes, _U), np.full(lanes, ~_U(0), _U)
    words, done = np.zeros((steps + 2, lanes), np.uint32), np.ones((steps + 2, lanes), bool)
    for step, row in enumerate(table):
        row = row.astype(np.int64)
        model.predict()
        low, width, full = _narrow(low, width, *model.interval(row))
        words[step], done[step] = low >> _U(32), full
        low, width = _next_word(low, width, full)
        model.update(row)
    words[-2:] = low >> _U(32), low & _WORD
    return words.T[done.T], done.sum(0, np.uint32)


def decode(words: np.ndarray, used: np.ndarray, count: int, vocabulary: int) -> np.ndarray:
    """The ``count`` ids that ``encode`` was given."""
    lanes = len(used)
    steps = -(-count // lanes)
    model = _Model(vocabulary, lanes, finds=True)
    end = np.cumsum(used.astype(np.int64))
    at = end - used
    words = np.append(words, np.uint32(0))
    low, width = np.zeros(lanes, _U), np.full(lanes, ~_U(0), _U)
    code = words[at].astype(_U) << _U(32) | words[at + 1]
    at = at + 2
    table = np.zeros((steps, lanes), np.uint32)
    for row in table:
        model.predict()
        ids = model.find(np.minimum((code - low) // (width >> _U(_RANGE_BITS)), _U((1 << _RANGE_BITS) - 1))).astype(np.int64)
        low, width, full = _narrow(low, width, *model.interval(ids))
        code = np.where(full, code << _U(32) | words.take(at, mode="clip"), code)
        at += full
        low, width = _next_word(low, width, full)
        model.update(ids)
        row[:] = ids
    return table.T.reshape(-1)[:count]
