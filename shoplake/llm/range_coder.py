"""Range coding of token ids with adaptive, mixed predictions.

A block of ids is dealt to parallel lanes of equal length. All lanes take one
step at a time: the models, shared by the whole block, give each lane a
distribution for its next id, the lane's range coder narrows its interval, and
then the models learn the ids of that step. The decoder repeats the same steps,
so nothing about the models is stored. Blocks start from nothing and are
decoded on their own.

The distribution mixes three orders. The order-2 model names the id it last saw
after the lane's two previous ids, the order-1 model that after the previous
id; each gets a share of the interval by how often predictions of the same
standing have come true. The order-0 model spreads the rest over the whole
vocabulary by frequency.

Arithmetic is in whole numbers only, so every machine decodes alike.
"""

from __future__ import annotations

import numpy as np

#: Bits of the interval that one id's share is measured in.
SCALE = 24
#: The order-0 shares add up to 2 ** FREQUENCY_SCALE.
FREQUENCY_SCALE = 20
LANES = 8192
LANE_STEPS = 64
#: Steps between updates of the order-0 shares, doubling up to this.
LONGEST_WAIT = 32
#: Slots of the order-2 table, and standings from 0 to STANDINGS - 1.
PAIR_SLOTS = 1 << 18
STANDINGS = 8
#: Change of a standing that is kept, by 2 * standing + whether the prediction came true.
STEPS = np.array(
    [(min(s + 1, STANDINGS - 1) if hit else s >> 1) - s for s in range(STANDINGS) for hit in (0, 1)],
    np.int32,
)

_U = np.uint64
_WORD, _TOP, _LOW_END = _U(16), _U(1 << 48), _U(1 << 32)


def lanes_of(n: int) -> tuple[int, int]:
    """Lanes and steps for ``n`` ids: few lanes for few ids."""
    lanes = max(1, min(LANES, n // LANE_STEPS))
    return lanes, -(-n // lanes)


class _Follower:
    """Names the id that last followed a context, and how well that went."""

    def __init__(self, slots: int) -> None:
        self.table = np.zeros(slots, np.int32)  # id * STANDINGS + standing
        # Predictions by standing: those that failed, those that came true.
        self.tally = np.tile(np.array([15, 1]), (STANDINGS, 1))

    def predict(self, context: np.ndarray) -> None:
        self.context = context
        self.entry = self.table[context]
        self.named, self.standing = self.entry >> 3, self.entry & 7

    def share(self) -> np.ndarray:
        """Chance of each prediction in parts of 2 ** 22."""
        right, made = self.tally[:, 1], self.tally.sum(axis=1)
        return ((right << 22) // (made + 1))[self.standing]

    def learn(self, ids: np.ndarray) -> None:
        outcome = 2 * self.standing + (self.named == ids)
        self.tally += np.bincount(outcome, minlength=2 * STANDINGS).reshape(-1, 2)
        # A prediction that failed with a standing of 0 or 1 gives way to the new id.
        self.table[self.context] = np.where(
            (outcome == 0) | (outcome == 2), ids * STANDINGS + 1, self.entry + STEPS[outcome]
        )


class _Model:
    """The mixed prediction of one block; coder and decoder step it alike."""

    def __init__(self, lanes: int, vocabulary: int) -> None:
        self.vocabulary = vocabulary
        self.one, self.two = _Follower(vocabulary + 1), _Follower(PAIR_SLOTS)
        self.last = np.full(lanes, vocabulary)
        self.before = self.last
        self.counts = np.zeros(vocabulary, np.int64)
        self.seen: list[np.ndarray] = []
        self.wait, self.next_update, self.step = 1, 1, 0
        self._spread_frequencies()

    def _spread_frequencies(self) -> None:
        total = int(self.counts.sum())
        room = (1 << FREQUENCY_SCALE) - self.vocabulary
        share = 1 + self.counts * room // max(total, 1)
        share[0] += (1 << FREQUENCY_SCALE) - int(share.sum())
        self.shares = share
        self.starts = np.concatenate([[0], np.cumsum(share)]).astype(_U)
        self.owners = None

    def predict(self) -> None:
        self.one.predict(self.last)
        pair = (self.before * 1_000_003 + self.last) * 0x9E3779B1
        self.two.predict((pair >> 7) & (PAIR_SLOTS - 1))
        # Of 2 ** 24: at most a half and a quarter for the two named ids.
        two = self.two.share() * 2
        one = np.where(
            self.one.named == self.two.named, 0, self.one.share() * ((1 << 23) - (two >> 1)) >> 22
        )
        self.two_end = two.astype(_U)
        self.one_end = (two + one).astype(_U)
        self.rest = _U(1 << SCALE) - self.one_end

    def at(self, places: np.ndarray) -> np.ndarray:
        """The ids whose order-0 shares hold ``places``."""
        if self.owners is None:
            self.owners = np.repeat(np.arange(self.vocabulary, dtype=np.uint32), self.shares)
        return self.owners[places].astype(np.int64)

    def learn(self, ids: np.ndarray) -> None:
        self.one.learn(ids)
        self.two.learn(ids)
        self.before, self.last = self.last, ids
        self.seen.append(ids)
        self.step += 1
        if self.step == self.next_update:
            self.counts += np.bincount(np.concatenate(self.seen), minlength=self.vocabulary)
            self.seen = []
            self.wait = min(2 * self.wait, LONGEST_WAIT)
            self.next_update += self.wait
            self._spread_frequencies()


class _Intervals:
    """Every lane's interval, as its low end and its span."""

    def __init__(self, lanes: int) -> None:
        self.low, self.span = np.zeros(lanes, _U), np.full(lanes, 2**64 - 1, _U)

    def unit(self) -> np.ndarray:
        return self.span >> _U(SCALE)

    def narrow(self, unit: np.ndarray, start: np.ndarray, size: np.ndarray):
        """Narrow all intervals; yield lanes and their settled words, shifted out.

        A word is settled once both ends share it. An interval that became too
        short across a word's edge is cut at that edge.
        """
        self.low += start * unit
        self.span = size * unit
        lanes, low, span = None, self.low, self.span
        while True:
            same = (low ^ (low + span)) < _TOP
            ready = np.flatnonzero(same | (span < _LOW_END))
            if not len(ready):
                return
            lanes = ready if lanes is None else lanes[ready]
            low, span = low[ready], span[ready]
            span = np.where(same[ready], span, (_U(0) - low) & (_LOW_END - _U(1)))
            yield lanes, low >> _U(48)
            low, span = low << _WORD, span << _WORD
            self.low[lanes], self.span[lanes] = low, span


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """The coded words of ``ids``, all of which are below ``vocabulary``."""
    n = len(ids)
    if not n:
        return b""
    lanes, steps = lanes_of(n)
    padded = np.zeros(lanes * steps, np.int64)
    padded[:n] = ids
    columns = np.ascontiguousarray(padded.reshape(lanes, steps).T)
    model = _Model(lanes, vocabulary)
    interval = _Intervals(lanes)
    words, owners = [], []
    for symbols in columns:
        model.predict()
        by_two = model.two.named == symbols
        by_one = ~by_two & (model.one.named == symbols) & (model.one_end > model.two_end)
        first = model.starts[symbols] * model.rest >> _U(FREQUENCY_SCALE)
        stop = model.starts[symbols + 1] * model.rest >> _U(FREQUENCY_SCALE)
        start = np.where(by_two, _U(0), np.where(by_one, model.two_end, model.one_end + first))
        size = np.where(
            by_two, model.two_end, np.where(by_one, model.one_end - model.two_end, stop - first)
        )
        for done, settled in interval.narrow(interval.unit(), start, size):
            words.append(settled.astype(np.uint16))
            owners.append(done.astype(np.uint16))
        model.learn(symbols)
    # Two more words name a value inside what is left of the interval.
    value = (interval.low + (_LOW_END - _U(1))) >> _U(32)
    for shift in (16, 0):
        words.append((value >> _U(shift) & _U(0xFFFF)).astype(np.uint16))
        owners.append(np.arange(lanes, dtype=np.uint16))
    owner = np.concatenate(owners)
    counts = np.bincount(owner, minlength=lanes).astype("<u4")
    return counts.tobytes() + np.concatenate(words)[np.argsort(owner, kind="stable")].astype(
        "<u2"
    ).tobytes()


def decode_block(data: bytes, n: int, vocabulary: int) -> np.ndarray:
    """The ``n`` ids that :func:`encode_block` coded."""
    if not n:
        return np.zeros(0, np.int32)
    lanes, steps = lanes_of(n)
    counts = np.frombuffer(data, "<u4", lanes).astype(np.int64)
    words = np.concatenate([np.frombuffer(data, "<u2", offset=4 * lanes), [0]]).astype(_U)
    ends = np.cumsum(counts)
    at = ends - counts

    def read(who: np.ndarray) -> np.ndarray:
        """Each lane's next word; zeros follow its last."""
        found = np.where(at[who] < ends[who], words[np.minimum(at[who], ends[who])], _U(0))
        at[who] += 1
        return found

    everyone = np.arange(lanes)
    code = np.zeros(lanes, _U)
    for _ in range(4):
        code = code << _WORD | read(everyone)
    model = _Model(lanes, vocabulary)
    interval = _Intervals(lanes)
    columns = np.empty((steps, lanes), np.int64)
    for k in range(steps):
        model.predict()
        unit = interval.unit()
        target = (code - interval.low) // unit
        by_two = target < model.two_end
        by_one = ~by_two & (target < model.one_end)
        plain = np.flatnonzero(~(by_two | by_one))
        symbols = np.where(by_two, model.two.named, model.one.named).astype(np.int64)
        start = np.where(by_two, _U(0), model.two_end)
        size = np.where(by_two, model.two_end, model.one_end - model.two_end)
        rest = model.rest[plain]
        place = target[plain] - model.one_end[plain]
        reach = (((place + _U(1)) << _U(FREQUENCY_SCALE)) - _U(1)) // rest
        found = model.at(reach.astype(np.int64))
        first = model.starts[found] * rest >> _U(FREQUENCY_SCALE)
        stop = model.starts[found + 1] * rest >> _U(FREQUENCY_SCALE)
        symbols[plain] = found
        start[plain], size[plain] = model.one_end[plain] + first, stop - first
        for done, _ in interval.narrow(unit, start, size):
            code[done] = code[done] << _WORD | read(done)
        columns[k] = symbols
        model.learn(symbols)
    return columns.T.reshape(-1)[:n].astype(np.int32)
