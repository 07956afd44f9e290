"""Split texts into the pre-tokens of the GPT-2 pattern without a regex.

Every code point has a class (letter, number, space, other).  A finite
automaton over these classes tells where a pre-token starts.  Its transition
functions form a small monoid, so the state before every character comes from
an associative scan over whole arrays instead of a loop over characters.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd

from quarry.llm.texts import offsets, ranges

LETTER, NUMBER, OTHER, BLANK, SPACE, EDGE = range(6)
# What the automaton reads: a class, with white space told apart by what follows.
# LAST_*: followed by a visible character; INNER: by white space or the text's end.
S_LETTER, S_NUMBER, S_OTHER, LAST_BLANK, LAST_SPACE, INNER, S_EDGE, SHORT_SUFFIX, LONG_SUFFIX = range(9)
# States: what kind of pre-token is open.  CLOSED: none; JOINED: a blank that the
# next run takes in; ONE and TWO: so many letters of a suffix like 's or 'll to come.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, JOINED, IN_SPACES, ONE, TWO = range(8)
BLOCK = 64


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a pre-token starts at this symbol."""
    if symbol == S_EDGE:
        return CLOSED, True
    if state in (ONE, TWO) and symbol == S_LETTER:
        return (ONE if state == TWO else CLOSED), False
    if symbol in (SHORT_SUFFIX, LONG_SUFFIX):
        if state in (IN_OTHERS, JOINED):
            return IN_OTHERS, False
        return (ONE if symbol == SHORT_SUFFIX else TWO), True
    if symbol == INNER:
        return IN_SPACES, state != IN_SPACES
    if symbol in (LAST_BLANK, LAST_SPACE):
        return (JOINED if symbol == LAST_BLANK else CLOSED), True
    run = (IN_LETTERS, IN_NUMBERS, IN_OTHERS)[symbol]
    return run, state not in (run, JOINED)


def _monoid() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The element of each symbol, the products of all elements (first, then
    second; flat), and where each element leads from CLOSED."""
    symbols = [tuple(_step(s, x)[0] for s in range(8)) for x in range(9)]
    elements = list(dict.fromkeys([tuple(range(8)), *symbols]))
    known = set(elements)
    for f in elements:  # grows while it is read
        for g in symbols:
            h = tuple(g[s] for s in f)
            if h not in known:
                known.add(h)
                elements.append(h)
    number = {f: i for i, f in enumerate(elements)}
    table = np.array([number[tuple(g[s] for s in f)] for f, g in product(elements, elements)], np.uint16)
    return np.array([number[f] for f in symbols], np.uint16), table, np.array([f[CLOSED] for f in elements], np.uint8)


OF_SYMBOL, PRODUCT, FROM_CLOSED = _monoid()
CUTS = np.array([[_step(s, x)[1] for x in range(9)] for s in range(8)]).ravel()
# The symbol of a character from its class and the next one's.
SYMBOLS = np.array(
    [[c if c < BLANK else S_EDGE if c == EDGE else (c if after < BLANK else INNER) for after in range(8)] for c in range(6)], np.uint8
).ravel()


def _scan(elements: np.ndarray) -> np.ndarray:
    """Products of all elements up to each place (0 is the neutral element)."""
    size = len(FROM_CLOSED)
    if len(elements) <= BLOCK:
        out = elements.copy()
        for i in range(1, len(out)):
            out[i] = PRODUCT[int(out[i - 1]) * size + int(out[i])]
        return out
    rows = -(-len(elements) // BLOCK)
    grid = np.zeros(rows * BLOCK, np.uint16)
    grid[: len(elements)] = elements
    grid = np.ascontiguousarray(grid.reshape(rows, BLOCK).T).astype(np.int64)
    for i in range(1, BLOCK):
        grid[i] = PRODUCT.take(grid[i - 1] * size + grid[i])
    carried = np.concatenate([[0], _scan(grid[-1].astype(np.uint16))[:-1]]).astype(np.int64)
    return PRODUCT.take(carried * size + grid).T.ravel()[: len(elements)]


def starts(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Places where a pre-token starts, and of every EDGE.

    ``codes`` holds code points and ``kinds`` their classes, with an EDGE
    after each text."""
    after = np.append(kinds[1:], np.uint8(EDGE))
    symbols = SYMBOLS.take(kinds * np.uint8(8) + after)
    quotes = np.flatnonzero((codes == 0x27) & (after == LETTER))
    if len(quotes):
        first, second = codes[quotes + 1], np.append(codes, 0)[quotes + 2]
        symbols[quotes[np.isin(first, [ord(c) for c in "stmd"])]] = SHORT_SUFFIX
        symbols[quotes[np.isin(first * 65536 + second, [ord(a) * 65536 + ord(b) for a, b in ("re", "ve", "ll")]) & (second < 65536)]] = LONG_SUFFIX
    states = np.concatenate([[CLOSED], FROM_CLOSED.take(_scan(OF_SYMBOL.take(symbols)))[:-1]]).astype(np.uint8)
    return np.flatnonzero(CUTS.take(states * np.uint8(9) + symbols))


@dataclass
class Pieces:
    """Pre-tokens of some texts in order: slices of ``joined`` and a 64-bit key of each."""

    joined: str
    begin: np.ndarray
    end: np.ndarray
    keys: np.ndarray
    counts: np.ndarray  # of each text

    def strings(self, which: np.ndarray) -> list[str]:
        return [self.joined[a:b] for a, b in zip(self.begin[which].tolist(), self.end[which].tolist())]


def split(texts: list[str], classes: np.ndarray) -> Pieces:
    """The pre-tokens of all texts."""
    joined = "\0".join(texts) + "\0"
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64)
    kinds = classes.take(codes)
    edges = np.cumsum([len(t) + 1 for t in texts]) - 1
    kinds[edges] = EDGE
    places = starts(codes, kinds)
    visible = kinds[places] != EDGE
    begin, end = places[visible], np.append(places[1:], len(codes))[visible]
    counts = np.diff(np.searchsorted(begin, edges), prepend=0)
    return Pieces(joined, begin, end, _keys(codes, places)[visible], counts)


def _keys(codes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A random linear hash of each slice: its mixed code points, each times
    the random number of its position.  Two given slices collide with a chance
    of about 2 to the -63."""
    lengths = np.diff(places, append=len(codes))
    factors = np.random.default_rng(7).integers(1, 2**63, int(lengths.max()), np.int64)
    mixed = (codes + 1) * np.int64(0x1E3779B97F4A7C15)
    mixed ^= mixed >> np.int64(29)
    mixed *= factors.take(np.arange(len(codes)) - np.repeat(places, lengths))
    return np.add.reduceat(mixed, places)


def code_point_classes() -> np.ndarray:
    """The class of every code point, as the tokenizer library's own regex
    engine has it: it is asked once for all letters, numbers and spaces."""
    import tiktoken

    everything = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    single = {bytes([i]): i for i in range(256)}
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        found = bytes(tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single, special_tokens={}).encode_ordinary(everything))
        classes[np.frombuffer(found.decode().encode("utf-32-le"), np.uint32)] = kind
    classes[0x20] = BLANK
    return classes


class PieceTable(dict):
    """Numbers for pre-tokens by key, given in the order of first sight."""

    def numbers(self, pieces: Pieces) -> tuple[np.ndarray, list[str]]:
        """The number of every pre-token, and those seen for the first time."""
        order, keys = pd.factorize(pieces.keys)
        first = np.empty(len(keys), np.int64)
        first[order[::-1]] = np.arange(len(order))[::-1]
        known = np.fromiter((self.get(k, -1) for k in keys.tolist()), np.int64, len(keys))
        new = np.flatnonzero(known < 0)
        known[new] = np.arange(len(self), len(self) + len(new))
        self.update(zip(keys[new].tolist(), known[new].tolist()))
        return known[order], pieces.strings(first[new])


class CachedEncoder:
    """Token ids of whole texts, found by encoding each pre-token once.

    ``encode_pieces`` gives the ids of many pre-tokens, flat, and the count of
    each.  The table of known pre-tokens is emptied at ``limit`` entries, which
    bounds its memory and changes no result.  Broadcast an encoder to keep the
    table between the tasks of a Python worker.  Strings in ``special`` get
    their own id wherever a text has them.
    """

    def __init__(self, encode_pieces, classes: np.ndarray, limit: int = 1_000_000, special: dict[str, int] | None = None) -> None:
        self.encode_pieces, self.classes, self.limit, self.special = encode_pieces, classes, limit, special or {}
        self._forget()

    def _forget(self) -> None:
        self.table, self.ids, self.used, self.begin = PieceTable(), np.zeros(1 << 16, np.uint32), 0, np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after another, and how many each text has."""
        if any(s in text for s in self.special for text in texts):
            return self._encode_special(texts)
        if len(self.table) > self.limit:
            self._forget()
        pieces = split(texts, self.classes)
        numbers, new = self.table.numbers(pieces)
        if new:
            ids, lengths = self.encode_pieces(new)
            while self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[self.used : self.used + len(ids)] = ids
            self.begin = np.concatenate([self.begin, self.used + np.cumsum(lengths)])
            self.used += len(ids)
        lengths = np.diff(self.begin)[numbers]
        ends = offsets(lengths)[offsets(pieces.counts)]
        return self.ids.take(ranges(self.begin[numbers], lengths)), np.diff(ends)

    def _encode_special(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cut the texts at special strings and encode what lies between."""
        cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        parts = [cut.split(text) for text in texts]  # every second part is special
        plain = self.encode([p for own in parts for p in own[::2]])
        found = iter(np.split(plain[0], np.cumsum(plain[1])[:-1]))
        ids = [np.concatenate([np.array([self.special[p]], np.uint32) if i % 2 else next(found) for i, p in enumerate(own)]) for own in parts]
        return np.concatenate(ids), np.array([len(i) for i in ids], np.int64)
