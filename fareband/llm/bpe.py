"""Byte-level BPE as a finite-state transducer, and streaming decoding.

Byte pair encoding has a local property: a sequence of tokens is the encoding of its text exactly
when every pair of neighbours is the encoding of the pair's text. The merges therefore compile into
a machine that reads bytes. It follows all tokens that could be under way, drops those whose
neighbours don't fit, and emits a token as soon as all remaining readings agree on it, which is at
most one longest token later. The machine is made deterministic lazily: a combination of readings
becomes a state when a text first reaches it, and is looked up from then on.
"""

from __future__ import annotations

import base64
import contextlib
import re
import struct
import threading
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Splits a text into the pieces that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts in Latin-1, whose classes are short enough to write out and faster to match.
_CLASS = {name: "".join(re.escape(chr(c)) for c in range(256) if regex.match(name, chr(c)))
          for name in (r"\s", r"\p{L}", r"\p{N}")}
LATIN_SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{s}{L}{N}]+|[{s}]+(?![^{s}])|[{s}]+"""
               .replace("{L}", _CLASS[r"\p{L}"]).replace("{N}", _CLASS[r"\p{N}"]).replace("{s}", _CLASS[r"\s"]))
#: Entries after which a table of remembered results starts anew. An entry takes 100 to 250 bytes, so all
#: tables of a worker together stay below about 150 MB whatever the texts.
REMEMBERED = 100_000
#: Seconds after its last task at which a worker drops its tables.
KEPT_FOR = 5.0


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and its rank in each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class Transducer:
    """Encodes the bytes of one piece into token ids.

    A reading is a number: its last whole token (plus one) above ``NODE`` bits, and below them how far
    it is in the tree of all tokens. A state is a combination of readings, and a step leads to the
    next state and names the token (plus one) that ends there: of every text, exactly one token can be the last.
    """

    NODE = 28

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.text = {rank: token for token, rank in ranks.items()}
        self.never = max(ranks.values(), default=0) + 1
        self.child: dict[int, int] = {}  # node and byte -> node
        self.token, self.inner, self.depth = [0], [True], [0]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                self.inner[node] = True
                key = node << 8 | byte
                if key not in self.child:
                    self.child[key] = len(self.token)
                    self.token.append(0)
                    self.inner.append(False)
                    self.depth.append(self.depth[node] + 1)
                node = self.child[key]
            self.token[node] = rank + 1
        self.fits: dict[int, bool] = {}
        self.whole: dict[int, bool] = {}
        self.edges: tuple[dict[int, list[int]], ...] = ({}, {})
        self._forget()

    def _forget(self) -> None:
        self.states: list[tuple[int, ...]] = [(0,)]
        self.number = {(0,): 0}
        self.steps: dict[int, int] = {}

    def merged(self, text: bytes, below: int | None = None) -> list[int]:
        """The encoding by its definition: join the neighbours of the lowest rank, again and again.
        ``below``: only use ranks below this one."""
        parts, limit = [text[i : i + 1] for i in range(len(text))], self.never if below is None else below
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, limit), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= limit:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _edge(self, token: int, side: int) -> list[int]:
        """The parts that lie at one edge (0: left, 1: right) of a token while it is being merged, the
        whole token first."""
        found = self.edges[side].get(token)
        if found is None:
            text, found = self.text[token], [token]
            if len(text) > 1:
                parts = self.merged(text, below=token)
                if len(parts) == 2:
                    found = found + self._edge(parts[side], side)
            self.edges[side][token] = found
        return found

    def _fit(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left`` (-1: begin a piece).

        It can't if, while both are being merged, a part at the end of one and a part at the start
        of the other are joined before they are used up by merges inside their own token."""
        if left < 0:
            return self._whole_token(right)
        known = self.fits.get(left << 32 | right)
        if known is None:
            known = self._whole_token(right)
            left_until = self.never
            for a in self._edge(left, 1) if known else ():
                right_until = self.never
                for b in self._edge(right, 0):
                    joined = self.ranks.get(self.text[a] + self.text[b], self.never)
                    if joined < left_until and joined <= right_until and joined != self.never:
                        known = False
                    right_until = b
                left_until = a
            if len(self.fits) > 2 * REMEMBERED:
                self.fits.clear()
            self.fits[left << 32 | right] = known
        return known

    def _whole_token(self, token: int) -> bool:
        """Whether merging a token's bytes gives the token."""
        found = self.whole.get(token)
        if found is None:
            found = self.whole[token] = self.merged(self.text[token]) == [token]
        return found

    def _step(self, state: int, byte: int) -> int:
        readings, ended = [], 0
        for reading in self.states[state]:  # the longest token under way comes first
            last = reading >> self.NODE
            node = self.child.get((reading - (last << self.NODE)) << 8 | byte)
            if node is None:
                continue
            if self.inner[node]:
                readings.append(last << self.NODE | node)
            if not ended and self.token[node] and self._fit(last - 1, self.token[node] - 1):
                ended = self.token[node]
        if ended:
            readings.append(ended << self.NODE)
        after = tuple(readings)
        number = self.number.get(after)
        if number is None:
            number = self.number[after] = len(self.states)
            self.states.append(after)
        found = self.steps[state << 8 | byte] = number << self.NODE | ended
        return found

    def _settled(self, ends: list[int], begins: set[int]) -> int:
        """The last place through which the tokens before all of ``begins`` pass."""
        while len(begins) > 1:
            latest = max(begins)
            begins = begins - {latest} | {latest - len(self.text[ends[latest] - 1])}
        return begins.pop()

    def _before(self, ends: list[int], at: int) -> list[int]:
        ids = []
        while at:
            ids.append(ends[at] - 1)
            at -= len(self.text[ids[-1]])
        return ids[::-1]

    def encode(self, piece: bytes, block: int = 4096) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.steps) > 3 * REMEMBERED:
            self._forget()
        ids, state, steps, ends, low = [], 0, self.steps, [0], (1 << self.NODE) - 1
        for byte in piece:
            step = steps.get(state << 8 | byte)
            if step is None:
                step = self._step(state, byte)
            state = step >> self.NODE
            ends.append(step & low)
            if len(ends) > block:  # emit what all readings agree on; only a few tokens stay open
                depth = [self.depth[reading & low] for reading in self.states[state]]
                at = self._settled(ends, {len(ends) - 1 - d for d in depth})
                ids += self._before(ends, at)
                ends = [0, *ends[at + 1 :]]
        return ids + self._before(ends, len(ends) - 1)


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Pieces(dict):
    """Pieces seen before, with their ids as little-endian 32-bit numbers. When the table is full, its
    pieces move to ``older``, from which those still in use come back."""

    def __init__(self, transducer: Transducer):
        self.transducer, self.older = transducer, {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        found = self.older.get(piece)
        if found is None:
            found = packed(self.transducer.encode(piece.encode()))
        self[piece] = found
        return found


def _whole(data: bytes) -> int:
    """How many bytes come before a character that is still incomplete at the end of ``data``."""
    for back in range(1, min(3, len(data)) + 1):
        byte = data[-back]
        if byte >= 0xC0:  # a first byte: it says how many bytes its character has
            return len(data) - back if back < 2 + (byte >= 0xE0) + (byte >= 0xF0) else len(data)
        if byte < 0x80:
            break
    return len(data)


def decode_stream(blocks: Iterator[list[int]], text: dict[int, bytes]) -> Iterator[str]:
    """The text of a stream of token ids, block by block. Between blocks the state is the bytes of a
    character that hasn't ended yet; bytes that are no UTF-8 become U+FFFD."""
    rest = b""
    for block in blocks:
        data = rest + b"".join([text[i] for i in block])
        end = _whole(data)
        rest = data[end:]
        yield data[:end].decode("utf-8", "replace")
    if rest:
        yield rest.decode("utf-8", "replace")


def _splitter(pattern: str) -> Callable[[str], Iterator[str]]:
    """Gives the pieces of a text; those of a very long text one after the other."""
    usual, latin = regex.compile(pattern), re.compile(LATIN_SPLIT) if pattern == SPLIT else None

    def pieces(text: str) -> Iterator[str]:
        match = usual
        if latin:
            try:
                text.encode("latin-1")
                match = latin
            except UnicodeEncodeError:
                pass
        return match.findall(text) if len(text) < 1 << 20 else (m.group() for m in match.finditer(text))

    return pieces


#: The vocabulary that this worker process has compiled, by its lines and pattern, and the timer that drops it.
_compiled: dict[tuple[bytes, str], tuple[Callable[[str], Iterator[str]], Pieces]] = {}
_timers: list[threading.Timer] = []


@contextlib.contextmanager
def coder(lines: bytes, pattern: str) -> Iterator[tuple[Callable[[str], Iterator[str]], Pieces]]:
    """A compiled vocabulary for one task. It serves a worker's tasks one after the other and is dropped when no
    task has used it for a while, so that later stages have the memory."""
    while _timers:
        _timers.pop().cancel()
    found = _compiled.get((lines, pattern))
    if found is None:
        _compiled.clear()
        found = _compiled[lines, pattern] = _splitter(pattern), Pieces(Transducer(read_ranks(lines)))
    try:
        yield found
    finally:
        _timers.append(threading.Timer(KEPT_FOR, _compiled.clear))
        _timers[-1].daemon = True
        _timers[-1].start()


class Codec:
    """Column functions that encode and decode with the vocabulary in the file ``path``.

    ``encode`` gives the ids of a whole text as binary, four little-endian bytes each; ``decode``
    gives the text back. NULL counts as empty, and an empty text has no ids; each row is coded by itself, also
    when it is repeated, and an empty table gives an empty result. The vocabulary, a file of about a megabyte,
    is sent to every executor once.
    """

    def __init__(self, spark: SparkSession, path: str, pattern: str = SPLIT, block: int = 1 << 16):
        with open(path, "rb") as file:
            self.lines = spark.sparkContext.broadcast(file.read())
        self.pattern, self.block = pattern, block

    def _over_batches(self, coded: Callable, kind: str) -> Callable:
        """A column function of ``coded(values, encode, decode)`` for each batch of values."""
        lines, pattern, block = self.lines, self.pattern, self.block

        def over(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            with coder(lines.value, pattern) as (split, pieces):
                text = pieces.transducer.text

                def encode(value: str) -> bytes:
                    return b"".join(map(pieces.__getitem__, split(value)))

                def decode(ids: bytes) -> str:
                    blocks = (np.frombuffer(ids[i : i + 4 * block], "<u4").tolist() for i in range(0, len(ids), 4 * block))
                    return "".join(decode_stream(blocks, text))

                for values in batches:
                    yield coded(values, encode, decode)

        return F.pandas_udf(over, kind)

    def encode(self, text: Column) -> Column:
        return self._over_batches(lambda texts, encode, _: texts.map(encode), "binary")(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        return self._over_batches(lambda ids, _, decode: ids.map(decode), "string")(F.coalesce(ids, F.lit(b"")))

    def round_trip(self, text: Column) -> Column:
        """(ids, decoded): a text's ids and the text decoded from them, in one visit to a worker."""
        def both(texts: pd.Series, encode: Callable, decode: Callable) -> pd.DataFrame:
            ids = texts.map(encode)
            return pd.DataFrame({"ids": ids, "decoded": ids.map(decode)})

        return self._over_batches(both, "ids binary, decoded string")(F.coalesce(text, F.lit("")))
