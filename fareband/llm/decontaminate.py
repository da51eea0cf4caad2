"""Finding benchmark passages in documents by the q-gram lemma.

A passage that differs from a benchmark segment of ``m`` bytes by at most ``k`` edits still shares
``m - q + 1 - k * q`` of its q-grams, and the places of those q-grams in document and segment differ
by nearly the same amount: they lie in one diagonal band. So shared q-grams are counted in
overlapping bands, and only where a band holds enough of them is the segment aligned with the
document, within the band, to count the edits.

Benchmark items are cut into overlapping segments, so a long item is also found when only a part of
it was copied. Long segments allow for many edits but miss short quotes. So items are also cut into
short pieces, so close together that every quote of ``SHORTEST`` bytes holds a whole piece. A piece
counts only if that many bytes of the item around it are in the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 8
SEGMENT, STEP = 100, 50
#: Items and quotes below this many bytes are met by chance and are not searched for.
SHORTEST = 40
PIECE = 32
PIECE_STEP = SHORTEST - PIECE + 1
#: A-Z count as a-z and all white space as a space; places stay the same.
FOLD = np.frombuffer(bytes(32 if i <= 32 else i + 32 if 65 <= i <= 90 else i for i in range(256)), dtype=np.uint8)
SPREAD, TABLE_BITS = np.uint64(0x9E3779B97F4A7C15), 22


def grams(data: np.ndarray) -> np.ndarray:
    """The q-gram that begins at each byte, as a number; ``data`` must be contiguous."""
    return np.ndarray((max(0, len(data) - Q + 1),), dtype="<u8", buffer=data, strides=(1,)).copy()


def slot(gram: np.ndarray) -> np.ndarray:
    return (gram * SPREAD) >> np.uint64(64 - TABLE_BITS)


class Segments:
    """Segments of benchmark items with an index of their q-grams."""

    def __init__(self, items: list[tuple[int, bytes]], edit_rate: float, size: int = SEGMENT, step: int = STEP):
        self.item, self.data, self.origin = [], [], []
        for item, text in items:
            last = max(0, len(text) - size)
            if len(text) >= SHORTEST:
                whole = FOLD[np.frombuffer(text, np.uint8)]
                for at in [*range(0, last, step), last] if last > step // 2 else [0]:
                    self.item.append(item)
                    self.origin.append((whole, at))
                    self.data.append(whole[at : at + size + (step // 2 if last <= step // 2 else 0)])
        self.quote_edits = int(SHORTEST * edit_rate)
        self.size = np.array([len(d) for d in self.data], dtype=np.int64)
        self.edits = (self.size * edit_rate).astype(np.int64)
        self.needed = np.maximum(1, self.size - Q + 1 - self.edits * Q)
        found = [grams(d) for d in self.data]
        gram = np.concatenate(found) if found else np.zeros(0, "<u8")
        order = np.argsort(gram, kind="stable")
        self.gram = gram[order]
        self.segment = np.repeat(np.arange(len(found)), [len(g) for g in found])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in found])[order] if found else gram
        self.known = np.zeros(1 << TABLE_BITS, dtype=bool)
        self.known[slot(gram)] = True


def align(segment: np.ndarray, text: np.ndarray, low: int, width: int) -> tuple[int, int]:
    """(edits, end) of the best alignment of a whole segment that begins in ``text`` between ``low``
    and ``low + width`` and stays in that diagonal band."""
    exact = text[max(0, low) : max(0, low + width + len(segment) - 1)].tobytes().find(segment.tobytes())
    if exact >= 0:
        return 0, max(0, low) + exact + len(segment)
    index = np.arange(width)
    padded = np.concatenate([np.zeros(max(0, -low), np.uint8), text[max(0, low) : max(0, low + width + len(segment))],
                             np.zeros(width + len(segment), np.uint8)])
    cost = np.zeros(width, dtype=np.int64)
    for i, byte in enumerate(segment):
        skipped = np.append(cost[1:], len(segment) * 2) + 1
        cost = np.minimum(cost + (padded[i : i + width] != byte), skipped)
        cost = np.minimum.accumulate(cost - index) + index
    best = int(cost.argmin())
    return int(cost[best]), low + best + len(segment)


def quote(whole: np.ndarray, place: int, text: np.ndarray, end: int) -> tuple[int, int, np.ndarray]:
    """(edits, end, part) of the best alignment of ``SHORTEST`` bytes or more of an item that hold its piece at
    ``place``, which ends in ``text`` near ``end``."""
    best = SHORTEST, end, whole[:0]
    for at in range(max(0, place + PIECE - SHORTEST), min(place, len(whole) - SHORTEST) + 1):
        part = whole[at : at + SHORTEST]
        edits, stop = align(part, text, end - PIECE - place + at - Q, 2 * Q + 1)
        if not edits:  # the quote may go on, up to the last part that holds the piece
            after = text[stop : stop + min(place, len(whole) - SHORTEST) - at]
            more = int(np.logical_and.accumulate(whole[at + SHORTEST :][: len(after)] == after).sum())
            return 0, stop + more, whole[at : at + SHORTEST + more]
        if edits < best[0]:
            best = edits, stop, part
    return best


def passages(texts: list[bytes], segments: Segments) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, item, start, end, edits) of every segment found, places in bytes."""
    if not len(segments.gram):
        return
    gap = bytes(Q)
    data = FOLD[np.frombuffer(gap.join([*texts, b""]), dtype=np.uint8)] if texts else np.zeros(0, np.uint8)
    begin = np.cumsum([0, *[len(t) + Q for t in texts]])
    for t, b in zip(range(len(texts)), begin[1:]):
        data[b - Q : b] = 0  # no q-gram of a segment has a zero byte
    gram = grams(data)
    hit = segments.known[slot(gram)]
    # A passage has enough known q-grams close together; nearly all text fails this already.
    span, least = int((segments.size + segments.edits).max()), int(segments.needed.min())
    upto = np.concatenate([[0], np.cumsum(hit, dtype=np.int32), np.full(span, hit.sum(), dtype=np.int32)])
    dense = np.flatnonzero(upto[span : span + len(hit)] - upto[: len(hit)] >= least)
    if not len(dense):
        return
    near = np.zeros(len(hit) + span + 1, dtype=np.int32)
    runs = np.flatnonzero(np.diff(dense, prepend=-2) > 1)
    np.add.at(near, dense[runs], 1)
    np.add.at(near, dense[np.append(runs[1:], len(dense)) - 1] + span, -1)
    at = np.flatnonzero(hit & (np.cumsum(near)[: len(hit)] > 0))
    first, last = np.searchsorted(segments.gram, gram[at], "left"), np.searchsorted(segments.gram, gram[at], "right")
    n = last - first
    entry = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
    segment, diagonal = segments.segment[entry], np.repeat(at, n) - segments.place[entry]
    text = np.searchsorted(begin, np.repeat(at, n), "right") - 1
    half = segments.edits[segment] + 1
    done: set[tuple[int, int, int]] = set()
    for shift in (0, 1):  # bands of two halves; each half lies in two bands
        band = (diagonal + SEGMENT * 4) // half + shift
        key = np.stack([text, segment, band // 2])
        order = np.lexsort(key)
        key = key[:, order]
        new = np.flatnonzero((np.diff(key, axis=1, prepend=-1) != 0).any(axis=0))
        shared = np.diff(np.append(new, key.shape[1]))
        for t, s, b in key[:, new[shared >= segments.needed[key[1, new]]]].T.tolist():
            edits, one = int(segments.edits[s]), int(segments.edits[s]) + 1
            low = (b * 2 - shift) * one - SEGMENT * 4
            own = data[begin[t] : begin[t + 1] - Q]
            part = segments.data[s]
            found, end = align(part, own, low - int(begin[t]) - edits, 2 * one + 2 * edits)
            if found > edits or (t, s, end) in done:
                continue
            done.add((t, s, end))
            if len(part) < SHORTEST:
                edits = segments.quote_edits
                found, end, part = quote(*segments.origin[s], own, end)
                if found > edits:
                    continue
            back = own[:end][::-1]
            _, size = align(part[::-1], back, 0, 1 + edits) if found else (0, len(part))
            yield t, segments.item[s], max(0, end - size), min(end, len(own)), found


def _search(segments, id_col: str):
    def over(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, texts = frame["id"].tolist(), [t.encode() for t in frame["text"]]
            at, rows = 0, []
            while at < len(texts):  # some megabytes at a time, to bound memory
                to, size = at, 0
                while to < len(texts) and size < 1 << 22:
                    size += len(texts[to])
                    to += 1
                merged: dict[tuple[int, int], list[list[int]]] = {}
                for t, item, start, end, edits in sorted(p for s in segments.value for p in passages(texts[at:to], s)):
                    known = merged.setdefault((t, item), [])
                    if known and start <= known[-1][1]:
                        known[-1] = [known[-1][0], max(end, known[-1][1]), max(edits, known[-1][2])]
                    else:
                        known.append([start, end, edits])
                for (t, item), found in merged.items():
                    points = lambda b: len(texts[at + t][:b].decode("utf-8", "ignore"))
                    rows += [(ids[at + t], item, points(a), points(b), edits) for a, b, edits in found]
                at = to
            yield pd.DataFrame(rows, columns=["id", "item_id", "start", "end", "edits"])

    return over


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       edit_rate: float = 0.08, block_bytes: int = 4 << 20) -> DataFrame:
    """(id, item_id, start, end, edits): the passages of ``docs`` that come from ``benchmark``.

    A passage matches a segment of an item with edits in at most ``edit_rate`` of its bytes; case and
    kind of white space don't matter. Verbatim quotes of ``SHORTEST`` bytes or more are found wherever in
    an item they begin; edited ones if they hold a whole segment, as all of ``SEGMENT + STEP`` bytes do. ``start`` and ``end`` are code points; ``edits`` is the most in any segment of the
    passage. NULL and empty texts have no passages, nor have items with fewer than ``SHORTEST``
    bytes; repeated documents are reported as often as they occur, repeated items once per item_id. Without any item the
    result is empty.

    The benchmark is the query set: it is sent to the executors in blocks of about ``block_bytes``,
    and each block is searched for in all documents.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes) + 1
    texts = docs.where(F.octet_length(text_col) >= SHORTEST // 2).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    result = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        known = sorted((int(r.item_id), r.text.encode()) for r in rows)
        # One edit at most in a piece: with two, chance would bring up far more places to align.
        segments = spark.sparkContext.broadcast(
            [Segments(known, edit_rate), Segments(known, min(edit_rate, 1.5 / PIECE), PIECE, PIECE_STEP)])
        found = texts.mapInPandas(_search(segments, id_col), f"id {id_type}, item_id long, start long, end long, edits long")
        result = found if result is None else result.unionAll(found)
    return result.withColumnRenamed("id", id_col)
