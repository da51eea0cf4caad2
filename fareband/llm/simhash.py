"""SimHash near-duplicate groups, found through anchor points of a covering code.

A fingerprint is 64 bits; two documents are linked when their fingerprints differ in at most
``max_bits`` positions (three by default). To find links without comparing all fingerprints, each
32-bit half is covered by *anchors*: the codewords of the perfect binary Golay code on its first 23
bits (covering radius 3), together with its last 9 bits as they are (covering radius 0). Three
differing bits leave one half with at most one, so that is the threshold inside a half: a
fingerprint is replicated to every anchor within covering radius plus one, about 15 of the 2^21 in
each half. Of two linked fingerprints, the anchor nearest to the first is then among the second's
anchors, so comparing the members of each anchor finds every link.

Copies collapse into one fingerprint before the comparison, and an anchor's members are reduced to
a spanning forest of their links, never to all pairs. Anchors with many members are compared in
blocks, spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareband.llm.components import connected_components
from fareband.llm.heavy import join_groups
from fareband.llm.tables import stored

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
GOLAY = 0b101011100011
#: Shingles whose votes are counted at once, to bound memory on very long texts.
SLICE = 100_000


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The SimHash of one text as a signed 64-bit number.

    Words are runs without ASCII white space, A-Z in lower case. Each run of ``shingle_words``
    words, repeats included, votes with the bits of its XXH64; a bit is set when over half the
    votes set it. A text with fewer words is one shingle; a text without words, or NULL, gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    size, digest = min(shingle_words, len(words)), xxhash.xxh64_digest
    votes, total = np.zeros(64, dtype=np.int64), len(words) - size + 1
    for at in range(0, total, SLICE):
        part = words[at : at + SLICE + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        bits = np.unpackbits(np.frombuffer(b"".join([digest(x, seed) for x in shingles]), dtype=np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > total).view(">i8")[0])


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator of the Golay code."""
    out = words.copy()
    for bit in range(22, 10, -1):
        out ^= np.where(out >> bit & 1, GOLAY << (bit - 11), 0)
    return out


def _reach() -> np.ndarray:
    """By syndrome: the differences between a 23-bit word and the codewords nearest to it (first
    column) and to each word one bit away from it."""
    flips = np.array([0] + [1 << i for i in range(23)])
    errors = np.unique(flips[:, None, None] ^ flips[None, :, None] ^ flips[None, None, :])
    leader = np.zeros(2048, dtype=np.int64)
    leader[_syndrome(errors)] = errors
    return leader[np.arange(2048)[:, None] ^ _syndrome(flips)[None, :]] ^ flips[None, :]


REACH = _reach()


def anchors(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, anchor, is nearest) for every anchor within reach of each fingerprint."""
    rows, keys, home = [], [], []
    index = np.arange(len(fingerprints))
    for half in (0, 1):
        bits = (fingerprints.view(np.uint64) >> np.uint64(32 * half)).astype(np.int64) & 0xFFFFFFFF
        word, rest = bits >> 9, bits & 511
        errors = REACH[_syndrome(word)]
        nearest = (word ^ errors[:, 0]) << 9 | rest
        errors = np.sort(errors, axis=1)
        fresh = np.diff(errors, axis=1, prepend=-1) != 0
        r, c = np.nonzero(fresh)
        found = (word[r] ^ errors[r, c]) << 9 | rest[r]
        rows += [r, *[index] * 9]
        keys += [found | half << 32, *[nearest ^ 1 << b | half << 32 for b in range(9)]]
        home += [found == nearest[r], *[np.zeros(len(index), dtype=bool)] * 9]
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(home)


def _replicate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        fp = frame["fp"].to_numpy()
        rows, keys, home = anchors(fp)
        yield pd.DataFrame({"anchor": keys, "fp": fp[rows], "home": home})


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node) that connect the same nodes as the pairs (a, b)."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        lx, ly = label[x], label[y]
        if (lx == ly).all():
            break
        low = np.minimum(lx, ly)
        np.minimum.at(label, lx, low)
        np.minimum.at(label, ly, low)
        while (label[label] != label).any():
            label = label[label]
    linked = label != np.arange(len(nodes))
    return nodes[linked], nodes[label[linked]]


def _compare(max_bits: int, pairs_at_once: int = 1_000_000):
    """Links among the members of each cell; the rows of a partition come sorted by cell."""

    def links(cell: np.ndarray, fp: np.ndarray, home: np.ndarray) -> Iterator[pd.DataFrame]:
        first = np.searchsorted(cell, cell[home], "left")
        count = np.searchsorted(cell, cell[home], "right") - first
        own, upto, at = fp[home], np.cumsum(count), 0
        while at < len(own):
            to = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + pairs_at_once, "right")))
            n = count[at:to]
            left = np.repeat(own[at:to], n)
            right = fp[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[at:to], n)]
            near = (np.bitwise_count(left.view(np.uint64) ^ right.view(np.uint64)) <= max_bits) & (left != right)
            a, b = spanning_links(left[near], right[near])
            yield pd.DataFrame({"a": a, "b": b})
            at = to

    def over(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: list[pd.DataFrame] = []
        for frame in frames:
            cells = frame["cell"].to_numpy()
            whole = int(np.searchsorted(cells, cells[-1], "left")) if len(cells) else 0
            if whole:
                ready = pd.concat([*rest, frame.iloc[:whole]])
                yield from links(*(ready[c].to_numpy() for c in ("cell", "fp", "home")))
                rest = []
            rest.append(frame.iloc[whole:])
        if rest:
            ready = pd.concat(rest)
            yield from links(*(ready[c].to_numpy() for c in ("cell", "fp", "home")))

    return over


def near_fingerprints(fingerprints: DataFrame, max_bits: int = 3, block: int = 4000) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``fp`` within ``max_bits`` of each other.

    ``block`` bounds the members of an anchor that one task compares: a larger anchor is cut into
    blocks of its nearest members and of all its members, and every combination is compared.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the anchors cover differences of at most three bits")
    members = stored(fingerprints.select("fp").distinct()
                     .mapInPandas(_replicate, "anchor long, fp long, home boolean"), "anchors")
    large = (members.groupBy("anchor").count().where(F.col("count") > block)
             .select("anchor", F.ceil(F.col("count") / block).alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    part = F.pmod(F.xxhash64("fp"), blocks)
    every = F.sequence(F.lit(0).cast("long"), blocks - 1)
    # Block i of the nearest members meets block j of all members in cell (i, j).
    cells = F.concat(
        F.when(F.col("home"), F.transform(every, lambda j: F.struct(part.alias("i"), j.alias("j"), F.lit(True).alias("home"))))
        .otherwise(F.array()),
        F.transform(every, lambda i: F.struct(i.alias("i"), part.alias("j"), F.lit(False).alias("home"))),
    )
    return (members.join(large, "anchor", "left").select("anchor", "fp", F.explode(cells).alias("c"))
            .select(F.xxhash64("anchor", "c.i", "c.j").alias("cell"), "fp", "c.home")
            .repartition("cell").sortWithinPartitions("cell")
            .mapInPandas(_compare(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(id, fp, component_id) for every row: component_id is the smallest id that can be reached
    through fingerprints at most ``max_bits`` apart, the row's own id included.

    NULL and empty texts share the fingerprint zero and are linked like any other; rows that repeat
    an id are returned as often as they occur; an empty table gives an empty result. Other columns
    of ``docs`` are not read.
    """
    of_text = F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint(t, shingle_words)).astype("int64"), "long")
    fps = stored(docs.select(F.col(id_col).alias("id"), of_text(F.coalesce(F.col(text_col), F.lit(""))).alias("fp")),
                 "fingerprints")
    first = fps.groupBy("fp").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    roots = connected_components(near_fingerprints(fps, max_bits))
    rooted = first.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_fp = stored(rooted.join(lowest, "root").select("fp", "copies", "component_id"), "fingerprint-groups")
    return join_groups(fps, of_fp, "fp", "copies").select(F.col("id").alias(id_col), "fp", "component_id")
