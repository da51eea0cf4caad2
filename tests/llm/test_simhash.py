"""Near-duplicate groups against a comparison of all pairs of fingerprints."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from fareband.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_components(rows: list[tuple[int, int]]) -> dict[int, int]:
    parent = {i: i for i, _ in rows}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in rows:
        for j, b in rows:
            if i < j and ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                x, y = find(i), find(j)
                parent[max(x, y)] = min(x, y)
    return {i: find(i) for i, _ in rows}


def test_fingerprint_of_odd_texts():
    texts = [None, "", " \t\n", "One", "one two", "A b C a b c A B C", "x" * 5000, "é ß b c d\x0be", "a b " * 300]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_every_link_is_found(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(60)]
    values = set(base)
    for b in base:
        for _ in range(12):  # chains of one to three changed bits
            b ^= sum(1 << i for i in rng.sample(range(64), rng.randint(1, 3)))
            values.add(b)
    signed = [int(np.uint64(v).view(np.int64)) for v in values]
    want = plain_components(list(enumerate(signed)))
    for block in (4000, 3):
        links = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in signed * 2], "fp long"), block=block)
        roots = {r.node: r.root for r in simhash.connected_components(links).collect()}
        got = {}
        for i, v in enumerate(signed):
            got.setdefault(roots.get(v, v), []).append(i)
        assert sorted(map(sorted, got.values())) == sorted(
            [i for i in want if want[i] == r] for r in set(want.values()))


def test_groups_of_documents(spark):
    words = [f"w{i}" for i in range(400)]
    text = " ".join(words)
    rows = [(9, text), (4, text.upper()), (7, text + " more"), (2, "something else entirely here"), (5, None), (3, ""),
            (8, "  "), (8, "  ")]
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id long, text string, fp long, component_id string")
    got = simhash.near_duplicates(docs).collect()
    want = plain_components([(i, plain_fingerprint(t)) for i, t in rows])
    assert sorted((r.doc_id, r.fp, r.component_id) for r in got) == sorted(
        (i, plain_fingerprint(t), want[i]) for i, t in rows)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
