"""Repaired conversations against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import functools
import hashlib
import random

from fareband.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, fault string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def by_search(rows):
    """The report on one conversation's (turn, role, text), by definition."""
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    faults = []
    for i, (_, role, text) in enumerate(rows):
        bare = text.rstrip(" \t\n\x0b\f\r")
        earlier = any(r[1:] == (role, text) for r in rows[:i])
        faults.append("blank" if not bare else "duplicate" if earlier else "truncated" if bare[-1] not in ".!?" else "")

    @functools.cache
    def best(i, last, inserted=0):
        """(cost, letters, roles) from turn i on, after a turn of ``last``."""
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        speaker = "a" if last == "u" else "u"
        full = {"u": "user", "a": "assistant"}[speaker]
        if inserted < 3:
            cost, letters, said = best(i, speaker, inserted + 1)
            found.append((cost + 3, "I" + letters, (full + ":", *said)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, letters, said = best(i + 1, last)
            found.append((cost + 4, "D" + letters, said))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                if role and role[0] in FOLLOWS[last]:
                    cost, letters, said = best(i + 1, role[0])
                    found.append((cost + extra, "K" + letters, (f"{role}:{text}", *said)))
                cost, letters, said = best(i + 1, speaker)
                found.append((cost + extra + 3, "R" + letters, (f"{full}:{text}", *said)))
        return min(found) if found else (1 << 40, "", ())

    cost, letters, said = best(0, "")
    turns = [t for t, _, _ in rows if t is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, letters, hashlib.sha256("\n".join(said).encode()).hexdigest()), said


def test_against_all_edits(spark):
    rng, rows = random.Random(8), []
    for conv in range(400):
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Yes.", "No!", f"Turn {turn}.", "cut off", "é?\n", "", " \t", None, "Yes. "])
            rows += [(conv, rng.choice([turn, turn, turn, turn * 2, None]), role, text)] * rng.choice([1, 1, 1, 2])
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(7)
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_reports(df).collect()}
    said = {}
    for r in conversations.repaired_turns(df).orderBy("conv_id", "turn").collect():
        said.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert len(got) == 400
    for conv in range(400):
        report, turns = by_search([r[1:] for r in rows if r[0] == conv])
        assert got[conv] == report, [r for r in rows if r[0] == conv]
        assert said.get(conv, []) == list(turns)


def test_long_conversation_over_many_batches(spark):
    turns = [(1, n, "user" if n % 2 == 0 else "assistant", f"{n} " + "long " * 40 + ".", None) for n in range(40_000)]
    turns += [(2, 0, "user", "Hello.", None), (None, 0, "user", "No id.", None)]
    df = spark.createDataFrame([t for t in turns if t[1] != 20_001], SCHEMA)
    got = {r.conv_id: r for r in conversations.repair_reports(df).collect()}
    assert (got[1].gaps, got[1].illegal, got[1].cost, got[1].audit) == (1, 1, 3, "K" * 20_001 + "I" + "K" * 19_998)
    assert (got[2].cost, got[2].audit, len(got)) == (3, "KI", 2)
    assert conversations.repair_reports(df.limit(0)).count() == conversations.repaired_turns(df.limit(0)).count() == 0
