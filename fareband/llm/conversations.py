"""Repairing the structure of conversations.

A conversation is in order when it is empty, or when user and assistant take turns, the user first and the
assistant last, after at most one opening system turn. Turns can be kept, given to the other speaker, deleted or
inserted; dynamic programming finds the cheapest edits.

Turns are dealt to tasks by conversation and sorted, last turn first. A task reads them as a stream and carries the
costs of the four states a conversation can be in from one batch to the next. For each turn it notes, in one byte,
the best edit in every state; after a conversation's first turn it follows these notes forwards. Notes and
texts of a long conversation lie in a temporary file, not in memory.
"""

from __future__ import annotations

import hashlib
import struct
import tempfile
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: States: nothing yet, after system, after user, after assistant. By state, who may come next and which state follows.
NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
#: The speaker that a turn without one gets in each state, and the states in which a conversation may end.
TURN, ENDS = ["u", "u", "a", "u"], (0, 3)
ROLES = {"u": "user", "a": "assistant"}
#: Edits in the order of their letters, in which equally cheap ones are taken. One for each state fits a byte.
EDITS = "DIKR"
#: Bytes of a conversation's notes and texts that stay in memory.
IN_MEMORY = 4 << 20
NEVER = 1 << 60
#: After each turn in the file: bytes of role and text, and the note.
LENGTHS = struct.Struct("<QQB")


def fault_of(role: Column, text: Column, earlier: Column) -> Column:
    """A turn's first fault: blank, duplicate (``earlier``: the same was said before) or truncated; else NULL."""
    end = F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))
    return F.when(end == "", "blank").when(earlier, "duplicate").when(~end.isin(".", "!", "?"), "truncated")


class Conversation:
    """The turns of one conversation, added from the last to the first."""

    def __init__(self, key):
        self.key, self.file, self.end = key, tempfile.SpooledTemporaryFile(IN_MEMORY), 0
        self.costs = [0, 2 * INSERT, INSERT, 0]  # of ending properly, by state
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.following, self.numbers, self.low, self.high = 0, None, 0, None, None

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if fault:
            self.faults[fault] += 1
        self.illegal += self.following is not None and role[:1] + self.following not in ("su", "ua", "au")
        self.following = role[:1]
        if turn is not None and turn != self.low:
            self.numbers, self.low, self.high = self.numbers + 1, turn, turn if self.high is None else self.high
        stays = NEVER if fault in ("blank", "duplicate") else TRUNCATED if fault == "truncated" else 0
        best = []  # cost and edit, by state
        for state in range(4):
            after = NEXT[state].get(role[:1])
            best.append(min((DELETE + self.costs[state], "D"), (NEVER if after is None else KEEP + stays + self.costs[after], "K"),
                            (REROLE + stays + self.costs[NEXT[state][TURN[state]]], "R")))
        for _ in range(2):  # a third insertion in a row would lead back to an earlier state
            for state in range(4):
                best[state] = min(best[state], (INSERT + best[NEXT[state][TURN[state]]][0], "I"))
        self.costs = [cost for cost, _ in best]
        said = role.encode("utf-8", "surrogatepass"), text.encode("utf-8", "surrogatepass")
        note = sum(EDITS.index(edit) << 2 * state for state, (_, edit) in enumerate(best))
        self.end += self.file.write(b"".join(said) + LENGTHS.pack(len(said[0]), len(said[1]), note))

    def _forwards(self) -> Iterator[tuple[str, str, int]]:
        """(role, text, note) from the first turn to the last: the file read from its end."""
        at = self.end
        while at:
            self.file.seek(at - LENGTHS.size)
            role, text, note = LENGTHS.unpack(self.file.read(LENGTHS.size))
            at -= LENGTHS.size + role + text
            self.file.seek(at)
            data = self.file.read(role + text)
            yield data[:role].decode("utf-8", "surrogatepass"), data[role:].decode("utf-8", "surrogatepass"), note

    def repaired(self) -> Iterator[tuple[str, str | None, str]]:
        """(edit, role, text) in order; a deleted turn has no role."""
        state = 0
        for role, text, note in self._forwards():
            while (edit := EDITS[note >> 2 * state & 3]) == "I":
                yield "I", ROLES[TURN[state]], ""
                state = NEXT[state][TURN[state]]
            if edit == "D":
                yield edit, None, text
                continue
            role = role if edit == "K" else ROLES[TURN[state]]
            state = NEXT[state][role[:1]]
            yield edit, role, text
        while state not in ENDS:
            yield "I", ROLES[TURN[state]], ""
            state = NEXT[state][TURN[state]]

    def report(self) -> tuple:
        digest, audit, first = hashlib.sha256(), bytearray(), True
        for edit, role, text in self.repaired():
            audit += edit.encode()
            if role is not None:
                digest.update(("" if first else "\n").encode() + f"{role}:{text}".encode("utf-8", "surrogatepass"))
                first = False
        gaps = self.high - self.low + 1 - self.numbers if self.numbers else 0
        return (self.key, gaps, *self.faults.values(), self.illegal, self.costs[0], audit.decode(), digest.hexdigest())


def _streamed(columns: list[str], rows_of: Callable[[Conversation], Iterator[tuple]], at_once: int = 5000):
    """Runs sorted turns through conversations; ``rows_of`` gives a finished one's result."""

    def over(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, size, now = [], 0, None

        def finished() -> Iterator[pd.DataFrame]:
            nonlocal out, size
            if now:
                with now.file:
                    for row in rows_of(now):
                        out.append(row)
                        size += 100 + sum(len(x) for x in row if isinstance(x, str))
                        if len(out) >= at_once or size > IN_MEMORY:
                            yield pd.DataFrame(out, columns=columns)
                            out, size = [], 0

        for frame in frames:
            turns = [None if missing else int(t) for t, missing in zip(frame["turn"], frame["no_turn"])]
            for key, turn, role, text, fault in zip(frame["key"], turns, frame["role"], frame["text"], frame["fault"]):
                if now is None or key != now.key:
                    yield from finished()
                    now = Conversation(key)
                now.add(turn, role, text, fault)
        yield from finished()
        if out:
            yield pd.DataFrame(out, columns=columns)

    return over


def _ordered(turns: DataFrame, id_col: str) -> DataFrame:
    """All turns with their faults, each conversation in one partition with its last turn first."""
    text = lambda c: F.coalesce(F.col(c), F.lit(" "))
    dealt = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("key"), F.col("turn").cast("long").alias("turn"), text("role").alias("role"), text("text").alias("text")).repartition("key")
    # Partitions stay as they are: they already hold whole conversations.
    same = Window.partitionBy("key", "role", F.xxhash64(F.lit(1), "text"), F.xxhash64(F.lit(2), "text")).orderBy(F.col("turn").asc_nulls_first())
    return (dealt.withColumn("earlier", F.row_number().over(same) > 1)
            .select("key", F.coalesce("turn", F.lit(0)).alias("turn"), F.col("turn").isNull().alias("no_turn"), "role", "text",
                    fault_of(F.col("role"), F.col("text"), F.col("earlier")).alias("fault"))
            .sortWithinPartitions("key", "no_turn", F.desc("turn"), F.desc("role"), F.desc("text"),
                                  F.desc(F.col("fault").eqNullSafe(F.lit("duplicate")))))


def repair_reports(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: (id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256).

    ``turns`` has the columns turn, role and text. Turns without a number come first; turns with the same number are
    taken in the order of role and text. A NULL role or text counts as one space. Rows without an id are left out,
    an empty table gives an empty result, and other columns are not read.

    ``gaps``: numbers missing between the first and the last turn. ``blank``, ``duplicate``, ``truncated``: turns by their
    first fault. ``illegal``: neighbours that don't follow each other in a conversation in order. ``audit``: the
    cheapest edits' initials (Delete, Insert, Keep, Rerole), of equally cheap ones the first by letter.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = f"{id_col} {turns.schema[id_col].dataType.simpleString()}, {', '.join(n + ' long' for n in names)}, audit string, repaired_sha256 string"
    return _ordered(turns, id_col).mapInPandas(
        _streamed([id_col, *names, "audit", "repaired_sha256"], lambda c: iter([c.report()])), schema)


def repaired_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The turns of all repaired conversations: (id, turn, edit, role, text), numbered from 0. Inserted turns have an
    empty text. Input is read as in ``repair_reports``."""
    def rows(c: Conversation) -> Iterator[tuple]:
        left = (r for r in c.repaired() if r[1] is not None)
        return ((c.key, n, *r) for n, r in enumerate(left))

    schema = f"{id_col} {turns.schema[id_col].dataType.simpleString()}, turn long, edit string, role string, text string"
    return _ordered(turns, id_col).mapInPandas(_streamed([id_col, "turn", "edit", "role", "text"], rows), schema)
