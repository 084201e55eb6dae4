"""Repair of conversations that have lost the alternation of user and assistant.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Each turn is kept (K, free), given to the other
speaker (R, 3) or deleted (D, 4), and empty turns can be inserted (I, 3). Blank
and repeated turns must go; keeping a truncated one costs 3 more. Of the cheapest
repairs the one whose edits spell the smallest string is taken.

Turns are read in order, with the best repair so far for each way it may end.
Repairs share their earlier edits as linked nodes. A node knows its ancestors 1,
2, 4, ... edits back and a rolling hash of its edits, so equally cheap repairs are
compared by searching for the first edit in which they differ; what the hashes
call equal is then verified. As soon as all repairs that can still win share
their first edits, those are final: the turns leave the task, so its memory
doesn't grow with a conversation's length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import use_small_batches

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
# A repair this much dearer than another never wins: two insertions and a deletion put any repair in the other's place.
_HOPELESS = 2 * COST[INSERT] + COST[DELETE]
_WHITE = " \t\n\x0b\f\r"
_BASE, _MODULUS = 1_000_003, (1 << 61) - 1

# How a repair may end so far: without turns, or after a turn of the system, a user or an assistant.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_KEPT = {
    (_NOTHING, "s"): _SYSTEM, (_NOTHING, "u"): _USER, (_SYSTEM, "u"): _USER, (_ASSISTANT, "u"): _USER, (_USER, "a"): _ASSISTANT,
}
_SPOKEN = (_USER, _USER, _ASSISTANT, _USER)  # the turn that must come next


class Edits:
    """A string of edits: its last edit, and the strings 1, 2, 4, ... edits shorter."""

    __slots__ = ("edit", "length", "digest", "back")

    def __init__(self, edit: str = "", length: int = 0, digest: int = 0, back: tuple[Edits, ...] = ()):
        self.edit, self.length, self.digest, self.back = edit, length, digest, back

    def then(self, edit: str) -> Edits:
        back, k = [self], 0
        while k < len(back[k].back):
            back.append(back[k].back[k])
            k += 1
        return Edits(edit, self.length + 1, (self.digest * _BASE + ord(edit)) % _MODULUS, tuple(back))

    def first(self, length: int) -> Edits:
        """The string's first `length` edits."""
        node = self
        while node.length > length:
            node = node.back[(node.length - length).bit_length() - 1]
        return node

    def since(self, start: Edits) -> str:
        """The edits after those of `start`, a string that this one continues."""
        node, found = self, []
        while node is not start:
            found.append(node.edit)
            node = node.back[0]
        return "".join(reversed(found))


def _apart(a: Edits, b: Edits) -> tuple[Edits, Edits]:
    """The shortest beginnings of equal length that differ by their hashes, or the longest if none do."""
    length = min(a.length, b.length)
    a, b = a.first(length), b.first(length)
    if a.digest != b.digest:
        for k in reversed(range(len(a.back))):
            if k < len(a.back) and a.back[k].digest != b.back[k].digest:
                a, b = a.back[k], b.back[k]
    return a, b


def _agree(a: Edits, b: Edits) -> bool:
    """Whether two strings of equal length are equal, up to the node from which both continue."""
    while a is not b:
        if a.edit != b.edit:
            return False
        a, b = a.back[0], b.back[0]
    return True


def before(a: Edits, b: Edits) -> bool:
    """Whether string a sorts before string b."""
    x, y = _apart(a, b)
    if x.digest == y.digest and _agree(x, y):
        return a.length < b.length
    if x.digest != y.digest and _agree(x.back[0], y.back[0]):
        return x.edit < y.edit
    root = a.first(0)  # different strings with one hash
    return a.since(root) < b.since(root)


def _shared(a: Edits, b: Edits) -> Edits:
    """The last node that both strings continue."""
    length = min(a.length, b.length)
    a, b = a.first(length), b.first(length)
    if a is not b:
        for k in reversed(range(len(a.back))):
            if k < len(a.back) and a.back[k] is not b.back[k]:
                a, b = a.back[k], b.back[k]
        a = a.back[0]
    return a


class Repairs:
    """The best repair of the turns so far for each way it may end: (cost, edits)."""

    def __init__(self):
        self.start = Edits()
        self.best: list[tuple[int, Edits] | None] = [(0, self.start), None, None, None]
        self._insert()

    def _offer(self, end: int, cost: int, edits: Edits, edit: str) -> None:
        known = self.best[end]
        if known is None or cost < known[0]:
            self.best[end] = cost, edits.then(edit)
        elif cost == known[0] and before(new := edits.then(edit), known[1]):
            self.best[end] = cost, new

    def _insert(self) -> None:
        for ends in (_NOTHING, _SYSTEM, _ASSISTANT), (_USER,):
            for end in ends:
                if self.best[end]:
                    cost, edits = self.best[end]
                    self._offer(_SPOKEN[end], cost + COST[INSERT], edits, INSERT)

    def add(self, initial: str, fault: str | None) -> None:
        """Go on with a turn, given by its role's first letter and its fault."""
        known, self.best = self.best, [None] * 4
        least = min(cost for cost, _ in filter(None, known))
        more = TRUNCATED_COST if fault == "truncated" else 0
        for end, repair in enumerate(known):
            if repair is None or repair[0] > least + _HOPELESS:
                continue
            cost, edits = repair
            self._offer(end, cost + COST[DELETE], edits, DELETE)
            if fault in (None, "truncated"):
                if (end, initial) in _KEPT:
                    self._offer(_KEPT[end, initial], cost + COST[KEEP] + more, edits, KEEP)
                self._offer(_SPOKEN[end], cost + COST[REROLE] + more, edits, REROLE)
        self._insert()

    def settled(self) -> str:
        """The edits that all repairs share and that weren't returned before."""
        repairs = [repair for repair in self.best if repair]
        shared = repairs[0][1]
        for _, edits in repairs[1:]:
            shared = _shared(shared, edits)
        found = shared.since(self.start)
        # The rest is linked anew from here, so that what is settled can be forgotten.
        self.start = Edits()
        linked = {shared: self.start}
        for end, repair in enumerate(self.best):
            if repair:
                path = [repair[1]]
                while path[-1] not in linked:
                    path.append(path[-1].back[0])
                for node in reversed(path[:-1]):
                    linked[node] = linked[node.back[0]].then(node.edit)
                self.best[end] = repair[0], linked[repair[1]]
        return found

    def finish(self) -> str:
        """The rest of the cheapest repair's edits."""
        nothing, whole = self.best[_NOTHING], self.best[_ASSISTANT]
        if nothing and (not whole or nothing[0] < whole[0] or (nothing[0] == whole[0] and before(nothing[1], whole[1]))):
            whole = nothing
        return whole[1].since(self.start)


class _Log:
    """Edits with the turns they apply to, gathered into a batch."""

    def __init__(self):
        self.at: list[int | None] = []
        self.columns: dict[str, list] = {"key": [], "place": [], "edit": [], "role": []}

    def batch(self, turns: pa.Table, key_type: pa.DataType) -> pa.RecordBatch:
        at = pa.array(self.at, pa.int64())
        taken = {name: turns[name].take(at) for name in ("fault", "turn", "role", "text")}
        taken = {name: c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for name, c in taken.items()}
        role = pa.array(self.columns["role"], pa.string())
        text = pa.array([at is None for at in self.at], pa.bool_())
        columns = {
            "key": pa.array(self.columns["key"], key_type),
            "place": pa.array(self.columns["place"], pa.int64()),
            "edit": pa.array(self.columns["edit"], pa.string()),
            "fault": taken["fault"],
            "turn": taken["turn"],
            "old_role": taken["role"],
            "role": pc.coalesce(role, taken["role"]),
            "text": pc.if_else(text, "", taken["text"]),
        }
        return pa.RecordBatch.from_pydict(columns)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of conversations whose turns arrive in order, one conversation after the other."""
    held: pa.Table | None = None  # turns of the last conversation whose edits aren't settled
    key, repairs, speaker, place = None, None, _USER, 0

    def write(edits: str) -> None:
        nonlocal at, speaker, place
        for edit in edits:
            role = None
            if edit in (REROLE, INSERT):
                role, speaker = ("user", _ASSISTANT) if speaker == _USER else ("assistant", _USER)
            elif edit == KEEP:
                speaker = _ASSISTANT if initials[at] == "u" else _USER
            log.at.append(None if edit == INSERT else at)
            at += edit != INSERT
            for column, value in zip(log.columns.values(), (key, place, edit, role)):
                column.append(value)
            place += 1

    for batch in batches:
        known = held.num_rows if held else 0
        turns = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])])
        keys, initials, faults = (turns[name].to_pylist() for name in ("key", "initial", "fault"))
        log, at = _Log(), 0
        for i in range(known, len(keys)):
            if repairs is None or keys[i] != key:
                if repairs:
                    write(repairs.finish())
                key, repairs, speaker, place = keys[i], Repairs(), _USER, 0
            repairs.add(initials[i], faults[i])
        if repairs:
            write(repairs.settled())
        yield log.batch(turns, batch.schema.field("key").type)
        held = turns.slice(at)
    if repairs:
        keys, initials, _ = (held[name].to_pylist() for name in ("key", "initial", "fault"))
        log, at = _Log(), 0
        write(repairs.finish())
        yield log.batch(held, held.schema.field("key").type)


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its edits in order."""
    done: list[dict] = []
    now, least, most, old, digest = None, None, None, "", None

    def close() -> None:
        if now:
            now["gaps"] = most - least + 1 - now["gaps"] if most is not None else 0
            done.append(now | {"audit": "".join(now["audit"]), "repaired_sha256": digest.hexdigest()})

    for batch in batches:
        for row in batch.to_pylist():
            if row["place"] == 0:
                close()
                now = {"key": row["key"], "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": []}
                least, most, old, digest = None, None, None, hashlib.sha256()
                kept = False
            now["audit"].append(row["edit"])
            now["cost"] += COST[row["edit"]]
            if row["fault"]:
                now[row["fault"]] += 1
                if row["fault"] == "truncated" and row["edit"] != DELETE:
                    now["cost"] += TRUNCATED_COST
            if row["edit"] != INSERT:
                initial = (row["old_role"] or " ")[:1]
                now["illegal"] += old is not None and old + initial not in ("su", "ua", "au")
                old = initial
                if row["turn"] is not None and row["turn"] != most:
                    least, most = row["turn"] if least is None else least, row["turn"]
                    now["gaps"] += 1  # turns arrive in order: so many different ones
            if row["edit"] != DELETE:
                digest.update(f"{chr(10) if kept else ''}{row['role']}:{row['text']}".encode())
                kept = True
        yield from pa.Table.from_pylist(done, _SUMMARY).to_batches()
        done.clear()
    close()
    yield from pa.Table.from_pylist(done, _SUMMARY).to_batches()


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_SUMMARY = pa.schema(
    [("key", pa.int64()), *((name, pa.int64()) for name in _COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def _faults(chats: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns in order within each conversation, with their first fault."""
    last: Column = F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1))
    earlier = Window.partitionBy("key", "role", "text").orderBy(F.asc_nulls_first("turn"))
    return (
        chats.select(
            F.col(key).cast("bigint").alias("key"), F.col(turn).cast("bigint").alias("turn"),
            F.col(role).alias("role"), F.col(text).alias("text"),
        )
        .repartition("key")
        .withColumn("copy", F.row_number().over(earlier))
        .select(
            "key", "turn", "role", "text", F.left("role", F.lit(1)).alias("initial"),
            F.when(F.coalesce(last, F.lit("")) == "", "blank")
            .when(F.col("copy") > 1, "duplicate")
            .when(~last.isin(".", "!", "?"), "truncated")
            .alias("fault"),
        )
        .sortWithinPartitions("key", F.asc_nulls_first("turn"), "role", "text")
    )


def repair_conversations(
    chats: DataFrame, *, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Every edit of every conversation's repair, in order: deleted turns are listed too, so nothing is lost.

    Columns: `key`, `place` (the edit's number, from 0), `edit` (K, R, D or I),
    `fault` (blank, duplicate, truncated or null), `turn`, `old_role`, `role`, `text`.
    The repaired conversation is what isn't deleted.

    Turns are ordered by `turn` (nulls first), and of one number by role and text.
    A null or empty text is blank. A turn with the role and text of an earlier one
    is a duplicate, so of repeated rows one stays. A null or unknown role must
    change. Rows without a key form one conversation. Other columns are ignored.
    """
    use_small_batches(chats.sparkSession)
    columns = "key bigint, place bigint, edit string, fault string, turn bigint, old_role string, role string, text string"
    found = _faults(chats, key, turn, role, text).mapInArrow(_repair, columns)
    return found.withColumnRenamed("key", key)


def audit_conversations(chats: DataFrame, *, key: str = "conv_id", **columns: str) -> DataFrame:
    """One row per conversation: its faults, and the repair of `repair_conversations` in short.

    `gaps` counts missing turn numbers, `blank`, `duplicate` and `truncated` the
    turns by their first fault, and `illegal` neighbours that may not follow each
    other. `audit` spells the edits, `cost` is their sum, and `repaired_sha256`
    the digest of the repaired `role:text` lines.
    """
    use_small_batches(chats.sparkSession)
    names = {"turn": "turn", "role": "role", "text": "text"} | columns
    counts = ", ".join(f"{name} bigint" for name in _COUNTS)
    found = _faults(chats, key, **names).mapInArrow(
        lambda batches: _summary(_repair(batches)), f"key bigint, {counts}, audit string, repaired_sha256 string"
    )
    return found.withColumnRenamed("key", key)
