"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or holds user and assistant turns in alternation, user first and
assistant last, after at most one system turn. Turns can be kept, given another role or deleted,
and empty turns can be inserted. The cheapest way is the least path through a graph whose nodes
are (turns read, role of the last turn left) and whose edge weights are integers: the high digits
carry the cost, and one low digit for each turn, at that turn's place, stands for the letters of
the edits made there. The digits follow the order of the letters and no letters of one turn
begin those of another, so the least integer is also the first audit in text order.

Every ``WINDOW`` turns the low digits are put aside and give way to one digit that ranks the few
paths still open. So integers stay short, and time and memory follow the number of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: ASCII white space; other characters are visible.
SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
RETOLD, DELETED, INSERTED, UNFINISHED = 3, 4, 3, 3

#: Letters of the edits at one turn (D delete, I insert before it, K keep, R give another role)
#: in text order; the last stands for a turn inserted at the end.
LETTERS = ("", "D", "ID", "IK", "IR", "K", "R", "I")
BITS, WINDOW = 3, 64
PATHS = BITS * WINDOW
COST = PATHS + 2
AUDIT = (1 << COST) - 1

#: Role of the last turn left: none yet, system, user or assistant; and who speaks after it.
NONE, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
NEXT = {NONE: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = ("su", "ua", "au")


def edges(initial: str, fault: str | None) -> dict[str, list[tuple[str, int, int]]]:
    """For each node before a turn, the nodes after it with the cost and the digit of the way.

    More than one insertion before a turn never pays: two of them leave the order of roles as
    it was, and where they would complete a lone system turn, deleting that is cheaper.
    """
    found = {}
    for before in NEXT:
        ways = found[before] = []
        for inserted, now, price in (("", before, 0), ("I", NEXT[before], INSERTED)):
            ways.append((now, price + DELETED, LETTERS.index(inserted + "D")))
            if fault in ("blank", "duplicate"):
                continue
            price += UNFINISHED if fault == "truncated" else 0
            if initial == NEXT[now] or (initial == SYSTEM and now == NONE):
                ways.append((initial, price, LETTERS.index(inserted + "K")))
            ways.append((NEXT[now], price + RETOLD, LETTERS.index(inserted + "R")))
    return found


EDGES = {(i, f): edges(i, f) for i in (SYSTEM, USER, ASSISTANT, None) for f in (None, "blank", "duplicate", "truncated")}


class Repair:
    """The cheapest edits of one conversation, fed turn by turn."""

    def __init__(self) -> None:
        self.best, self.read, self.settled = {NONE: 0}, 0, []

    def take(self, initial: str, fault: str | None) -> None:
        if self.read == WINDOW:
            self.settle()
        self.read += 1
        place = BITS * (WINDOW - self.read)
        ways, best = EDGES[initial if initial in ROLES or initial == SYSTEM else None, fault], {}
        for before, so_far in self.best.items():
            for after, price, digit in ways[before]:
                weight = so_far + (price << COST) + (digit << place)
                if after not in best or weight < best[after]:
                    best[after] = weight
        self.best = best

    def settle(self) -> None:
        """Put the digits of the window aside and rank the open paths by their audits."""
        ranked = sorted(self.best, key=lambda node: self.best[node] & AUDIT)
        self.settled.append([self.best[node] & AUDIT for node in ranked])
        self.best = {node: (self.best[node] >> COST << COST) + (rank << PATHS) for rank, node in enumerate(ranked)}
        self.read = 0

    def result(self) -> tuple[int, str]:
        """Cost and audit of the cheapest repair."""
        if self.read == WINDOW:
            self.settle()
        last = BITS * (WINDOW - self.read - 1)
        ends = [self.best[node] for node in (NONE, ASSISTANT) if node in self.best]
        if USER in self.best:
            ends.append(self.best[USER] + (INSERTED << COST) + (LETTERS.index("I") << last))
        least = min(ends)
        told, digits = [], least & AUDIT
        for window in [*reversed(self.settled), None]:
            told.append("".join(LETTERS[digits >> place & 7] for place in range(PATHS - BITS, -1, -BITS)))
            if window:
                digits = window[digits >> PATHS]
        return least >> COST, "".join(reversed(told))


def _typed(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    return turns.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))


def plan_repairs(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Per conversation, its faults and the cheapest repair.

    Returns ``conversation``; ``gaps`` (turn numbers missing between the least and the greatest);
    turns that are ``blank``, a ``duplicate`` of an earlier one in role and text, or
    ``truncated`` (no sentence end), each counted by the first that applies; ``illegal`` pairs
    of neighbouring roles; the ``cost`` and the ``audit``, one letter an edit. Turns are taken by
    number, nulls first, then by role and text. Null roles and texts are empty; a null
    conversation is one like others. An empty table gives no rows. A conversation is planned in
    one task, from a few bytes a turn; its texts are sorted on disk where they exceed memory.
    """
    seen = F.rtrim("text", F.lit(SPACE))
    same = Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (F.when(seen == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.right(seen, F.lit(1)).isin(*SENTENCE_ENDS), "truncated"))
    marked = (_typed(turns, conversation, turn, role, text).repartition("conversation")
              .select("conversation", "turn", "role", "text", fault.alias("fault"))
              .sortWithinPartitions("conversation", F.asc_nulls_first("turn"), "role", "text")
              .select("conversation", "turn", F.left("role", F.lit(1)).alias("initial"), "fault"))
    kind = marked.schema["conversation"].dataType.simpleString()

    def closed(now, state: dict, repair: Repair) -> dict:
        cost, audit = repair.result()
        gaps = 0 if state["first"] is None else state["last"] - state["first"] + 1 - state["numbers"]
        return {"conversation": now, "gaps": gaps, **{f: state[f] for f in ("blank", "duplicate", "truncated", "illegal")},
                "cost": cost, "audit": audit}

    def planned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, repair, done = None, None, None, []
        for batch in batches:
            schema = pa.schema([batch.schema.field(0), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                                ("audit", pa.string())])
            for told, number, initial, wrong in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or told != now:
                    if state is not None:
                        done.append(closed(now, state, repair))
                    now, repair = told, Repair()
                    state = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "numbers"), 0) | {"first": None, "last": None, "role": None}
                if number is not None and number != state["last"]:
                    state["first"] = number if state["first"] is None else state["first"]
                    state["last"], state["numbers"] = number, state["numbers"] + 1
                if wrong:
                    state[wrong] += 1
                state["illegal"] += state["role"] is not None and state["role"] + initial not in LEGAL
                state["role"] = initial
                repair.take(initial, wrong)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if state is not None:
            yield pa.RecordBatch.from_pylist([closed(now, state, repair)], schema)

    return marked.mapInArrow(planned, f"conversation {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                      "cost long, audit string")


def repair_turns(turns: DataFrame, plans: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """The turns left after ``plans`` (from ``plan_repairs``) were carried out.

    Returns ``conversation``, ``place`` (from 0), ``role``, ``text`` and ``edit`` (K, R or I).
    Conversations come whole and in order within a partition. Each plan travels ahead of its
    turns, which stream by, so only one batch of texts is held.
    """
    typed = _typed(turns, conversation, turn, role, text).withColumn("plan", F.lit(None).cast("string"))
    ahead = plans.select("conversation", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"),
                         F.col("audit").alias("plan"))
    dealt = (typed.unionByName(ahead).repartition("conversation")
             .sortWithinPartitions("conversation", F.col("plan").isNull(), F.asc_nulls_first("turn"), "role", "text")
             .select("conversation", "role", "text", "plan"))
    kind = dealt.schema["conversation"].dataType.simpleString()

    def carried_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, at, last, place = "", 0, NONE, 0
        for batch in batches:
            out = []
            for told, who, said, audit in zip(*(c.to_pylist() for c in batch.columns)):
                if audit is not None:
                    plan, at, last, place = audit, 0, NONE, 0
                else:
                    while plan[at] == "I":
                        last, at = NEXT[last], at + 1
                        out.append((told, place, ROLES[last], "", "I"))
                        place += 1
                    edit, at = plan[at], at + 1
                    if edit != "D":
                        last = who[:1] if edit == "K" else NEXT[last]
                        out.append((told, place, who if edit == "K" else ROLES[last], said, edit))
                        place += 1
                if plan[at:] == "I":
                    last, at = NEXT[last], at + 1
                    out.append((told, place, ROLES[last], "", "I"))
                    place += 1
            columns = zip(*out) if out else [[]] * 5
            types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conversation", "place", "role", "text", "edit"])

    return dealt.mapInArrow(carried_out, f"conversation {kind}, place long, role string, text string, edit string")


def turn_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text``, joined by line feeds.

    Takes the rows of ``repair_turns`` as they come, so nothing is shuffled again.
    """
    kind = repaired.schema["conversation"].dataType.simpleString()

    def digested(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done, names = [], pa.schema([batch.schema.field(0), ("sha256", pa.string())])
            for told, place, who, said in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if digest:
                        done.append((now, digest.hexdigest()))
                    now, digest = told, hashlib.sha256()
                digest.update(f"{'' if place == 0 else chr(10)}{who}:{said}".encode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], names.field(k).type) for k in (0, 1)], schema=names)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([x], names.field(k).type) for k, x in enumerate((now, digest.hexdigest()))], schema=names)

    return repaired.select("conversation", "place", "role", "text").mapInArrow(digested, f"conversation {kind}, sha256 string")
