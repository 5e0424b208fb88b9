"""Repair of conversations: the cheapest edits that give each one a sound order of speakers.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
Turns can be kept, dropped, given to the other speaker, or put in with empty text, each at a cost. Dynamic
programming over the four places in that pattern finds the cheapest edits, for conversations of any length:

1. Turns are dealt to tasks by conversation and sorted backwards. ``decisions`` reads them batch by batch and
   carries the least cost from each place to the end. It spills one byte per turn with that turn: the best edit
   for each place. Nothing else is kept of a conversation, however long.
2. The same turns are sorted forwards. ``edits`` starts at the front and follows the spilled bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from io import StringIO

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANK = r"^[\x20\x09-\x0D]*\z"
UNFINISHED = r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*\z"

DELETE, INSERT, KEEP, REROLE = range(4)
EDITS = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
#: A turn that stops mid-sentence costs this much more wherever it stays.
UNFINISHED_COST = 5

#: Places in the pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
SPEAKERS = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
#: The place that a user or assistant turn leads to from each place.
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Cost from each place to the end when no turn is left: a lone system or user turn needs an answer.
AT_END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)


@cache
def best_edits(speaker: str, fault: str, after: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """The best edit of a turn for each place before it, and the cost from there to the end.

    ``after`` holds the costs behind the turn. Of equally cheap edits the first of ``EDITS`` is best. Edits take
    two bits a place. Costs are returned less their minimum, so that few different ones occur.
    """
    extra = UNFINISHED_COST if fault == "truncated" else 0
    options: list[dict[int, int]] = []
    for place in range(4):
        found = {DELETE: COSTS[DELETE] + after[place]}
        if fault not in ("blank", "duplicate"):
            found[REROLE] = COSTS[REROLE] + extra + after[NEXT[place]]
            kept = {"s": SYSTEM if place == EMPTY else None, "u": USER, "a": ASSISTANT}.get(speaker)
            if kept == SYSTEM or kept == NEXT[place]:
                found[KEEP] = COSTS[KEEP] + extra + after[kept]
        options.append(found)
    least = [min(found.values()) for found in options]
    for _ in range(3):
        for place in range(4):
            options[place][INSERT] = COSTS[INSERT] + least[NEXT[place]]
            least[place] = min(options[place].values())
    edits = sum(min(e for e in found if found[e] == cost) << 2 * place for place, (found, cost) in enumerate(zip(options, least)))
    return edits, tuple(cost - min(least) for cost in least)


def decisions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turns in backward order with ``best``, the best edit for each place, carried across batches."""
    conversation, costs = None, AT_END
    for batch in batches:
        best = []
        for key, speaker, fault in zip(batch["conversation"], batch["speaker"], batch["fault"]):
            if key != conversation:
                conversation, costs = key, AT_END
            edits, costs = best_edits(speaker, fault, costs)
            best.append(edits)
        yield batch.assign(best=best)


def edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turns in forward order with their edits carried out, and the turns put in between."""
    conversation, place = None, EMPTY

    def closing() -> Iterator[tuple]:
        at = place
        while conversation is not None and at in (SYSTEM, USER):
            at = NEXT[at]
            yield conversation, None, None, None, "I", SPEAKERS[at], ""

    for batch in batches:
        out: list[tuple] = []
        for key, turn, role, text, speaker, fault, best in batch[COLUMNS].itertuples(index=False, name=None):
            if key != conversation:
                out.extend(closing())
                conversation, place = key, EMPTY
            while (edit := best >> 2 * place & 3) == INSERT:
                place = NEXT[place]
                out.append((key, None, None, None, "I", SPEAKERS[place], ""))
            if edit == DELETE:
                out.append((key, turn, speaker, fault, "D", None, None))
                continue
            place = SYSTEM if edit == KEEP and speaker == "s" else NEXT[place]
            out.append((key, turn, speaker, fault, EDITS[edit], role if edit == KEEP else SPEAKERS[place], text))
        yield pd.DataFrame(out, columns=REPAIRED)
    yield pd.DataFrame(list(closing()), columns=REPAIRED)


COLUMNS = ["conversation", "turn", "role", "text", "speaker", "fault", "best"]
REPAIRED = ["conversation", "turn", "speaker", "fault", "edit", "role", "text"]
ORDER = ["turn", "role", "text", "copy"]


def faulty(role: Column, text: Column, copy: Column) -> Column:
    """The first fault of a turn: blank, duplicate (said before by the same role), truncated, or an empty string."""
    return (
        F.when(text.rlike(BLANK), "blank").when(copy > 1, "duplicate").when(text.rlike(UNFINISHED), "truncated").otherwise("")
    )


def repaired_turns(
    turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Every conversation as a list of edits, one row each.

    Returns ``conversation``, ``turn`` (null for a turn put in), ``speaker`` (the original role's first letter),
    ``fault``, ``edit`` (K kept, R given to the other speaker, D dropped, I put in), and the repaired ``role`` and
    ``text`` (null where dropped). Rows of a conversation lie in one partition, together and in order; jobs that
    read them with ``mapInPandas`` may rely on that, while a shuffle or sort loses the place of turns put in.

    Turns are taken in order, null first; those of the same number by role and text. Null roles and texts are
    read as empty. Null conversations are one conversation. An empty table gives an empty result.
    """
    number, same = dict(turns.dtypes)[turn], dict(turns.dtypes)[conversation]
    # Numbers travel as text: pandas would turn those beside a null into inexact ones.
    rows = turns.select(
        F.coalesce(turns[f"`{conversation}`"].cast("string"), F.lit("\0")).alias("conversation"),
        turns[f"`{turn}`"].alias("turn"),
        F.coalesce(turns[f"`{role}`"], F.lit("")).alias("role"),
        F.coalesce(turns[f"`{text}`"], F.lit("")).alias("text"),
    ).repartition("conversation")
    said = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    judged = rows.withColumn("copy", F.row_number().over(said)).select(
        "*", F.substring("role", 1, 1).alias("speaker"), faulty(F.col("role"), F.col("text"), F.col("copy")).alias("fault")
    )
    carried = "conversation string, turn string, role string, text string, copy int, speaker string, fault string"
    backwards = judged.sortWithinPartitions("conversation", *[F.col(c).desc_nulls_last() for c in ORDER])
    decided = backwards.withColumn("turn", F.col("turn").cast("string")).mapInPandas(decisions, f"{carried}, best int")
    forwards = (
        decided.withColumn("turn", F.col("turn").cast(number))
        .repartition("conversation")
        .sortWithinPartitions("conversation", *[F.col(c).asc_nulls_first() for c in ORDER])
        .withColumn("turn", F.col("turn").cast("string"))
    )
    schema = ", ".join(f"{c} string" for c in REPAIRED)
    whose = F.when(F.col("conversation") != "\0", F.col("conversation")).cast(same)
    return forwards.mapInPandas(edits, schema).select(
        whose.alias("conversation"), F.col("turn").cast(number).alias("turn"), *REPAIRED[2:]
    )


class Report:
    """What was wrong with one conversation and what its repair took, gathered turn by turn."""

    def __init__(self, conversation: str):
        self.conversation = conversation
        self.first = self.last = self.speaker = None
        self.numbers = self.illegal = self.cost = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
        self.audit, self.digest, self.joint = StringIO(), hashlib.sha256(), ""

    def add(self, turn: str | None, speaker: str, fault: str, edit: str, role: str, text: str) -> None:
        self.audit.write(edit)
        self.cost += COSTS[EDITS.index(edit)] + (UNFINISHED_COST if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            self.digest.update(f"{self.joint}{role}:{text}".encode())
            self.joint = "\n"
        if edit == "I":
            return
        self.faults[fault] += 1
        self.illegal += self.speaker is not None and self.speaker + speaker not in ("su", "ua", "au")
        self.speaker = speaker
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbers = self.first or turn, turn, self.numbers + 1

    def row(self) -> tuple:
        gaps = int(self.last) - int(self.first) + 1 - self.numbers if self.numbers else 0
        counts = [self.faults[f] for f in ("blank", "duplicate", "truncated")]
        return self.conversation, gaps, *counts, self.illegal, self.cost, self.audit.getvalue(), self.digest.hexdigest()


REPORTED = ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def reports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation from its repaired turns, carried across batches."""
    current = None
    for batch in batches:
        done = []
        for key, *turn in batch[REPAIRED].itertuples(index=False, name=None):
            if current is None or key != current.conversation:
                if current is not None:
                    done.append(current.row())
                current = Report(key)
            current.add(*turn)
        yield pd.DataFrame(done, columns=REPORTED)
    yield pd.DataFrame([current.row()] if current else [], columns=REPORTED)


def repair_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repaired_turns`, read in the order in which that gives them.

    ``gaps`` counts the turn numbers missing between the first and the last; ``blank``, ``duplicate`` and
    ``truncated`` count faults; ``illegal`` counts neighbours of which neither answers the other. ``audit`` lists the
    edits, ``cost`` is their sum, and ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    """
    same = dict(repaired.dtypes)["conversation"]
    whose = F.coalesce(F.col("conversation").cast("string"), F.lit("\0")).alias("conversation")
    rows = repaired.select(whose, F.col("turn").cast("string").alias("turn"), *REPAIRED[2:])
    numbers = ", ".join(f"{c} long" for c in REPORTED[1:7])
    found = rows.mapInPandas(reports, f"conversation string, {numbers}, audit string, repaired_sha256 string")
    return found.select(F.when(F.col("conversation") != "\0", F.col("conversation")).cast(same).alias("conversation"), *REPORTED[1:])
