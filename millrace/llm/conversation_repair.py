"""Repairing the structure of conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of user and
assistant. Each turn is kept, given another role or deleted, and empty turns may be
inserted; every edit has a price. All ways to edit a conversation form a lattice: how
many turns are done, and what may come next. A search from both ends finds the least
price; it goes on until every way of that price is known, and takes the one whose list
of edits comes first in ASCII order.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.work import saved

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
WHITE = " \t\n\x0b\x0c\r"

# Where a conversation stands: nothing yet, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The place that one more user or assistant turn leads to; only one of the two may follow.
FORWARD = (USER, USER, ASSISTANT, USER)
BACK = ((), (), (START, SYSTEM, ASSISTANT), (USER,))
ENDS = (START, ASSISTANT)


def _step(codes: str, i: int, place: int, after: int) -> list[tuple[int, str]]:
    """Price and name of the edits of turn ``i`` that lead from ``place`` to ``after``."""
    code = codes[i]
    found = [(DELETE, "D")] if place == after else []
    if code != "-":
        more = TRUNCATED if code.isupper() or code == "!" else 0
        role = code.lower()
        if after == FORWARD[place]:
            found.append((REROLE + more, "R"))
            if role == ("u" if after == USER else "a"):
                found.append((more, "K"))
        elif after == SYSTEM and place == START and role == "s":
            found.append((more, "K"))
    return found


def _next(codes: str, node: int) -> Iterator[tuple[int, int, str]]:
    """The edits possible at a node: price, node reached, name."""
    i, place = divmod(node, 4)
    yield INSERT, 4 * i + FORWARD[place], "I"
    if i < len(codes):
        for after in {place, FORWARD[place], SYSTEM} if place == START else {place, FORWARD[place]}:
            for price, name in _step(codes, i, place, after):
                yield price, node - place + 4 + after, name


def _previous(codes: str, node: int) -> Iterator[tuple[int, int, str]]:
    """The edits that lead to a node: price, node left, name."""
    i, after = divmod(node, 4)
    for place in BACK[after]:
        yield INSERT, 4 * i + place, "I"
    if i:
        for place in {after, *BACK[after], START} if after == SYSTEM else {after, *BACK[after]}:
            for price, name in _step(codes, i - 1, place, after):
                yield price, node - after - 4 + place, name


def cheapest(codes: str) -> tuple[int, str]:
    """The least price of edits that make a conversation sound, and their initials.

    ``codes`` has a character for each turn: ``s``, ``u`` or ``a`` for its role, ``?`` for
    another; upper case (``!``) if it is truncated; ``-`` if it must go.
    """
    last = 4 * len(codes)
    price = ({START: 0}, {last + p: 0 for p in ENDS})
    heaps = ([(0, START)], [(0, last + p) for p in ENDS])
    done: tuple[set[int], set[int]] = (set(), set())
    best = 0 if last == START else float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(len(done[1]) < len(done[0]))  # the two searches take turns
        own, other = price[side], price[1 - side]
        paid, node = heappop(heaps[side])
        if node in done[side]:
            continue
        done[side].add(node)
        for more, reached, _ in (_previous if side else _next)(codes, node):
            if paid + more < own.get(reached, float("inf")):
                own[reached] = paid + more
                heappush(heaps[side], (paid + more, reached))
                best = min(best, paid + more + other.get(reached, float("inf")))

    # Every node on a cheapest way is done from one side at least. Those done from the start
    # lead on to one if they reach a crossing at no extra price.
    def ahead(node: int, paid: int) -> bool:
        return node in done[1] and paid + price[1][node] == best

    sound = {v for v in done[0] if ahead(v, price[0][v]) or any(ahead(w, price[0][v] + more) for more, w, _ in _next(codes, v))}
    open_ = list(sound)
    while open_:
        node = open_.pop()
        for more, before, _ in _previous(codes, node):
            if before in done[0] and before not in sound and price[0][before] + more == price[0][node]:
                sound.add(before)
                open_.append(before)
    node, paid, audit = START, 0, []
    while not (paid == best and node - last in ENDS):
        name, more, node = min((name, more, w) for more, w, name in _next(codes, node)
                               if ahead(w, paid + more) or w in sound and price[0][w] == paid + more)
        paid += more
        audit.append(name)
    return best, "".join(audit)


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Codes of conversations to their price, edits and the turns that these leave."""
    line = pa.struct([("at", pa.int32()), ("new_role", pa.string())])
    known: dict[str, tuple] = {}
    for b in batches:
        found = []
        for codes in b.column(1).to_pylist():
            if codes not in known:
                price, audit = cheapest(codes)
                turn, next_role, lines = 0, "user", []
                for name in audit:
                    turn += name != "I"
                    if name == "D":
                        continue
                    lines.append({"at": None if name == "I" else turn, "new_role": None if name == "K" else next_role})
                    # After a system turn, and after an assistant's, a user's is due.
                    kept = codes[turn - 1].lower() if name == "K" else next_role[0]
                    next_role = "assistant" if kept == "u" else "user"
                if len(known) > 10_000 or len(codes) > 1000:
                    known.clear()
                known[codes] = price, audit, lines
            found.append(known[codes])
        price, audit, lines = zip(*found) if found else ((), (), ())
        yield pa.record_batch([b.column(0), pa.array(price, pa.int64()), pa.array(audit, pa.string()), pa.array(lines, pa.list_(line))],
                              names=["conv_id", "cost", "audit", "lines"])


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and its cheapest repair, and the repaired turns.

    ``turns`` has ``conv_id, turn, role, text``; a conversation is its turns by ``turn``, null
    first, equal ones by role and text. A null role or text is empty; rows without a
    ``conv_id`` are ignored, and so are other columns.

    The first table has a row for each conversation: ``gaps`` (numbers missing between its
    turns), ``blank``, ``duplicate`` and ``truncated`` turns (each turn counts for its first
    fault), ``illegal`` (neighbours whose roles may not follow each other), ``cost`` and
    ``audit`` (initials of keep, rerole, delete and insert). The second has the turns that
    the edits leave: ``conv_id, position, role, text``.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    again = Window.partitionBy("conv_id", "role", "text").orderBy("at")
    initial = F.left("role", F.lit(1))
    rows = (
        turns.where("conv_id IS NOT NULL")
        .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .select("*", F.row_number().over(order).alias("at"), F.lag(initial).over(order).alias("before"))
        .withColumn("end", F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1)))
        .withColumn("fault", F.when(F.col("end") == "", "blank").when(F.row_number().over(again) > 1, "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated"))
    )
    code = F.when(initial.isin("s", "u", "a"), initial).otherwise("?")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.translate(F.upper(code), "?", "!")).otherwise(code)
    legal = F.concat("before", initial).isin("su", "ua", "au")
    rows = saved(rows.select("conv_id", "turn", "role", "text", "at", "fault", code.alias("code"), (F.col("before").isNotNull() & ~legal).alias("illegal")), "turns")

    # One character for each turn is all that the search needs.
    faults = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")], F.count_if("illegal").alias("illegal"))
    codes = rows.groupBy("conv_id").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "code"))), lambda t: t["code"]), "").alias("codes"))
    edits = saved(codes.mapInArrow(_edit, "conv_id long, cost long, audit string, lines array<struct<at: int, new_role: string>>"), "edits")

    lines = edits.select("conv_id", F.posexplode("lines").alias("position", "line")).select("conv_id", "position", "line.*")
    kept = lines.where("at IS NOT NULL").join(rows.select("conv_id", "at", "role", "text"), ["conv_id", "at"])
    repaired = kept.select("conv_id", "position", F.coalesce("new_role", "role").alias("role"), "text").union(
        lines.where("at IS NULL").select("conv_id", "position", F.col("new_role"), F.lit("")))
    return faults.join(edits.drop("lines"), "conv_id"), repaired
