"""Repairs the structure of conversations with the cheapest edits.

A valid conversation is an optional system turn, then user and assistant in turn
until an assistant has the last word. The edits form a lattice: so many turns
read, and the role that spoke last. Two searches, one from the start and one from
the end, meet in it; of all cheapest paths through their crossings, the one whose
edits read least in ASCII order counts."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import written

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What it costs to leave a truncated text in.
TRUNCATED = 3
SPACES = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}

#: Who spoke last: nobody, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
SPEAKER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: From whom an edit or a kept turn may lead to a speaker.
FROM = {SYSTEM: (START,), USER: (START, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}

Edge = tuple[int, int, str]  # node, cost, edit


def due(last: int) -> int:
    """Who speaks next, the optional system turn aside."""
    return ASSISTANT if last == USER else USER


class Lattice:
    """Edits of a conversation that is given as one character for each turn: the role's initial
    (``x`` if it has no place in a valid conversation), in upper case if the text is truncated,
    or ``-`` for a turn that must go. A node is 4 * turns read + who spoke last."""

    def __init__(self, turns: str):
        self.turns, self.ends = turns, (4 * len(turns) + START, 4 * len(turns) + ASSISTANT)

    def ahead(self, node: int) -> Iterator[Edge]:
        read, last = divmod(node, 4)
        yield node - last + due(last), COST[INSERT], INSERT
        if read == len(self.turns):
            return
        turn = self.turns[read]
        yield node + 4, COST[DELETE], DELETE
        if turn != "-":
            more = TRUNCATED if turn.isupper() else 0
            yield node - last + 4 + due(last), COST[REROLE] + more, REROLE
            speaker = SPEAKER.get(turn.lower())
            if speaker and last in FROM[speaker]:
                yield node - last + 4 + speaker, COST[KEEP] + more, KEEP

    def behind(self, node: int) -> Iterator[Edge]:
        """The edges of ``ahead`` that end in a node, by where they begin."""
        read, now = divmod(node, 4)
        before = FROM[now] if now in (USER, ASSISTANT) else ()
        for last in before:
            yield 4 * read + last, COST[INSERT], INSERT
        if not read:
            return
        turn = self.turns[read - 1]
        yield node - 4, COST[DELETE], DELETE
        if turn != "-":
            more = TRUNCATED if turn.isupper() else 0
            for last in before:
                yield 4 * read - 4 + last, COST[REROLE] + more, REROLE
            if now and SPEAKER.get(turn.lower()) == now:
                for last in FROM[now]:
                    yield 4 * read - 4 + last, COST[KEEP] + more, KEEP


def _linked(found: Iterable[int], edges: Callable[[int], Iterator[Edge]], cost: dict[int, int]) -> set[int]:
    """All nodes on the cheapest ways that one of the two searches has to the nodes found."""
    seen = set(found)
    todo = list(seen)
    while todo:
        node = todo.pop()
        for other, paid, _ in edges(node):
            if other not in seen and other in cost and cost[other] + paid == cost[node]:
                seen.add(other)
                todo.append(other)
    return seen


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits that make a conversation valid. Time and memory grow with its turns."""
    lattice = Lattice(turns)
    costs = [{0: 0}, dict.fromkeys(lattice.ends, 0)]
    heaps = [[(0, node) for node in cost] for cost in costs]
    settled: list[set[int]] = [set(), set()]
    edges = [lattice.ahead, lattice.behind]
    best = min((0 for end in lattice.ends if end == 0), default=4 * len(turns) + 1)
    # A path as cheap as the best is still open while both heaps' least costs don't exceed it together.
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        paid, node = heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side].add(node)
        own, other = costs[side], costs[1 - side]
        for reached, more, _ in edges[side](node):
            if paid + more < own.get(reached, best + 1):
                own[reached] = paid + more
                heappush(heaps[side], (paid + more, reached))
                if reached in other:
                    best = min(best, paid + more + other[reached])
    there, back = costs
    crossings = [node for node in there if node in back and there[node] + back[node] == best]
    first, second = _linked(crossings, lattice.behind, there), _linked(crossings, lattice.ahead, back)

    edits, at = [], {0}
    while not any(end in at for end in lattice.ends):
        steps: dict[str, set[int]] = {}
        for node in at:
            for reached, paid, edit in lattice.ahead(node):
                if (node in first and reached in first and there[node] + paid == there[reached]
                        or node in second and reached in second and back[reached] + paid == back[node]):
                    steps.setdefault(edit, set()).add(reached)
        least = min(steps)
        edits.append(least)
        at = steps[least]
    return best, "".join(edits)


#: Short conversations have few shapes.
_known = lru_cache(maxsize=100_000)(cheapest_edits)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


PLAN = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _planned(conv_id: int | None, turns: Iterable[tuple]) -> tuple:
    """One row of ``PLAN``. Of each turn only a character and a digest are held."""
    shape, seen, numbers = [], set(), []
    faults, illegal, before = {"blank": 0, "duplicate": 0, "truncated": 0}, 0, None
    least = most = latest = None
    distinct = 0
    for _, turn, role, text in turns:
        if turn is not None:
            least, most = turn if least is None else least, turn
            distinct += turn != latest
            latest = turn
        said, initial = text.rstrip(SPACES), role[:1]
        if before is not None:
            illegal += before + initial not in ("su", "ua", "au")
        before = initial
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = "blank" if not said else "duplicate" if key in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add(key)
        if fault:
            faults[fault] += 1
        kind = initial if initial in SPEAKER else "x"
        shape.append("-" if fault in ("blank", "duplicate") else kind.upper() if fault else kind)
    cost, audit = (_known if len(shape) <= 32 else cheapest_edits)("".join(shape))
    gaps = 0 if least is None else most - least + 1 - distinct
    return conv_id, gaps, *faults.values(), illegal, cost, audit


def edited(turns: Iterable[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """Roles and texts after the edits, one at a time."""
    last, turns = START, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        last = SPEAKER[role[0]] if edit == KEEP else due(last)
        yield (role if edit == KEEP else ROLES["ua"[last - USER]]), text


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 1000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))])


ORDER = ["turn", "role", "text"]


def _with_plans(turns: DataFrame) -> DataFrame:
    """Each conversation's plan, followed by its turns in order. No conversation is ever held whole:
    sorted rows pass by, and Spark spills what it sorts."""
    said = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (_planned(conv_id, own) for conv_id, own in groupby(_rows(batches), itemgetter(0)))
        return _batches(found, _arrow(PLAN))

    plans = written(said.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER).mapInArrow(plan, PLAN), "repair-plans")
    own = F.struct(*[c for c in plans.columns if c != "conv_id"])
    both = (plans.select("conv_id", own.alias("plan"))
            .unionByName(said.select("conv_id", F.struct("turn", "role", "text").alias("said")), allowMissingColumns=True))
    # Plans have no turn, and nulls come first.
    return (both.repartition("conv_id").sortWithinPartitions("conv_id", "said")
            .select("conv_id", "said.role", "said.text", "plan.*"))


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple[str, str]]]]:
    """Each plan with the turns that its edits leave, which must be read before the next plan."""
    for _, rows in groupby(_rows(batches), itemgetter(0)):
        conv_id, _, _, *plan = next(rows)
        yield (conv_id, *plan), edited(((role, text) for _, role, text, *_ in rows), plan[-1])


REPAIRED = "conv_id long, position long, role string, text string"
REPORT = PLAN + ", repaired_sha256 string"


def repair_turns(turns: DataFrame) -> DataFrame:
    """The turns of the repaired conversations, numbered from 0.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are ordered by
    ``turn`` (nulls first), then role and text. A null role or text is empty, and an empty text is blank. Blank turns
    and those whose role and text an earlier turn has are deleted. A role with another initial than system, user or
    assistant can't be kept. Rows without a ``conv_id`` are one conversation."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((plan[0], i, *turn) for plan, left in _repaired(batches) for i, turn in enumerate(left)), _arrow(REPAIRED))
    return _with_plans(turns).mapInArrow(run, REPAIRED)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation and how it is repaired.

    ``gaps`` are numbers missing between its first and last turn; ``blank``, ``duplicate`` and ``truncated`` count
    turns by their first fault; ``illegal`` counts neighbours whose roles may not follow each other. ``cost`` and
    ``audit`` are those of the edits, and ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    Each ``conv_id`` of ``conversations`` gets a row even if it has no turns."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for plan, left in _repaired(batches):
                digest, gap = hashlib.sha256(), ""
                for role, text in left:
                    digest.update(f"{gap}{role}:{text}".encode())
                    gap = "\n"
                yield *plan, digest.hexdigest()
        return _batches(found(), _arrow(REPORT))
    report = _with_plans(turns).mapInArrow(run, REPORT)
    if conversations is None:
        return report
    asked = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (asked.join(report.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
            .na.fill(0, [c for c in report.columns if c not in ("conv_id", *nothing)]).na.fill(nothing))
