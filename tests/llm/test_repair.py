import hashlib
import itertools
import re

from tidemark.llm.repair import cheapest_edits, repair_report, repair_turns

EMPTY = hashlib.sha256().hexdigest()
SCHEMA = "conv_id long, turn long, role string, text string, plan string, audit string"


def plain(turns, most=3):
    """The cheapest edits by trying all of them, with so many insertions at most."""
    best = None

    def go(i, roles, cost, audit, inserted):
        nonlocal best
        if best and cost > best[0] or not re.fullmatch("s?(ua)*u?", roles):
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, audit), (cost, audit))
        if inserted < most:
            for r in "ua":
                go(i, roles + r, cost + 3, audit + "I", inserted + 1)
        if i < len(turns):
            turn, cut = turns[i], 3 * turns[i].isupper()
            go(i + 1, roles, cost + 4, audit + "D", inserted)
            if turn != "-":
                go(i + 1, roles + turn.lower(), cost + cut, audit + "K", inserted)
                for r in "ua":
                    go(i + 1, roles + r, cost + cut + 3, audit + "R", inserted)

    go(0, "", 0, "", 0)
    return best


def test_edits_are_the_cheapest_and_of_these_the_least():
    for size in range(4):
        for turns in map("".join, itertools.product("suaxSUAX-", repeat=size)):
            assert cheapest_edits(turns) == plain(turns), turns
    for turns in ["uauuaa", "ssuaUa", "aaaaa", "u-u-aA", "xuxuxa", "AuAuAu"]:
        assert cheapest_edits(turns) == plain(turns, 4), turns


def test_long_conversations():
    cost, audit = cheapest_edits("ua" * 20_000 + "u-a" + "ua" * 20_000)
    assert (cost, len(audit), audit.count("D")) == (4, 80_003, 1)


#: Made-up conversations: one with gaps and all faults, one valid, odd values, and one without an id.
TURNS = [(1, 1, "system", "Be kind."), (1, 3, "user", "Hi."), (1, 3, "user", "Hi."), (1, 4, "assistant", " \t"), (1, 9, "assistant", "Cut of"),
         (2, 0, "user", "One?"), (2, 1, "assistant", "Two!"), (3, None, None, None), (3, None, "tool", "x."), (None, 5, "assistant", "é.")]


def test_report_and_repaired_turns(spark):
    table = spark.createDataFrame([(*t, "p", "a") for t in reversed(TURNS)], SCHEMA)
    ids = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, None)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(table, ids).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found == {
        1: (5, 1, 1, 1, 2, 11, "KKDDK", digest("system:Be kind.", "user:Hi.", "assistant:Cut of")),
        2: (0, 0, 0, 0, 0, 0, "KK", digest("user:One?", "assistant:Two!")),
        3: (0, 1, 0, 0, 1, 8, "DD", EMPTY), 4: (0, 0, 0, 0, 0, 0, "", EMPTY),
        None: (0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:é."))}
    left = sorted((tuple(r) for r in repair_turns(table).where("conv_id = 1").collect()))
    assert left == [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Cut of")]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_report(none).count() == repair_turns(none).count() == repair_report(none, none).count() == 0
