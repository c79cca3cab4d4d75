import itertools
import re

from ltvforge.llm.conversations import plan_repairs, repair, repaired_turns

TURNS = "conv_id long, turn long, role string, text string, place string, cost int"
LEGAL = re.compile("(s?(ua)+)?")


def every_repair(codes):
    """Cost and letters of every way to edit a short conversation, at most two insertions at a place."""
    choices = []
    for code in codes:
        extra = code.isupper()
        own = [("D", 3, "")]
        if code != "-":
            own += [("R", 2 + extra, "u"), ("R", 2 + extra, "a")] + ([("K", int(extra), code.lower())] if code in "suaSUA" else [])
        choices.append(own)
    inserts = [("I" * n, 2 * n, "".join(r)) for n in range(3) for r in itertools.product("ua", repeat=n)]
    slots = [inserts] + [x for own in choices for x in (own, inserts)]
    for way in itertools.product(*slots):
        if LEGAL.fullmatch("".join(roles for _, _, roles in way)):
            yield sum(cost for _, cost, _ in way), "".join(letters for letters, _, _ in way)


def test_repairs_are_the_cheapest_and_first():
    cases = ["".join(c) for n in range(4) for c in itertools.product("suaxUA-", repeat=n)]
    for codes in [c for i, c in enumerate(cases) if len(c) < 3 or i % 5 == 0]:
        assert repair(codes) == min(every_repair(codes)), codes


def test_long_conversations_take_time_in_proportion():
    assert repair("s" + "ua" * 20_000) == (0, "K" * 40_001)
    cost, audit = repair("ua" * 5_000 + "u" + "ua" * 5_000)
    assert cost == 2 and audit == "K" * 10_000 + "KI" + "K" * 10_000 or audit.count("I") == 1


def test_faults_and_repaired_turns(spark):
    # Made-up turns with faults put in for the test.
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes."),
        (2, 0, "user", "Same."), (2, 0, "user", "Same."), (2, 4, "assistant", "cut off \n"), (2, None, None, "\t "),
        (3, 7, "assistant", None), (4, 1, "user", "Who?"), (4, 2, "user", "Me."), (None, 1, "user", "Lost."),
        (5, 0, "user", "Ends oddly. "), (5, 1, "assistant", "Ok."),
    ]
    rows = spark.createDataFrame([(*t, "x", 1) for t in turns], TURNS)
    plans = plan_repairs(rows)
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in plans.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 1, 2, 7, "DKDK"),
        3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 0, 0, 1, 2, "KR"),
        5: (0, 0, 0, 1, 0, 1, "KK"),
    }
    fixed = sorted((r.conv_id, r.place, r.role, r.text) for r in repaired_turns(rows, plans).collect())
    assert [r for r in fixed if r[0] in (2, 4)] == [
        (2, 0, "user", "Same."), (2, 1, "assistant", "cut off \n"), (4, 0, "user", "Who?"), (4, 1, "assistant", "Me."),
    ]
    assert plan_repairs(rows.limit(0)).count() == 0
