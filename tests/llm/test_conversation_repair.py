"""Cheapest repairs against a plain search over whole lists of edits."""

import random
import re

from millrace.llm.conversation_repair import cheapest, repair


def plain(codes):
    """Least (cost, edits) by trying every edit at every point until nothing improves."""
    n, none = len(codes), (10**9, "")
    roles = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {(i, r): (0, "") if i == n and r in ("", "a") else none for i in range(n + 1) for r in roles}
    while True:
        new = {}
        for (i, last), known in best.items():
            options = [known]
            def go(cost, name, at, role):
                rest = best[at, role]
                options.append((cost + rest[0], name + rest[1]) if rest is not none else none)
            for r in set(roles[last]) - {"s"}:
                go(3, "I", i, r)
            if i < n:
                go(4, "D", i + 1, last)
                if codes[i] != "-":
                    more = 3 * (codes[i] in "SUA!")
                    for r in roles[last]:
                        if r == codes[i].lower():
                            go(more, "K", i + 1, r)
                        if r != "s":
                            go(3 + more, "R", i + 1, r)
            new[i, last] = min(options)
        if new == best:
            return best[0, ""]
        best = new


def test_cheapest_edits_match_a_plain_search():
    rng = random.Random(6)
    cases = ["", "s", "-", "u", "a", "su", "ssua", "ua" * 30] + ["".join(rng.choices("suaSUA?!-", (2, 5, 5, 1, 1, 1, 1, 1, 2), k=rng.randrange(1, 14))) for _ in range(1500)]
    for codes in cases:
        assert cheapest(codes) == plain(codes), codes


def test_faults_and_repaired_turns(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!\n"),
        (2, None, "user", "First."), (2, 3, "user", "First."), (2, 4, "assistant", "cut off"), (2, 7, None, None),
        (3, 5, "assistant", "Only an answer."), (4, 1, "user", " \t"), (None, 1, "user", "Nobody's."),
        (5, 1, "user", "A."), (5, 1, "user", "B."), (5, 2, "", "C."),
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, code string, at int").repartition(3)
    summary, repaired = repair(turns)
    got = {r.conv_id: tuple(r)[1:] for r in summary.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 2, 11, "KDKD"), 3: (0, 0, 0, 0, 0, 3, "IK"),
        4: (0, 1, 0, 0, 0, 4, "D"), 5: (0, 0, 0, 0, 2, 6, "KIKR"),
    }
    lines = {}
    for r in sorted(repaired.collect(), key=lambda r: r.position):
        lines.setdefault(r.conv_id, []).append((r.role, r.text))
    assert lines == {
        1: [r[2:] for r in rows[:3]], 2: [("user", "First."), ("assistant", "cut off")], 3: [("user", ""), ("assistant", "Only an answer.")],
        5: [("user", "A."), ("assistant", ""), ("user", "B."), ("assistant", "C.")],
    }
    for rs in lines.values():
        assert re.fullmatch("s?(ua)+", "".join(role[0] for role, _ in rs))
    assert all(t.count() == 0 for t in repair(turns.limit(0)))
