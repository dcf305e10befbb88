"""Cheapest repairs against trying every sequence of edits.  All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from citypulse.llm.conversation_repair import code_of, digest_turns, follow, repair, repair_conversations

GRAMMAR = re.compile("(s?(ua)+)?")
ROWS = "conv_id long, turn long, role string, text string, at string"


def cheapest_by_trial(rows):
    """Least (cost, edits) over all edits of (initial, fault) rows with up to two turns inserted at each place."""
    best = None
    for inserts in itertools.product(range(3), repeat=len(rows) + 1):
        if sum(inserts) > 2:
            continue
        choices = []
        for count, row in zip(inserts, [*rows, None]):
            choices += [[("I", "u", 5), ("I", "a", 5)]] * count
            if row:
                initial, fault = row
                edits = [("D", "", 2)]
                if fault in ("", "truncated"):
                    extra = 5 if fault else 0
                    edits += [("K", initial, extra), ("R", "u", 1 + extra), ("R", "a", 1 + extra)]
                choices.append(edits)
        for edits in itertools.product(*choices):
            if GRAMMAR.fullmatch("".join(e[1] for e in edits)):
                made = sum(e[2] for e in edits), "".join(e[0] for e in edits)
                best = made if best is None else min(best, made)
    return best


def test_repairs_are_cheapest_and_least():
    rng = random.Random(5)
    for _ in range(150):
        rows = [(rng.choice("suaax"), rng.choice(["", "", "", "truncated", "blank", "duplicate"])) for _ in range(rng.randint(0, 4))]
        codes = "".join(
            code_of(initial, {"blank": " ", "truncated": "no end"}.get(fault, "end."), fault == "duplicate") for initial, fault in rows
        )
        assert repair(codes) == cheapest_by_trial(rows)


def test_followed_edits_give_the_grammar():
    rng = random.Random(6)
    for _ in range(200):
        rows = [(rng.choice(["system", "user", "assistant", "tool", ""]), rng.choice(["", "Yes.", "cut"])) for _ in range(rng.randint(0, 9))]
        audit = repair("".join(code_of(role, text, False) for role, text in rows))[1]
        repaired = follow(0, audit, rows)[1]
        assert GRAMMAR.fullmatch("".join(role[0] for role, _ in repaired))


def reports(spark, rows, **options):
    report, repaired = repair_conversations(spark.createDataFrame([(*row, "x") for row in rows], ROWS), **options)
    return {row["conv_id"]: row for row in report.join(digest_turns(repaired), "conv_id").collect()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_odd_rows(spark):
    got = reports(spark, [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 5, "assistant", "And"), (2, 6, "user", "Hi."), (2, None, "system", "Be kind."),
        (3, None, None, None), (3, None, "user", "\t"),
        (4, 7, "robot", "Beep."), (4, 8, "User", "Boop."),
    ])
    assert tuple(got[1])[1:] == (0, 0, 0, 0, 0, 0, "KK", sha("user:Hi.\nassistant:Hello!"))
    # The system turn comes first.  Two other roles cost less than the answer that was cut off.
    assert tuple(got[2])[1:] == (4, 0, 2, 1, 1, 8, "RRDDD", sha("user:Be kind.\nassistant:Hi."))
    assert tuple(got[3])[1:] == (0, 2, 0, 0, 1, 4, "DD", sha(""))
    assert tuple(got[4])[1:] == (0, 0, 0, 0, 1, 2, "RR", sha("user:Beep.\nassistant:Boop."))
    assert reports(spark, []) == {}


@pytest.mark.parametrize("piece_rows", [3, 512])
def test_long_conversation_in_pieces(spark, piece_rows):
    """However a conversation is cut into pieces, the repair is that of the whole."""
    rng = random.Random(8)
    rows = [(1, i, rng.choice(["user", "assistant"]), f"Turn {rng.randrange(150)}" + rng.choice([".", ".", ""])) for i in range(200)]
    seen, codes = set(), ""
    for _, _, role, text in rows:
        codes += code_of(role, text, (role, text) in seen)
        seen.add((role, text))
    cost, audit = repair(codes)
    repaired = follow(0, audit, [row[2:] for row in rows])[1]
    got = reports(spark, [*rows, (2, 0, "user", "Hi.")], piece_rows=piece_rows)[1]
    assert (got["cost"], got["audit"]) == (cost, audit)
    assert got["repaired_sha256"] == sha("\n".join(f"{role}:{text}" for role, text in repaired))
