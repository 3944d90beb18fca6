"""Conversation repair against a plain search over all edits.  All turns are made up for these tests."""

import hashlib
import random

from pyspark.sql import functions as F

from atalaya.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string, at string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def repaired(turns):
    """Least (cost, audit, lines) from every turn on, by state, as plain recursion over the last role."""
    ends = {"": (0, "", []), "a": (0, "", []), "u": (2, "I", ["assistant:"]), "s": (4, "II", ["user:", "assistant:"])}
    for role, text, fault in reversed(turns):
        now = {}
        for last in FOLLOWS:
            now[last] = [(3 + ends[last][0], "D" + ends[last][1], ends[last][2])]
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if role[:1] and role[:1] in FOLLOWS[last]:
                    c, a, lines = ends[role[0]]
                    now[last].append((extra + c, "K" + a, [f"{role}:{text}", *lines]))
                new = "assistant" if last == "u" else "user"
                c, a, lines = ends[new[0]]
                now[last].append((2 + extra + c, "R" + a, [f"{new}:{text}", *lines]))
        best = {last: min(x) for last, x in now.items()}
        for _ in range(3):
            for last in FOLLOWS:
                new = "assistant" if last == "u" else "user"
                c, a, lines = best[new[0]]
                best[last] = min(best[last], (2 + c, "I" + a, [f"{new}:", *lines]))
        ends = best
    return ends[""]


def by_brute_force(rows):
    found = {}
    for conv in {r[0] for r in rows}:
        own = sorted(((t is not None, t or 0, (" " if r is None else r).encode(), (" " if x is None else x).encode())
                      for c, t, r, x in rows if c == conv))
        turns, seen = [], set()
        for _, _, role, text in own:
            last = text.rstrip(b" \t\n\x0b\x0c\r")[-1:]
            fault = "blank" if not last else "duplicate" if (role, text) in seen else "" if last in b".!?" else "truncated"
            seen.add((role, text))
            turns.append((role.decode(), text.decode(), fault))
        numbers = {t for known, t, *_ in own if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit, lines = repaired(turns)
        found[conv] = (gaps, *(sum(f == kind for *_, f in turns) for kind in ("blank", "duplicate", "truncated")), illegal,
                       cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return found


def made_up(seed, conversations, longest):
    rng = random.Random(seed)
    rows = []
    for conv in range(conversations):
        for i in range(rng.randrange(1, longest)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None, "umpire"])
            text = rng.choice(["Well. ", "Good?\n", "No end", "", " \t", None, "!", "à", "one.two", f"Turn {i}.", f"Turn {i}!"])
            rows.append((conv, rng.choice([i, i, i, i + 3, None]), role, text))
    return rows + [(None, None, None, None), (None, 2, "user", "Hi."), (10**6, None, "system", "Be kind.")]


def report(spark, rows):
    turns = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)
    return {r[0]: tuple(r[1:]) for r in conversation_repair.conversation_report(turns).collect()}


def test_reports_equal_a_plain_search(spark):
    rows = made_up(1, 300, 14)
    assert report(spark, rows) == by_brute_force(rows)


def test_a_long_conversation_beside_short_ones(spark):
    rng = random.Random(2)
    rows = made_up(3, 5, 6) + [(77, i, rng.choice(["user", "assistant"]), rng.choice(["Yes.", f"{i}.", f"{i}"])) for i in range(20_000)]
    got, want = report(spark, rows), by_brute_force(rows[:-20_000])
    assert {c: got[c] for c in want} == want
    assert got[77][:2] == (0, 0) and len(got[77][6].replace("I", "")) == 20_000


def test_blocks_do_not_change_the_edits(monkeypatch):
    rng = random.Random(4)
    marks = ["".join(chr(65 + rng.randrange(16)) for _ in range(rng.randrange(30))) for _ in range(200)]
    whole = conversation_repair.cheapest_edits(marks)
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", 3)
    cut = conversation_repair.cheapest_edits(marks)
    assert whole[0] == cut[0] and whole[1].tolist() == cut[1].tolist()


def test_an_empty_table_gives_no_rows(spark):
    assert conversation_repair.conversation_report(spark.createDataFrame([], SCHEMA).where(F.lit(True))).count() == 0
