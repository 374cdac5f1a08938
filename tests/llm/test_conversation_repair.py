"""All conversations here are made up."""

import itertools
import random
import re
from collections import defaultdict

from lectern.llm import conversation_repair
from lectern.llm.conversation_repair import repair

SCHEMA = "conv_id long, turn long, role string, text string"
SPACE = " \t\n\v\f\r"


def brute_force(turns):
    """Faults and the cheapest repair of one conversation, by trying everything."""
    seen, faults = set(), []
    for role, text in turns:
        body = text.strip(SPACE)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen
                      else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    best = None
    inserts = [[*p] for n in range(3) for p in itertools.product(("user", "assistant"), repeat=n)]
    choices = []
    for (role, text), fault in zip(turns, faults):
        late = fault == "truncated"
        usable = [] if fault in ("blank", "duplicate") else [
            ("K", late, role, text), *[("R", 2 + late, r, text) for r in ("user", "assistant")]]
        choices.append([("D", 3, None, None), *usable])
    for edits in itertools.product(*choices):
        for gaps in itertools.product(inserts, repeat=len(turns) + 1):
            cost = sum(e[1] for e in edits) + 2 * sum(map(len, gaps))
            if best and cost > best[0]:
                continue
            audit, out = "", []
            for gap, edit in itertools.zip_longest(gaps, edits):
                audit += "I" * len(gap)
                out += [(r, "") for r in gap]
                if edit:
                    audit += edit[0]
                    out += [edit[2:]] if edit[0] != "D" else []
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
                best = min(best or (cost, audit, out), (cost, audit, out))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (*[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, *best)


def check(spark, rows):
    convs = defaultdict(list)
    for conv, turn, role, text in rows:
        convs[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    got = repair(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(convs)
    for r in got:
        turns = sorted(convs[r.conv_id])
        want = brute_force([t[2:] for t in turns])
        assert (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit,
                [(t.role, t.text) for t in r.repaired]) == want, turns
        known = {t[1] for t in turns if t[0]}
        assert r.gaps == (max(known) - min(known) + 1 - len(known) if known else 0)


def made_up(seed, conversations, longest):
    r = random.Random(seed)
    return [(c, r.choice([None, t, t, t + 1, t * 2]), r.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
             r.choice(["Yes.", "No!", "So it is. ", "And then", "", " \n", None, f"Text {r.random()}?"]))
            for c in range(conversations) for t in range(r.randint(1, longest))]


def test_repairs_are_the_cheapest(spark):
    check(spark, made_up(1, 200, 3))


def test_conversations_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK", 2)
    check(spark, made_up(2, 100, 3))


def test_odd_rows(spark):
    check(spark, [(None, 0, "user", "Who?"), (None, 1, "assistant", "Nobody."), (1, None, None, None),
                  (2, 5, "", "Empty role."), (3, 1, "user", "Hi."), (3, 1, "user", "Hi."), (3, 1, "user", "Hi.")])
    df = spark.createDataFrame([(1, 0, "user", "Long. " * 50000, "x", "y"), (1, 1, "assistant", "Yes.", "x", "y")],
                               SCHEMA + ", place string, fault string")
    assert [(r.audit, r.cost, len(r.repaired[0].text)) for r in repair(df).collect()] == [("KK", 0, 300000)]
    assert repair(df.limit(0)).count() == 0


def test_a_turn_repeated_many_times_is_deleted_at_once(spark):
    rows = spark.range(5000).selectExpr("7L conv_id", "1L turn", "'user' role", "'Again.' text")
    r = repair(rows).first()
    assert (r.duplicate, r.illegal, r.cost, r.audit) == (4999, 4999, 2 + 3 * 4999, "K" + "D" * 4999 + "I")
