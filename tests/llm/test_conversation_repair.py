"""Repairs of made-up conversations against trying every cheap sequence of edits."""

import hashlib
import itertools
import random
import re

from wordsift.llm import conversation_repair as repair

TURNS = "conv_id bigint, turn bigint, role string, text string, place string"


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        said = text.rstrip("\x20\x09\x0a\x0b\x0c\x0d")
        found.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(turns):
    """Lowest cost, then first letters, over all edits: a search by cost that keeps every distinct partial result."""
    found = faults(turns)
    waiting = {0: {("", 0, "", ())}}  # by cost: letters, turns used, role letters, repaired turns
    for cost in itertools.count():
        level = waiting.pop(cost, set())
        todo, ends = list(level), []
        while todo:
            letters, used, roles, out = todo.pop()
            if used == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
                ends.append((letters, out))
            if not re.fullmatch("s?(ua)*u?", roles):
                continue
            steps = [("I", 3, used, r[0], ((r, ""),)) for r in ("user", "assistant")]
            if used < len(turns):
                (role, text), fault = turns[used], found[used]
                steps.append(("D", 4, used + 1, "", ()))
                if fault not in ("blank", "duplicate"):
                    extra = 3 * (fault == "truncated")
                    steps.append(("K", extra, used + 1, role[:1] or "?", ((role, text),)))
                    steps += [("R", 3 + extra, used + 1, r[0], ((r, text),)) for r in ("user", "assistant")]
            for letter, more, now, initial, added in steps:
                after = (letters + letter, now, roles + initial, out + added)
                if more:
                    waiting.setdefault(cost + more, set()).add(after)
                else:
                    todo.append(after)
        if ends:
            letters, out = min(ends)
            return cost, letters, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_repairs_are_the_cheapest(spark):
    random.seed(3)
    roles, texts = ["user", "assistant", "system", "tool", ""], ["Yes.", "No!", "and so", " \n", "Why? \t", ""]
    data, wanted = [], {}
    for i in range(250):
        turns = [(random.choices(roles, [6, 6, 2, 1, 1])[0], random.choice(texts) if random.random() < 0.4 else f"Turn {random.random()}.") for _ in range(random.randint(1, 5))]
        numbers = sorted(random.sample(range(12), len(turns)))
        data += [(i, n, r or None, t or None, "x") for n, (r, t) in zip(numbers, turns, strict=True)]
        found = faults(turns)
        initials = [r[:1] for r, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
        wanted[i] = (numbers[-1] - numbers[0] + 1 - len(turns), *map(found.count, ("blank", "duplicate", "truncated")), illegal, *cheapest(turns))
    random.shuffle(data)
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(spark.createDataFrame(data, TURNS)).collect()}
    assert got == wanted


def test_odd_rows(spark):
    assert repair.repair_report(spark.createDataFrame([], TURNS)).count() == 0
    data = [(1, None, "user", "A.", ""), (1, None, "user", "A.", ""), (1, 4, "assistant", "B.", ""), (1, 4, "assistant", "C.", ""), (None, 7, "system", "S.", ""), (2, None, None, None, "")]
    got = {r.conv_id: r for r in repair.repair_report(spark.createDataFrame(data, TURNS)).collect()}
    assert (got[1].gaps, got[1].duplicate, got[1].audit) == (0, 1, "KDKIK")
    assert (got[None].audit, got[None].cost) == ("D", 4)
    assert (got[2].gaps, got[2].blank, got[2].audit, got[2].repaired_sha256) == (0, 1, "D", hashlib.sha256(b"").hexdigest())


def test_a_long_conversation(spark):
    turns = [(1, i, "user" if i % 3 else "assistant", f"Number {i}{'.' * (i % 5 > 0)}", "") for i in range(20_000)]
    edits = repair.repair_conversations(repair.examine_turns(spark.createDataFrame(turns, TURNS))).orderBy("step").collect()
    assert re.fullmatch("s?(ua)+", "".join(e.role[0] for e in edits if e.edit != "D"))
    assert [e.turn for e in edits if e.edit != "I"] == list(range(20_000))
