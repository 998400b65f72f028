"""Conversation repair against a search over all edits of short conversations."""

import hashlib
import random
import re
from functools import lru_cache

from namelens.llm.conversation_repair import DIGEST, repair_conversations, repair_digests

ROLES = {"u": "user", "a": "assistant"}


def brute_force(rows):
    """Digest of one conversation; ``rows`` are (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        letters = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not letters else "duplicate" if (role, text) in seen else
                      "truncated" if letters[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(i, roles):
        """Cheapest (cost, audit, repaired) from row i on, after these role initials."""
        options = []
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            options.append((0, "", ()))
        follow = {"": "us", "s": "u", "u": "a", "a": "u"}[roles[-1:]]
        if len(roles) < 2 * len(rows) + 2:
            for new in follow.replace("s", ""):
                cost, audit, out = best(i, roles + new)
                options.append((cost + 3, "I" + audit, ((ROLES[new], ""), *out)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, audit, out = best(i + 1, roles)
            options.append((cost + 4, "D" + audit, out))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                if role and role[0] in follow:
                    cost, audit, out = best(i + 1, roles + role[0])
                    options.append((cost + extra, "K" + audit, ((role, text), *out)))
                for new in follow.replace("s", ""):
                    cost, audit, out = best(i + 1, roles + new)
                    options.append((cost + extra + 3, "R" + audit, ((ROLES[new], text), *out)))
        return min(options, default=(10**6, "", ()))

    cost, audit, out = best(0, "")
    turns = [t for t, *_ in rows if t is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


def test_repairs_equal_a_full_search(spark):
    pick = random.Random(5)
    # Made up for the test: short turns with and without faults.
    texts = ["Yes.", "No!", "Why?", "cut of", "", " \n", None, "Fine. \t", "ü."]
    conversations = {None: [(1, "user", "Hello."), (2, "assistant", "Hi.")], 0: []}
    for conv in range(1, 250):
        conversations[conv] = [
            (pick.choice([None, *range(9)]), pick.choice(["user", "assistant", "system", "user", "tool", None]),
             pick.choice(texts) or str(pick.random()) + ".") for _ in range(pick.randint(1, 7))]
        if pick.random() < 0.3:
            conversations[conv].append(conversations[conv][0])
    schema = "conv_id long, turn long, role string, text string, place int, fault string"
    turns = spark.createDataFrame([(c, *row, 1, "x") for c, rows in conversations.items() for row in rows], schema)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = {row[0]: tuple(row)[1:] for row in repair_digests(turns, ids).collect()}
    assert got == {c: brute_force(rows) for c, rows in conversations.items()}


def test_long_conversation_in_blocks(spark):
    """Pairs with every hundredth turn missing: one insertion each."""
    turns = spark.range(40_000).where("id % 100 <> 51").selectExpr(
        "7 as conv_id", "cast(id as int) as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    row = repair_digests(turns, turns).first()
    assert (row.gaps, row.illegal, row.cost, len(row.audit), row.audit.count("I")) == (400, 400, 1200, 40_000, 400)


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_conversations(turns).collect() == []
    assert repair_digests(turns, turns).columns == ["conv_id", *DIGEST]
