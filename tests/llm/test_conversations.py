import random
from functools import lru_cache
from hashlib import sha256

from tessera.llm.conversations import repair_conversations, review_conversations

TURN = "conv_id bigint, turn int, role string, text string, at int, fault string"


def table(spark, turns):
    """Chat turns, made up for these tests, with extra columns whose names the operator uses inside."""
    return spark.createDataFrame([(*turn, 7, "x") for turn in turns], TURN).repartition(3)


def faults_of(turns):
    """Initial of the role and first fault of each turn, in order."""
    found, seen = [], set()
    for turn, role, text in turns:
        stripped = (text or "").strip(" \t\n\x0b\f\r")
        if not stripped:
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        else:
            fault = "" if stripped[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append(((role or "")[:1], fault))
    return found


def cheapest(turns):
    """Least cost and then least letters over all ways to edit the turns."""
    marked = faults_of(turns)

    @lru_cache(None)
    def best(i, written, inserted):
        ways = []
        if i == len(marked) and written in ("", "a"):
            ways.append((0, "", ()))
        goal = "assistant" if written == "u" else "user"
        if inserted < 2:
            cost, letters, roles = best(i, goal[0], inserted + 1)
            ways.append((cost + 3, "I" + letters, ((goal, ""), *roles)))
        if i < len(marked):
            initial, fault = marked[i]
            _, role, text = turns[i]
            cost, letters, roles = best(i + 1, written, 0)
            ways.append((cost + 4, "D" + letters, roles))
            if fault in ("", "truncated"):
                extra = 3 if fault else 0
                if initial == goal[0] or (initial == "s" and written == ""):
                    cost, letters, roles = best(i + 1, initial, 0)
                    ways.append((cost + extra, "K" + letters, ((role, text), *roles)))
                cost, letters, roles = best(i + 1, goal[0], 0)
                ways.append((cost + 3 + extra, "R" + letters, ((goal, text), *roles)))
        return min(ways, default=(10**9, "", ()), key=lambda way: way[:2])

    return best(0, "", 0)


def in_order(turns):
    none_first = lambda value: (value is not None, value or 0)
    return sorted(turns, key=lambda t: (none_first(t[0]), t[1] is not None, t[1] or "", t[2] is not None, t[2] or ""))


def test_repair_matches_brute_force(spark):
    draw = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "and so", "", " \n", None, "end. ", "More\n\n", *[f"Line {i}." for i in range(9)]]
    conversations = {}
    for conv_id in range(150):
        conversations[conv_id] = in_order([
            (draw.choice([None, i, i, i, i + 1]), draw.choice(roles), draw.choice(texts)) for i in range(draw.randint(1, 14))
        ])
    source = table(spark, [(c, *turn) for c, turns in conversations.items() for turn in turns])
    reviews = {r["conv_id"]: r for r in review_conversations(source).collect()}
    repaired = {}
    for row in repair_conversations(source).orderBy("conv_id", "place").collect():
        repaired.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    assert set(reviews) == set(conversations)
    for conv_id, turns in conversations.items():
        row, marked = reviews[conv_id], faults_of(turns)
        cost, letters, result = cheapest(turns)
        assert (row["cost"], row["audit"]) == (cost, letters)
        assert tuple(repaired.get(conv_id, ())) == result
        assert row["repaired_sha256"] == sha256("\n".join(f"{r}:{t}" for r, t in result).encode()).hexdigest()
        faults = [fault for _, fault in marked]
        assert [row[name] for name in ("blank", "duplicate", "truncated")] == [
            faults.count(name) for name in ("blank", "duplicate", "truncated")
        ]
        pairs = [a[0] + b[0] for a, b in zip(marked, marked[1:])]
        assert row["illegal"] == sum(pair not in ("su", "ua", "au") for pair in pairs)
        known = {turn for turn, _, _ in turns if turn is not None}
        assert row["gaps"] == (max(known) - min(known) + 1 - len(known) if known else 0)


def test_long_conversation_and_rows_without_id(spark):
    long = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(20_001)]
    rows = {r["conv_id"]: r for r in review_conversations(table(spark, long + [(None, 1, "assistant", "Hi.")])).collect()}
    assert rows[1]["audit"] == "K" * 20_001 + "I"
    assert (rows[None]["audit"], rows[None]["cost"]) == ("IK", 3)


def test_deleted_conversation_and_empty_table(spark):
    blank = table(spark, [(1, 1, "user", " "), (1, 2, "user", None)])
    row = review_conversations(blank).first()
    assert (row["audit"], row["blank"], row["repaired_sha256"]) == ("DD", 2, sha256(b"").hexdigest())
    assert repair_conversations(blank).count() == 0
    assert review_conversations(blank.limit(0)).count() == 0
