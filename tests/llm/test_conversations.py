"""Repair and prefix tree of conversations against plain Python. All turns are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from stockledger.llm.conversation_repair import plan_repairs, repair_report, repaired_turns
from stockledger.llm.conversation_trie import conversation_trie
from stockledger.llm.tree_contraction import subtree_totals

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string, depth string"
WHITE = " \t\n\v\f\r"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Conversations with gaps, nulls, copies, wrong speakers and one of 300 turns; two columns clash with results."""
    dice, rows = random.Random(7), []
    for conversation in range(120):
        opening = dice.randrange(4)
        for turn in range(300 if conversation == 5 else dice.randrange(1, 9)):
            seed = (opening, turn) if turn < dice.randrange(5) else (conversation, turn)
            words = random.Random(str(seed)).choices(["so", "what", "now", "\té", "then\n"], k=3)
            text = " ".join(words) + dice.choice([".", ".", "?", ""])
            role = ("user", "assistant")[turn % 2] if dice.random() < 0.9 else dice.choice(["system", None, "tool", "user"])
            for _ in range(1 + (dice.random() < 0.1)):
                kept = dice.choice([text] * 9 + ["", None, " \n"])
                rows.append((conversation, turn if dice.random() < 0.95 else None, role, kept, "x", "y"))
    return rows


def ordered(rows: list[tuple]) -> dict[int, list[tuple]]:
    found = defaultdict(list)
    for conversation, turn, role, text, *_ in rows:
        found[conversation].append((turn is not None, turn or 0, role or "", text or ""))
    return {conversation: sorted(turns) for conversation, turns in found.items()}


def cheapest(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """By dynamic programming over whole audit texts: turns are (role initial, may stay, cut off)."""
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}
    ways = {"": (0, "")}
    for turn in [*turns, None]:
        for _ in range(4):
            for last, (cost, audit) in list(ways.items()):
                ways[follows[last]] = min(ways.get(follows[last], (10**9, "")), (cost + 2, audit + "I"))
        if turn is None:
            return min(ways[last] for last in ("", "a") if last in ways)
        initial, may_stay, cut = turn
        moves = []
        for last, (cost, audit) in ways.items():
            moves.append((last, cost + 3, audit + "D"))
            if may_stay:
                moves.append((follows[last], cost + 2 + cut, audit + "R"))
                if initial and (initial == follows[last] or (initial == "s" and last == "")):
                    moves.append((initial, cost + cut, audit + "K"))
        ways = {}
        for last, *way in moves:
            ways[last] = min(ways.get(last, (10**9, "")), tuple(way))


def expected_report(turns: list[tuple]) -> tuple:
    numbers = sorted({turn for known, turn, _, _ in turns if known})
    counts, seen, marked = Counter(), set(), []
    for _, _, role, text in turns:
        stripped = text.strip(WHITE)
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else "truncated" if stripped[-1] not in ".!?" else None
        seen.add((role, text))
        counts[fault] += 1
        marked.append((role[:1], fault in (None, "truncated"), fault == "truncated"))
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
    cost, audit = cheapest(marked)
    lines, rest = [], iter(turns)
    for edit in audit:
        given = next(rest) if edit != "I" else (None, None, None, "")
        if edit != "D":
            role = given[2] if edit == "K" else "assistant" if lines and lines[-1][0] == "u" else "user"
            lines.append(f"{role}:{given[3]}")
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    gaps = numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit, digest


def test_repairs_equal_dynamic_programming(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(i,) for i in range(121)], "conv_id bigint")
    found = {row[0]: tuple(row)[1:] for row in repair_report(turns, ids).collect()}
    assert found.pop(120) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {conversation: expected_report(part) for conversation, part in ordered(rows).items()}


def test_repaired_turns_need_no_further_repair(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA)
    repaired = repaired_turns(turns, plan_repairs(turns))
    inserted = repaired.where("edit = 'I'").count()
    again = plan_repairs(repaired).selectExpr("sum(blank)", "sum(illegal)").first()
    assert tuple(again) == (inserted, 0)


def expected_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members = defaultdict(list)
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turn[2:] for turn in turns[:depth])].append(conversation)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, ids in members.items():
        words = len(path[-1][1].strip(WHITE).split()) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += children[path] == 0
            saved[path[:depth]] += (len(ids) - 1) * words
    ends = {path: ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(path)) for path, ids in members.items()}
    return [
        (min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), children[path], leaves[path], saved[path],
         hashlib.sha256(ends[path].encode()).hexdigest())
        for path, ids in members.items()
    ]


def test_trie_equals_plain_python(spark, rows):
    unique = {(row[0], row[1]): row for row in rows if row[1] is not None}  # ties go by digest
    copies = [(row[0] + 1000, *row[1:]) for row in unique.values() if row[0] < 20]
    rows = [*unique.values(), *copies]
    ids = spark.createDataFrame([(i,) for i in (3, 5000, 5001)], "conv_id bigint")
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), ids).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected_trie({**ordered(rows), 5000: [], 5001: []}), key=str)


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_report(none).isEmpty() and conversation_trie(none).isEmpty()


def test_subtree_totals_of_deep_and_bushy_trees(spark):
    dice = random.Random(3)
    chain = [(i, i - 1 if i else None, i) for i in range(150)]
    spine = [(1000 + i, 1000 + i // 2 * 2 - 2 if i > 1 else None if i == 0 else 1000, 1) for i in range(40)]
    star = [(2000 + i, 2000 if i else None, None if i % 7 == 0 else 2) for i in range(200)]
    bush = [(3000 + i, 3000 + dice.randrange(i) if i else None, dice.randrange(9)) for i in range(300)]
    tree = [*chain, *spine, *star, *bush]
    totals, parents = Counter(), {node: parent for node, parent, _ in tree}
    for node, _, value in tree:
        while node is not None:
            totals[node] += value or 0
            node = parents[node]
    found = subtree_totals(spark.createDataFrame(tree, "node bigint, parent bigint, v int"), ["v"]).collect()
    assert dict(map(tuple, found)) == {node: totals[node] for node in parents} and len(found) == len(tree)
