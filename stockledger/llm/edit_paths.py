"""The cheapest way to edit a row of speakers into a well-formed conversation.

The edit lattice has a node for each number of turns read and each speaker last
written. Dijkstra's search runs from both ends. Its two heaps meet in the middle, and
the search goes on until no further crossing can be as cheap as the best. Of the
equally cheap paths the one whose edits sort first by letter wins.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

#: What an edit adds to the cost. A turn that stays although it is cut off adds one more.
DELETE_COST, INSERT_COST, REROLE_COST, CUT_COST = 3, 2, 2, 1
#: A turn's speaker is a number below 4, its state a multiple of 4.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
SOUND, CUT, UNUSABLE = 0, 4, 8

# Speakers last written: none yet, then as numbered above plus one.
_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
#: The speaker that may be written next after each of these, apart from an opening system turn.
_EXPECTED = (USER, USER, ASSISTANT, USER)
_FINAL = (_START, _AFTER_ASSISTANT)


class _Path(NamedTuple):
    """A chain of edits, from one end of the lattice to a node."""

    cost: int
    length: int
    edit: str
    rest: _Path | None


def _steps(turns: bytes, read: int, last: int) -> list[tuple[str, int, int, int]]:
    """Edits possible at a node: (letter, cost, turns read, speaker last written)."""
    wanted = _EXPECTED[last]
    steps = [("I", INSERT_COST, read, wanted + 1)]
    if read < len(turns):
        speaker, state = turns[read] & 3, turns[read] & 12
        steps.append(("D", DELETE_COST, read + 1, last))
        if state != UNUSABLE:
            extra = CUT_COST if state == CUT else 0
            steps.append(("R", REROLE_COST + extra, read + 1, wanted + 1))
            if speaker == wanted or (speaker == SYSTEM and last == _START):
                steps.append(("K", extra, read + 1, speaker + 1))
    return steps


def _steps_back(turns: bytes, read: int, last: int) -> list[tuple[str, int, int, int]]:
    """Edits that lead to a node, with the nodes they come from."""
    before = [(read, other) for other in range(4)] + ([(read - 1, other) for other in range(4)] if read else [])
    return [
        (edit, cost, *node) for node in before for edit, cost, *reached in _steps(turns, *node) if reached == [read, last]
    ]


def _prefix_sorts_first(one: _Path, other: _Path) -> bool:
    """Compare two equally cheap ways to a node, whose last edits come first in the chains."""
    edits = "", ""
    while one is not other:
        if one.length >= other.length:
            edits, one_before = (one.edit, edits[1]), one.rest
        else:
            one_before = one
        if other.length >= one.length:
            edits, other = (edits[0], other.edit), other.rest
        one = one_before
    return edits[0] < edits[1]


def _suffix_sorts_first(one: _Path, other: _Path) -> bool:
    while one.edit == other.edit:
        one, other = one.rest, other.rest
    return one.edit < other.edit


def _letters(path: _Path) -> str:
    letters = []
    while path.rest is not None:
        letters.append(path.edit)
        path = path.rest
    return "".join(letters)


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """The cost and the letters (Keep, Rerole, Delete, Insert) of the edits that give ``(s?(ua)+)?``.

    Each byte of ``turns`` is a speaker plus a state. The search takes memory in proportion to the turns.
    """
    end = len(turns)
    root = _Path(0, 0, "", None)
    found = [{(0, _START): root}, {(end, last): root for last in _FINAL}]
    # Ties in cost go by progress, so that free edits are followed in the order of the turns.
    heaps = [[(0, 0, 0, _START)], [(0, 0, end, last) for last in _FINAL]]
    settled: tuple[set, set] = (set(), set())
    best = min((found[0][node].cost + found[1][node].cost for node in found[0].keys() & found[1].keys()), default=None)
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        side = int((heaps[1][0][0], len(settled[1])) < (heaps[0][0][0], len(settled[0])))
        cost, _, *node = heapq.heappop(heaps[side])
        node = tuple(node)
        if node in settled[side]:
            continue
        settled[side].add(node)
        if node in settled[1 - side]:
            continue  # the other search knows the best way on from here
        path = found[side][node]
        for edit, extra, read, last in (_steps_back if side else _steps)(turns, *node):
            reached, new = (read, last), _Path(cost + extra, path.length + 1, edit, path)
            known = found[side].get(reached)
            if known is None or new.cost < known.cost:
                heapq.heappush(heaps[side], (new.cost, end - read if side else read, read, last))
            elif new.cost > known.cost or not (_suffix_sorts_first if side else _prefix_sorts_first)(new, known):
                continue
            found[side][reached] = new
            across = found[1 - side].get(reached)
            if across is not None and (best is None or new.cost + across.cost < best):
                best = new.cost + across.cost
    crossings = [node for node in found[0].keys() & found[1].keys() if found[0][node].cost + found[1][node].cost == best]
    return best, min(_letters(found[0][node])[::-1] + _letters(found[1][node]) for node in crossings)
