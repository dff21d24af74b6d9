"""Search for benchmark items in documents, a bounded share of words edited.

An item may differ from its copy in k words. Cut into k + 1 pieces, at least one
piece is then unchanged, so an Aho-Corasick automaton of all pieces finds every
place worth looking at. Myers' bit-parallel edit distance over words verifies it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sharing import share

#: Letters of scripts without spaces between words: Thai to Myanmar, Khmer, kana, Chinese. Each counts as a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_WORD = re.compile(rf"(?=[^\W_])[{_UNSPACED}]|[^\W_{_UNSPACED}]+")

#: Share of an item's words that may be edited.
EDITS = 0.2
#: Items with fewer words must match word for word, as an edited copy can't be told from chance.
LEAST_EDITED_WORDS = 6
#: Items are sent to the executors in blocks of at most this many characters.
BLOCK_CHARS = 4_000_000

MATCHES = "array<struct<item_id:bigint,n_edits:int,start:int,end:int>>"


def _plain(text: str) -> str:
    """The words of a text in lower case, one space between them."""
    return " ".join(_WORD.findall(text)).lower()


def edit_distances(pattern: list[str], words: list[str]) -> list[int]:
    """Fewest word edits between the pattern and a stretch that ends at each word (Myers 1999)."""
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = defaultdict(int)
    for i, word in enumerate(pattern):
        places[word] |= 1 << i
    plus, minus, distance, out = full, 0, size, []
    for word in words:
        equal = places.get(word, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up = minus | (~(horizontal | plus) & full)
        down = plus & horizontal
        distance += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        plus, minus = down | (~(vertical | up) & full), up & vertical
        out.append(distance)
    return out


class ItemSearch:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[int, str]], edits: float = EDITS) -> None:
        self.items, pieces = [], defaultdict(list)
        for item_id, text in items:
            words = _plain(text or "").split()
            if item_id is None or not words:
                continue
            budget = int(len(words) * edits) if len(words) >= LEAST_EDITED_WORDS else 0
            cuts = [len(words) * i // (budget + 1) for i in range(budget + 2)]
            for first, last in zip(cuts, cuts[1:], strict=False):
                pieces[f" {' '.join(words[first:last])} "].append((len(self.items), first))
            self.items.append((item_id, words, budget))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, (piece.count(" ") - 1, owners))
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> list[dict]:
        """Each stretch within the budget of an item, by its characters in the text."""
        if not text or not self.items:
            return []
        joined = f" {_plain(text)} "
        hits: dict[int, set[int]] = defaultdict(set)
        seen, at = 0, 0
        for end, (size, owners) in self.automaton.iter(joined):
            seen, at = seen + joined.count(" ", at, end), end
            for item, first in owners:  # where the item would begin, counted in words
                hits[item].add(seen - size - first)
        if not hits:
            return []
        places = [match.span() for match in _WORD.finditer(text)]
        words, found = joined.split(), []
        for item, begins in sorted(hits.items()):
            item_id, pattern, budget = self.items[item]
            reached = 0
            for begin in sorted(begins):
                low, high = max(reached, begin - budget), min(len(words), begin + len(pattern) + budget)
                if high <= low:
                    continue
                distances = edit_distances(pattern, words[low:high])
                edits = min(distances)
                if edits > budget:
                    continue
                last = low + distances.index(edits)
                backwards = edit_distances(pattern[::-1], words[low : last + 1][::-1])
                start = last - backwards.index(min(backwards))
                found.append({"item_id": item_id, "n_edits": edits, "start": places[start][0], "end": places[last][1]})
                reached = last + 1
        return found


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    edits: float = EDITS,
    column: str = "matches",
) -> DataFrame:
    """Add the benchmark items that each text holds: item id, edited words, start and end.

    Letter case and everything but letters and digits are ignored. The texts are
    read once for each block of items. A null or empty text holds nothing; items
    without an id or a word are not searched for. An empty benchmark gives empty
    lists.
    """
    items = benchmark.select(F.col(item_id_col).cast("bigint").alias("item"), F.col(item_text_col).alias("words"))
    size = items.agg(F.sum(F.length("words"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).distinct()
        search = ItemSearch(sorted(map(tuple, part.dropna().collect())), edits)
        found.append(_matches(share(docs.sparkSession, search))(F.col(text_col)))
    return docs.withColumn(column, F.concat(*found))


def _matches(search: Callable[[], ItemSearch]) -> Callable[[Column], Column]:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), *((x, pa.int32()) for x in ("n_edits", "start", "end"))]))

    @F.arrow_udf(MATCHES)
    def matches(text: pa.Array) -> pa.Array:
        return pa.array([search().find(x.as_py()) for x in text], kind)

    return matches.asNondeterministic()
