"""Tells languages apart by unigram models over the pieces of a fixed vocabulary.

A word can be cut into pieces of the vocabulary in many ways. Its probability in
a language is the sum over all of them of the product of the pieces'
probabilities, which a forward pass over the word's bytes adds up without listing
them. The pieces' probabilities are learned by expectation maximisation from the
word counts of each language, and rare pieces lean on the counts of all languages.

Words are runs of letters and combining marks in lower case, with a space before
them. All words of a text count. The vocabulary must hold every single byte, so
every word can be cut. Its pieces of up to eight bytes are used, which fit an
integer, and runs longer than ``RUN_BYTES``, as in scripts without spaces, are cut
there.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sharing import share

PIECE_BYTES = 8
RUN_BYTES = 240
#: Turns of expectation maximisation.
TURNS = 2
#: How many pieces' worth of the shared counts each language gets.
SHARED = 500.0
#: Scales a word's probability by its length, which keeps most far from the smallest number.
_TILT = np.exp(2.5)
_LEAST = 1e-250
#: Bytes of words that are scored together.
_BLOCK = 500_000
#: Texts are taken together up to about this many bytes, so a word that they share is scored once.
_TEXT_BYTES = 10_000_000
#: What a text without letters is called.
UNKNOWN = "und"


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a vocabulary file with one base64 piece and its rank a line."""
    with open(path, "rb") as file:
        return [base64.b64decode(line.split()[0]) for line in file if line.strip()]


class Vocabulary:
    """Finds pieces in many words at once."""

    def __init__(self, pieces: list[bytes]) -> None:
        pieces = [piece for piece in dict.fromkeys(pieces) if 0 < len(piece) <= PIECE_BYTES]
        self.lengths = np.array([len(piece) for piece in pieces])
        if np.sum(self.lengths == 1) < 256:
            raise ValueError("the vocabulary must hold every single byte")
        codes = np.array([int.from_bytes(piece, "big") for piece in pieces], np.uint64)
        self._tables = []
        for length in range(1, PIECE_BYTES + 1):
            ids = np.flatnonzero(self.lengths == length)
            ids = ids[np.argsort(codes[ids])]
            self._tables.append((codes[ids], ids.astype(np.int32)))

    def __len__(self) -> int:
        return len(self.lengths)

    def starts(self, words: np.ndarray) -> list[np.ndarray]:
        """For equally long words, one a row: by length, the piece that starts at each byte (none: the piece count)."""
        found, codes = [], np.zeros(words.shape, np.uint64)
        for length, (known, ids) in enumerate(self._tables[: words.shape[1]], 1):
            codes = (codes[:, : words.shape[1] - length + 1] << np.uint64(8)) | words[:, length - 1 :]
            if not len(known):
                found.append(np.full(codes.shape, len(self), np.int32))
                continue
            at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
            found.append(np.where(known[at] == codes, ids[at], np.int32(len(self))))
        return found

    def tilted(self, probabilities: np.ndarray) -> np.ndarray:
        """A row of weights for each piece, and one of zeros for none."""
        weights = probabilities * _TILT ** self.lengths[:, None]
        return np.vstack([weights, np.zeros(weights.shape[1])])


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in runs of about ``_TEXT_BYTES`` bytes."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    firsts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // _TEXT_BYTES, prepend=-1))
    for first, last in zip(firsts, [*firsts[1:], len(texts)]):
        yield texts.slice(first, last - first)


def _runs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and the number of the text that each is from."""
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    spaced = pc.utf8_trim(pc.replace_substring_regex(lower, r"[^\p{L}\p{M}]+", " "), " ")
    lists = pc.split_pattern(spaced, " ")
    words, owners = pc.list_flatten(lists), pc.list_parent_indices(lists)
    full = pc.greater(pc.binary_length(words), 0)
    return words.filter(full), owners.filter(full).to_numpy()


def _blocks(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Equally long words in blocks: (numbers of the words, their bytes, one word a row)."""
    joined = np.frombuffer(b"".join(words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(lengths, kind="stable")
    bounds = np.flatnonzero(np.diff(lengths[order], prepend=-1))
    for first, last in zip(bounds, [*bounds[1:], len(order)]):
        length = int(lengths[order[first]])
        for start in range(first, last, max(1, _BLOCK // length)):
            chosen = order[start : min(last, start + max(1, _BLOCK // length))]
            yield chosen, joined[starts[chosen][:, None] + np.arange(length)]


def _cut(words: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """The words with a space before them, cut at RUN_BYTES, and the number of the word each part is from."""
    parts, owners = [], []
    for number, word in enumerate(words.cast(pa.large_binary()).to_pylist()):
        word = b" " + word
        for start in range(0, len(word), RUN_BYTES):
            parts.append(word[start : start + RUN_BYTES])
            owners.append(number)
    return parts, np.array(owners, np.int64)


def _forward(found: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """For each place in each word, the summed weight of all ways to cut what lies before it.

    Words whose weight is too small for the usual numbers are added up in longer ones.
    """
    count, length = found[0].shape
    sums = np.zeros((length + 1, count, weights.shape[1]), weights.dtype)
    sums[0] = 1
    for end in range(1, length + 1):
        for size in range(1, min(len(found), end) + 1):
            sums[end] += sums[end - size] * weights[found[size - 1][:, end - size]]
    if weights.dtype == np.float64 and sums[-1].min() < _LEAST:
        return _forward(found, weights.astype(np.longdouble))
    return sums


def word_scores(vocabulary: Vocabulary, weights: np.ndarray, words: pa.Array) -> np.ndarray:
    """The log-probability of each word in each language."""
    parts, owners = _cut(words)
    scores = np.zeros((len(words), weights.shape[1]))
    for chosen, block in _blocks(parts):
        sums = _forward(vocabulary.starts(block), weights)[-1]
        np.add.at(scores, owners[chosen], np.log(sums) - block.shape[1] * np.log(_TILT))
    return scores


def expected_counts(vocabulary: Vocabulary, weights: np.ndarray, words: pa.Array, counts: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the words of one language, each word counted so many times."""
    parts, owners = _cut(words)
    expected = np.zeros(len(vocabulary) + 1)
    for chosen, block in _blocks(parts):
        found, length = vocabulary.starts(block), block.shape[1]
        before = _forward(found, weights)[:, :, 0]
        after = np.zeros_like(before)
        after[length] = counts[owners[chosen]] / before[length]
        shares = [np.zeros(ids.shape) for ids in found]  # each at most its word's count
        for start in range(length - 1, -1, -1):
            for size in range(1, min(len(found), length - start) + 1):
                rest = weights[found[size - 1][:, start], 0] * after[start + size]
                after[start] += rest
                shares[size - 1][:, start] = before[start] * rest
        for ids, share_of in zip(found, shares):
            expected += np.bincount(ids.ravel(), share_of.ravel(), len(expected))
    return expected[:-1]


@dataclass(frozen=True)
class LanguageModels:
    """Languages with the probability of each piece (a row) in each language (a column)."""

    vocabulary: Vocabulary
    languages: list[str]
    probabilities: np.ndarray


def count_words(docs: DataFrame) -> DataFrame:
    """From (lang, text) the number of times that each word occurs in each language: (lang, word, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for texts in _slices(batch.column("text")):
                words, owners = _runs(texts)
                table = pa.table({"lang": batch.column("lang").take(pa.array(owners + first)), "word": words})
                first += len(texts)
                counted = table.group_by(["lang", "word"]).aggregate([([], "count_all")])
                yield from counted.rename_columns(["lang", "word", "n"]).cast(schema).to_batches()

    schema = pa.schema([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())])
    counted = docs.select("lang", "text").mapInArrow(count, "lang string, word string, n bigint")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def fit_languages(docs: DataFrame, pieces: list[bytes]) -> LanguageModels:
    """Learn the languages that ``lang`` names from all texts of ``docs``; rows without either are left out.

    Words are counted in Spark. What reaches the driver is one number for each
    piece and language: with 42,000 pieces, 340 kB a language. Without any
    word to learn from there are no languages, and every text is unknown.
    """
    vocabulary = Vocabulary(pieces)
    counts = count_words(docs.where("lang IS NOT NULL AND text IS NOT NULL")).checkpoint()
    languages = sorted(row.lang for row in counts.select("lang").distinct().collect())
    probabilities = np.full((len(vocabulary), len(languages)), 1 / len(vocabulary))
    for _ in range(TURNS if languages else 0):
        probabilities = _smoothed(_expected(counts, LanguageModels(vocabulary, languages, probabilities)))
    return LanguageModels(vocabulary, languages, probabilities)


def _expected(counts: DataFrame, models: LanguageModels) -> np.ndarray:
    """Expected piece counts over the whole word table, added up by piece in Spark."""
    get = share(counts.sparkSession, models)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = get()
        weights, total = held.vocabulary.tilted(held.probabilities), np.zeros_like(held.probabilities)
        for table in _gathered(batches):
            for lang in pc.unique(table["lang"]).to_pylist():
                own, column = table.filter(pc.equal(table["lang"], lang)), held.languages.index(lang)
                words, times = own["word"].combine_chunks(), own["n"].to_numpy()
                total[:, column] += expected_counts(held.vocabulary, weights[:, [column]], words, times)
        piece, column = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(piece), pa.array(column), pa.array(total[piece, column])], ["piece", "column", "n"]
        )

    rows = counts.mapInArrow(expect, "piece bigint, column bigint, n double")
    summed = rows.groupBy("piece", "column").agg(F.sum("n").alias("n")).toArrow()
    expected = np.zeros_like(models.probabilities)
    expected[summed["piece"].to_numpy(), summed["column"].to_numpy()] = summed["n"].to_numpy()
    return expected


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined into tables of about 200,000 rows, as large blocks are quicker by the word."""
    held, rows = [], 0
    for batch in batches:
        held, rows = [*held, batch], rows + len(batch)
        if rows >= 200_000:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _smoothed(expected: np.ndarray) -> np.ndarray:
    shared = expected.sum(axis=1, keepdims=True) + 1
    mixed = expected + SHARED * shared / shared.sum()
    return mixed / mixed.sum(axis=0)


def with_language(
    docs: DataFrame, models: LanguageModels, language_col: str = "lang_pred", score_col: str = "lang_score"
) -> DataFrame:
    """Add the likeliest language of each text and its probability among the learned ones.

    All languages are taken to be equally likely beforehand; ties go to the first
    by name. Texts that are null or have no letter get ``und`` and a score of 0.
    Existing columns of these names are replaced, others stay as they are.
    """
    get = share(docs.sparkSession, models)

    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        held = get()
        weights = held.vocabulary.tilted(held.probabilities)
        found = [_likeliest(held, weights, part) for part in _slices(texts)]
        languages, scores = (np.concatenate(column) for column in zip(*found)) if found else ([], [])
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    found = docs.withColumn("_language", predict(F.col("text").cast("string")))
    return found.withColumns({language_col: F.col("_language.language"), score_col: F.col("_language.score")}).drop("_language")


def _likeliest(models: LanguageModels, weights: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, owners = _runs(texts)
    names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    if not len(words) or not models.languages:
        return names, scores
    coded = words.dictionary_encode()
    each, numbers = word_scores(models.vocabulary, weights, coded.dictionary), coded.indices.to_numpy()
    firsts = np.flatnonzero(np.diff(owners, prepend=-1))
    totals = np.column_stack([np.add.reduceat(column[numbers], firsts) for column in each.T])
    names[owners[firsts]] = np.array(models.languages, object)[totals.argmax(axis=1)]
    scores[owners[firsts]] = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
    return names, scores
