"""Language models over pieces against a plain sum over all segmentations, and on held-out texts. All texts are made up."""

import math
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockledger.llm.piece_languages import (
    Vocabulary, expected_counts, fit_languages, read_pieces, with_language, word_scores,
)

BYTES = [bytes([i]) for i in range(256)]
PIECES = [*BYTES, b" a", b"ab", b"aba", b"ba", b"bab", "é".encode(), b"abababab", b"longer than eight"]


def ways(word: bytes, pieces: set[bytes]) -> list[list[bytes]]:
    if not word:
        return [[]]
    return [[word[:n], *rest] for n in range(1, min(len(word), 8) + 1) if word[:n] in pieces for rest in ways(word[n:], pieces)]


def test_scores_and_counts_sum_over_all_segmentations():
    vocabulary = Vocabulary(PIECES)
    pieces = PIECES[: len(vocabulary)]
    probabilities = np.random.default_rng(1).random((len(pieces), 2))
    probabilities /= probabilities.sum(axis=0)
    of = {piece: probabilities[i] for i, piece in enumerate(pieces)}
    words, times = ["ababa", "abababab", "é", "ab", "x"], np.array([1, 2, 3, 1, 5])
    scores = word_scores(vocabulary, vocabulary.tilted(probabilities), pa.array(words))
    expected = np.zeros(len(pieces))
    for word, n, row in zip(words, times, scores):
        cuts = ways(b" " + word.encode(), set(pieces))
        weights = [math.prod(of[piece][0] for piece in cut) for cut in cuts]
        assert row == pytest.approx(np.log(sum(np.prod([of[piece] for piece in cut], axis=0) for cut in cuts)))
        for cut, weight in zip(cuts, weights):
            for piece in cut:
                expected[pieces.index(piece)] += n * weight / sum(weights)
    counted = expected_counts(vocabulary, vocabulary.tilted(probabilities)[:, [0]], pa.array(words), times)
    assert counted == pytest.approx(expected)


def test_vocabulary_must_hold_every_byte():
    with pytest.raises(ValueError):
        Vocabulary([b"a", b"b"])


def test_odd_texts(spark):
    texts = [("en", "the cat and the hat"), ("en", "then that"), ("de", "der Hund und die Katze"), (None, "the"), ("fr", None)]
    models = fit_languages(spark.createDataFrame(texts, "lang string, text string"), PIECES)
    assert models.languages == ["de", "en"]
    odd = [(0, None), (1, ""), (2, "12 + 3!"), (3, "THE HAT"), (4, "語" * 5000), (5, "und der Hund " * 20000), (3, "THE HAT")]
    docs = spark.createDataFrame([(*row, "clash") for row in odd], "doc_id int, text string, lang string")
    found = with_language(docs, models, "lang", "score").collect()
    assert [row.lang for row in found[:4]] == ["und", "und", "und", "en"] and found[5].lang == "de" and found[3] == found[6]
    assert all(0 <= row.score <= 1 for row in found)
    none = docs.limit(0)
    assert with_language(none, models).isEmpty()
    assert {row.lang for row in with_language(docs, fit_languages(none, PIECES), "lang").collect()} == {"und"}


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held = F.col("doc_id") % 4 == 1
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    found = with_language(docs.where(held), fit_languages(docs.where(~held), pieces))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
