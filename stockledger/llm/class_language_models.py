"""Toxicity scores from the expressions of toxic and of ordinary texts.

This is simpler than a pair of Kneser-Ney models: it has discounts and shared
backoff counts, but no contexts and no continuation counts.

Expressions are runs of six bytes of the lower-cased text, which also catch
inflected and compound words. Their counts are the numbers of documents of a
class that hold them. Each class keeps its own discounted counts and gives the
discounted mass to backoff counts that both classes share, so an expression
that is rare in both says little about either. Every expression counted takes
part: their table is sent in blocks of bounded size, of which a task holds one at
a time.

A text is scored by the stretch of fixed length where the toxic model beats the
ordinary one by the largest log-likelihood per expression. The mean over a whole
text would hide one insult in a long article.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sharing import share_briefly

GRAM_BYTES = 6
STRETCH = 12
#: Expressions are sent in blocks of about this many (20 bytes each).
BLOCK_EXPRESSIONS = 2_000_000
#: Texts are looked up together up to this many expressions, so blocks are read less often.
LOOKUP_EXPRESSIONS = 4_000_000
#: Spreads expressions over blocks evenly, whatever their last byte.
_SPREAD = 1_000_003
#: The two-parameter calibration is fitted on at most this many labelled texts.
CALIBRATION_ROWS = 4000
#: Up to this many labels (12 bytes each) are sent to the documents; more are joined by a shuffle.
BROADCAST_LABELS = 1_000_000


def gram_codes(text: str | None) -> np.ndarray:
    """The six-byte runs of a text as integers, white space squeezed."""
    words = b" ".join((text or "").lower().encode("utf-8", "surrogatepass").split())
    if not words:
        return np.zeros(0, np.int64)
    data = np.frombuffer(b" " * (GRAM_BYTES - 1) + words + b" ", np.uint8).astype(np.int64)
    codes = np.zeros(len(data) - GRAM_BYTES + 1, np.int64)
    for k in range(GRAM_BYTES):
        codes = (codes << 8) | data[k : k + len(codes)]
    return codes


def expression_counts(labelled: DataFrame) -> DataFrame:
    """From (text, toxic) the number of ordinary and toxic texts that hold each expression."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000).to_pydict()
                held = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)]]
                for text, toxic in zip(part["text"], part["toxic"], strict=True):
                    held[toxic].append(np.unique(gram_codes(text)))
                for toxic, found in enumerate(held):
                    grams, texts = np.unique(np.concatenate(found), return_counts=True)
                    none = np.zeros(len(grams), np.int64)
                    yield pa.record_batch(
                        {"gram": grams, "ordinary": none if toxic else texts, "toxic": texts if toxic else none}
                    )

    return (
        labelled.mapInArrow(count, "gram bigint, ordinary bigint, toxic bigint")
        .groupBy("gram")
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    )


def _log_ratio(totals: dict, ordinary: Column, toxic: Column) -> Column:
    """Toxic over ordinary log-likelihood of an expression with these counts."""
    shared = (F.col("ordinary") + F.col("toxic")) / F.lit(float(totals["ordinary"] + totals["toxic"]))

    def likelihood(counted: Column, side: str) -> Column:
        once, twice, total = (float(totals[f"{name}{side}"]) for name in ("once_", "twice_", ""))
        discount = once / (once + 2 * twice) if once else 0.5
        left = discount * float(totals[f"kinds_{side}"]) / total
        return F.greatest(counted - F.lit(discount), F.lit(0.0)) / F.lit(total) + F.lit(left) * shared

    return F.log(likelihood(toxic, "toxic") / likelihood(ordinary, "ordinary"))


@dataclass
class ToxicityModel:
    """Log ratios of all expressions in blocks, and the calibration of a text's best stretch.

    A block holds sorted expressions and three rows of ratios: as counted, and if
    one ordinary or one toxic text did not count.
    """

    blocks: list[Callable[[], tuple[np.ndarray, np.ndarray]]] = field(default_factory=list)
    slope: float = 1.0
    offset: float = 0.0

    def evidence(self, texts: list[str | None], labels: list[int] | None = None) -> np.ndarray:
        """The largest mean log ratio of a stretch of each text; labels leave the texts' own counts out."""
        out, waiting, size = [], [], 0
        for place, text in enumerate(texts):
            waiting.append(gram_codes(text))
            size += len(waiting[-1])
            if size >= LOOKUP_EXPRESSIONS or place == len(texts) - 1:
                own = labels and labels[place + 1 - len(waiting) : place + 1]
                out += self._best_stretches(waiting, own)
                waiting, size = [], 0
        return np.array(out, np.float64)

    def _best_stretches(self, texts: list[np.ndarray], labels: list[int] | None) -> list[float]:
        codes, sizes = np.concatenate(texts), [len(text) for text in texts]
        values = np.zeros(len(codes), np.float32)
        rows = np.repeat(np.array(labels, np.int8) + 1, sizes) if labels else np.zeros(1, np.int8)
        for number, block in enumerate(self.blocks):
            grams, ratios = block()
            for start in range(0, len(codes) if len(grams) else 0, 1 << 19):
                part = codes[start : start + (1 << 19)]
                places = np.flatnonzero(part % _SPREAD % len(self.blocks) == number)
                at = np.minimum(np.searchsorted(grams, part[places]), len(grams) - 1)
                row = rows[start + places] if labels else 0
                values[start + places] = np.where(grams[at] == part[places], ratios[row, at], 0)
        best = []
        for text in np.split(values, np.cumsum(sizes)[:-1]):
            sums, width = np.concatenate([[0.0], np.cumsum(text, dtype=np.float64)]), min(STRETCH, len(text))
            best.append(float((sums[width:] - sums[: len(sums) - width]).max() / STRETCH) if width else 0.0)
        return best

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.evidence(texts) + self.offset, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from the texts that ``labels`` (id, toxic) marks 0 or 1.

    Counts cover every labelled text. Other labels, null ids and ids without a
    text are left out. Without a toxic or an ordinary example every text gets
    the same score.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sent = F.broadcast(marks) if marks.count() <= BROADCAST_LABELS else marks
    counts = expression_counts(texts.join(sent, "id").select("text", "toxic")).checkpoint()
    sides = [
        each
        for side in ("ordinary", "toxic")
        for each in (
            F.coalesce(F.sum(side), F.lit(0)).alias(side),
            F.count_if(F.col(side) > 0).alias(f"kinds_{side}"),
            F.count_if(F.col(side) == 1).alias(f"once_{side}"),
            F.count_if(F.col(side) == 2).alias(f"twice_{side}"),
        )
    ]
    totals = counts.agg(F.count("*").alias("kinds"), *sides).first().asDict()
    if not totals["ordinary"] or not totals["toxic"]:
        return ToxicityModel(slope=0.0, offset=30.0 if totals["toxic"] else -30.0)
    model = ToxicityModel(_send_blocks(counts, totals))

    @F.arrow_udf("double")
    def evidence(text: pa.Array, label: pa.Array) -> pa.Array:
        return pa.array(model.evidence(text.to_pylist(), label.to_pylist()), pa.float64())

    sample = marks.orderBy(F.xxhash64("id"), "id").limit(CALIBRATION_ROWS)
    seen = texts.join(F.broadcast(sample), "id").select(evidence("text", "toxic").alias("x"), "toxic").toArrow()
    model.slope, model.offset = _logistic(seen["x"].to_numpy(), seen["toxic"].to_numpy())
    return model


def _send_blocks(counts: DataFrame, totals: dict) -> list[Callable[[], tuple[np.ndarray, np.ndarray]]]:
    """Send the log ratios of all expressions to the executors, gathering one block at a time."""
    ordinary, toxic = F.col("ordinary"), F.col("toxic")
    ratios = {
        "ratio": _log_ratio(totals, ordinary, toxic),
        "less_ordinary": _log_ratio(totals, F.greatest(ordinary - 1, F.lit(0)), toxic),
        "less_toxic": _log_ratio(totals, ordinary, F.greatest(toxic - 1, F.lit(0))),
    }
    table = counts.select("gram", *(ratio.cast("float").alias(name) for name, ratio in ratios.items()))
    number, sent = -(-totals["kinds"] // BLOCK_EXPRESSIONS), []
    for block in range(number):
        part = table.where(F.col("gram") % _SPREAD % number == block).toArrow().sort_by("gram")
        sent.append(share_briefly(counts.sparkSession, (part["gram"].to_numpy(), np.stack([part[name].to_numpy() for name in ratios]))))
    return sent


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic curve, by Newton's method."""
    inputs, weights = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (p - y) + ridge * weights
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + ridge * np.eye(2)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the score of each text, from 0 to 1. A null text scores like an empty one."""

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(model.scores(text.to_pylist()), pa.float64())

    return docs.withColumn(score_col, score.asNondeterministic()(F.col(text_col)))
