"""Quality filtering by robust multivariate outliers.

Every text gets a few statistics. Texts that break plain rules fail at once. For
the rest, the minimum covariance determinant (MCD) method estimates centre and
scatter of the transformed statistics for each language and source from the
closest three quarters of the texts, so junk cannot bend the estimate, and texts
far away by Mahalanobis distance are rejected.

All work is done by built-in column functions on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\f\r"

#: Share of a group's texts that the estimate rests on.
SUPPORT = 0.75
#: Concentration steps; the estimate rarely moves after the fourth.
STEPS = 5
#: Groups with fewer texts are judged with all texts of their language, and then with all texts.
LEAST_TEXTS = 100
#: Up to this many groups, their estimates (about 150 bytes each) are sent to all texts; more are joined by a shuffle.
BROADCAST_GROUPS = 100_000
#: Chi-squared values with four degrees of freedom at SUPPORT and at 0.9999.
SUPPORT_DISTANCE, LARGEST_DISTANCE = 5.385, 23.51

_DIMENSIONS = ("x0", "x1", "x2", "x3")
#: Standard deviations are taken to be at least this large, as most texts share a value of zero.
_LEAST_DEVIATION = {"x0": 0.2, "x1": 0.3, "x2": 0.08, "x3": 0.15}


def with_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ``STATISTICS`` of a text, all zero for a null one.

    ``word_chars`` counts code points in words, ``n_dup_lines`` lines with a word
    that equal an earlier line, and ``n_repeat_words`` words in runs of three
    words that the text holds twice or more.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def without(characters: str) -> Column:
        return F.length(F.translate(text, characters, ""))

    space = "[\\x20\\x09-\\x0D]+"
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE_SPACE, "")) > 0)
    runs = "transform(sequence(0, size(_words) - 3), i -> xxhash64(_words[i], _words[i + 1], _words[i + 2]))"
    twice = "(k > 0 and _sorted[k - 1].run = x.run) or (k < size(_sorted) - 1 and _sorted[k + 1].run = x.run)"
    covered = "size(array_distinct(flatten(transform(_places, i -> array(i, i + 1, i + 2)))))"
    return (
        docs.withColumns({"_words": F.filter(F.split(text, space), lambda word: word != ""), "_lines": lines})
        .withColumn("_runs", F.when(F.size("_words") >= 3, F.expr(runs)))
        .withColumn(
            "_sorted",
            F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), F.sort_array(F.expr("transform(_runs, (x, i) -> struct(x as run, i as at))"))),
        )
        .withColumn("_places", F.expr(f"transform(filter(_sorted, (x, k) -> {twice}), x -> x.at)"))
        .withColumns(
            {
                "n_words": F.size("_words").cast("bigint"),
                "word_chars": without(WHITE_SPACE).cast("bigint"),
                "n_symbols": (F.length(text) - without(SYMBOLS)).cast("bigint"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
                "n_repeat_words": F.when(F.col("_places").isNotNull(), F.expr(covered)).otherwise(0).cast("bigint"),
            }
        )
        .drop("_words", "_lines", "_runs", "_sorted", "_places")
    )


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Keep or reject each text: id, ``STATISTICS``, ``base_failed``, ``distance``, ``kept``.

    A text fails at once with fewer than 50 words or if over half of its words
    stand in repeated runs. ``distance`` is the squared Mahalanobis distance from
    the text's group, null for texts that failed. Null languages and sources
    form groups of their own. Repeated rows are judged alike.
    """
    words, characters = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    measured = (
        with_text_statistics(
            docs.select(
                F.col(id_col).alias("id"),
                F.col(text_col).alias("text"),
                F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
                F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
            )
        )
        .drop("text")
        .withColumns(
            {
                "base_failed": F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"),
                "x0": F.log(words),
                "x1": F.col("word_chars") / words,
                "x2": F.sqrt(F.col("n_symbols") / characters),
                "x3": F.sqrt(F.col("n_repeat_words") / words),
            }
        )
        .checkpoint()
    )
    sound = measured.where("not base_failed")
    sizes = sound.groupBy("lang", "source").agg(F.count("*").alias("texts"))
    by_lang = sizes.groupBy("lang").agg(F.sum("texts").alias("lang_texts"), F.min("texts").alias("least_texts"))
    least = by_lang.agg(F.min("lang_texts").alias("least_lang_texts"))
    own, of_lang = F.to_json(F.struct("lang", "source")), F.to_json(F.struct("lang"))
    large, large_lang = F.col("texts") >= LEAST_TEXTS, F.col("lang_texts") >= LEAST_TEXTS
    # A text counts in every group that some source is judged by, not only in the one that judges it.
    counts_in = F.array_compact(
        F.array(
            F.when(large, own),
            F.when(large_lang & (F.col("least_texts") < LEAST_TEXTS), of_lang),
            F.when(F.col("least_lang_texts") < LEAST_TEXTS, F.lit("")),
        )
    )
    groups = (
        sizes.join(by_lang, "lang")
        .crossJoin(least)
        .select("lang", "source", F.when(large, own).when(large_lang, of_lang).otherwise("").alias("group"), counts_in.alias("counts_in"))
        .checkpoint()
    )
    sound = sound.join(groups, ["lang", "source"]).select(F.explode("counts_in").alias("group"), *_DIMENSIONS)
    estimate = _robust_estimate(sound)
    beside = _sender(estimate)
    groups = groups.drop("counts_in")
    judged = measured.join(groups, ["lang", "source"], "left").join(beside(estimate), "group", "left")
    distance = F.when(~F.col("base_failed"), _distance(judged) * F.col("scale"))
    return judged.withColumn("distance", distance).select(
        F.col("id").alias(id_col), *STATISTICS, "base_failed", "distance", (F.coalesce("distance", F.lit(1e9)) <= LARGEST_DISTANCE).alias("kept")
    )


def _robust_estimate(rows: DataFrame) -> DataFrame:
    """For each group the centre, the Cholesky factor of the scatter, and the scale of distances."""
    middle = rows.groupBy("group").agg(*(F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(x) for x in _DIMENSIONS))
    start = {f"m_{x}": F.col(x)[1].cast("double") for x in _DIMENSIONS}
    for i, x in enumerate(_DIMENSIONS):
        deviation = F.greatest((F.col(x)[2] - F.col(x)[0]) / 1.349, F.lit(_LEAST_DEVIATION[x]))
        start |= {f"l_{i}{j}": deviation if i == j else F.lit(0.0) for j in range(i + 1)}
    estimate = middle.select("group", *(column.alias(name) for name, column in start.items())).checkpoint()
    beside = _sender(estimate)
    for _ in range(STEPS):
        joined = rows.join(beside(estimate), "group")
        near = joined.select("group", *_DIMENSIONS, _distance(joined).alias("distance"))
        limit = near.groupBy("group").agg(F.percentile_approx("distance", F.lit(SUPPORT), F.lit(10000)).alias("limit"))
        half = near.join(beside(limit), "group").where("distance <= limit")
        pairs = [(i, j) for i in range(len(_DIMENSIONS)) for j in range(i + 1)]
        moments = half.groupBy("group").agg(
            F.first("limit").alias("limit"),
            *(F.avg(x).alias(f"m_{x}") for x in _DIMENSIONS),
            *(F.covar_pop(_DIMENSIONS[i], _DIMENSIONS[j]).alias(f"c_{i}{j}") for i, j in pairs),
        )
        estimate = _cholesky(moments).checkpoint()
    joined = rows.join(beside(estimate), "group")
    limit = joined.select("group", _distance(joined).alias("distance")).groupBy("group")
    limit = limit.agg(F.percentile_approx("distance", F.lit(SUPPORT), F.lit(10000)).alias("limit"))
    # Where most texts are alike, distances shrink, but never so much that small differences count as large.
    return estimate.join(limit, "group").withColumn("scale", SUPPORT_DISTANCE / F.greatest("limit", F.lit(SUPPORT_DISTANCE))).drop("limit").checkpoint()


def _sender(groups: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """How to join a table with one row for each group: sent to all rows while groups are few, as most rows may be of one."""
    return F.broadcast if groups.count() <= BROADCAST_GROUPS else lambda table: table


def _cholesky(moments: DataFrame) -> DataFrame:
    """Replace the covariances c_ij by the lower factor l_ij, variances raised to their least value."""
    for i, x in enumerate(_DIMENSIONS):
        for j in range(i + 1):
            rest = F.col(f"c_{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}{k}") * F.col(f"l_{j}{k}")
            value = F.sqrt(F.greatest(rest, F.lit(0.0)) + F.lit(_LEAST_DEVIATION[x] ** 2)) if i == j else rest / F.col(f"l_{j}{j}")
            moments = moments.withColumn(f"l_{i}{j}", value)
    return moments.select("group", *(c for c in moments.columns if c[:2] in ("m_", "l_")))


def _distance(rows: DataFrame) -> Column:
    """Squared Mahalanobis distance, by solving with the Cholesky factor."""
    solved: list[Column] = []
    for i, x in enumerate(_DIMENSIONS):
        rest = rows[x] - rows[f"m_{x}"]
        for k, before in enumerate(solved):
            rest = rest - rows[f"l_{i}{k}"] * before
        solved.append(rest / rows[f"l_{i}{i}"])
    return sum((x * x for x in solved[1:]), solved[0] * solved[0])
