"""Secret scanning that tells live credentials from copied examples.

Texts are searched for assignments to secret-like names, cloud access keys, long
hexadecimal strings and other long random-looking tokens. Each value's hash is
then counted over the whole corpus: a value in many repositories or with many owners
is an example that people copied, one that stays in few looks like a live credential.
Random-looking tokens have no other mark of a secret, so only live-looking ones
are reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in order, with their pattern, the group that is the secret, and its least length.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: A long token with small and capital letters and digits.
RANDOM = "random"
_RANDOM_TOKEN = r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])(?=[a-z0-9]*[A-Z])(?=[A-Z0-9]*[a-z])[A-Za-z0-9]{20,}"
#: Values held by more owners than this are taken for examples.
LIVE_OWNERS = 2
#: So are values in more repositories than this, even if all are of one owner.
LIVE_REPOSITORIES = 3

_FINDING = "struct<start:int,rank:int,end:int,kind:string,value:bigint>"


def _findings(text: Column, kind: str, pattern: str, group: int, least: int, rank: int) -> Column:
    """Places of the matches, from the lengths of the matches and of the text between them."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    between = F.split(text, pattern, -1)
    parts = F.arrays_zip(whole.alias("whole"), values.alias("value"), between.alias("between"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_FINDING}>").alias("found"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["between"])
        end = start + F.coalesce(F.length(part["whole"]), F.lit(0))
        finding = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), F.xxhash64(part["value"]).alias("value")
        )
        found = F.when(F.length(part["value"]) >= least, F.concat(state["found"], F.array(finding))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(parts, empty, add, lambda state: state["found"])).otherwise(empty["found"])


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repository: Column | None = None,
    live_owners: int = LIVE_OWNERS,
    live_repositories: int = LIVE_REPOSITORIES,
) -> DataFrame:
    """The secrets of each text, with the spread of each value over the corpus.

    Returns one row for each input row: ``id_col`` and ``findings``, sorted by
    place, each with start, end (code points, exclusive), kind, ``owners`` and
    ``repositories`` (distinct ones that hold the value) and ``live``. The
    repository defaults to the owner. Null owners count as one owner; a null
    text holds no secrets. Repeated rows keep their own findings.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kinds = [*KINDS.items(), (RANDOM, (_RANDOM_TOKEN, 0, 20))]
    owner = F.coalesce(F.col(owner_col).cast("string"), F.lit(""))
    found = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        owner.alias("owner"),
        (owner if repository is None else F.coalesce(repository.cast("string"), F.lit(""))).alias("repository"),
        F.concat(*(_findings(text, kind, *rule, rank) for rank, (kind, rule) in enumerate(kinds))).alias("found"),
    ).checkpoint()
    each = found.select("row", "owner", "repository", F.explode("found").alias("finding")).withColumn("value", F.col("finding.value"))
    spread = (
        each.select("value", "owner", "repository")
        .distinct()
        .groupBy("value")
        .agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    )
    live = (F.col("owners") <= live_owners) & (F.col("repositories") <= live_repositories)
    judged = (
        each.join(spread, "value")
        .where((F.col("finding.kind") != RANDOM) | live)
        .groupBy("row")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        *(F.col(f"finding.{name}").alias(name) for name in ("start", "rank", "end", "kind")), "owners", "repositories", live.alias("live")
                    )
                )
            ).alias("findings")
        )
    )
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,owners:bigint,repositories:bigint,live:boolean>>")
    return found.select("row", "id").join(judged, "row", "left").select(F.col("id").alias(id_col), F.coalesce("findings", none).alias("findings"))


def spans_text(findings: Column) -> Column:
    """Findings as kind:start:end, joined by commas."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
