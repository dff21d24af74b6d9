"""Finds what is wrong in the structure of conversations and repairs it by the cheapest edits.

A well-formed conversation has an optional system turn, then user and assistant
turns in alternation, ending with the assistant. The edits are searched per
conversation on a byte for each turn; texts join again afterwards and pass as a
stream, so a very long conversation needs little memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .edit_paths import ASSISTANT, CUT, OTHER, SOUND, SYSTEM, UNUSABLE, USER, cheapest_edits
from .ordered_digests import digest_runs

SPACE = " \t\n\v\f\r"
NOTHING = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"  # SHA-256 of an empty text
_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}


def _order() -> list:
    return [F.asc_nulls_first("turn"), "role", "_start", "_a", "_b"]


def _text(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _keyed(turns: DataFrame) -> DataFrame:
    """Turns without nulls in role and text, with the start and 128 bits of digest of the text to compare them by."""
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), _text("role").alias("role"), _text("text").alias("text"))
    return rows.withColumns({"_start": F.left("text", F.lit(64)), "_a": F.xxhash64("role", "text"), "_b": F.xxhash64(F.lit("second"), "text", "role")})


def plan_repairs(turns: DataFrame) -> DataFrame:
    """From (conv_id, turn, role, text) one row for each conversation: its faults and the edits that repair it.

    Turns are taken in order of ``turn``, nulls first and ties by role, the text's first 64 characters and its
    digest. A null role or text is empty. A turn is blank without a character other than white space; else duplicate, if an earlier one
    has the same role and text; else truncated, if its last such character is none of ``.!?``. ``gaps`` counts the numbers
    missing between the first and the last turn, ``illegal`` the neighbours whose speakers may not follow each other. ``cost`` and
    ``audit`` give the cheapest edits by initial: Keep, Rerole, Delete, Insert (see ``edit_paths``). Speakers go by the first
    letter of their role.
    """
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    speaker = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    marked = _keyed(turns).select("conv_id", "turn", "role", "_start", "_a", "_b", speaker.alias("_speaker"), last.alias("_last"))
    copies = Window.partitionBy("conv_id", "_a", "_b").orderBy(F.asc_nulls_first("turn"))
    fault = F.when(F.col("_last") == "", "b").when(F.row_number().over(copies) > 1, "d").when(F.col("_last").isin(*".!?"), "").otherwise("t")
    ordered = marked.withColumn("_fault", fault).repartition("conv_id").sortWithinPartitions("conv_id", *_order(), F.col("_fault") == "d")
    conv_type = ordered.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{name} bigint" for name in _COUNTS)
    return ordered.select("conv_id", "turn", "_speaker", "_fault").mapInArrow(_plan, f"conv_id {conv_type}, {counts}, audit string")


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types: list[pa.DataType] = []

    def rows() -> Iterator[tuple]:
        for batch in batches:
            types[:] = [batch.column(0).type]
            yield from zip(*[column.to_pylist() for column in batch.columns])

    def packed() -> pa.RecordBatch:
        arrays = [pa.array(column) for column in zip(*plans)]
        return pa.RecordBatch.from_arrays([arrays[0].cast(types[0]), *arrays[1:]], ["conv_id", *_COUNTS, "audit"])

    remembered = lru_cache(maxsize=200_000)(cheapest_edits)  # most short conversations share few patterns

    def edits_of(codes: bytes) -> tuple[int, str]:
        return (remembered if len(codes) <= 12 else cheapest_edits)(codes)

    plans: list[tuple] = []
    for conversation, turns in groupby(rows(), key=lambda row: row[0]):
        plans.append((conversation, *_judge(turns, edits_of)))
        if len(plans) == 5000:
            yield packed()
            plans = []
    if plans:
        yield packed()


def _judge(turns: Iterator[tuple], edits_of: Callable[[bytes], tuple[int, str]]) -> tuple:
    """The counts and the edits of one conversation, read turn by turn."""
    states = {"": SOUND, "t": CUT, "b": UNUSABLE, "d": UNUSABLE}
    codes, faults, illegal = bytearray(), {"b": 0, "d": 0, "t": 0, "": 0}, 0
    first = number = before = None
    distinct = 0
    for _, turn, speaker, fault in turns:
        codes.append(speaker + states[fault])
        faults[fault] += 1
        illegal += before is not None and (before, speaker) not in _LEGAL
        before = speaker
        if turn is not None and turn != number:
            first, number, distinct = turn if first is None else first, turn, distinct + 1
    gaps = number - first + 1 - distinct if distinct else 0
    cost, audit = edits_of(bytes(codes))
    return gaps, faults["b"], faults["d"], faults["t"], illegal, cost, audit


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits of ``plans``: (conv_id, turn, role, text, edit), numbered from 0.

    Rows of a conversation lie together in one partition, in order. Inserted turns have an empty text.
    """
    rows = _keyed(turns).withColumn("audit", F.lit(None).cast("string"))
    led = rows.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    led = led.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order())
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {conv_type}, turn bigint, role string, text string, edit string"
    return led.select("conv_id", "audit", "role", "text").mapInArrow(_edit, schema)


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each conversation's edits, which come before its turns."""
    edits, conversation, place, role = iter(""), None, 0, ""
    out: list[tuple] = []

    def write(edit: str, text: str, kept: str | None = None) -> None:
        nonlocal place, role
        role = kept if kept is not None else "assistant" if role[:1] == "u" else "user"
        out.append((conversation, place, role, text, edit))
        place += 1

    def packed() -> pa.RecordBatch:
        arrays = [pa.array(column) for column in zip(*out)]
        return pa.RecordBatch.from_arrays([arrays[0].cast(conv_type), *arrays[1:]], ["conv_id", "turn", "role", "text", "edit"])

    for batch in batches:
        conv_type = batch.column(0).type
        for conv_id, audit, given, text in zip(*[column.to_pylist() for column in batch.columns]):
            if audit is not None:
                for edit in edits:  # inserts after the last turn of the conversation before
                    write(edit, "")
                edits, conversation, place, role = iter(audit), conv_id, 0, ""
                continue
            for edit in edits:
                if edit == "I":
                    write(edit, "")
                    continue
                if edit != "D":
                    write(edit, text, given if edit == "K" else None)
                break
        if out:
            yield packed()
            out = []
    for edit in edits:
        write(edit, "")
    if out:
        yield packed()


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The columns of ``plan_repairs`` with a digest of each repaired conversation.

    ``repaired_sha256`` digests the repaired turns, each as ``role:text``, joined by line breaks. ``conversations`` may list all
    ids (conv_id) to report on; those without turns have no faults and no edits.
    """
    plans = plan_repairs(turns).checkpoint()
    repaired = repaired_turns(turns, plans).select("conv_id", F.concat_ws(":", "role", "text").alias("_line"))
    report = plans.join(digest_runs(repaired, "conv_id", "_line", "repaired_sha256", "\n"), "conv_id", "left")
    if conversations is not None:
        report = conversations.select("conv_id").distinct().join(report, "conv_id", "left")
    return report.select(
        "conv_id", *[F.coalesce(name, F.lit(0)).alias(name) for name in _COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(NOTHING)).alias("repaired_sha256"),
    )
