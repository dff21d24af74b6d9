"""The corpus queries and the pipeline on a folder of small tables, against plain Python. All texts are made up."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from stockledger.llm import queries as Q

WORD = re.compile("[^\x20\x09-\x0d]+")
VOCABULARY = [a + b + c for a in "bdfgklmn" for b in ("ar", "el", "io", "ou", "un", "é") for c in ("", "ta", "so")]


def words(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


ITEM = words(900, 30)
TEXTS = {
    1: words(1, 200),
    2: words(1, 200),
    3: f"{words(1, 200)} more",
    4: f"{words(4, 90)} {ITEM} {words(5, 90)}",
    5: f"{words(6, 80)} write to ann.b9@mail.example.com {words(7, 20)}",
    6: f'Ä😀 password: "{"Zq9" * 6}" and AKIA{"Q" * 20} {"0f" * 10} token=short {"ab" * 9}',
    7: "same line here\n" * 40 + "last | line #1 *",
    8: words(8, 20_000),
    9: "",
    10: None,
    11: " \n\t ",
    12: f"{words(12, 30)}\n{words(12, 30)}\n{words(13, 9)}",
    **{i: f"{words(i, 70)} {'grumblefool ' * 2 if i % 4 == 0 else ''}{words(i + 5000, 60)}" for i in range(100, 400)},
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, text, None if i == 5 else "en", None if i == 6 else f"s{i % 2}", len(text or "")) for i, text in TEXTS.items()]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(100, 400)] + [(100, 0, None), (None, 0, 1)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_secret_columns(spark, folder):
    kinds = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
        "access": ("(AKIA[A-Z0-9]+)", 18),
        "hex": ("([0-9a-f]+)", 16),
    }
    rows = {row.doc_id: row for row in Q.secret_findings(spark, folder).collect()}
    assert rows.keys() == TEXTS.keys()
    for doc, text in TEXTS.items():
        found = [
            (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
            for rank, (kind, (pattern, least)) in enumerate(kinds.items())
            for m in re.finditer(pattern, text or "")
            if len(m[1]) >= least
        ]
        base = ",".join(name for *_, name in sorted(found))
        assert rows[doc].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        counts = Counter(name.split(":")[0] for *_, name in found)
        assert (rows[doc].n_assign, rows[doc].n_access, rows[doc].n_hex) == tuple(counts[kind] for kind in kinds)


def test_quality_columns(spark, folder):
    rows = {row.doc_id: row for row in Q.quality_verdicts(spark, folder).collect()}
    assert rows.keys() == TEXTS.keys()
    for doc, text in TEXTS.items():
        text = text or ""
        found, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        runs = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        often = Counter(runs)
        repeated = len({j for i, run in enumerate(runs) if often[run] > 1 for j in range(i, i + 3)})
        expected = len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeated
        row = rows[doc]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(found) < 50 or 100 * repeated > 50 * len(found)) and not (row.base_failed and row.kept)


def test_shard_columns(spark, folder):
    rows = Q.balanced_shards(spark, folder).collect()
    assert len(rows) == len(TEXTS) and {row.law for row in rows} == {"bytes"}
    for row in rows:
        data = (TEXTS[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 1, zlib.crc32(data)) and 0 <= row.shard < 16
    for shard in range(16):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_toxicity_columns(spark, folder):
    rows = {row.doc_id: row for row in Q.toxicity_scores(spark, folder).collect()}
    assert rows.keys() == TEXTS.keys()
    for doc, row in rows.items():
        assert row.held_out == (zlib.crc32(str(doc).encode()) % 4 == 2) and row.predicted == int(row.score >= 0.3) and 0 <= row.score <= 1
    assert all(row.predicted == int(doc % 4 == 0) for doc, row in rows.items() if doc >= 100 and row.held_out)


def test_pipeline_keeps_what_no_stage_rejects(spark, folder):
    rows = {row.doc_id: row for row in corpus_pipeline.run(spark, folder).collect()}
    rejected = {2, 3, 4} | {i for i in TEXTS if i >= 100 and i % 4 == 0}
    assert rows.keys() == TEXTS.keys() - rejected
    assert "ann.b9" not in rows[5].decoded and rows[5].decoded.startswith(words(6, 80))
    assert rows[1].decoded == TEXTS[1] and rows[8].decoded == TEXTS[8] and rows[10].decoded == rows[9].decoded == ""
