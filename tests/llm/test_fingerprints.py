from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, avg, col, concat_ws, left, lit

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import fingerprints as fp


def make_paragraphs(start: int, end: int) -> str:
    return "\n".join(f"paragraph {number}" for number in range(start, end))


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb\nc",
        "c\n\n\na\nb\n",
        "a\nb\nc",
        "a\nb\nc\nc",
        "a\nb\nb\nc",
        "a\nbc",
        "A\nb\nc",
        "\n",
    ]
    documents = with_conflicting_columns(
        table(
            spark,
            DOCUMENT_SCHEMA,
            [(None, text) for text in [*texts, make_paragraphs(0, 20_000)]],
        )
    )
    rows = (
        fp.with_fingerprints(documents)
        .withColumn("written", fp.to_hex(col("fingerprint")))
        .collect()
    )
    assert_input_columns_preserved(rows)
    contents = [sorted(filter(None, (row.text or "").split("\n"))) for row in rows]
    for row, content in zip(rows, contents):
        assert [row.fingerprint == other.fingerprint for other in rows] == [
            content == other for other in contents
        ]
        assert bytes.fromhex(row.written) == np.array(row.fingerprint, ">u4").tobytes()
        assert any(row.fingerprint) == bool(content)


def test_incremental_updates_match_full_recomputation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\nb\n",
        *(generate_text(seed, 100) for seed in range(4)),
    ]
    rows = [
        (text, other, prefix_len)
        for text in texts
        for other in texts
        for prefix_len in (0, 1, 2, 200, 10**6)
    ]
    text, other, prefix_len = map(col, ("text", "other", "kept"))
    original = fp.compute_fingerprint(text)
    combined = fp.compute_fingerprint(concat_ws("\n", other, text))
    checks = [
        fp.insert(original, fp.split_paragraphs(other)) == combined,
        fp.delete(combined, fp.split_paragraphs(other)) == original,
        fp.combine_fingerprints(original, fp.compute_fingerprint(other)) == combined,
        fp.update_fingerprint_suffix(original, text, prefix_len, other)
        == fp.compute_fingerprint(concat_ws("", left(text, prefix_len), other)),
    ]
    assert set(
        table(spark, "text string, other string, kept int", rows)
        .select(*checks)
        .collect()
    ) == {(True,) * 4}


def test_delete_reverses_insert_after_wraparound(spark):
    paragraphs = array_repeat(lit("again"), 200_000)
    original = fp.compute_fingerprint(col("id").cast("string"))
    wrapped, is_restored = (
        spark.range(1)
        .select(
            fp.insert(original, paragraphs),
            fp.delete(fp.insert(original, paragraphs), paragraphs) == original,
        )
        .first()
    )
    assert is_restored and all(0 <= lane < 2**32 for lane in wrapped)


def test_corpus_fingerprint_is_independent_of_document_boundaries(spark):
    def hash_corpus(*texts: str | None) -> list[int]:
        documents = fp.with_fingerprints(
            table(spark, DOCUMENT_SCHEMA, enumerate(texts))
        )
        return documents.agg(fp.aggregate_fingerprints(col("fingerprint"))).first()[0]

    assert (
        hash_corpus(make_paragraphs(0, 50))
        == hash_corpus(make_paragraphs(30, 50), None, make_paragraphs(0, 30))
        != hash_corpus(make_paragraphs(1, 50))
    )
    assert hash_corpus() == [0] * fp.LANES


def test_cosine_similarity_estimates_paragraph_overlap(spark):
    cases = product(range(0, 4000, 50), (0, 5, 10, 20))
    rows = [
        (make_paragraphs(i, i + 20), make_paragraphs(i + gap, i + gap + 20), gap)
        for i, gap in cases
    ]
    pairs_df = table(
        spark,
        "text string, other string, gap int",
        [*rows, (None, "", -1), (None, "text", -2)],
    )
    similarity = fp.estimate_cosine_similarity(col("text"), col("other"))
    hashed_df = pairs_df.withColumns(
        {name: fp.compute_fingerprint(col(name)) for name in ("text", "other")}
    )
    means = dict(hashed_df.groupBy("gap").agg(avg(similarity)).collect())
    assert means == pytest.approx(
        {0: 1, 5: 0.75, 10: 0.5, 20: 0.05, -1: 1, -2: 0}, abs=0.04
    )


def test_plan_has_no_python_udf_or_shuffle(spark, capsys):
    fp.with_fingerprints(table(spark, DOCUMENT_SCHEMA, [])).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
