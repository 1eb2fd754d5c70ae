from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    mutate_text,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import generate_labelled_text
from tests.support import collect_row_counts
from tillhouse.llm.queries import TOKENIZER
from tillhouse.llm.tokenizing import tokenizer_path
from tillhouse.session import run_concurrently

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"
PASSAGE = generate_text(9000, 120)
SHORT_WORDS = generate_text(9001, 51, "abcdefghijklmnop")
TEXTS = {
    **{seed: generate_labelled_text(seed, seed % 6 == 0) for seed in range(300)},
    **{
        seed: generate_text(seed, 80, "ch qu xa yo".split()) for seed in range(300, 330)
    },
    **{
        400: generate_text(400, 300),
        401: generate_text(400, 300),
        402: mutate_text(generate_text(400, 300), 0, 2),
    },
    **{seed: f"{generate_text(seed, 100)} {seed}{PASSAGE}" for seed in (410, 411)},
    **{seed: f"{generate_text(seed, 100)} {seed} {SHORT_WORDS}" for seed in (420, 421)},
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents = [
        (doc_id, text, "es" if 300 <= doc_id < 330 else "en", "web", len(text))
        for doc_id, text in TEXTS.items()
    ]
    labels = [
        (doc_id, 1, int(doc_id < 300 and doc_id % 6 == 0)) for doc_id in range(30, 330)
    ]
    table(spark, DOCUMENT_SCHEMA, documents, path=f"{corpus_dir}/documents.parquet")
    table(spark, LABEL_SCHEMA, labels, path=f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, folder, monkeypatch):
    outputs = {}
    materialize = corpus_pipeline.materialize
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df, name: outputs.setdefault(name, materialize(df, name)),
    )
    encoded_df = corpus_pipeline.run(spark, folder)
    non_toxic, deduplicated, trimmed, mixed = (
        collect_row_counts(df, "doc_id", "text", "n_chars")
        for df in list(outputs.values())[:-1]
    )

    def to_row_counts(texts: dict) -> Counter:
        return Counter((doc_id, text, len(text)) for doc_id, text in texts.items())

    expected = {
        doc_id: text for doc_id, text in TEXTS.items() if doc_id >= 300 or doc_id % 6
    }
    assert non_toxic == to_row_counts(expected)
    del expected[401], expected[402]
    assert deduplicated == to_row_counts(expected)
    assert len(SHORT_WORDS) < 400
    assert trimmed == to_row_counts(
        {
            doc_id: text.removesuffix(PASSAGE).removesuffix(SHORT_WORDS)
            for doc_id, text in expected.items()
        }
    )
    assert set(mixed) < set(trimmed) and all(
        mixed[row] > 1 for row in trimmed if 300 <= row[0] < 330
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    assert sorted(encoded_df.select("doc_id", "token_ids").collect()) == [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text, _ in sorted(mixed.elements())
    ]


EDGE_CASE_ROWS = [
    *((None, text, None, None, None) for text in EDGE_CASE_TEXTS),
    *[(31, "twice over", "en", "web", 10)] * 2,
]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(spark, folder, rows):
    documents = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    jobs = [
        lambda stage=stage: stage(spark, documents, folder).collect()
        for _, stage in corpus_pipeline.STAGES
    ]
    results = run_concurrently(spark, *jobs)
    assert list(map(len, results)) == ([10, 9, 10, 10, 10] if rows else [0] * 5)
    for result in filter(None, results[:-1]):
        assert list(result[0].asDict()) == documents.columns
        assert_input_columns_preserved(result)
