import random
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.token_files import TokenFiles, TokenLayout, write_token_files
from tillhouse.llm.tokenizing import tokenizer_path

EOS_TOKEN_ID = 1
ROWS = [
    (None, "no id"),
    *[(-(2**62), "again")] * 2,
    (-(2**62), "the same id"),
    *enumerate(EDGE_CASE_TEXTS),
    *((7 * seed, generate_text(seed, 200)) for seed in range(10, 400)),
]


def write(
    spark, rows: list, location: Path, layout: TokenLayout = TokenLayout()
) -> TokenFiles:
    documents = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, random.Random(0).sample(rows, len(rows)))
    )
    return write_token_files(
        documents,
        str(location),
        tokenizer_path("word_bpe_49k.json"),
        EOS_TOKEN_ID,
        layout,
    )


@pytest.fixture(scope="module")
def ids() -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for _, text in ROWS
    ]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def layout(request) -> TokenLayout:
    return TokenLayout(
        request.param, row_group_bytes=16 << 10, page_bytes=8 << 10, page_documents=4
    )


@pytest.fixture(scope="module")
def files(spread_spark, layout, tmp_path_factory) -> TokenFiles:
    return write(spread_spark, ROWS, tmp_path_factory.mktemp("tokens") / "set", layout)


def test_documents_round_trip_with_token_ids_and_offsets(files, ids):
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, offset, len(token_ids), token_ids)
        for (doc_id, _), offset, token_ids in zip(ROWS, offsets, ids)
    ]
    assert files.documents().orderBy("start").collect() == expected
    assert files.shards().count() == 4


def test_parquet_files_have_expected_order_encoding_row_groups_and_page_index(
    files, layout, ids
):
    shards = [
        pq.ParquetFile(path)
        for path in sorted(Path(files.location).glob("tokens/*.parquet"))
    ]
    assert [
        token_ids for shard in shards for token_ids in shard.read()["ids"].to_pylist()
    ] == ids
    assert all(shard.num_row_groups > 1 for shard in shards)
    columns = [shards[1].metadata.row_group(0).column(index) for index in range(5)]
    assert all(
        column.has_column_index and column.has_offset_index for column in columns
    )
    assert {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}[
        layout.encoding
    ] in columns[-1].encodings


@pytest.mark.parametrize(
    ("start", "end"), [(0, 1), (30_000, 30_100), (5, 10**9), (9, 9), (10**9, 10**10)]
)
def test_range_read_returns_requested_tokens(files, ids, start, end):
    rows = files.between(start, end).orderBy("start").collect()
    assert [token_id for row in rows for token_id in row.ids] == [
        token_id for token_ids in ids for token_id in token_ids
    ][start:end]


def test_selective_reads_use_predicate_pushdown_and_column_pruning(files, capsys):
    files.documents().filter("doc_id = 70").drop("ids").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,70)" in plan and "ids:array" not in plan
    files.between(30_000, 30_100).explain("formatted")
    assert "GreaterThan(end_in_shard," in capsys.readouterr().out


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(spark, tmp_path):
    assert write(spark, [], tmp_path).documents().collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write(spark, ROWS[:2], tmp_path)
