"""Small test corpora and pure-Python reference implementations of the corpus operators.

All test texts are synthetic: random syllables with injected duplicates, repeated passages and toxic words.
"""

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tillhouse.scratch import scratch_location

DOCUMENT_SCHEMA = "doc_id long, text string"
# Names that collide with the operators' temporary columns or require quoting.
CONFLICTING_COLUMNS = (
    "row",
    "_row",
    "id",
    "node",
    "size",
    "digest",
    "_result",
    "_cut",
    "_score",
    "_copy",
    "label",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "Zwei Wörter",
    "日本語のテキスト 🙂",
    "x" * 5000,
    "\x00\x00 \x00",
]

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu ré kö".split()


def generate_text(
    seed: int, n_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate random sentences with about twenty words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [80, 7, 8, 5])[0] for word in words
    ).strip()


def mutate_text(text: str, seed: int, n_changes: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_changes):
        words[rng.randrange(len(words))] = f"other{rng.randrange(20)}"
    return " ".join(words)


def table(
    spark: SparkSession,
    schema: str,
    rows: Iterable[Sequence],
    n_files: int = 3,
    path: str | None = None,
):
    """Write the rows across ``n_files`` Parquet files and read them back as a DataFrame."""
    arrow_schema, rows = to_arrow_schema(DataType.fromDDL(schema)), list(rows)
    table_dir = Path(path or scratch_location(spark, "rows"))
    table_dir.mkdir(parents=True)
    for part in range(n_files):
        records = [
            dict(zip(arrow_schema.names, row, strict=True))
            for row in rows[part::n_files]
        ]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), table_dir / f"{part}.parquet"
        )
    return spark.read.schema(schema).parquet(str(table_dir))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'own' as `{name}`" for name in CONFLICTING_COLUMNS))


def assert_input_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS
    )


def brute_force_components(
    items: Sequence, is_linked: Callable[[object, object], bool]
) -> list[tuple[int, int]]:
    """Return each item's degree and the smallest index in its connected component, by comparing all pairs."""
    neighbours = [[] for _ in items]
    component_ids = {}
    for i, j in combinations(range(len(items)), 2):
        if is_linked(items[i], items[j]):
            neighbours[i].append(j)
            neighbours[j].append(i)
    for start in range(len(items)):
        queue = [start]
        for node in queue:
            if node not in component_ids:
                component_ids[node] = start
                queue += neighbours[node]
    return [(len(neighbours[i]), component_ids[i]) for i in range(len(items))]


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def repeated_byte_masks(texts: Sequence[str | None], width: int) -> list[np.ndarray]:
    """Return a boolean mask per text, marking the bytes covered by a repeated byte n-gram."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        content[i : i + width]
        for content in contents
        for i in range(len(content) - width + 1)
    )
    masks = [np.zeros(len(content), bool) for content in contents]
    for content, mask in zip(contents, masks):
        for i in range(len(content) - width + 1):
            if counts[content[i : i + width]] > 1:
                mask[i : i + width] = True
    return masks


def repeated_word_masks(texts: Sequence[str | None], width: int) -> list[np.ndarray]:
    """Return a boolean mask per text, marking the bytes in word spans covered by repeated word n-grams."""
    contents = [(text or "").encode() for text in texts]
    ngrams_per_text = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in map(bytes.split, contents)
    ]
    counts = Counter(ngram for ngrams in ngrams_per_text for ngram in ngrams)
    masks = [np.zeros(len(content), bool) for content in contents]
    for content, ngrams, mask in zip(contents, ngrams_per_text, masks):
        words = list(re.finditer(rb"\S+", content))
        covered = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(width)
        }
        for i in covered:
            mask[
                words[i].start() : (
                    words[i + 1].start() if i + 1 in covered else words[i].end()
                )
            ] = True
    return masks
