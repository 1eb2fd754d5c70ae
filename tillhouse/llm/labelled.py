"""Label preparation and sampling for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, shiftright, xxhash64

from tillhouse.llm.rows import quoted_col
from tillhouse.operators.joins import lookup
from tillhouse.operators.tables import project, union_all

SIEVE_BITS = 1 << 22


def deduplicate_labels(
    labels: DataFrame, id_column: str, label_column: str
) -> DataFrame:
    """Return one row per ``id`` with its maximum ``label``, dropping rows where either is null."""
    non_null = project(
        labels, id=quoted_col(id_column), label=quoted_col(label_column)
    ).dropna()
    return non_null.groupBy("id").agg(F.max("label").alias("label"))


def binarize_labels(labels: DataFrame, id_column: str, label_column: str) -> DataFrame:
    """Apply :func:`deduplicate_labels` and convert labels to 0 or 1. Any non-zero number becomes 1."""
    return deduplicate_labels(labels, id_column, label_column).withColumn(
        "label", expr("int(boolean(label))")
    )


def prefilter_labelled(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return all rows whose ``id`` has a label, plus some false positives, without shuffling any text.

    Labelled ids are hashed into a bitmap of ``SIEVE_BITS`` bits (a single-hash Bloom filter), which bounds the
    broadcast size. The false positive rate grows with the number of labels.
    """
    id_type = texts.select("id").union(labels.select("id")).schema["id"].dataType
    bit_index = pmod(F.hash(col("id").cast(id_type)), lit(SIEVE_BITS))
    bit_columns = {"block": shiftright(bit_index, 6), "bit": bit_index % 64}
    bitmap = (
        labels.withColumns(bit_columns)
        .groupBy("block")
        .agg(expr("bit_or(shiftleft(1L, bit)) as bits"))
    )
    filtered = (
        texts.withColumns(bit_columns)
        .join(broadcast(bitmap), "block")
        .filter("bit_get(bits, bit) = 1")
    )
    return filtered.select(*texts.columns)


def sample_per_class(
    texts: DataFrame, labels: DataFrame, classes: list, rows_per_class: int
) -> DataFrame:
    """Sample up to ``rows_per_class`` documents per class by id hash, with their ``id``, ``label`` and ``text``.

    Only the sampled ids are broadcast, so no text outside the sample is shuffled.
    """
    matched = lookup(labels, texts.select("id"), "id", "left_semi").withColumn(
        "draw", xxhash64("id")
    )
    sampled = union_all(
        matched.filter(col("label") == label)
        .orderBy("draw", "id")
        .limit(rows_per_class)
        for label in classes
    )
    return (
        texts.join(broadcast(sampled), "id")
        .groupBy("id", "label", "draw")
        .agg(F.max("text").alias("text"))
    )
