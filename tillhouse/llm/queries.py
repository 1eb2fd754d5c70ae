"""Queries that run each operator with production settings on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) for a
subset of them, and ``embeddings`` (vec_id, embedding). Large outputs, except cleaned texts, are reported as digests.
"""

import hashlib
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    to_json,
    when,
)

from tillhouse.llm.arrays import from_list_array, lengths_to_offsets
from tillhouse.llm.bpe import BpeCodec
from tillhouse.llm.embeddings import embedding_duplicates
from tillhouse.llm.jaccard import jaccard_join
from tillhouse.llm.mixing import DomainClassifier, Mixture
from tillhouse.llm.quality import QualityModel, with_statistics
from tillhouse.llm.substrings import find_repeated_passages
from tillhouse.llm.tasks import make_arrow_udf, repartition_if_small
from tillhouse.llm.token_files import write_token_files
from tillhouse.llm.tokenizing import tokenizer_path
from tillhouse.llm.toxicity import ToxicityFilter
from tillhouse.operators.joins import lookup
from tillhouse.operators.tables import project
from tillhouse.scratch import materialize, scratch_location

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
DECISION_THRESHOLD = 0.3

# Threshold from Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022), measured in words.
PASSAGE_WORDS = 50

# Target mixture: high-quality text per language, plus a small fraction of low-quality text in any language.
LOW_QUALITY = "low_quality"
TARGET_WEIGHTS = {"en": 0.50, "de": 0.16, "fr": 0.16, "es": 0.15, LOW_QUALITY: 0.03}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _select_predictions(
    scored: DataFrame, held_out: Column, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )


def _hash_token_ids(lists: pa.Array, hash_fn: Callable[[np.ndarray], object]) -> list:
    ids, lengths = from_list_array(lists)
    return [
        hash_fn(token_ids)
        for token_ids in np.split(ids.astype("<u4"), lengths_to_offsets(lengths)[1:-1])
    ]


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a Jaccard similarity of at least 0.8."""
    clusters = jaccard_join(read_table(spark, folder, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links", "kept")


def build_mixture(documents: DataFrame, labels: DataFrame) -> Mixture:
    """Build a mixture targeting ``TARGET_WEIGHTS``.

    A labelled document's domain is its language if it is high quality, and ``low_quality`` otherwise.
    """
    labelled_df = lookup(
        documents.select("doc_id", "lang"),
        labels.select("doc_id", "quality"),
        "doc_id",
        "inner",
    )
    domain = when(col("quality") == 0, LOW_QUALITY).when(
        col("quality") == 1, col("lang")
    )
    return Mixture(
        documents,
        DomainClassifier.fit(documents, labelled_df.withColumn("domain", domain)),
        TARGET_WEIGHTS,
    )


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and number of copies in the target mixture."""
    mixture = build_mixture(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    rates = mixture.rates().withColumn("posterior", to_json("posterior"))
    return rates.select("doc_id", "source", "n_tokens", "posterior", "rate", "copies")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out 20% of the labels for evaluation."""
    held_out = _in_fold(0, 5)
    features_df = with_statistics(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    features_df = materialize(features_df.drop("text"), "statistics")
    model = QualityModel.fit(
        features_df, read_table(spark, folder, "labels").filter(~held_out)
    )
    return _select_predictions(model.score(features_df), held_out)


def _sum_span_bytes(spans_column: str) -> Column:
    return expr(
        f"aggregate({spans_column}, 0L, (total, span) -> total + span.end - span.start)"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report the per-document effect of removing all repeated passages of at least 400 bytes.

    A passage of 50 short words falls below that threshold, so the last two columns report the bytes removed and
    the remaining ``text`` when repeated passages of at least 50 words are also removed.
    """
    return project(
        find_repeated_passages(
            read_table(spark, folder, "documents"),
            words=PASSAGE_WORDS,
            report_window=True,
        ),
        doc_id="doc_id",
        n_bytes=coalesce(octet_length("text"), lit(0)).cast("long"),
        n_removed=_sum_span_bytes("window_spans"),
        n_spans=size("window_spans").cast("long"),
        kept_sha256=sha2("window_kept_bytes", 256),
        n_removed_with_words=_sum_span_bytes("removed_spans"),
        text="kept_text",
    )


def _round_trip_digests(results: pa.StructArray) -> pa.Array:
    ids = results.field("ids")
    texts = results.field("decoded").cast(pa.binary()).to_pylist()
    columns = {
        "n_tokens": ids.value_lengths(),
        "ids_sha256": _hash_token_ids(
            ids, lambda token_ids: hashlib.sha256(token_ids).hexdigest()
        ),
        "decoded_sha256": [hashlib.sha256(text).hexdigest() for text in texts],
    }
    return pa.record_batch(columns).to_struct_array()


def bpe_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    codec = BpeCodec.for_corpus(documents, tokenizer_path(TOKENIZER))
    return_type = "struct<n_tokens long, ids_sha256 string, decoded_sha256 string>"
    digests = make_arrow_udf(spark, _round_trip_digests, return_type)(
        codec.round_trip("text")
    )
    return (
        repartition_if_small(documents)
        .withColumn("digests", digests)
        .select("doc_id", "digests.*")
    )


def train_toxicity_filter(documents: DataFrame, labels: DataFrame) -> ToxicityFilter:
    """Train a toxicity filter, holding out 25% of the labels."""
    return ToxicityFilter(documents, labels.filter(~_in_fold(2, 4)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is rejected by its language's threshold."""
    predictions = train_toxicity_filter(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    ).verdicts()
    return _select_predictions(
        predictions.withColumnRenamed("id", "doc_id"),
        _in_fold(2, 4),
        "threshold",
        "rejected",
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate embeddings using a cosine similarity of at least 0.95."""
    clusters = embedding_duplicates(read_table(spark, folder, "embeddings"))
    return clusters.select("vec_id", "n_links", "component_id", "kept")


def _checksums(lists: pa.Array) -> list[int]:
    return _hash_token_ids(lists, zlib.crc32)


def token_file_contents(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the documents as token files (to scratch space by default), then read them back and report checksums."""
    documents = read_table(spark, folder, "documents")
    location = location or scratch_location(spark, "tokens")
    tokens_df = write_token_files(
        documents, location, tokenizer_path(TOKENIZER), END_OF_DOCUMENT
    ).documents()
    return tokens_df.withColumn(
        "ids_crc32", make_arrow_udf(spark, _checksums, "long")("ids")
    ).drop("ids")
