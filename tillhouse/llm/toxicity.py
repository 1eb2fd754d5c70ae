"""Toxicity scores from a convolutional classifier, and rejection thresholds calibrated for each language."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    sequence,
    struct,
    when,
)

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.convnet import TEXT_BATCH_BYTES, ConvNet, TrainingConfig
from tillhouse.llm.labelled import binarize_labels, sample_per_class, prefilter_labelled
from tillhouse.llm.rows import quoted_col, unique_column_name
from tillhouse.llm.shingles import shingle_sets
from tillhouse.llm.tasks import (
    Columns,
    make_arrow_udf,
    map_groups,
    repartition_if_small,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.tables import project
from tillhouse.scratch import Workspace, materialize, workspace

DEFAULT_THRESHOLD = 0.3
# Candidate thresholds are multiples of 1 / THRESHOLD_STEPS.
THRESHOLD_STEPS = 50
MIN_LABELS_PER_CLASS = 10
MAX_BROADCAST_LANGUAGES = 100_000


def _min_shingle_hashes(texts: pa.Array) -> np.ndarray:
    shingles, sizes = shingle_sets(texts, 5)
    return np.where(
        sizes > 0, np.append(shingles, 0)[lengths_to_offsets(sizes)[:-1]], 0
    )


def sample_training_data(
    texts: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    scratch: Workspace,
) -> DataFrame:
    """Sample up to ``max_rows // 2`` untruncated documents per class, with at most ``max_bytes`` of text in total.

    Near-duplicates are removed so that the classifier does not overfit to their rare words.
    """
    spark = texts.sparkSession
    minhash = make_arrow_udf(spark, _min_shingle_hashes, "long")("text")
    sample = sample_per_class(texts, labels, [0, 1], max_rows // 2).withColumn(
        "likeness", minhash
    )
    sample = scratch.store(sample, "sample")
    text_bytes = coalesce(octet_length("text"), lit(0))
    candidates = (
        sample.groupBy("likeness", "label")
        .agg(F.min("draw"), min_by(text_bytes, "draw"))
        .collect()
    )
    selected_keys, remaining_bytes = [], max_bytes
    for sample_key, length in sorted(row[2:] for row in candidates):
        if length <= remaining_bytes:
            selected_keys.append(sample_key)
            remaining_bytes -= length
    selected = spark.createDataFrame(
        pa.table({"draw": pa.array(selected_keys, pa.int64())})
    )
    return sample.join(broadcast(selected), "draw").select("draw", "label", "text")


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 12_000,
    sample_bytes: int = 48 << 20,
    training: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ConvNet:
    """Train the classifier on a bounded sample of the labelled documents, using text as the only feature.

    See :func:`sample_training_data` for the row and byte limits. Null labels are ignored. Without examples of both
    classes, all texts get the same score. Training runs on an executor, so the driver collects the network but no text.
    """
    texts = project(
        documents,
        id=quoted_col(id_column),
        text=make_valid_utf8(quoted_col(text_column)),
    )
    with workspace(documents.sparkSession) as scratch:
        binary_labels = scratch.store(
            binarize_labels(labels, id_column, label_column), "labels"
        )
        total_count, toxic_count = binary_labels.agg(
            count("*"), count_if(col("label") == 1)
        ).first()

        def train(batch: pa.RecordBatch) -> Iterator[Columns]:
            batch = batch.sort_by("draw")
            targets = batch["label"].to_numpy()
            network = ConvNet.fit(batch["text"], targets, training)
            if 0 < targets.sum() < len(targets):
                # The sample overrepresents the minority class, so correct the bias to the class prior of all labels.
                network.bias += np.log(
                    toxic_count / (total_count - toxic_count) * (1 / targets.mean() - 1)
                )
            yield {"network": [network.to_bytes()]}

        sample = sample_training_data(
            texts, binary_labels, sample_rows, sample_bytes, scratch
        ).withColumn("all", lit(0))
        model_rows = map_groups(sample, ["all"], train, "network binary").collect()
    return (
        ConvNet.from_bytes(model_rows[0].network)
        if model_rows
        else ConvNet.fit(pa.array([]), np.zeros(0), training)
    )


def score_toxicity(
    documents: DataFrame,
    network: ConvNet,
    text_column: str = "text",
    output_column: str = "score",
) -> DataFrame:
    """Add or replace ``output_column`` with each full text's toxicity probability. Null text is treated as empty."""
    spark = documents.sparkSession
    broadcast_network = spark.sparkContext.broadcast(network)

    def predict_toxicity(texts: pa.Array) -> np.ndarray:
        return broadcast_network.value.scores(texts)

    score_udf = make_arrow_udf(spark, predict_toxicity, "double", TEXT_BATCH_BYTES)
    return repartition_if_small(documents).withColumn(
        output_column, score_udf(make_valid_utf8(quoted_col(text_column)))
    )


def calibrate_thresholds(
    scored: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute a ``threshold`` per ``language`` from all rows of a table of ``language``, ``score`` and ``label``.

    The threshold minimises misclassification cost, where a false positive costs ``default`` and a false negative
    ``1 - default``. For perfectly calibrated scores the optimum is the default itself. Ties go to the threshold
    closest to the default. Null languages and languages with too few labels of either class are omitted.
    """
    score_bucket = floor(col("score") * THRESHOLD_STEPS).alias("step")
    histogram = scored.filter("language is not null").groupBy("language", score_bucket)
    histogram = histogram.agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    )
    candidates = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
    )
    cost = when(col("step") >= col("cut"), default * col("clean")).otherwise(
        (1 - default) * col("toxic")
    )
    costs = candidates.groupBy(
        "language", (col("cut") / THRESHOLD_STEPS).alias("threshold")
    )
    costs = costs.agg(
        F.round(F.sum(cost), 6).alias("cost"),
        least(F.sum("toxic"), F.sum("clean")).alias("labels"),
    )
    best = min_by(
        "threshold", struct("cost", F.abs(col("threshold") - default), "threshold")
    )
    return (
        costs.filter(col("labels") >= MIN_LABELS_PER_CLASS)
        .groupBy("language")
        .agg(best.alias("threshold"))
    )


def _with_threshold(
    df: DataFrame, thresholds: DataFrame, language_column: str, output_column: str
) -> DataFrame:
    join_key = unique_column_name(df, "_language")
    keyed = df.withColumn(join_key, quoted_col(language_column))
    thresholds = thresholds.toDF(join_key, output_column)
    if thresholds.count() <= MAX_BROADCAST_LANGUAGES:
        joined = keyed.join(broadcast(thresholds), join_key, "left")
    else:
        joined = lookup(keyed, thresholds, join_key, unique=True)
    return joined.drop(join_key).withColumn(
        output_column, coalesce(output_column, lit(DEFAULT_THRESHOLD))
    )


class ToxicityFilter:
    """A toxicity classifier fitted on the given documents, with per-language rejection thresholds.

    The thresholds are calibrated on all labelled documents. A language without one uses the default.
    Rows are classified independently, so duplicate rows and null ids need no special handling.
    """

    def __init__(
        self,
        documents: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        language_column: str = "lang",
        label_column: str = "toxic",
        **fit_kwargs,
    ):
        self._text = text_column
        self._language = language_column
        self.network = fit_toxicity(
            documents,
            labels,
            id_column=id_column,
            text_column=text_column,
            label_column=label_column,
            **fit_kwargs,
        )
        texts = project(
            documents,
            id=quoted_col(id_column),
            language=quoted_col(language_column),
            text=quoted_col(text_column),
        )
        self._texts = texts
        self._labels = binarize_labels(labels, id_column, label_column)

    @cached_property
    def thresholds(self) -> DataFrame:
        """The ``threshold`` of each ``language``. A prefilter avoids scoring most unlabelled texts."""
        return self._calibrated(
            self._scores_of(
                prefilter_labelled(repartition_if_small(self._texts), self._labels)
            )
        )

    def verdicts(self) -> DataFrame:
        """Return ``id``, ``language``, ``score``, ``threshold`` and ``rejected`` for the documents it was fitted on."""
        scores = self._scores_of(self._texts)
        with_thresholds = _with_threshold(
            scores, self._calibrated(scores), "language", "threshold"
        )
        return with_thresholds.withColumn("rejected", col("score") >= col("threshold"))

    def keep_clean(self, documents: DataFrame) -> DataFrame:
        """Filter any documents to those that score below their language's threshold. The schema is unchanged."""
        score_column = unique_column_name(documents, "_score")
        threshold_column = unique_column_name(documents, "_threshold")
        scored = score_toxicity(documents, self.network, self._text, score_column)
        with_thresholds = _with_threshold(
            scored, self.thresholds, self._language, threshold_column
        )
        return with_thresholds.filter(col(score_column) < col(threshold_column)).drop(
            score_column, threshold_column
        )

    def _scores_of(self, texts: DataFrame) -> DataFrame:
        return materialize(score_toxicity(texts, self.network).drop("text"), "toxicity")

    def _calibrated(self, scores: DataFrame) -> DataFrame:
        return materialize(
            calibrate_thresholds(
                lookup(scores, self._labels, "id", "inner", unique=True)
            ),
            "thresholds",
        )
