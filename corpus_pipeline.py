"""Pipeline from raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the directory containing the corpus tables.
All stages except the last preserve their input columns. Handling of nulls, empty texts and duplicate rows
is documented on each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length

from tillhouse.llm.bpe import encode_documents
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.queries import (
    PASSAGE_WORDS,
    TOKENIZER,
    build_mixture,
    read_table,
    train_toxicity_filter,
)
from tillhouse.llm.substrings import remove_repeated_passages
from tillhouse.llm.tokenizing import tokenizer_path
from tillhouse.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above their language's toxicity threshold."""
    return train_toxicity_filter(docs, read_table(spark, sf_dir, "labels")).keep_clean(
        docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each group. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 400 bytes or 50 words and update ``n_chars``. Keep emptied documents."""
    trimmed_df = remove_repeated_passages(docs, words=PASSAGE_WORDS)
    return trimmed_df.withColumn("n_chars", char_length("text").cast("long"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target domain proportions. Documents may be dropped or duplicated."""
    return build_mixture(docs, read_table(spark, sf_dir, "labels")).draw()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ids per input row. Null or empty text produces no tokens."""
    return encode_documents(docs, tokenizer_path(TOKENIZER)).select(
        "doc_id", "lang", "source", "n_tokens", "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mixing", mix_domains),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
