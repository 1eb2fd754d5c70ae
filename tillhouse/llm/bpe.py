"""Byte-pair encoding (BPE) and decoding whose output exactly matches the ``tokenizers`` library.

Spark counts word frequencies across the corpus. The most frequent words are encoded once and compiled into a
minimal finite-state transducer from words to token ids, which every worker memory-maps. Other words are encoded
on demand by applying merges in rank order. Only Unicode normalisation and pre-tokenization use the library.
"""

import heapq
import json
import re
import uuid
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, size

from tillhouse.llm.arrays import lengths_to_offsets, segment_sums, to_list_array
from tillhouse.llm.rows import quoted_col
from tillhouse.llm.tasks import (
    Columns,
    make_arrow_udf,
    map_batches,
    share_file,
    repartition_if_small,
)
from tillhouse.llm.tokenizing import (
    TEXT_BATCH_BYTES,
    TokenizerFile,
    WordCache,
    as_strings,
    encode_by_word,
    to_token_id_array,
)
from tillhouse.llm.transducer import Transducer
from tillhouse.scratch import workspace

MAX_LEXICON_WORD_LENGTH = 64

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def _build_byte_decoder() -> dict[str, int]:
    """Map byte-level vocabulary characters back to bytes.

    Visible Latin-1 bytes represent themselves; the rest are assigned code points from U+0100 onwards.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


class MergeRules:
    """A byte-level BPE vocabulary with its ranked merges."""

    def __init__(self, file: TokenizerFile):
        spec = json.loads(file.content)
        tokenizer = file.load()
        self._refuse_unsupported(spec)
        model = spec["model"]
        self._ids = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (self._ids[left], self._ids[right]): (rank, self._ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if spec["normalizer"] else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._restores_bytes = spec["decoder"] is not None

    @staticmethod
    def _refuse_unsupported(spec: dict) -> None:
        unsupported_flags = [
            "lstrip",
            "rstrip",
            "single_word",
            *(["normalized"] if spec["normalizer"] else []),
        ]
        if (
            "merges" not in spec["model"]
            or any(spec["model"].get(option) for option in _UNSUPPORTED_OPTIONS)
            or any(
                token[flag]
                for token in spec["added_tokens"]
                for flag in unsupported_flags
            )
            or spec["pre_tokenizer"] is None
            or (spec["decoder"] or {"type": "ByteLevel"})["type"] != "ByteLevel"
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported.")

    def encode(self, text: str) -> list[int]:
        ids = []
        for i, part in enumerate(self._around_added.split(text)):
            if i % 2:
                ids.append(self._added[part])
            elif part:
                for piece, _ in self._split(self._normalize(part)):
                    ids += self._merge(piece)
        return ids

    def _merge(self, piece: str) -> list[int]:
        """Apply merges in rank order, leftmost first on ties, until none applies. Runs in O(n log n)."""
        characters = [*piece[:-1], piece[-1] + self._word_end]
        symbols = [
            self._ids[character] for character in characters if character in self._ids
        ]
        get_rule = self._merges.get
        heap = [
            (rule, position)
            for position, pair in enumerate(pairwise(symbols))
            if (rule := get_rule(pair))
        ]
        heapq.heapify(heap)
        # The symbols form a doubly linked list. The trailing sentinel also precedes the head, as index -1.
        symbols.append(None)
        next_index = list(range(1, len(symbols) + 1))
        prev_index = list(range(-1, len(symbols)))
        while heap:
            rule, left = heapq.heappop(heap)
            right = next_index[left]
            if get_rule((symbols[left], symbols[right])) is not rule:
                continue
            merged = rule[1]
            before = prev_index[left]
            after = next_index[right]
            symbols[left], symbols[right], next_index[left], prev_index[after] = (
                merged,
                None,
                after,
                left,
            )
            if rule := get_rule((symbols[before], merged)):
                heapq.heappush(heap, (rule, before))
            if rule := get_rule((merged, symbols[after])):
                heapq.heappush(heap, (rule, left))
        return [symbol for symbol in symbols if symbol is not None]

    @cached_property
    def _spellings(self) -> pa.Array:
        byte_decoder = _build_byte_decoder()
        bytes_by_id = {}
        for token, token_id in (self._ids | self._added).items():
            is_byte_level = self._restores_bytes and all(
                character in byte_decoder for character in token
            )
            bytes_by_id[token_id] = (
                bytes(map(byte_decoder.get, token)) if is_byte_level else token.encode()
            )
        return pa.array(
            [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 2)],
            pa.binary(),
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        if tokens.null_count:
            counts = segment_sums(
                tokens.is_valid().to_numpy(zero_copy_only=False),
                lengths_to_offsets(counts),
            )
        joined = pc.binary_join(
            to_list_array(tokens.drop_null(), counts),
            b"" if self._restores_bytes else b" ",
        )
        return as_strings(joined)


class _WorkerCodec:
    """Per-worker state reused across tasks: merge rules, the memory-mapped lexicon and an out-of-lexicon word cache."""

    def __init__(self, file: TokenizerFile, lexicon_name: str):
        self.file, self.lexicon_name = file, lexicon_name

    @cached_property
    def rules(self) -> MergeRules:
        return MergeRules(self.file)

    @cached_property
    def _lexicon(self) -> Transducer:
        return Transducer.mapped(SparkFiles.get(self.lexicon_name))

    @cached_property
    def _merge_unseen(self) -> WordCache:
        rules = self.rules
        return WordCache(lambda words: to_token_id_array(map(rules.encode, words)))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        in_lexicon, ids = self._lexicon.look_up(words)
        all_ids = pa.concat_arrays([ids, self._merge_unseen(words.filter(~in_lexicon))])
        return all_ids.take(
            np.where(
                in_lexicon,
                np.arange(len(words)),
                len(words) + np.cumsum(~in_lexicon) - 1,
            )
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return encode_by_word(texts, self.file, self._encode_words)


def get_most_frequent_words(
    texts: DataFrame, file: TokenizerFile, limit: int
) -> pa.Array:
    """Return the ``limit`` most frequent repeated words in a single-column text DataFrame, using exact counts."""
    broadcast_file = texts.sparkSession.sparkContext.broadcast(file)

    def count_words(batch: pa.RecordBatch) -> Iterator[Columns]:
        batch_counts = pc.value_counts(broadcast_file.value.split(batch[0])[0])
        batch_counts = batch_counts.filter(
            pc.less_equal(
                pc.binary_length(batch_counts.field(0)), MAX_LEXICON_WORD_LENGTH
            )
        )
        yield {"word": batch_counts.field(0), "uses": batch_counts.field(1)}

    partial_counts = map_batches(
        repartition_if_small(texts),
        count_words,
        "word binary, uses long",
        2 * TEXT_BATCH_BYTES,
    )
    repeated_words = (
        partial_counts.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
    )
    with workspace(texts.sparkSession) as scratch:
        top_words = scratch.store(
            repeated_words.orderBy(desc("uses"), "word").limit(limit), "words"
        )
        return top_words.toArrow()["word"].combine_chunks()


class BpeCodec:
    """Column functions that encode and decode with one tokenizer. Words outside the lexicon are also supported."""

    def __init__(self, spark: SparkSession, file: TokenizerFile, lexicon: Transducer):
        lexicon_name = f"lexicon-{uuid.uuid4().hex}.npy"
        spark.sparkContext.addFile(share_file(spark, lexicon_name, lexicon.to_bytes()))
        self._spark = spark
        self._shared = spark.sparkContext.broadcast(_WorkerCodec(file, lexicon_name))
        self.lexicon = lexicon

    @classmethod
    def for_corpus(
        cls,
        documents: DataFrame,
        tokenizer_file: str,
        lexicon_words: int = 65_536,
        text_column: str = "text",
    ) -> "BpeCodec":
        """Build a codec whose lexicon holds the corpus's most frequent words.

        ``lexicon_words`` caps the lexicon size and never affects the token ids.
        """
        file = TokenizerFile(tokenizer_file)
        rules = MergeRules(file)
        words = get_most_frequent_words(
            documents.select(quoted_col(text_column).alias("text")), file, lexicon_words
        )
        lexicon = dict(zip(words.to_pylist(), map(rules.encode, as_strings(words))))
        return cls(documents.sparkSession, file, Transducer.compile(lexicon))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids without adding special tokens. Null or empty text gives an empty array."""
        broadcast_codec = self._shared

        def bpe_encode(texts: pa.Array) -> pa.Array:
            return broadcast_codec.value.encode(texts)

        return make_arrow_udf(self._spark, bpe_encode, "array<int>", TEXT_BATCH_BYTES)(
            text
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens.

        Null and unknown ids are skipped. A null array decodes to an empty string.
        """
        broadcast_codec = self._shared

        def bpe_decode(id_lists: pa.Array) -> list[str]:
            return broadcast_codec.value.rules.decode(id_lists)

        return make_arrow_udf(self._spark, bpe_decode, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in a single pass, returning a struct of the token ``ids`` and the ``decoded`` text."""
        broadcast_codec = self._shared

        def bpe_round_trip(texts: pa.Array) -> pa.Array:
            ids = broadcast_codec.value.encode(texts)
            decoded = pa.array(broadcast_codec.value.rules.decode(ids), pa.string())
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return_type = "struct<ids array<int>, decoded string>"
        return make_arrow_udf(
            self._spark, bpe_round_trip, return_type, TEXT_BATCH_BYTES
        )(text)


def encode_documents(
    documents: DataFrame, tokenizer_file: str, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns, replacing any existing columns with those names."""
    codec = BpeCodec.for_corpus(documents, tokenizer_file, text_column=text_column)
    encoded = repartition_if_small(documents).withColumn(
        "token_ids", codec.encode(quoted_col(text_column))
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))
