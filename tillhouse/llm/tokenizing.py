"""Word-by-word tokenization that encodes each distinct word once instead of once per occurrence."""

import json
import os
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, partial
from itertools import batched, chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.arrays import to_list_array
from tillhouse.llm.tasks import split_by_bytes
from tillhouse.llm.texts import WHITE_SPACE, Texts, make_byte_mask

TEXT_BATCH_BYTES = 8 << 20
WORD_BATCH_BYTES = 128 << 10
WORDS_PER_TEXT = 100
CACHE_BYTES = 40 << 20
CACHE_CHUNKS = 256

# The split pattern of lowercasing tokenizers with an end-of-word suffix, and the accompanying normalizer step.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MULTIBYTE_WHITESPACE_BYTES = make_byte_mask(b"\xc2\x80\x81\x9a\xa0")
_PUNCTUATION = make_byte_mask(b".,;:!?#$%&*")
_ALPHANUMERIC = make_byte_mask(
    bytes(code for code in range(128) if chr(code).isalnum())
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return offsets where whitespace follows non-whitespace, or punctuation follows a letter or digit.

    No token spans these boundaries.
    """
    data = texts.data
    positions = np.flatnonzero(
        np.frombuffer(
            data.tobytes().translate((WHITE_SPACE | _PUNCTUATION).tobytes()), bool
        )
    )
    prev_bytes = data[positions - 1]
    follows_space = (
        WHITE_SPACE[prev_bytes]
        | (prev_bytes >= 0x80)
        & _MULTIBYTE_WHITESPACE_BYTES[data[np.maximum(positions - 2, 0)]]
    )
    return positions[
        np.where(
            WHITE_SPACE[data[positions]], ~follows_space, _ALPHANUMERIC[prev_bytes]
        )
    ]


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


class TokenizerFile:
    """The contents of a ``tokenizers`` JSON file, read on the driver and sent to executors."""

    def __init__(self, path: str):
        self.content = Path(path).read_text("utf-8")
        spec = json.loads(self.content)
        self.works_word_by_word = self._works_word_by_word(spec)
        self.drops_white_space = (
            self.works_word_by_word
            and len(_get_component_steps(spec["pre_tokenizer"], "pretokenizers")) > 1
        )

    def load(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into independently encodable words, returning the words and each text's first word index.

        Words keep their leading whitespace. Texts are left unsplit unless the tokenizer is known to encode
        words the same way in isolation as in context.
        """
        batch = Texts.of(texts)
        is_boundary = np.zeros(len(batch.data) + 1, bool)
        is_boundary[batch.offsets] = True
        if self.works_word_by_word:
            is_boundary[_find_word_boundaries(batch)] = True
        boundaries = np.flatnonzero(is_boundary)
        return Texts(batch.data, boundaries).to_arrow(), np.searchsorted(
            boundaries, batch.offsets
        )

    @staticmethod
    def _works_word_by_word(spec: dict) -> bool:
        match _get_component_steps(spec["pre_tokenizer"], "pretokenizers"):
            case [{"type": "ByteLevel", "add_prefix_space": False} as step]:
                splits_words = step.get("use_regex", True)
            case [
                {"type": "Split", "behavior": "Removed", "invert": True} as split,
                {"add_prefix_space": False},
            ]:
                splits_words = split["pattern"] == {"Regex": _WORD_PATTERN}
            case _:
                splits_words = False
        normalizers = _get_component_steps(spec["normalizer"], "normalizers")
        added_tokens = spec["added_tokens"]
        return (
            splits_words
            and all(
                step["type"] in ("NFC", "Lowercase") or step == _COLLAPSE_WHITESPACE
                for step in normalizers
            )
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            and not any(
                _find_word_boundaries(Texts.of(pa.array([token["content"]]))).any()
                for token in added_tokens
            )
        )


def to_token_id_array(id_lists: Iterable[list[int]]) -> pa.ListArray:
    id_lists = list(id_lists)
    return to_list_array(
        np.fromiter(chain.from_iterable(id_lists), np.int32),
        np.fromiter(map(len, id_lists), np.int64),
    )


def as_strings(words: pa.Array) -> list[str]:
    """Decode words as UTF-8, substituting the replacement character for invalid bytes."""
    return [
        word.decode(errors="replace") for word in words.to_numpy(zero_copy_only=False)
    ]


class WordCache:
    """Caches the token ids returned by a word encoding function, up to ``CACHE_BYTES``.

    Each call's cache misses are stored as a separate chunk, so the cache grows without being copied.
    """

    def __init__(self, encode_words: Callable[[Sequence[str]], pa.ListArray]):
        self._encode_words = encode_words
        self._chunks: list[tuple[pa.Array, pa.ListArray]] = []
        self._room = CACHE_BYTES

    def __call__(self, words: pa.Array) -> pa.ListArray:
        cached_words = pa.chunked_array(
            [chunk for chunk, _ in self._chunks], words.type
        )
        hit_indices = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        hit_masks = np.split(
            hit_indices >= 0,
            np.cumsum([len(chunk) for chunk, _ in self._chunks], dtype=int),
        )
        cached_ids = [
            ids.filter(mask) for (_, ids), mask in zip(self._chunks, hit_masks)
        ]
        hit_indices = hit_indices[hit_indices >= 0]
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        batches = map(as_strings, split_by_bytes(new_words, WORD_BATCH_BYTES))
        new_ids = pa.concat_arrays(
            [to_token_id_array([]), *map(self._encode_words, batches)]
        )
        if len(new_words) and self._room > 0:
            self._chunks.append((new_words, new_ids))
            self._room -= max(
                new_words.nbytes + new_ids.nbytes, CACHE_BYTES // CACHE_CHUNKS
            )
        return pa.concat_arrays([*cached_ids, new_ids]).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )


def encode_by_word(
    texts: pa.Array,
    tokenizer_file: TokenizerFile,
    encode_words: Callable[[pa.Array], pa.ListArray],
) -> pa.ListArray:
    """Return each text's token ids, calling ``encode_words`` on the distinct words. Null text yields an empty list."""
    words, word_offsets = tokenizer_file.split(texts)
    dict_encoded = pc.dictionary_encode(words)
    ids = encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
    # Release the hash table memory, which Arrow would otherwise retain in every worker on the executor.
    pa.default_memory_pool().release_unused()
    return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)


class LibraryEncoder:
    """Encodes text with the ``tokenizers`` library. Broadcast it so each worker reuses its cache across tasks.

    :param plain_text: treat special token strings as ordinary text.
    """

    def __init__(self, path: str, plain_text: bool = False):
        self._file = TokenizerFile(path)
        self._plain_text = plain_text

    @cached_property
    def _encode_words(self) -> WordCache:
        tokenizer = self._file.load()
        tokenizer.encode_special_tokens = self._plain_text
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if not (self._file.drops_white_space and word_suffix):
            return WordCache(partial(_encode_batch, tokenizer))
        ends_word = [
            (tokenizer.id_to_token(i) or "").endswith(word_suffix)
            for i in range(tokenizer.get_vocab_size())
        ]
        return WordCache(partial(_encode_concatenated, tokenizer, np.array(ends_word)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return encode_by_word(texts, self._file, self._encode_words)


def _encode_batch(tokenizer: Tokenizer, texts: Sequence[str]) -> pa.ListArray:
    return to_token_id_array(
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    )


def _encode_concatenated(
    tokenizer: Tokenizer, ends_word: np.ndarray, words: Sequence[str]
) -> pa.ListArray:
    """Encode alphabetic words as space-joined text, which halves the cost, then split at end-of-word tokens."""
    is_alpha = np.array([word.lstrip(" \n").isalpha() for word in words])
    joined = [
        " ".join(batch) for batch in batched(compress(words, is_alpha), WORDS_PER_TEXT)
    ]
    ids = _encode_batch(tokenizer, joined).flatten().to_numpy()
    ends = np.flatnonzero(ends_word[ids]) + 1
    if len(ends) != is_alpha.sum():
        # Normalisation split a word in two, so fall back to encoding each word separately.
        return _encode_batch(tokenizer, words)
    non_alpha_ids = _encode_batch(tokenizer, list(compress(words, ~is_alpha)))
    all_ids = pa.concat_arrays(
        [non_alpha_ids, to_list_array(ids, np.diff(ends, prepend=0))]
    )
    return all_ids.take(np.argsort(np.argsort(is_alpha, kind="stable")))
