"""Units for measuring passage length: bytes or words."""

from abc import ABC, abstractmethod
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64_view,
    lengths_to_offsets,
    mix64,
)
from tillhouse.llm.texts import WHITE_SPACE, Texts


class Units(ABC):
    """A batch of ``texts`` split into units. Text ``i`` spans the unit indices ``offsets[i]:offsets[i + 1]``."""

    texts: Texts
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @abstractmethod
    def symbols(self) -> np.ndarray:
        """Encode each unit as an unsigned integer. Within the batch, codes are equal if and only if their units are."""

    @abstractmethod
    def piece_hashes(self, span: slice, ngram_size: int) -> np.ndarray:
        """Hash every n-gram of ``ngram_size`` units in ``span``. Hashes are stable across batches."""

    @abstractmethod
    def in_bytes(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty unit spans to start and end byte offsets in ``texts.data``. Ends are exclusive."""


class ByteUnits(Units):
    """Every UTF-8 byte is a unit."""

    def __init__(self, column: pa.Array):
        self.texts = Texts.of(column)
        self.offsets = self.texts.offsets

    def symbols(self) -> np.ndarray:
        return self.texts.data

    def piece_hashes(self, span: slice, ngram_size: int) -> np.ndarray:
        data = self.texts.data[span]
        initial_size = min(ngram_size, 8)
        hashes = mix64(
            (sliding_uint64_view(data) << np.uint64(64 - 8 * initial_size))
            + GOLDEN_GAMMA
        )
        return _extend_ngram_hashes(hashes, initial_size, ngram_size)[
            : len(data) - ngram_size + 1
        ]

    def in_bytes(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, ends


class WordUnits(Units):
    """Every word delimited by ASCII whitespace is a unit. The type and amount of whitespace are ignored."""

    def __init__(self, column: pa.Array):
        self.texts = Texts.of(column)
        self._words = self.texts.words()
        self.offsets = self._words.offsets

    @cached_property
    def _hashes(self) -> np.ndarray:
        return self._words.hashes()

    def symbols(self) -> np.ndarray:
        word_bytes = self.texts.data[~WHITE_SPACE[self.texts.data]]
        encoded = (
            Texts(word_bytes, lengths_to_offsets(self._words.lengths))
            .to_arrow()
            .dictionary_encode()
        )
        return encoded.indices.to_numpy().astype(
            np.min_scalar_type(len(encoded.dictionary))
        )

    def piece_hashes(self, span: slice, ngram_size: int) -> np.ndarray:
        return _extend_ngram_hashes(self._hashes[span], 1, ngram_size)

    def in_bytes(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._words.starts[starts],
            self._words.starts[ends - 1] + self._words.lengths[ends - 1],
        )


def _extend_ngram_hashes(
    hashes: np.ndarray, current_size: int, target_size: int
) -> np.ndarray:
    """Extend the n-gram hash at each position from ``current_size`` to ``target_size`` units by repeated doubling."""
    while current_size < target_size:
        step = min(current_size, target_size - current_size)
        hashes = (
            hashes[:-step]
            * np.uint64(int(GOLDEN_GAMMA) * (2 * current_size + 1) % 2**64)
            + hashes[step:]
        )
        current_size += step
    return hashes
