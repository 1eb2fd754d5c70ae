"""Text batches stored in a single UTF-8 buffer, with vectorised word splitting and hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64_view,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)


def make_byte_mask(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is True for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


WHITE_SPACE = make_byte_mask(b" \t\n\v\f\r")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a buffer. The words of text ``i`` have indices ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, or of its first ``prefix_bytes`` bytes if given."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        view = sliding_uint64_view(self.data)
        hashes = mix64(view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            extra_block_counts = (lengths[long_words] - 1) // 8
            block_offsets = 8 * concat_ranges(1, extra_block_counts)
            remaining = (
                np.repeat(lengths[long_words], extra_block_counts) - block_offsets
            )
            blocks = (
                view[
                    np.repeat(self.starts[long_words], extra_block_counts)
                    + block_offsets
                ]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            blocks = mix64(mix64(blocks) + block_offsets.view(np.uint64) * GOLDEN_GAMMA)
            hashes[long_words] += np.add.reduceat(
                blocks, lengths_to_offsets(extra_block_counts)[:-1]
            )
        return hashes + lengths.view(np.uint64) * GOLDEN_GAMMA


@dataclass(frozen=True)
class Texts:
    """A batch of texts in a contiguous buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a batch from an Arrow string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary())
        column = column.fill_null(b"") if column.null_count else column
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def words(self, separators: np.ndarray = WHITE_SPACE) -> WordSpans:
        """Split each text into non-empty words on ``separators``, a mask from :func:`make_byte_mask`."""
        is_word_byte = np.frombuffer(
            self.data.tobytes().translate((~separators).tobytes()), bool
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return WordSpans(
            self.data, starts, ends - starts, np.searchsorted(starts, self.offsets)
        )
