"""A minimal acyclic transducer from words to sequences of ids, stored as one array that can be memory-mapped.

It is built from sorted words as in Mihov and Maurel, "Direct Construction of Minimal Acyclic Subsequential
Transducers" (2001): every id is emitted as early as possible, and equivalent states are merged.
Words therefore share both prefixes and suffixes.
"""

import io
import os
from collections.abc import Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges, to_list_array
from tillhouse.llm.texts import Texts

# Arcs are labelled with a byte or with the end-of-word marker.
_END = 256
_LABELS = 257


class Transducer:
    """A finite-state transducer with arcs sorted by ``state * 257 + label``, each with a target and an output slice."""

    def __init__(self, table: np.ndarray):
        self._table = table
        self._start = int(table[0])
        num_arcs = int(table[1])
        self._arcs, self._targets, self._output_offsets, self._outputs = np.split(
            table[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]
        )

    @property
    def states(self) -> int:
        return self._start + 1

    @classmethod
    def compile(cls, lexicon: Mapping[bytes, Sequence[int]]) -> "Transducer":
        states: dict[tuple, int] = {(): 0}

        def build_state(
            entries: list[tuple], depth: int, keep_outputs: bool = False
        ) -> tuple[int, tuple]:
            """Return the state for entries that share an input prefix, along with their common output prefix."""
            arcs = [
                (
                    (label, 0, next(group)[1])
                    if label == _END
                    else (label, *build_state(list(group), depth + 1))
                )
                for label, group in groupby(entries, lambda entry: entry[0][depth])
            ]
            output_prefix = (
                ()
                if keep_outputs
                else os.path.commonprefix([ids for _, _, ids in arcs])
            )
            signature = tuple(
                (label, target, ids[len(output_prefix) :])
                for label, target, ids in arcs
            )
            return states.setdefault(signature, len(states)), output_prefix

        entries = sorted(((*word, _END), tuple(ids)) for word, ids in lexicon.items())
        start, _ = build_state(entries, 0, keep_outputs=True)
        arcs = [
            (state * _LABELS + label, *rest)
            for signature, state in states.items()
            for label, *rest in signature
        ]
        sections = [
            [start, len(arcs)],
            [key for key, _, _ in arcs],
            [target for _, target, _ in arcs],
            lengths_to_offsets(
                np.array([len(ids) for _, _, ids in arcs], np.int64)
            ).tolist(),
            [output_id for _, _, ids in arcs for output_id in ids],
        ]
        return cls(
            np.concatenate([np.array(section, np.int32) for section in sections])
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.save(buffer, self._table)
        return buffer.getvalue()

    @classmethod
    def mapped(cls, path: str) -> "Transducer":
        """Memory-map a file in the :meth:`to_bytes` format, so processes on the same machine share its pages."""
        return cls(np.asarray(np.load(path, mmap_mode="r")))

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Look up a batch of words. Return a mask of those in the lexicon and each word's ids (empty if absent)."""
        texts = Texts.of(words)
        accepted = np.zeros(len(words), bool)
        data = np.append(texts.data, np.uint8(0))
        lengths = texts.lengths
        active = np.arange(len(words))
        states = np.full(len(words), self._start, np.int32)
        steps = [np.zeros((2, 0), np.int64)]
        while len(active) and len(self._arcs):
            depth = len(steps) - 1
            at_end = lengths[active] == depth
            arc_keys = states * _LABELS + np.where(
                at_end, np.int32(_END), data[texts.offsets[active] + depth]
            )
            arcs = np.minimum(
                np.searchsorted(self._arcs, arc_keys), len(self._arcs) - 1
            )
            matched = self._arcs[arcs] == arc_keys
            steps.append(np.stack([active[matched], arcs[matched]]))
            accepted[active[matched & at_end]] = True
            active = active[matched & ~at_end]
            states = self._targets[arcs[matched & ~at_end]]

        transitions = np.concatenate(steps, axis=1)
        transitions = transitions[:, accepted[transitions[0]]]
        word_indices, arcs = transitions[:, np.argsort(transitions[0], kind="stable")]
        output_starts = self._output_offsets[arcs].astype(np.int64)
        output_lengths = self._output_offsets[arcs + 1] - output_starts
        ids_per_word = np.bincount(word_indices, output_lengths, len(words)).astype(
            np.int64
        )
        return accepted, to_list_array(
            self._outputs[concat_ranges(output_starts, output_lengths)], ids_per_word
        )
