"""Cross-polytope locality-sensitive hashing (LSH) with multiprobe, following Andoni, Indyk, Laarhoven,
Razenshteyn and Schmidt, "Practical and Optimal LSH for Angular Distance" (2015).

Each hash function rotates a vector and returns the index and sign of its largest-magnitude coordinate. The
rotation is three passes of random sign flips and a fast Hadamard transform. A table's bucket key combines several
such hashes; additional probes substitute the next-largest coordinates.
"""

import math
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np

from tillhouse.llm.arrays import GOLDEN_GAMMA, mix64

ROTATION_PASSES = 3
MIN_ROTATION_DIM = 32
NUM_ALTERNATE_VERTICES = 3
CALIBRATION_PAIRS = 2000
VALUES_PER_BATCH = 1 << 18


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    size = len(values)
    current = values.reshape(len(values), -1)
    for _ in range(size.bit_length() - 1):
        next_stage = np.empty_like(current)
        np.add(current[0::2], current[1::2], out=next_stage[: size // 2])
        np.subtract(current[0::2], current[1::2], out=next_stage[size // 2 :])
        current = next_stage
    return current.reshape(values.shape)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def probes_home_bucket(keys: np.ndarray, other_keys: np.ndarray) -> np.ndarray:
    """Return, for each vector pair and table, whether the first vector probes the home bucket of the second."""
    return (keys == other_keys[..., :1]).any(axis=-1)


@dataclass(frozen=True)
class HashTables:
    """Multiprobe LSH tables. ``signs`` has shape (pass, coordinate, table, hash)."""

    signs: np.ndarray
    probes: int

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Compute bucket keys with shape (vector, table, probe).

        Probe 0 is the vector's home bucket. Keys are never shared across vector dimensions or tables.
        """
        batch_size = max(1, VALUES_PER_BATCH // self.signs[0].size)
        return np.concatenate(
            [
                self._keys(normalize_rows(vectors[i : i + batch_size]))
                for i in range(0, len(vectors), batch_size)
            ]
        )

    def _keys(self, vectors: np.ndarray) -> np.ndarray:
        _, rotation_dim, num_tables, num_hashes = self.signs.shape
        rotated = np.pad(
            vectors.T.astype(np.float32), [(0, rotation_dim - vectors.shape[1]), (0, 0)]
        )[:, :, None, None]
        for signs in self.signs:
            rotated = hadamard_transform(rotated * signs[:, None])
        rotated = np.ascontiguousarray(np.moveaxis(rotated, 0, -1))
        top_indices = np.argsort(-np.abs(rotated), axis=-1, kind="stable")[
            ..., : 1 + NUM_ALTERNATE_VERTICES
        ]
        top_values = np.take_along_axis(rotated, top_indices, axis=-1)
        vertices = (2 * top_indices + (top_values < 0)).astype(np.uint64)
        vertex_costs = (np.abs(top_values[..., :1]) - np.abs(top_values)) ** 2

        # Costs are additive across a table's hashes, so it is safe to keep only the cheapest partial probes.
        seeds = mix64(
            np.arange(num_tables, dtype=np.uint64) + np.uint64(vectors.shape[1] << 32)
        )
        keys = np.broadcast_to(seeds[:, None], (len(vectors), num_tables, 1))
        costs = np.zeros((len(vectors), num_tables, 1))
        for hash_idx in range(num_hashes):
            keys = mix64(
                keys[..., None] * GOLDEN_GAMMA + vertices[:, :, hash_idx, None]
            ).reshape(len(vectors), num_tables, -1)
            costs = (costs[..., None] + vertex_costs[:, :, hash_idx, None]).reshape(
                keys.shape
            )
            best = np.argsort(costs, axis=-1, kind="stable")[..., : self.probes]
            keys = np.take_along_axis(keys, best, axis=-1)
            costs = np.take_along_axis(costs, best, axis=-1)
        return keys.view(np.int64)


@dataclass(frozen=True)
class HashPlan:
    """LSH parameters from which every task deterministically builds the same hash tables."""

    vectors: int
    threshold: float
    recall: float
    probes: int
    seed: int

    @lru_cache(maxsize=8)
    def tables_for(self, dim: int) -> HashTables:
        """Build the hash tables for vectors of dimension ``dim``.

        Uses enough hashes to leave most buckets empty, and enough tables to reach the target recall for pairs
        exactly at the threshold.
        """
        rng = np.random.default_rng([self.seed, dim])
        rotation_dim = max(MIN_ROTATION_DIM, 1 << (dim - 1).bit_length())
        num_hashes = max(
            2, math.ceil(math.log(32 * self.vectors + 1, 2 * rotation_dim))
        )

        def sample_signs(num_tables: int) -> np.ndarray:
            return rng.choice(
                np.float32([-1, 1]),
                (ROTATION_PASSES, rotation_dim, num_tables, num_hashes),
            )

        trial_table = HashTables(
            sample_signs(1),
            min(self.probes, (1 + NUM_ALTERNATE_VERTICES) ** num_hashes),
        )
        base, orthogonal = rng.normal(size=(2, CALIBRATION_PAIRS, rotation_dim))
        base = normalize_rows(base)
        orthogonal = normalize_rows(
            orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
        )
        keys, other_keys = map(
            trial_table.keys,
            (
                base,
                self.threshold * base + math.sqrt(1 - self.threshold**2) * orthogonal,
            ),
        )
        num_collisions = (
            probes_home_bucket(keys, other_keys) | probes_home_bucket(other_keys, keys)
        ).sum()
        miss_rate = 1 - (num_collisions + 1) / (CALIBRATION_PAIRS + 2)
        return replace(
            trial_table,
            signs=sample_signs(
                math.ceil(math.log(1 - self.recall) / math.log(miss_rate))
            ),
        )
