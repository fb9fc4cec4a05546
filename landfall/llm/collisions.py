"""Find similar unit vectors by counting collisions in sorted one-dimensional projections.

Under a Gaussian projection, the difference between two vectors at distance d follows N(0, d^2). A
vector collides with a query if it falls in a window centred on the query's projection. Close pairs
collide in most projections and distant pairs in few, so the collision count separates them (Huang
et al., "Query-aware locality-sensitive hashing for approximate nearest neighbor search", 2015).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

# Window half-width, in standard deviations for a pair exactly at the similarity threshold.
_WINDOW_STDDEVS = 2.0
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class CollisionSearch:
    """LSH search that finds a pair at cosine similarity `threshold` with probability `recall`.

    Recall is higher for more similar pairs. The false-negative budget is split evenly between
    collision counting and hashing large groups into buckets (cells) of about `cell_rows` vectors.
    """

    threshold: float = 0.93
    recall: float = 0.9999
    projections: int = 32
    cell_rows: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                "threshold and recall lie between 0 and 1, projections from 1 to 255"
            )

    @property
    def half_window(self) -> float:
        """Maximum projected distance from a query that counts as a collision."""
        return _WINDOW_STDDEVS * math.sqrt(2 - 2 * self.threshold)

    @property
    def min_collisions(self) -> int:
        """Highest collision cutoff that meets the recall target, from the binomial CDF."""
        p = math.erf(_WINDOW_STDDEVS / math.sqrt(2))
        n = self.projections
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= (1 - self.recall) / 2 for probability in cdf)

    def cuttings(self, bits: int) -> int:
        """Return how many hash tables of `bits` hyperplanes are needed for the recall target."""
        miss_prob = 1 - (1 - math.acos(self.threshold) / math.pi) ** bits
        return math.ceil(math.log((1 - self.recall) / 2, miss_prob)) if bits else 1

    def cells(self, vectors: np.ndarray, bits: int) -> np.ndarray:
        """Return each vector's bucket per hash table: the signs of `bits` separate projections."""
        shape = len(vectors), self.cuttings(bits), bits
        signs = self._project(vectors, shape[1] * bits, stream=1) > 0
        return signs.reshape(shape) @ (1 << np.arange(bits))

    def candidates(
        self, queries: np.ndarray, targets: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (query index, target indices) for pairs with at least `min_collisions` collisions.

        If `targets` is None, each query is compared with the queries that follow it.
        """
        query_projs = self._project(queries, self.projections, stream=0).T
        target_projs = (
            query_projs
            if targets is None
            else self._project(targets, self.projections, stream=0).T
        )
        rank_type = np.min_scalar_type(target_projs.shape[1])
        min_collisions = self.min_collisions
        windows = []
        for target_proj, query_proj in zip(target_projs, query_projs):
            order = np.argsort(target_proj)
            rank = np.empty(len(target_proj), rank_type)
            rank[order] = np.arange(len(target_proj))
            low = np.searchsorted(
                target_proj[order], query_proj - self.half_window, "left"
            )
            high = np.searchsorted(
                target_proj[order], query_proj + self.half_window, "right"
            )
            windows.append(
                (rank, *np.stack([low, high - low]).astype(rank_type)[:, :, None])
            )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            offset = start if targets is None else 0
            counts = np.zeros(
                (len(queries[batch]), target_projs.shape[1] - offset), np.uint8
            )
            for rank, low, width in windows:
                # Unsigned subtraction wraps a rank below the window to a value beyond its width.
                counts += (rank[offset:] - low[batch] < width[batch]).view(np.uint8)
            is_candidate = (
                np.triu(counts >= min_collisions, 1)
                if targets is None
                else counts >= min_collisions
            )
            for query_idx in np.flatnonzero(is_candidate.any(axis=1)):
                yield start + query_idx, offset + np.flatnonzero(
                    is_candidate[query_idx]
                )

    def _project(self, vectors: np.ndarray, count: int, stream: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, stream])
        # Unlike matmul, einsum starts no extra threads that would compete with Spark tasks.
        return np.einsum(
            "vd,pd->vp", vectors, rng.standard_normal((count, vectors.shape[1]))
        )
