"""Per-task kernels for the Jaccard join: MinHash sketching, candidate pair pruning and exact verification."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import xxhash

_HASHES_PER_STEP = 32
_PAIRS_PER_BATCH = 2**16
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, threshold, LSH and pruning settings that control which texts are linked and with what recall.

    With the defaults, a pair exactly at the threshold shares no band with probability 3e-6 and is pruned with
    probability below 1e-6. At a similarity of 0.85, both are below 1e-8.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_hashes: int = 5
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_hashes) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and up to 1, and all sizes at least 1"
            )

    @property
    def hashes(self) -> int:
        """The number of 16-bit hash values in a signature."""
        return self.bands * self.band_hashes

    def least_matches(self, n_compared: int) -> int:
        """Return the minimum number of matches out of ``n_compared`` hashes for a pair to remain a candidate.

        Under a uniform prior, the posterior similarity after m matches out of n is Beta(m + 1, n - m + 1). Its mass at
        or above the threshold t equals P(Binomial(n + 1, t) <= m), and must not fall below the tolerance.
        """
        trials, p = n_compared + 1, self.threshold
        pmf = (
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
            for k in range(n_compared)
        )
        return sum(posterior < self.tolerance for posterior in accumulate(pmf))

    def pruning_steps(self) -> list[tuple[slice, int]]:
        """Return the signature slice to compare and the minimum cumulative match count for each pruning step."""
        ends = [*range(_HASHES_PER_STEP, self.hashes, _HASHES_PER_STEP), self.hashes]
        return [
            (slice(start, end), self.least_matches(end))
            for start, end in zip([0, *ends], ends)
        ]


def hash_shingles(text: str, shingle_words: int) -> np.ndarray:
    """Return sorted, distinct 64-bit hashes of lower-cased word shingles. Text shorter than a shingle yields one."""
    words = text.lower().encode().split() or [b""]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        shingles += hashes[offset : offset + len(shingles)]
        shingles *= _ODD_MULTIPLIER
    shingles.sort()
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest of a shingle set."""
    return xxhash.xxh3_128_digest(shingles)


def compute_signatures(shingle_sets: Sequence[np.ndarray], n_hashes: int) -> np.ndarray:
    """Compute one MinHash signature row per set, keeping the low 16 bits of each hash function's minimum."""
    values = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(np.uint32)
    offsets = np.cumsum([0, *map(len, shingle_sets[:-1])])
    minima = np.empty((n_hashes, len(shingle_sets)), np.uint32)
    permuted = np.empty_like(values)
    for seed in range(n_hashes):
        np.multiply(
            values, np.uint32(xxhash.xxh32_intdigest(b"", seed) | 1), out=permuted
        )
        np.minimum.reduceat(permuted, offsets, out=minima[seed])
    return minima.T.astype(np.uint16, order="C")


def find_candidate_pairs(
    signatures: np.ndarray,
    pair_mask: np.ndarray,
    band_hashes: int,
    steps: Sequence[tuple[slice, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of signature pairs in ``pair_mask`` that share an LSH band and pass every pruning step."""
    bands = signatures.view(f"V{2 * band_hashes}")
    band_ids = (
        np.unique(bands, return_inverse=True)[1].reshape(bands.shape).astype(np.int32)
    )
    left, right = np.nonzero(pair_mask)
    candidate_batches = [np.empty(0, int)]
    for start in range(0, len(left), _PAIRS_PER_BATCH):
        pairs = np.arange(start, min(start + _PAIRS_PER_BATCH, len(left)))
        pairs = pairs[(band_ids[left[pairs]] == band_ids[right[pairs]]).any(axis=1)]
        matches = np.zeros(len(pairs), int)
        for hash_slice, min_matches in steps:
            matches += (
                signatures[left[pairs], hash_slice]
                == signatures[right[pairs], hash_slice]
            ).sum(axis=1)
            pairs = pairs[matches >= min_matches]
            matches = matches[matches >= min_matches]
        candidate_batches.append(pairs)
    candidates = np.concatenate(candidate_batches)
    return left[candidates], right[candidates]


def verify_candidate_pairs(
    shingle_sets: Sequence[np.ndarray],
    candidate_indices: Sequence[np.ndarray],
    threshold: float,
) -> np.ndarray:
    """Return the symmetric adjacency matrix of candidate pairs whose exact Jaccard similarity meets the threshold.

    ``candidate_indices`` lists, for each set, the indices of the sets to compare it with.
    """
    sizes = np.array(list(map(len, shingle_sets)))
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    encoded_sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    in_current_set = np.zeros(len(vocabulary), bool)
    adjacency = np.zeros((len(shingle_sets), len(shingle_sets)), bool)
    for index, others in enumerate(candidate_indices):
        if len(others):
            in_current_set[encoded_sets[index]] = True
            is_shared = in_current_set.take(
                np.concatenate([encoded_sets[other] for other in others.tolist()])
            )
            overlap = np.add.reduceat(
                is_shared, np.cumsum(sizes[others]) - sizes[others], dtype=np.int32
            )
            adjacency[index, others] = (
                overlap / (sizes[index] + sizes[others] - overlap) >= threshold
            )
            in_current_set[encoded_sets[index]] = False
    return adjacency | adjacency.T


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
