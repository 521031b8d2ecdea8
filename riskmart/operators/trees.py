"""Decision trees on binned features, using Spark ML's split criteria.

Random sampling hashes the seed with a row position or node path, and all sums are integers. Trees are therefore
deterministic regardless of how the data is partitioned or which task trains them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from riskmart.operators.binning import BINS, LazyBins

# Fixed-point scale for boosting residuals.
RESIDUAL_UNIT = 2.0**-16
_SWEPT_LEVELS = 5
# Spark ML ensemble parameters supported by Rules.
KNOWN_SETTINGS = frozenset(
    "numTrees maxIter maxDepth stepSize subsamplingRate bootstrap featureSubsetStrategy minInstancesPerNode "
    "minInfoGain".split()
)


class Tree(NamedTuple):
    """A decision tree stored as parallel arrays with one entry per node, parents before children.

    A row goes to the right child, ``left + 1``, if its bin for feature ``input`` exceeds ``cut``. ``left`` is 0 for
    a leaf. ``path`` is a leading 1 followed by one bit per branch from the root. ``size`` is the number of sampled
    rows in a node, and ``total`` is the sum of their labels or residuals.
    """

    input: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    path: np.ndarray
    size: np.ndarray
    total: np.ndarray

    @staticmethod
    def unsplit(paths=(1,), sizes=(0,), totals=(0,)) -> Tree:
        """Create unattached leaf nodes; defaults to a single root node."""
        n_nodes = len(paths)
        splits = (
            np.zeros(n_nodes, np.uint16),
            np.full(n_nodes, BINS, np.uint8),
            np.zeros(n_nodes, np.int32),
        )
        return Tree(
            *splits,
            np.array(paths, np.int32),
            np.array(sizes, np.int64),
            np.array(totals, np.int64),
        )

    @property
    def means(self) -> np.ndarray:
        return self.total / np.maximum(self.size, 1)

    @property
    def gains(self) -> np.ndarray:
        """The variance reduction of each node's split."""
        gains = np.zeros(len(self.left))
        internal_nodes = np.flatnonzero(self.left)
        left = self.left[internal_nodes]
        means = self.means
        left_share = self.size[left] / self.size[internal_nodes]
        gains[internal_nodes] = (
            left_share * (1 - left_share) * (means[left] - means[left + 1]) ** 2
        )
        return gains

    def decreases(self, n_features: int) -> np.ndarray:
        """Return the total split gain per feature, weighted by node size."""
        return np.bincount(self.input, self.gains * self.size, n_features)

    def leaves(
        self, bins: np.ndarray | LazyBins, row_indices: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the leaf index of each selected row (all by default). ``bins`` is indexed by feature, then row."""
        internal_nodes = np.flatnonzero(self.left)
        current_nodes = np.zeros(bins.shape[1], np.uint8)
        # Near the root, scanning a whole feature column per node is cheaper than looking up one bin per row.
        scan_mask = (self.path[internal_nodes] < 2**_SWEPT_LEVELS) & (
            self.left[internal_nodes] < 255
        )
        for node in internal_nodes[scan_mask].tolist():
            goes_right = (bins[self.input[node]] > int(self.cut[node])).view(np.uint8)
            current_nodes += (current_nodes == node).view(np.uint8) * (
                goes_right + int(self.left[node] - node)
            )
        nodes = (
            current_nodes if row_indices is None else current_nodes.take(row_indices)
        ).astype(np.intp)
        if scan_mask.all():
            return nodes
        row_indices = np.arange(bins.shape[1]) if row_indices is None else row_indices
        left_or_self = np.where(self.left > 0, self.left, np.arange(len(self.left)))
        flat_bins = bins.ravel()
        offsets = self.input.astype(np.intp) * bins.shape[1]
        for _ in range(
            int(self.path.max()).bit_length()
            - int(self.path[internal_nodes[~scan_mask]].min()).bit_length()
        ):
            nodes = left_or_self.take(nodes) + (
                flat_bins.take(offsets.take(nodes) + row_indices, mode="wrap")
                > self.cut.take(nodes)
            )
        return nodes

    def slots(self, nodes: np.ndarray) -> np.ndarray:
        """Map each tree node to its index in ``nodes``, or -1 if absent."""
        indices = np.full(len(self.left), -1)
        indices[nodes] = np.arange(len(nodes))
        return indices


def _splitmix64(values: np.ndarray, *salts: int) -> np.ndarray:
    """Return a salted SplitMix64 hash of each value."""
    hashes = values.astype(np.uint64, copy=False) + np.random.SeedSequence(
        salts
    ).generate_state(1, np.uint64)
    hashes *= 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    return hashes


@cache
def _build_sample_count_lookup(share: float, bootstrap: bool) -> np.ndarray:
    """Build a lookup table from 16-bit row hash to sample count: Poisson when bootstrapping, otherwise Bernoulli."""
    probabilities = (
        [math.exp(-share) * share**n / math.factorial(n) for n in range(15)]
        if bootstrap
        else [1 - share]
    )
    return np.searchsorted(
        np.cumsum(probabilities), (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)


@dataclass(frozen=True)
class Rules:
    """Estimator parameters resolved for use in tasks. ``min_gain`` is a variance of labels or fixed-point residuals."""

    n_trees: int
    depth: int
    n_inputs: int
    inputs_per_split: int
    min_rows: int
    min_gain: float
    row_share: float
    bootstrap: bool
    step: float
    seed: int

    @classmethod
    def of(
        cls, estimator: GBTClassifier | RandomForestClassifier, n_features: int
    ) -> Rules:
        is_boosted = isinstance(estimator, GBTClassifier)
        strategy = estimator.getFeatureSubsetStrategy().lower()
        n_trees = estimator.getMaxIter() if is_boosted else estimator.getNumTrees()
        subset_sizes = {
            "all": n_features,
            "sqrt": n_features**0.5,
            "log2": max(1, math.log2(n_features)),
            "onethird": n_features / 3,
        }
        subset_sizes["auto"] = subset_sizes[
            "all" if is_boosted or n_trees == 1 else "sqrt"
        ]
        features_per_split = subset_sizes.get(strategy) or (
            int(strategy) if strategy.isdigit() else float(strategy) * n_features
        )
        return cls(
            n_trees=n_trees,
            depth=estimator.getMaxDepth(),
            n_inputs=n_features,
            inputs_per_split=min(n_features, math.ceil(features_per_split)),
            min_rows=estimator.getMinInstancesPerNode(),
            # For binary labels, Gini impurity is twice the variance.
            min_gain=estimator.getMinInfoGain()
            / (RESIDUAL_UNIT**2 if is_boosted else 2),
            row_share=estimator.getSubsamplingRate(),
            bootstrap=not is_boosted and estimator.getBootstrap(),
            step=estimator.getStepSize() if is_boosted else 1.0,
            seed=estimator.getSeed() % 2**64,
        )

    def tree_weight(self, tree_id: int) -> float:
        return self.step if tree_id else 1.0

    def row_weights(self, tree_id: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of times each row is sampled for the given tree."""
        hashes = _splitmix64(positions, self.seed, tree_id, 1) >> 48
        return _build_sample_count_lookup(self.row_share, self.bootstrap).take(
            hashes.view(np.int64)
        )

    def drawn_inputs(self, tree_id: int, paths: np.ndarray) -> np.ndarray:
        """Sample the candidate split features for each node, in random order."""
        feature_indices = np.arange(self.n_inputs, dtype=np.uint64)
        sort_keys = (
            _splitmix64(
                paths.astype(np.uint64)[:, None] << 16 | feature_indices,
                self.seed,
                tree_id,
                2,
            )
            >> 16
            << 16
            | feature_indices
        )
        return (np.sort(sort_keys)[:, : self.inputs_per_split] & 0xFFFF).astype(np.intp)

    def merits(
        self,
        left_sizes: np.ndarray,
        left_totals: np.ndarray,
        node_sizes: np.ndarray,
        node_totals: np.ndarray,
    ) -> np.ndarray:
        """Return each candidate split's gain times the squared node size, or 0 if either child is too small."""
        right_sizes = node_sizes - left_sizes
        scaled_gains = (
            left_totals * node_sizes - node_totals * left_sizes
        ) ** 2 / np.maximum(left_sizes * right_sizes, 1)
        if self.min_rows > 1:
            scaled_gains *= np.minimum(left_sizes, right_sizes) >= self.min_rows
        return scaled_gains

    def split(
        self,
        tree: Tree,
        nodes: np.ndarray,
        feature_indices: np.ndarray,
        cum_sizes: np.ndarray,
        cum_totals: np.ndarray,
    ) -> Tree:
        """Return a new tree with the best valid split, if any, applied to each of ``nodes``.

        ``cum_sizes`` and ``cum_totals`` are cumulative histograms indexed by node, candidate feature and bin.
        """
        cum_sizes = cum_sizes.reshape(len(nodes), -1)
        cum_totals = cum_totals.reshape(len(nodes), -1)
        node_idx = np.arange(len(nodes))
        best_idx = self.merits(
            cum_sizes, cum_totals, cum_sizes[:, -1:], cum_totals[:, -1:]
        ).argmax(axis=1)
        split_stats = (
            cum_sizes[node_idx, best_idx],
            cum_totals[node_idx, best_idx],
            cum_sizes[:, -1],
            cum_totals[:, -1],
        )
        return self.split_at(
            tree,
            nodes,
            feature_indices[node_idx, best_idx // BINS],
            best_idx % BINS,
            split_stats,
        )

    def split_at(
        self,
        tree: Tree,
        nodes: np.ndarray,
        feature_indices: np.ndarray,
        split_bins: np.ndarray,
        split_stats: Sequence,
    ) -> Tree:
        """Return a new tree with the given split applied to each node, skipping invalid splits.

        ``split_stats`` holds the arguments to :meth:`merits`.
        """
        left_sizes, left_totals, node_sizes, node_totals = split_stats
        gains = self.merits(*split_stats) / np.maximum(node_sizes, 1) ** 2
        valid_idx = np.flatnonzero(
            (gains > 0) & (gains >= self.min_gain) & (tree.path[nodes] < 2**self.depth)
        )
        parents = nodes[valid_idx]

        def compute_child_stats(
            left_stats: np.ndarray, parent_stats: np.ndarray
        ) -> np.ndarray:
            return np.column_stack(
                [left_stats[valid_idx], parent_stats[valid_idx] - left_stats[valid_idx]]
            ).ravel()

        child_paths = (2 * tree.path[parents, None] + np.arange(2)).ravel()
        new_tree = Tree(
            *map(
                np.concatenate,
                zip(
                    tree,
                    Tree.unsplit(
                        child_paths,
                        compute_child_stats(left_sizes, node_sizes),
                        compute_child_stats(left_totals, node_totals),
                    ),
                ),
            )
        )
        new_tree.size[nodes], new_tree.total[nodes] = node_sizes, node_totals
        new_tree.input[parents], new_tree.cut[parents] = (
            feature_indices[valid_idx],
            split_bins[valid_idx],
        )
        new_tree.left[parents] = len(tree.left) + 2 * np.arange(len(parents))
        return new_tree
