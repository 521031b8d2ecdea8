"""Random forests that are trained and stored on the executors.

Spark ML keeps every node on the driver and shuffles one histogram per node and partition. The node count of a deep
forest is proportional to its row count, so that cost grows quadratically. Here only large nodes use distributed
histograms. The rows of each smaller node are shuffled to one task, which trains the subtree (Panda et al., 2009).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from itertools import product
from operator import add
from typing import TypeVar

import numpy as np
from pyspark import RDD, StorageLevel

from riskmart.operators.binning import BINS, BinnedDataset, Bins, Block, RowSelection
from riskmart.operators.trees import Rules, Tree

Item = TypeVar("Item")
Key = TypeVar("Key")

# Maximum number of rows in a subtree trained by a single task.
BRANCH_ROWS = 100_000
# A node's histograms take about as many bytes as this many rows.
_ROWS_PER_HISTOGRAM = 100
# Trees up to this depth have so few nodes that distributed histograms are cheaper than local subtrees.
_SHALLOW_DEPTH = 10
_DEALT_ROWS_PER_TASK = 1_000_000
# Fixed-point scale of a tree's vote. Votes are integers, so their sum does not depend on the order of the trees.
VOTE = 2**32
# Within a task, one double packs a bin's row count into this many low bits and its default count into the high bits.
_SIZE_BITS = 26
_NODES_PER_BUNDLE = 200_000
# The bins of this many rows stay in the CPU cache while all sampled features are looked up.
_CACHED_ROWS = 2048


def _sample_rows(
    rules: Rules, tree_id: int, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices sampled for a tree and the packed counts that each row adds to a histogram."""
    weights = rules.row_weights(tree_id, block.positions)
    rows = np.flatnonzero(weights > 0)
    return rows, weights.take(rows) * (1 + 2.0**_SIZE_BITS * block.labels.take(rows))


def _unpack_counts(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split packed counts into row counts and default counts."""
    packed = packed.astype(np.int64, copy=False)
    return packed & (2**_SIZE_BITS - 1), packed >> _SIZE_BITS


def _build_histograms(
    bins: np.ndarray,
    rows: np.ndarray,
    slots: np.ndarray,
    packed_counts: np.ndarray,
    features: np.ndarray,
) -> np.ndarray:
    """Sum the packed counts of ``rows`` by sampled feature, node and bin; ``slots`` maps each row to its node."""
    offsets = features.T.copy() * bins.shape[1]
    row_bins = np.empty((features.shape[1], len(rows)), np.uint8)
    for chunk in (
        slice(start, start + _CACHED_ROWS)
        for start in range(0, len(rows), _CACHED_ROWS)
    ):
        indices = offsets.take(slots[chunk], axis=1, mode="wrap")
        row_bins[:, chunk] = bins.take(
            np.add(indices, rows[chunk], out=indices), mode="wrap"
        )
    node_offsets = slots * BINS
    histograms = np.empty((len(row_bins), len(features) * BINS))
    for i, feature_bins in enumerate(row_bins):
        histograms[i] = np.bincount(
            node_offsets + feature_bins, packed_counts, len(features) * BINS
        )
    return histograms.reshape(-1, len(features), BINS)


def _find_splittable_nodes(rules: Rules, old_tree: Tree, new_tree: Tree) -> np.ndarray:
    """Return the nodes added in ``new_tree`` that can be split further."""
    added = np.arange(len(old_tree.left), len(new_tree.left))
    size = new_tree.size[added]
    n_bad = new_tree.total[added]
    return added[
        (n_bad > 0)
        & (n_bad < size)
        & (size >= 2 * rules.min_rows)
        & (new_tree.path[added] < 2**rules.depth)
    ]


def _split_sparse(
    rules: Rules, tree: Tree, nodes: np.ndarray, features: np.ndarray, hists: np.ndarray
) -> Tree:
    """Split nodes like ``rules.split``, evaluating only non-empty bins. In a deep tree, most bins are empty."""
    non_empty = hists > 0
    node_totals = hists[0].sum(axis=1).astype(np.int64)
    # Even an empty node needs one candidate split.
    non_empty[0, :, -1] = True
    candidates = np.flatnonzero(non_empty)
    hist_ids = candidates // BINS
    hist_totals = np.tile(node_totals, len(hists))
    slots = np.tile(np.arange(len(nodes)), len(hists)).take(hist_ids)
    left = hists.take(candidates).astype(np.int64).cumsum() - (
        hist_totals.cumsum() - hist_totals
    ).take(hist_ids)
    stats = [
        *np.array(_unpack_counts(left), float),
        *np.array(_unpack_counts(node_totals), float).take(slots, axis=1),
    ]

    scores = rules.merits(*stats)
    max_scores = np.zeros(len(nodes))
    best = np.full(len(nodes), len(candidates))
    np.maximum.at(max_scores, slots, scores)
    tied = np.flatnonzero(scores == max_scores.take(slots))
    np.minimum.at(best, slots.take(tied), tied)
    feature_idx, node_idx, split_bins = np.unravel_index(
        candidates.take(best), hists.shape
    )
    return rules.split_at(
        tree,
        nodes,
        features[node_idx, feature_idx],
        split_bins,
        [stat.take(best) for stat in stats],
    )


def _is_local_subtree(rules: Rules, sizes: np.ndarray, depth: int) -> np.ndarray:
    """Check whether each node's rows fit in one task and are cheaper to shuffle than its descendants' histograms."""
    return sizes <= min(BRANCH_ROWS, _ROWS_PER_HISTOGRAM * 2 ** (rules.depth - depth))


def _split_level(
    blocks: RDD[Block],
    bins: Bins,
    rules: Rules,
    growing: Mapping[int, tuple],
    n_rows: int,
) -> dict:
    """Split the active nodes of all trees in one job, aggregating histograms and choosing splits on the executors."""
    features = {
        tree_id: rules.drawn_inputs(tree_id, tree.path[nodes])
        for tree_id, (tree, nodes) in growing.items()
    }
    dtype = np.min_scalar_type(16 * n_rows)

    def count_block(tree_id: int, block: Block, binned: np.ndarray) -> np.ndarray:
        (tree, nodes), (rows, packed) = growing[tree_id], _sample_rows(
            rules, tree_id, block
        )
        slots = tree.slots(nodes).take(tree.leaves(binned, rows))
        active = np.flatnonzero(slots >= 0)
        return _build_histograms(
            binned,
            rows.take(active),
            slots.take(active),
            packed.take(active),
            features[tree_id],
        )

    def count_partition(partition: Iterator[Block]) -> Iterator[tuple[int, np.ndarray]]:
        if unpacked := [(block, bins.unpack(block.codes)) for block in partition]:
            for tree_id in growing:
                yield tree_id, np.array(
                    _unpack_counts(
                        sum(count_block(tree_id, *pair) for pair in unpacked)
                    ),
                    dtype,
                )

    def apply_best_splits(tree_histograms: tuple[int, np.ndarray]) -> tuple:
        tree_id, histograms = tree_histograms
        tree, nodes = growing[tree_id]
        new_tree = rules.split(
            tree,
            nodes,
            features[tree_id],
            *histograms.swapaxes(1, 2).cumsum(axis=-1, dtype=float),
        )
        return tree_id, (new_tree, _find_splittable_nodes(rules, tree, new_tree))

    n_tasks = min(blocks.getNumPartitions(), blocks.context.defaultParallelism)
    return (
        blocks.mapPartitions(count_partition)
        .reduceByKey(add, n_tasks)
        .map(apply_best_splits)
        .collectAsMap()
    )


def _grow_top_levels(
    blocks: RDD[Block], bins: Bins, rules: Rules, n_rows: int
) -> tuple[list[Tree], list[list[int]]]:
    """Split the large nodes of every tree; return the partial trees and the roots of their remaining subtrees."""
    top_trees = [Tree.unsplit()] * rules.n_trees
    subtree_roots = [[] for _ in range(rules.n_trees)]
    growing = {tree_id: (tree, np.array([0])) for tree_id, tree in enumerate(top_trees)}
    depth = 0
    while growing:
        level = _split_level(blocks, bins, rules, growing, n_rows)
        growing = {}
        depth = depth + 1
        for tree_id, (tree, nodes) in level.items():
            is_local = _is_local_subtree(rules, tree.size[nodes], depth) & (
                rules.depth > _SHALLOW_DEPTH
            )
            top_trees[tree_id] = tree
            subtree_roots[tree_id] += nodes[is_local].tolist()
            if not is_local.all():
                growing[tree_id] = tree, nodes[~is_local]
    return top_trees, subtree_roots


def _grow_subtree(
    rules: Rules, tree_id: int, path: int, block: Block, binned: np.ndarray
) -> Tree:
    (rows, packed), tree, nodes = (
        _sample_rows(rules, tree_id, block),
        Tree.unsplit([path]),
        np.array([0]),
    )
    slots = np.zeros(len(rows), np.intp)
    while True:
        features = rules.drawn_inputs(tree_id, tree.path[nodes])
        new_tree = _split_sparse(
            rules,
            tree,
            nodes,
            features,
            _build_histograms(binned, rows, slots, packed, features),
        )
        tree, frontier = new_tree, _find_splittable_nodes(rules, tree, new_tree)
        if not len(frontier):
            return tree
        offsets = tree.input[nodes].astype(np.intp) * binned.shape[1]
        right = binned.ravel().take(offsets.take(slots) + rows) > tree.cut[nodes].take(
            slots
        )
        slots = (
            tree.slots(frontier)
            .take(tree.left[nodes, None] + np.arange(2))
            .take(2 * slots + right)
        )
        nodes = frontier
        if len(active := np.flatnonzero(slots >= 0)) < len(rows):
            rows = rows.take(active)
            slots = slots.take(active)
            packed = packed.take(active)


def _merge_subtrees(pieces: Iterable[tuple[int, Tree]]) -> Tree:
    """Merge a tree's top levels (keyed by -1) and its subtrees (keyed by root node) into one tree."""
    (_, top_tree), *subtrees = sorted(pieces, key=lambda piece: piece[0])
    parts = [[field.copy() for field in top_tree]]
    n_nodes = len(top_tree.left)
    for node, subtree in subtrees:
        reindexed = subtree._replace(
            left=np.where(subtree.left > 0, subtree.left + n_nodes - 1, 0)
        )
        for top_field, field in zip(parts[0], reindexed):
            top_field[node] = field[0]
        parts.append([field[1:] for field in reindexed])
        n_nodes += len(subtree.left) - 1
    return Tree(*map(np.concatenate, zip(*parts)))


def _prune_tree(tree: Tree, depth: int) -> Tree:
    """Prune a tree to ``depth``. As in Spark ML, sibling leaves that predict the same label merge into their parent."""
    left = tree.left * (tree.path < 2**depth)
    is_bad = 2 * tree.total > tree.size
    keep = tree.path >> depth < 2
    while True:
        parents = np.flatnonzero(left)
        left_child = left[parents]
        mergeable = (
            (left[left_child] == 0)
            & (left[left_child + 1] == 0)
            & (is_bad[left_child] == is_bad[left_child + 1])
        )
        if not mergeable.any():
            break
        keep[left_child[mergeable]] = keep[left_child[mergeable] + 1] = False
        left[parents[mergeable]] = 0
    reindexed = tree._replace(
        left=(keep.cumsum(dtype=np.int32) - 1)[left],
        cut=np.where(left > 0, tree.cut, BINS),
    )
    return Tree(*(field[keep] for field in reindexed))


def _grow_from_roots(
    blocks: RDD[Block], bins: Bins, rules: Rules
) -> RDD[tuple[int, Tree]]:
    """Train whole trees locally when the data fits in one task. Trees in the same task share one copy of the rows."""
    n_tasks = min(rules.n_trees, blocks.context.defaultParallelism)

    def train_trees(group: tuple[int, Iterable[Block]]) -> Iterator[tuple[int, Tree]]:
        task_id, block = group[0], Block.joined(group[1])
        binned = bins.unpack(block.codes)
        for tree_id in range(task_id, rules.n_trees, n_tasks):
            yield tree_id, _grow_subtree(rules, tree_id, 1, block, binned)

    return (
        blocks.flatMap(lambda block: ((i, block) for i in range(n_tasks)))
        .groupByKey(n_tasks)
        .flatMap(train_trees)
    )


def _grow_from_top_levels(
    dataset: BinnedDataset, rules: Rules, selection: RowSelection, n_rows: int
) -> RDD[tuple[int, Tree]]:
    sc = dataset.blocks.context
    bins = dataset.bins
    blocks = dataset.selected(selection)
    top_trees, subtree_roots = _grow_top_levels(
        dataset.gathered().selected(selection), bins, rules, n_rows
    )
    if not any(subtree_roots):
        return sc.parallelize(
            list(enumerate(top_trees)), min(rules.n_trees, sc.defaultParallelism)
        )

    def route_rows(block: Block) -> Iterator[tuple[tuple[int, int, int], bytes]]:
        binned = bins.unpack(block.codes)
        records = block.records()
        for tree_id, (tree, nodes) in enumerate(zip(top_trees, subtree_roots)):
            if not nodes:
                continue
            rows = np.flatnonzero(rules.row_weights(tree_id, block.positions) > 0)
            slots = tree.slots(nodes).take(tree.leaves(binned, rows))
            rows, slots = rows[slots >= 0], slots[slots >= 0]
            # A stable sort of small integers takes linear time and preserves row order within each subtree.
            rows = rows.take(
                slots.astype(np.min_scalar_type(len(nodes))).argsort(kind="stable")
            )
            for node, node_rows in zip(
                nodes, np.split(rows, np.bincount(slots).cumsum())
            ):
                if len(node_rows):
                    yield (tree_id, node, int(tree.path[node])), records.take(
                        node_rows, axis=0
                    ).tobytes()

    def train_subtree(
        group: tuple[tuple[int, int, int], Iterable[bytes]],
    ) -> tuple[int, tuple[int, Tree]]:
        (tree_id, node, path), block = group[0], Block.from_records(
            b"".join(group[1]), bins.n_columns
        )
        return tree_id, (
            node,
            _grow_subtree(rules, tree_id, path, block, bins.unpack(block.codes)),
        )

    n_shuffled_rows = sum(
        int(tree.size[nodes].sum()) for tree, nodes in zip(top_trees, subtree_roots)
    )
    n_tasks = max(1, math.ceil(n_shuffled_rows / _DEALT_ROWS_PER_TASK))
    subtrees = blocks.flatMap(route_rows).groupByKey(n_tasks).map(train_subtree)
    pieces = sc.parallelize(
        [(tree_id, (-1, tree)) for tree_id, tree in enumerate(top_trees)], 1
    ).union(subtrees)
    return pieces.groupByKey(min(n_tasks, rules.n_trees)).mapValues(_merge_subtrees)


def _grow_unpruned(
    dataset: BinnedDataset, rules: Rules, selection: RowSelection, n_rows: int
) -> RDD[tuple[int, Tree]]:
    if _is_local_subtree(rules, np.array(n_rows), 0):
        return _grow_from_roots(dataset.selected(selection), dataset.bins, rules)
    return _grow_from_top_levels(dataset, rules, selection, n_rows)


def grow_forest(
    dataset: BinnedDataset, rules: Rules, selection: RowSelection, n_rows: int
) -> RDD[tuple[int, Tree]]:
    """Train a forest on the ``n_rows`` rows in ``selection`` and return its trees keyed by ID."""
    return _grow_unpruned(dataset, rules, selection, n_rows).mapValues(
        lambda tree: _prune_tree(tree, rules.depth)
    )


def tree_sharing_key(rules: Rules) -> Rules:
    """Return the parameters that determine splits. Forests with equal keys differ only in tree count and depth."""
    return replace(rules, n_trees=0, depth=0)


def grow_forests(
    dataset: BinnedDataset,
    configs: Sequence[Rules],
    selection: RowSelection,
    n_rows: int,
) -> RDD[tuple[list[int], Tree]]:
    """Train forests with the same :func:`tree_sharing_key`, computing each split only once.

    Each tree is returned with the indices of the forests that contain it.
    """

    def prune_per_depth(
        indexed_tree: tuple[int, Tree],
    ) -> Iterator[tuple[list[int], Tree]]:
        tree_id, tree = indexed_tree
        depths = {
            forest_id: rules.depth
            for forest_id, rules in enumerate(configs)
            if tree_id < rules.n_trees
        }
        for depth in set(depths.values()):
            yield [
                forest_id for forest_id in depths if depths[forest_id] == depth
            ], _prune_tree(tree, depth)

    n_trees = max(rules.n_trees for rules in configs)
    depth = max(rules.depth for rules in configs)
    return _grow_unpruned(
        dataset, replace(configs[0], n_trees=n_trees, depth=depth), selection, n_rows
    ).flatMap(prune_per_depth)


def mean_impurity_importances(impurity_decreases: Iterable[np.ndarray]) -> np.ndarray:
    """Return each feature's normalized impurity decrease, averaged over the trees with at least one split."""

    def normalize(values: np.ndarray) -> np.ndarray:
        return values / (values.sum() or 1)

    return normalize(sum(map(normalize, impurity_decreases)))


def compute_forest_importances(
    forest: RDD[tuple[int, Tree]], n_inputs: int
) -> np.ndarray:
    """Compute :func:`mean_impurity_importances` without collecting the trees to the driver."""
    by_tree = forest.mapValues(lambda tree: tree.decreases(n_inputs)).collectAsMap()
    return mean_impurity_importances(by_tree[tree_id] for tree_id in sorted(by_tree))


def _batch_trees(trees: Iterable[tuple[Key, Tree]]) -> Iterator[list[tuple[Key, Tree]]]:
    batch, n_nodes = [], 0
    for key, tree in trees:
        batch.append((key, tree))
        n_nodes += len(tree.left)
        if n_nodes >= _NODES_PER_BUNDLE:
            yield batch
            batch, n_nodes = [], 0
    if batch:
        yield batch


@contextmanager
def held(
    forest: RDD[tuple[Key, Tree]],
) -> Iterator[tuple[RDD[list[tuple[Key, Tree]]], int]]:
    """Persist the trees on the executors for :func:`accumulate_votes`; yield the tree batches and the tree count."""
    batches = forest.mapPartitions(_batch_trees).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield batches, batches.map(len).sum()
    finally:
        batches.unpersist()


def node_votes(tree: Tree) -> np.ndarray:
    """Return each node's default rate as a fixed-point integer scaled by ``VOTE``."""
    return np.rint(tree.means * VOTE).astype(np.int64)


def accumulate_votes(
    batches: RDD[list[tuple[Key, Tree]]],
    items: RDD[Item],
    shape_fn: Callable[[Item], tuple],
    vote_fn: Callable[[Key, Tree, Item, np.ndarray], None],
) -> RDD[tuple[Item, np.ndarray]]:
    """Pair each item with the votes of all trees, summed by ``vote_fn``. Each task reads one tree batch at a time."""

    def sum_votes(
        pairs: Iterator[tuple[list[Item], list[tuple[Key, Tree]]]],
    ) -> list[tuple[Item, np.ndarray]]:
        totals = []
        for partition_items, batch in pairs:
            totals = totals or [
                (item, np.zeros(shape_fn(item), np.int64)) for item in partition_items
            ]
            for (item, total), (key, tree) in product(totals, batch):
                vote_fn(key, tree, item, total)
        return totals

    return items.glom().cartesian(batches.coalesce(1)).mapPartitions(sum_votes)


def predict_probabilities(
    batches: RDD, configs: Sequence[Rules], bins: Bins, blocks: RDD[Block]
) -> RDD:
    """Pair each block with default probabilities by forest and row, using persisted trees from :func:`grow_forests`."""
    n_trees = np.array([[rules.n_trees] for rules in configs])

    def add_votes(
        forest_ids: list[int],
        tree: Tree,
        item: tuple[Block, np.ndarray],
        total: np.ndarray,
    ) -> None:
        total[forest_ids] += node_votes(tree).take(tree.leaves(item[1]))

    unpacked = blocks.map(lambda block: (block, bins.unpack(block.codes)))
    totals = accumulate_votes(
        batches, unpacked, lambda item: (len(configs), len(item[0].labels)), add_votes
    )
    return totals.map(lambda pair: (pair[0][0], pair[1] / VOTE / n_trees))
