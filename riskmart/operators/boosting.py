"""Gradient boosting that trains several models in shared Spark jobs.

The algorithm matches Spark's ``GBTClassifier``, which runs one job per level of every tree of every model. Here one
job aggregates a level's histograms for a whole batch of models, and only for the smaller child of each split: the
sibling's histogram is derived by subtraction from the parent's. The driver collects only histograms, never rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache

import numpy as np
from pyspark import RDD, StorageLevel

from riskmart.operators.binning import (
    BINS,
    BLOCK_ROWS,
    BinnedDataset,
    Bins,
    Block,
    LazyBins,
    RowSelection,
)
from riskmart.operators.trees import RESIDUAL_UNIT, Rules, Tree
from riskmart.shipping import settle_worker

# Maps each model's index in the batch to its tree parameters and training rows.
_Models = Mapping[int, tuple[Rules, RowSelection]]
# A block and its current margins (half the log-odds) by model and row.
_Margins = tuple[Block, np.ndarray]

MODELS_PER_BATCH = 25
TREES_PER_CHECKPOINT = 20
# Offset added to each row's residual. Residuals lie in [-4, 4], so their sum over a block stays below half the offset,
# and one double encodes both the row count and the residual sum exactly.
_ROW = 16 * BLOCK_ROWS / RESIDUAL_UNIT


def _residuals(labels: np.ndarray, margins: np.ndarray, number: int) -> np.ndarray:
    """Return quantized targets: -1/1 labels for the first tree, then the negative gradient of the log loss."""
    signs = 2.0 * labels - 1
    return np.rint(
        (2 * (signs - np.tanh(margins)) if number else signs) / RESIDUAL_UNIT
    )


def _pair_code_columns(codes: np.ndarray) -> np.ndarray:
    """Combine each code column in the first half with one in the second half into a joint code."""
    half = math.ceil(len(codes) / 2)
    pairs = np.multiply(codes[:half], BINS, dtype=np.uint16)
    return np.add(pairs, codes[-half:], out=pairs)


def _build_histograms(
    codes: np.ndarray,
    pairs: np.ndarray,
    rows: np.ndarray,
    slots: np.ndarray,
    weights: np.ndarray,
    n_nodes: int,
) -> np.ndarray:
    """Sum the weights of ``rows`` by column, node and code. For large nodes, process two columns per pass."""

    def bincount_columns(columns: np.ndarray, n_codes: int) -> np.ndarray:
        offsets, size = slots * n_codes, n_nodes * n_codes
        return np.array(
            [
                np.bincount(offsets + column.take(rows, mode="wrap"), weights, size)
                for column in columns
            ]
        )

    if len(rows) < n_nodes * BINS**2:
        return bincount_columns(codes, BINS).reshape(-1, n_nodes, BINS)
    joint = bincount_columns(pairs, BINS**2).reshape(-1, n_nodes, BINS, BINS)
    return np.concatenate([joint.sum(axis=3), joint.sum(axis=2)[len(codes) % 2 :]])


def _sum_level(
    state: RDD[_Margins],
    bins: Bins,
    models: _Models,
    number: int,
    growing: Mapping[int, tuple],
) -> dict:
    """Aggregate row counts and residual sums by code column, node and code for each model in ``growing``."""

    def aggregate_block(item: _Margins) -> dict[int, np.ndarray]:
        settle_worker()
        (block, margins), histograms = item, {}
        binned = LazyBins(bins, block.codes)
        pairs = _pair_code_columns(block.codes)
        subsample_mask = cache(
            lambda params: params.row_weights(number, block.positions) > 0
        )
        selection_mask = cache(lambda selection: selection.covers(block.positions))
        for model, (tree, nodes) in growing.items():
            params, selection = models[model]
            rows = np.flatnonzero(subsample_mask(params) & selection_mask(selection))
            slots = tree.slots(nodes).take(tree.leaves(binned, rows))
            active_indices = np.flatnonzero(slots >= 0)
            rows = rows.take(active_indices)
            slots = slots.take(active_indices)
            weights = _ROW + _residuals(
                block.labels.take(rows), margins[model].take(rows), number
            )
            packed = _build_histograms(
                block.codes, pairs, rows, slots, weights, len(nodes)
            )
            counts = np.rint(packed / _ROW)
            histograms[model] = np.array([counts, packed - counts * _ROW])
        return histograms

    def merge(acc: dict, other: dict) -> dict:
        return {model: acc[model] + other[model] for model in acc}

    return state.map(aggregate_block).treeReduce(
        merge, max(1, math.ceil(math.log(state.getNumPartitions(), 24)))
    )


def _grow_next_trees(
    state: RDD[_Margins], bins: Bins, models: _Models, number: int
) -> dict[int, Tree]:
    """Grow each model's tree for boosting iteration ``number``, running one job per level."""
    columns = [column for column, _, _ in bins.digits]
    left_mask = (
        bins.unpack(np.tile(np.arange(BINS), (bins.n_columns, 1)))[:, :, None]
        <= np.arange(BINS)
    ) * 1.0
    growing = dict.fromkeys(models, (Tree.unsplit(), np.array([0])))
    trees = {}
    parent_hists = {}
    while growing:
        for model, hist in _sum_level(
            state, bins, models, number, dict(growing)
        ).items():
            (params, _), (tree, nodes), cum_hist = (
                models[model],
                growing.pop(model),
                hist[:, columns] @ left_mask,
            )
            if model in parent_hists:
                siblings = (nodes - 1 ^ 1) + 1
                nodes, cum_hist = np.append(nodes, siblings), np.concatenate(
                    [cum_hist, parent_hists[model] - cum_hist], axis=2
                )
            features = params.drawn_inputs(number, tree.path[nodes])
            counts, residual_sums = (
                stat[features, np.arange(len(nodes))[:, None]] for stat in cum_hist
            )
            trees[model] = tree = params.split(
                tree, nodes, features, counts, residual_sums
            )
            expandable = (tree.left[nodes] > 0) & (
                tree.path[nodes] < 2 ** (params.depth - 1)
            )
            if expandable.any():
                left = tree.left[nodes[expandable]]
                growing[model] = tree, left + (tree.size[left + 1] < tree.size[left])
                parent_hists[model] = cum_hist[:, :, expandable]
    return trees


def _update_margins(
    state: RDD[_Margins], bins: Bins, weighted_trees: Mapping[int, tuple[Tree, float]]
) -> RDD[_Margins]:
    def update_block(item: _Margins) -> _Margins:
        block, margins = item[0], item[1].copy()
        binned = LazyBins(bins, block.codes)
        for model, (tree, weight) in weighted_trees.items():
            margins[model] += (weight * RESIDUAL_UNIT * tree.means).take(
                tree.leaves(binned)
            )
        return block, margins

    return state.map(update_block).persist(StorageLevel.MEMORY_AND_DISK)


@contextmanager
def boost(
    binned: BinnedDataset, fits: Sequence[tuple[Rules, RowSelection]]
) -> Iterator[tuple[list[list[Tree]], RDD]]:
    """Fit a batch of models, each on its own row selection. Requires a checkpoint directory.

    Yields each model's trees and an RDD of blocks with the probability of default by model and row.
    Use the RDD only inside the context.
    """
    n_models = len(fits)
    ensembles = [[] for _ in fits]
    blocks = binned.gathered().blocks
    states = [
        blocks.map(
            lambda block: (block, np.zeros((n_models, len(block.labels)), np.float32))
        )
    ]
    try:
        for number in range(max(params.n_trees for params, _ in fits)):
            models = {
                model: fit for model, fit in enumerate(fits) if number < fit[0].n_trees
            }
            weighted_trees = {}
            for model, tree in _grow_next_trees(
                states[-1], binned.bins, models, number
            ).items():
                ensembles[model].append(tree)
                weighted_trees[model] = tree, models[model][0].tree_weight(number)
            # The jobs above materialized the latest margins, so the previous ones can be unpersisted.
            if len(states) > 1:
                states.pop(0).unpersist()
            states.append(_update_margins(states[-1], binned.bins, weighted_trees))
            if (number + 1) % TREES_PER_CHECKPOINT == 0:
                states[-1].checkpoint()
        yield ensembles, states[-1].mapValues(
            lambda margins: (1 + np.tanh(margins, dtype=float)) / 2
        )
    finally:
        for state in states:
            state.unpersist()
