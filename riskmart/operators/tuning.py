"""Cross-validation of Spark ML classifiers on stratified, deterministic folds.

Spark's ``CrossValidator`` is not used because its folds vary in size and default rate and depend on
partitioning, and it cannot scale regularization to a fold's row count.
"""

from __future__ import annotations

import math
from collections import ChainMap, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import product
from statistics import fmean, pstdev
from threading import Lock
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.ml import PipelineModel
from pyspark.ml.classification import ClassificationModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart import catalog
from riskmart.operators import boosting, forests
from riskmart.operators.binning import BinnedDataset, Block, RowSelection, bin_rows
from riskmart.operators.block_auc import block_aucs
from riskmart.operators.classifiers import (
    BOOSTED_TREES,
    RANDOM_FOREST,
    SEED,
    HyperparameterSearch,
    Hyperparameters,
    to_report_params,
)
from riskmart.operators.frames import create_small_df
from riskmart.operators.packed_forest import PackedForestModel
from riskmart.operators.preprocessing import (
    PreprocessingModel,
    fit_preprocessing,
    sort_in_model_order,
)
from riskmart.operators.ranking import assign_random_positions
from riskmart.operators.tree_models import to_spark_model
from riskmart.operators.trees import KNOWN_SETTINGS, Rules, Tree
from riskmart.session import materialize, parallel_map, run_in_parallel

# Maximum rows per training task. Small datasets are still split into a minimum number of partitions.
MOST_ROWS_PER_TASK = 50_000
FEWEST_TASKS = 8
# Spark ML trains ensembles up to this row count. Larger datasets use binned training with the same hyperparameters.
SMALL_SET_ROWS = 10_000
# Forests with up to this many nodes are converted to native Spark ML models. Larger ones stay packed in arrays.
PLAIN_MODEL_NODES = 250_000
_MOST_EARLY_REFITS = 3
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_SQL_TYPES = {bool: "boolean", int: "int", float: "double", str: "string"}


class SingleClassError(ValueError):
    """Raised when the training data has no good loans or no defaults, so no useful classifier can be fitted."""


@dataclass(frozen=True)
class Sample:
    """Labelled feature vectors and their class counts."""

    rows: DataFrame
    n_good: int
    n_bad: int
    selection: RowSelection = field(default=RowSelection(), kw_only=True)

    @property
    def n_rows(self) -> int:
        return self.n_good + self.n_bad

    @property
    def has_both_labels(self) -> bool:
        return self.n_good > 0 and self.n_bad > 0

    def require_both_labels(self) -> None:
        if not self.has_both_labels:
            raise SingleClassError(
                f"the rows hold {self.n_good} good and {self.n_bad} defaulted loans; both are needed"
            )

    def _tasks(self, search: HyperparameterSearch) -> int:
        return max(1, math.ceil(self.n_rows / search.family.fewest_rows_per_task))

    def fits_at_once(self, search: HyperparameterSearch) -> int:
        """Return the number of fits to run concurrently.

        A small fit is a sequence of short jobs, so many are needed to keep the cluster busy. A large
        fit saturates the cluster on its own, and each additional one would cache its own copy of the data.
        """
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        return min(16, max(2, 4 * parallelism // self._tasks(search)))

    def fit(
        self, search: HyperparameterSearch, params: Hyperparameters
    ) -> ClassificationModel:
        """Fit a classifier from the search's model family on this sample."""
        return search.family.build(params, self.n_rows).fit(
            self.rows.coalesce(self._tasks(search))
        )

    def auc(
        self, search: HyperparameterSearch, model: ClassificationModel
    ) -> float | None:
        """Return the model's exact AUC on this sample, or ``None`` if either class is missing."""
        if not self.has_both_labels:
            return None
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=search.ranked_by, numBins=0
        )
        return evaluator.evaluate(
            model.transform(self.rows.coalesce(self._tasks(search)))
        )


@dataclass(frozen=True)
class TrainingSet(Sample):
    """Preprocessed training data, indexed in random order within each class, with good loans first."""

    preprocessing: PreprocessingModel
    _readers: list[None] = field(
        default_factory=list, init=False, repr=False, compare=False
    )
    _binned: list[BinnedDataset] = field(
        default_factory=list, init=False, repr=False, compare=False
    )
    _boosted: dict[Rules, list[Tree]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _lock: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Persist the data while any search is using it. Lost partitions are reloaded from the checkpoint."""
        with self._lock:
            if not self._readers:
                self.rows.persist().count()
            self._readers.append(None)
        try:
            yield
        finally:
            with self._lock:
                self._readers.pop()
                if not self._readers:
                    self.rows.unpersist()
                    self._boosted.clear()
                    if self._binned:
                        self._binned.pop().blocks.unpersist()

    @property
    def is_large(self) -> bool:
        return self.n_rows > SMALL_SET_ROWS

    def grows(self, search: HyperparameterSearch, params: Hyperparameters) -> bool:
        """Return whether this model is trained on the :meth:`binned` data rather than by Spark ML."""
        return (
            self.is_large
            and search.family in (BOOSTED_TREES, RANDOM_FOREST)
            and KNOWN_SETTINGS.issuperset(params)
        )

    def binned(self) -> BinnedDataset:
        """Return the data as binned blocks, which are reused until the last :meth:`cached` context exits."""
        with self._lock:
            if not self._binned:
                self._binned.append(bin_rows(self.rows, self.n_rows))
            return self._binned[0]

    def rules(self, search: HyperparameterSearch, params: Hyperparameters) -> Rules:
        return Rules.of(
            search.family.build(params, self.n_rows), len(self.preprocessing.inputs)
        )

    def forest(
        self,
        search: HyperparameterSearch,
        params: Hyperparameters,
        sample: Sample | None = None,
    ) -> RDD[tuple[int, Tree]]:
        """Train a forest on ``sample`` (all rows by default), leaving it on the executors. Use within :meth:`cached`."""
        sample = sample or self
        return forests.grow_forest(
            self.binned(), self.rules(search, params), sample.selection, sample.n_rows
        )

    @contextmanager
    def boosting(self, fits: Sequence[tuple[Rules, RowSelection]]) -> Iterator[RDD]:
        """Train a batch of boosted models and yield their scores.

        Models trained on the full dataset are retained until the last :meth:`cached` context exits.
        """
        with boosting.boost(self.binned(), fits) as (ensembles, scored_blocks):
            for (rules, selection), trees in zip(fits, ensembles):
                if selection == self.selection:
                    self._boosted[rules] = trees
            yield scored_blocks

    def _boosted_trees(self, rules: Rules) -> list[Tree]:
        if rules in self._boosted:
            return self._boosted[rules]
        with self.boosting([(rules, self.selection)]):
            return self._boosted[rules]

    def fit(
        self, search: HyperparameterSearch, params: Hyperparameters
    ) -> ClassificationModel | PackedForestModel:
        if not self.grows(search, params):
            return super().fit(search, params)
        spark = self.rows.sparkSession
        estimator = search.family.build(params, self.n_rows)
        with self.cached():
            bins = self.binned().bins
            if search.family == BOOSTED_TREES:
                trees = list(enumerate(self._boosted_trees(self.rules(search, params))))
                return to_spark_model(
                    spark, estimator, bins, spark.sparkContext.parallelize(trees, 1)
                )
            with forests.held(self.forest(search, params)) as (tree_batches, _):
                trees = tree_batches.flatMap(list)
                if (
                    trees.map(lambda indexed_tree: len(indexed_tree[1].left)).sum()
                    <= PLAIN_MODEL_NODES
                ):
                    return to_spark_model(spark, estimator, bins, trees)
                return PackedForestModel(
                    spark, bins, [tree for _, tree in sorted(trees.toLocalIterator())]
                )

    def every(self, modulus: int, remainders: Iterable[int]) -> Sample:
        """Return a stratified random sample of known size: rows where ``position % modulus`` is in ``remainders``."""
        remainders = list(remainders)

        def count_sampled_before(end: int) -> int:
            return sum(len(range(remainder, end, modulus)) for remainder in remainders)

        n_good = count_sampled_before(self.n_good)
        n_rows = count_sampled_before(self.n_rows)
        sampled_df = self.rows.filter((F.col("position") % modulus).isin(remainders))
        return Sample(
            sampled_df,
            n_good,
            n_rows - n_good,
            selection=RowSelection(modulus, tuple(remainders)),
        )

    def fold(self, fold: int, folds: int) -> tuple[Sample, Sample]:
        """Return the training and validation samples for the given fold."""
        return self.every(folds, set(range(folds)) - {fold}), self.every(folds, [fold])


def build_training_set(
    train: DataFrame,
    treatment_groups: Mapping[str, str] = catalog.TREATMENT_GROUP_BY_FEATURE,
    seed: int = SEED,
) -> TrainingSet:
    """Fit and apply preprocessing, then repartition and materialize the training data for repeated fits.

    ``treatment_groups`` maps each numeric feature to its preprocessing treatment. Partitioning and sort order
    depend on row content, so seeded fits are reproducible regardless of how the input is stored.
    """
    input_df = train.filter("label IN (0, 1)").selectExpr(
        *sort_in_model_order(treatment_groups), *catalog.SELECTED_FLAGS, "label"
    )
    (n_good, n_bad), preprocessing, (indexed_df, n_rows) = run_in_parallel(
        train.sparkSession,
        input_df.selectExpr("count_if(label = 0)", "count_if(label = 1)").first,
        lambda: fit_preprocessing(input_df, treatment_groups),
        lambda: assign_random_positions(input_df, seed, strata=["label"]),
    )
    vectors_df = (
        preprocessing.pipeline()
        .transform(indexed_df)
        .select("position", "features", "label")
    )
    # Drop feature names to avoid serializing them with every task. Declaring the label's classes saves a scan per fit.
    vectors_df = vectors_df.withMetadata("features", {}).withMetadata(
        "label", _TWO_CLASSES
    )
    n_partitions = max(FEWEST_TASKS, math.ceil(n_rows / MOST_ROWS_PER_TASK))
    partitioned_df = vectors_df.repartition(
        n_partitions, "position"
    ).sortWithinPartitions("position")
    return TrainingSet(materialize(partitioned_df), n_good, n_bad, preprocessing)


class _FitSpec(NamedTuple):
    """An evaluation-only fit: train on ``used`` and compute the AUC on each sample in ``judged``."""

    settings: Hyperparameters
    used: Sample
    judged: Sequence[Sample]


def _get_ranking_scores(probabilities: np.ndarray, ranked_by: str) -> np.ndarray:
    return probabilities if ranked_by == "probability" else (probabilities > 0.5) * 1.0


def _parallel_map_on_blocks(
    training: TrainingSet, func: Callable, items: Sequence
) -> list:
    spark = training.rows.sparkSession
    n_partitions = training.binned().blocks.getNumPartitions()
    return parallel_map(
        spark,
        func,
        items,
        max(2, 2 * spark.sparkContext.defaultParallelism // n_partitions),
    )


def _compute_batch_aucs(
    scored_blocks: RDD,
    search: HyperparameterSearch,
    fits: Sequence[_FitSpec],
    batch: Sequence[int],
) -> dict[tuple, float]:
    """Compute AUCs keyed by (fit index, evaluation sample index).

    ``scored_blocks`` pairs each block with one row of probabilities per fit in the batch.
    """
    ranked_by = search.ranked_by
    eval_selections = [
        [sample.selection for sample in fits[fit_idx].judged] for fit_idx in batch
    ]

    def iter_sample_scores(scored_block: tuple[Block, np.ndarray]) -> Iterator[tuple]:
        block, probabilities = scored_block
        for fit_idx, selections, scores in zip(
            batch, eval_selections, _get_ranking_scores(probabilities, ranked_by)
        ):
            for sample_idx, selection in enumerate(selections):
                selected_rows = selection.covers(block.positions)
                yield (fit_idx, sample_idx), scores[selected_rows], block.labels[
                    selected_rows
                ]

    return block_aucs(scored_blocks.flatMap(iter_sample_scores))


def _compute_boosted_aucs(
    training: TrainingSet, search: HyperparameterSearch, fits: Sequence[_FitSpec]
) -> Mapping[tuple, float]:
    tree_params = [training.rules(search, fit.settings) for fit in fits]

    def evaluate_batch(batch: Sequence[int]) -> dict[tuple, float]:
        batch_fits = [
            (tree_params[fit_idx], fits[fit_idx].used.selection) for fit_idx in batch
        ]
        with training.boosting(batch_fits) as scored_blocks:
            return _compute_batch_aucs(scored_blocks, search, fits, batch)

    # Models with the same tree count and depth need the same jobs, so batch them together, slowest first.
    order = sorted(
        range(len(fits)),
        key=lambda fit_idx: (
            -tree_params[fit_idx].n_trees,
            -tree_params[fit_idx].depth,
        ),
    )
    batches = [
        order[start : start + boosting.MODELS_PER_BATCH]
        for start in range(0, len(order), boosting.MODELS_PER_BATCH)
    ]
    return ChainMap(*_parallel_map_on_blocks(training, evaluate_batch, batches))


def _compute_forest_aucs(
    training: TrainingSet, search: HyperparameterSearch, fits: Sequence[_FitSpec]
) -> Mapping[tuple, float]:
    binned = training.binned()
    tree_params = [training.rules(search, fit.settings) for fit in fits]

    def evaluate_batch(batch: Sequence[int]) -> dict[tuple, float]:
        batch_params = [tree_params[fit_idx] for fit_idx in batch]
        train_sample = fits[batch[0]].used
        eval_blocks = binned.selected(
            *{sample.selection for fit_idx in batch for sample in fits[fit_idx].judged}
        )
        with forests.held(
            forests.grow_forests(
                binned, batch_params, train_sample.selection, train_sample.n_rows
            )
        ) as (tree_batches, _):
            return _compute_batch_aucs(
                forests.predict_probabilities(
                    tree_batches, batch_params, binned.bins, eval_blocks
                ),
                search,
                fits,
                batch,
            )

    batches = defaultdict(list)
    for fit_idx, fit in enumerate(fits):
        batches[
            forests.tree_sharing_key(tree_params[fit_idx]), fit.used.selection
        ].append(fit_idx)
    return ChainMap(
        *_parallel_map_on_blocks(training, evaluate_batch, list(batches.values()))
    )


def _compute_aucs(
    training: TrainingSet, search: HyperparameterSearch, fits: Sequence[_FitSpec]
) -> list[list[float | None]]:
    """Run the fits concurrently and return each fit's AUC on each of its evaluation samples."""

    def fit_and_evaluate(fit: _FitSpec) -> list[float | None]:
        model = fit.used.fit(search, fit.settings)
        return [sample.auc(search, model) for sample in fit.judged]

    with training.cached():
        if fits and all(training.grows(search, fit.settings) for fit in fits):
            aucs = (
                _compute_forest_aucs
                if search.family == RANDOM_FOREST
                else _compute_boosted_aucs
            )(training, search, fits)
            return [
                [
                    aucs.get((fit_idx, sample_idx))
                    for sample_idx in range(len(fit.judged))
                ]
                for fit_idx, fit in enumerate(fits)
            ]
        return parallel_map(
            training.rows.sparkSession,
            fit_and_evaluate,
            fits,
            training.fits_at_once(search),
        )


def _mean_and_std(aucs: Iterable[float | None]) -> tuple[float | None, float | None]:
    non_null_aucs = [auc for auc in aucs if auc is not None]
    return (
        (fmean(non_null_aucs), pstdev(non_null_aucs)) if non_null_aucs else (None, None)
    )


@dataclass(frozen=True)
class Trial:
    """A hyperparameter candidate with the mean and population standard deviation of its validation AUCs."""

    settings: Hyperparameters
    mean_auc: float | None
    std_auc: float | None


def cross_validate(
    training: TrainingSet,
    search: HyperparameterSearch,
    refits: Sequence[Hyperparameters] = (),
) -> list[Trial]:
    """Evaluate all candidates concurrently on the same folds, skipping folds that are missing a class.

    ``refits`` are boosted models to train on the full dataset in the same jobs, for reuse by ``training.fit``.
    """
    candidates = search.candidates()
    folds = [training.fold(fold, search.folds) for fold in range(search.folds)]
    usable_folds = [
        (train, validation)
        for train, validation in folds
        if train.has_both_labels and validation.has_both_labels
    ]

    # Schedule the slowest fits first to avoid stragglers.
    fits = sorted(
        product(range(len(candidates)), usable_folds),
        key=lambda fit: -search.family.n_trees(candidates[fit[0]]),
    )
    fold_specs = [
        _FitSpec(candidates[candidate_idx], train, [validation])
        for candidate_idx, (train, validation) in fits
    ]
    fit_aucs = _compute_aucs(
        training,
        search,
        [*fold_specs, *(_FitSpec(params, training, []) for params in refits)],
    )
    aucs_by_candidate = defaultdict(list)
    for (candidate_idx, _), (auc,) in zip(fits, fit_aucs):
        aucs_by_candidate[candidate_idx].append(auc)
    return [
        Trial(params, *_mean_and_std(aucs_by_candidate[candidate_idx]))
        for candidate_idx, params in enumerate(candidates)
    ]


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean AUC, preferring the earliest on ties."""
    return max(
        trials, key=lambda trial: -1.0 if trial.mean_auc is None else trial.mean_auc
    )


def _select_early_refits(
    training: TrainingSet, search: HyperparameterSearch
) -> list[Hyperparameters]:
    """Select candidates to refit during cross-validation; a few extra models cost less than a second round of jobs."""
    candidates = search.candidates()
    is_small_gbt_search = (
        search.family == BOOSTED_TREES and len(candidates) <= _MOST_EARLY_REFITS
    )
    return (
        candidates
        if is_small_gbt_search
        and all(training.grows(search, params) for params in candidates)
        else []
    )


def tune(
    training: TrainingSet, search: HyperparameterSearch
) -> tuple[PipelineModel, Trial]:
    """Cross-validate the candidates and refit the best one on the full training set.

    Returns a pipeline that scores raw feature rows, along with the best trial.
    """
    training.require_both_labels()
    with training.cached():
        best_trial = select_best_trial(
            cross_validate(training, search, _select_early_refits(training, search))
        )
        return (
            PipelineModel(
                [
                    *training.preprocessing.pipeline().stages,
                    training.fit(search, best_trial.settings),
                ]
            ),
            best_trial,
        )


def build_search_report(
    training: TrainingSet, search: HyperparameterSearch
) -> DataFrame:
    """Return one row per candidate with its hyperparameters and cross-validated AUC, flagging the best one."""
    trials = cross_validate(training, search)
    best_trial = (
        select_best_trial(trials)
        if any(trial.mean_auc is not None for trial in trials)
        else None
    )
    rows = [
        (
            candidate_id,
            *trial.settings.values(),
            training.n_rows,
            trial.mean_auc,
            trial.std_auc,
            trial is best_trial,
        )
        for candidate_id, trial in enumerate(trials, 1)
    ]
    params_schema = ", ".join(
        f"{name} {_SQL_TYPES[type(values[0])]}"
        for name, values in to_report_params(search.space).items()
    )
    schema = f"candidate int, {params_schema}, n_rows bigint, mean_auc double, std_auc double, best boolean"
    return create_small_df(training.rows.sparkSession, rows, schema)


def learning_curve(
    training: TrainingSet,
    search: HyperparameterSearch,
    params: Hyperparameters,
    folds: int = 5,
    steps: int = 10,
) -> DataFrame:
    """Compute training and validation AUC at increasing training set sizes, and diagnose over- or underfitting."""

    def build_fit_spec(step: int, fold: int) -> _FitSpec:
        # Rows are assigned to folds round-robin. Keep `step` evenly spaced cycles out of every `steps`.
        cycles = [
            cycle
            for cycle in range(steps)
            if (cycle + 1) * step // steps > cycle * step // steps
        ]
        train_sample = training.every(
            folds * steps,
            (
                cycle * folds + offset
                for cycle in cycles
                for offset in range(folds)
                if offset != fold
            ),
        )
        return _FitSpec(
            params, train_sample, [train_sample, training.every(folds, [fold])]
        )

    spark = training.rows.sparkSession
    fits = {
        key: build_fit_spec(*key) for key in product(range(1, steps + 1), range(folds))
    }
    usable_fits = {key: fit for key, fit in fits.items() if fit.used.has_both_labels}
    fit_aucs = dict(
        zip(usable_fits, _compute_aucs(training, search, list(usable_fits.values())))
    )
    curve = []
    for step in range(1, steps + 1):
        train_sizes = [fits[step, fold].used.n_rows for fold in range(folds)]
        train_aucs, valid_aucs = zip(
            *(fit_aucs.get((step, fold), (None, None)) for fold in range(folds))
        )
        curve.append(
            (
                100 * step // steps,
                fmean(train_sizes),
                *_mean_and_std(train_aucs),
                *_mean_and_std(valid_aucs),
            )
        )
    _, _, train_auc, _, valid_auc, _ = curve[-1]
    schema = (
        "train_pct int, mean_rows_used double, train_auc double, train_std double, "
        "valid_auc double, valid_std double, diagnosis string"
    )
    return create_small_df(
        spark,
        [(*point, _diagnose_fit(train_auc, valid_auc)) for point in curve],
        schema,
    )


def _diagnose_fit(train_auc: float | None, valid_auc: float | None) -> str | None:
    if train_auc is None or valid_auc is None:
        return None
    if train_auc - valid_auc > 0.05:
        return "overfit"
    return "underfit" if valid_auc < 0.65 else "balanced"
