"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables: one main effect per feature and one interaction term for
each selected feature pair. Cyclic gradient boosting updates each term in turn with a shallow tree,
fitted on that term's features and scaled by the learning rate.
"""

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

# Added to each leaf's Hessian, so leaves with few or confidently predicted samples stay near zero.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for binning, interaction selection and boosting."""

    bins: int = 128
    pair_bins: int = 16
    pairs: int = 8
    cycles: int = 80
    pair_cycles: int = 40
    learning_rate: float = 0.03


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds with one axis per feature, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        columns = (samples[:, feature] for feature in self.features)
        return np.ravel_multi_index(
            list(map(np.searchsorted, self.edges, columns)), self.table.shape
        )


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...] = ()

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        logits = np.full(len(samples), self.intercept)
        for term in self.terms:
            logits += term.table.ravel()[term.cells(samples)]
        return _sigmoid(logits)


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit main effects to labels in [0, 1], then fit pairwise interactions to the residuals."""
    intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    if not len(samples):
        return AdditiveModel(intercept)
    logits = np.full(len(samples), intercept)
    main_effects = [
        _init_term([feature], [_compute_bin_edges(column, config.bins)])
        for feature, column in enumerate(samples.T)
    ]
    _boost(
        main_effects,
        _fit_main_effect_tree,
        samples,
        labels,
        logits,
        config.cycles,
        config.learning_rate,
    )
    interactions = _select_interaction_terms(samples, labels, logits, config)
    _boost(
        interactions,
        _fit_interaction_tree,
        samples,
        labels,
        logits,
        config.pair_cycles,
        config.learning_rate,
    )
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges near the quantiles, each midway between two adjacent observed values."""
    values = np.unique(column)
    quantiles = np.quantile(column, np.arange(1, num_bins) / num_bins, method="lower")
    lower_indices = np.unique(
        np.minimum(np.searchsorted(values, quantiles), len(values) - 2)
    )
    lower_indices = lower_indices[lower_indices >= 0]
    return (values[lower_indices] + values[lower_indices + 1]) / 2


def _init_term(features: Sequence[int], edges: Sequence[np.ndarray]) -> Term:
    return Term(
        tuple(features),
        tuple(edges),
        np.zeros([len(axis_edges) + 1 for axis_edges in edges]),
    )


def _compute_derivatives(
    labels: np.ndarray, logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of each sample's log loss."""
    probabilities = _sigmoid(logits)
    return labels - probabilities, probabilities * (1 - probabilities)


def _build_histogram(
    cell_indices: np.ndarray, derivatives: Sequence[np.ndarray], term: Term
) -> np.ndarray:
    totals = [
        np.bincount(cell_indices, values, term.table.size) for values in derivatives
    ]
    return np.reshape(totals, (2, *term.table.shape))


def _boost(
    terms: Sequence[Term],
    fit_tree: Callable[[np.ndarray], np.ndarray],
    samples: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    cycles: int,
    learning_rate: float,
) -> None:
    """Run cyclic boosting, updating the terms' tables and ``logits`` in place."""
    terms_with_indices = [(term, term.cells(samples)) for term in terms]
    for term, cell_indices in terms_with_indices * cycles:
        update = learning_rate * fit_tree(
            _build_histogram(cell_indices, _compute_derivatives(labels, logits), term)
        )
        term.table[...] += update
        logits += update.ravel()[cell_indices]


def _select_interaction_terms(
    samples: np.ndarray, labels: np.ndarray, logits: np.ndarray, config: BoostingConfig
) -> list[Term]:
    """Return zeroed terms for the feature pairs with the highest quadrant gain on the residuals."""
    edges = [_compute_bin_edges(column, config.pair_bins) for column in samples.T]
    bin_indices = list(map(np.searchsorted, edges, samples.T))
    derivatives = _compute_derivatives(labels, logits)

    def score_interaction(term: Term) -> float:
        cell_indices = np.ravel_multi_index(
            [bin_indices[feature] for feature in term.features], term.table.shape
        )
        return _quadrant_gains(_build_histogram(cell_indices, derivatives, term)).max()

    pairs = itertools.combinations(range(len(edges)), 2)
    terms = (_init_term(pair, [edges[feature] for feature in pair]) for pair in pairs)
    return sorted(terms, key=score_interaction, reverse=True)[: config.pairs]


def _gain(totals: np.ndarray) -> np.ndarray:
    return totals[0] ** 2 / (totals[1] + _L2_PENALTY)


def _leaf_values(histogram: np.ndarray, leaf_ids: np.ndarray) -> np.ndarray:
    """Return the Newton step of each cell's leaf."""
    residual_sums, hessian_sums = (
        np.bincount(leaf_ids.ravel(), totals.ravel()) for totals in histogram
    )
    return (residual_sums / (hessian_sums + _L2_PENALTY))[leaf_ids]


def _fit_main_effect_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree with two splits on one feature and return its value for each bin."""
    cumulative = histogram.cumsum(axis=1)
    first_prefix = cumulative[:, :, None]
    second_prefix = cumulative[:, None, :]
    total = cumulative[:, -1:, None]
    gains = np.triu(
        _gain(first_prefix)
        + _gain(np.abs(second_prefix - first_prefix))
        + _gain(total - second_prefix)
    )
    splits = np.unravel_index(gains.argmax(), gains.shape)
    return _leaf_values(histogram, np.searchsorted(splits, np.arange(len(gains))))


def _quadrant_gains(histogram: np.ndarray) -> np.ndarray:
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return sum(
        map(
            _gain,
            (top_left, top - top_left, left - top_left, total - top - left + top_left),
        )
    )


def _fit_interaction_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features and return its value for each cell."""
    gains = _quadrant_gains(histogram)
    row_split, column_split = np.unravel_index(gains.argmax(), gains.shape)
    row_indices, column_indices = np.indices(gains.shape)
    return _leaf_values(
        histogram, 2 * (row_indices > row_split) + (column_indices > column_split)
    )
