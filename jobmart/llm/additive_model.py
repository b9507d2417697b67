"""A generalised additive model with pairwise interactions, trained by cyclic boosting.

The log-odds are a sum of table lookups: one table per feature and one per selected feature pair
(Lou, Caruana, Gehrke and Hooker, 2013). Boosting cycles through the tables and updates each with a shallow
tree scaled by the learning rate. The model is interpretable because each table fully describes its term's effect.
"""

import json
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from jobmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. ``bins`` and ``pair_bins`` set the maximum number of bins per feature."""

    rounds: int = 80
    pair_rounds: int = 30
    pairs: int = 6
    learning_rate: float = 0.08
    bins: int = 64
    pair_bins: int = 16
    ridge: float = 1.0


@dataclass
class Term:
    """A lookup ``table`` over one or two ``features``, binned by ``edges``."""

    features: tuple[int, ...]
    edges: list[np.ndarray]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's flat index into the lookup table."""
        bin_indices = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass
class AdditiveModel:
    """A binary classifier whose log-odds are the ``intercept`` plus the contributions of its ``terms``."""

    intercept: float
    terms: list[Term]

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each feature row."""
        contributions = (term.table.ravel()[term.cells(rows)] for term in self.terms)
        return _sigmoid(sum(contributions, np.full(len(rows), self.intercept)))

    def to_json(self) -> str:
        """Serialise the model to a JSON string that ``from_json`` can load."""
        return json.dumps(
            self,
            default=lambda obj: (
                obj.tolist() if isinstance(obj, np.ndarray) else vars(obj)
            ),
        )

    @classmethod
    def from_json(cls, text: str) -> "AdditiveModel":
        """Deserialise a model from the output of ``to_json``."""
        payload = json.loads(text)
        terms = [
            Term(
                tuple(term["features"]),
                [*map(np.array, term["edges"])],
                np.array(term["table"]),
            )
            for term in payload["terms"]
        ]
        return cls(payload["intercept"], terms)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Combine quantile and equal-width bin edges, so that no single bin spans a wide gap in the data."""
    fractions = np.linspace(0, 1, num_bins // 2 + 1)[1:-1]
    low, high = np.quantile(values, [0.001, 0.999])
    return np.unique(
        np.concatenate([np.quantile(values, fractions), low + fractions * (high - low)])
    )


def _fit_tree(
    gradients: np.ndarray, hessians: np.ndarray, ridge: float, depth: int = 2
) -> tuple[np.ndarray, float]:
    """Fit a greedy tree to the histograms, and return the per-cell Newton step and the total split gain."""
    grad_sum = gradients.sum()
    hess_sum = hessians.sum()
    best_gain = 1e-9
    best_axis = None
    best_split = None
    for axis in range(gradients.ndim if depth else 0):
        other_axes = tuple(
            other_axis for other_axis in range(gradients.ndim) if other_axis != axis
        )
        g, h = (
            np.cumsum(histogram.sum(axis=other_axes))[:-1]
            for histogram in (gradients, hessians)
        )
        gains = (
            g**2 / (h + ridge)
            + (grad_sum - g) ** 2 / (hess_sum - h + ridge)
            - grad_sum**2 / (hess_sum + ridge)
        )
        if len(gains) and gains.max() > best_gain:
            # Splits across empty bins have equal gain. Pick the middle one to maximise the margin on both sides.
            tied_splits = np.flatnonzero(gains == gains.max())
            best_gain = gains.max()
            best_axis = axis
            best_split = tied_splits[len(tied_splits) // 2] + 1
    if best_axis is None:
        return np.full(gradients.shape, grad_sum / (hess_sum + ridge)), 0.0
    children = zip(
        np.split(gradients, [best_split], best_axis),
        np.split(hessians, [best_split], best_axis),
    )
    steps, gains = zip(*(_fit_tree(g, h, ridge, depth - 1) for g, h in children))
    return np.concatenate(steps, best_axis), best_gain + sum(gains)


def _build_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    probabilities = _sigmoid(log_odds)
    derivatives = (labels - probabilities, probabilities * (1 - probabilities))
    return [
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in derivatives
    ]


def _compute_interaction_gain(
    gradients: np.ndarray, hessians: np.ndarray, ridge: float
) -> float:
    """Return the gain of the best pair of splits, the FAST score used to rank feature pairs."""

    def sum_quadrants(histogram: np.ndarray) -> np.ndarray:
        prefix_sums = histogram.cumsum(0).cumsum(1)
        row_sums = prefix_sums[:, -1:]
        col_sums = prefix_sums[-1:, :]
        return np.stack(
            [
                prefix_sums,
                row_sums - prefix_sums,
                col_sums - prefix_sums,
                prefix_sums[-1, -1] - row_sums - col_sums + prefix_sums,
            ]
        )

    return float(
        (sum_quadrants(gradients) ** 2 / (sum_quadrants(hessians) + ridge))
        .sum(axis=0)
        .max()
    )


def fit(
    rows: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit main effects, then the top interactions on the residuals. With no rows, the model always predicts 0.5."""
    model = AdditiveModel(
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))), []
    )
    if not len(labels):
        return model
    log_odds = np.full(len(labels), model.intercept)

    def init_terms(features_per_term: int, num_bins: int) -> list[Term]:
        edges = [_compute_bin_edges(column, num_bins) for column in rows.T]
        return [
            Term(
                features,
                [edges[f] for f in features],
                np.zeros([len(edges[f]) + 1 for f in features]),
            )
            for features in combinations(range(rows.shape[1]), features_per_term)
        ]

    def boost(terms: list[Term], rounds: int) -> None:
        cells_per_term = [term.cells(rows) for term in terms]
        for _ in range(rounds):
            for term, cells in zip(terms, cells_per_term, strict=True):
                step = (
                    config.learning_rate
                    * _fit_tree(
                        *_build_histograms(term, cells, labels, log_odds), config.ridge
                    )[0]
                )
                term.table += step
                np.add(log_odds, step.ravel()[cells], out=log_odds)
        model.terms += terms

    def score_interaction(pair: Term) -> float:
        return _compute_interaction_gain(
            *_build_histograms(pair, pair.cells(rows), labels, log_odds), config.ridge
        )

    boost(init_terms(1, config.bins), config.rounds)
    ranked_pairs = sorted(
        init_terms(2, config.pair_bins), key=score_interaction, reverse=True
    )
    boost(ranked_pairs[: config.pairs], config.pair_rounds)
    return model
