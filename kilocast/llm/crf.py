"""A binary linear-chain conditional random field (CRF), vectorized over batches of sequences.

Sequences are concatenated row-wise in one feature matrix, and ``lengths`` gives the number of rows in each.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from kilocast.llm.text import expand_group_indices

_MAX_LOG_ODDS = 30.0
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class LinearChainCRF:
    """``weights`` and ``bias`` give a row's log odds for label 1; ``transitions[i, j]`` scores label j after i."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each row's marginal probability of label 1, conditioned on its full sequence."""
        return forward_backward(
            np.einsum("rf,f->r", features, self.weights) + self.bias,
            self.transitions,
            lengths,
        )[0]


def forward_backward(
    log_odds: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the per-row marginals of label 1, the expected transition counts and the total log partition function."""
    sequence_ids, positions = expand_group_indices(lengths)
    emissions = np.stack(
        [
            np.ones(len(log_odds)),
            np.exp(np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)),
        ]
    )
    potentials = np.exp(transitions)
    forward = _forward_probabilities(emissions, potentials, positions)
    backward = _forward_probabilities(
        emissions[:, ::-1], potentials.T, (lengths[sequence_ids] - 1 - positions)[::-1]
    )[:, ::-1]
    unary = forward * backward / emissions

    non_start_idx = np.flatnonzero(positions)
    messages = forward[:, None, non_start_idx - 1] * potentials[:, :, None]
    pairwise = messages * backward[None, :, non_start_idx]
    normalisers = emissions.sum(axis=0)
    normalisers[non_start_idx] = (messages * emissions[None, :, non_start_idx]).sum(
        axis=(0, 1)
    )
    return (
        unary[1] / unary.sum(axis=0),
        (pairwise / pairwise.sum(axis=(0, 1))).sum(axis=2),
        np.log(normalisers).sum(),
    )


def _forward_probabilities(
    emissions: np.ndarray, potentials: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the normalised forward probabilities, indexed by label and row.

    These are cumulative products of 2 x 2 matrices, computed with a parallel prefix scan. Doubling the stride in
    each pass takes about 20 passes for a million-row sequence, versus a million for the sequential recursion.
    """
    products = np.where(positions > 0, potentials[:, :, None], 1.0) * emissions
    stride = 1
    while len(indices := np.flatnonzero(positions >= stride)):
        combined = np.einsum(
            "ikr,kjr->ijr",
            products.take(indices - stride, axis=2),
            products.take(indices, axis=2),
        )
        products[:, :, indices] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return products[0] / products[0].sum(axis=0)


def fit_crf(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, penalty: float
) -> LinearChainCRF:
    """Fit a CRF to binary ``labels`` by maximum likelihood, with an L2 ``penalty`` on standardised weights."""
    if not len(labels):
        return LinearChainCRF(np.zeros(features.shape[1]), 0.0, np.zeros((2, 2)))
    # Clamp the scale from below so that near-constant features do not get very large weights.
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.05)
    design_matrix = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    non_start_idx = np.flatnonzero(expand_group_indices(lengths)[1])
    observed_counts = np.bincount(
        2 * labels[non_start_idx - 1] + labels[non_start_idx], minlength=4
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = np.clip(design_matrix @ params[:-4], -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        transitions = params[-4:]
        marginals, expected_counts, log_partition = forward_backward(
            log_odds, transitions.reshape(2, 2), lengths
        )
        loss = (
            log_partition
            - log_odds @ labels
            - transitions @ observed_counts
            + penalty / 2 * params @ params
        )
        return (
            loss,
            np.concatenate(
                [
                    (marginals - labels) @ design_matrix,
                    expected_counts.ravel() - observed_counts,
                ]
            )
            + penalty * params,
        )

    best_params = _minimise_lbfgs(
        loss_and_gradient, np.zeros(design_matrix.shape[1] + 4)
    )
    weights = best_params[:-5] / scale
    return LinearChainCRF(
        weights, best_params[-5] - mean @ weights, best_params[-4:].reshape(2, 2)
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimise a convex objective using L-BFGS with backtracking line search.

    Stops when the relative decrease in loss is at most ``tolerance``.
    """
    loss, gradient = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    while True:
        step = -_apply_inverse_hessian(gradient, history[-_LBFGS_HISTORY_SIZE:])
        step /= max(np.abs(step).max(), 1.0)
        while (trial := objective(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step and np.abs(step).max() > 1e-9:
            step /= 2
        if not loss - trial[0] > tolerance * loss:
            return params
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial


def _apply_inverse_hessian(
    vector: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    for step, grad_diff in history[-1:]:
        vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
