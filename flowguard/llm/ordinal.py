"""Ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector scores each row, and ordered thresholds map the score to a grade:
``P(grade > k) = sigmoid(score - thresholds[k])``.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

from flowguard.llm.text_features import SparseRows

_QUASI_NEWTON_STEPS = 150


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return a matrix whose column ``k`` is ``P(grade >= k)``. The first column is always 1 and the last is 0."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return _sigmoid(scores[:, None] - bounds)


def fit_ordinal(
    features: SparseRows,
    grades: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
    l1: float,
    l2: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalised maximum likelihood. Grades must be consecutive integers from 0."""
    num_features = len(weights)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs, threshold_params = np.split(params, [num_features])
        loss, score_grad, param_grad = negative_log_likelihood(
            features.times(coefs), threshold_params, grades
        )
        return loss + l2 / 2 * coefs @ coefs, np.append(
            features.transposed_times(score_grad, num_features) + l2 * coefs, param_grad
        )

    initial = np.concatenate([weights, thresholds[:1], np.log(np.diff(thresholds))])
    curvature = np.append(
        np.bincount(features.columns, features.values**2, num_features),
        [len(grades)] * len(thresholds),
    )
    solution = minimise(
        objective,
        initial,
        l1 * (np.arange(len(initial)) < num_features),
        curvature.clip(1) ** -0.25,
    )
    return solution[:num_features], ordered_thresholds(solution[num_features:])


def score_gradients(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
) -> np.ndarray:
    """Return the loss gradient with respect to each row's score: ``P(higher grade) - P(lower grade)``."""
    tail_probs = tail_probabilities(scores, thresholds)
    row_indices = np.arange(len(scores))
    return tail_probs[row_indices, grades + 1] + tail_probs[row_indices, grades] - 1


def ordered_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters (the first threshold, then log gaps) to increasing thresholds."""
    return np.cumsum(
        np.append(threshold_params[:1], np.exp(threshold_params[1:].clip(-20, 20)))
    )


def negative_log_likelihood(
    scores: np.ndarray, threshold_params: np.ndarray, grades: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log likelihood and its gradients with respect to the scores and threshold parameters."""
    thresholds = ordered_thresholds(threshold_params)
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_logits = bounds[grades] - scores
    higher_logits = scores - bounds[grades + 1]
    gaps = np.diff(thresholds)
    inner_counts = np.bincount(grades)[1:-1]
    # Factor sigmoid(a) - sigmoid(b) as sigmoid(a) * sigmoid(-b) * (1 - exp(b - a)) to avoid catastrophic cancellation.
    loss = (
        np.logaddexp(0, lower_logits) + np.logaddexp(0, higher_logits)
    ).sum() - inner_counts @ np.log(-np.expm1(-gaps))

    prob_lower = _sigmoid(lower_logits)
    prob_higher = _sigmoid(higher_logits)
    threshold_grad = (
        np.bincount(grades, prob_lower)[1:] - np.bincount(grades, prob_higher)[:-1]
    )
    param_grad = np.cumsum(threshold_grad[::-1])[::-1]
    param_grad[1:] = gaps * (
        param_grad[1:] + inner_counts * np.exp(-gaps) / np.expm1(-gaps)
    )
    return loss, prob_higher - prob_lower, param_grad


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    penalties: np.ndarray,
    scales: np.ndarray,
) -> np.ndarray:
    """Minimise ``objective(x) + penalties @ abs(x)`` by orthant-wise L-BFGS (Andrew and Gao, 2007).

    ``scales`` gives each coordinate's approximate relative step size, used for diagonal preconditioning.
    """
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=12)
    loss, gradient = objective(params)
    loss += penalties @ np.abs(params)
    for _ in range(_QUASI_NEWTON_STEPS):
        soft_thresholded = np.sign(gradient) * np.maximum(
            np.abs(gradient) - penalties, 0
        )
        pseudo_gradient = np.where(
            params == 0, soft_thresholded, gradient + penalties * np.sign(params)
        )
        if np.abs(pseudo_gradient).max() < 1e-6:
            break
        orthant = np.where(params == 0, -np.sign(pseudo_gradient), np.sign(params))
        direction = -_inverse_hessian_times(
            pseudo_gradient, history, scales**2, orthant != 0
        )
        for step_size in 0.5 ** np.arange(30):
            trial = params + step_size * direction
            trial[(penalties > 0) & (np.sign(trial) != orthant)] = 0
            trial_loss, trial_gradient = objective(trial)
            trial_loss += penalties @ np.abs(trial)
            if trial_loss <= loss + 1e-4 * min(pseudo_gradient @ (trial - params), 0):
                break
        else:
            break
        history.append((trial - params, trial_gradient - gradient))
        improvement = loss - trial_loss
        params = trial
        loss = trial_loss
        gradient = trial_gradient
        if step_size == 1 and improvement < 1e-5 * max(loss, 1):
            break
    return params


def _inverse_hessian_times(
    vector: np.ndarray, history: deque, diagonal: np.ndarray, free_mask: np.ndarray
) -> np.ndarray:
    """Approximate the inverse Hessian-vector product with the L-BFGS two-loop recursion over the free coordinates."""
    pairs = [
        (step * free_mask, grad_diff * free_mask)
        for step, grad_diff in history
        if (step * free_mask) @ grad_diff > 1e-12
    ]
    if not pairs:
        return vector * diagonal / np.linalg.norm(vector * diagonal)
    alphas = []
    for step, grad_diff in reversed(pairs):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = pairs[-1]
    vector = vector * diagonal * (step @ grad_diff) / (grad_diff * diagonal @ grad_diff)
    for (step, grad_diff), alpha in zip(pairs, reversed(alphas)):
        vector = vector + step * (alpha - grad_diff @ vector / (step @ grad_diff))
    return vector


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
