"""A linear-chain conditional random field with binary labels, batched over many sequences.

The sequences are concatenated, and `is_start` marks the first position of each. Transitions are
masked at sequence boundaries, so the sequences stay independent. The recurrences are products of
2 x 2 matrices. They are evaluated with a parallel prefix scan, which keeps every step vectorised
regardless of sequence length.
"""

import dataclasses
from collections import deque
from collections.abc import Callable

import numpy as np

# Clip scores here: the probability has saturated, and the exponential is still far from overflow.
_MAX_SCORE = 50.0
_MAX_ITERATIONS = 100
_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-5


@dataclasses.dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF. The emission score for label 1 is `bias` plus the `weights` of
    the position's features, and `transitions` holds the score for each pair of adjacent labels.
    """

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        size: int,
        is_start: np.ndarray,
        labels: np.ndarray,
        penalty: float,
    ) -> "ChainCrf":
        """Fit the model by maximum likelihood with L2 regularisation.

        `features` has one row per position, holding feature indices below `size` or -1 for none.
        """

        def unpack(params: np.ndarray) -> ChainCrf:
            return cls(
                params[:size], float(params[size]), params[size + 1 :].reshape(2, 2)
            )

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            return unpack(params).loss(features, is_start, labels)

        return unpack(
            minimise(loss, size + 5, penalty) if len(labels) else np.zeros(size + 5)
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score for label 1 at each position."""
        scores = np.append(self.weights, 0)[features].sum(axis=1) + self.bias
        return scores.clip(-_MAX_SCORE, _MAX_SCORE)

    def marginals(self, scores: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return each position's probability of label 1, using the forward-backward algorithm."""
        forward, backward = _forward_backward(np.exp(self._steps(scores, is_start)))
        beliefs = forward * backward
        return beliefs[1] / beliefs.sum(axis=0)

    def best_labels(self, scores: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the most likely labels, using Viterbi decoding. Ties resolve to label 0."""
        steps = self._steps(scores, is_start)
        best = _prefix_products(steps, _max_plus)[0]
        # Backpointers: the best label at each position given the next label, if there is one.
        candidates = best[:, None] + np.concatenate(
            [steps[..., 1:], 0 * steps[..., :1]], axis=2
        )
        pointers = np.stack(
            [candidates[0] >= candidates[1], candidates[0] < candidates[1]], axis=1
        )
        return (
            _prefix_products(pointers[..., ::-1].astype(float), _sum_product)[
                0, 1, ::-1
            ]
            > 0
        )

    def loss(
        self, features: np.ndarray, is_start: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient for weights, bias and transitions."""
        scores = self.scores(features)
        potentials = np.exp(self._steps(scores, is_start))
        forward, backward = _forward_backward(potentials)
        incoming = (
            np.roll(forward / forward.sum(axis=0), 1, axis=1)[:, None] * potentials
        )
        pair_probs = incoming * backward
        pair_probs /= pair_probs.sum(axis=(0, 1))

        pair_counts = np.bincount(
            (2 * np.roll(labels, 1) + labels)[~is_start], minlength=4
        )
        gold_score = scores @ labels + self.transitions.ravel() @ pair_counts
        errors = pair_probs[:, 1].sum(axis=0) - labels
        weight_grad = np.bincount(
            features.ravel() + 1,
            np.repeat(errors, features.shape[1]),
            len(self.weights) + 1,
        )
        gradient = [
            weight_grad[1:],
            [errors.sum()],
            (pair_probs @ ~is_start).ravel() - pair_counts,
        ]
        return np.log(incoming.sum(axis=(0, 1))).sum() - gold_score, np.concatenate(
            gradient
        )

    def _steps(self, scores: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the log-potentials from label i to label j, indexed [i, j, position]."""
        log_potentials = (
            self.transitions[..., None].clip(-_MAX_SCORE, _MAX_SCORE) * ~is_start
        )
        log_potentials[:, 1] += scores
        return log_potentials


def minimise(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]], size: int, penalty: float
) -> np.ndarray:
    """Minimise a smooth convex loss plus `penalty / 2` times the squared norm, using L-BFGS."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss(params)
        return value + penalty / 2 * params @ params, gradient + penalty * params

    params, history = np.zeros(size), deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(params)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        history.append((step, trial[1] - gradient))
        improvement, params, (value, gradient) = value - trial[0], params + step, trial
        if improvement <= _TOLERANCE * max(abs(value), 1):
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ gradient / (step @ grad_delta))
        gradient = gradient - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    gradient = gradient * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        gradient = (
            gradient + (alpha - grad_delta @ gradient / (step @ grad_delta)) * step
        )
    return gradient


def _forward_backward(potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward vectors, each up to a scale factor per position."""
    reverse = potentials.transpose(1, 0, 2)[..., :0:-1]
    reverse = np.concatenate([np.ones_like(potentials[..., :1]), reverse], axis=2)
    forward, backward = (
        _prefix_products(x, _sum_product)[0] for x in (potentials, reverse)
    )
    return forward, backward[:, ::-1]


def _prefix_products(
    matrices: np.ndarray, multiply: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the first row of the cumulative matrix product at each position."""
    result = matrices[:1].copy()
    count = matrices.shape[2]
    if count > 1:
        pairs = _prefix_products(
            multiply(matrices[..., :-1:2], matrices[..., 1::2]), multiply
        )
        result[..., 1::2] = pairs
        result[..., 2::2] = multiply(
            pairs[..., : (count - 1) // 2], matrices[..., 2::2]
        )
    return result


def _sum_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = left[:, :1] * right[0] + left[:, 1:] * right[1]
    return product / product[0].sum(axis=0)


def _max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = np.maximum(left[:, :1] + right[0], left[:, 1:] + right[1])
    return product - product[0, 0]
