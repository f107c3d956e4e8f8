import itertools

import numpy as np
import pytest

from orderloom.llm.crf import ChainCrf


def generate_random_crf(seed, length):
    rng = np.random.default_rng(seed)
    crf = ChainCrf(rng.normal(size=5), rng.normal(), 2 * rng.normal(size=(2, 2)))
    is_start = (rng.random(length) < 0.2) | (np.arange(length) == 0)
    return crf, rng.integers(-1, 5, (length, 3)), is_start


@pytest.mark.parametrize("length", range(1, 12))
def test_inference_matches_exhaustive_enumeration(length):
    crf, features, is_start = generate_random_crf(length, length)
    scores = crf.scores(features)
    labellings = np.array([*itertools.product([0, 1], repeat=length)])
    transition_scores = crf.transitions[labellings[:, :-1], labellings[:, 1:]]
    probs = np.exp(labellings @ scores + transition_scores @ ~is_start[1:])
    probs /= probs.sum()
    assert crf.marginals(scores, is_start) == pytest.approx(probs @ labellings)
    assert (
        crf.best_labels(scores, is_start).tolist()
        == labellings[probs.argmax()].tolist()
    )
    assert crf.loss(features, is_start, labellings[1] > 0)[0] == pytest.approx(
        -np.log(probs[1])
    )


def test_gradient_matches_finite_differences():
    crf, features, is_start = generate_random_crf(0, 40)
    labels = features[:, 0] > 1
    params = np.concatenate([crf.weights, [crf.bias], crf.transitions.ravel()])

    def loss(x):
        return ChainCrf(x[:5], x[5], x[6:].reshape(2, 2)).loss(
            features, is_start, labels
        )

    numerical_grad = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-5
        for step in 1e-5 * np.eye(10)
    ]
    assert loss(params)[1] == pytest.approx(numerical_grad, abs=1e-5)


def test_fitted_crf_recovers_labels_from_noisy_features():
    labels = np.repeat(np.arange(400) % 2 == 1, 25)
    noisy_labels = labels ^ (np.random.default_rng(1).random(len(labels)) < 0.2)
    features = noisy_labels[:, None].astype(int)
    is_start = np.arange(5_000) == 0
    crf = ChainCrf.fit(features[:5_000], 2, is_start, labels[:5_000], penalty=0.1)
    assert (
        crf.best_labels(crf.scores(features[5_000:]), is_start) == labels[5_000:]
    ).mean() > 0.9


def test_inference_is_numerically_stable_on_long_sequences_with_extreme_scores():
    crf, _, _ = generate_random_crf(2, 1)
    scores = np.tile([50.0, -50.0, -50.0], 100_000)
    is_start = np.arange(300_000) == 0
    assert np.allclose(crf.marginals(scores, is_start), scores > 0)
    assert np.array_equal(crf.best_labels(scores, is_start), scores > 0)
