"""A linear-chain conditional random field that labels each line of a document as content or boilerplate."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

CONTENT, BOILERPLATE = 0, 1

# Prior weight of each line feature. Feature values are between 0 and 1; positive weights favour boilerplate.
PRIOR_WEIGHTS = {
    "bias": -3.0,
    "symbol_characters": 6.0,
    "words_with_symbols": 10.0,
    "digit_characters": 3.0,
    "upper_case_words": 4.0,
    "words_like_the_one_before": 8.0,
    "shortness": 1.0,
    "ends_like_a_sentence": -1.0,
    "repeats_an_earlier_line": 3.0,
}
_PRIOR_TRANSITIONS = ((0.0, -1.0), (-1.0, 0.0))

_RUN_LINES = 4
_CHAIN_LINES = 16
_TRAINING_STEPS = 80


@dataclass(frozen=True)
class LineCrf:
    """A CRF that scores ``features @ weights`` per boilerplate line, plus ``transitions[previous, current]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls) -> "LineCrf":
        """Return a model with the prior weights and transitions."""
        return cls(np.array(list(PRIOR_WEIGHTS.values())), np.array(_PRIOR_TRANSITIONS))

    def decode(self, features: np.ndarray) -> list[int]:
        """Return the most likely labels for one document's lines using Viterbi decoding. Ties resolve to content."""
        if not len(features):
            return []
        (stay_content, to_boilerplate), (to_content, stay_boilerplate) = (
            self.transitions.tolist()
        )
        first_score, *emission_scores = (features @ self.weights).tolist()
        content_score = 0.0
        boilerplate_score = first_score
        backpointers = []
        for score in emission_scores:
            content_paths = content_score + stay_content, boilerplate_score + to_content
            boilerplate_paths = (
                content_score + to_boilerplate,
                boilerplate_score + stay_boilerplate,
            )
            backpointers.append(
                (
                    content_paths[1] > content_paths[0],
                    boilerplate_paths[1] > boilerplate_paths[0],
                )
            )
            content_score = max(content_paths)
            boilerplate_score = max(boilerplate_paths) + score
        labels = [int(boilerplate_score > content_score)]
        for previous_labels in reversed(backpointers):
            labels.append(int(previous_labels[labels[-1]]))
        return labels[::-1]

    def expectations(self, chains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return per-line boilerplate probabilities and expected transition counts for equal-length chains."""
        scores = (chains @ self.weights).T
        emissions = np.exp(
            np.stack([np.zeros_like(scores), scores], -1)
            - np.maximum(scores, 0)[..., None]
        )
        transition_potentials = np.exp(self.transitions)
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        for step in range(1, len(emissions)):
            forward[step] *= _normalise(forward[step - 1]) @ transition_potentials
            backward[-step - 1] = (
                _normalise(backward[-step] * emissions[-step]) @ transition_potentials.T
            )
        pairwise_scores = (
            forward[:-1, :, :, None]
            * transition_potentials
            * (emissions * backward)[1:, :, None, :]
        )
        expected_counts = (
            pairwise_scores / pairwise_scores.sum((2, 3), keepdims=True)
        ).sum((0, 1))
        return _normalise(forward * backward)[..., BOILERPLATE].T, expected_counts


def fit_chains(
    chains: np.ndarray, labels: np.ndarray, prior_strength: float = 0.1
) -> LineCrf:
    """Fit a MAP estimate to labelled equal-length chains, with a Gaussian prior centred on the untrained model.

    The log-likelihood is concave. It is maximised Rprop-style: each parameter has its own step size, which grows while
    the gradient keeps its sign.
    """
    untrained = LineCrf.untrained()
    prior = np.concatenate([untrained.weights, untrained.transitions.ravel()])
    observed_counts = np.bincount(
        (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
    )
    parameters = prior.copy()
    step_sizes = np.full(len(prior), 0.1)
    prev_grad = np.zeros(len(prior))
    for _ in range(_TRAINING_STEPS):
        probabilities, expected_counts = _model_from_parameters(
            parameters
        ).expectations(chains)
        grad = np.concatenate(
            [
                np.tensordot(labels - probabilities, chains),
                observed_counts - expected_counts.ravel(),
            ]
        )
        grad -= prior_strength * (parameters - prior)
        step_sizes = np.minimum(
            step_sizes * np.where(grad * prev_grad < 0, 0.5, 1.2), 1
        )
        parameters = parameters + step_sizes * np.sign(grad)
        prev_grad = grad
    return _model_from_parameters(parameters)


def fit_documents(
    documents: Sequence[tuple[np.ndarray, int]], seed: int = 0
) -> LineCrf:
    """Fit a model to (line features, document label) pairs. Return the untrained model if there are too few lines.

    A single document contains no label changes, so short runs of lines from all documents are shuffled into mixed
    chains, where each line inherits the label of its source document.
    """
    runs = [
        (features[start : start + _RUN_LINES], label)
        for features, label in documents
        for start in range(0, len(features), _RUN_LINES)
    ]
    runs = [runs[index] for index in np.random.default_rng(seed).permutation(len(runs))]
    labels = np.array([label for features, label in runs for _ in features])
    n_chains = len(labels) // _CHAIN_LINES
    if not n_chains:
        return LineCrf.untrained()
    lines = np.concatenate([features for features, _ in runs])[
        : n_chains * _CHAIN_LINES
    ]
    return fit_chains(
        lines.reshape(n_chains, _CHAIN_LINES, -1),
        labels[: len(lines)].reshape(n_chains, _CHAIN_LINES),
    )


def _model_from_parameters(parameters: np.ndarray) -> LineCrf:
    return LineCrf(parameters[:-4], parameters[-4:].reshape(2, 2))


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(-1, keepdims=True)
