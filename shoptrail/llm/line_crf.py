"""A linear-chain conditional random field (CRF) that labels each line of a text as content or boilerplate."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

_TRAINING_STEPS = 150
_LEARNING_RATE = 0.2


class LineCrf(NamedTuple):
    """A CRF that scores ``features @ weights`` per boilerplate line, plus a transition per pair of adjacent lines.

    ``transitions[a, b]`` is the score for label ``b`` following label ``a``, where 1 means boilerplate.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a per-line boilerplate mask by Viterbi decoding each text. Ties go to content."""
        emissions = (features @ self.weights).tolist()
        (stay_content, to_boilerplate), (to_content, stay_boilerplate) = (
            self.transitions.tolist()
        )
        labels = [False] * len(emissions)
        for start, end in pairwise(offsets.tolist()):
            if start == end:
                continue
            content_score = 0.0
            boilerplate_score = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : end]:
                content_paths = (
                    content_score + stay_content,
                    boilerplate_score + to_content,
                )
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
                boilerplate_score = max(boilerplate_paths) + emission
            labels[end - 1] = boilerplate_score > content_score
            for line in range(end - 1, start, -1):
                labels[line - 1] = backpointers.pop()[labels[line]]
        return np.array(labels, bool)

    def fitted(
        self, features: np.ndarray, labels: np.ndarray, penalty: float = 1.0
    ) -> "LineCrf":
        """Return a new CRF fitted with Adam to maximise the L2-regularised log-likelihood.

        The regularisation term is ``penalty`` times half the squared distance from this model's parameters.
        ``features`` has shape (sequences, lines, features), and ``labels`` has shape (sequences, lines).
        """
        initial_params = np.concatenate([self.weights, self.transitions.ravel()])
        params = initial_params
        first_moment = 0.0
        second_moment = 0.0
        model = self
        for step in range(1, _TRAINING_STEPS + 1):
            grad = model.gradient(features, labels) - penalty * (
                params - initial_params
            )
            first_moment = 0.9 * first_moment + 0.1 * grad
            second_moment = 0.99 * second_moment + 0.01 * grad**2
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            params = (
                params + _LEARNING_RATE * (1 - step / (_TRAINING_STEPS + 1)) * update
            )
            model = LineCrf(params[:-4], params[-4:].reshape(2, 2))
        return model

    def gradient(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Compute the log-likelihood gradient (observed minus expected counts) using the forward-backward algorithm.

        The result contains the weight gradients followed by the transition gradients.
        """
        scores = features @ self.weights
        emissions = np.exp(np.stack([-scores, scores], axis=-1).clip(-60, 60) / 2)
        transitions = np.exp(self.transitions)
        n_lines = scores.shape[1]
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        for line in range(1, n_lines):
            forward[:, line] *= _normalise(forward[:, line - 1]) @ transitions
            backward[:, -line - 1] = (
                _normalise(emissions[:, -line] * backward[:, -line]) @ transitions.T
            )
        pair_scores = (
            forward[:, :-1, :, None]
            * transitions
            * (emissions * backward)[:, 1:, None, :]
        )
        expected_transitions = _normalise(pair_scores.reshape(-1, 4)).sum(axis=0)
        observed_transitions = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        residuals = labels - _normalise(forward * backward)[..., 1]
        return np.concatenate(
            [
                np.tensordot(residuals, features, 2),
                observed_transitions - expected_transitions,
            ]
        )


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)
