"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) with binary labels 0 and 1."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from studyloom.llm.descent import adam


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF. ``weights`` are the emission weights for label 1. ``transitions[edge_type, previous, current]``
    scores consecutive labels, where ``edge_type`` (0 or 1) is the type of the edge into the current item.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, edge_types: list[int]) -> list[int]:
        """Return the most likely labels for one sequence using Viterbi decoding. Ties resolve to 0."""
        if not edge_types:
            return []
        emissions = (features @ self.weights).tolist()
        transitions = self.transitions.tolist()
        best_scores, backpointers = (0.0, emissions[0]), []
        for emission, edge_type in zip(emissions[1:], edge_types[1:]):
            from_0, from_1 = transitions[edge_type]
            path_scores = [
                (best_scores[0] + from_0[label], best_scores[1] + from_1[label])
                for label in (0, 1)
            ]
            backpointers.append(
                [int(score_1 > score_0) for score_0, score_1 in path_scores]
            )
            best_scores = max(path_scores[0]), max(path_scores[1]) + emission
        labels = [int(best_scores[1] > best_scores[0])]
        for best_previous in reversed(backpointers):
            labels.append(best_previous[labels[-1]])
        return labels[::-1]


class LabelledSequences:
    """Concatenated labelled sequences. ``positions`` holds each item's zero-based index within its sequence."""

    def __init__(
        self,
        features: np.ndarray,
        edge_types: np.ndarray,
        labels: np.ndarray,
        positions: np.ndarray,
    ) -> None:
        self._features = features
        self._links = edge_types.astype(int)
        self._labels = labels.astype(int)
        self._later = np.flatnonzero(positions)
        # Group items by position, skipping the first, to vectorize each time step across all sequences.
        by_position = self._later[np.argsort(positions[self._later], kind="stable")]
        self._fronts = np.split(
            by_position, np.flatnonzero(np.diff(positions[by_position])) + 1
        )

    def fit(self, l2_penalty: float = 0.3, n_steps: int = 80) -> ChainCrf:
        """Fit a CRF by maximizing the L2-regularized conditional log-likelihood."""
        n_weights = self._features.shape[1]

        def build_model(params: np.ndarray) -> ChainCrf:
            return ChainCrf(params[:n_weights], params[n_weights:].reshape(2, 2, 2))

        def regularized_gradient(params: np.ndarray) -> np.ndarray:
            return self.gradient(build_model(params)) + l2_penalty * params

        return build_model(
            adam(regularized_gradient, np.zeros(n_weights + 8), n_steps, rate=0.5)
        )

    def gradient(self, model: ChainCrf) -> np.ndarray:
        """Compute the negative log-likelihood gradient (expected minus observed counts) using forward-backward."""
        emissions = np.column_stack(
            [np.zeros(len(self._labels)), self._features @ model.weights]
        )
        edge_scores = model.transitions[self._links] + emissions[:, None, :]
        alpha = emissions.copy()
        beta = np.zeros_like(emissions)
        for step_idx in self._fronts:
            path_scores = alpha[step_idx - 1, :, None] + edge_scores[step_idx]
            alpha[step_idx] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for step_idx in reversed(self._fronts):
            path_scores = edge_scores[step_idx] + beta[step_idx, None, :]
            beta[step_idx - 1] = np.logaddexp(path_scores[..., 0], path_scores[..., 1])

        idx, marginal_scores = self._later, alpha + beta
        log_z = np.logaddexp(marginal_scores[:, 0], marginal_scores[:, 1])
        edge_grad = np.exp(
            alpha[idx - 1, :, None]
            + edge_scores[idx]
            + beta[idx, None, :]
            - log_z[idx, None, None]
        )
        edge_grad[np.arange(len(idx)), self._labels[idx - 1], self._labels[idx]] -= 1
        weight_grad = (
            np.exp(marginal_scores[:, 1] - log_z) - self._labels
        ) @ self._features
        return np.append(
            weight_grad,
            [
                edge_grad[self._links[idx] == edge_type].sum(axis=0)
                for edge_type in (0, 1)
            ],
        )
