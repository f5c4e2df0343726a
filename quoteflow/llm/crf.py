"""A conditional random field (CRF) on a graph with multiple edge types, using loopy belief propagation for inference."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SWEEPS = 6
MIN_FEATURE_COUNT = 3
LEARNING_RATE = 0.3
WEIGHT_DECAY = 0.01


@dataclass(frozen=True)
class Graph:
    """Nodes and edges for a batch of documents.

    ``features`` is a matrix of feature hashes with one row per template and one column per node. ``edges`` holds a
    ``(sources, targets)`` pair of arrays per edge type. A node must not appear twice in the same array.
    """

    features: np.ndarray
    edges: Sequence[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Crf:
    """A CRF with per-label ``weights`` for the ``features`` vocabulary and log ``potentials`` per edge type.

    The last column of ``weights`` is zero and is used for all out-of-vocabulary features.
    """

    features: pa.Array
    weights: np.ndarray
    potentials: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Graph, np.ndarray]],
        num_labels: int,
        num_edge_types: int,
        epochs: int,
    ) -> Crf:
        """Maximise the conditional likelihood of the labels with AdaGrad, approximating marginals with beliefs.

        Log potentials between identical labels are fixed at zero. If label agreement were rewarded, any sufficiently
        long run of nodes would collapse to that label.
        """
        all_features = np.concatenate(
            [np.zeros(0, np.uint64), *(graph.features.ravel() for graph, _ in batches)]
        )
        features, counts = np.unique(all_features, return_counts=True)
        features = pa.array(features[counts >= MIN_FEATURE_COUNT])
        model = cls(
            features,
            np.zeros((num_labels, len(features) + 1)),
            np.zeros((num_edge_types, num_labels, num_labels)),
        )
        parameters = model.weights, model.potentials
        squared_grad_sums = [np.ones_like(param) for param in parameters]
        for _ in range(epochs):
            for graph, true_labels in batches:
                weight_grad, potential_grad = model.gradients(graph, true_labels)
                potential_grad *= 1 - np.eye(num_labels)
                for param, squared_grad_sum, gradient in zip(
                    parameters, squared_grad_sums, (weight_grad, potential_grad)
                ):
                    gradient -= WEIGHT_DECAY * param
                    squared_grad_sum += gradient**2
                    param += LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        return model

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the approximate marginal probability of each label (rows) at each node (columns)."""
        return _softmax(self._propagate(graph, self._columns(graph))[0])

    def gradients(
        self, graph: Graph, true_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for the weights and potentials: observed minus expected counts."""
        feature_indices = self._columns(graph)
        beliefs, messages = self._propagate(graph, feature_indices)
        observed = np.eye(len(self.weights))[:, true_labels]
        errors = np.tile(observed - _softmax(beliefs), len(feature_indices))
        weight_grad = np.array(
            [
                np.bincount(feature_indices.ravel(), error, self.weights.shape[1])
                for error in errors
            ],
            float,
        )
        weight_grad[:, -1] = 0

        potential_grad = []
        for (sources, targets), potential, (forward, backward) in zip(
            graph.edges, np.exp(self.potentials), messages
        ):
            source_probs = _softmax(beliefs[:, sources] - backward)
            target_probs = _softmax(beliefs[:, targets] - forward)
            expected = potential * (
                source_probs
                / (source_probs * (potential @ target_probs)).sum(axis=0)
                @ target_probs.T
            )
            potential_grad.append(
                observed[:, sources] @ observed[:, targets].T - expected
            )
        return weight_grad, np.array(potential_grad)

    def _columns(self, graph: Graph) -> np.ndarray:
        feature_indices = pc.index_in(graph.features.ravel(), self.features).fill_null(
            len(self.features)
        )
        return feature_indices.to_numpy().reshape(graph.features.shape)

    def _propagate(
        self, graph: Graph, feature_indices: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Run belief propagation and return the log beliefs and the forward and backward log messages per edge type.

        The iteration count is fixed, so a document's result does not depend on the other documents in its batch.
        """
        beliefs = sum(
            self.weights.take(template_indices, axis=1)
            for template_indices in feature_indices
        )
        messages = [
            np.zeros((2, len(beliefs), len(sources))) for sources, _ in graph.edges
        ]
        for _ in range(SWEEPS):
            for endpoints, potential, edge_messages in zip(
                graph.edges, np.exp(self.potentials), messages
            ):
                for direction, transition in enumerate((potential.T, potential)):
                    message = np.log(
                        transition
                        @ _softmax(
                            beliefs.take(endpoints[direction], axis=1)
                            - edge_messages[1 - direction]
                        )
                    )
                    beliefs[:, endpoints[1 - direction]] += (
                        message - edge_messages[direction]
                    )
                    edge_messages[direction] = message
        return beliefs, messages


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
