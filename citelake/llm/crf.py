"""A conditional random field over a graph with multiple edge types, using loopy belief propagation.

All edges of a type share one learned Potts potential, which penalises endpoints with different labels. If edges could
instead reward a particular label, a densely connected group of nodes could reinforce a label for which none of them
has any evidence.

Arrays have the label on their first axis, so each step is a few vectorised operations on long rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from citelake.llm.training import Adam, softmax

# The iteration count is fixed so that a text's labels don't depend on the other texts in its batch.
_INFERENCE_ITERATIONS = 5
_STEPS, _RATE, _DECAY = 50, 0.3, 0.05


@dataclass(frozen=True)
class Graph:
    """Node `i` has features `features[:, i]`, weighted by `weights[i]`. `edges` holds one (2, n) array per edge type."""

    features: np.ndarray
    weights: np.ndarray
    edges: Sequence[np.ndarray]

    def __len__(self) -> int:
        return self.features.shape[1]

    @property
    def ends(self) -> np.ndarray:
        """The endpoints of all edges, concatenated in edge type order."""
        return np.concatenate(self.edges, axis=1)

    @property
    def kinds(self) -> np.ndarray:
        """The type of each edge in `ends`."""
        return np.repeat(
            np.arange(len(self.edges)), [edges.shape[1] for edges in self.edges]
        )


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum `values` grouped by `indices`, separately for each label."""
    return np.array(
        [np.bincount(indices.ravel(), row.ravel(), size) for row in values], np.float32
    )


@dataclass(frozen=True)
class Crf:
    """A CRF with log potentials `unary[label, feature]`, minus `penalties[edge_type]` per edge whose endpoints disagree."""

    unary: np.ndarray
    penalties: np.ndarray

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Run belief propagation and return each node's log belief and each edge's messages to its endpoints."""
        endpoints = graph.ends
        disagree_potentials = np.exp(-self.penalties)[graph.kinds]
        unary_scores = scores = graph.weights * sum(
            self.unary.take(features, axis=1) for features in graph.features
        )
        messages = np.zeros((len(unary_scores), *endpoints.shape), np.float32)
        for _ in range(_INFERENCE_ITERATIONS):
            cavity_beliefs = softmax(scores.take(endpoints, axis=1) - messages, axis=0)
            messages = np.log(
                disagree_potentials
                + (1 - disagree_potentials) * cavity_beliefs[:, ::-1]
            )
            scores = unary_scores + _sum_by_index(endpoints, messages, len(graph))
        return scores, messages

    def beliefs(self, graph: Graph) -> np.ndarray:
        """Return each node's marginal label probabilities. Exact on trees of diameter up to `_INFERENCE_ITERATIONS`."""
        return softmax(self._propagate(graph)[0], axis=0)

    def _gradients(
        self, graph: Graph, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the loss gradients from the expected and observed counts of features and label disagreements."""
        (scores, messages), endpoints = self._propagate(graph), graph.ends
        errors = graph.weights * (
            softmax(scores, axis=0) - np.eye(len(scores))[:, labels]
        )
        unary_grad = _sum_by_index(
            graph.features, np.tile(errors, len(graph.features)), self.unary.shape[1]
        )
        agree_mass = (
            softmax(scores.take(endpoints, axis=1) - messages, axis=0)
            .prod(axis=1)
            .sum(axis=0)
        )
        disagree_mass = np.exp(-self.penalties)[graph.kinds] * (1 - agree_mass)
        edge_grad = (labels[endpoints[0]] != labels[endpoints[1]]) - disagree_mass / (
            agree_mass + disagree_mass
        )
        return unary_grad, np.bincount(graph.kinds, edge_grad, len(self.penalties))

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        num_labels: int,
        trainable_mask: np.ndarray,
    ) -> Crf:
        """Maximise the L2-regularised likelihood of `labels`, approximating the marginals with beliefs.

        Features excluded by `trainable_mask` keep a weight of 0.
        """
        parameters = np.zeros((num_labels, len(trainable_mask)), np.float32), np.zeros(
            len(graph.edges), np.float32
        )
        model = cls(*parameters)
        optimizers = [Adam(weights, _RATE) for weights in parameters]
        for _ in range(_STEPS):
            unary_grad, penalty_grad = model._gradients(graph, labels)
            for weights, optimizer, gradient in zip(
                parameters, optimizers, (unary_grad * trainable_mask, penalty_grad)
            ):
                optimizer.step(gradient + _DECAY * weights)
            model.penalties.clip(min=0, out=model.penalties)
        return model
