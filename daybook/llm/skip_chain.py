"""A skip-chain conditional random field with loopy belief propagation.

Based on Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities in Information
Extraction" (2004). In addition to the linear chain of adjacent tokens, skip edges with a shared potential
connect distant mentions of the same term. The mentions form a star graph whose hub is the mention most likely
to be an entity, so the edge count is linear rather than quadratic in the number of mentions. The hub averages
its incoming messages, so many weak mentions cannot override a confident one or produce a spurious entity.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd

from daybook.llm.arrays import hash_combine

NUM_SWEEPS = 8
# A feature must occur in at least this many training texts, so that the model does not memorise their entities.
MIN_DOCUMENT_FREQUENCY = 4
# For the unary, chain and skip weights. The skip rate is higher as one skip weight must balance many unary ones.
LEARNING_RATES = (0.5, 0.5, 1.5)
WEIGHT_DECAY = 0.002


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of texts, in order.

    `features` holds a 64-bit key per feature template and token, and `owners` holds each token's text index.
    Tokens indexed by `mentions` are connected by skip edges if they share a text and a key in `things`.
    """

    features: np.ndarray
    owners: np.ndarray
    mentions: np.ndarray
    things: np.ndarray


@dataclass(frozen=True)
class Edges:
    """Edges of one type, with endpoint beliefs that exclude the edge's own message, indexed by label and edge."""

    lefts: np.ndarray
    rights: np.ndarray
    left_beliefs: np.ndarray
    right_beliefs: np.ndarray

    def gradient(self, weights: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the observed minus the expected count of each label pair."""
        potential = np.exp(weights)
        num_labels = len(weights)
        totals = ((potential.T @ self.left_beliefs) * self.right_beliefs).sum(axis=0)
        observed = np.bincount(
            labels[self.lefts] * num_labels + labels[self.rights],
            minlength=num_labels * num_labels,
        )
        return observed.reshape(num_labels, num_labels) - potential * (
            (self.left_beliefs / totals) @ self.right_beliefs.T
        )


@dataclass(frozen=True)
class SkipChainCrf:
    """CRF weights, stored as log potentials.

    `unary` has one row per known feature and a final row of zeros for unknown features. Label 0 means non-entity.
    """

    known: pd.Index
    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Tokens, np.ndarray]],
        num_labels: int,
        epochs: int = 8,
    ) -> Self:
        """Train with AdaGrad, maximising the likelihood as approximated by belief propagation."""
        keys, doc_counts = np.unique(
            np.concatenate(
                [_deduplicate_features_per_text(tokens) for tokens, _ in batches]
            ),
            return_counts=True,
        )
        vocabulary = pd.Index(keys[doc_counts >= MIN_DOCUMENT_FREQUENCY])
        model = cls(
            vocabulary,
            *(
                np.zeros((num_rows, num_labels), np.float32)
                for num_rows in (len(vocabulary) + 1, num_labels, num_labels)
            )
        )
        params = (model.unary[:-1], model.chain, model.skip)
        accumulators = [np.full(param.shape, 0.5) for param in params]
        for tokens, labels in [*batches] * epochs:
            for param, rate, accumulator, gradient in zip(
                params, LEARNING_RATES, accumulators, model._gradients(tokens, labels)
            ):
                gradient = gradient - WEIGHT_DECAY * param
                accumulator += gradient**2
                param += rate * gradient / np.sqrt(accumulator)
        return model

    def beliefs(self, tokens: Tokens) -> np.ndarray:
        """Return the marginal probabilities, indexed by label and token."""
        return _Messages(self, tokens).beliefs()

    def _gradients(self, tokens: Tokens, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        messages = _Messages(self, tokens)
        residuals = (np.arange(len(self.chain))[:, None] == labels) - messages.beliefs()
        feature_rows = np.concatenate(messages.features) + 1
        num_templates = len(messages.features)
        unary = np.column_stack(
            [
                np.bincount(
                    feature_rows, np.tile(residual, num_templates), len(self.unary)
                )[1:]
                for residual in residuals
            ]
        )
        chain = messages.chain_edges()
        skip = messages.skip_edges()
        return (
            unary,
            chain.gradient(self.chain, labels),
            skip.gradient(self.skip, labels),
        )


class _Messages:
    """Sum-product messages after a fixed number of parallel sweeps, so texts in a batch stay independent."""

    def __init__(self, model: SkipChainCrf, tokens: Tokens):
        self.features = [
            model.known.get_indexer(keys).astype(np.int32) for keys in tokens.features
        ]
        scores = np.ascontiguousarray(
            sum(model.unary.take(rows, axis=0) for rows in self.features).T
        )
        self._unary = _normalise(np.exp(np.maximum(scores - scores.max(axis=0), -30)))
        self._centres, self._others = _build_skip_edges(tokens, self._unary[0])
        self._is_joined = tokens.owners[1:] == tokens.owners[:-1]
        self._local = self._unary.copy()
        self._forward = np.ones_like(scores)
        self._backward = np.ones_like(scores)
        self._inward = self._outward = np.ones(
            (len(scores), len(self._others)), scores.dtype
        )

        chain = np.exp(model.chain)
        skip = np.exp(model.skip)
        text_boundaries = np.flatnonzero(~self._is_joined)
        self._hubs, self._firsts, self._degrees = np.unique(
            self._centres, return_index=True, return_counts=True
        )
        for _ in range(NUM_SWEEPS):
            self._forward[:, 1:] = _normalise(chain.T @ (self._local * self._forward))[
                :, :-1
            ]
            self._backward[:, :-1] = _normalise(chain @ (self._local * self._backward))[
                :, 1:
            ]
            self._forward[:, text_boundaries + 1] = self._backward[
                :, text_boundaries
            ] = 1
            self._pass_along_skips(skip)

    def beliefs(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        return _normalise(
            self._local[:, indices]
            * self._forward[:, indices]
            * self._backward[:, indices]
        )

    def chain_edges(self) -> Edges:
        lefts = np.flatnonzero(self._is_joined)
        left_beliefs = self._local * self._forward
        right_beliefs = self._local * self._backward
        return Edges(
            lefts, lefts + 1, left_beliefs[:, lefts], right_beliefs[:, lefts + 1]
        )

    def skip_edges(self) -> Edges:
        hub_beliefs = self.beliefs(self._centres) / self._inward
        leaf_beliefs = self.beliefs(self._others) / self._outward
        return Edges(self._centres, self._others, hub_beliefs, leaf_beliefs)

    def _pass_along_skips(self, potential: np.ndarray) -> None:
        edges = self.skip_edges()
        self._outward = _normalise(potential.T @ edges.left_beliefs)
        self._inward = _normalise(potential @ edges.right_beliefs) ** np.repeat(
            1 / self._degrees, self._degrees
        )
        self._local[:, self._others] = self._unary[:, self._others] * self._outward
        self._local[:, self._hubs] = self._unary[:, self._hubs] * np.multiply.reduceat(
            self._inward, self._firsts, 1
        )


def _build_skip_edges(
    tokens: Tokens, non_entity_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hub and leaf token indices of every skip edge, sorted by hub."""
    keys = hash_combine(tokens.things, tokens.owners[tokens.mentions])
    # Drop consecutive repeats: they are not distant mentions, and their short cycles would be self-reinforcing.
    adjacent_repeats = (
        np.flatnonzero((np.diff(tokens.mentions) == 1) & (np.diff(keys) == 0)) + 1
    )
    mentions = np.delete(tokens.mentions, adjacent_repeats)
    keys = np.delete(keys, adjacent_repeats)
    order = np.lexsort((non_entity_probs[mentions], keys))
    mentions, keys = mentions[order], keys[order]
    hubs = mentions[np.searchsorted(keys, keys)]
    edges = np.flatnonzero(hubs != mentions)
    edges = edges[np.argsort(hubs[edges], kind="stable")]
    return hubs[edges], mentions[edges]


def _deduplicate_features_per_text(tokens: Tokens) -> np.ndarray:
    _, first_indices = np.unique(
        hash_combine(tokens.features, tokens.owners), return_index=True
    )
    return tokens.features.ravel()[first_indices]


def _normalise(values: np.ndarray) -> np.ndarray:
    values /= values.sum(axis=0)
    return values
