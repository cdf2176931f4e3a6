"""A binary linear-chain conditional random field, vectorized over many chains in one array.

With two tags, the potential of a tag sequence is the sum of its tagged tokens' scores, plus `coupling` for each
adjacent pair of tagged tokens. Each forward or backward message then reduces to a scalar: the odds of the tag.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SCORE_LIMIT = 25.0
_TRAINING_STEPS = 60


@dataclass(frozen=True)
class Chains:
    """Token sequences. `ids` index the rows of `features`, which index the weights summed into a token's score."""

    features: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Tagger:
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get P(token is tagged) and P(token and its predecessor are both tagged)."""
        scores = self.weights[chains.features].sum(axis=1) + self.bias
        odds = np.exp(np.clip(scores, -_SCORE_LIMIT, _SCORE_LIMIT))[chains.ids]
        has_transition = _transition_mask(chains.offsets)
        transition_factors = np.where(has_transition, np.exp(self.coupling), 1.0)
        forward = _solve_recurrence(
            odds * transition_factors[:-1], odds, np.ones(len(odds))
        )
        backward = _solve_recurrence(
            (odds * transition_factors[1:])[::-1], odds[::-1], np.ones(len(odds))
        )[::-1]
        tag_probs = 1 / (1 + odds / (forward * backward))
        prev_odds = np.roll(forward, 1) * transition_factors[:-1] * has_transition[:-1]
        return tag_probs, tag_probs * prev_odds / (1 + prev_odds)


def fit(
    chains: Chains,
    tags: np.ndarray,
    chain_weights: np.ndarray,
    num_features: int,
    l2_penalty: float = 0.3,
) -> Tagger:
    """Fit a tagger with `num_features` weights by maximizing the L2-regularized likelihood of `tags`.

    Uses resilient backpropagation (Rprop), so rare features get steps as large as frequent ones.
    """
    distinct_ids, ids = np.unique(chains.ids, return_inverse=True)
    active_features, features = np.unique(
        chains.features[distinct_ids], return_inverse=True
    )
    reindexed = Chains(features, ids, chains.offsets)
    token_weights = np.repeat(chain_weights, np.diff(chains.offsets))
    pair_tags = tags & np.roll(tags, 1) & _transition_mask(chains.offsets)[:-1]

    prior = np.zeros(len(active_features) + 2)
    prior[-2] = np.log((token_weights @ tags + 0.01) / (token_weights.sum() + 1))
    params = prior.copy()
    step_sizes = np.full(len(prior), 0.1)
    prev_signs = np.zeros(len(prior))
    for _ in range(_TRAINING_STEPS):
        tag_probs, pair_probs = Tagger(params[:-2], *params[-2:]).marginals(reindexed)
        errors = np.bincount(ids, token_weights * (tag_probs - tags))
        feature_grad = np.bincount(
            features.ravel(), np.repeat(errors, features.shape[1])
        )
        gradient = np.append(
            feature_grad, [errors.sum(), token_weights @ (pair_probs - pair_tags)]
        ) + l2_penalty * (params - prior)
        sign_agreement = np.sign(gradient) * prev_signs
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0),
            0.5,
        )
        prev_signs = np.sign(gradient) * (sign_agreement >= 0)
        params -= step_sizes * prev_signs

    weights = np.zeros(num_features)
    weights[active_features] = params[:-2]
    return Tagger(weights, *params[-2:])


def _transition_mask(offsets: np.ndarray) -> np.ndarray:
    """Return a mask over the gaps before each token and after the last, which is False at chain boundaries."""
    has_transition = np.ones(offsets[-1] + 1, bool)
    has_transition[offsets] = False
    return has_transition


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve x[t] = (a[t] * x[t-1] + b[t]) / (c[t] * x[t-1] + 1) with an initial value of 0.

    Two consecutive steps compose into one of the same form, so each recursive call halves the problem.
    """
    if len(a) < 2:
        return b
    even = slice(0, -1, 2)
    odd = slice(1, None, 2)
    next_even = slice(2, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    x = np.empty(len(a))
    x[odd] = _solve_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    x[0], x[next_even] = b[0], (a[next_even] * x[1:-1:2] + b[next_even]) / (
        c[next_even] * x[1:-1:2] + 1
    )
    return x
