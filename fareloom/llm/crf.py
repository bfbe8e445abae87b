"""A linear-chain conditional random field with two tags, outside (0) and inside (1) a span.

A token's emission score is the log-odds that its features give to the inside tag. A score of minus infinity
forces the outside tag and acts as a sequence boundary, so any number of texts can be concatenated.
"""

import numpy as np

_CONVERGENCE_TOLERANCE = 1e-12
_MAX_SCORE = 30.0


def _forward_messages(odds: np.ndarray, potentials: np.ndarray) -> np.ndarray:
    """Compute each token's forward message: the odds of the inside tag given all preceding tokens.

    The forward recursion is vectorized over all positions and repeated wherever its input changed. Influence
    decays quickly along the chain, so few positions need many iterations; the worst case is the plain recursion.
    """
    messages = np.full(len(odds), potentials[0, 1] / potentials[0, 0])
    stale = np.arange(len(odds) - 1)
    while len(stale):
        beliefs = odds[stale] * messages[stale]
        new_messages = (potentials[0, 1] + beliefs * potentials[1, 1]) / (
            potentials[0, 0] + beliefs * potentials[1, 0]
        )
        stale += 1
        changed = (
            np.abs(new_messages - messages[stale])
            > _CONVERGENCE_TOLERANCE * new_messages
        )
        messages[stale] = new_messages
        stale = stale[changed & (stale < len(odds) - 1)]
    return messages


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each token, and each pair of adjacent tokens, is inside a span.

    ``transitions[a, b]`` scores tag ``b`` after tag ``a``. The first and last token must be forced outside.
    """
    odds = np.exp(np.minimum(scores, _MAX_SCORE))
    potentials = np.exp(transitions)
    forward = odds * _forward_messages(odds, potentials)
    marginals = forward * _forward_messages(odds[::-1], potentials.T)[::-1]
    marginals /= 1 + marginals
    inside_to_inside = forward[:-1] * potentials[1, 1]
    return marginals, marginals[1:] * inside_to_inside / (
        inside_to_inside + potentials[0, 1]
    )


def _transition_counts(marginals: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
    num_spans = marginals.sum() - pairwise.sum()
    return np.array(
        [
            len(pairwise) - 2 * num_spans - pairwise.sum(),
            num_spans,
            num_spans,
            pairwise.sum(),
        ]
    )


def fit(
    features: np.ndarray,
    tokens: np.ndarray,
    tags: np.ndarray,
    num_features: int,
    steps: int = 60,
    penalty: float = 0.1,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transition scores to ``tags`` by maximum likelihood with an L2 ``penalty``.

    ``features`` has one row of feature indices per distinct token, padded with ``num_features``. ``tokens``
    indexes those rows, with -1 at sequence boundaries. Each weight has its own step size, which grows while
    its gradient keeps the same sign (resilient propagation, or Rprop; Igel and Huesken, 2000).
    """
    tags = tags.astype(float)
    observed = _transition_counts(tags, tags[:-1] * tags[1:])
    params = np.zeros(num_features + 4)
    step_sizes = np.full(num_features + 4, 0.1)
    prev_signs = np.zeros(num_features + 4)
    weights = params[:num_features]
    transitions = params[num_features:].reshape(2, 2)
    for _ in range(steps):
        marginals, pairwise = forward_backward(
            token_scores(features, tokens, weights), transitions
        )
        residuals = np.bincount(tokens + 1, tags - marginals, len(features) + 1)[1:]
        weight_grad = np.bincount(
            features.ravel(), np.repeat(residuals, features.shape[1]), num_features + 1
        )[:num_features]
        signs = np.sign(
            np.append(weight_grad, observed - _transition_counts(marginals, pairwise))
            - penalty * params
        )
        sign_changed = signs * prev_signs < 0
        step_sizes = np.minimum(
            step_sizes
            * np.where(sign_changed, 0.5, np.where(prev_signs == 0, 1.0, 1.2)),
            1.0,
        )
        prev_signs = np.where(sign_changed, 0.0, signs)
        params += step_sizes * prev_signs
    return weights, transitions


def token_scores(
    features: np.ndarray, tokens: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the sum of each token's feature weights, or minus infinity at sequence boundaries."""
    return np.append(np.append(weights, 0.0)[features].sum(axis=1), -np.inf)[tokens]
