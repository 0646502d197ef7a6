"""Binary linear softmax classifier over averaged embeddings (Joulin et al., 2016), in NumPy."""

from dataclasses import dataclass

import numpy as np

from tallymart.llm.arrays import Ragged

_LEARNING_RATE = 0.1
_REGULARIZATION_STRENGTH = 1.5
# Maps the two class logits to the log odds of class 1.
_CONTRAST = np.array([-1.0, 1.0])


@dataclass(frozen=True)
class BagSoftmax:
    """Token embeddings and a linear layer that maps a bag's mean embedding to two logits."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, bags: Ragged, token_weights: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each bag of weighted tokens.

        The output layer is linear, so it can be applied to each embedding before averaging.
        """
        token_log_odds = self.embeddings @ self.output @ _CONTRAST
        means = bags.with_values(token_weights * token_log_odds[bags.values]).sums()
        return 0.5 + 0.5 * np.tanh((means + self.bias @ _CONTRAST) / 2)


def train_bag_softmax(
    bags: Ragged,
    token_weights: np.ndarray,
    labels: np.ndarray,
    scales: np.ndarray,
    dimensions: int,
    steps: int,
    seed: int,
) -> BagSoftmax:
    """Jointly train the embeddings and output layer with Adam on L2-regularised cross-entropy.

    Each embedding is learned and regularised in units of its entry in ``scales``, so embeddings
    with a small scale stay near zero unless the labels provide strong evidence.
    """
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.001, (len(scales), dimensions))
    output_weights = rng.normal(0, 0.1, (dimensions, 2))
    bias = np.zeros(2)
    params = (embeddings, output_weights, bias)
    bag_indices = bags.owners()
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
    for step in range(1, steps + 1):
        model = BagSoftmax(embeddings * scales[:, None], output_weights, bias)
        errors = model.probabilities(bags, token_weights) - labels
        token_gradients = (
            np.bincount(bags.values, token_weights * errors[bag_indices], len(scales))
            * scales
        )
        logit_gradients = np.outer(token_gradients, _CONTRAST)
        gradients = (
            logit_gradients @ output_weights.T + _REGULARIZATION_STRENGTH * embeddings,
            embeddings.T @ logit_gradients + _REGULARIZATION_STRENGTH * output_weights,
            errors.sum() * _CONTRAST,
        )
        lr = _LEARNING_RATE * (1 - step / (steps + 1))
        for param, gradient, (m, v) in zip(params, gradients, moments):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-5)
    return BagSoftmax(embeddings * scales[:, None], output_weights, bias)
