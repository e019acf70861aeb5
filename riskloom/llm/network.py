"""A two-layer binary classifier, with probabilities calibrated by temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass

import numpy as np

from riskloom.llm.adam import run_adam

_BATCH_SIZE = 256
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 10, 81)


@dataclass
class Network:
    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        hidden_size: int = 32,
        steps: int = 1500,
        weight_decay: float = 1e-3,
    ) -> "Network":
        """Train the network, holding out every fifth row of each class to calibrate the temperature.

        If either class is missing, the network always predicts the positive rate with add-one smoothing.
        """
        rng = np.random.default_rng(0)
        n_features = inputs.shape[1]
        prior_log_odds = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
        hidden_weights = rng.normal(
            0, 0.1 / np.sqrt(n_features), (n_features, hidden_size)
        )
        network = cls(
            np.zeros(n_features),
            np.ones(n_features),
            hidden_weights,
            np.zeros(hidden_size),
            np.zeros(hidden_size),
            prior_log_odds,
        )
        if 0 < labels.sum() < len(labels):
            network.centre, network.scale = (
                inputs.mean(axis=0),
                inputs.std(axis=0) + 0.02,
            )
            rank_in_class = np.where(
                labels == 1, labels.cumsum(), (1 - labels).cumsum()
            )
            is_holdout = rank_in_class % _CALIBRATION_STRIDE == 0
            network._train(
                inputs[~is_holdout], labels[~is_holdout], steps, weight_decay, rng
            )
            if is_holdout.any():
                network.temperature = fit_temperature(
                    network.logits(inputs[is_holdout]), labels[is_holdout]
                )
        return network

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return (
            self._hidden(self._standardized(inputs)) @ self.output_weights
            + self.output_bias
        )

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(inputs) / self.temperature)

    def _standardized(self, inputs: np.ndarray) -> np.ndarray:
        return np.clip((inputs - self.centre) / self.scale, -6, 6)

    def _hidden(self, standardized: np.ndarray) -> np.ndarray:
        return np.maximum(standardized @ self.hidden_weights + self.hidden_bias, 0)

    def _train(
        self,
        inputs: np.ndarray,
        labels: np.ndarray,
        steps: int,
        weight_decay: float,
        rng: np.random.Generator,
    ):
        standardized = self._standardized(inputs)

        def compute_gradients() -> tuple[np.ndarray, ...]:
            batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
            hidden = self._hidden(standardized[batch_indices])
            logit_grad = (
                _sigmoid(hidden @ self.output_weights + self.output_bias)
                - labels[batch_indices]
            ) / _BATCH_SIZE
            hidden_grad = np.outer(logit_grad, self.output_weights) * (hidden > 0)
            return (
                standardized[batch_indices].T @ hidden_grad
                + weight_decay * self.hidden_weights,
                hidden_grad.sum(axis=0),
                hidden.T @ logit_grad + weight_decay * self.output_weights,
                logit_grad.sum(keepdims=True),
            )

        run_adam(
            [
                self.hidden_weights,
                self.hidden_bias,
                self.output_weights,
                self.output_bias,
            ],
            compute_gradients,
            steps,
            0.01,
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature minimizing log loss. Platt's target smoothing keeps it away from zero on separable data."""
    n_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
