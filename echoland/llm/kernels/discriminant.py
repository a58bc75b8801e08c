"""Regularised quadratic discriminant analysis for binary classification (Friedman, 1989)."""

from dataclasses import dataclass

import numpy as np

from echoland.llm.kernels.arrays import logistic

# Keeps the covariance matrix positive definite when a feature is constant.
_MIN_VARIANCE = 1e-4


def moments(points: np.ndarray) -> np.ndarray:
    """Return the count, sums and cross-product sums as one matrix, additive across batches."""
    augmented = np.column_stack([np.ones(len(points)), points])
    return augmented.T @ augmented


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal with the inverse Cholesky factor of its covariance precomputed."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density, up to a constant that depends only on the dimension."""
        mahalanobis = np.square((points - self.mean) @ self.whitening.T).sum(axis=1)
        return np.log(np.diag(self.whitening)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class Discriminant:
    """A classifier with densities for classes 0 and 1, or none if either class had no examples."""

    prior_log_odds: float
    densities: tuple[Gaussian, ...] = ()

    @classmethod
    def fit(
        cls, class_moments: np.ndarray, pooling: float, shrinkage: float
    ) -> "Discriminant":
        """Fit the classifier from each class's ``moments``.

        Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk
        toward a multiple of the identity, in units of pooled standard deviations, by ``shrinkage``.
        """
        counts = class_moments[:, 0, 0]
        prior = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        if not counts.all():
            return cls(prior)
        averages = class_moments / counts[:, None, None]
        means = averages[:, 0, 1:]
        covariances = averages[:, 1:, 1:] - means[:, :, None] * means[:, None, :]
        covariances += _MIN_VARIANCE * np.eye(means.shape[1])
        pooled = np.average(covariances, axis=0, weights=counts)

        def regularise(covariance: np.ndarray) -> np.ndarray:
            blended = (1 - pooling) * covariance + pooling * pooled
            target = np.diag(np.diag(pooled)) * np.mean(
                np.diag(blended) / np.diag(pooled)
            )
            return (1 - shrinkage) * blended + shrinkage * target

        return cls(prior, tuple(map(Gaussian.of, means, map(regularise, covariances))))

    def probability(self, points: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1."""
        log_odds = np.full(len(points), self.prior_log_odds)
        if self.densities:
            negative, positive = self.densities
            log_odds += positive.log_density(points) - negative.log_density(points)
        return logistic(log_odds)
