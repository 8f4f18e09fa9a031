"""Kernels and the finite-dimensional feature maps that approximate them."""

from dataclasses import dataclass
from functools import reduce

import numpy as np

KERNELS = ("linear", "rbf", "poly", "sigmoid")
BLOCK_ROWS = 192


@dataclass(frozen=True)
class Kernel:
    name: str
    gamma: float
    degree: int

    @property
    def ignores_origin(self) -> bool:
        """Whether an SVM with this kernel is translation-invariant. If so, centring the data preserves precision."""
        return self.name in ("linear", "rbf")

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if self.name == "rbf":
            exponent = a @ (2 * self.gamma * b.T)
            exponent -= self.gamma * np.square(a).sum(axis=1)[:, None]
            exponent -= self.gamma * np.square(b).sum(axis=1)
            return np.exp(np.clip(exponent, -300, 0, out=exponent), out=exponent)
        products = self.gamma * (a @ b.T)
        return (
            reduce(np.multiply, [products] * self.degree)
            if self.name == "poly"
            else np.tanh(products)
        )


@dataclass(eq=False)
class KernelMap:
    """Maps rows so that dot products approximate a kernel (Nyström method; Williams and Seeger 2001).

    Components are sorted by decreasing variance. The map is exact for the linear kernel, and for the RBF
    and polynomial kernels once the landmarks span the training rows in feature space.

    The sigmoid kernel is indefinite, as is the inner product that approximates it: each component is weighted by its entry
    in ``signs``. An SVM that penalises all components equally is the Kreĭn SVM of Loosli, Canu and Ong (2016). Its
    objective is convex, and its solution is a linear combination of the full kernel's values.
    """

    kernel: Kernel
    centre: np.ndarray
    landmarks: np.ndarray
    basis: np.ndarray
    signs: np.ndarray | float = 1.0

    @classmethod
    def around(cls, kernel: Kernel, landmarks: np.ndarray) -> "KernelMap":
        centre = np.median(landmarks, axis=0) * kernel.ignores_origin
        landmarks = landmarks - centre
        if kernel.name == "linear":
            return cls(
                kernel,
                centre,
                landmarks[:0],
                np.linalg.eigh(landmarks.T @ landmarks)[1][:, ::-1].copy(),
            )
        eigenvalues, eigenvectors = np.linalg.eigh(kernel(landmarks, landmarks))
        # Positive and negative parts can cancel and leave an eigenvalue near 0; dividing by it would amplify noise.
        magnitudes = np.abs(eigenvalues)
        threshold = max(1e-10 * eigenvalues[-1], -2e-3 * eigenvalues[0], 0.0)
        top_indices = np.argsort(magnitudes, kind="stable")[::-1][
            : np.count_nonzero(magnitudes > threshold)
        ]
        return cls(
            kernel,
            centre,
            landmarks,
            eigenvectors[:, top_indices] / np.sqrt(magnitudes[top_indices]),
            np.sign(eigenvalues[top_indices]),
        )

    @property
    def size(self) -> int:
        return self.basis.shape[1]

    def _raw(self, points: np.ndarray) -> np.ndarray:
        centred = points - self.centre
        return (
            centred
            if self.kernel.name == "linear"
            else self.kernel(centred, self.landmarks)
        )

    def __call__(self, points: np.ndarray) -> np.ndarray:
        return self._raw(points) @ self.basis

    def products(self, points: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        """Compute ``self(points) @ coefficients`` without materializing the mapped points.

        Rounding in a matrix product depends on its shape, so all blocks are padded to a fixed size. This makes
        each row's result independent of its batch.
        """
        weights = self.basis @ coefficients
        padded = np.pad(points, ((0, -len(points) % BLOCK_ROWS), (0, 0)), "edge")
        blocks = np.split(padded, len(padded) // BLOCK_ROWS)
        return np.vstack([self._raw(block) @ weights for block in blocks])[
            : len(points)
        ]
