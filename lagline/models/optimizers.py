"""Gradient-based optimizers."""

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

from lagline.models.networks import Weights


@dataclass
class ModelState:
    """Model weights and optimizer slot variables after ``updates`` steps."""

    weights: Weights
    slots: Weights = field(default_factory=dict)
    updates: int = 0


@dataclass(frozen=True)
class GradientDescent:
    """Plain gradient descent, and the base class for options shared by all optimizers.

    Attributes:
        rate: The learning rate, or a schedule that maps the number of completed updates to a learning rate.
        clip_norm: Clips each tensor's gradient to this maximum L2 norm.
        l2: Adds ``l2 / 2`` times the sum of squared weights, excluding biases, to the loss.
    """

    rate: float | Callable[[int], float]
    clip_norm: float | None = None
    l2: float = 0.0

    def penalty(self, weights: Weights) -> float:
        return (
            self.l2
            / 2
            * sum(
                float(np.vdot(tensor, tensor))
                for tensor in weights.values()
                if tensor.ndim > 1
            )
        )

    def step(self, state: ModelState, gradients: Weights) -> None:
        """Update ``state`` in place."""
        lr = self.rate(state.updates) if callable(self.rate) else self.rate
        state.updates += 1
        for name, gradient in gradients.items():
            if self.l2 and gradient.ndim > 1:
                gradient = gradient + self.l2 * state.weights[name]
            if self.clip_norm and (norm := np.linalg.norm(gradient)) > self.clip_norm:
                gradient = gradient * (self.clip_norm / norm)
            self._update(state, name, gradient, lr)

    def _update(
        self, state: ModelState, name: str, gradient: np.ndarray, lr: float
    ) -> None:
        state.weights[name] -= lr * gradient


@dataclass(frozen=True)
class Adagrad(GradientDescent):
    """Adagrad, with proximal shrinkage after each step if ``proximal_l1`` or ``proximal_l2`` is set."""

    proximal_l1: float = 0.0
    proximal_l2: float = 0.0

    def _update(self, state, name, gradient, lr):
        accumulator = _get_or_create_slot(state, "squares", name, 0.1)
        tensor = state.weights[name]
        accumulator += gradient * gradient
        adaptive_lr = lr / np.sqrt(accumulator)
        tensor -= adaptive_lr * gradient
        if self.proximal_l1 or self.proximal_l2:
            tensor -= np.clip(
                tensor, -adaptive_lr * self.proximal_l1, adaptive_lr * self.proximal_l1
            )
            tensor /= 1 + adaptive_lr * self.proximal_l2


@dataclass(frozen=True)
class Adam(GradientDescent):
    """Adam with bias correction (Kingma and Ba, 2015)."""

    decays: tuple[float, float] = (0.9, 0.999)
    epsilon: float = 1e-8

    def _update(self, state, name, gradient, lr):
        m = _get_or_create_slot(state, "mean", name, 0.0)
        v = _get_or_create_slot(state, "squares", name, 0.0)
        m += (1 - self.decays[0]) * (gradient - m)
        v += (1 - self.decays[1]) * (gradient * gradient - v)
        bias_correction1, bias_correction2 = (
            1 - decay**state.updates for decay in self.decays
        )
        state.weights[name] -= (
            lr / bias_correction1 * m / (np.sqrt(v / bias_correction2) + self.epsilon)
        )


def _get_or_create_slot(
    state: ModelState, kind: str, name: str, initial_value: float
) -> np.ndarray:
    if f"{kind}/{name}" not in state.slots:
        state.slots[f"{kind}/{name}"] = np.full_like(state.weights[name], initial_value)
    return state.slots[f"{kind}/{name}"]
