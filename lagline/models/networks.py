"""Forward and backward passes over a single batch for the layer types used by the jobs' networks.

Layer ``i`` owns the tensors ``w<i>`` and ``b<i>``, matching the weight tables. Calling a layer returns its output
and a backward function that takes the output gradient, accumulates the parameter gradients and returns the input
gradient. Layer 1's backward function returns None instead, since no trainable layer precedes it.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import pairwise, product

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

Weights = dict[str, np.ndarray]


@dataclass
class ForwardContext:
    """Weights and state for a forward pass. ``rng`` is set only during training; recurrent layers use ``state``."""

    weights: Weights
    rng: np.random.Generator | None = None
    state: dict[int, np.ndarray] = field(default_factory=dict)


class Network:
    """A sequential stack of layers. Related layers may be grouped in lists for readability."""

    def __init__(self, *blocks: Callable | list[Callable]):
        self.layers = [
            layer
            for block in blocks
            for layer in (block if isinstance(block, list) else [block])
        ]

    def initial_weights(self, seed: int, input_rms: float = 1.0) -> Weights:
        """Return zero biases and variance-preserving random weights (He et al., 2015).

        The first layer also rescales inputs with a root mean square of ``input_rms`` to 1.
        """
        rng, weights = np.random.default_rng(seed), {}
        for i, layer in enumerate(self.layers):
            next_layer = next(
                (
                    candidate
                    for candidate in self.layers[i + 1 :]
                    if candidate is not max_pool
                ),
                None,
            )
            for name, shape in getattr(layer, "shapes", {}).items():
                gain = 0 if len(shape) == 1 else 2 if next_layer is relu else 1
                weights[name] = rng.normal(
                    0, math.sqrt(gain / math.prod(shape[:-1])), shape
                ).astype(np.float32)
        weights["w1"] /= input_rms
        return weights

    def forward(
        self, x: np.ndarray, run: ForwardContext
    ) -> tuple[np.ndarray, Callable[[np.ndarray], Weights]]:
        """Return the output and a backward function that maps the output gradient to all parameter gradients."""
        x, backward_fns = x.astype(run.weights["w1"].dtype, copy=False), []
        for layer in self.layers:
            x, layer_backward = layer(x, run)
            backward_fns.append(layer_backward)

        def backward(gradient: np.ndarray) -> Weights:
            gradient = gradient.astype(x.dtype, copy=False)
            gradients = defaultdict(int)
            for backward_fn in reversed(backward_fns):
                if (gradient := backward_fn(gradient, gradients)) is None:
                    break
            return gradients

        return x, backward

    def predict(self, weights: Weights, x: np.ndarray) -> np.ndarray:
        return self.forward(x, ForwardContext(weights))[0]


def to_float64(weights: Weights) -> Weights:
    return {name: tensor.astype(np.float64) for name, tensor in weights.items()}


def dense_network(
    layer_sizes: Sequence[int], activation: Callable, *post_activation_layers: Callable
) -> Network:
    """Build a fully connected network with a linear output. ``layer_sizes`` starts with the input size."""
    layers = []
    for index, (inputs, outputs) in enumerate(pairwise(layer_sizes), start=1):
        layers += [activation, *post_activation_layers] if layers else []
        layers.append(Dense(index, inputs, outputs))
    return Network(*layers)


def relu(x, run):
    y = np.maximum(x, 0)
    return y, lambda dy, gradients: dy * (y > 0)


def tanh(x, run):
    y = np.tanh(x)
    return y, lambda dy, gradients: dy * (1 - y * y)


def flatten(x, run):
    return x.reshape(len(x), -1), lambda dy, gradients: dy.reshape(x.shape)


def dropout(rate: float) -> Callable:
    def layer(x, run):
        mask = (
            1
            if run.rng is None
            else (run.rng.random(x.shape) >= rate) / x.dtype.type(1 - rate)
        )
        return x * mask, lambda dy, gradients: dy * mask

    return layer


def max_pool(x, run):
    """Apply 2x2 max pooling with stride 2."""
    pool_slices = [
        np.s_[:, row::2, column::2] for row, column in product((0, 1), repeat=2)
    ]
    y = np.maximum(
        np.maximum(x[pool_slices[0]], x[pool_slices[1]]),
        np.maximum(x[pool_slices[2]], x[pool_slices[3]]),
    )

    def backward(dy, gradients):
        dx = np.empty_like(x)
        for pool_slice in pool_slices:
            dx[pool_slice] = routed_gradient = dy * (x[pool_slice] == y)
            dy = dy - routed_gradient
        return dx

    return y, backward


class Dense:
    def __init__(self, index: int, inputs: int, outputs: int):
        self.index = index
        self.w = f"w{index}"
        self.b = f"b{index}"
        self.shapes = {self.w: (inputs, outputs), self.b: (outputs,)}

    def __call__(self, x, run):
        w = run.weights[self.w]
        x_flat = x.reshape(-1, len(w))

        def backward(dy, gradients):
            dy = dy.reshape(-1, w.shape[1])
            gradients[self.w], gradients[self.b] = x_flat.T @ dy, dy.sum(axis=0)
            return (dy @ w.T).reshape(x.shape) if self.index > 1 else None

        return (x_flat @ w + run.weights[self.b]).reshape(
            *x.shape[:-1], w.shape[1]
        ), backward


class Convolution:
    """A 2D convolution with a square kernel over channels-last images. ``side`` is a single size or (height, width).

    If ``padded``, each output dimension is ceil(side / stride); odd padding puts the extra pixel at the bottom or right.
    """

    def __init__(self, index, side, inputs, filters, size, stride=1, padded=False):
        self.index = index
        self.w = f"w{index}"
        self.b = f"b{index}"
        self.shapes = {self.w: (size, size, inputs, filters), self.b: (filters,)}
        self.size = size
        self.stride = stride
        self.inputs = inputs
        self.filters = filters
        spatial_shape = np.broadcast_to(side, 2)
        self.out = (
            -(-spatial_shape // stride)
            if padded
            else (spatial_shape - size) // stride + 1
        )
        self.canvas = np.maximum((self.out - 1) * stride + size, spatial_shape)
        pad_before = (self.canvas - spatial_shape) // 2
        self.image = (slice(None), *map(slice, pad_before, pad_before + spatial_shape))

    def patches(self, x):
        """Extract the input patch under the kernel as one row per output pixel (im2col)."""
        padded_input = np.zeros((len(x), *self.canvas, self.inputs), x.dtype)
        padded_input[self.image] = x
        windows = sliding_window_view(
            padded_input, (self.size, self.size, self.inputs), (1, 2, 3)
        )
        return windows[:, :: self.stride, :: self.stride].reshape(
            -1, self.size**2 * self.inputs
        )

    def scatter(self, rows, w):
        """Apply the transposed convolution to ``rows``, which has one row of filter values per output pixel."""
        padded_result = np.zeros(
            (len(rows) // math.prod(self.out), *self.canvas, self.inputs), rows.dtype
        )
        for row, column in product(range(self.size), repeat=2):
            strided_view = padded_result[:, row :: self.stride, column :: self.stride][
                :, : self.out[0], : self.out[1]
            ]
            strided_view += (rows @ w[row, column].T).reshape(strided_view.shape)
        return padded_result[self.image]

    def __call__(self, x, run):
        w, patches = run.weights[self.w], self.patches(x)

        def backward(dy, gradients):
            dy = dy.reshape(-1, self.filters)
            gradients[self.w] += (patches.T @ dy).reshape(w.shape)
            gradients[self.b] = dy.sum(axis=0)
            return self.scatter(dy, w) if self.index > 1 else None

        y = patches @ w.reshape(-1, self.filters) + run.weights[self.b]
        return y.reshape(len(x), *self.out, self.filters), backward


class TiedTransposedConvolution:
    """A transposed convolution that shares its weights with ``conv`` but has its own bias, ``c<i>``."""

    def __init__(self, conv: Convolution):
        self.of, self.c = conv, f"c{conv.index}"
        self.shapes = {self.c: (conv.inputs,)}

    def __call__(self, x, run):
        w = run.weights[self.of.w]
        x_flat = x.reshape(-1, self.of.filters)

        def backward(dy, gradients):
            patches = self.of.patches(dy)
            gradients[self.of.w] += (patches.T @ x_flat).reshape(w.shape)
            gradients[self.c] = dy.sum(axis=(0, 1, 2))
            return (patches @ w.reshape(-1, self.of.filters)).reshape(x.shape)

        return self.of.scatter(x_flat, w) + run.weights[self.c], backward
