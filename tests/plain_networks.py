"""Naive NumPy reference implementations used to verify the library's networks."""

from itertools import product

import numpy as np


def relu(x):
    return np.maximum(x, 0)


def softmax(logits):
    exp_logits = np.exp(logits - np.max(logits))
    return exp_logits / exp_logits.sum()


def dense_forward(weights, x, activation):
    num_layers = sum(name.startswith("w") for name in weights)
    for layer in range(1, num_layers + 1):
        x = np.asarray(x, dtype=float) @ weights[f"w{layer}"] + weights[f"b{layer}"]
        x = activation(x) if layer < num_layers else x
    return x


def convolve(image, kernel, stride=1):
    kernel_size = len(kernel)
    output_size = (len(image) - kernel_size) // stride + 1
    result = np.zeros((output_size, output_size, kernel.shape[3]))
    for row, column in product(range(kernel_size), repeat=2):
        result += (
            image[row::stride, column::stride][:output_size, :output_size]
            @ kernel[row, column]
        )
    return result


def max_pool(image):
    return image.reshape(len(image) // 2, 2, len(image) // 2, 2, -1).max(axis=(1, 3))


def digit_logits(weights, image):
    x = max_pool(relu(convolve(image, weights["w1"]) + weights["b1"]))
    x = max_pool(relu(convolve(x, weights["w2"]) + weights["b2"]))
    return (
        relu(convolve(x, weights["w3"]) + weights["b3"]).ravel() @ weights["w4"]
        + weights["b4"]
    )


def encode_and_decode(weights, image):
    paddings = {1: (0, 1), 2: (0, 1), 3: (1, 1)}
    x = image
    for layer, padding in paddings.items():
        x = relu(
            convolve(np.pad(x, [padding, padding, (0, 0)]), weights[f"w{layer}"], 2)
            + weights[f"b{layer}"]
        )
    latent = x.ravel()
    for layer, padding in reversed(paddings.items()):
        kernel = weights[f"w{layer}"]
        upsampled = np.zeros((2 * len(x) + 1, 2 * len(x) + 1, kernel.shape[2]))
        for row, column in product(range(len(x)), repeat=2):
            upsampled[2 * row : 2 * row + 3, 2 * column : 2 * column + 3] += (
                kernel @ x[row, column]
            )
        x = relu(upsampled[padding[0] : -1, padding[0] : -1] + weights[f"c{layer}"])
    return latent, x
