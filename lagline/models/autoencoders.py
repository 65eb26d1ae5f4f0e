"""Convolutional autoencoders of arbitrary depth with tied encoder and decoder weights."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from lagline.functions.batched import make_batch_udf
from lagline.models.networks import (
    Convolution,
    TiedTransposedConvolution,
    Network,
    Weights,
    to_float64,
    relu,
)
from lagline.models.objectives import Objective, reconstruction_objective

RESULT_TYPES = {
    "code": "array<double>",
    "reconstruction": "array<double>",
    "sse": "double",
    "baseline_sse": "double",
}
_IMAGES_PER_CHUNK = 16


@dataclass(frozen=True)
class Design:
    """Encoder architecture: the number of ``filters`` in each layer and their kernel ``sizes``."""

    filters: Sequence[int]
    sizes: Sequence[int]

    def __post_init__(self):
        if (
            not self.filters
            or len(self.filters) != len(self.sizes)
            or min(*self.filters, *self.sizes) < 1
        ):
            raise ValueError(
                f"Every layer needs a positive number of filters and a positive size: {self}"
            )

    @property
    def name(self) -> str:
        return " ".join(
            f"{filters}/{kernel_size}"
            for filters, kernel_size in zip(self.filters, self.sizes)
        )

    @staticmethod
    def named(name: str) -> "Design":
        """Parse a design name such as ``8/5 3/5``: a layer of eight 5x5 filters followed by a layer of three."""
        return Design(
            *zip(*(map(int, layer.split("/")) for layer in name.split()), strict=True)
        )

    @staticmethod
    def of(weights: Weights) -> "Design":
        shapes = [
            weights[f"w{layer}"].shape
            for layer in range(1, len(weights))
            if f"w{layer}" in weights
        ]
        return Design([shape[-1] for shape in shapes], [shape[0] for shape in shapes])


def normalize_image_shape(shape: int | Sequence[int]) -> tuple[int, int, int]:
    """Return (height, width, channels) from a 3D shape, a 2D shape, or the flat size of a square grayscale image."""
    dims = np.atleast_1d(shape).tolist()
    if len(dims) == 1:
        dims = [math.isqrt(dims[0])] * 2
        if math.prod(dims) != np.prod(shape):
            raise ValueError(f"A flat image of {shape} values is not square")
    if len(dims) not in (2, 3):
        raise ValueError(
            f"An image has rows, columns and channels, not the shape {shape}"
        )
    return (*dims, 1)[:3]


class Autoencoder:
    """Padded stride-2 ReLU convolutions and their transposes, applied to ``pixels`` centered on the ``mean`` image."""

    def __init__(self, design: Design, mean: np.ndarray):
        (*spatial_shape, in_channels), layers = mean.shape[-3:], []
        for index, (filters, kernel_size) in enumerate(
            zip(design.filters, design.sizes), start=1
        ):
            layers.append(
                Convolution(
                    index,
                    spatial_shape,
                    in_channels,
                    filters,
                    kernel_size,
                    stride=2,
                    padded=True,
                )
            )
            spatial_shape = layers[-1].out
            in_channels = filters
        self._mean = mean
        self._encoder = Network(*[[layer, relu] for layer in layers])
        self._decoder = Network(
            *[[TiedTransposedConvolution(layer), relu] for layer in reversed(layers)]
        )
        self.network = Network(self._encoder.layers, self._decoder.layers)

    def objective(self) -> Objective:
        return reconstruction_objective(self.network, self._center)

    def cost(self, images: DataFrame, weights: Weights) -> float:
        """Return the mean ``sse`` over ``images``, summed as decimals so the result is independent of row order."""
        errors_df = self.apply(images, weights, ["sse"])
        total_sse, count = errors_df.selectExpr(
            "sum(cast(sse AS decimal(38, 18)))", "count(*)"
        ).first()
        return float(total_sse / count)

    def apply(
        self,
        images: DataFrame,
        weights: Weights,
        output_cols: Sequence[str] = tuple(RESULT_TYPES),
    ) -> DataFrame:
        """Return ``image_id`` and the selected ``RESULT_TYPES`` columns. The baseline predicts the mean image."""
        float64_weights = to_float64(weights)

        def autoencode(pixels: np.ndarray) -> dict[str, np.ndarray]:
            outputs = self._results(float64_weights, pixels)
            return {name: outputs[name] for name in output_cols}

        schema = ", ".join(f"{name} {RESULT_TYPES[name]}" for name in output_cols)
        output_struct = make_batch_udf(autoencode, schema, _IMAGES_PER_CHUNK)(
            "pixels"
        ).alias("coded")
        return images.select("image_id", output_struct).select("image_id", "coded.*")

    def _center(self, pixels: np.ndarray) -> np.ndarray:
        return pixels.reshape(-1, *self._mean.shape[-3:]) / 255 - self._mean

    def _results(self, weights: Weights, pixels: np.ndarray) -> dict[str, np.ndarray]:
        centered = self._center(pixels)
        encoded = self._encoder.predict(weights, centered)
        decoded = self._decoder.predict(weights, encoded)
        return {
            "code": encoded.reshape(len(pixels), -1),
            "reconstruction": (decoded + self._mean).reshape(len(pixels), -1),
            "sse": ((decoded - centered) ** 2).sum(axis=(1, 2, 3)),
            "baseline_sse": (centered**2).sum(axis=(1, 2, 3)),
        }
