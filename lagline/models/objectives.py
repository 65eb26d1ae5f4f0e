"""Loss functions and training objectives.

An objective is called with weights, a batch of columns and a random generator. For each update, it yields
the loss summed over the batch's rows and the gradients for the optimizer step.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np

from lagline.models.networks import Network, ForwardContext, Weights
from lagline.models.recurrent import Recurrent

Objective = Callable[
    [Weights, Sequence[np.ndarray], np.random.Generator | None],
    Iterator[tuple[float, Weights]],
]


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def summed_squares(output: np.ndarray, target: np.ndarray) -> tuple[float, np.ndarray]:
    residual = output - target.reshape(output.shape)
    return float((residual * residual).sum()), 2 * residual


def mean_squares(output: np.ndarray, target: np.ndarray) -> tuple[float, np.ndarray]:
    total_loss, gradient = summed_squares(output, target)
    return total_loss / output[0].size, gradient / output.size


def summed_cross_entropy(
    logits: np.ndarray, label: np.ndarray
) -> tuple[float, np.ndarray]:
    log_probs = log_softmax(logits)
    one_hot = np.eye(logits.shape[1])[label]
    return float(-(log_probs * one_hot).sum()), np.exp(log_probs) - one_hot


def mean_cross_entropy(
    logits: np.ndarray, label: np.ndarray
) -> tuple[float, np.ndarray]:
    total_loss, gradient = summed_cross_entropy(logits, label)
    return total_loss, gradient / len(logits)


def supervised_objective(
    network: Network,
    loss_fn: Callable,
    input_fn: Callable[..., np.ndarray] = np.asarray,
) -> Objective:
    """Build an objective whose target is the last column; ``input_fn`` maps the other columns to the network input."""

    def objective(weights, batch, rng):
        output, backward = network.forward(
            input_fn(*batch[:-1]), ForwardContext(weights, rng)
        )
        loss, gradient = loss_fn(output, batch[-1])
        yield loss, backward(gradient)

    return objective


def reconstruction_objective(
    network: Network, input_fn: Callable[..., np.ndarray]
) -> Objective:
    """Build a squared error objective that uses the network input as the target."""

    def objective(weights, batch, rng):
        x = input_fn(*batch)
        yield from supervised_objective(network, summed_squares)(weights, [x, x], rng)

    return objective


def truncated_bptt_objective(
    network: Network, slice_length: int, batch_size: int
) -> Objective:
    """Build an MSE objective over padded sequences that updates once per slice and carries the hidden state forward.

    The batch columns are each sequence's unpadded length, initial hidden state (concatenated in layer order), inputs
    and targets. Gradients are normalized by the size of a full batch, so a slice with few active sequences produces
    a small update.
    """
    layer_indices = [
        layer.index for layer in network.layers if isinstance(layer, Recurrent)
    ]

    def objective(weights, batch, rng):
        lengths, initial_states, inputs, targets = (
            column[np.argsort(-batch[0], kind="stable")] for column in batch
        )
        ctx = ForwardContext(
            weights,
            rng,
            dict(
                zip(
                    layer_indices,
                    np.hsplit(
                        initial_states.astype(weights["w1"].dtype), len(layer_indices)
                    ),
                )
            ),
        )
        for start in range(0, lengths[0], slice_length):
            active_rows, time_slice = (
                np.s_[: (lengths > start).sum()],
                np.s_[start : start + slice_length],
            )
            ctx.state = {
                layer_index: state[active_rows]
                for layer_index, state in ctx.state.items()
            }
            output, backward = network.forward(
                inputs[active_rows, time_slice, None], ctx
            )
            total_loss, gradient = summed_squares(
                output, targets[active_rows, time_slice, None]
            )
            yield total_loss, backward(gradient / (batch_size * slice_length))

    return objective
