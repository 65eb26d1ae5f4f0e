"""Recurrent layers for inputs of shape (batch, time, features)."""

from collections.abc import Callable

import numpy as np


class Recurrent:
    """Apply ``cell`` along the time axis, starting from this layer's state in the forward context, or from zeros.

    A cell takes ``x * w + h * u + b`` and its cell state (``memory``), and returns the new ``h``, the new cell state
    and a backward function. Backpropagation through time is truncated at the start of the batch.
    """

    def __init__(self, index: int, inputs: int, units: int, cell: Callable):
        self.index = index
        self.units = units
        self.cell = cell
        self.w = f"w{index}"
        self.u = f"u{index}"
        self.b = f"b{index}"
        width = 4 * units if cell is lstm_cell else units
        self.shapes = {
            self.w: (inputs, width),
            self.u: (units, width),
            self.b: (width,),
        }

    def __call__(self, x, context):
        w = context.weights[self.w]
        u = context.weights[self.u]
        x_flat = x.swapaxes(0, 1).reshape(-1, len(w))
        x_proj = (x_flat @ w + context.weights[self.b]).reshape(x.shape[1], len(x), -1)
        initial_state = context.state.get(
            self.index, np.zeros((len(x), 2 * self.units), x.dtype)
        )
        hidden, memory, backward_fns = (
            [initial_state[:, : self.units]],
            initial_state[:, self.units :],
            [],
        )
        for x_proj_t in x_proj:
            h, memory, cell_backward = self.cell(x_proj_t + hidden[-1] @ u, memory)
            hidden.append(h)
            backward_fns.append(cell_backward)
        context.state[self.index] = np.hstack([hidden[-1], memory])
        hidden = np.stack(hidden)

        def backward(dy, gradients):
            dz, dh, dmemory = np.empty_like(x_proj), 0, 0
            for t in reversed(range(len(backward_fns))):
                dz[t], dmemory = backward_fns[t](dy[:, t] + dh, dmemory)
                dh = dz[t] @ u.T
            dz = dz.reshape(len(x_flat), -1)
            gradients[self.w], gradients[self.b] = x_flat.T @ dz, dz.sum(axis=0)
            gradients[self.u] = hidden[:-1].reshape(len(x_flat), -1).T @ dz
            return (dz @ w.T).reshape(x.shape[1], len(x), -1).swapaxes(0, 1)

        return hidden[1:].swapaxes(0, 1), backward


class LSTM(Recurrent):
    """An optimized :class:`Recurrent` layer that matches :func:`lstm_cell` using fewer array operations.

    Per-operation overhead dominates for small layers. Each gate is stored contiguously, and backward-pass factors
    that do not depend on the upstream gradient are precomputed for all timesteps at once.
    """

    def __init__(self, index: int, inputs: int, units: int):
        super().__init__(index, inputs, units, lstm_cell)

    def __call__(self, x, context):
        (batch_size, seq_len, _), units, w, u = (
            x.shape,
            self.units,
            context.weights[self.w],
            context.weights[self.u],
        )
        x_flat = x.swapaxes(0, 1).reshape(-1, len(w))
        x_proj = (x_flat @ w + context.weights[self.b]).reshape(seq_len, batch_size, -1)
        initial_state = context.state.get(
            self.index, np.zeros((batch_size, 2 * units), x.dtype)
        )
        hidden, memory, tanh_memory = np.empty(
            (3, seq_len + 1, batch_size, units), x_proj.dtype
        )
        hidden[0], memory[0], tanh_memory = (
            initial_state[:, :units],
            initial_state[:, units:],
            tanh_memory[1:],
        )
        gates = np.empty((seq_len, 4, batch_size, units), x_proj.dtype)
        half = np.array(0.5, x_proj.dtype)
        proj_by_gate = x_proj.reshape(seq_len, batch_size, 4, units).swapaxes(1, 2)
        one = np.ones((), x_proj.dtype)
        for t, (x_proj_t, z) in enumerate(zip(x_proj, gates)):
            x_proj_t += hidden[t] @ u
            z[:] = proj_by_gate[t]
            sigmoid_gates, forget_gate = z[:3], z[1]
            forget_gate += one
            sigmoid_gates *= half
            np.tanh(z, z)
            sigmoid_gates *= half
            sigmoid_gates += half
            new_memory = np.add(forget_gate * memory[t], z[0] * z[3], memory[t + 1])
            np.multiply(z[2], np.tanh(new_memory, tanh_memory[t]), hidden[t + 1])
        context.state[self.index] = np.hstack([hidden[-1], memory[-1]])

        def backward(dy, gradients):
            input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
            gate_operands = np.stack(
                [candidate, memory[:-1], tanh_memory, input_gate], axis=1
            )
            sigmoid_factors = gates.copy()
            derivative_factors = 1 - gates
            tanh_derivative = 1 - tanh_memory * tanh_memory
            sigmoid_factors[:, 3], derivative_factors[:, 3] = (
                1,
                1 - candidate * candidate,
            )
            dz = np.empty_like(x_proj)
            dy = np.ascontiguousarray(dy.swapaxes(0, 1))
            dh = 0
            dmemory = 0
            dz_by_gate = dz.reshape(seq_len, batch_size, 4, units).swapaxes(1, 2)
            for t in reversed(range(seq_len)):
                dh = dy[t] + dh
                dmemory = dmemory + dh * output_gate[t] * tanh_derivative[t]
                dgates = dmemory * gate_operands[t]
                np.multiply(dh, tanh_memory[t], dgates[2])
                dgates *= sigmoid_factors[t]
                dgates *= derivative_factors[t]
                dz_by_gate[t] = dgates
                dh = dz[t] @ u.T
                dmemory = dmemory * forget_gate[t]
            dz = dz.reshape(len(x_flat), -1)
            gradients[self.w], gradients[self.b] = x_flat.T @ dz, dz.sum(axis=0)
            gradients[self.u] = hidden[:-1].reshape(len(x_flat), -1).T @ dz
            return (dz @ w.T).reshape(seq_len, batch_size, -1).swapaxes(0, 1)

        return hidden[1:].swapaxes(0, 1), backward


def relu_cell(z, memory):
    h = np.maximum(z, 0)
    return h, memory, lambda dh, dmemory: (dh * (h > 0), 0)


def lstm_cell(z, memory):
    """Run one LSTM step with a forget-gate bias of 1. Gate order in ``z`` is input, forget, output, candidate."""
    units = memory.shape[1]
    z[:, units : 2 * units] += 1
    gates = 0.5 + 0.5 * np.tanh(0.5 * z[:, : 3 * units])
    candidate = np.tanh(z[:, 3 * units :])
    input_gate = gates[:, :units]
    forget_gate = gates[:, units : 2 * units]
    output_gate = gates[:, 2 * units :]
    new_memory = forget_gate * memory + input_gate * candidate
    tanh_memory = np.tanh(new_memory)

    def backward(dh, dmemory):
        dmemory = dmemory + dh * output_gate * (1 - tanh_memory * tanh_memory)
        dgates = np.concatenate(
            [dmemory * candidate, dmemory * memory, dh * tanh_memory], axis=1
        )
        dcandidate = dmemory * input_gate * (1 - candidate * candidate)
        return (
            np.concatenate([dgates * gates * (1 - gates), dcandidate], axis=1),
            dmemory * forget_gate,
        )

    return output_gate * tanh_memory, new_memory, backward


def run_lstm_stack(
    weights, num_layers: int, x: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run equal-sized LSTM layers 1 to ``num_layers``; return the last layer's ``h`` per timestep and the final state.

    The state concatenates each layer's ``h`` and cell state. Inference only: nothing is cached for a backward pass.
    Layers are pipelined, each one timestep behind the previous layer, so they all advance in one vectorized step.
    """
    (batch_size, seq_len, input_size), units = x.shape, len(weights["u1"])
    # Stack the input and every layer's h into one column per sequence, so one matmul computes all gates.
    kernel = np.zeros((num_layers, 4 * units, input_size + num_layers * units))
    bias = np.zeros((num_layers, 4, units, 1))
    for layer in range(num_layers):
        w, u, b = (weights[f"{name}{layer + 1}"] for name in "wub")
        offset = input_size + layer * units
        kernel[layer, :, offset - len(w) : offset + units], bias[layer] = np.vstack(
            [w, u]
        ).T, b.reshape(4, units, 1)
    bias[:, 1] += 1
    stacked = np.zeros((input_size + num_layers * units, batch_size))
    outputs = np.empty((seq_len, units, batch_size))
    hidden = stacked[input_size:].reshape(num_layers, units, batch_size)
    memory = np.empty((num_layers, units, batch_size))
    hidden[:], memory[:] = state.T.reshape(num_layers, 2, units, batch_size).swapaxes(
        0, 1
    )
    for step in range(seq_len + num_layers - 1):
        active = np.s_[max(step - seq_len + 1, 0) : step + 1]
        if step < seq_len:
            stacked[:input_size] = x[:, step].T
        z = (kernel[active].reshape(-1, len(stacked)) @ stacked).reshape(
            -1, 4, units, batch_size
        ) + bias[active]
        z[:, :3] *= 0.5
        np.tanh(z, out=z)
        input_gate, forget_gate, output_gate = (0.5 + 0.5 * z[:, :3]).swapaxes(0, 1)
        memory[active] = forget_gate * memory[active] + input_gate * z[:, 3]
        hidden[active] = output_gate * np.tanh(memory[active])
        if step >= num_layers - 1:
            outputs[step - num_layers + 1] = hidden[-1]
    return (
        outputs.transpose(2, 0, 1),
        np.stack([hidden, memory], axis=1).reshape(-1, batch_size).T,
    )
