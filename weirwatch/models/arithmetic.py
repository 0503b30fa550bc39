"""Forward pass, losses and backpropagation for one batch of rows, plus the Adam optimiser.

A training row holds the scaled inputs. For a classifier, they are followed by the row's class index.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import cache, partial

import numpy as np

from weirwatch.models.network import Architecture

Tensors = dict[tuple[int, str], np.ndarray]

# Adam's decay rates and its guard against division by zero (Kingma and Ba, 2015).
BETA_1 = 0.9
BETA_2 = 0.999
EPSILON = 1e-7

_LOSS_BATCH_ROWS = 1024
# Small enough for a chunk's weights and moments to stay in the CPU cache throughout an update.
_UPDATE_CHUNK_SIZE = 1 << 15
# Tiled convolution: output positions per tile, interpolation points, and rows per cache-sized chunk.
_TILE = 4
_POINTS = (0, 1, -1, 2, -2, 0.5, -0.5, 1.5, -2 / 3)
_TILED_ROWS = 8
# Up to this many multiplications, OpenBLAS with AVX-512 reads both operands in place instead of packing them first.
_DIRECT_MATMUL_LIMIT = 10**6
_BLOCK_ROWS, _BLOCK_COLUMNS = 32, 64
# Number of floats in a cache line.
_STRIP_SIZE = 16


def sigmoid(z: np.ndarray) -> np.ndarray:
    """Apply the logistic function. The exponential overflows for very negative inputs, which correctly yields 0."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-z))


def _sigmoid_in_place(z: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        np.exp(np.negative(z, out=z), out=z)
    z += 1
    return np.divide(1, z, out=z)


def _softmax(z: np.ndarray) -> np.ndarray:
    exp_z = np.exp(z - z.max(axis=1, keepdims=True))
    return exp_z / exp_z.sum(axis=1, keepdims=True)


def _relu(z: np.ndarray) -> np.ndarray:
    # NumPy vectorises the comparison with a row of zeros, but not with a scalar.
    return np.maximum(z, np.zeros(z.shape[1:], z.dtype), out=z)


_ACTIVATIONS = {
    "linear": lambda z: z,
    "relu": _relu,
    "sigmoid": _sigmoid_in_place,
    "softmax": _softmax,
}


def _im2col(x: np.ndarray, width: int, pad_left: int) -> np.ndarray:
    """Unfold ``x`` into one flattened, zero-padded window of ``width`` positions per input row and position."""
    n_rows, n_positions, n_channels = x.shape
    padded = np.zeros((n_rows, n_positions + width - 1, n_channels), x.dtype)
    padded[:, pad_left : pad_left + n_positions] = x
    windows = np.lib.stride_tricks.sliding_window_view(
        padded, (width, n_channels), axis=(1, 2)
    )
    return windows.reshape(n_rows * n_positions, width * n_channels)


def _should_use_tiling(kernel: np.ndarray) -> bool:
    width, n_channels, n_filters = kernel.shape
    return n_channels > n_filters and _TILE < width <= len(_POINTS) + 2 - _TILE


def _convolve(
    x: np.ndarray, kernel: np.ndarray, taps: np.ndarray | None = None
) -> np.ndarray:
    """Compute a zero-padded cross-correlation, shifting the side with fewer channels to reduce memory traffic."""
    n_rows, n_positions, n_channels = x.shape
    width, _, n_filters = kernel.shape
    pad_left = (width - 1) // 2
    if n_channels <= n_filters:
        return (_im2col(x, width, pad_left) @ kernel.reshape(-1, n_filters)).reshape(
            n_rows, n_positions, n_filters
        )
    if x.dtype == np.float64 and _should_use_tiling(kernel):
        return _convolve_in_tiles(x, kernel, taps)
    total = np.zeros((n_rows, n_positions + width - 1, n_filters), x.dtype)
    for shift, tap in enumerate(kernel[::-1]):
        total[:, shift : shift + n_positions] += x @ tap
    return total[:, width - 1 - pad_left : width - 1 - pad_left + n_positions]


@cache
def _tile_transforms(width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Toom-Cook input, kernel and output transforms. The last interpolation point is infinity."""
    size = _TILE + width - 1
    inputs, kernel, outputs = (
        np.vstack([np.vander(_POINTS[: size - 1], n, increasing=True), np.eye(n)[-1]])
        for n in (size, width, _TILE)
    )
    return np.linalg.inv(inputs.T), kernel, outputs.T.copy()


def _transform_kernel(kernel: np.ndarray) -> np.ndarray:
    return np.tensordot(_tile_transforms(len(kernel))[1], kernel, 1)


def _convolve_in_tiles(
    x: np.ndarray, kernel: np.ndarray, taps: np.ndarray | None = None
) -> np.ndarray:
    """Compute ``_convolve`` using Winograd minimal filtering (Lavin and Gray, 2016).

    Four outputs of a seven-tap kernel take 10 multiplications instead of 28. This loses about two digits of precision,
    so it is only suitable for float64. Pass the transformed kernel as ``taps`` if it has been precomputed.
    """
    n_rows, n_positions, n_channels = x.shape
    width, _, n_filters = kernel.shape
    pad_left = (width - 1) // 2
    n_tiles = -(-n_positions // _TILE)
    input_transform, _, output_transform = _tile_transforms(width)
    taps = _transform_kernel(kernel) if taps is None else taps
    size = len(input_transform)
    padded = np.empty((_TILED_ROWS, n_tiles * _TILE + width - 1, n_channels))
    padded[:, :pad_left] = padded[:, pad_left + n_positions :] = padded[n_rows:] = 0
    tiles = np.lib.stride_tricks.sliding_window_view(padded, size, axis=1)[
        :, ::_TILE
    ].swapaxes(2, 3)
    result = np.empty(
        (-(-n_rows // _TILED_ROWS), _TILED_ROWS * n_tiles, _TILE, n_filters)
    )
    for start, out in zip(range(0, n_rows, _TILED_ROWS), result, strict=True):
        rows = x[start : start + _TILED_ROWS]
        padded[: len(rows), pad_left : pad_left + n_positions] = rows
        products = (input_transform @ tiles).reshape(-1, size, n_channels).swapaxes(
            0, 1
        ) @ taps
        np.matmul(output_transform, products.swapaxes(0, 1), out=out)
    return result.reshape(-1, n_tiles * _TILE, n_filters)[:n_rows, :n_positions]


def forward(
    architecture: Architecture,
    tensors: Tensors,
    x: np.ndarray,
    first: int = 0,
    last: int | None = None,
) -> dict[int, np.ndarray]:
    """Return the output of every layer up to ``last``, given the output ``x`` of layer ``first``."""
    outputs = {first: x}
    for index in range(first + 1, (architecture.output if last is None else last) + 1):
        layer = architecture.layers[index]
        layer_input = outputs[layer.inputs[0]]
        if layer.op == "dense":
            z = layer_input @ tensors[index, "kernel"]
            z += tensors[index, "bias"]
        elif layer.op == "conv1d":
            z = _convolve(
                np.atleast_3d(layer_input),
                tensors[index, "kernel"],
                tensors.get((index, "taps")),
            )
            z += tensors[index, "bias"]
        elif layer.op == "concat":
            z = np.concatenate(
                [outputs[input_index] for input_index in layer.inputs], axis=-1
            )
        elif layer.op == "flatten":
            z = layer_input.reshape(len(layer_input), -1)
        else:
            raise ValueError(f"layer {index} has the unknown operation {layer.op!r}")
        outputs[index] = _ACTIVATIONS[layer.activation](z)
    return outputs


def _fuse_parallel_convolutions(
    architecture: Architecture, tensors: Tensors
) -> tuple[int, Callable[[np.ndarray], np.ndarray]]:
    """Fuse parallel convolutions of the input, returning the concat layer's index and a function for its output.

    If the network does not start with fusable branches, return the input layer's index and the identity function.
    """
    layers = architecture.layers
    concat_index = next(
        (index for index, layer in enumerate(layers) if layer.op == "concat"), 0
    )
    branches = tuple(range(1, concat_index))
    activation = layers[1].activation
    branches_match = {
        (layer.op, layer.inputs, layer.activation) for layer in layers[1:concat_index]
    } == {("conv1d", (0,), activation)}
    if (
        not branches_match
        or layers[concat_index].inputs != branches
        or _has_skip_connection(architecture, concat_index)
    ):
        return 0, lambda x: x
    kernels = [tensors[index, "kernel"] for index in branches]
    radius = max(map(len, kernels)) // 2
    pad_widths = [
        ((radius - (len(kernel) - 1) // 2, radius - len(kernel) // 2), (0, 0), (0, 0))
        for kernel in kernels
    ]
    fused_kernel = np.concatenate(list(map(np.pad, kernels, pad_widths)), axis=-1)
    fused_bias = np.concatenate([tensors[index, "bias"] for index in branches])

    def convolve(x: np.ndarray) -> np.ndarray:
        z = _convolve(np.atleast_3d(x), fused_kernel)
        z += fused_bias
        return _ACTIVATIONS[activation](z)

    return concat_index, convolve


def _has_skip_connection(architecture: Architecture, number: int) -> bool:
    return any(
        min(layer.inputs) < number for layer in architecture.layers[number + 1 :]
    )


def final_output(
    architecture: Architecture, tensors: Tensors, x: np.ndarray
) -> np.ndarray:
    """Return only the last layer's output.

    Convolutions have large activations, while dense layers have large kernels. Layers up to the flatten layer therefore
    run on cache-sized chunks of rows, and the remaining layers run on the whole batch.
    """
    layers = architecture.layers
    flatten_index = next(
        (index for index, layer in enumerate(layers) if layer.op == "flatten"), 0
    )
    if not flatten_index or _has_skip_connection(architecture, flatten_index):
        return forward(architecture, tensors, x)[architecture.output]
    kernels = {
        index: tensors[index, "kernel"]
        for index in range(flatten_index)
        if layers[index].op == "conv1d"
    }
    tensors = tensors | {
        (index, "taps"): _transform_kernel(kernel)
        for index, kernel in kernels.items()
        if _should_use_tiling(kernel)
    }
    first, fused_conv = _fuse_parallel_convolutions(architecture, tensors)
    chunks = np.split(x, range(_TILED_ROWS, len(x), _TILED_ROWS))
    flattened = np.concatenate(
        [
            forward(architecture, tensors, fused_conv(rows), first, flatten_index)[
                flatten_index
            ]
            for rows in chunks
        ]
    )
    return forward(architecture, tensors, flattened, first=flatten_index)[
        architecture.output
    ]


def squared_differences(
    architecture: Architecture, tensors: Tensors, x: np.ndarray
) -> np.ndarray:
    """Return the squared reconstruction error for each row and feature."""
    return np.square(forward(architecture, tensors, x)[architecture.output] - x)


def summed_loss(
    architecture: Architecture, weights: np.ndarray, rows: np.ndarray
) -> float:
    """Sum the loss over all rows: cross-entropy for a classifier, mean squared error for an autoencoder."""
    tensors = architecture.tensors(weights.astype(rows.dtype, copy=False))
    total = 0.0
    for start in range(0, len(rows), _LOSS_BATCH_ROWS):
        batch = rows[start : start + _LOSS_BATCH_ROWS]
        output = forward(architecture, tensors, batch[:, : architecture.n_inputs])[
            architecture.output
        ]
        total += _loss_and_gradient(architecture, batch, output)[0] * len(batch)
    return total


def _loss_and_gradient(
    architecture: Architecture, rows: np.ndarray, output: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean loss and its gradient with respect to the output (or the logits, for a softmax)."""
    if not architecture.class_names:
        residual = output - rows
        loss = float(np.vdot(residual, residual)) / residual.size
        residual *= 2 / residual.size
        return loss, residual
    label_indices = np.arange(len(rows)), rows[:, -1].astype(np.intp)
    grad = output.copy()
    grad[label_indices] -= 1
    loss = -np.log(
        np.maximum(output[label_indices], np.finfo(output.dtype).tiny)
    ).mean()
    return float(loss), _flush_to_zero(grad / len(rows))


def _flush_to_zero(values: np.ndarray) -> np.ndarray:
    """Zero negligible values in place before they decay into subnormal numbers, which CPUs process very slowly."""
    values[np.abs(values) < np.finfo(values.dtype).tiny ** 0.55] = 0
    return values


def backpropagate(
    architecture: Architecture, tensors: Tensors, rows: np.ndarray, gradient: Tensors
) -> float:
    """Write the gradient of the batch's mean loss into ``gradient``, and return that loss."""
    outputs = forward(architecture, tensors, rows[:, : architecture.n_inputs])
    loss, grad = _loss_and_gradient(architecture, rows, outputs[architecture.output])
    output_grads = {architecture.output: grad}
    for index in range(architecture.output, 0, -1):
        layer = architecture.layers[index]
        grad = _activation_backward(
            layer.activation, output_grads.pop(index), outputs.pop(index)
        )
        layer_inputs = [outputs[input_index] for input_index in layer.inputs]
        if layer.op == "concat":
            input_grads = np.split(
                grad, np.cumsum([x.shape[-1] for x in layer_inputs])[:-1], axis=-1
            )
        elif layer.op == "flatten":
            input_grads = [grad.reshape(layer_inputs[0].shape)]
        else:
            grad.reshape(-1, layer.units).sum(axis=0, out=gradient[index, "bias"])
            backward_fn = _dense_backward if layer.op == "dense" else _convolve_backward
            kernel = None if layer.inputs == (0,) else tensors[index, "kernel"]
            input_grads = backward_fn(
                layer_inputs[0], grad, gradient[index, "kernel"], kernel
            )
        for input_index, input_grad in zip(layer.inputs, input_grads):
            output_grads[input_index] = (
                output_grads[input_index] + input_grad
                if input_index in output_grads
                else input_grad
            )
    return loss


def _activation_backward(
    activation: str, slope: np.ndarray, output: np.ndarray
) -> np.ndarray:
    """Return the pre-activation gradient, overwriting the upstream gradient ``slope`` to stay within the CPU cache."""
    slope = np.ascontiguousarray(slope)
    if activation == "relu":
        slope *= output > 0
    elif activation == "sigmoid":
        slope *= output
        slope *= np.subtract(1, output, out=output)
        _flush_to_zero(slope)
    return slope


def _dense_backward(
    x: np.ndarray, slope: np.ndarray, out: np.ndarray, kernel: np.ndarray | None
) -> list[np.ndarray]:
    np.matmul(x.T, slope, out=out)
    return [] if kernel is None else [slope @ kernel.T]


def _convolve_backward(
    x: np.ndarray, slope: np.ndarray, out: np.ndarray, kernel: np.ndarray | None
) -> list[np.ndarray]:
    width, n_channels, n_filters = out.shape
    if kernel is None:
        windows = _im2col(np.atleast_3d(x), width, (width - 1) // 2)
        out[...] = (windows.T @ slope.reshape(-1, n_filters)).reshape(out.shape)
        return []
    windows = _im2col(slope, width, width // 2)
    out[::-1] = (
        (x.reshape(-1, n_channels).T @ windows)
        .reshape(n_channels, width, n_filters)
        .swapaxes(0, 1)
    )
    return [
        (windows @ kernel[::-1].swapaxes(1, 2).reshape(-1, n_channels)).reshape(x.shape)
    ]


def allocate_aligned(
    shape: int | tuple[int, ...],
    dtype: np.typing.DTypeLike,
    values: np.ndarray | float = 0,
) -> np.ndarray:
    """Allocate a cache-line-aligned array, so that SIMD loads do not span two cache lines."""
    n_bytes = int(np.prod(shape)) * np.dtype(dtype).itemsize
    buffer = np.empty(n_bytes + 64, np.uint8)
    array = buffer[-buffer.ctypes.data % 64 :][:n_bytes].view(dtype).reshape(shape)
    array[...] = values
    return array


@cache
def _has_direct_products() -> bool:
    config = np.show_config(mode="dicts")
    blas = config.get("Build Dependencies", {}).get("blas", {})
    simd = config.get("SIMD Extensions", {})
    return "openblas" in blas.get("name", "") and not {
        "AVX512_SKX",
        "X86_V4",
    }.isdisjoint(simd.get("found", ()))


def _make_blocked_matmul(
    a: np.ndarray, b: np.ndarray, out: np.ndarray
) -> Callable[[], np.ndarray]:
    """Return a callable that writes ``a @ b`` into ``out``, in blocks small enough to avoid BLAS packing.

    The callable holds views of the arrays, so it uses their contents at call time.
    """
    n_rows = math.gcd(len(a), _BLOCK_ROWS)
    inner_dim = len(b)
    n_columns = math.gcd(b.shape[1], _BLOCK_COLUMNS)
    a_blocks = a.reshape(-1, n_rows, inner_dim)
    b_blocks = b.reshape(inner_dim, -1, 1, n_columns).transpose(1, 2, 0, 3)
    return partial(
        np.matmul,
        a_blocks,
        b_blocks,
        out=out.reshape(len(a_blocks), n_rows, -1, n_columns).transpose(2, 0, 1, 3),
    )


class DenseChain:
    """A fast path of ``backpropagate`` for dense autoencoders, with a fixed batch size and preallocated buffers.

    With a few hundred units, BLAS spends a third of each matmul packing its operands. Small blocks avoid that cost.
    """

    @staticmethod
    def suits(architecture: Architecture, n_rows: int) -> bool:
        layers = architecture.layers
        sizes = [n_rows, *(layer.units for layer in layers)]
        return (
            all(
                size % _STRIP_SIZE == 0
                and 0 < size * _BLOCK_ROWS * _BLOCK_COLUMNS <= _DIRECT_MATMUL_LIMIT
                for size in sizes
            )
            and all(
                (layer.op, layer.inputs) == ("dense", (index,))
                for index, layer in enumerate(layers[1:])
            )
            and all(layer.activation == "relu" for layer in layers[1:-1])
            and layers[-1].activation != "softmax"
            and not architecture.class_names
            and _has_direct_products()
        )

    def __init__(
        self,
        architecture: Architecture,
        tensors: Tensors,
        gradient: Tensors,
        n_rows: int,
    ):
        self.n_rows = n_rows
        self._activation = architecture.layers[-1].activation
        self._tensors, self._gradient = tensors, gradient
        dtype = tensors[1, "kernel"].dtype
        widths = [layer.units for layer in architecture.layers]
        self._outputs = outputs = [
            allocate_aligned((n_rows, width), dtype) for width in widths
        ]
        # Only one layer's output gradient and transposed kernel are needed at a time. Share buffers to stay in cache.
        grad_buffer = allocate_aligned(n_rows * max(widths), dtype)
        kernel_buffer = allocate_aligned(max(map(np.size, tensors.values())), dtype)
        self._slopes = output_grads = [
            grad_buffer[: n_rows * width].reshape(n_rows, width) for width in widths
        ]
        self._zeros, self._ones, self._biases = (
            allocate_aligned(_STRIP_SIZE * max(n_rows, *widths), dtype, x)
            for x in (0, 1, 0)
        )
        self._turned = {}
        self._to_output = {}
        self._to_gradient = {}
        self._to_slope = {}
        for n in range(1, len(widths)):
            kernel = tensors[n, "kernel"]
            self._turned[n] = kernel_buffer[: kernel.size].reshape(kernel.T.shape)
            self._to_output[n] = _make_blocked_matmul(
                outputs[n - 1], kernel, outputs[n]
            )
            self._to_gradient[n] = _make_blocked_matmul(
                outputs[n - 1].T, outputs[n], gradient[n, "kernel"]
            )
            self._to_slope[n] = _make_blocked_matmul(
                outputs[n], self._turned[n], output_grads[n - 1]
            )

    def backpropagate(self, rows: np.ndarray) -> None:
        """Write the gradient of the batch's mean squared error. The backward pass overwrites outputs with gradients."""
        outputs = self._outputs
        output_grads = self._slopes
        last = len(self._outputs) - 1
        # NumPy starts an inner loop for every row it broadcasts over, so view several rows as one to reduce overhead.
        strips = [output.reshape(self.n_rows // _STRIP_SIZE, -1) for output in outputs]
        outputs[0][:] = rows
        for n in range(1, last + 1):
            self._to_output[n]()
            biases = self._biases[: strips[n].shape[1]]
            biases.reshape(_STRIP_SIZE, -1)[:] = self._tensors[n, "bias"]
            strips[n] += biases
            if n < last:
                np.maximum(strips[n], self._zeros[: len(biases)], out=strips[n])
        np.subtract(
            _ACTIVATIONS[self._activation](outputs[last]), rows, out=output_grads[last]
        )
        output_grads[last] *= 2 / rows.size
        outputs[last][:] = _activation_backward(
            self._activation, output_grads[last], outputs[last]
        )
        # With a single row of ones, BLAS would accumulate the gradients in a different order than ``sum`` does.
        ones = self._ones[: 2 * self.n_rows].reshape(2, -1)
        for n in range(last, 0, -1):
            self._gradient[n, "bias"][:] = (ones @ outputs[n])[0]
            self._to_gradient[n]()
            if n > 1:
                self._turned[n][:] = self._tensors[n, "kernel"].T
                self._to_slope[n]()
                # Compute the ReLU derivative without an intermediate boolean mask.
                np.minimum(
                    strips[n - 1],
                    self._ones[: strips[n - 1].shape[1]],
                    out=strips[n - 1],
                )
                np.ceil(outputs[n - 1], out=outputs[n - 1])
                outputs[n - 1] *= output_grads[n - 1]


class Adam:
    """The Adam optimiser. The weights, both moments and the step count are stored in a single ``state`` vector.

    This vector is all that needs to be checkpointed, passed to the next task or averaged across workers.
    """

    def __init__(self, state: np.ndarray, rate: float):
        self.state = state
        self.rate = rate
        self.weights, self._mean, self._square = np.split(state[:-1], 3)

    @staticmethod
    def fresh_state(weights: np.ndarray) -> np.ndarray:
        return np.concatenate([weights, np.zeros(2 * len(weights) + 1, weights.dtype)])

    def step(self, gradient: np.ndarray) -> None:
        """Apply one optimiser step. ``gradient`` is overwritten as scratch space."""
        self.state[-1] += 1
        step_count = float(self.state[-1])
        step_size = (
            self.rate * math.sqrt(1 - BETA_2**step_count) / (1 - BETA_1**step_count)
        )
        for start in range(0, len(gradient), _UPDATE_CHUNK_SIZE):
            chunk = slice(start, start + _UPDATE_CHUNK_SIZE)
            update = gradient[chunk]
            first_moment = self._mean[chunk]
            second_moment = self._square[chunk]
            update *= 1 - BETA_1
            first_moment *= BETA_1
            first_moment += update
            np.square(update, out=update)
            update *= (1 - BETA_2) / (1 - BETA_1) ** 2
            second_moment *= BETA_2
            second_moment += update
            np.sqrt(second_moment, out=update)
            update += EPSILON
            np.divide(first_moment, update, out=update)
            update *= step_size
            self.weights[chunk] -= update
        if int(step_count) % 64 == 0:
            _flush_to_zero(self._mean)

    def run(
        self,
        architecture: Architecture,
        rows: np.ndarray,
        batches: Iterable[np.ndarray],
        max_norm: float | None = None,
    ) -> None:
        """Apply one step per batch of indices into ``rows``, clipping the gradient norm to ``max_norm`` if set."""
        gradient = allocate_aligned(len(self.weights), self.weights.dtype)
        chain = None
        tensors = architecture.tensors(self.weights)
        grad_tensors = architecture.tensors(gradient)
        for batch in batches:
            if (
                chain is None
                and rows.dtype == gradient.dtype
                and DenseChain.suits(architecture, len(batch))
            ):
                chain = DenseChain(architecture, tensors, grad_tensors, len(batch))
            if chain and len(batch) == chain.n_rows:
                chain.backpropagate(rows.take(batch, axis=0))
            else:
                backpropagate(
                    architecture, tensors, rows.take(batch, axis=0), grad_tensors
                )
            if max_norm is not None:
                clip_norm(gradient, max_norm)
            self.step(gradient)


def clip_norm(gradient: np.ndarray, max_norm: float) -> None:
    """Clip a gradient's L2 norm in place. A non-finite gradient has no usable direction and is set to zero.

    Without clipping, one outlier would inflate Adam's second moments and stall training for thousands of steps.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        norm = float(np.linalg.norm(gradient))
        if norm == math.inf:
            norm = float(np.linalg.norm(gradient.astype(np.float64)))
    if not math.isfinite(norm):
        gradient[:] = 0
    elif norm > max_norm:
        gradient *= max_norm / norm
