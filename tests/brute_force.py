"""Naive single-machine reference implementations of the jobs. They share no code with the library."""

from __future__ import annotations

import hashlib
import math
import re
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq

_NUMBER = re.compile(
    r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan", re.IGNORECASE | re.ASCII
)


def number(cell: str | None) -> float:
    """Parse a cell as a float, returning NaN if it is not numeric."""
    text = (cell or "").strip(" \t\r\n\f\v")
    return float(text) if _NUMBER.fullmatch(text) else math.nan


def clean(values: np.ndarray) -> np.ndarray:
    return np.nan_to_num(values, nan=0.0, posinf=1e10, neginf=-1e10)


def scale(
    x: np.ndarray, lo: np.ndarray | None = None, hi: np.ndarray | None = None
) -> np.ndarray:
    lo, hi = (x.min(axis=0), x.max(axis=0)) if lo is None else (lo, hi)
    return np.column_stack(
        [
            (v - a) / (b - a) if a != b else np.full(len(v), 0.5)
            for v, a, b in zip(x.T, lo, hi)
        ]
    )


def is_held_out(ids: np.ndarray) -> np.ndarray:
    return np.array(
        [
            int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % 5 == 0
            for key in ids
        ]
    )


class Flows(NamedTuple):
    ids: np.ndarray
    sensors: np.ndarray
    x: np.ndarray
    labels: np.ndarray

    @property
    def benign(self) -> np.ndarray:
        return self.labels == "BENIGN"

    @property
    def held_out(self) -> np.ndarray:
        return is_held_out(self.ids)


def flows(data_dir: str) -> Flows:
    """Load and clean the flows, sorted by id."""
    table = pq.read_table(f"{data_dir}/flows.parquet").sort_by("flow_id")
    x = np.array(
        [
            [number(cell) for cell in column.to_pylist()]
            for column in table.columns[4:-1]
        ]
    ).T
    labels = np.array(
        [(label or "").strip(" ") for label in table["label"].to_pylist()], dtype=object
    )
    return Flows(
        table["flow_id"].to_numpy(), table["sensor_id"].to_numpy(), clean(x), labels
    )


def exams(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Load each exam's clinic id (-1 if null) and its fourteen numeric values."""
    table = pq.read_table(f"{data_dir}/heart_exams.parquet")
    values = np.array(
        [[number(cell) for cell in column.to_pylist()] for column in table.columns[2:]]
    ).T
    return table["clinic_id"].fill_null(-1).to_numpy(), values


def load_valid_exams(
    data_dir: str, held_out: bool | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    clinics, values = exams(data_dir)
    mask = np.isfinite(values).all(axis=1) & np.isin(values[:, -1], (0, 1))
    if held_out is not None:
        mask &= (
            is_held_out(
                pq.read_table(f"{data_dir}/heart_exams.parquet")["exam_id"].to_numpy()
            )
            == held_out
        )
    return clinics[mask], values[mask, :-1], values[mask, -1]


def load_stored_tensors(data_dir: str, name: str) -> list[np.ndarray]:
    table = pq.read_table(
        f"{data_dir}/model_tensors.parquet", filters=[("model_name", "=", name)]
    ).sort_by("tensor_no")
    return [
        np.float64(w.values).reshape(dims.as_py())
        for w, dims in zip(table["weights"], table["dims"])
    ]


def scale_with_stored_bounds(data_dir: str, name: str, x: np.ndarray) -> np.ndarray:
    table = pq.read_table(
        f"{data_dir}/model_inputs.parquet", filters=[("model_name", "=", name)]
    ).sort_by("pos")
    return scale(x, table["lo"].to_numpy(), table["hi"].to_numpy())


def sigmoid(z: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -z))


def compute_activations(
    tensors: list[np.ndarray], x: np.ndarray, squash: bool
) -> list[np.ndarray]:
    """Return a dense network's input and each layer's output. If ``squash``, apply a sigmoid to the last layer."""
    outputs = [x]
    for kernel, bias in zip(tensors[:-2:2], tensors[1:-2:2]):
        outputs.append(np.maximum(outputs[-1] @ kernel + bias, 0))
    z = outputs[-1] @ tensors[-2] + tensors[-1]
    return [*outputs, sigmoid(z) if squash else z]


def mse(tensors: list[np.ndarray], x: np.ndarray, squash: bool = True) -> float:
    return float(((compute_activations(tensors, x, squash)[-1] - x) ** 2).mean())


def reshape_tensors(flat_tensors: list[list[float]]) -> list[np.ndarray]:
    """Restore flattened kernels and biases to their original shapes."""
    pairs = zip(flat_tensors[::2], flat_tensors[1::2])
    return [
        tensor
        for kernel, bias in pairs
        for tensor in (np.reshape(kernel, (-1, len(bias))), np.array(bias))
    ]


def train_with_adam(
    tensors: list[np.ndarray], batches: list[np.ndarray], squash: bool = True
) -> list[list[np.ndarray]]:
    """Train an autoencoder with Adam and return its tensors before training and after each batch."""
    history, m, v = [tensors], [0.0] * len(tensors), [0.0] * len(tensors)
    for t, x in enumerate(batches, 1):
        tensors, outputs = history[-1], compute_activations(history[-1], x, squash)
        delta = (
            2
            * (outputs[-1] - x)
            / x.size
            * (outputs[-1] * (1 - outputs[-1]) if squash else 1)
        )
        gradients = []
        for layer in reversed(range(len(tensors) // 2)):
            gradients = [outputs[layer].T @ delta, delta.sum(axis=0), *gradients]
            delta = (delta @ tensors[2 * layer].T) * (outputs[layer] > 0)
        m = [0.9 * prev + 0.1 * g for prev, g in zip(m, gradients)]
        v = [0.999 * prev + 0.001 * g * g for prev, g in zip(v, gradients)]
        step_size = 0.001 * math.sqrt(1 - 0.999**t) / (1 - 0.9**t)
        history.append(
            [w - step_size * a / (np.sqrt(b) + 1e-7) for w, a, b in zip(tensors, m, v)]
        )
    return history


def split_into_batches(x: np.ndarray, size: int) -> list[np.ndarray]:
    return [x[start : start + size] for start in range(0, len(x), size)]


def predict_cnn(tensors: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    """Return class probabilities from the CNN with three parallel convolution branches."""

    def convolve(
        signal: np.ndarray, kernel: np.ndarray, bias: np.ndarray
    ) -> np.ndarray:
        result = np.zeros((*signal.shape[:2], len(bias))) + bias
        for position in range(signal.shape[1]):
            for k in range(len(kernel)):
                source = position + k - (len(kernel) - 1) // 2
                if 0 <= source < signal.shape[1]:
                    result[:, position] += signal[:, source] @ kernel[k]
        return np.maximum(result, 0)

    branches = [convolve(x[:, :, None], tensors[i], tensors[i + 1]) for i in (0, 2, 4)]
    flat = convolve(np.concatenate(branches, axis=2), tensors[6], tensors[7]).reshape(
        len(x), -1
    )
    logits = compute_activations(tensors[8:], flat, squash=False)[-1]
    return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))


def log_loss(log_odds: np.ndarray, y: np.ndarray) -> float:
    return float((np.logaddexp(0, log_odds) - y * log_odds).mean())


def fit_logistic_regression(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the intercept and coefficients, fitted by iteratively reweighted least squares with backtracking."""
    mean = x.mean(axis=0)
    std = np.where(np.ptp(x, axis=0) == 0, np.inf, x.std(axis=0))
    design = np.column_stack([np.ones(len(x)), (x - mean) / std])
    w = np.zeros(design.shape[1])
    for _ in range(60):
        p = sigmoid(design @ w)
        step = (
            np.linalg.pinv(design.T * (p * (1 - p)) @ design, 1e-14)
            @ design.T
            @ (p - y)
        )
        w = min(
            (w - step / 2**halvings for halvings in range(8)),
            key=lambda trial: log_loss(design @ trial, y),
        )
    return w[0] - (w[1:] / std) @ mean, w[1:] / std
