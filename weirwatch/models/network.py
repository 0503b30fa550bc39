"""Model data structures: a layer graph, input scaling bounds and a flat weight vector."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

# Min-max scaled value for a constant feature, whose lower and upper bounds are equal.
CONSTANT_FEATURE_SCALED_VALUE = 0.5


@dataclass(frozen=True)
class Bounds:
    """Feature names in input order, with the ranges that min-max scaling maps to [0, 1]."""

    features: tuple[str, ...]
    lo: tuple[float, ...]
    hi: tuple[float, ...]

    @classmethod
    def uniform(
        cls, features: Sequence[str], lo: float = 0.0, hi: float = 1.0
    ) -> Bounds:
        """Create bounds with the same range for every feature. The default range leaves values unchanged."""
        return cls(tuple(features), (lo,) * len(features), (hi,) * len(features))

    def scale(self, rows: np.ndarray) -> np.ndarray:
        """Scale a batch of rows. Values outside the bounds are not clipped."""
        span = np.subtract(self.hi, self.lo)
        scaled = (rows - np.array(self.lo)) / np.where(span == 0, 1.0, span)
        scaled[:, span == 0] = CONSTANT_FEATURE_SCALED_VALUE
        return scaled


@dataclass(frozen=True)
class Layer:
    """One node of a layer graph: ``input``, ``dense``, ``conv1d``, ``concat`` or ``flatten``."""

    op: str
    inputs: tuple[int, ...]
    units: int
    activation: str = "linear"
    kernel_size: int = 0
    is_bottleneck: bool = False


@dataclass(frozen=True)
class TensorSlot:
    """The offset and shape of a kernel or bias in the flat weight vector."""

    layer: int
    kind: str
    dims: tuple[int, ...]
    offset: int

    @property
    def size(self) -> int:
        return math.prod(self.dims)


class Architecture:
    """A layer graph and its weight layout. Layer 0 is the input and the last layer is the output."""

    def __init__(self, layers: Sequence[Layer], class_names: Sequence[str] = ()):
        self.layers = tuple(layers)
        self.class_names = tuple(class_names)
        self.n_inputs = self.layers[0].units
        self.output = len(self.layers) - 1
        self.slots: list[TensorSlot] = []
        self.n_weights = 0
        for index, layer in enumerate(self.layers):
            if layer.op in ("dense", "conv1d"):
                for kind, dims in (
                    ("kernel", self._kernel_dims(layer)),
                    ("bias", (layer.units,)),
                ):
                    self.slots.append(TensorSlot(index, kind, dims, self.n_weights))
                    self.n_weights += math.prod(dims)

    def _kernel_dims(self, layer: Layer) -> tuple[int, ...]:
        source = self.layers[layer.inputs[0]]
        if layer.op == "dense":
            return (source.units, layer.units)
        channels = 1 if source.op == "input" else source.units
        return (layer.kernel_size, channels, layer.units)

    @property
    def tensor_sizes(self) -> list[int]:
        return [slot.size for slot in self.slots]

    @property
    def bottleneck(self) -> int:
        """The index of the layer that outputs the latent representation."""
        for index, layer in enumerate(self.layers):
            if layer.is_bottleneck:
                return index
        raise ValueError(
            "the model has no bottleneck layer, so it cannot encode or decode"
        )

    def tensors(self, weights: np.ndarray) -> dict[tuple[int, str], np.ndarray]:
        """Return reshaped views into a flat weight vector, keyed by ``(layer, kind)``."""
        return {
            (slot.layer, slot.kind): weights[
                slot.offset : slot.offset + slot.size
            ].reshape(slot.dims)
            for slot in self.slots
        }

    def initial_weights(self, rng: np.random.Generator) -> np.ndarray:
        """Return a weight vector with zero biases and Glorot uniform kernels (Glorot and Bengio, 2010)."""
        weights = np.zeros(self.n_weights)
        for (_, kind), tensor in self.tensors(weights).items():
            if kind == "kernel":
                *receptive_field, fan_in, fan_out = tensor.shape
                limit = math.sqrt(6 / (math.prod(receptive_field) * (fan_in + fan_out)))
                tensor[...] = rng.uniform(-limit, limit, tensor.shape)
        return weights


@dataclass(frozen=True, eq=False)
class Model:
    """A network that is ready for scoring. It takes unscaled features and min-max scales them using its bounds.

    An anomaly detector may also store a learnt error ``threshold``.
    """

    name: str
    architecture: Architecture
    bounds: Bounds
    weights: np.ndarray
    threshold: float | None = None

    def __post_init__(self) -> None:
        n_inputs = self.architecture.n_inputs
        n_weights = self.architecture.n_weights
        if len(self.features) != n_inputs:
            raise ValueError(
                f"model {self.name} names {len(self.features)} features for {n_inputs} inputs"
            )
        if self.weights.shape != (n_weights,):
            raise ValueError(
                f"model {self.name} has {self.weights.size} weights, but its layers need {n_weights}"
            )
        if not np.isfinite(self.weights).all():
            raise ValueError(f"model {self.name} has weights that are not finite")

    @classmethod
    def fresh(
        cls, name: str, architecture: Architecture, bounds: Bounds, seed: int = 42
    ) -> Model:
        """Create an untrained model with randomly initialised weights."""
        return cls(
            name,
            architecture,
            bounds,
            architecture.initial_weights(np.random.default_rng(seed)),
        )

    @property
    def features(self) -> tuple[str, ...]:
        return self.bounds.features

    def with_weights(self, weights: Sequence[float] | np.ndarray) -> Model:
        """Return a copy with new weights. The threshold is cleared because it was learnt for the old weights."""
        return replace(
            self, weights=np.array(weights, dtype=np.float64), threshold=None
        )
