"""Preset architectures. The input width is set by the number of features."""

from __future__ import annotations

from collections.abc import Sequence

from weirwatch.models.network import Architecture, Layer

# Encoder widths, ending with the bottleneck, and the output activation. The decoder mirrors the encoder.
AUTOENCODER_PRESETS = {
    "deep_sigmoid": ((256, 128, 32), "sigmoid"),
    "deep_linear": ((256, 128, 32), "linear"),
    "tiny": ((8, 4), "sigmoid"),
    "image": ((128, 32), "sigmoid"),
}


def build_autoencoder(preset: str, n_inputs: int) -> Architecture:
    """Build an autoencoder from ``AUTOENCODER_PRESETS``, with ReLU on every hidden layer."""
    encoder_widths, output_activation = AUTOENCODER_PRESETS[preset]
    layers = [Layer("input", (), n_inputs)]
    for input_index, units in enumerate(
        [*encoder_widths, *reversed(encoder_widths[:-1])]
    ):
        layers.append(
            Layer(
                "dense",
                (input_index,),
                units,
                "relu",
                is_bottleneck=input_index == len(encoder_widths) - 1,
            )
        )
    layers.append(Layer("dense", (len(layers) - 1,), n_inputs, output_activation))
    return Architecture(layers)


def build_multi_kernel_cnn(
    n_inputs: int,
    class_names: Sequence[str],
    filters: int = 64,
    branch_widths: Sequence[int] = (1, 3, 5),
    merge_width: int = 7,
    dense_widths: Sequence[int] = (256, 128),
) -> Architecture:
    """Build a 1D CNN classifier that treats the features as a sequence.

    Parallel convolutions with different kernel widths are concatenated along the channel axis, followed by another
    convolution, dense layers and a softmax over the classes.
    """
    layers = [Layer("input", (), n_inputs)]
    layers += [Layer("conv1d", (0,), filters, "relu", width) for width in branch_widths]
    layers.append(
        Layer("concat", tuple(range(1, len(layers))), filters * len(branch_widths))
    )
    layers.append(Layer("conv1d", (len(layers) - 1,), filters, "relu", merge_width))
    layers.append(Layer("flatten", (len(layers) - 1,), n_inputs * filters))
    for units in dense_widths:
        layers.append(Layer("dense", (len(layers) - 1,), units, "relu"))
    layers.append(Layer("dense", (len(layers) - 1,), len(class_names), "softmax"))
    return Architecture(layers, class_names)


def logistic(n_inputs: int) -> Architecture:
    """Build logistic regression as a single sigmoid unit, so that it can be stored like any other model."""
    return Architecture(
        [Layer("input", (), n_inputs), Layer("dense", (0,), 1, "sigmoid")]
    )
