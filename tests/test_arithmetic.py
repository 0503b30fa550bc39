import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from weirwatch.models import arithmetic, presets
from weirwatch.models.network import Architecture, Bounds, Layer, Model
from weirwatch.operators.inference import apply_in_slices, mean_squared_error
from weirwatch.operators.shards import Shard
from weirwatch.operators.training import Recipe

SMALL_CNN = presets.build_multi_kernel_cnn(9, "abc", filters=2, dense_widths=(5, 4))


@pytest.mark.parametrize(
    ("architecture", "n_weights"),
    [
        (presets.build_autoencoder("deep_sigmoid", 64), 513 * 64 + 74_528),
        (presets.build_autoencoder("deep_linear", 14), 81_710),
        (presets.build_autoencoder("tiny", 64), 17 * 64 + 84),
        (presets.build_autoencoder("image", 784), 209_968),
        (presets.build_multi_kernel_cnn(64, "abcdefghijkl"), 1_170_124),
    ],
)
def test_presets_have_expected_weight_counts(architecture, n_weights):
    assert architecture.n_weights == n_weights


def test_initial_kernels_span_glorot_range_and_biases_are_zero():
    architecture = presets.build_autoencoder("deep_linear", 14)
    for (_, kind), tensor in architecture.tensors(
        architecture.initial_weights(np.random.default_rng(0))
    ).items():
        limit = np.sqrt(6 / sum(tensor.shape)) if kind == "kernel" else 0
        assert 0.99 * limit <= np.abs(tensor).max() <= limit


@pytest.mark.parametrize(
    ("activation", "expected"),
    [("linear", [2, -4]), ("relu", [2, 0]), ("sigmoid", [0.880797, 0.017986])],
)
def test_dense_layer_matches_expected_values(activation, expected):
    architecture = Architecture(
        [Layer("input", (), 2), Layer("dense", (0,), 2, activation)]
    )
    tensors = architecture.tensors(np.array([1, -1, 0.5, -2, 0, 1]))
    assert arithmetic.forward(architecture, tensors, np.array([[1.0, 2.0]]))[1][
        0
    ] == pytest.approx(expected, abs=1e-6)


def test_convolution_matches_expected_values():
    architecture = Architecture(
        [Layer("input", (), 4), Layer("conv1d", (0,), 1, kernel_size=3)]
    )
    tensors = architecture.tensors(np.array([1.0, 0, -1, 0]))
    assert arithmetic.forward(architecture, tensors, np.array([[1.0, 2, 3, 4]]))[
        1
    ].ravel().tolist() == [-2, -2, -2, 3]


@pytest.mark.parametrize(
    "architecture",
    [
        presets.build_autoencoder("tiny", 5),
        Architecture(
            [
                Layer("input", (), 5),
                Layer("dense", (0,), 3, "relu"),
                Layer("dense", (1,), 5),
            ]
        ),
        SMALL_CNN,
        presets.build_multi_kernel_cnn(
            6, "ab", filters=2, branch_widths=(2, 4), merge_width=4, dense_widths=(3,)
        ),
    ],
)
def test_gradient_matches_finite_differences(architecture):
    rng = np.random.default_rng(1)
    weights, rows = rng.normal(0, 0.5, architecture.n_weights), rng.normal(
        size=(7, architecture.n_inputs)
    )
    if architecture.class_names:
        rows = np.column_stack(
            [rows, rng.integers(len(architecture.class_names), size=len(rows))]
        )
    gradient = np.empty_like(weights)
    arithmetic.backpropagate(
        architecture,
        architecture.tensors(weights),
        rows,
        architecture.tensors(gradient),
    )

    def loss(params):
        return arithmetic.summed_loss(architecture, params, rows) / len(rows)

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert np.abs(gradient).max() > 1e-3
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-7)


def test_first_adam_step_matches_expected_value():
    optimizer = arithmetic.Adam(
        arithmetic.Adam.fresh_state(np.array([0.5])), rate=0.001
    )
    optimizer.step(np.array([-4.0]))
    assert optimizer.weights[0] == pytest.approx(0.501, abs=1e-8)


@given(st.lists(st.floats(-1e30, 1e30), min_size=9, max_size=9))
@settings(deadline=None, database=None)
def test_class_probabilities_sum_to_one_for_any_input(row):
    tensors = SMALL_CNN.tensors(SMALL_CNN.initial_weights(np.random.default_rng(2)))
    assert arithmetic.forward(SMALL_CNN, tensors, np.array([row]))[
        SMALL_CNN.output
    ].sum() == pytest.approx(1)


@pytest.mark.parametrize(
    ("preset", "width"),
    [("deep_sigmoid", 64), ("deep_linear", 14), ("tiny", 64), ("image", 784)],
)
def test_row_error_is_independent_of_batch_position(preset, width):
    rng = np.random.default_rng(3)
    architecture = presets.build_autoencoder(preset, width)
    weights = architecture.initial_weights(rng)
    row = rng.random((1, width))
    errors = [
        apply_in_slices(
            mean_squared_error, architecture, weights, row.repeat(n, axis=0)
        )
        for n in (1, 7, 500)
    ]
    assert len(set(np.concatenate(errors))) == 1


@given(st.integers(1, 60), st.integers(1, 4), st.integers(1, 9), st.integers(1, 12))
@settings(deadline=None, database=None)
def test_batches_are_independent_of_sharding_and_cover_all_rows_each_epoch(
    n_rows, epoch, batch_size, n_units
):
    config = Recipe(batch_size=batch_size, window_batches=2)
    rows = np.arange(n_rows)

    def get_batches(offset, size):
        shard = Shard("a", n_rows, 1, 0, rows[offset : offset + size], offset)
        return [shard.rows[batch].tolist() for batch in config.batches(shard, epoch)]

    unsharded = get_batches(0, n_rows)
    shard_size = n_units * config.order.unit
    assert unsharded == [
        batch
        for offset in range(0, n_rows, shard_size)
        for batch in get_batches(offset, shard_size)
    ]
    assert (np.sort(np.concatenate(unsharded)) == rows).all()


def test_model_rejects_mismatched_sizes_and_non_finite_weights():
    architecture = presets.logistic(2)
    bounds = Bounds.uniform("ab")
    with pytest.raises(ValueError, match="3 features"):
        Model("m", architecture, Bounds.uniform("abc"), np.zeros(3))
    with pytest.raises(ValueError, match="layers need 3"):
        Model("m", architecture, bounds, np.zeros(4))
    with pytest.raises(ValueError, match="not finite"):
        Model("m", architecture, bounds, np.array([0, np.nan, 0]))


@pytest.mark.parametrize(("width", "n_positions"), [(5, 1), (6, 9), (7, 3), (7, 64)])
def test_tiled_convolution_matches_direct_convolution(width, n_positions):
    rng = np.random.default_rng(width)
    x = rng.normal(size=(11, n_positions, 12))
    kernel = rng.normal(size=(width, 12, 4))
    x[-1] = x[0]
    padded = np.pad(x, ((0, 0), ((width - 1) // 2, width // 2), (0, 0)))
    expected = sum(
        padded[:, shift : shift + n_positions] @ tap for shift, tap in enumerate(kernel)
    )
    actual = arithmetic._convolve_in_tiles(x, kernel)
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-11)
    assert (actual[-1] == actual[0]).all() and (
        arithmetic._convolve(x, kernel) == actual
    ).all()


@pytest.mark.parametrize("branch_widths", [(1, 3, 5), (2, 4), (3,)])
def test_inference_convolves_in_small_batches_with_fused_branches(
    monkeypatch, branch_widths
):
    rng = np.random.default_rng(6)
    batch_sizes = []
    original_convolve = arithmetic._convolve
    architecture = presets.build_multi_kernel_cnn(
        9, "abc", filters=2, branch_widths=branch_widths, dense_widths=(5,)
    )
    tensors = architecture.tensors(rng.normal(0, 0.5, architecture.n_weights))
    x = rng.normal(size=(19, 9))
    expected = arithmetic.forward(architecture, tensors, x)[architecture.output]

    def convolve_spy(rows, *args):
        batch_sizes.append(len(rows))
        return original_convolve(rows, *args)

    monkeypatch.setattr(arithmetic, "_convolve", convolve_spy)
    np.testing.assert_allclose(
        arithmetic.final_output(architecture, tensors, x), expected, rtol=0, atol=1e-12
    )
    assert batch_sizes == [8, 8, 8, 8, 3, 3]


def test_training_step_peak_memory_is_close_to_activation_size():
    rng = np.random.default_rng(7)
    architecture = presets.build_autoencoder("deep_sigmoid", 64)
    weights = architecture.initial_weights(rng)
    rows = rng.random((256, 64))
    tensors = architecture.tensors(weights)
    gradient = architecture.tensors(np.empty_like(weights))
    tracemalloc.start()
    try:
        arithmetic.backpropagate(architecture, tensors, rows, gradient)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 1.4 * len(rows) * rows.itemsize * sum(
        layer.units for layer in architecture.layers[1:]
    )
