import numpy as np
import pytest

from weirwatch.models import arithmetic, presets
from weirwatch.models.arithmetic import Adam, backpropagate
from weirwatch.operators.shards import Shard
from weirwatch.operators.training import Recipe


@pytest.fixture(autouse=True)
def on_any_processor(monkeypatch):
    monkeypatch.setattr(arithmetic, "_has_direct_products", lambda: True, raising=False)


@pytest.mark.parametrize("preset", ["deep_sigmoid", "deep_linear"])
@pytest.mark.parametrize(
    ("dtype", "tolerance"), [("float32", 1e-4), ("float64", 1e-12)]
)
def test_blockwise_training_of_full_batches_matches_generic_backprop(
    monkeypatch, preset, dtype, tolerance
):
    rng = np.random.default_rng(1)
    architecture = presets.build_autoencoder(preset, 64)
    config = Recipe()
    shard = Shard(0, 800, 1, 0, (rng.random((800, 64)) ** 8).astype(dtype))
    state = Adam.fresh_state(architecture.initial_weights(rng))
    reference = Adam(state.astype(dtype), config.rate)
    gradient = np.empty(architecture.n_weights, dtype)
    tensors = architecture.tensors(reference.weights)
    gradient_tensors = architecture.tensors(gradient)
    for batch in config.batches(shard, 0):
        backpropagate(architecture, tensors, shard.rows[batch], gradient_tensors)
        reference.step(gradient)
    fallback_batch_sizes = []

    def backpropagate_spy(architecture, tensors, rows, gradient):
        fallback_batch_sizes.append(len(rows))
        return backpropagate(architecture, tensors, rows, gradient)

    monkeypatch.setattr(arithmetic, "backpropagate", backpropagate_spy)
    trained = config.train(architecture, state, shard, [0])
    np.testing.assert_allclose(trained.state, reference.state, rtol=0, atol=tolerance)
    assert fallback_batch_sizes == [32]
    assert trained.state.dtype == dtype and trained.state.ctypes.data % 64 == 0


def test_dense_chain_rejects_unsupported_architectures():
    autoencoders = [
        presets.build_autoencoder(*args)
        for args in (("deep_linear", 65), ("tiny", 64), ("image", 784))
    ]
    assert not any(
        arithmetic.DenseChain.suits(arch, 256)
        for arch in (*autoencoders, presets.build_multi_kernel_cnn(64, "ab"))
    )
