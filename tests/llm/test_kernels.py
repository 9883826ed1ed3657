import numpy as np
import pytest

from holdfast.llm.kernels import scatter_add, matmul_log_softmax, sigmoid
from holdfast.llm.protobuf import encode_message


def normal(*shape: int) -> np.ndarray:
    return np.random.default_rng(shape).normal(size=shape).astype(np.float32)


@pytest.mark.parametrize(
    "scale", [1, 1_000], ids=["usual logits", "logits whose exponentials overflow"]
)
def test_log_softmax_matches_reference(scale):
    left, right = scale * normal(50, 7), normal(7, 33)
    logits = left.astype(np.float64) @ right
    expected = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    assert matmul_log_softmax(left, right) == pytest.approx(expected, abs=1e-5 * scale)


def test_sigmoid_matches_reference_for_extreme_inputs():
    values = np.linspace(-200, 200, 4_000, dtype=np.float32).reshape(10, 20, 20)
    assert sigmoid(values) == pytest.approx(
        1 / (1 + np.exp(-values.astype(np.float64))), abs=1e-6
    )


def test_scatter_add_accumulates_duplicate_indices_without_mutating_input():
    table = normal(4, 3)
    indices = np.array([[0, 2], [2, 2], [3, 0]], np.uint16).T
    updates = normal(2, 3, 3)
    expected = table.copy()
    np.add.at(expected, indices, updates)
    assert scatter_add(table, indices, updates) == pytest.approx(expected, abs=1e-6)
    assert (table == normal(4, 3)).all()


def test_encodes_each_field_type_in_protobuf_wire_format():
    assert encode_message({1: 150, 2: "hi", 3: 1.0, 20: False}) == bytes.fromhex(
        "089601 12026869 1d0000803f a00100"
    )
