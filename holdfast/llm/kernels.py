"""ONNX Runtime float32 kernels for neural network operations that are slow in NumPy.

NumPy does not vectorize exponentials on ARM, or scatter operations on any platform. Each kernel
is a graph of one or two standard operators that has no weights and runs on the calling task's thread.
"""

from functools import cache

import numpy as np
import onnxruntime

from holdfast.llm.protobuf import encode_field

# ONNX format versions and type codes.
IR_VERSION = 8
OPSET_VERSION = 18
STRING_ATTRIBUTE = 3
ELEMENT_TYPES = {"float32": 1, "int64": 7}


def matmul_log_softmax(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise log-softmax of ``left @ right``. Numerically stable for large values."""
    return _matmul_log_softmax_session().run(None, {"left": left, "right": right})[0]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return _sigmoid_session().run(None, {"values": values})[0]


def scatter_add(
    table: np.ndarray, indices: np.ndarray, updates: np.ndarray
) -> np.ndarray:
    """Return a copy of ``table`` with ``updates`` added to the rows at ``indices``. Duplicate indices accumulate."""
    indices = np.asarray(indices, np.int64).reshape(-1, 1)
    updates = updates.reshape(-1, table.shape[1])
    return _scatter_add_session().run(
        None, {"table": table, "rows": indices, "vectors": updates}
    )[0]


@cache
def _matmul_log_softmax_session() -> onnxruntime.InferenceSession:
    nodes = _make_node("MatMul", ["left", "right"], "logits") + _make_node(
        "LogSoftmax", ["logits"], "result"
    )
    return _create_session(nodes, left="float32", right="float32")


@cache
def _sigmoid_session() -> onnxruntime.InferenceSession:
    return _create_session(
        _make_node("Sigmoid", ["values"], "result"), values="float32"
    )


@cache
def _scatter_add_session() -> onnxruntime.InferenceSession:
    node = _make_node(
        "ScatterND", ["table", "rows", "vectors"], "result", reduction="add"
    )
    return _create_session(node, table="float32", rows="int64", vectors="float32")


def _make_node(
    op_type: str, inputs: list[str], output: str, **attributes: str
) -> bytes:
    io_fields = b"".join(encode_field(1, name) for name in inputs) + encode_field(
        2, output
    )
    encoded_attrs = (
        encode_field(1, name)
        + encode_field(4, value)
        + encode_field(20, STRING_ATTRIBUTE)
        for name, value in attributes.items()
    )
    return encode_field(
        1,
        io_fields
        + encode_field(4, op_type)
        + b"".join(encode_field(5, attr) for attr in encoded_attrs),
    )


def _make_tensor_value_info(name: str, dtype: str) -> bytes:
    """Encode an ONNX ``ValueInfoProto`` for a tensor of unspecified shape."""
    return encode_field(1, name) + encode_field(
        2, encode_field(1, encode_field(1, ELEMENT_TYPES[dtype]))
    )


def _create_session(nodes: bytes, **inputs: str) -> onnxruntime.InferenceSession:
    graph_inputs = b"".join(
        encode_field(11, _make_tensor_value_info(name, dtype))
        for name, dtype in inputs.items()
    )
    graph = (
        nodes
        + encode_field(2, "kernel")
        + graph_inputs
        + encode_field(12, _make_tensor_value_info("result", "float32"))
    )
    model = (
        encode_field(1, IR_VERSION)
        + encode_field(7, graph)
        + encode_field(8, encode_field(2, OPSET_VERSION))
    )
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    onnxruntime.disable_telemetry_events()
    return onnxruntime.InferenceSession(
        model, options, providers=["CPUExecutionProvider"]
    )
