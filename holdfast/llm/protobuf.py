"""A minimal Protocol Buffers wire-format encoder, used to serialise SentencePiece and ONNX Runtime models."""

import struct

VARINT, LENGTH_DELIMITED, FIXED_32 = 0, 2, 5


def encode_message(fields: dict[int, int | float | str | bytes]) -> bytes:
    """Encode a message with one value per field number."""
    return b"".join(
        encode_field(field_number, value) for field_number, value in fields.items()
    )


def encode_field(field_number: int, value: int | float | str | bytes) -> bytes:
    """Encode a single field. Concatenated fields form a message, which can be nested as another field's value."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3 | VARINT) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | FIXED_32) + struct.pack("<f", value)
    payload = value.encode() if isinstance(value, str) else value
    return (
        _encode_varint(field_number << 3 | LENGTH_DELIMITED)
        + _encode_varint(len(payload))
        + payload
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
