"""Stream VByte (Lemire, Kurz and Rupp, 2018): encodes unsigned 32-bit integers in one to four bytes each.

Byte widths are stored separately from the data, two bits each, so one control byte describes four integers.
Decoding is branchless: the control byte indexes lookup tables of offsets and masks.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2)
# Lookup tables indexed by control byte: the widths and offsets of its four integers, and masks for 4-byte loads.
_WIDTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_GROUP_BYTES = _WIDTHS.sum(axis=1)
_OFFSETS = _WIDTHS.cumsum(axis=1) - _WIDTHS
_MASKS = ((1 << 8 * _WIDTHS) - 1).astype(np.uint32)
_IS_STORED = (np.arange(4) < _WIDTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode ``values`` as control bytes and data bytes, zero-padding the last group of four."""
    padded = np.zeros(-(-len(values) // 4) * 4, "<u4")
    padded[: len(values)] = values
    width_codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = (
        width_codes[0::4]
        | width_codes[1::4] << 2
        | width_codes[2::4] << 4
        | width_codes[3::4] << 6
    )
    return (
        control.tobytes(),
        padded.view(np.uint8)
        .compress(_IS_STORED.take(control, axis=0).ravel())
        .tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode the first ``count`` integers."""
    control_bytes = np.frombuffer(control, np.uint8)
    group_sizes = _GROUP_BYTES.take(control_bytes)
    starts = _OFFSETS.take(control_bytes, axis=0).ravel() + np.repeat(
        np.cumsum(group_sizes) - group_sizes, 4
    )
    uint32_view = np.ndarray(len(data), "<u4", data + bytes(4), strides=1)
    return (uint32_view.take(starts) & _MASKS.take(control_bytes, axis=0).ravel())[
        :count
    ]
