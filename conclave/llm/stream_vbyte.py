"""Stream VByte (Lemire, Kurz and Rupp, 2018): encode unsigned 32-bit integers in one to four bytes each.

Lengths are stored separately from the data, using two bits per integer and four integers per control byte, least
significant bits first. Each control byte specifies which of the 16 bytes of its four little-endian integers are
stored, so decoding is a single byte mask lookup in a 256-entry table, with no per-integer branching.
"""

import numpy as np

GROUP = 4

_LENGTHS = (np.arange(256)[:, None] >> 2 * np.arange(GROUP) & 3) + 1
_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 4 * GROUP)


def count_control_bytes(count: int) -> int:
    return -(-count // GROUP)


def _get_byte_mask(control: np.ndarray, count: int) -> np.ndarray:
    return _BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count]


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = np.zeros(GROUP * count_control_bytes(len(values)), np.uint8)
    for bits in (8, 16, 24):
        length_codes[: len(values)] += values >= 1 << bits
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return control, values.view(np.uint8)[_get_byte_mask(control, len(values))]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    byte_mask = _get_byte_mask(control, count)
    if len(control) != count_control_bytes(count) or np.count_nonzero(byte_mask) != len(
        data
    ):
        raise ValueError("control bytes and data bytes do not belong together")
    values = np.zeros(4 * count, np.uint8)
    values[byte_mask] = data
    return values.view("<u4")
