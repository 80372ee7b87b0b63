"""Lossless binary encoding of strings to reduce shuffle size.

Keys are often hex digests. Shuffle compression only removes repeated sequences, so hex strings stay at twice the
size of the bytes they encode.
"""

_DIGITS, _TEXT = "X'01'", "X'00'"


def pack_text(expr: str) -> str:
    """Return SQL that encodes a string expression as binary. Distinct strings stay distinct, and null stays null.

    Lowercase hex strings of even length are unhexed; other strings are stored as is. A trailing byte tags the encoding.
    """
    is_hex = rf"octet_length({expr}) % 2 = 0 AND {expr} RLIKE r'^[0-9a-f]*\z'"
    return f"IF({is_hex}, concat(unhex({expr}), {_DIGITS}), concat(binary({expr}), {_TEXT}))"


def unpack_text(expr: str) -> str:
    """Return SQL that decodes the output of ``pack_text`` back to the original string."""
    payload = f"substr({expr}, 1, length({expr}) - 1)"
    return (
        f"IF(substr({expr}, -1) = {_DIGITS}, lower(hex({payload})), string({payload}))"
    )
