"""Compact hashes for wide values that are only compared for equality."""

from collections.abc import Iterable


def fingerprint(exprs: Iterable[str], seed: int = 0) -> str:
    """Return SQL for a 64-bit hash of ``exprs``. Spark's hash skips nulls, so each is preceded by its position."""
    hash_args = "".join(f", {position}, {expr}" for position, expr in enumerate(exprs))
    return f"xxhash64({seed:d}{hash_args})"
