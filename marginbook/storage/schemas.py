"""Strict schema validation: columns are matched by name, and types are never cast."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class ContractViolation(ValueError):
    """Raised when rows violate a data contract. ``faults`` maps each invalid column to its error message."""

    def __init__(self, violations: Mapping[str, str]):
        self.faults = dict(sorted(violations.items()))
        super().__init__(
            "; ".join(f"{column} {message}" for column, message in self.faults.items())
        )


class ForeignKeyViolation(ContractViolation):
    """Raised when rows reference missing or late-arriving dimension rows."""


def find_schema_mismatches(
    actual: StructType, expected: StructType, allow_extra: bool = False
) -> dict[str, str]:
    """Return an error message for each column that is missing, duplicated, unexpected or of the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    mismatches = {
        name: "is repeated"
        for name, count in Counter(actual.names).items()
        if count > 1
    }
    for name, dtype in expected_types.items():
        if name not in actual_types:
            mismatches[name] = "is missing"
        elif actual_types[name] != dtype:
            mismatches[name] = f"is {actual_types[name]}, not {dtype}"
    if not allow_extra:
        mismatches.update(
            {
                name: "is not declared"
                for name in actual_types
                if name not in expected_types
            }
        )
    return mismatches


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder the columns of ``df`` to match ``schema``. Any other mismatch raises ``ContractViolation``."""
    if mismatches := find_schema_mismatches(df.schema, schema):
        raise ContractViolation(mismatches)
    return df if df.columns == schema.names else df.select(*schema.names)
