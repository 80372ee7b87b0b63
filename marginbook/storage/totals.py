"""Aggregate tables maintained incrementally from a source table's added and removed rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marginbook.functions.money import total
from marginbook.scratch import materialize
from marginbook.storage.table import Snapshot


@dataclass(frozen=True)
class Totals:
    """An incremental aggregation of the rows matching ``where``, grouped by ``keys``.

    ``count`` names the row count column. ``sums`` maps each sum column to its (SQL expression, data type).
    """

    keys: Sequence[str]
    count: str
    sums: Mapping[str, tuple[str, str]]
    where: str = "true"

    def apply(self, target: Snapshot, change: Snapshot) -> Snapshot:
        """Return a draft of the totals with one source change applied. Groups that become empty are dropped."""
        delta_df = self._add_up(
            self._signed(change.added(), 1).union(self._signed(change.removed(), -1))
        )
        return target.merge(
            materialize(delta_df),
            self.keys,
            lambda df: self._add_up(df).filter(f"{self.count} > 0"),
        )

    @property
    def _measures(self) -> dict[str, tuple[str, str]]:
        return {self.count: ("1", "bigint"), **self.sums}

    def _signed(self, df: DataFrame, sign: int) -> DataFrame:
        signed_exprs = (
            f"{sign} * ({expr}) AS {name}" for name, (expr, _) in self._measures.items()
        )
        return df.filter(self.where).selectExpr(*self.keys, *signed_exprs)

    def _add_up(self, df: DataFrame) -> DataFrame:
        sum_exprs = (
            total(name, dtype).alias(name)
            for name, (_, dtype) in self._measures.items()
        )
        return df.groupBy(*self.keys).agg(*sum_exprs)
