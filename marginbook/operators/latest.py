"""Deduplicate transactions, keeping the latest record for each ``id``.

An updated transaction is redelivered with the same ``id`` and a later ``loaddate``; a null ``loaddate`` sorts
earliest. Rows with the same ``id`` and ``loaddate`` are exact duplicates, so ties can be broken arbitrarily.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def latest(df: DataFrame, *columns: str, where: str | None = None) -> DataFrame:
    """Return the latest record per ``id`` if it satisfies ``where``, selecting ``columns`` (SQL, default all).

    ``where`` cannot be applied to the input, because a record that fails it still supersedes earlier ones; such
    records are shuffled without their payload. Partial aggregation shuffles only one row per task and id,
    regardless of the number of duplicates.
    """
    payload = "struct({})".format(
        ", ".join(columns or (name for name in df.columns if name != "id"))
    )
    if where:
        payload = f"IF({where}, {payload}, NULL)"
    deduplicated = df.groupBy("id").agg(
        expr(f"max_by({payload}, struct(loaddate)) AS latest")
    )
    return deduplicated.filter("latest IS NOT NULL").select("id", "latest.*")
