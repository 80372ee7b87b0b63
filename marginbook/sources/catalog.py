"""Source table schemas and readers."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marginbook.functions.times import local_time
from marginbook.storage import files

# The first column of a table is its key.
SCHEMAS = {
    "transactions_dimension": """
        id string, txndetailsid string, transactionreference string, txntype string, transactiondomain string,
        transactionstatus string, isreversedflag boolean, interchangeaction string, interchange_amount decimal(12,5),
        hasservicefees boolean, service_fees decimal(10,2), txn_amount decimal(14,2), walletdetailsid string,
        clientdetails string, transaction_createdat_local timestamp_ntz, transaction_modifiedat_local timestamp_ntz,
        transaction_commitat_local timestamp_ntz, loaddate timestamp_ntz""",
    "wallets_dimension": """
        id string, walletid string, walletnumber string, profileid string, partnerid string, currentflag boolean,
        loaddate timestamp_ntz""",
    "clients_dimension": """
        id string, clientid string, clientname string, industry string, currentflag boolean, loaddate timestamp_ntz""",
    "employees_dimension": """
        id string, employee_mobile string, clientid string, employee_createdat_local timestamp_ntz,
        employee_deletedat_local timestamp_ntz, currentflag boolean, loaddate timestamp_ntz""",
    "profiles_dimension": """
        id string, walletprofileid string, partnerid string, profilename string, currentflag boolean""",
    "date_dimension": "date_id bigint, full_date date",
    "time_dimension": "time_id bigint, full_time string",
    "network_cost": "transactiontype string, transactiondomain string, amount decimal(10,4), vat decimal(4,2)",
    "txn_proc_cost_table": """
        transactiontype string, entity string, protocol string, price decimal(10,4), createdat timestamp_ntz,
        endedat timestamp_ntz""",
    "bankpaymenttransactions": """
        originaltransactionid string, bankpaymentid string, processorfees string, platformfees string""",
    "bankpayments": "bankpaymentid string, discount string, vat string, fees string",
    "disbursementtransactions": """
        wallettransactionreference string, employeefees string, fees string, employeefeesvat string,
        transactionfeesvat string, employeefeesdiscount string, transactionfeesdiscount string""",
}

TRANSACTIONS = "transactions_dimension"


def resolve_table_path(spark: SparkSession, source_dir: str, table: str) -> str:
    """Return ``<source_dir>/<table>`` if it exists, otherwise ``<source_dir>/<table>.parquet``."""
    path = f"{source_dir}/{table}"
    return path if files.exists(spark, path) else f"{path}.parquet"


class Sources:
    """Provides access to the source tables by name.

    Each table is opened on first access and its DataFrame is reused. Spark lists a table's files when it is opened,
    so all steps of a run see the same files, even while upstream loads add more.
    """

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> "Sources":
        """Read Parquet tables from ``source_dir`` using their declared schemas."""
        return cls(
            spark,
            lambda table: spark.read.schema(SCHEMAS[table]).parquet(
                resolve_table_path(spark, source_dir, table)
            ),
        )

    @classmethod
    def as_stored(cls, spark: SparkSession, source_dir: str) -> "Sources":
        """Read Parquet tables from ``source_dir``, inferring their schemas from the files."""
        return cls(
            spark,
            lambda table: spark.read.parquet(
                resolve_table_path(spark, source_dir, table)
            ),
        )

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, table_names: Mapping[str, str]
    ) -> "Sources":
        """Read tables from the session catalog. ``table_names`` maps a source to its qualified name, if different."""
        return cls(spark, lambda table: spark.table(table_names.get(table, table)))

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open_table(table)
        return self._opened[table]

    @property
    def transactions(self) -> DataFrame:
        return self[TRANSACTIONS]

    def current(self, dimension: str) -> DataFrame:
        """Return the rows of a slowly changing dimension that are flagged as current."""
        return self[dimension].filter("currentflag")

    def having(self, **overrides: DataFrame) -> "Sources":
        """Return a copy of these sources with the given tables overridden."""
        return Sources(
            self.spark,
            lambda table: overrides[table] if table in overrides else self[table],
        )

    def delivered_by(self, as_of: datetime, *tables: str) -> "Sources":
        """Return a copy of these sources with ``tables`` filtered to ``loaddate <= as_of`` (local time)."""
        return self.having(
            **{
                table: self[table].filter(f"loaddate <= {local_time(as_of)}")
                for table in tables
            }
        )
