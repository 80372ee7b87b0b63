"""Column names and SQL expressions for transaction types, statuses, domains and client details."""

from marginbook.functions.times import truncate_to_month

CREATED = "transaction_createdat_local"
MODIFIED = "transaction_modifiedat_local"
COMMITTED = "transaction_commitat_local"
CREATED_MONTH = truncate_to_month(CREATED)

# Predicates on the status, domain and interchange action values used by the source wallet system.
SETTLED = "transactionstatus IN ('TransactionStatus_POSTED', 'TransactionStatus_PENDING_ADVICE')"
OPEN = "transactionstatus IN ('TransactionStatus_PENDING', 'TransactionStatus_PENDING_ADVICE')"
FAILED = "transactionstatus = 'TransactionStatus_FAILED'"
ON_US = "transactiondomain = 'TransactionDomains_ON_US'"
OFF_US = "transactiondomain = 'TransactionDomains_OFF_US'"
DEBIT = "lower(interchangeaction) = 'debit'"
CREDIT = "lower(interchangeaction) = 'credit'"

_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def type_name(short_name: str) -> str:
    """Return the ``txntype`` value for a short name such as ``TOP_UP``."""
    return f"TransactionTypes_{short_name}"


def of_type(*short_names: str) -> str:
    """Return a SQL predicate that matches any of the given transaction types."""
    return "txntype IN ({})".format(
        ", ".join(f"'{type_name(name)}'" for name in short_names)
    )


BANK_PAYMENT = of_type("SEND_BANK_PAYMENT")
BILL_OR_TOP_UP = of_type("BILL_PAYMENT", "TOP_UP")
BUSINESS_DEPOSIT = of_type("SEND_SME_DEPOSIT")
PAYROLL_DEPOSIT = of_type("SEND_SME_PAYROLL_DEPOSIT")
DISBURSEMENT = of_type("SEND_SME_DEPOSIT", "SEND_SME_PAYROLL_DEPOSIT")
TRANSFER_SENT = of_type("SEND_P2P")
TRANSFER_RECEIVED = of_type("RECEIVE_P2P")


def may_have_detail(field: str) -> str:
    """Return a SQL prefilter: ``clientdetails`` contains the field name or a Unicode escape that could encode it."""
    return rf"contains(clientdetails, '{field}') OR contains(clientdetails, r'\u00')"


def client_detail(field: str) -> str:
    """Return SQL that extracts a top-level ``clientdetails`` field as a string; null if missing, null or invalid JSON.

    Spark stops parsing after the first JSON value. Wrapping the document in an array with a trailing sentinel forces
    it to continue and reject trailing garbage. The sentinel holds the document's MD5, so the document cannot forge it.
    Numbers are quoted before parsing to preserve their exact digits. Parsing is skipped for documents that fail the
    ``may_have_detail`` prefilter.
    """
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    quoted_json = rf"""regexp_replace(clientdetails, r'("{field}"\s*:\s*)({_JSON_NUMBER})(?=\s*[,}}])', '$1"$2"')"""
    wrapped_json = (
        f"""concat('[', {quoted_json}, ',{{"{field}":"', md5(clientdetails), '"}}]')"""
    )
    parsed = (
        f"from_json({wrapped_json}, 'array<struct<{field}:string>>', {strict_options})"
    )
    is_valid = f"size(pair) = 2 AND get(pair, 1).{field} = md5(clientdetails)"
    value = (
        f"transform(array({parsed}), pair -> IF({is_valid}, pair[0].{field}, NULL))[0]"
    )
    return f"IF({may_have_detail(field)}, {value}, NULL)"


CLIENT_ID = client_detail("clientId")
