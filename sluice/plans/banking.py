"""Bank-transactions preset: the only module that knows the banking columns.

Bronze keeps every field as landed text plus ``run_date``.  Silver types it
(bad text counts as missing), keeps the newest delivery of each key and is
partitioned by the stored ``year``.  The enriched table joins each transaction
to its client and derives five features; Gold publishes a mart and totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.features import above, below, days_between, is_weekend
from sluice.functions.parsing import cast_or, exact_sum, yes_no_flag
from sluice.operators import quality as Q
from sluice.operators.cleaning import conform, deduplicate

# Source fields of a transaction file, in header order.
TRANSACTION_FIELDS = (
    "transaction_id", "client_id", "account_id", "transaction_date", "amount",
    "currency", "transaction_type", "channel", "status", "balance_after", "year",
)
# Source fields of a client file, in header order.
CLIENT_FIELDS = (
    "client_id", "age", "job", "marital", "education", "default", "balance",
    "housing", "loan", "contact", "campaign", "pdays", "previous", "poutcome",
    "created_at", "year",
)
# Silver columns, in table order.
SILVER_TRANSACTION_COLUMNS = (
    "transaction_id", "client_id", "account_id", "transaction_date", "amount",
    "currency", "transaction_type", "channel", "status", "balance_after",
    "run_date", "year",
)
SILVER_CLIENT_COLUMNS = (
    "client_id", "age", "job", "marital", "education", "default", "balance",
    "housing", "loan_flag", "contact", "campaign", "pdays", "previous",
    "poutcome", "created_at", "run_date", "year",
)
ENRICHED_COLUMNS = (
    "transaction_id", "client_id", "amount", "transaction_date", "year", "contact",
    "created_at", "loan_flag", "high_value_txn_flag", "client_tenure_days",
    "weekend_flag", "balance_flag",
)
MART_COLUMNS = (
    "transaction_id", "client_id", "transaction_date", "year", "amount", "loan_flag",
    "high_value_txn_flag", "weekend_flag", "balance_flag", "client_tenure_days",
)

HIGH_VALUE_THRESHOLD = 1000
HIGH_VALUE_RATIO_LIMIT = 0.20


def transaction_spec(money_default: float | None = 0.0):
    """Typing of landed transactions; ``money_default=None`` leaves money null."""
    return {
        "transaction_id": None,
        "client_id": None,
        "account_id": None,
        "transaction_date": lambda: cast_or("transaction_date", "date"),
        "amount": lambda: cast_or("amount", "double", money_default),
        "currency": None,
        "transaction_type": None,
        "channel": None,
        "status": None,
        "balance_after": lambda: cast_or("balance_after", "double", money_default),
        "run_date": None,
        "year": lambda: cast_or("year", "int"),
    }


def client_spec():
    """Typing of landed clients, with ``loan`` replaced by ``loan_flag``."""
    return {
        "client_id": None,
        "age": lambda: cast_or("age", "int", -1),
        "job": None,
        "marital": None,
        "education": None,
        "default": None,
        "balance": lambda: cast_or("balance", "double", 0.0),
        "housing": None,
        "loan_flag": lambda: yes_no_flag("loan"),
        "contact": None,
        "campaign": lambda: cast_or("campaign", "int", -1),
        "pdays": lambda: cast_or("pdays", "int", -1),
        "previous": lambda: cast_or("previous", "int", 0),
        "poutcome": None,
        "created_at": lambda: cast_or("created_at", "date"),
        "run_date": None,
        "year": lambda: cast_or("year", "int"),
    }


def conform_transactions(bronze: DataFrame, money_default: float | None = 0.0) -> DataFrame:
    """Typed transactions, one row per landed row (nothing dropped)."""
    return conform(bronze, transaction_spec(money_default), keep_unlisted=False)


def conform_clients(bronze: DataFrame) -> DataFrame:
    """Typed clients with ``loan_flag``, one row per landed row (nothing dropped)."""
    return conform(bronze, client_spec(), keep_unlisted=False)


def newest_first(columns, key: str) -> list[Column]:
    """Which delivery of a key survives: the newest ``run_date``, then the
    smallest value of each other column in table order, nulls last.  This makes
    the surviving row a function of the data alone, not of file order."""
    rest = [F.col(c).asc_nulls_last() for c in columns if c not in (key, "run_date")]
    return [F.col("run_date").desc_nulls_last(), *rest]


def latest_transactions(typed: DataFrame) -> DataFrame:
    """One typed row per ``transaction_id`` (null is one key), newest delivery wins."""
    return deduplicate(
        typed, ["transaction_id"], newest_first(SILVER_TRANSACTION_COLUMNS, "transaction_id")
    )


def latest_landed(bronze: DataFrame) -> DataFrame:
    """The landed row, as it came, behind each row of ``silver_transactions``.  Among rows
    that are equal once typed, it is the one with the smallest texts in column order."""
    typed = conform(bronze.select("*", F.struct(*bronze.columns).alias("__landed")), {**transaction_spec(), "__landed": None}, keep_unlisted=False)
    ties = [F.col(f"__landed.{c}").asc_nulls_last() for c in TRANSACTION_FIELDS]
    order = [*newest_first(SILVER_TRANSACTION_COLUMNS, "transaction_id"), *ties]
    return deduplicate(typed, ["transaction_id"], order).select("__landed.*")


def latest_clients(typed: DataFrame) -> DataFrame:
    """One typed row per ``client_id`` (null is one key), newest delivery wins."""
    return deduplicate(typed, ["client_id"], newest_first(SILVER_CLIENT_COLUMNS, "client_id"))


def silver_transactions(bronze: DataFrame) -> DataFrame:
    """Silver transactions from every landed snapshot."""
    return latest_transactions(conform_transactions(bronze))


def silver_clients(bronze: DataFrame) -> DataFrame:
    """Silver clients from every landed snapshot."""
    return latest_clients(conform_clients(bronze))


def flag_transactions(tx: DataFrame) -> DataFrame:
    """Silver transactions with the features that need no client: high value,
    weekend and negative balance.  Totals and checks read these without a join."""
    return tx.select(
        "transaction_id", "client_id", "amount", "transaction_date", "year",
        above("amount", HIGH_VALUE_THRESHOLD).alias("high_value_txn_flag"),
        is_weekend("transaction_date").alias("weekend_flag"),
        below("balance_after", 0).alias("balance_flag"),
    )


def enrich_transactions(tx: DataFrame, clients: DataFrame) -> DataFrame:
    """The 12-column enriched table: each Silver transaction with its client's
    contact, creation date and loan flag, and five derived features.

    Only the four client columns used are projected before the join, so the
    client scan reads just those.  The join is left outer and many-to-one
    (clients are unique per id), so every transaction appears exactly once.
    Spark picks the join strategy from measured sizes at run time.
    """
    dim = clients.select("client_id", "contact", "created_at", "loan_flag")
    j = tx.select("transaction_id", "client_id", "amount", "transaction_date", "year",
                  "balance_after").join(dim, "client_id", "left")
    return j.select(
        "transaction_id",
        "client_id",
        "amount",
        "transaction_date",
        "year",
        F.coalesce(F.col("contact"), F.lit("UNKNOWN")).alias("contact"),
        "created_at",
        F.coalesce(F.col("loan_flag"), F.lit(-1)).cast("int").alias("loan_flag"),
        above("amount", HIGH_VALUE_THRESHOLD).alias("high_value_txn_flag"),
        F.coalesce(days_between("created_at", "transaction_date"), F.lit(-1))
        .cast("int").alias("client_tenure_days"),
        is_weekend("transaction_date").alias("weekend_flag"),
        below("balance_after", 0).alias("balance_flag"),
    )


def transactions_mart(enriched: DataFrame) -> DataFrame:
    """The 10-column mart: the enriched rows without contact and creation date."""
    return enriched.select(*MART_COLUMNS)


def period_measures(flag: Column | None = None) -> dict[str, Column]:
    """Gold measures: counted ids, exact money total and high-value rows."""
    hv = flag if flag is not None else F.col("high_value_txn_flag")
    return {
        "nb_transactions": F.count("transaction_id"),
        "total_amount": exact_sum("amount"),
        "high_value_count": F.sum(hv).cast("bigint"),
    }


def quality_rules(high_value: Column | None = None) -> list[Q.Rule]:
    """The eight checks on a transactions table, in report order."""
    hv = high_value if high_value is not None else (F.col("high_value_txn_flag") == 1)
    return [
        Q.not_empty("dataset_not_empty"),
        Q.not_null("transaction_id"),
        Q.not_null("client_id"),
        Q.non_negative("amount", "amount_positive"),
        Q.not_null("transaction_date"),
        Q.year_matches("transaction_date", "year", "year_consistency"),
        Q.unique(["transaction_id"], "transaction_id_unique"),
        Q.max_ratio(hv, HIGH_VALUE_RATIO_LIMIT, "high_value_ratio", "<= 0.20"),
    ]
