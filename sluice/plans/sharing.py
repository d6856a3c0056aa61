"""Silver tables for test and analysis teams, without real identifiers."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.pseudonyms import pseudonym
from sluice.plans.silver import bronze_clients, bronze_transactions, publish_silver, silver_clients, silver_transactions
from sluice.workspace import fresh_root

#: Columns that hold identifiers, and what they identify.
IDENTIFIERS = {"transaction_id": "transaction", "client_id": "client", "account_id": "account"}


def pseudonymised(df: DataFrame, secret: str) -> DataFrame:
    """``df`` with a pseudonym in place of every transaction, client and account id."""
    found = {c: pseudonym(F.col(c), kind, secret) for c, kind in IDENTIFIERS.items() if c in df.columns}
    return df.withColumns(found)


def share_pseudonymised_silver(
    spark: SparkSession, source_dir: str, root: str | None = None, secret: str | None = None
) -> DataFrame:
    """Publish Silver transactions and clients under ``shared/``; returns the transactions.

    The tables join as the originals do, since a client has one pseudonym in both.  The
    secret comes from the argument or PSEUDONYM_SECRET.  Without either, pseudonyms are
    repeatable but not secret, which suits trials on invented data; a warning says so.
    """
    secret = secret or os.environ.get("PSEUDONYM_SECRET")
    if not secret:
        logging.getLogger(__name__).warning("PSEUDONYM_SECRET is not set: anyone can work out the identifiers")
    root, key = root or fresh_root(spark, "shared"), secret or "trial"
    transactions, clients = (pseudonymised(s(spark, source_dir), key) for s in (silver_transactions, silver_clients))
    publish_silver(clients, f"{root}/shared/clients", "shared clients", bronze_clients(spark, source_dir))
    stored = publish_silver(transactions, f"{root}/shared/transactions", "shared transactions", bronze_transactions(spark, source_dir))
    return stored.select(*transactions.columns)
