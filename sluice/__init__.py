"""sluice: a Bronze → Silver → Gold lakehouse toolkit on stock Apache Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` (or ``Column``) function; jobs
that publish tables take their locations as arguments.  The bank-transactions
pipeline lives in :mod:`sluice.plans.banking` as one preset built from them.
"""

__version__ = "0.1.0"
