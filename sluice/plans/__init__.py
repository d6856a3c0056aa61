"""The bank-transactions lakehouse built from the generic operators.

:mod:`sluice.plans.banking` is the preset (column specs, features, measures and
rules); the other modules are the jobs that read landed tables and publish the
Silver and Gold layers, each a function of ``(spark, source_dir)``, where
``source_dir`` holds the input tables as ``<name>.parquet``.
"""
