"""Estimates, samples, groups and learned jobs: error bounds, laws and reference SQL."""

from __future__ import annotations

import math

import pytest

from sluice.operators.graph import components
from sluice.plans.silver import silver_clients, silver_transactions


def _ids(df):
    return sorted((r[0] or "") for r in df.select("transaction_id").collect())


def test_components_follow_chains(spark):
    # Made-up links: c1-c2 share a1, c2-c3 share a2 (a chain), c4 alone, c5-c6 share a4.
    edges = spark.createDataFrame(
        [("c3", "a2"), ("c2", "a2"), ("c2", "a1"), ("c1", "a1"), ("c4", "a3"), ("c6", "a4"), ("c5", "a4")],
        "client_id string, account_id string",
    )
    got = {r.client_id: r.component for r in components(edges, "client_id", "account_id").collect()}
    assert got == {"c1": "c1", "c2": "c1", "c3": "c1", "c4": "c4", "c5": "c5", "c6": "c5"}


def test_long_chains_take_few_rounds(spark, monkeypatch):
    edges = spark.range(40).selectExpr("inline(array(struct(id AS client, id AS account), struct(id + 1 AS client, id AS account)))")
    kind, rounds = type(edges), []
    checkpoint = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda df, *args: rounds.append(1) or checkpoint(df, *args))
    assert {r.component for r in components(edges, "client", "account").collect()} == {0}
    assert len(rounds) <= 10
