"""Households equal the connected components found by a plain union-find."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.classic.dataframe import DataFrame

from ledgerline.operators.households import CLIENT_HOUSEHOLDS_SQL, client_households
from tests.compare import assert_same, data_dir, duck


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for client, account in pairs:
        a, b = find(("c", client)), find(("a", account))
        if a != b:
            parent[a] = b
    members, accounts = {}, {}
    for client, account in pairs:
        root = find(("c", client))
        members.setdefault(root, set()).add(client)
        accounts.setdefault(root, set()).add(account)
    out = {}
    for client, _ in pairs:
        root = find(("c", client))
        out[client] = (min(members[root]), len(members[root]), len(accounts[root]))
    return out


def _check(df, pairs):
    got = {r["client_id"]: (r["household_id"], r["household_size"], r["household_accounts"])
           for r in df.collect()}
    assert got == _union_find(pairs)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_households_match_union_find(spark, folder):
    root = data_dir(folder)
    pairs = duck(root).execute(
        "SELECT client_id, account_id FROM disp WHERE client_id IS NOT NULL"
    ).fetchall()
    disp = spark.read.parquet(f"{root}/disp.parquet")
    _check(client_households(disp), pairs)


def test_long_chain_and_repeats(spark):
    # Made-up links: a chain of 40 clients joined pairwise through shared accounts, a repeated
    # link, a lone client, and a null client that must be ignored.
    pairs = [(i, 1000 + i) for i in range(40)] + [(i + 1, 1000 + i) for i in range(39)]
    pairs += [(5, 1005), (77, 2000)]
    rows = [(c, a) for c, a in pairs] + [(None, 1000)]
    disp = spark.createDataFrame(rows, "client_id bigint, account_id bigint").repartition(5)
    _check(client_households(disp), pairs)


def test_shuffled_long_chain_needs_few_rounds(spark, monkeypatch):
    # Made-up links: 1,000 clients in random order, each sharing an account with the next.
    rng = random.Random(5)
    order = rng.sample(range(1000), 1000)
    pairs = [(c, i) for i, c in enumerate(order)] + [(c, i) for i, c in enumerate(order[1:])]
    rounds = []
    checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame, "checkpoint", lambda df, *a: rounds.append(1) or checkpoint(df, *a)
    )
    disp = spark.createDataFrame(pairs, "client_id bigint, account_id bigint").repartition(4)
    _check(client_households(disp), pairs)
    assert len(rounds) < 20


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_households_match_sql(spark, folder):
    root = data_dir(folder)
    con = duck(root)
    disp = spark.read.parquet(f"{root}/disp.parquet")
    cols = [d[0] for d in con.execute(CLIENT_HOUSEHOLDS_SQL).description]
    assert_same(client_households(disp), con, CLIENT_HOUSEHOLDS_SQL, cols)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(100, 120)), min_size=1, max_size=60))
def test_random_link_graphs_match_union_find(spark, pairs):
    # Made-up random links between 31 clients and 21 accounts, repeats included.
    disp = spark.createDataFrame(pairs, "client_id bigint, account_id bigint").repartition(3)
    _check(client_households(disp), pairs)
