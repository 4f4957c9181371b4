"""Households: clients connected through shared accounts, directly or by a chain of them.

Every client is linked to the smallest client id of each of its accounts; a household is a
connected component of those links (see ``operators.components``). A busy account adds one link
per client, never one per pair of clients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components
from ledgerline.settings import checkpoint_root
from ledgerline.sources.tables import require_columns


def household_labels(links: DataFrame) -> DataFrame:
    """``client_id`` -> ``label``, the smallest client id of its component.

    ``links`` holds distinct (``client_id``, ``account_id``) pairs with non-null ids.
    """
    first = links.groupBy("account_id").agg(F.min("client_id").alias("dst"))
    shared = links.join(first, "account_id").select(F.col("client_id").alias("src"), "dst")
    return connected_components(shared).select(
        F.col("node").alias("client_id"), F.col("component").alias("label")
    )


def client_households(disp: DataFrame) -> DataFrame:
    """Per client with a disp link: household id, household size and household accounts.

    ``household_id`` is the smallest client id in the household; size counts its distinct
    clients and accounts its distinct linked account ids, orphan ids included. Repeated links
    change nothing.
    """
    require_columns(disp, ["client_id", "account_id"], "disp")
    links = (
        disp.where(F.col("client_id").isNotNull() & F.col("account_id").isNotNull())
        .select("client_id", "account_id")
        .distinct()
    )
    checkpoint_root(disp.sparkSession)
    # Several steps join the links; store them once instead of re-reading disp each time.
    links = links.checkpoint()
    labels = household_labels(links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("household_size"))
    accounts = (
        links.join(labels, "client_id")
        .groupBy("label")
        .agg(F.count_distinct("account_id").alias("household_accounts"))
    )
    return (
        labels.join(sizes, "label")
        .join(accounts, "label")
        .select(
            "client_id",
            F.col("label").alias("household_id"),
            "household_size",
            "household_accounts",
        )
    )


# The same households by plain SQL: the transitive closure of "shares an account with". It
# lists every pair of clients in a household, so it only suits small tables, as a check.
CLIENT_HOUSEHOLDS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT client_id, account_id FROM disp WHERE client_id IS NOT NULL),
neighbours AS (
  SELECT DISTINCT a.client_id AS src, b.client_id AS dst
  FROM links a JOIN links b ON a.account_id = b.account_id),
reach(client_id, other) AS (
  SELECT src, dst FROM neighbours
  UNION
  SELECT r.client_id, n.dst FROM reach r JOIN neighbours n ON r.other = n.src)
SELECT r.client_id, MIN(r.other) AS household_id, COUNT(DISTINCT r.other) AS household_size,
       COUNT(DISTINCT l.account_id) AS household_accounts
FROM reach r JOIN links l ON l.client_id = r.other
GROUP BY r.client_id
"""
