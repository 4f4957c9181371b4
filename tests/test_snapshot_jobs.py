"""Comparing snapshots, and copies of them without recognisable people. All rows are made up."""

import datetime as dt

import pytest

from ledgerline.plans import anonymous_copy
from ledgerline.plans.anonymous_copy import hide_people
from ledgerline.plans.changes import changed_rows, write_changes

CLIENT = "client_id bigint, client_name string, birth_date date, account_id bigint"
SECRET = "made up for this test"


def test_changed_rows(spark):
    fields = "id int, name string, amount double"
    old = spark.createDataFrame(
        [(1, "a", None), (2, "b", 1.0), (2, "b", 1.0), (3, "c ", 2.0), (4, None, 3.0)], fields
    )
    new = spark.createDataFrame([(1, "a", None), (3, "C", None), (4, None, 3.0), (5, "e", 1.0), (5, "e", 1.0)], fields)

    def found(a, b):
        return sorted((r["row_key"], r["change"], r["changed_columns"]) for r in changed_rows(a, b, "id").collect())

    assert found(old, new) == [(2, "removed", []), (3, "changed", ["name", "amount"]), (5, "added", [])]
    assert found(new, old) == [(2, "added", []), (3, "changed", ["name", "amount"]), (5, "removed", [])]
    assert found(old, old) == [] and found(old.limit(0), new.limit(0)) == []
    assert found(old.drop("amount"), new.where("id = 4"))[-1] == (4, "changed", ["amount"])


def test_written_changes_lead_from_one_snapshot_to_the_next(spark, scratch):
    fields = "id bigint, name string"
    old, new = [(1, "a"), (2, "b"), (3, None)], [(1, "a"), (3, "c"), (4, "d")]
    for folder, rows in (("old", old), ("new", new)):
        spark.createDataFrame(rows, fields).write.parquet(f"{scratch}/{folder}/t")
    for _ in range(2):  # a rerun leaves one copy
        assert write_changes(spark, f"{scratch}/old", f"{scratch}/new", f"{scratch}/out", {"t": "id"}).count() == 3
    upserts = spark.read.parquet(f"{scratch}/out/t/upserts")
    removed = spark.read.parquet(f"{scratch}/out/t/removed")
    before = spark.read.parquet(f"{scratch}/old/t")
    after = before.join(removed.union(upserts.select("id")), "id", "left_anti").union(upserts)
    assert sorted(map(tuple, after.collect())) == new


def test_new_ids_keep_rows_apart_and_together(spark):
    ids = [0, 1, -1, 2**63 - 1, -(2**63), 2**32, *range(2, 3000)]
    rows = [(i, "Ann", dt.date(1980, 5, 6), i) for i in ids] + [(None, None, None, None), (1, "Bo", None, 2)]
    df = spark.createDataFrame(rows, CLIENT)
    copy = hide_people(df, SECRET)
    assert copy.schema.simpleString() == df.schema.simpleString()
    got = [tuple(r) for r in copy.collect()]
    clients = dict(zip([r[0] for r in rows], [r[0] for r in got]))
    assert clients[None] is None and len(set(clients.values())) == len(ids) + 1
    assert got[-2] == (None, None, None, None) and got[-1][0] == clients[1] and got[-1][2] is None
    assert not any(new == old for old, new in clients.items() if old is not None)
    assert all(r[0] != r[3] for r in got if r[0] is not None)  # clients and accounts are numbered apart
    assert {r[2] for r in got} == {dt.date(1980, 1, 1), None} and not any("Ann" in (r[1] or "") for r in got)
    assert [tuple(r) for r in hide_people(df, SECRET).collect()] == got
    assert hide_people(df, SECRET + "!").first()[0] != got[0][0]
    with pytest.raises(ValueError, match="16 characters"):
        hide_people(df, "short")


def test_secret_stays_out_of_plans(spark, capsys):
    hide_people(spark.createDataFrame([(1, "Ann", None, 1)], CLIENT), SECRET).explain("extended")
    key = anonymous_copy.hmac.new(SECRET.encode(), b"client 0", "sha256").hexdigest()
    plan = capsys.readouterr().out
    assert "_keys_0" in plan and key not in plan and SECRET not in plan
