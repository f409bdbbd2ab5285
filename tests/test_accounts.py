"""Parents in the chart of accounts."""

from __future__ import annotations

from ledgerlens.operators.accounts import with_parent


def test_parent_is_the_longest_listed_prefix_within_the_group(spark):
    codes = ["4", "41", "4111", "411199", "412", "42", "5111"]
    accounts = spark.createDataFrame([(1, 7, c) for c in codes] + [(1, 8, "411199")], "member_id long, operator_id int, account string")
    got = {(r.operator_id, r.account): r.parent for r in with_parent(accounts, [1, 2, 3, 4, 6]).collect()}
    assert got == {(7, "4"): None, (7, "41"): "4", (7, "4111"): "41", (7, "411199"): "4111", (7, "412"): "41", (7, "42"): "4", (7, "5111"): None, (8, "411199"): None}
    assert with_parent(accounts, []).where("parent is not null").isEmpty()
