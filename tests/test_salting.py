"""Composite and salted keys with nulls and with the separator inside the key."""

from __future__ import annotations

from gantry.functions.salting import salt_key, unsalt_key, with_composite_key


def test_null_parts_are_written_out(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), ("a_b", None), (None, None)], "x string, y int")
    assert [r.k for r in with_composite_key(df, "x", "y", "k").collect()] == ["a_1", "null_2", "a_b_null", "null_null"]


def test_salted_keys_come_back_whole(spark):
    keys = ["a", "a_b", "_", "3_x", "", None]
    salted = salt_key(spark.createDataFrame([(k, i) for i in range(20) for k in keys], "k string, i int"), "k", 4, 7, "s")
    got = unsalt_key(salted, "s", "back").collect()
    assert all(r.back == r.k for r in got)
    assert {r.s.split("_")[0] for r in got if r.k == "a"} == {"0", "1", "2", "3"}
    assert sorted(r.s or "" for r in got) == sorted(r.s or "" for r in salted.collect())
