"""Column expressions: complex arithmetic, literal parsing, exact ticks, field splitting."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from wattsight.functions import complex as C
from wattsight.functions.parsing import complex_parts, parse_complex, seconds_to_ticks, split_fields


def _one(spark, exprs, data, schema):
    return spark.createDataFrame(data, schema).select(*exprs).collect()


def test_complex_arithmetic_golden(spark):
    rows = spark.createDataFrame(
        [((2.0, 3.0), (1.0, 4.0)), ((3.0, -5.0), (1.0, 1.0))],
        "x struct<re:double,im:double>, y struct<re:double,im:double>",
    )
    got = rows.select(
        C.c_mul("x", "y").alias("prod"),
        C.c_conj("x").alias("conj"),
        C.c_mul_conj("x", "y").alias("pc"),
        C.c_add("x", "y").alias("s"),
        C.c_sub("x", "y").alias("d"),
        C.c_abs("x").alias("a"),
    ).collect()
    assert tuple(got[0]["prod"]) == (-10.0, 11.0)
    assert tuple(got[1]["prod"]) == (8.0, -2.0)
    assert tuple(got[0]["conj"]) == (2.0, -3.0)
    assert tuple(got[1]["pc"]) == (-2.0, -8.0)
    assert tuple(got[0]["pc"]) == (14.0, -5.0)
    assert tuple(got[0]["s"]) == (3.0, 7.0)
    assert tuple(got[1]["d"]) == (2.0, -6.0)
    assert math.isclose(got[0]["a"], math.sqrt(13))
    assert math.isclose(got[1]["a"], math.sqrt(34))


def test_divide_by_real_zero_is_null(spark):
    r = spark.createDataFrame([((1.0, 2.0), 0.0), ((1.0, 2.0), 2.0)], "x struct<re:double,im:double>, r double")
    got = r.select(C.c_div_real("x", "r").alias("q")).collect()
    assert got[0]["q"]["re"] is None and got[0]["q"]["im"] is None
    assert tuple(got[1]["q"]) == (0.5, 1.0)


def test_array_sum_truncates_to_shorter(spark):
    r = spark.createDataFrame(
        [([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0)], [(10.0, 0.0)])],
        "a array<struct<re:double,im:double>>, b array<struct<re:double,im:double>>",
    )
    got = r.select(C.arr_add("a", "b").alias("s"), C.arr_div_real("a", F.lit(2.0)).alias("h")).first()
    assert [tuple(x) for x in got["s"]] == [(11.0, 1.0)]
    assert [tuple(x) for x in got["h"]] == [(0.5, 0.5), (1.0, 1.0), (1.5, 1.5)]


def test_reciprocal(spark):
    r = spark.createDataFrame([(0.99,), (-0.01,)], "x double")
    got = [row[0] for row in r.select(C.reciprocal("x")).collect()]
    assert math.isclose(got[0], 1.0)
    assert got[1] is None


def test_parse_complex_literals(spark):
    lits = [
        ("-75.49444580078125-96.3192138671875i", (-75.49444580078125, -96.3192138671875)),
        ("-0.023662954568862915+0.020649265497922897i", (-0.023662954568862915, 0.020649265497922897)),
        ("0.050381064414978027-0.37630116939544678i", (0.050381064414978027, -0.37630116939544678)),
        ("1.5e-05+2i", (1.5e-05, 2.0)),
        ("3E+2-1.25e-3i", (300.0, -0.00125)),
        ("1+2", None),
        ("abc", None),
        ("", None),
        ("1+2i+3i", None),
    ]
    df = spark.createDataFrame([(s,) for s, _ in lits], "s string")
    got = df.select(parse_complex("s").alias("c"), *[c.alias(n) for c, n in zip(complex_parts("s"), ("r", "i"))]).collect()
    for (s, want), row in zip(lits, got):
        if want is None:
            assert row["c"] is None and row["r"] is None and row["i"] is None, s
        else:
            assert (row["c"]["re"], row["c"]["im"]) == want, s
            assert (row["r"], row["i"]) == want, s


def test_seconds_to_ticks_is_exact(spark):
    cases = [
        ("1935619749.4975440", 19356197494975440, True),
        ("1935619749.49", 19356197494900000, True),
        ("1935619749", 19356197490000000, True),
        ("1935619749.49754401", None, False),
        ("1935619749.49754400", 19356197494975440, True),
        ("0.0000001", 1, True),
        ("-1.5", -15000000, True),
        ("1e3", None, False),
        ("abc", None, False),
        ("", None, False),
    ]
    df = spark.createDataFrame([(s,) for s, _, _ in cases], "s string")
    got = df.select(seconds_to_ticks("s").alias("t")).collect()
    for (s, ticks, exact), row in zip(cases, got):
        assert row["t"]["ticks"] == ticks, s
        assert row["t"]["exact"] == exact, s


def test_split_fields_trailing_modes(spark):
    df = spark.createDataFrame([("a, b ,c,",), (" a,,b , ,",), ("a",)], "s string")
    got = df.select(
        split_fields("s", "one").alias("one"), split_fields("s", "all").alias("all"), split_fields("s", "keep").alias("keep")
    ).collect()
    assert got[0]["one"] == ["a", "b", "c"]
    assert got[1]["one"] == ["a", "", "b", ""]
    assert got[1]["all"] == ["a", "", "b"]
    assert got[1]["keep"] == ["a", "", "b", "", ""]
    assert got[2]["all"] == ["a"]
