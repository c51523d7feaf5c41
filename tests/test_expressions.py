"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from dormant.functions.ids import normalize_member_id, with_normalized_id
from dormant.functions.maths import dimension_mean, round_half_even
from dormant.functions.text import is_alert, parse_yes_no, second_dot_field
from dormant.operators.features import benefit_to_income_expr, near_maturity_expr, paid_ratio_expr


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_normalize_member_id(spark):
    cases = {
        "7601445.0": "7601445",
        " 007 ": "7",
        "\t01003123456\n": "1003123456",
        "0": "0",
        "-12": "-12",
        "1.5": None,
        "abc": None,
        "": None,
        "N/A": None,
        "-": None,
        "1.5E9": "1500000000",
        "1.5E9x": None,
        "1" * 40 + "X": None,
        "9223372036854775807": "9223372036854775807",
        "9223372036854775808": None,
        "10.000": "10",
        None: None,
    }
    df = _one_col(spark, list(cases))
    got = {r["x"]: r["y"] for r in df.select("x", normalize_member_id("x").alias("y")).collect()}
    assert got == cases


def test_normalized_ids_are_equal_for_equivalent_raw_ids(spark):
    df = _one_col(spark, ["1003123456", " 01003123456 ", "1003123456.0", "1003123456.00 "])
    assert {r[0] for r in df.select(normalize_member_id("x")).collect()} == {"1003123456"}


def test_parse_yes_no(spark):
    cases = {"Si": True, "SI": True, "si": True, "1": True, "Sí": False, " Si": False, "true": False, "No": False, "": False, None: False}
    df = _one_col(spark, list(cases))
    assert {r["x"]: r["y"] for r in df.select("x", parse_yes_no("x").alias("y")).collect()} == cases


def test_second_dot_field(spark):
    cases = {
        "3. High": "High",
        "3.High": "High",
        " 2. Medium ": "Medium",
        "3. High. Reviewed": "High",
        "4. Top.": "Top",
        "0. ": "",
        "Medium": None,
        None: None,
    }
    df = _one_col(spark, list(cases))
    assert {r["x"]: r["y"] for r in df.select("x", second_dot_field("x").alias("y")).collect()} == cases


def test_is_alert(spark):
    cases = {" CON ALERTA ": 1, "Con alerta: payment habit flagged": 1, "con alerta": 1, "Sin información": 0, "SIN ALERTA": 0, "": 0, None: 0}
    df = _one_col(spark, list(cases))
    assert {r["x"]: r["y"] for r in df.select("x", is_alert("x").alias("y")).collect()} == cases


def test_round_half_even_rounds_the_binary_value(spark):
    df = _one_col(spark, [0.5015, 0.0005, 0.0015, 2.5], "double")
    got = [r[0] for r in df.select(round_half_even("x", 3)).collect()]
    assert got == [0.501, 0.0, 0.002, 2.5]


def test_paid_ratio(spark):
    df = spark.createDataFrame(
        [(30.0, 5.0), (100.0, 5.0), (None, 0.0), (30.0, None), (None, 2.0), (-12.0, 1.0)],
        "instalments_paid double, tenure_years double",
    )
    got = [r[0] for r in df.select(paid_ratio_expr()).collect()]
    assert got == [0.5, 1.0, 0.0, None, None, -1.0]


def test_near_maturity(spark):
    df = _one_col(spark, [-1, 0, 90, 91, None], "int").withColumnRenamed("x", "months_to_maturity")
    assert [r[0] for r in df.select(near_maturity_expr()).collect()] == [0, 1, 1, 0, None]


def test_benefit_to_income(spark):
    df = spark.createDataFrame(
        [(1.0, 3.0), (5.0, 0.0), (-5.0, 10.0), (None, 3.0), (2.0, None)], "benefit_value double, income double"
    )
    assert [r[0] for r in df.select(benefit_to_income_expr()).collect()] == [0.333, None, None, None, None]


def test_dimension_mean(spark):
    df = spark.createDataFrame([(0.2, None, 0.6), (None, None, None), (1.0, 0.0, None)], "a double, b double, c double")
    got = [r[0] for r in df.select(dimension_mean(["a", "b", "c"])).collect()]
    assert got[0] == pytest.approx(0.4)
    assert got[1] is None
    assert got[2] == pytest.approx(0.5)


def test_no_python_udf_in_expressions(spark):
    df = _one_col(spark, ["1"])
    plan = df.select(normalize_member_id("x"), parse_yes_no("x"), second_dot_field("x"), is_alert("x"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None


def test_canonical_ids_skip_the_patterns(spark):
    ids = spark.range(1).select(F.col("id").cast("string").alias("x"))
    plan = ids.select(normalize_member_id("x"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("bigint") < plan.index("regexp_replace")


def test_id_rule_keeps_row_code_small(spark):
    """The JVM never optimises a method of more than 8,000 bytes."""
    ids = spark.range(3).select(F.col("id").cast("string").alias("member_id"))
    plan = with_normalized_id(ids).where(F.col("member_id").isNotNull())._jdf.queryExecution().executedPlan()
    code = spark.sparkContext._jvm.org.apache.spark.sql.execution.debug.package.codegenString(plan)
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000
