"""The category rule and spend estimate, on hand-written profiles with known answers."""

import pytest
from pyspark.sql import functions as F

from mallflow.functions.numbers import read_decimal, read_integer
from tests.plan_text import plan_text
from mallflow.functions.rules import CATEGORIES, estimated_spend, product_category, register_product_category

# Made-up profiles for the test: (gender, age, income, spendingScore, expected category)
CASES = [
    ("Male", "29", "51", "100", "Men's Watches and Fashion Accessories"),  # 5100 is the lowest product above 50
    ("Male", "29", "50", "100", "Men's Sports and Active wear"),
    ("Male", "30", "51", "99", "Men's Festive wear"),  # 50.49 truncates to 50
    ("Female", "29", "51", "99", "Women's Western wear"),
    ("Female", "30", "51", "99", "Women's Ethnic wear"),
    ("Female", "44", "83", "64", "Women Handbags and Jewellery"),
    ("male", "20", "10", "10", "Women's Western wear"),  # only exactly 'Male' is the men's branch
    (None, "40", "10", "10", "Women's Ethnic wear"),
    ("Male ", "40", "10", "10", "Women's Ethnic wear"),
    ("Male", "x", "90", "90", "Men's Watches and Fashion Accessories"),  # age not read
    ("Male", "x", "10", "10", None),
    ("Male", "20", None, "10", None),
    ("Male", "20", "n/a", "10", None),
    ("Male", " 20", "10", "10", "Men's Sports and Active wear"),  # padding is allowed
    ("Male", "20", "50000", "50000", "Men's Watches and Fashion Accessories"),  # no 32-bit wrap
    ("Male", "20", "2147483647", "2147483647", "Men's Watches and Fashion Accessories"),
    ("Male", "29.5", "10", "10", None),
    ("Female", "-1", "10", "10", "Women's Western wear"),
    ("Female", "", "10", "10", None),
    ("Male", "+29", "-51", "100", "Men's Sports and Active wear"),  # negative spend is not above 50
    ("Male", "29", "9" * 60, "8" * 60, "Men's Watches and Fashion Accessories"),  # integers of any length
    ("Male", "9" * 60, "-" + "9" * 60, "8" * 60, "Men's Festive wear"),
    ("Male", "-" + "9" * 60, "9" * 60, "0", "Men's Sports and Active wear"),
    ("Male", "29", "0" * 60 + "51", "+100", "Men's Watches and Fashion Accessories"),
]

SCHEMA = "gender string, age string, income string, spendingScore string, expected string"


def test_rule_cases(spark):
    df = spark.createDataFrame(CASES, SCHEMA)
    got = df.select(product_category().alias("c"), "expected").collect()
    for (c, expected), case in zip(got, CASES):
        assert c == expected, case


def test_sql_function_equals_column(spark):
    df = spark.createDataFrame(CASES, SCHEMA)
    df.createOrReplaceTempView("rule_cases")
    register_product_category(spark)
    got = spark.sql("SELECT productCategory(gender, age, income, spendingScore) AS c, expected FROM rule_cases").collect()
    assert [r.c for r in got] == [r.expected for r in got]


def test_labels_are_six_distinct():
    assert len(set(CATEGORIES)) == 6


@pytest.mark.parametrize(
    "income,score,spend",
    [
        ("51", "100", 51),
        ("50", "102", 51),
        ("5099", "1", 50),
        ("5100", "1", 51),
        ("-5099", "1", -50),
        (" 7 ", "100", 7),
        ("7", None, None),
        ("1e2", "1", None),
        ("244", "3780070506907695003", 9223372036854775807),  # spend is exactly the 64-bit maximum
        ("9223372036854775807", "9223372036854775807", None),  # no 64-bit spend exists
        ("9" * 60, "1", None),
        ("-" + "9" * 60, "9" * 60, None),
        ("9" * 60, "0", 0),
        ("922337203685477580799", "1", 9223372036854775807),
    ],
)
def test_spend_truncates_toward_zero(spark, income, score, spend):
    df = spark.createDataFrame([(income, score)], "income string, spendingScore string")
    assert df.select(estimated_spend().alias("s")).first().s == spend


@pytest.mark.parametrize(
    "text,value",
    [("12", 12), (" 12 ", 12), ("+12", 12), ("-12", -12), ("1.0", None), ("x", None), ("", None), (None, None), ("١٢", None), ("99999999999999999999", None)],
)
def test_read_integer(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(read_integer("t").alias("v")).first().v == value


@pytest.mark.parametrize(
    "text,value",
    [("100", 100.0), (" 100 ", 100.0), ("1e2", 100.0), ("100.5", 100.5), (".5", 0.5), ("-3", -3.0), ("NaN", None), ("Infinity", None), ("abc", None), ("١٠٠", None), ("", None), ("1,0", None)],
)
def test_read_decimal(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(read_decimal("t").alias("v")).first().v == value


def test_rule_stays_in_the_jvm(spark):
    df = spark.createDataFrame(CASES, SCHEMA).select(product_category().alias("c"))
    plan = plan_text(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert df.where(F.col("c").isNotNull()).count() == sum(1 for c in CASES if c[4] is not None)
