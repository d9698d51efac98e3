"""The product-category rule, as one SQL expression used everywhere.

The rule is written once as SQL text over four text arguments. The DataFrame
form (:func:`product_category`) evaluates that text with ``F.expr``; the SQL
form (:func:`register_product_category`) registers it as a temporary SQL
function. Both run as JVM expressions inside whole-stage code generation, and
both give exactly the same answers.

Rule. Integers are read after trimming white space: an optional sign and ASCII
digits, however many, anything else unreadable. spend = income * spendingScore / 100 in
integer arithmetic, truncated toward zero. Gender
exactly 'Male' (case and spaces matter) takes the men's branch; anything else,
null included, takes the women's branch. spend > 50 picks the accessories
label without reading age; otherwise age < 30 picks the first label of the
pair and age >= 30 the second. A number the rule reads that is null or
unreadable gives a null category.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The six product categories, exactly as published (note "Women Handbags" has
# no apostrophe and "wear" is lower case).
MEN_HIGH_SPEND = "Men's Watches and Fashion Accessories"
MEN_YOUNG = "Men's Sports and Active wear"
MEN_OLDER = "Men's Festive wear"
WOMEN_HIGH_SPEND = "Women Handbags and Jewellery"
WOMEN_YOUNG = "Women's Western wear"
WOMEN_OLDER = "Women's Ethnic wear"
CATEGORIES = [MEN_HIGH_SPEND, MEN_YOUNG, MEN_OLDER, WOMEN_HIGH_SPEND, WOMEN_YOUNG, WOMEN_OLDER]

# The gender text that selects the men's branch.
MEN_GENDER = "Male"


@dataclass(frozen=True)
class CategoryRule:
    """Thresholds of the rule; the defaults are the published ones."""

    spend_above: int = 50
    young_below: int = 30


DEFAULT_RULE = CategoryRule()

# Integer text inside SQL: raw literal, so backslashes reach the regex engine.
_INT_RE = r"'^\s*([+-]?[0-9]+)\s*$'"
# Longer integers count as the smallest (or largest negative) one with a digit more. Two of these still multiply
# within 38 digits, and the product is on the same side of every threshold.
_RULE_DIGITS = 18
# A spend of such an integer and any other but zero is beyond 64 bits, as its exact value is.
_SPEND_DIGITS = 21
# Products whose truncated hundredth fits a 64-bit spend lie strictly between
# these bounds: (2^63) * 100 above, and -(2^63 + 1) * 100 below.
_SPEND_ABOVE = "922337203685477580800"
_SPEND_BELOW = "-922337203685477580900"


def _sql_quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def integer_sql(arg: str, digits: int = _RULE_DIGITS) -> str:
    """SQL for the integer in a text, null when there is none; beyond so many digits, a stand-in with the same sign."""
    text = f"regexp_extract({arg}, r{_INT_RE}, 1)"
    longer = f"CAST(IF(startswith({text}, '-'), '-', '') || '1{'0' * digits}' AS DECIMAL(38,0))"
    return f"IF(length(ltrim('+-0', {text})) > {digits}, {longer}, try_cast({text} AS DECIMAL(38,0)))"


def _product_sql(income: str, score: str, digits: int = _RULE_DIGITS) -> str:
    return f"try_multiply({integer_sql(income, digits)}, {integer_sql(score, digits)})"


def spend_sql(income: str, score: str) -> str:
    """SQL for spend = income * score / 100, truncated toward zero, as BIGINT."""
    p = _product_sql(income, score, _SPEND_DIGITS)
    return f"(CASE WHEN {p} < {_SPEND_ABOVE} AND {p} > {_SPEND_BELOW} THEN {p} div 100 END)"


def category_sql(gender: str, age: str, income: str, score: str, rule: CategoryRule = DEFAULT_RULE) -> str:
    """SQL text of the category rule over four text arguments."""
    product = _product_sql(income, score)
    men = f"({gender} <=> {_sql_quote(MEN_GENDER)})"
    # spend > t with truncation toward zero is product >= (t + 1) * 100.
    high = f"{product} >= {(rule.spend_above + 1) * 100}"
    age_int = integer_sql(age)

    def pick(m: str, w: str) -> str:
        return f"IF({men}, {_sql_quote(m)}, {_sql_quote(w)})"

    return (
        "(CASE"
        f" WHEN {product} IS NULL THEN CAST(NULL AS STRING)"
        f" WHEN {high} THEN {pick(MEN_HIGH_SPEND, WOMEN_HIGH_SPEND)}"
        f" WHEN {age_int} IS NULL THEN CAST(NULL AS STRING)"
        f" WHEN {age_int} < {rule.young_below} THEN {pick(MEN_YOUNG, WOMEN_YOUNG)}"
        f" ELSE {pick(MEN_OLDER, WOMEN_OLDER)} END)"
    )


def _ref(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def product_category(
    gender: str = "gender",
    age: str = "age",
    income: str = "income",
    score: str = "spendingScore",
    rule: CategoryRule = DEFAULT_RULE,
) -> Column:
    """The category of four text columns (given by name)."""
    return F.expr(category_sql(_ref(gender), _ref(age), _ref(income), _ref(score), rule))


def whole_number(name: str) -> Column:
    """The integer in a text column as the rule reads it, for comparisons with small numbers."""
    return F.expr(integer_sql(_ref(name)))


def estimated_spend(income: str = "income", score: str = "spendingScore") -> Column:
    """Annual spend in thousands: income * score / 100, truncated, BIGINT."""
    return F.expr(spend_sql(_ref(income), _ref(score)))


SQL_FUNCTION_NAME = "productCategory"


def register_product_category(spark: SparkSession, name: str = SQL_FUNCTION_NAME, rule: CategoryRule = DEFAULT_RULE) -> str:
    """Register the rule as temporary SQL function ``name(gender, age, income, spendingScore)``."""
    body = category_sql("gender", "age", "income", "spendingScore", rule)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}"
        "(gender STRING, age STRING, income STRING, spendingScore STRING) "
        f"RETURNS STRING RETURN {body}"
    )
    return name
