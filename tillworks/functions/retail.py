"""Business definitions shared by reports and models."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.numeric import indicator

# Assumed cost of goods as a fraction of list price.
COST_RATIO = Decimal("0.7")
# Ages are computed against a fixed year so that reruns are reproducible.
REPORTING_YEAR = 2026

# Gender codes in use: K (kadın) and E (erkek) are Turkish, the others English.
FEMALE_CODES = ("K", "F", "FEMALE")
MALE_CODES = ("E", "M", "MALE")


def estimated_cost(cost_ratio: Decimal = COST_RATIO) -> Column:
    """Estimate a line item's cost in exact decimals, so rounding never turns break-even into profit."""
    return F.col("unitprice") * F.col("amount") * F.lit(cost_ratio)


def profit(cost_ratio: Decimal = COST_RATIO) -> Column:
    return F.col("totalprice") - estimated_cost(cost_ratio)


def is_profit(cost_ratio: Decimal = COST_RATIO) -> Column:
    """Return 1 if a line item sold above cost, else 0. A null price or quantity also gives 0."""
    return indicator(F.col("totalprice") > estimated_cost(cost_ratio))


def age(reporting_year: int = REPORTING_YEAR) -> Column:
    """Return the age the customer reaches in the reporting year, without range validation."""
    return F.lit(reporting_year) - F.year("userbirthdate")


def normalize_gender(code: Column) -> Column:
    """Map a Turkish or English gender code to Female, Male or Other, ignoring case."""
    upper_code = F.upper(code)
    return (
        F.when(upper_code.isin(*FEMALE_CODES), "Female")
        .when(upper_code.isin(*MALE_CODES), "Male")
        .otherwise("Other")
    )


def gender_label(code: Column) -> Column:
    """Map K, E and null to display labels. Unexpected codes pass through so they stay visible."""
    return (
        F.when(code.isNull(), "Unknown")
        .when(code == "K", "Female")
        .when(code == "E", "Male")
        .otherwise(code)
    )
