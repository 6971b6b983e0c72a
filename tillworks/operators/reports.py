"""Aggregations for the sales dashboard panels.

Each panel reads a fact table of dimensions and the additive measures ``revenue``, ``line_count``
and ``profit_lines``. ``build_line_facts`` produces one fact per sales line, and ``roll_up``
pre-aggregates them for multiple panels in one scan. Panels give the same result on either input.

Counts refer to order lines, and strings are compared without normalization. Window functions run
only on aggregated data with one row per label, never on individual lines.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions import dates, retail
from tillworks.functions.bands import Bins, label_at
from tillworks.functions.numeric import sum_money, divide_or_zero, total
from tillworks.operators.ranking import top_k
from tillworks.runtime import checkpoint, create_summary_df

# Age and basket size bins for the dashboard. Panels differ in which bin edge is inclusive.
_AGE_EDGES = (0, 18, 25, 35, 45, 55, 65, 100)
_AGE_LABELS = ("<18", "18-25", "26-35", "36-45", "46-55", "56-65", "65+")
DEMOGRAPHIC_AGE_BANDS = Bins(_AGE_EDGES, _AGE_LABELS, closed="upper")
PYRAMID_AGE_BANDS = Bins(_AGE_EDGES, _AGE_LABELS, closed="lower")
REVENUE_AGE_BANDS = Bins(
    (0, 25, 35, 45, 55, 65, 100),
    ("<25", "25-35", "35-45", "45-55", "55-65", "65+"),
    closed="lower",
)
BASKET_SIZE_BANDS = Bins(
    (0, 50_000, 100_000, 150_000, 200_000, 300_000, 500_000, math.inf),
    ("0-50k", "50k-100k", "100k-150k", "150k-200k", "200k-300k", "300k-500k", "500k+"),
    closed="upper",
)

# Maps each ranking panel to its dimension column.
RANKING_DIMENSIONS = {
    "city": "city",
    "town": "town",
    "district": "district",
    "branch": "branch_id",
    "product": "itemcode",
}

Grain = tuple[str, ...]


def build_line_facts(
    sales: DataFrame,
    cost_ratio: Decimal = retail.COST_RATIO,
    reporting_year: int = retail.REPORTING_YEAR,
) -> DataFrame:
    """Add each measure and derived dimension whose source columns are present in ``sales``."""
    available_cols = set(sales.columns)
    derived_cols = {"line_count": F.lit(1)}
    if "totalprice" in available_cols:
        derived_cols["revenue"] = F.col("totalprice")
    if {"totalprice", "unitprice", "amount"} <= available_cols:
        derived_cols["profit_lines"] = retail.is_profit(cost_ratio)
    if "userbirthdate" in available_cols:
        derived_cols["age"] = retail.age(reporting_year)
    if "totalbasket" in available_cols:
        derived_cols["basket_size"] = BASKET_SIZE_BANDS.position(F.col("totalbasket"))
    return sales.withColumns(derived_cols)


def roll_up(facts: DataFrame, grains: Iterable[Grain]) -> dict[Grain, DataFrame]:
    """Aggregate the facts to each grain in a single scan using grouping sets."""
    grains = list(dict.fromkeys(grains))
    dimensions = list(dict.fromkeys(name for grain in grains for name in grain))
    summary = checkpoint(
        facts.groupingSets(grains, *dimensions).agg(
            F.grouping_id().alias("grain"),
            *map(_sum_measure, ("revenue", "line_count", "profit_lines")),
        )
    )

    def grouping_id(grain: Grain) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in grain
        )

    return {
        grain: summary.where(F.col("grain") == grouping_id(grain)) for grain in grains
    }


def overall_stats(facts: DataFrame) -> DataFrame:
    revenue = sum_money("revenue")
    order_count = F.count_distinct("orderid")
    return facts.agg(
        revenue.alias("total_revenue"),
        order_count.alias("total_orders"),
        F.count_distinct("userid").alias("total_customers"),
        divide_or_zero(revenue.cast("double"), order_count).alias("avg_order_value"),
    )


def revenue_over_time(facts: DataFrame) -> DataFrame:
    """Sum revenue for each calendar month and year with sales, numbered chronologically."""
    month = F.col("month")
    monthly_df = (
        facts.where(F.isnotnull("date_"))
        .groupBy(dates.month_index(F.col("date_")).alias("month"))
        .agg(_sum_measure("revenue"))
    )
    labels = {
        "month": dates.month_index_to_label(month),
        "year": dates.month_index_to_year(month).cast("string"),
    }
    periods = (
        _explode_panels(monthly_df, labels, "label")
        .groupBy("panel", "label")
        .agg(_sum_measure("revenue"), F.min(month).alias("month"))
    )
    return periods.select("panel", _row_number([month], "panel"), "label", "revenue")


def revenue_by_region(facts: DataFrame) -> DataFrame:
    regions = _sum_by_label(facts, {"region": F.col("region")}, "revenue")
    return regions.select(
        _row_number(_descending_sort_order("revenue"), "panel"), "label", "revenue"
    )


def top_revenue_rankings(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` locations, branches and products by revenue.

    Entries with the same name within a panel are aggregated together.
    """
    labels = {panel: F.col(column) for panel, column in RANKING_DIMENSIONS.items()}
    top_df = top_k(
        _sum_by_label(facts, labels, "revenue"),
        k,
        _descending_sort_order("revenue"),
        by=["panel"],
    )
    prefix = F.when(F.col("panel") == "product", "Product ").otherwise("")
    return top_df.select(
        "panel", "position", F.concat(prefix, "label").alias("label"), "revenue"
    )


def revenue_seasonality(facts: DataFrame) -> DataFrame:
    """Sum revenue by day of week and by month of year, across all years."""
    panels = {
        "weekday": (dates.weekday_number(F.col("date_")), dates.DAY_NAMES),
        "month": (F.month("date_"), dates.MONTH_NAMES),
    }
    return _build_fixed_panels(facts, panels, "revenue")


def revenue_by_age(facts: DataFrame, ages: Bins = REVENUE_AGE_BANDS) -> DataFrame:
    return _build_age_panel(facts, ages, "revenue").drop("panel")


def city_profit_rate(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` cities by line count, ranked by their share of profitable lines."""
    cities = (
        facts.where(F.isnotnull("city"))
        .groupBy(F.col("city").alias("label"))
        .agg(_sum_measure("line_count"), _sum_measure("profit_lines"))
        .withColumn("profit_rate", F.col("profit_lines") / F.col("line_count"))
    )
    top_cities = cities.orderBy(_descending_sort_order("line_count")).limit(k)
    return top_cities.select(
        _row_number(_descending_sort_order("profit_rate")),
        "label",
        "line_count",
        "profit_rate",
    )


def profit_distribution(facts: DataFrame) -> DataFrame:
    """Compute the count and share of unprofitable and profitable lines, omitting empty classes."""
    line_count = F.col("line_count")
    profit_lines = F.col("profit_lines")
    class_counts = F.map_filter(
        F.create_map(
            F.lit("No Profit"), line_count - profit_lines, F.lit("Profit"), profit_lines
        ),
        lambda _, count: count > 0,
    )
    return (
        facts.agg(_sum_measure("line_count"), _sum_measure("profit_lines"))
        .select(
            line_count.alias("lines"),
            F.posexplode(class_counts).alias("index", "label", "line_count"),
        )
        .selectExpr(
            "index + 1 AS position",
            "label",
            "line_count",
            "line_count / lines AS share",
        )
    )


def demographics(facts: DataFrame, ages: Bins = DEMOGRAPHIC_AGE_BANDS) -> DataFrame:
    """Count lines by gender (most frequent first) and by age group."""
    labels = {"gender": retail.gender_label(F.col("usergender"))}
    genders = _sum_by_label(facts, labels, "line_count").select(
        "panel",
        _row_number(_descending_sort_order("line_count"), "panel"),
        "label",
        "line_count",
    )
    return genders.unionByName(_build_age_panel(facts, ages, "line_count"))


def age_pyramid(facts: DataFrame, ages: Bins = PYRAMID_AGE_BANDS) -> DataFrame:
    """Count lines for male and female customers in each age group."""
    gender = retail.normalize_gender(F.col("usergender"))
    line_count = F.col("line_count")
    gender_cols = {
        "male": F.when(gender == "Male", line_count),
        "female": F.when(gender == "Female", line_count),
    }
    return _build_age_panel(facts.withColumns(gender_cols), ages, *gender_cols).drop(
        "panel"
    )


def basket_distribution(facts: DataFrame) -> DataFrame:
    panel = {"basket": (F.col("basket_size"), BASKET_SIZE_BANDS.labels)}
    return _build_fixed_panels(facts, panel, "line_count").drop("panel")


def _sum_measure(measure: str) -> Column:
    return (sum_money(measure) if measure == "revenue" else total(measure)).alias(
        measure
    )


def _descending_sort_order(measure: str) -> list[Column]:
    return [F.desc(measure), F.asc("label")]


def _row_number(order_by: Sequence[Column], *partition_cols: str) -> Column:
    return (
        F.row_number()
        .over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        .alias("position")
    )


def _explode_panels(
    facts: DataFrame, keys: Mapping[str, Column], key_col: str
) -> DataFrame:
    """Explode each fact into one row per panel, with its key in ``key_col``. Drop null keys."""
    panel_structs = (
        F.struct(F.lit(panel).alias("panel"), key.alias(key_col))
        for panel, key in keys.items()
    )
    return facts.select("*", F.inline(F.array(*panel_structs))).where(
        F.isnotnull(key_col)
    )


def _sum_by_label(
    facts: DataFrame, labels: Mapping[str, Column], measure: str
) -> DataFrame:
    return (
        _explode_panels(facts, labels, "label")
        .groupBy("panel", "label")
        .agg(_sum_measure(measure))
    )


def _build_fixed_panels(
    facts: DataFrame, panels: Mapping[str, tuple[Column, Sequence[str]]], *measures: str
) -> DataFrame:
    """Aggregate facts into panels defined as ``(position, labels)``, zero-filling empty positions."""
    all_positions_df = create_summary_df(
        facts.sparkSession,
        [
            (panel, i + 1)
            for panel, (_, labels) in panels.items()
            for i in range(len(labels))
        ],
        "panel string, position int",
    )
    label = F.coalesce(
        *(
            F.when(F.col("panel") == panel, label_at(labels, F.col("position")))
            for panel, (_, labels) in panels.items()
        )
    )
    return (
        _explode_panels(
            facts,
            {panel: position for panel, (position, _) in panels.items()},
            "position",
        )
        .unionByName(all_positions_df, allowMissingColumns=True)
        .groupBy("panel", "position")
        .agg(*map(_sum_measure, measures))
        .select("panel", "position", label.alias("label"), *measures)
    )


def _build_age_panel(facts: DataFrame, ages: Bins, *measures: str) -> DataFrame:
    return _build_fixed_panels(
        facts, {"age": (ages.position(F.col("age")), ages.labels)}, *measures
    )
