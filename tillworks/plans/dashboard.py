"""Sales dashboard jobs: one per panel, plus a refresh job that publishes all panels."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators import pareto, reports
from tillworks.operators.reports import Grain
from tillworks.operators.sales import LINE_MEASURES
from tillworks.operators.timeseries import forecast_linear_trend
from tillworks.runtime import checkpoint, run_concurrently
from tillworks.sources.output import Output, collect_summary_records
from tillworks.sources.tables import read_sales


def overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total revenue, order count, customer count and average order value."""
    return reports.overall_stats(
        _load_facts(spark, data_dir, "totalprice", "orderid", "userid")
    )


def revenue_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue for each calendar month and each year."""
    return reports.revenue_over_time(
        _load_facts(spark, data_dir, "totalprice", "date_")
    )


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all regions by revenue."""
    return reports.revenue_by_region(
        _load_facts(spark, data_dir, "totalprice", "region")
    )


def top_revenue_rankings(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """List the top cities, towns, districts, branches and products by revenue."""
    facts = _load_facts(
        spark, data_dir, "totalprice", *reports.RANKING_DIMENSIONS.values()
    )
    return reports.top_revenue_rankings(facts, top)


def revenue_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by day of the week and by month of the year."""
    return reports.revenue_seasonality(
        _load_facts(spark, data_dir, "totalprice", "date_")
    )


def revenue_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by customer age group."""
    return reports.revenue_by_age(
        _load_facts(spark, data_dir, "totalprice", "userbirthdate")
    )


def city_profit_rate(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Report the share of profitable order lines in the highest-volume cities."""
    return reports.city_profit_rate(
        _load_facts(spark, data_dir, "city", *LINE_MEASURES), top
    )


def profit_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profitable and unprofitable order lines."""
    return reports.profit_distribution(_load_facts(spark, data_dir, *LINE_MEASURES))


def demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines by customer gender and by age group."""
    return reports.demographics(
        _load_facts(spark, data_dir, "usergender", "userbirthdate")
    )


def age_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines for male and female customers in each age group."""
    return reports.age_pyramid(
        _load_facts(spark, data_dir, "usergender", "userbirthdate")
    )


def basket_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines by basket total bucket."""
    return reports.basket_distribution(_load_facts(spark, data_dir, "totalbasket"))


def pareto_customers(spark: SparkSession, data_dir: str, top: int = 50) -> DataFrame:
    """Report the top customers by revenue and the revenue share of the top 20% of customers."""
    facts = _load_facts(spark, data_dir, "totalprice", "userid")
    return pareto.summarize_top_customers(pareto.compute_customer_revenue(facts), top)


def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every customer by revenue, with the cumulative share of total customer revenue."""
    facts = _load_facts(spark, data_dir, "totalprice", "userid")
    return pareto.compute_pareto_curve(pareto.compute_customer_revenue(facts))


@dataclass(frozen=True)
class _Chart:
    """A label/value chart's report function, value column, input grains and panel names."""

    report: Callable[[DataFrame], DataFrame]
    value: str
    grains: tuple[Grain, ...]
    panels: tuple[str, ...] = ("all",)


_DAY_AND_REGION = ("date_", "region")
_PEOPLE = ("age", "usergender")
_CUSTOMERS = ("userid",)
_RANKING_GRAINS = tuple((column,) for column in reports.RANKING_DIMENSIONS.values())
_CHARTS = (
    _Chart(reports.revenue_over_time, "revenue", (_DAY_AND_REGION,), ("month", "year")),
    _Chart(reports.revenue_by_region, "revenue", (_DAY_AND_REGION,)),
    _Chart(
        reports.top_revenue_rankings,
        "revenue",
        _RANKING_GRAINS,
        tuple(reports.RANKING_DIMENSIONS),
    ),
    _Chart(
        reports.revenue_seasonality, "revenue", (_DAY_AND_REGION,), ("weekday", "month")
    ),
    _Chart(reports.revenue_by_age, "revenue", (_PEOPLE,)),
    _Chart(reports.profit_distribution, "line_count", (_PEOPLE,)),
    _Chart(reports.demographics, "line_count", (_PEOPLE,), ("gender", "age")),
    _Chart(reports.basket_distribution, "line_count", (("basket_size",),)),
    _Chart(reports.city_profit_rate, "profit_rate", (("city",),)),
)
_DASHBOARD_INPUT_COLUMNS = (
    *(
        "orderid",
        "userid",
        "date_",
        "region",
        "usergender",
        "userbirthdate",
        "totalbasket",
    ),
    *LINE_MEASURES,
    *reports.RANKING_DIMENSIONS.values(),
)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute all dashboard panels from one snapshot of the sales table and publish them as JSON.

    One scan feeds all charts, and a second counts distinct orders and customers. Nothing is written
    until every panel is ready. Returns the chart data and KPIs as a single long-format DataFrame.
    """
    facts = _load_facts(spark, data_dir, *_DASHBOARD_INPUT_COLUMNS)
    writer = Output.open(spark, output_dir, data_dir)
    rollups = reports.roll_up(
        facts, [_CUSTOMERS, *(grain for chart in _CHARTS for grain in chart.grains)]
    )

    def build_all_charts() -> DataFrame:
        chart_dfs = (_build_chart_rows(chart, rollups) for chart in _CHARTS)
        return checkpoint(
            reduce(DataFrame.unionByName, chart_dfs, _build_kpi_rows(facts))
        )

    daily_revenue = rollups[_DAY_AND_REGION].withColumnRenamed("revenue", "totalprice")
    charts_df, pyramid_records, top_customers, forecast_records = run_concurrently(
        spark,
        build_all_charts,
        lambda: collect_summary_records(
            reports.age_pyramid(rollups[_PEOPLE]), ["position"]
        ),
        lambda: collect_summary_records(
            pareto.summarize_top_customers(
                pareto.compute_customer_revenue(rollups[_CUSTOMERS])
            ),
            ["position"],
        ),
        lambda: collect_summary_records(
            forecast_linear_trend(daily_revenue, "region"), ["region"]
        ),
    )

    documents = {
        **_build_chart_documents(collect_summary_records(charts_df, ["position"])),
        "age_pyramid": _records_to_lists(
            pyramid_records, labels="label", male="male", female="female"
        ),
        "pareto_customers": _build_pareto_document(top_customers),
        "regional_forecast": {
            record.pop("region"): record for record in forecast_records
        },
    }
    for name, document in documents.items():
        writer.document(f"panels/{name}", document)
    writer.document("dashboard", documents)
    return charts_df


def _load_facts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return reports.build_line_facts(read_sales(spark, data_dir, *columns))


def _build_chart_rows(chart: _Chart, rollups: dict[Grain, DataFrame]) -> DataFrame:
    report_df = chart.report(
        reduce(DataFrame.union, (rollups[grain] for grain in chart.grains))
    )
    return report_df.select(
        F.lit(chart.report.__name__).alias("report"),
        "panel" if "panel" in report_df.columns else F.lit("all").alias("panel"),
        "position",
        "label",
        F.col(chart.value).cast("double").alias("value"),
    )


def _build_kpi_rows(facts: DataFrame) -> DataFrame:
    stats = reports.overall_stats(facts)
    kpi_map = F.map_from_arrays(
        F.lit(stats.columns),
        F.array(*(F.col(name).cast("double") for name in stats.columns)),
    )
    return stats.select(
        F.posexplode(kpi_map).alias("index", "label", "value")
    ).selectExpr(
        "'overall_stats' AS report",
        "'all' AS panel",
        "index + 1 AS position",
        "label",
        "value",
    )


def _build_chart_documents(records: list[dict]) -> dict[str, dict]:
    """Build each panel's labels and values, including empty panels to overwrite stale output."""
    panels_by_report = {"overall_stats": ("all",)} | {
        chart.report.__name__: chart.panels for chart in _CHARTS
    }
    documents = {}
    for report, panels in panels_by_report.items():
        for panel in panels:
            panel_records = [
                row
                for row in records
                if (row["report"], row["panel"]) == (report, panel)
            ]
            name = report if panel == "all" else f"{report}_{panel}"
            documents[name] = _records_to_lists(
                panel_records, labels="label", values="value"
            )
    return documents


def _records_to_lists(records: list[dict], **fields: str) -> dict[str, list]:
    return {
        name: [record[field] for record in records] for name, field in fields.items()
    }


def _build_pareto_document(top_customers: list[dict]) -> dict:
    list_fields = {
        "labels": "userid",
        "values": "revenue",
        "cumulative_pct": "cumulative_pct",
    }
    per_customer_fields = {"position", *list_fields.values()}
    first_record = {
        name: value for row in top_customers[:1] for name, value in row.items()
    }
    return _records_to_lists(top_customers, **list_fields) | {
        name: value
        for name, value in first_record.items()
        if name not in per_customer_fields
    }
