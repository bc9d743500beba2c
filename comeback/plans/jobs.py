"""Retention jobs: build the stored tables, export the results, run the reports."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comeback.config import DEFAULT_CONFIG, RetentionConfig
from comeback.operators import (
    baskets, campaigns, clean_orders, cohorts, cube, customers, forecast, populations, profiling, purchases, reports, repeat_drivers, segments,
)
from comeback.session import pinned
from comeback.sources.results import export_csv, read_csv, result_path
from comeback.sources.schemas import ROW_COUNT_LABELS, SCHEMAS
from comeback.sources.store import replace_pair, replace_table, stored
from comeback.sources.tables import Inputs, SchemaError, conform, table_path

_L, _D, _S, _DATE = T.LongType(), T.DoubleType(), T.StringType(), T.DateType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# The seven exported results: file name and the columns read back from it.
RESULT_SCHEMAS: dict[str, T.StructType] = {
    "rfm_summary": _schema(
        ("customer_segment", _S), ("customer_count", _L), ("pct_of_customers", _D), ("avg_recency_days", _D),
        ("avg_orders", _D), ("avg_revenue", _D), ("total_segment_revenue", _D), ("repeat_buyers_in_segment", _L),
    ),
    "category_repeat": _schema(
        ("category", _S), ("total_customers", _L), ("repeat_customers", _L), ("repeat_rate_pct", _D)
    ),
    "review_repeat": _schema(
        ("review_score", _L), ("total_customers", _L), ("repeat_customers", _L), ("repeat_rate_pct", _D),
        ("avg_customer_revenue", _D),
    ),
    "cohort_data": _schema(
        ("cohort", _S), ("cohort_sort", _S), ("month_number", _L), ("month_label", _S), ("retention_rate_pct", _D)
    ),
    "clv_by_segment": _schema(
        ("customer_segment", _S), ("customer_count", _L), ("avg_clv", _D), ("avg_orders", _D),
        ("avg_order_value", _D), ("avg_days_inactive", _D), ("total_segment_revenue", _D), ("revenue_share_pct", _D),
    ),
    "time_to_return": _schema(("return_window", _S), ("customers", _L), ("pct_of_repeat_customers", _D)),
    "kpi_summary": _schema(
        ("total_customers", _L), ("repeat_customers", _L), ("repeat_rate_pct", _D), ("single_purchase_customers", _L),
        ("avg_customer_ltv", _D), ("avg_order_value", _D), ("avg_days_since_purchase", _D), ("total_revenue", _D),
        ("max_orders_one_customer", _L),
    ),
}


def build_customer_master_table(inputs: Inputs, cfg: RetentionConfig = DEFAULT_CONFIG, database: str | None = None) -> DataFrame:
    m = customers.customer_master(inputs.shop_orders, inputs.buyers, inputs.order_payments, cfg)
    return replace_table(m, "customer_master", database=database)


def build_rfm_segments_table(master: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG, database: str | None = None) -> DataFrame:
    return replace_table(segments.rfm_segments(master, cfg), "rfm_segments", database=database)


def build_cohort_retention_table(inputs: Inputs, cfg: RetentionConfig = DEFAULT_CONFIG, database: str | None = None) -> DataFrame:
    c = cohorts.cohort_retention(inputs.shop_orders, inputs.buyers, cfg)
    return replace_table(c, "cohort_retention", database=database)


def build_clean_orders_table(inputs: Inputs, database: str | None = None) -> DataFrame:
    """Store usable orders as ``clean_orders`` and the others, with their faults, as ``rejected_orders``."""
    checked = clean_orders.checked_orders(inputs.shop_orders, inputs.buyers, inputs.order_payments, inputs.order_lines)
    accepted, rejected = ("clean_orders", clean_orders.CLEAN_COLUMNS), ("rejected_orders", clean_orders.REJECTED_COLUMNS)
    return replace_pair(checked, "size(faults) = 0", accepted, rejected, database=database)[0]


def also_bought_products(inputs: Inputs, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    return baskets.also_bought(purchases_of(inputs, cfg), inputs.order_lines)


def purchases_of(inputs: Inputs, cfg: RetentionConfig = DEFAULT_CONFIG, *columns: str) -> DataFrame:
    return populations.purchases(inputs.shop_orders, inputs.buyers, cfg, *columns)


def build_reengagement_campaign_table(inputs: Inputs, cfg: RetentionConfig = DEFAULT_CONFIG, database: str | None = None) -> DataFrame:
    orders, buyers, payments = inputs.shop_orders, inputs.buyers, inputs.order_payments
    rfm = segments.rfm_segments(customers.customer_master(orders, buyers, payments, cfg), cfg)
    campaign = campaigns.reengagement_campaign(rfm, orders, buyers, payments, inputs.order_lines, also_bought_products(inputs, cfg), cfg)
    return replace_table(campaign, "reengagement_campaign", database=database)


def build_customer_value_forecast_table(inputs: Inputs, cfg: RetentionConfig = DEFAULT_CONFIG, database: str | None = None) -> DataFrame:
    facts = forecast.purchase_facts(inputs.shop_orders, inputs.buyers, inputs.order_payments, inputs.order_reviews, cfg)
    return replace_table(forecast.customer_value_forecast(facts), "customer_value_forecast", database=database)


def build_dashboard_cube_table(inputs: Inputs, cfg: RetentionConfig = DEFAULT_CONFIG, database: str | None = None) -> DataFrame:
    rfm = segments.rfm_segments(customers.customer_master(inputs.shop_orders, inputs.buyers, inputs.order_payments, cfg), cfg)
    bought = purchases_of(inputs, cfg, "customer_state")
    figures = cube.dashboard_cube(bought, rfm, inputs.order_lines, inputs.products, inputs.category_translation)
    return replace_table(figures, "dashboard_cube", database=database)


def report_results(
    inputs: Inputs, master: DataFrame, rfm: DataFrame, cohort_table: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG
) -> dict[str, DataFrame]:
    """The seven dashboard results, each in its report order."""
    gaps = purchases.first_to_second_purchase(inputs.shop_orders, inputs.buyers, cfg)
    scored = segments.join_segments(rfm, master)
    return {
        "rfm_summary": segments.rfm_segment_summary(rfm).orderBy(
            F.col("total_segment_revenue").desc(), "customer_segment"
        ),
        "category_repeat": repeat_drivers.category_repeat_rate(
            inputs.shop_orders, inputs.buyers, inputs.order_lines, inputs.products, inputs.category_translation, cfg
        ),
        "review_repeat": repeat_drivers.review_repeat_rate(
            inputs.shop_orders, inputs.buyers, inputs.order_reviews, master, cfg
        ),
        "cohort_data": cohorts.cohort_export(cohort_table, cfg),
        "clv_by_segment": segments.clv_by_segment(scored).orderBy(F.col("avg_clv").desc(), "customer_segment"),
        "time_to_return": purchases.time_to_return(gaps, cfg),
        "kpi_summary": customers.kpi_summary(master),
    }


def export_results(results: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each result as a header CSV under ``out_dir`` and list what the files hold."""
    spark = next(iter(results.values())).sparkSession
    for name, df in results.items():
        export_csv(df, result_path(out_dir, name))
    return result_shapes(spark, out_dir, list(results))


def result_shapes(spark: SparkSession, out_dir: str, names: list[str] | None = None) -> DataFrame:
    """Row and column count of each exported file, read back from the files."""
    names = names or list(RESULT_SCHEMAS)
    read = {}
    for name in names:
        path = result_path(out_dir, name)
        read[name] = spark.read.option("header", True).csv(path)
    return reports.result_shapes(read)


def read_result(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return read_csv(spark, result_path(out_dir, name), RESULT_SCHEMAS[name], name)


def export_retention_results(inputs: Inputs, out_dir: str, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Compute the seven results from the inputs and write them as CSV files."""
    master = pinned(customers.customer_master(inputs.shop_orders, inputs.buyers, inputs.order_payments, cfg))
    scored = pinned(segments.scored_master(master, cfg))
    rfm = scored.select(*segments.RFM_COLUMNS)
    results = report_results(inputs, master, rfm, cohorts.cohort_retention(inputs.shop_orders, inputs.buyers, cfg), cfg)
    results["clv_by_segment"] = segments.clv_by_segment(scored).orderBy(F.col("avg_clv").desc(), "customer_segment")
    return export_results(results, out_dir)


def retention_refresh_run(
    inputs: Inputs, out_dir: str, cfg: RetentionConfig = DEFAULT_CONFIG, database: str | None = None
) -> DataFrame:
    """Rebuild customer_master, rfm_segments and cohort_retention in order, then export the results.

    Every step replaces its output whole, so a run stopped at any point and
    started again ends in the same tables and files.
    """
    spark = inputs.spark
    master = build_customer_master_table(inputs, cfg, database)
    rfm = build_rfm_segments_table(master, cfg, database)
    cohort_table = build_cohort_retention_table(inputs, cfg, database)
    shapes = export_results(report_results(inputs, master, rfm, cohort_table, cfg), out_dir)
    tables = [
        (name, stored(spark, name, database).count()) for name in ("customer_master", "rfm_segments", "cohort_retention")
    ]
    table_rows = spark.createDataFrame(tables, "output_name string, row_count long")
    return table_rows.unionByName(shapes.select(F.col("result_name").alias("output_name"), "row_count"))


def load_raw_uploads(spark: SparkSession, location: str, database: str | None = None) -> DataFrame:
    """Read the eight uploads with declared schemas, store each as a table, report rows read.

    An upload missing a required column is not stored; the job then fails
    naming every such upload after storing the others.
    """
    counts, errors = [], []
    for name in SCHEMAS:
        try:
            df = conform(spark.read.parquet(table_path(location, name)), SCHEMAS[name], name)
        except SchemaError as exc:
            errors.append(str(exc))
            continue
        replace_table(df, name, database=database)
        counts.append((name, stored(spark, name, database).count()))
    if errors:
        raise SchemaError("; ".join(errors))
    return spark.createDataFrame(counts, "table_name string, row_count long")


def _long_form(check: str, df: DataFrame) -> DataFrame:
    """A small result as (check, row, column, value) text rows."""
    cells = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in df.columns])
    numbered = df.withColumn("__row", F.row_number().over(Window.orderBy(*[F.col(c) for c in df.columns])))
    return numbered.select(
        F.lit(check).alias("check_name"), F.col("__row").cast("long").alias("row_number"), F.explode(cells).alias("c")
    ).select("check_name", "row_number", "c.field", "c.value")


def profiling_checks(inputs: Inputs, cfg: RetentionConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    tables = {source: inputs.table(source) for _, source in ROW_COUNT_LABELS}
    o, b, p = inputs.shop_orders, inputs.buyers, inputs.order_payments
    return {
        "table_row_counts": profiling.table_row_counts(tables),
        "order_status_distribution": profiling.order_status_distribution(o),
        "monthly_order_volume": profiling.monthly_order_volume(o, cfg),
        "customer_identity_audit": profiling.customer_identity_audit(b),
        "order_payment_preview": profiling.order_payment_preview(o, b, p, cfg),
        "repeat_purchase_rate": profiling.repeat_purchase_rate(o, b, cfg),
        "data_quality_report": profiling.data_quality_report(o, b, p, cfg),
    }


def profiling_report_run(inputs: Inputs, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """The seven input checks as one long-form table: check, row, field, value."""
    parts = [_long_form(name, df) for name, df in profiling_checks(inputs, cfg).items()]
    return reduce(DataFrame.unionByName, parts)


def findings_tables(spark: SparkSession, out_dir: str, cfg: RetentionConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Report tables built from the exported files alone."""
    r = {name: read_result(spark, out_dir, name) for name in RESULT_SCHEMAS}
    cohort_rows = r["cohort_data"].select(
        F.to_date(F.concat(F.col("cohort_sort"), F.lit("-01"))).alias("cohort_month"),
        F.col("month_number").alias("months_since_first_purchase"),
        "retention_rate_pct",
    )
    summary = r["rfm_summary"]
    dormant = summary.agg(
        F.sum("customer_count").cast("long").alias("total_customers"),
        F.sum(F.when(F.col("customer_segment").isin(*segments.DORMANT), F.col("customer_count")).otherwise(0))
        .cast("long")
        .alias("dormant_customers"),
    )
    from comeback.functions.numeric import percent

    dormant = dormant.withColumn("dormant_pct", percent(F.col("dormant_customers"), F.col("total_customers")))
    return {
        "kpi_report": reports.kpi_report(r["kpi_summary"]),
        "benchmark_gap": reports.benchmark_gap(r["kpi_summary"], cfg),
        "segment_size_ranking": reports.segment_size_ranking(summary),
        "segment_revenue_ranking": reports.segment_revenue_ranking(r["clv_by_segment"]),
        "clv_tiers": reports.clv_tiers(r["clv_by_segment"], cfg),
        "cohort_matrix": cohorts.cohort_matrix(r["cohort_data"], cfg),
        "return_window_series": reports.return_window_series(r["time_to_return"]),
        "review_score_gap": repeat_drivers.review_score_gap(r["review_repeat"]),
        "cohort_month_summary": cohorts.cohort_month_summary(cohort_rows),
        "dormant_share": dormant,
        "campaign_impact": segments.campaign_impact(r["clv_by_segment"], cfg),
    }


def findings_report_build(spark: SparkSession, out_dir: str, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """All report tables in one long-form table: report, row, field, value."""
    parts = [_long_form(name, df) for name, df in findings_tables(spark, out_dir, cfg).items()]
    return reduce(DataFrame.unionByName, parts).withColumnRenamed("check_name", "report_name")


def default_output_root(spark: SparkSession) -> str:
    """Folder for exported results when none is given: under the session's warehouse."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(warehouse, "retention_exports")


__all__ = [
    "RESULT_SCHEMAS",
    "build_customer_master_table",
    "build_rfm_segments_table",
    "build_cohort_retention_table",
    "report_results",
    "export_results",
    "export_retention_results",
    "retention_refresh_run",
    "load_raw_uploads",
    "profiling_report_run",
    "findings_report_build",
    "load_inputs",
]
