"""Batch jobs over the input tables of a folder.

Each job takes ``(spark, base_dir)``, reads the tables it needs from
``<base_dir>/<name>.parquet`` and returns a lazy DataFrame. Jobs over several
tables stack the per-table results with a ``table_name`` column.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators import (
    anomalies,
    categorical,
    clustering,
    columns,
    correlation,
    describe,
    drivers,
    duplicates,
    features,
    histogram,
    hypothesis,
    normality,
    outliers,
    projection,
    ranks,
)
from tablescope.plans import rules, runs, upload_runs
from tablescope.roles import columns_with_role, is_missing, numeric_columns, numeric_long, with_table_name
from tablescope.session import materialise, work_path
from tablescope.sources import results_store, uploads
from tablescope.sources.tables import read_table, table_path
from tablescope.streaming import intake, order_profile

ORDERS, CUSTOMERS, VISITS = "shop_orders", "crm_customers", "patient_visits"
UPLOADS, RUNS, FLAGS = "upload_files", "run_results", "anomaly_flags"


def _per_table(
    spark: SparkSession, base_dir: str, tables: Sequence[str], op: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    parts = [with_table_name(op(read_table(spark, base_dir, t)), t) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _customer_points(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str]]:
    crm = read_table(spark, base_dir, CUSTOMERS)
    pts, kept = features.standardised_features(crm, "customer_id", include_key=True)
    return materialise(pts), kept


def _source_tag(base_dir: str) -> str:
    return hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:12]


# ------------------------------------------------------------ shape and columns


def shape_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(spark, base_dir, [ORDERS, CUSTOMERS, VISITS], columns.shape_roles).select(
        "table_name", "column", "position", "dtype", "role", "rows", "columns"
    )


def id_like_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(spark, base_dir, [ORDERS, CUSTOMERS, VISITS], columns.id_like_columns)


def low_cardinality_categoricals(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(
        spark, base_dir, [ORDERS, CUSTOMERS, VISITS], columns.low_cardinality_categoricals
    ).select("table_name", "column", "position", "distinct_count", "eligible")


def distinct_counts_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return columns.distinct_counts_approx(read_table(spark, base_dir, ORDERS))


def nonconstant_numeric_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return columns.nonconstant_numeric_columns(read_table(spark, base_dir, VISITS))


def pick_numeric_target(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(spark, base_dir, [ORDERS, CUSTOMERS, VISITS], columns.pick_numeric_target)


def detect_binary_target(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(spark, base_dir, [ORDERS, CUSTOMERS, VISITS], columns.detect_binary_target)


def binary_split_choice(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(spark, base_dir, [ORDERS, CUSTOMERS, VISITS], columns.binary_split_choice)


def detect_time_column(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(spark, base_dir, [ORDERS, CUSTOMERS, VISITS], rules.detect_time_column)


def segment_pair_hint(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(spark, base_dir, [ORDERS, CUSTOMERS, VISITS], rules.segment_pair_hint)


def domain_hint(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(
        spark, base_dir, [ORDERS, CUSTOMERS, VISITS, UPLOADS, RUNS, FLAGS], rules.domain_hint
    )


def plan_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(
        spark, base_dir, [ORDERS, CUSTOMERS, VISITS, UPLOADS, RUNS], rules.plan_rules
    )


def focus_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(spark, base_dir, [ORDERS, CUSTOMERS, VISITS], rules.focus_rules)


# ------------------------------------------------------------ missing and descriptive


def missing_by_column(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(spark, base_dir, [ORDERS, CUSTOMERS, VISITS], describe.missing_by_column)


def missing_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(spark, base_dir, [ORDERS, CUSTOMERS, VISITS], describe.missing_totals)


def complete_case_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    crm = read_table(spark, base_dir, CUSTOMERS)
    any_missing = F.greatest(*[is_missing(crm, c) for c in crm.columns])
    return crm.where(~any_missing)


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe.describe_numeric(read_table(spark, base_dir, ORDERS))


def describe_numeric_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe.describe_numeric(read_table(spark, base_dir, ORDERS), quantiles="approx")


def distribution_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe.distribution_profile(read_table(spark, base_dir, VISITS))


def skewness_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe.skewness_chart(read_table(spark, base_dir, VISITS))


def normality_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return normality.normality_test(read_table(spark, base_dir, VISITS))


def normality_sampled(spark: SparkSession, base_dir: str) -> DataFrame:
    return normality.normality_sampled(read_table(spark, base_dir, ORDERS))


def histogram_10(spark: SparkSession, base_dir: str) -> DataFrame:
    return histogram.histogram(read_table(spark, base_dir, CUSTOMERS), bins=10)


def density_hist_30(spark: SparkSession, base_dir: str) -> DataFrame:
    return histogram.density_histogram(read_table(spark, base_dir, VISITS), bins=30)


def kde_300(spark: SparkSession, base_dir: str) -> DataFrame:
    return histogram.kde_curve(read_table(spark, base_dir, CUSTOMERS), points=300)


def outliers_iqr(spark: SparkSession, base_dir: str) -> DataFrame:
    return outliers.outliers_iqr(read_table(spark, base_dir, ORDERS))


def outliers_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    return outliers.outliers_zscore(read_table(spark, base_dir, ORDERS))


def outlier_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return outliers.outlier_rows(read_table(spark, base_dir, CUSTOMERS), ["customer_id"])


def average_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    r = ranks.average_ranks(numeric_long(read_table(spark, base_dir, ORDERS)))
    return r.select("column", "value", "count", "rank")


# ------------------------------------------------------------ correlation


def pearson_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return correlation.pearson_pairs(read_table(spark, base_dir, CUSTOMERS))


def spearman_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return correlation.spearman_pairs(read_table(spark, base_dir, ORDERS))


def notable_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    so = read_table(spark, base_dir, ORDERS)
    ids = sorted(runs._id_like_numeric(so))
    return correlation.notable_pairs(so, ids)


def correlation_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.correlation_heatmap(read_table(spark, base_dir, VISITS))


def pair_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.pair_columns(read_table(spark, base_dir, CUSTOMERS))


# ------------------------------------------------------------ categories and duplicates


def category_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(spark, base_dir, [ORDERS, CUSTOMERS], categorical.category_profile)


def top_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(spark, base_dir, [ORDERS, VISITS], categorical.top_values)


def rare_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(spark, base_dir, [ORDERS, VISITS], categorical.rare_values)


def duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(spark, base_dir, [ORDERS, VISITS, RUNS], duplicates.duplicate_summary)


def duplicate_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(spark, base_dir, [CUSTOMERS, ORDERS], duplicates.duplicate_columns)


def dedup_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicates.dedup_rows(read_table(spark, base_dir, VISITS))


def contingency(spark: SparkSession, base_dir: str) -> DataFrame:
    return categorical.contingency_counts(read_table(spark, base_dir, ORDERS), "category", "returned")


# ------------------------------------------------------------ hypothesis tests


def chi_squared(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = [
        (ORDERS, "category", "returned"),
        (CUSTOMERS, "membership", "churned"),
        (CUSTOMERS, "churned", "auto_renew"),
        (VISITS, "treatment", "readmitted"),
    ]
    parts = [
        with_table_name(hypothesis.chi_squared(read_table(spark, base_dir, t), a, b), t)
        for t, a, b in pairs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ttest(spark: SparkSession, base_dir: str) -> DataFrame:
    crm = read_table(spark, base_dir, CUSTOMERS)
    return hypothesis.ttest(crm, "avg_order_value", "churned", "No", "Yes")


def mann_whitney(spark: SparkSession, base_dir: str) -> DataFrame:
    crm = read_table(spark, base_dir, CUSTOMERS)
    return hypothesis.mann_whitney(crm, "avg_order_value", "churned", "No", "Yes")


def anova(spark: SparkSession, base_dir: str) -> DataFrame:
    return hypothesis.anova(read_table(spark, base_dir, VISITS), "cost", "treatment")


def test_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    return hypothesis.test_agreement(ttest(spark, base_dir), mann_whitney(spark, base_dir))


def exclude_flagged_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return hypothesis.exclude_flagged_rows(
        read_table(spark, base_dir, ORDERS), read_table(spark, base_dir, FLAGS)
    )


def _tested_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders not flagged anomalous, without their times, which no test looks at."""
    kept = exclude_flagged_rows(spark, base_dir)
    return materialise(kept.drop(*columns_with_role(kept, "datetime")))


def test_run(spark: SparkSession, base_dir: str) -> DataFrame:
    so = read_table(spark, base_dir, ORDERS)
    kept = _tested_orders(spark, base_dir)
    excluded = so.count() - kept.count()
    return runs.test_run(kept, excluded)


def target_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which order columns go with the binary outcome, among orders not flagged anomalous."""
    return drivers.target_drivers(_tested_orders(spark, base_dir))


#: What can set an anomalous order apart, in order of preference between equals.
ORDER_MEASURES = ("quantity", "unit_price", "discount", "order_value", "shipping_cost", "rating")


def flagged_order_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each order flagged anomalous, the measure furthest from the normal orders."""
    return drivers.flagged_causes(read_table(spark, base_dir, ORDERS), read_table(spark, base_dir, FLAGS), ORDER_MEASURES)


def monthly_order_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's newly arrived orders against the month before, column by column."""
    return drivers.monthly_drift(read_table(spark, base_dir, ORDERS), "ingest_ts", ORDER_MEASURES)


# ------------------------------------------------------------ features and patterns


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    crm = read_table(spark, base_dir, CUSTOMERS)
    out, _ = features.impute_median(crm, "customer_id")
    return out


def standardise_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    crm = read_table(spark, base_dir, CUSTOMERS)
    imputed, kept = features.impute_median(crm, "customer_id")
    return features.standardise(imputed, "customer_id", kept)


def kmeans_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    pts, _ = _customer_points(spark, base_dir)
    sweep, _ = clustering.kmeans_sweep(pts, key="customer_id")
    return sweep


def cluster_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    crm = read_table(spark, base_dir, CUSTOMERS)
    return runs.Patterns(crm, "customer_id").cluster_labels()


def cluster_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    crm = read_table(spark, base_dir, CUSTOMERS)
    return runs.Patterns(crm, "customer_id").cluster_sizes()


def cluster_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of every feature in every customer cluster."""
    crm = read_table(spark, base_dir, CUSTOMERS)
    return runs.Patterns(crm, "customer_id", anomaly_scores=False).cluster_profile()


def _membership_points(spark: SparkSession, base_dir: str) -> DataFrame:
    crm = read_table(spark, base_dir, CUSTOMERS)
    pts, _ = _customer_points(spark, base_dir)
    return pts.join(crm.select("customer_id", "membership"), "customer_id")


def silhouette_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return clustering.silhouette_by_group(
        _membership_points(spark, base_dir), key="customer_id", group="membership"
    )


def silhouette_anchor(spark: SparkSession, base_dir: str) -> DataFrame:
    return clustering.silhouette_anchor(
        _membership_points(spark, base_dir), key="customer_id", group="membership"
    )


def anomaly_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    pts, _ = _customer_points(spark, base_dir)
    return anomalies.isolation_forest(pts, key="customer_id")


def anomaly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return anomalies.anomaly_summary(anomaly_labels(spark, base_dir))


def pca_2d(spark: SparkSession, base_dir: str) -> DataFrame:
    pts, kept = _customer_points(spark, base_dir)
    return projection.pca_2d(pts, len(kept), key="customer_id")


def pattern_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    crm = read_table(spark, base_dir, CUSTOMERS)
    return runs.Patterns(crm, "customer_id").row_labels()


def cluster_scatter(spark: SparkSession, base_dir: str) -> DataFrame:
    crm = read_table(spark, base_dir, CUSTOMERS)
    p = runs.Patterns(crm, "customer_id")
    pca = projection.pca_2d(p.points, p.dims, key="customer_id").select("customer_id", "pc1", "pc2")
    return pca.join(p.cluster_labels(), "customer_id").join(
        p.scores.select("customer_id", (F.col("label") == -1).alias("is_anomaly")), "customer_id"
    )


def top2_variance_scatter(spark: SparkSession, base_dir: str) -> DataFrame:
    crm = read_table(spark, base_dir, CUSTOMERS)
    return runs.top2_variance_scatter(crm, "customer_id", anomaly_labels(spark, base_dir))


def pattern_run(spark: SparkSession, base_dir: str) -> DataFrame:
    crm = read_table(spark, base_dir, CUSTOMERS)
    return runs.pattern_summary(spark, runs.Patterns(crm, "customer_id"))


# ------------------------------------------------------------ findings and runs


def _orders_sections(spark: SparkSession, base_dir: str):
    so = read_table(spark, base_dir, ORDERS)
    return describe.missing_totals(so), duplicates.duplicate_summary(so), notable_pairs(spark, base_dir)


def data_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.data_findings(*_orders_sections(spark, base_dir))


def next_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(
        spark,
        base_dir,
        [ORDERS, CUSTOMERS, VISITS],
        lambda df: rules.next_steps(describe.missing_totals(df), duplicates.duplicate_summary(df)),
    )


def report_header(spark: SparkSession, base_dir: str) -> DataFrame:
    crm = read_table(spark, base_dir, CUSTOMERS)
    p = runs.Patterns(crm, "customer_id")
    return runs.report_header(crm, p, runs.test_run(crm, 0))


def chart_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    crm = read_table(spark, base_dir, CUSTOMERS)
    ids = sorted(runs._id_like_numeric(crm))
    notable = correlation.notable_pairs(crm, ids).agg(F.count(F.lit(1)).alias("notable"))
    p = runs.Patterns(crm, "customer_id")
    quality = spark.createDataFrame([((p.best() or {}).get("quality"),)], "quality string")
    anom = p.anomaly_count().select("anomaly_count")
    return rules.chart_rules(notable, quality, anom)


def chart_data_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.chart_data(read_table(spark, base_dir, CUSTOMERS), "customer_id")


def basic_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.basic_profile(read_table(spark, base_dir, VISITS))


def results_store_path(spark: SparkSession) -> str:
    return work_path(spark, "results_store")


def profile_run(spark: SparkSession, base_dir: str) -> DataFrame:
    so = read_table(spark, base_dir, ORDERS)
    out = runs.analysis_run(so, ORDERS, results_store_path(spark))
    return out["header"]


def findings_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings of a run on shop_orders: facts, header, next steps, focus and domain."""
    so = read_table(spark, base_dir, ORDERS)
    out = runs.analysis_run(so, ORDERS, None)
    facts = rules.data_findings(out["missing_totals"], out["duplicates"], out["notable_pairs"]).select(
        F.lit("facts").alias("section"), F.col("finding").alias("name"),
        F.col("value").cast("string").alias("value"),
    )
    head = out["header"]
    header = head.select(
        F.lit("header").alias("section"),
        F.explode(
            F.map_from_arrays(
                F.array(*[F.lit(c) for c in head.columns]),
                F.array(*[F.col(c).cast("string") for c in head.columns]),
            )
        ).alias("name", "value"),
    )
    steps = out["next_steps"].select(
        F.lit("next_steps").alias("section"), F.col("position").cast("string").alias("name"),
        F.col("step").alias("value"),
    )
    focus = rules.focus_rules(so).select(
        F.lit("focus").alias("section"), F.col("focus_rule").alias("name"), F.col("subject").alias("value")
    )
    domain = rules.domain_hint(so).select(
        F.lit("domain").alias("section"), F.lit("domain").alias("name"), F.col("domain").alias("value")
    )
    return facts.unionByName(header).unionByName(steps).unionByName(focus).unionByName(domain)


def save_run_results(spark: SparkSession, base_dir: str) -> DataFrame:
    crm = read_table(spark, base_dir, CUSTOMERS)
    out = runs.analysis_run(crm, CUSTOMERS, results_store_path(spark), key="customer_id")
    return out["rows"].select("run_id", "dataset", "generated_at", "section", "payload")


def browse_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return results_store.browse_runs(read_table(spark, base_dir, RUNS))


def load_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return results_store.load_newest_run(read_table(spark, base_dir, RUNS))


def run_metrics_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The headline figures of all saved runs, side by side."""
    return results_store.run_metrics(read_table(spark, base_dir, RUNS))


def run_results_sections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which sections of the saved runs can be read, and what they hold."""
    return results_store.section_audit(read_table(spark, base_dir, RUNS))


# ------------------------------------------------------------ uploads


def reject_unsupported_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return uploads.upload_status(read_table(spark, base_dir, UPLOADS))


def discover_upload_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return uploads.discover_files(read_table(spark, base_dir, UPLOADS))


def load_csv_upload(spark: SparkSession, base_dir: str) -> DataFrame:
    return uploads.csv_columns(read_table(spark, base_dir, UPLOADS)).orderBy("file_id", "position")


def _read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The parquet table at ``path``, or an empty one where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _analysed_uploads(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Analyse every upload that has no saved run yet.

    Returns the status of all uploads and the report headers of the analysed ones. A ledger beside
    the results store gives every file its run before anything is saved. A run that was stopped is
    taken up under the same run_id, and a file whose run is saved is not analysed again.
    """
    files = read_table(spark, base_dir, UPLOADS)
    ledger_path = work_path(spark, "upload_ledger", _source_tag(base_dir))
    headers_path = work_path(spark, "upload_headers", _source_tag(base_dir))
    store = results_store_path(spark)
    status = uploads.upload_status(files)
    shape = uploads.csv_columns(files).groupBy("file_id").agg(
        F.max("rows").alias("rows"), F.count(F.lit(1)).cast("int").alias("columns")
    )
    status = materialise(status.join(shape, "file_id", "left"))
    accepted = status.where((F.col("status") == "accepted") & (F.col("rows") >= 1))
    stamp = datetime.now().strftime("%Y%m%d_%H%M%S")
    base = F.regexp_replace(F.col("file_name"), r"\.csv$", "")
    new_runs = materialise(
        accepted.join(_read_if_written(spark, ledger_path, LEDGER), "file_id", "left_anti")
        .select("file_id", F.concat(F.lit(stamp + "_"), base).alias("run_id"))
        .dropDuplicates(["file_id"])
    )
    if not new_runs.isEmpty():
        new_runs.write.mode("append").parquet(ledger_path)
    ledger = _read_if_written(spark, ledger_path, LEDGER)
    saved = _read_if_written(spark, store, "run_id string").distinct()
    pending = materialise(ledger.join(saved, "run_id", "left_anti"))
    if not pending.isEmpty():
        of_run = pending.join(status.select("file_id", F.col("file_name").alias("dataset")), "file_id")
        found = upload_runs.analyse_files(uploads.typed_cells(files).join(pending.select("file_id"), "file_id", "left_semi"))
        # the sections come last, as they mark a run as saved
        results_store.save_runs(found.headers.join(pending, "file_id"), headers_path)
        results_store.save_runs(found.labels.join(pending, "file_id"), f"{results_store.labels_path(store)}_uploads")
        sections = found.sections.join(of_run, "file_id").withColumn("generated_at", F.localtimestamp())
        results_store.save_runs(sections.select("run_id", "dataset", "generated_at", "section", "payload"), store)
    return status.join(ledger, "file_id", "left"), _read_if_written(spark, headers_path, HEADERS)


LEDGER = "file_id bigint, run_id string"
HEADERS = (
    "file_id bigint, run_id string, rows bigint, columns int, overall_missing_pct double, duplicate_rows bigint, "
    "notable_pairs bigint, best_k int, anomaly_count bigint, tests_run string"
)


def analyze_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate, parse and fully analyse every upload; one saved run per analysed file."""
    status, _ = _analysed_uploads(spark, base_dir)
    ok = F.col("run_id").isNotNull()
    return status.select(
        "file_id",
        "file_name",
        F.when(ok, F.lit("analyzed")).otherwise(
            F.when(F.col("status") == "unsupported", "unsupported").otherwise("rejected")
        ).alias("status"),
        F.when(ok, F.col("rows")).cast("bigint").alias("rows"),
        F.when(ok, F.col("columns")).cast("int").alias("columns"),
        "run_id",
    )


def upload_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report header of every analysed upload; files without a saved run are analysed first."""
    return _analysed_uploads(spark, base_dir)[1]


# ------------------------------------------------------------ streams


def stream_upload_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_path(spark, "streams", "upload_intake", _source_tag(base_dir))
    sink, checkpoint = os.path.join(root, "sink"), os.path.join(root, "checkpoint")
    intake.run_upload_intake(spark, table_path(base_dir, UPLOADS), sink, checkpoint)
    return intake.intake_results(spark, sink)


def incremental_order_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_path(spark, "streams", "order_profile", _source_tag(base_dir))
    sink, checkpoint = os.path.join(root, "sink"), os.path.join(root, "checkpoint")
    source = table_path(base_dir, ORDERS)
    order_profile.run_order_profile(spark, source, sink, checkpoint)
    schema = spark.read.parquet(source)
    return order_profile.profile_result(spark, sink, schema.columns, numeric_columns(schema))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the same tables (registered as views under their own
# names) stating what some jobs return; tests compare the jobs with them.

DESCRIBE_NUMERIC_SQL = """
WITH long AS (
  UNPIVOT (SELECT CAST(order_id AS DOUBLE) AS order_id, CAST(customer_id AS DOUBLE) AS customer_id,
                  CAST(quantity AS DOUBLE) AS quantity,
                  CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
                  CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount,
                  CASE WHEN isnan(order_value) THEN NULL ELSE order_value END AS order_value,
                  CASE WHEN isnan(shipping_cost) THEN NULL ELSE shipping_cost END AS shipping_cost,
                  CAST(rating AS DOUBLE) AS rating
           FROM shop_orders)
  ON COLUMNS(*) INTO NAME column_name VALUE v
)
SELECT column_name AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max, quantile_cont(v, 0.5) AS median,
       CASE WHEN min(v) = max(v) THEN 0.0 ELSE skewness(v) END AS skewness,
       CASE WHEN min(v) = max(v) THEN 0.0 ELSE kurtosis(v) END AS kurtosis,
       quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr,
       abs(stddev_samp(v) / nullif(avg(v), 0)) AS cv, max(v) - min(v) AS range
FROM long GROUP BY column_name
"""

DUPLICATE_ROWS_SQL = """
SELECT 'shop_orders' AS table_name, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS duplicate_rows,
       100.0 * (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders))) / count(*) AS duplicate_pct,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS unique_rows
FROM shop_orders
UNION ALL
SELECT 'patient_visits', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_visits)),
       100.0 * (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_visits))) / count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_visits))
FROM patient_visits
UNION ALL
SELECT 'run_results', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM run_results)),
       100.0 * (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM run_results))) / count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM run_results))
FROM run_results
"""

CONTINGENCY_SQL = """
WITH pairs AS (SELECT category, returned FROM shop_orders
               WHERE category IS NOT NULL AND returned IS NOT NULL),
     a AS (SELECT DISTINCT category FROM pairs),
     b AS (SELECT DISTINCT returned FROM pairs),
     obs AS (SELECT category, returned, count(*) AS n FROM pairs GROUP BY ALL)
SELECT a.category, b.returned, CAST(coalesce(obs.n, 0) AS BIGINT) AS count
FROM a CROSS JOIN b LEFT JOIN obs USING (category, returned)
"""

EXCLUDE_FLAGGED_ROWS_SQL = """
WITH latest AS (
  SELECT order_id, arg_max(label, (flagged_at, label = -1)) AS label
  FROM anomaly_flags GROUP BY order_id
)
SELECT s.* FROM shop_orders s
WHERE s.order_id NOT IN (SELECT order_id FROM latest WHERE label = -1)
"""

FLAGGED_ORDER_CAUSES_SQL = """
WITH latest AS (
  SELECT order_id, arg_max(label, (flagged_at, label = -1)) AS label
  FROM anomaly_flags GROUP BY order_id
), long AS (
  SELECT s.order_id, coalesce(l.label, 1) = -1 AS flagged, m.place, m.name,
         CASE WHEN NOT isnan(m.v) THEN m.v END AS v
  FROM shop_orders s LEFT JOIN latest l USING (order_id), LATERAL (VALUES
    (1, 'quantity', quantity::DOUBLE), (2, 'unit_price', unit_price), (3, 'discount', discount),
    (4, 'order_value', order_value), (5, 'shipping_cost', shipping_cost), (6, 'rating', rating::DOUBLE)
  ) m(place, name, v)
), normal AS (
  SELECT name, avg(v) AS mean, stddev_pop(v) AS std FROM long WHERE NOT flagged GROUP BY name HAVING stddev_pop(v) > 0
), ranked AS (
  SELECT order_id, name, v, (v - mean) / std AS z,
         row_number() OVER (PARTITION BY order_id ORDER BY abs((v - mean) / std) DESC NULLS LAST, place, v DESC) AS r
  FROM long LEFT JOIN normal USING (name) WHERE flagged
)
SELECT order_id, CASE WHEN z IS NOT NULL THEN name END AS "column", CASE WHEN z IS NOT NULL THEN v END AS value, z AS z_score
FROM ranked WHERE r = 1
"""

MONTHLY_ORDER_DRIFT_SQL = """
WITH cells AS (
  SELECT date_trunc('month', ingest_ts)::DATE AS month, c.name, c.missing, c.v, c.t
  FROM shop_orders, LATERAL (VALUES
    ('order_id', order_id IS NULL, NULL::DOUBLE, NULL::VARCHAR), ('customer_id', customer_id IS NULL, NULL, NULL),
    ('order_ts', order_ts IS NULL, NULL, NULL), ('ingest_ts', ingest_ts IS NULL, NULL, NULL),
    ('channel', channel IS NULL, NULL, channel), ('region', region IS NULL, NULL, region),
    ('category', category IS NULL, NULL, category), ('payment_method', payment_method IS NULL, NULL, payment_method),
    ('returned', returned IS NULL, NULL, returned), ('coupon_code', coupon_code IS NULL, NULL, coupon_code),
    ('notes', notes IS NULL, NULL, notes),
    ('quantity', quantity IS NULL, quantity::DOUBLE, NULL), ('rating', rating IS NULL, rating::DOUBLE, NULL),
    ('unit_price', unit_price IS NULL OR isnan(unit_price), CASE WHEN NOT isnan(unit_price) THEN unit_price END, NULL),
    ('discount', discount IS NULL OR isnan(discount), CASE WHEN NOT isnan(discount) THEN discount END, NULL),
    ('order_value', order_value IS NULL OR isnan(order_value), CASE WHEN NOT isnan(order_value) THEN order_value END, NULL),
    ('shipping_cost', isnan(shipping_cost), CASE WHEN NOT isnan(shipping_cost) THEN shipping_cost END, NULL)
  ) c(name, missing, v, t)
), batches AS (
  SELECT month, name, count(*) AS n, 100.0 * count(*) FILTER (missing) / count(*) AS missing_pct,
         avg(v) AS mean, stddev_samp(v) AS std
  FROM cells GROUP BY ALL
), fresh AS (
  SELECT name, month, count(*) AS fresh
  FROM (SELECT name, t, min(month) AS month FROM cells WHERE t IS NOT NULL GROUP BY ALL) GROUP BY ALL
)
SELECT month, name AS "column", n AS "rows", missing_pct, mean, std,
       (mean - lag(mean) OVER w) / nullif(lag(std) OVER w, 0) AS shift,
       CASE WHEN lag(n) OVER w IS NOT NULL
             AND name IN ('channel', 'region', 'category', 'payment_method', 'returned', 'coupon_code', 'notes')
            THEN coalesce(fresh, 0) END AS new_values
FROM batches LEFT JOIN fresh USING (month, name)
WINDOW w AS (PARTITION BY name ORDER BY month)
"""

HISTOGRAM_10_SQL = """
WITH long AS (
  UNPIVOT (SELECT CAST(customer_id AS DOUBLE) AS customer_id,
                  CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
                  CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END AS annual_income,
                  CASE WHEN isnan(spending_score) THEN NULL ELSE spending_score END AS spending_score,
                  CASE WHEN isnan(avg_order_value) THEN NULL ELSE avg_order_value END AS avg_order_value,
                  CASE WHEN isnan(num_purchases) THEN NULL ELSE num_purchases END AS num_purchases,
                  CAST(tenure_months AS DOUBLE) AS tenure_months
           FROM crm_customers)
  ON COLUMNS(*) INTO NAME column_name VALUE v
), stats AS (
  SELECT column_name, count(v) AS n, min(v) AS lo, max(v) AS hi FROM long GROUP BY ALL
  HAVING count(v) >= 3 AND min(v) < max(v)
), binned AS (
  SELECT l.column_name,
         least(CAST(floor((v - lo) / ((hi - lo) / 10.0)) AS INTEGER), 9) AS bin
  FROM long l JOIN stats USING (column_name) WHERE v IS NOT NULL
), grid AS (
  SELECT column_name, lo, hi, range AS bin FROM stats, range(10)
)
SELECT g.column_name AS "column", CAST(g.bin AS INTEGER) AS bin,
       g.lo + g.bin * ((g.hi - g.lo) / 10.0) AS lo,
       CASE WHEN g.bin = 9 THEN g.hi ELSE g.lo + (g.bin + 1) * ((g.hi - g.lo) / 10.0) END AS hi,
       CAST(count(b.bin) AS BIGINT) AS count
FROM grid g LEFT JOIN binned b ON b.column_name = g.column_name AND b.bin = g.bin
GROUP BY ALL
"""

REFERENCE_SQL = {
    "describe_numeric": DESCRIBE_NUMERIC_SQL,
    "duplicate_rows": DUPLICATE_ROWS_SQL,
    "contingency": CONTINGENCY_SQL,
    "exclude_flagged_rows": EXCLUDE_FLAGGED_ROWS_SQL,
    "flagged_order_causes": FLAGGED_ORDER_CAUSES_SQL,
    "histogram_10": HISTOGRAM_10_SQL,
    "monthly_order_drift": MONTHLY_ORDER_DRIFT_SQL,
}
