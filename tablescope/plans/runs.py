"""Whole analysis runs composed from the operators.

A run profiles one table, clusters and scores it, tests hypotheses on the rows
not flagged anomalous, derives findings and saves every section under one
run_id. Decisions that steer the run (which column is the target, which
groupings qualify, which k is best) are small aggregates collected once; all
row-level work stays in Spark.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.operators import (
    anomalies,
    categorical,
    clustering,
    columns,
    correlation,
    describe,
    duplicates,
    features,
    histogram,
    hypothesis,
    normality,
    outliers,
    projection,
)
from tablescope.plans import rules
from tablescope.roles import (
    attach_row,
    column_frame,
    is_missing,
    numeric_columns,
    numeric_long,
    numeric_value,
    string_columns,
)
from tablescope.session import materialise
from tablescope.sources import results_store

TEST_ORDER = ["t-test", "mann-whitney", "anova", "chi-squared"]
TEST_SCHEMA = (
    "test string, numeric_column string, grouped_by string, statistic double, "
    "p_value double, dof double, n_groups int, significant boolean, outliers_excluded bigint"
)


def with_row_key(df: DataFrame, name: str = "_row_key") -> DataFrame:
    """Add a key made of the row's hash, its partition, and its number among the equal rows there.

    Equal rows are numbered per partition, so that a row repeated many times is
    not gathered in one task. Write the result before using the key twice.
    """
    cols = [F.col(c) for c in df.columns]
    keyed = df.withColumn("_hash", F.xxhash64(*cols)).withColumn("_part", F.spark_partition_id())
    copy = F.row_number().over(Window.partitionBy("_hash", "_part").orderBy(*cols))
    return keyed.withColumn(name, F.concat_ws(":", "_hash", "_part", copy)).drop("_hash", "_part")


# ---------------------------------------------------------------- tests


def _id_like_numeric(df: DataFrame, known: Mapping[str, int] | None = None) -> set[str]:
    nums = numeric_columns(df)
    if not nums:
        return set()
    ids = columns.id_like_columns(df.select(*nums), known).where("id_like").select("column").collect()
    return {r["column"] for r in ids}


def choose_target(df: DataFrame, candidates: Sequence[str], known: Mapping[str, int] | None = None) -> str | None:
    """The numeric target among ``candidates``, by the rule of ``pick_numeric_target``."""
    return columns.pick_numeric_target(df.select(*candidates), known).first()["target"] if candidates else None


def test_columns(df: DataFrame) -> tuple[str | None, list[tuple[str, int]]]:
    """The numeric target, and the categorical columns with their numbers of values."""
    known = columns.known_counts(df.select(*numeric_columns(df), *string_columns(df)))
    ids = _id_like_numeric(df, known)
    target = choose_target(df, [c for c in numeric_columns(df) if c not in ids], known)
    groupings = columns.low_cardinality_categoricals(df, known=known).where("eligible").collect()
    return target, [(r["column"], r["distinct_count"]) for r in groupings]


def group_means(df: DataFrame, target: str | None, groupings: Sequence[tuple[str, int]]) -> DataFrame:
    """``(grouped_by, value, n, mean)``: the target's mean per value of every grouping column."""
    if target is None or not groupings:
        return df.sparkSession.createDataFrame([], "grouped_by string, value string, n bigint, mean double")
    names = [c for c, _ in groupings]
    long = df.select(numeric_value(df, target).alias("_target"), *names).unpivot(
        ["_target"], names, "grouped_by", "value"
    )
    return long.where("value IS NOT NULL").groupBy("grouped_by", "value").agg(
        F.count("_target").alias("n"), F.avg("_target").alias("mean")
    )


def test_run(
    df: DataFrame, excluded: int = 0, chosen: tuple[str | None, list[tuple[str, int]]] | None = None
) -> DataFrame:
    """The combined test section on ``df`` (rows already filtered), one row per test run.

    ``chosen`` is the outcome of ``test_columns``, where the caller has it.
    """
    spark = df.sparkSession
    target, cats = chosen or test_columns(df)
    parts: list[DataFrame] = []
    split = next((c for c, d in cats if d == 2), next((c for c, d in cats if d > 2), None))
    enough = (F.col("n_a") > 1) & (F.col("n_b") > 1)
    if target is not None and split is not None:
        values = sorted(
            r["value"] for r in categorical.string_value_counts(df, [split]).select("value").collect()
        )
        a, b = values[0], values[1]
        t = hypothesis.ttest(df, target, split, a, b).where(enough)
        parts.append(
            t.select(
                F.lit("t-test").alias("test"), "numeric_column", "grouped_by", "statistic",
                "p_value", F.lit(None).cast("double").alias("dof"), F.lit(2).alias("n_groups"),
                "significant",
            )
        )
        u = hypothesis.mann_whitney(df, target, split, a, b).where(enough)
        parts.append(
            u.select(
                F.lit("mann-whitney").alias("test"), "numeric_column", "grouped_by", "statistic",
                "p_value", F.lit(None).cast("double").alias("dof"), F.lit(2).alias("n_groups"),
                "significant",
            )
        )
    multi = [(c, d) for c, d in cats if d > 2]
    if target is not None and multi:
        col = max(multi, key=lambda cd: (cd[1], -cats.index(cd)))[0]
        an = hypothesis.anova(df, target, col).where(F.col("statistic").isNotNull())
        parts.append(
            an.select(
                F.lit("anova").alias("test"), "numeric_column", "grouped_by", "statistic",
                "p_value", F.lit(None).cast("double").alias("dof"), "n_groups", "significant",
            )
        )
    if len(cats) >= 2:
        (ca, _), (cb, _) = cats[0], cats[1]
        ch = hypothesis.chi_squared(df, ca, cb)
        parts.append(
            ch.select(
                F.lit("chi-squared").alias("test"),
                F.lit(None).cast("string").alias("numeric_column"),
                F.concat_ws(",", "col_a", "col_b").alias("grouped_by"),
                "statistic",
                "p_value",
                F.col("dof").cast("double").alias("dof"),
                F.lit(2).alias("n_groups"),
                "significant",
            )
        )
    if not parts:
        return spark.createDataFrame([], TEST_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    order = F.create_map(*[x for i, t in enumerate(TEST_ORDER) for x in (F.lit(t), F.lit(i))])
    return out.select(
        "*", F.lit(excluded).cast("bigint").alias("outliers_excluded")
    ).orderBy(order[F.col("test")]).select(*[f.split()[0] for f in TEST_SCHEMA.split(", ")])


def tests_run_names(tests: DataFrame) -> DataFrame:
    """One row ``tests_run``: names of the tests that ran, in the fixed order."""
    order = F.create_map(*[x for i, t in enumerate(TEST_ORDER) for x in (F.lit(t), F.lit(i))])
    return tests.agg(
        F.concat_ws(
            ",",
            F.transform(
                F.sort_array(F.collect_list(F.struct(order[F.col("test")].alias("o"), F.col("test").alias("t")))),
                lambda s: s["t"],
            ),
        ).alias("tests_run")
    )


# ---------------------------------------------------------------- patterns


class Patterns:
    """Clustering and anomaly sections of one table, each gated on its own."""

    def __init__(
        self,
        df: DataFrame,
        key: str,
        min_rows: int = 10,
        max_k: int = 6,
        clusters: bool = True,
        anomaly_scores: bool = True,
    ):
        self.key = key
        self.source = df
        self.rows = df.count()
        enough = len(numeric_columns(df)) >= 2 and self.rows >= min_rows
        self.clustered = enough and clusters
        self.scored = enough and anomaly_scores
        self.points = None
        self.dims = 0
        self.sweep = None
        self.labelled = None
        self.scores = None
        if not (self.clustered or self.scored):
            return
        pts, kept = features.standardised_features(df, key, include_key=True)
        self.points = materialise(pts)
        self.dims = len(kept)
        if self.clustered:
            sweep, self.labelled = clustering.kmeans_sweep(self.points, max_k=max_k, key=key)
            self.sweep = materialise(sweep)
        if self.scored:
            self.scores = anomalies.isolation_forest(self.points, key=key)

    def best(self) -> dict | None:
        if not self.clustered:
            return None
        r = self.sweep.where("is_best").first()
        return r.asDict() if r else None

    def cluster_labels(self) -> DataFrame:
        best = self.best()
        if best is None:
            return self.source.limit(0).select(self.key, F.lit(0).alias("cluster"))
        ks = [r["k"] for r in self.sweep.select("k").orderBy("k").collect()]
        idx = ks.index(best["k"])
        return self.labelled.select(
            self.key, F.col("labels")[idx].cast("int").alias("cluster")
        )

    def cluster_sizes(self) -> DataFrame:
        lab = self.cluster_labels()
        sizes = lab.groupBy("cluster").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
        return attach_row(sizes, lab.agg(F.count(F.lit(1)).alias("_n"))).select(
            "cluster",
            "size",
            (F.lit(100.0) * F.col("size") / F.col("_n")).alias("share"),
            (F.col("size") <= 2).alias("singleton"),
        ).orderBy("cluster")

    def cluster_profile(self) -> DataFrame:
        """``(cluster, feature, size, mean, mean_standardised)``: what separates the clusters of the chosen k.

        ``mean`` is in the feature's own unit, with medians for missing values.
        """
        if self.best() is None:
            return self.source.sparkSession.createDataFrame(
                [], "cluster int, feature string, size bigint, mean double, mean_standardised double"
            )
        names = numeric_columns(self.source)
        # the key is a feature too, so the copy that joins gets a name of its own
        keyed = self.source.select(F.col(self.key).alias("_key"), *names)
        imputed, kept = features.impute_median(keyed, "_key", names)
        labels = self.cluster_labels().select(F.col(self.key).alias("_key"), "cluster")
        long = imputed.join(labels, "_key").unpivot(["cluster"], kept, "feature", "value")
        whole = long.groupBy("feature").agg(F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_std"))
        groups = long.groupBy("cluster", "feature").agg(F.count(F.lit(1)).alias("size"), F.avg("value").alias("mean"))
        apart = F.try_divide(F.col("mean") - F.col("_mean"), F.col("_std"))
        return groups.join(whole, "feature").select(
            "cluster", "feature", "size", "mean", F.coalesce(apart, F.lit(0.0)).alias("mean_standardised")
        )

    def row_labels(self) -> DataFrame:
        """``(key, cluster, anomaly_score, anomaly_label)`` of every row; NULL where a section did not run."""
        scores = (
            self.scores.select(self.key, F.col("score").alias("anomaly_score"), F.col("label").alias("anomaly_label"))
            if self.scored
            else self.source.limit(0).select(
                self.key, F.lit(0.0).alias("anomaly_score"), F.lit(0).alias("anomaly_label")
            )
        )
        keys = self.source.select(self.key)
        return keys.join(self.cluster_labels(), self.key, "left").join(scores, self.key, "left")

    def anomaly_count(self) -> DataFrame:
        """One row ``(anomaly_count, anomaly_pct)``, NULL when rows were not scored."""
        if self.scored:
            return anomalies.anomaly_summary(self.scores).select("anomaly_count", "anomaly_pct")
        return self.source.sparkSession.createDataFrame(
            [(None, None)], "anomaly_count bigint, anomaly_pct double"
        )


def pattern_summary(spark: SparkSession, patterns: Patterns) -> DataFrame:
    """One row on clusters and anomalies; a section that did not run has NULLs and a note."""
    best = patterns.best() or {}
    left_out = [
        name for name, ran in (("clustering", patterns.clustered), ("anomaly detection", patterns.scored)) if not ran
    ]
    note = f"too few rows or numeric columns for {' and '.join(left_out)}" if left_out else None
    head = spark.createDataFrame(
        [(patterns.clustered, patterns.scored, best.get("k"), best.get("silhouette"), best.get("quality"), note)],
        "clustering_ran boolean, anomalies_ran boolean, best_k int, best_silhouette double, "
        "quality string, note string",
    )
    singletons = (
        patterns.cluster_sizes().agg(F.count_if("singleton").cast("int").alias("singleton_clusters"))
        if best
        else spark.createDataFrame([(None,)], "singleton_clusters int")
    )
    return attach_row(attach_row(head, singletons), patterns.anomaly_count()).select(
        "clustering_ran", "anomalies_ran", "best_k", "best_silhouette", "quality",
        "singleton_clusters", "anomaly_count", "anomaly_pct", "note",
    )


# ---------------------------------------------------------------- profile sections


def payload(df: DataFrame, name: str = "payload") -> DataFrame:
    """One row holding the (small) section as a JSON array of its rows."""
    return df.agg(F.to_json(F.collect_list(F.struct(*df.columns))).alias(name))


def eda_sections(df: DataFrame) -> dict[str, DataFrame]:
    """The profile sections of one table, each a small tidy DataFrame."""
    ids = _id_like_numeric(df)
    # one row per column, and its quartiles serve the outliers too
    descriptive = materialise(describe.describe_numeric(df))
    return {
        "shape": columns.shape_roles(df),
        "missing": describe.missing_by_column(df),
        "missing_totals": describe.missing_totals(df),
        "descriptive": descriptive,
        "distribution": describe.distribution_profile(df),
        "normality": normality.normality_test(df),
        "histogram": histogram.histogram(df),
        "outliers_iqr": outliers.outliers_iqr(df, known=descriptive.select("column", "p25", "p75")),
        "outliers_zscore": outliers.outliers_zscore(df),
        "correlation": correlation.pearson_pairs(df),
        "rank_correlation": correlation.spearman_pairs(df),
        "notable_pairs": correlation.notable_pairs(df, sorted(ids)),
        "categories": categorical.category_profile(df),
        "top_values": categorical.top_values(df),
        "rare_values": categorical.rare_values(df),
        "duplicates": duplicates.duplicate_summary(df),
        "duplicate_columns": duplicates.duplicate_columns(df),
    }


def eda_payload(df: DataFrame, sections: dict[str, DataFrame]) -> DataFrame:
    """One JSON object: ``shape`` holds rows and columns, then one array per section."""
    head = columns.row_count(df).select(
        F.struct("rows", F.lit(len(df.columns)).alias("columns")).alias("shape")
    )
    names = [n for n in sections if n != "shape"]
    out = head
    for name in names:
        out = attach_row(out, sections[name].agg(F.collect_list(F.struct("*")).alias(name)))
    return out.select(F.to_json(F.struct("shape", *names)).alias("payload"))


def basic_profile(df: DataFrame) -> DataFrame:
    """``(section, rows, payload)``: every profile section of one table."""
    secs = eda_sections(df)
    parts = [
        p.select(F.lit(name).alias("section"), F.lit(i).alias("_i"), "payload").join(
            sec.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).withColumn("_j", F.lit(i)),
            F.col("_i") == F.col("_j"),
        )
        for i, (name, sec) in enumerate(secs.items())
        for p in [payload(sec)]
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_i").select("section", "rows", "payload")


# ---------------------------------------------------------------- whole runs


def report_header(
    df: DataFrame, patterns: Patterns, tests: DataFrame, run_id: str | None = None
) -> DataFrame:
    """One row: rows, columns, missing percent, duplicates, best k, anomalies, tests run."""
    spark = df.sparkSession
    miss = describe.missing_totals(df).select("rows", "overall_missing_pct")
    dup = duplicates.duplicate_summary(df).select("duplicate_rows")
    best = patterns.best()
    pat = spark.createDataFrame(
        [(best["k"] if best else None,)], "best_k int"
    )
    anom = patterns.anomaly_count().select("anomaly_count")
    out = attach_row(attach_row(attach_row(attach_row(miss, dup), pat), anom), tests_run_names(tests))
    cols = [
        "rows",
        F.lit(len(df.columns)).alias("columns"),
        "overall_missing_pct",
        "duplicate_rows",
        "best_k",
        "anomaly_count",
        "tests_run",
    ]
    if run_id is not None:
        cols = [F.lit(run_id).alias("run_id")] + cols
    return out.select(*cols)


def run_id_now(dataset: str, started: datetime | None = None) -> str:
    ts = (started or datetime.now()).strftime("%Y%m%d_%H%M%S")
    base = dataset.rsplit(".", 1)[0] if "." in dataset else dataset
    return f"{ts}_{base}"


def statistics_payload(tests: DataFrame, means: DataFrame) -> DataFrame:
    """One JSON object: the ``tests`` that ran, and the target's ``group_means``."""
    return attach_row(
        tests.agg(F.collect_list(F.struct("*")).alias("tests")),
        means.agg(F.collect_list(F.struct("*")).alias("group_means")),
    ).select(F.to_json(F.struct("tests", "group_means")).alias("payload"))


def patterns_payload(summary: DataFrame) -> DataFrame:
    return summary.select(F.to_json(F.struct(*summary.columns)).alias("payload"))


def report_payload(header: DataFrame, steps: DataFrame) -> DataFrame:
    lines = steps.agg(
        F.concat_ws("\n", F.transform(F.sort_array(F.collect_list(F.struct("position", "step"))), lambda s: s["step"])).alias(
            "_steps"
        )
    )
    h = attach_row(header, lines)
    return h.select(
        F.format_string(
            "Analysis report\nrows: %s\ncolumns: %s\nmissing: %s%%\nduplicate rows: %s\n"
            "clusters: %s\nanomalies: %s\ntests: %s\n\nNext steps:\n%s",
            F.col("rows"),
            F.col("columns"),
            F.round("overall_missing_pct", 2),
            F.col("duplicate_rows"),
            F.coalesce(F.col("best_k").cast("string"), F.lit("N/A")),
            F.coalesce(F.col("anomaly_count").cast("string"), F.lit("N/A")),
            F.coalesce(F.col("tests_run"), F.lit("")),
            F.col("_steps"),
        ).alias("payload")
    )


def analysis_run(
    df: DataFrame,
    dataset: str,
    store_path: str | None,
    key: str | None = None,
    exclude_anomalies: bool = True,
    started: datetime | None = None,
) -> dict[str, DataFrame]:
    """Plan, profile, patterns, tests, findings and (optionally) save one table.

    ``key`` names a unique row key; without one a content key is added.
    Returns the sections by name, including ``header`` and ``rows`` (the
    store rows written). The cluster and anomaly label of every row is saved
    beside the store, see ``results_store.labels_path``.
    """
    spark = df.sparkSession
    run_id = run_id_now(dataset, started)
    if key is None:
        key = "_row_key"
        df = materialise(with_row_key(df, key))
    data = df.drop("_row_key") if key == "_row_key" else df
    plan = rules.plan_rules(data)
    eligible = {r["rule"]: r["eligible"] for r in plan.collect()}
    patterns = Patterns(
        df, key, clusters=eligible["discover_clusters"], anomaly_scores=eligible["detect_anomalies"]
    )
    excluded = 0
    test_input = data
    if exclude_anomalies and patterns.scored:
        flagged = patterns.scores.where(F.col("label") == -1).select(key)
        test_input = materialise(df.join(flagged, key, "left_anti").select(*data.columns))
        excluded = flagged.count()
    if eligible["run_statistical_tests"]:
        chosen = test_columns(test_input)
        tests = materialise(test_run(test_input, excluded, chosen))
        means = group_means(test_input, *chosen)
    else:
        tests = spark.createDataFrame([], TEST_SCHEMA)
        means = group_means(test_input, None, [])
    header = materialise(report_header(data, patterns, tests, run_id))
    secs = eda_sections(data)
    steps = rules.next_steps(secs["missing_totals"], secs["duplicates"])
    summary = pattern_summary(spark, patterns)
    payloads = {
        "eda": eda_payload(data, secs),
        "patterns": patterns_payload(summary),
        "statistics": statistics_payload(tests, means),
        "report": report_payload(header, steps),
    }
    rows = results_store.section_rows(spark, run_id, dataset, payloads)
    if store_path is not None:
        results_store.save_run(rows, store_path)
        labels = patterns.row_labels().withColumnRenamed(key, "row_key")
        results_store.save_run(
            labels.withColumn("row_key", F.col("row_key").cast("string")).withColumn("run_id", F.lit(run_id)),
            results_store.labels_path(store_path),
        )
        rows = results_store.read_store(spark, store_path).where(F.col("run_id") == run_id)
    return {
        "plan": plan,
        "header": header,
        "tests": tests,
        "patterns": summary,
        "next_steps": steps,
        "rows": rows,
        **secs,
    }


def chart_data(df: DataFrame, key: str) -> DataFrame:
    """``(chart, shown, reason, series, data)``: one row per drawn item of every chart.

    ``data`` is the item as JSON: a bin, a curve point, a bar, a cell or a
    scattered row. A chart without data keeps one row that holds its rule.
    """
    spark = df.sparkSession
    ids = sorted(_id_like_numeric(df))
    notable = correlation.notable_pairs(df, ids)
    patterns = Patterns(df, key)
    best = patterns.best() or {}
    series = [
        ("distributions", "histogram", histogram.density_histogram(df)),
        ("distributions", "density curve", histogram.kde_curve(df)),
        ("skewness", "bars", describe.skewness_chart(df)),
        ("correlation_heatmap", "cells", correlation_heatmap(df)),
        ("pair_plot", "columns", pair_columns(df)),
    ]
    if best:
        pca = projection.pca_2d(patterns.points, patterns.dims, key=key)
        series += [
            ("cluster_scatter", "rows", pca.join(patterns.cluster_labels(), key)),
            ("cluster_sizes", "bars", patterns.cluster_sizes()),
            ("silhouette_scores", "line", patterns.sweep),
        ]
    if patterns.scored:
        series.append(("anomaly_scatter", "rows", top2_variance_scatter(df, key, patterns.scores)))
    shown = materialise(
        rules.chart_rules(
            notable.agg(F.count(F.lit(1)).alias("notable")),
            spark.createDataFrame([(best.get("quality"),)], "quality string"),
            patterns.anomaly_count().select("anomaly_count"),
        )
    )
    drawn = {chart for chart, _, _ in series}
    out = shown.where(~F.col("chart").isin(*drawn)).select(
        "*", F.lit(None).cast("string").alias("series"), F.lit(None).cast("string").alias("data")
    )
    for chart, name, items in series:
        data = items.select(F.to_json(F.struct("*")).alias("data"))
        rule = shown.where(F.col("chart") == chart)
        out = out.unionByName(attach_row(data, rule).withColumn("series", F.lit(name)))
    return out


def correlation_heatmap(df: DataFrame) -> DataFrame:
    """Lower triangle of Pearson r over non-constant numeric columns, with a notable flag."""
    kept = [
        r["column"]
        for r in columns.nonconstant_numeric_columns(df).where("kept").collect()
    ]
    ids = _id_like_numeric(df)
    r = correlation.pearson_pairs(df, kept)
    id_list = F.array(*[F.lit(c) for c in ids]) if ids else F.array().cast("array<string>")
    return r.select(
        F.col("col_b").alias("col_a"),
        F.col("col_a").alias("col_b"),
        "r",
        (
            F.coalesce(F.abs(F.col("r")) > 0.5, F.lit(False))
            & ~F.array_contains(id_list, F.col("col_a"))
            & ~F.array_contains(id_list, F.col("col_b"))
        ).alias("notable"),
    )


def pair_columns(df: DataFrame, max_cols: int = 5) -> DataFrame:
    """Pair-plot columns: complete rows only, the ``max_cols`` with the largest CV."""
    nums = numeric_columns(df)
    complete = df.where(~F.greatest(*[is_missing(df, c) for c in nums])) if nums else df
    stats = describe.moments(numeric_long(complete, nums)).select(
        "column", F.abs(F.try_divide(F.col("std"), F.col("mean"))).alias("cv")
    )
    pos = column_frame(df.sparkSession, nums)
    ranked = pos.join(stats, "column", "left")
    # one row per numeric column: the global window ranks a handful of rows
    order = Window.orderBy(F.col("cv").desc_nulls_last(), F.col("position"))
    out = ranked.withColumn("rank", F.row_number().over(order).cast("int"))
    if len(nums) > max_cols:
        out = out.where(F.col("rank") <= max_cols)
    return attach_row(out, complete.agg(F.count(F.lit(1)).cast("bigint").alias("complete_rows"))).select(
        "rank", "column", "cv", "complete_rows"
    ).orderBy("rank")


def top2_variance_scatter(df: DataFrame, key: str, scores: DataFrame) -> DataFrame:
    """Each row's values in the two highest-variance numeric columns, with its anomaly flag."""
    nums = numeric_columns(df)
    var = describe.moments(numeric_long(df, nums)).select("column", "variance").collect()
    order = {c: i for i, c in enumerate(nums)}
    ranked = sorted(
        [r for r in var if r["variance"] is not None],
        key=lambda r: (-r["variance"], order[r["column"]]),
    )
    x_col, y_col = ranked[0]["column"], ranked[1]["column"]
    vals = df.select(
        key,
        numeric_value(df, x_col).alias("x"),
        numeric_value(df, y_col).alias("y"),
    )
    return vals.join(scores.select(key, "label"), key, "left").select(
        key,
        F.lit(x_col).alias("x_column"),
        F.lit(y_col).alias("y_column"),
        "x",
        "y",
        (F.col("label") == -1).alias("is_anomaly"),
    )
