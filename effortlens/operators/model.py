"""A model of each project's eventual logged hours.

Features come from what is known early in a project's life: its size class and
positive estimate, unit, funding and number of tasks, and the notes and ledger
entries of its first weeks. A gradient-boosted tree regressor (Spark ML, trained
on executors) is fitted on closed projects and predicts every project, so open
ones get an expected total. All feature work is DataFrame aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortlens.operators.busy import with_issue
from effortlens.operators.entries import annotate_entries
from effortlens.operators.labels import add_project_dimensions
from effortlens.operators.ledger import time_ledger
from effortlens.operators.planning import first_estimates
from effortlens.operators.projects import size_seconds

NUMERIC_FEATURES = ["size_h", "estimate_h", "n_tasks", "early_notes", "early_authors", "early_hours"]
CATEGORICAL_FEATURES = ["unit1", "funding1"]


def effort_features(issues: DataFrame, notes: DataFrame, ledger: DataFrame,
                    early_days: int = 30) -> DataFrame:
    """One row per issue: what its first `early_days` tell, and the eventual ledger hours.

    Early hours and estimates come from notes of that time alone, so a later reset or
    estimate changes neither. Labels are those of the export.
    """
    horizon = F.col("_created") + F.expr(f"INTERVAL {early_days} DAYS")
    created = issues.select("iid", F.col("created_at").alias("_created"))
    early = with_issue(notes, created).filter(F.col("created_at") < horizon).drop("_created")
    changed = annotate_entries(notes).filter("estimate_s is not null").select("iid").distinct().withColumn("_changed", F.lit(True))
    # An estimate that no note sets was there from the start.
    at_first = issues.join(changed, "iid", "left").withColumn("time_estimate", F.when(F.col("_changed").isNull(), F.col("time_estimate")))
    estimates = first_estimates(at_first, early)
    base = add_project_dimensions(issues.select("iid", "state", "labels")).join(estimates, "iid", "left")
    early_notes = early.groupBy("iid").agg(F.count(F.lit(1)).alias("early_notes"),
                                           F.count_distinct("author").alias("early_authors"))
    early_hours = time_ledger(early, issues).groupBy("iid") \
        .agg((F.sum("timespent_s") / 3600.0).alias("early_hours"))
    total = ledger.groupBy("iid").agg((F.sum("timespent_s") / 3600.0).alias("total_hours"))
    return base.join(early_notes, "iid", "left").join(early_hours, "iid", "left") \
        .join(total, "iid", "left").select(
            "iid", "state",
            (size_seconds(F.col("size")) / 3600.0).alias("size_h"),
            (F.coalesce("first_s", F.lit(0)) / 3600.0).alias("estimate_h"),
            F.size(F.filter(F.coalesce("labels", F.array().cast("array<string>")),
                            lambda l: l.startswith("Task:"))).cast("double").alias("n_tasks"),
            F.coalesce("early_notes", F.lit(0)).cast("double").alias("early_notes"),
            F.coalesce("early_authors", F.lit(0)).cast("double").alias("early_authors"),
            F.coalesce("early_hours", F.lit(0.0)).alias("early_hours"),
            F.coalesce("unit1", F.lit("none")).alias("unit1"),
            F.coalesce(F.substring_index("funding", "+", 1), F.lit("none")).alias("funding1"),
            F.coalesce("total_hours", F.lit(0.0)).alias("total_hours"))


def effort_pipeline(max_iter: int = 40, seed: int = 7) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=c + "_ix", handleInvalid="keep")
                for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(inputCols=[c + "_ix" for c in CATEGORICAL_FEATURES],
                            outputCols=[c + "_oh" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES + [c + "_oh" for c in CATEGORICAL_FEATURES],
                                outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="total_hours", predictionCol="predicted_hours",
                       maxIter=max_iter, maxDepth=4, seed=seed)
    return Pipeline(stages=[*indexers, encoder, assembler, gbt])


def effort_model(features: DataFrame, max_iter: int = 40, folds: int = 2) -> DataFrame:
    """Predict every project with a model fitted on closed projects of the other folds, so
    that no project is judged by a model that has seen its outcome. Columns: iid, state,
    early_hours, actual_hours (closed projects only), predicted_hours."""
    fold = F.pmod(F.xxhash64("iid"), F.lit(folds))
    scored = [effort_pipeline(max_iter).fit(features.filter((F.col("state") == "closed") & (fold != k)))
              .transform(features.filter(fold == k)) for k in range(folds)]
    return reduce(DataFrame.union, scored).select(
        "iid", "state", "early_hours",
        F.when(F.col("state") == "closed", F.col("total_hours")).alias("actual_hours"),
        F.greatest(F.col("predicted_hours"), F.col("early_hours")).alias("predicted_hours"))
