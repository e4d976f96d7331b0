"""Label dimensions of projects.

Labels are 'Namespace::value' (Unit, Size, Funding, Status), 'Key:value' (Task, Imp)
or plain. Dimension values keep label order. All of these are array functions on the
issue row: no shuffle, and label order is kept without sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effortlens.config import (ACTIVITY_NO_FUNDING, DIMENSION_NAMESPACES, TASK_KEYS,
                               TIMESHEET_NO_FUNDING)


def label_kind(label: Column) -> Column:
    """struct<kind, value> for one label."""
    def parts(sep: str, names: dict[str, str]) -> tuple[Column, Column]:
        """The kind and value of a label with `sep`; cut without a regex, as every label is read."""
        name = F.substring_index(label, sep, 1)
        rest = F.substring(label, F.length(name) + len(sep) + 1, 1 << 30)
        kind = F.when(F.contains(rest, F.lit(sep)), F.lit("malformed"))
        for known, its_kind in names.items():
            kind = kind.when(name == known, F.lit(its_kind))
        return kind.otherwise(F.lit("other")), rest

    namespaced, keyed = parts("::", DIMENSION_NAMESPACES), parts(":", TASK_KEYS)
    kind = F.when(label.contains("::"), namespaced[0]).when(label.contains(":"), keyed[0]).otherwise(F.lit("other"))
    value = (F.when(kind.isin("malformed", "other"), F.lit(None).cast("string"))
             .when(label.contains("::"), namespaced[1])
             .otherwise(keyed[1]))
    return F.struct(kind.alias("kind"), value.alias("value"))


def classify_labels(issues: DataFrame) -> DataFrame:
    """One row per label of each issue: iid, pos (from 1), label, kind, value."""
    exploded = issues.select("iid", F.posexplode("labels").alias("_pos", "label"))
    return exploded.select(
        "iid", (F.col("_pos") + 1).cast("int").alias("pos"), "label",
        label_kind(F.col("label")).alias("_k")).select("iid", "pos", "label", "_k.kind", "_k.value")


PROJECT_DIMENSIONS = ["unit", "funding", "status", "imp", "size", "unit1"]


def _joined(kinds: Column, kind: str, sep: str) -> Column:
    values = F.transform(F.filter(kinds, lambda k: k["kind"] == kind), lambda k: k["value"])
    return F.when(F.size(values) > 0, F.array_join(values, sep))


def add_project_dimensions(issues: DataFrame) -> DataFrame:
    """Add unit, funding, status, imp, size ('+'-joined) and unit1 to issue rows.

    Each label is classified once per row (a first projection); the dimensions are
    then filtered from that array, so the classification is not repeated per column.
    """
    labels = F.coalesce(F.col("labels"), F.array().cast("array<string>"))
    staged = issues.withColumn("_kinds", F.transform(labels, label_kind))
    kinds = F.col("_kinds")
    unit = _joined(kinds, "unit", "+")
    return staged.select(
        *[c for c in issues.columns if c not in PROJECT_DIMENSIONS],
        unit.alias("unit"),
        _joined(kinds, "funding", "+").alias("funding"),
        _joined(kinds, "status", "+").alias("status"),
        _joined(kinds, "imp", "+").alias("imp"),
        _joined(kinds, "size", "+").alias("size"),
        F.substring_index(unit, ":", 1).alias("unit1"),
    )


def project_dimensions(issues: DataFrame) -> DataFrame:
    """v2 dimensions: unit, funding, status, imp, size joined with '+', and unit1."""
    return add_project_dimensions(issues.select("iid", "labels")).select("iid", *PROJECT_DIMENSIONS)


def _two_part(labels: Column, namespace: str) -> Column:
    parts = F.transform(labels, lambda l: F.split(l, "::", -1))
    ok = F.filter(parts, lambda p: (F.size(p) == 2) & (p[0] == namespace))
    return F.transform(ok, lambda p: p[1])


def add_activity_dimensions(issues: DataFrame) -> DataFrame:
    """Add v1 unit, funding, status ('-'-joined; 'Unknown' funding if none).

    Only labels that split on '::' into exactly two parts count. Labels are split
    once per row, then each dimension filters the parts.
    """
    labels = F.coalesce(F.col("labels"), F.array().cast("array<string>"))
    staged = issues.withColumn("_parts", F.filter(F.transform(labels, lambda l: F.split(l, "::", -1)),
                                                  lambda p: F.size(p) == 2))

    def joined(ns):
        v = F.transform(F.filter(F.col("_parts"), lambda p: p[0] == ns), lambda p: p[1])
        return F.when(F.size(v) > 0, F.array_join(v, "-"))
    return staged.select(
        *[c for c in issues.columns if c not in ("unit", "funding", "status")],
        joined("Unit").alias("unit"),
        F.coalesce(joined("Funding"), F.lit(ACTIVITY_NO_FUNDING)).alias("funding"),
        joined("Status").alias("status"),
    )


def activity_dimensions(issues: DataFrame) -> DataFrame:
    """v1 dimensions: unit, funding, status joined with '-'; 'Unknown' funding if none."""
    return add_activity_dimensions(issues.select("iid", "labels")).select("iid", "unit", "funding", "status")


def funding_of(label: Column) -> Column:
    """The funding that one label stands for; null for other labels."""
    return F.get(_two_part(F.array(label), "Funding"), F.lit(0))


def billing_funding_column() -> Column:
    labels = F.coalesce(F.col("labels"), F.array().cast("array<string>"))
    last = F.try_element_at(_two_part(labels, "Funding"), F.lit(-1))
    return F.coalesce(last, F.lit(TIMESHEET_NO_FUNDING)).alias("funding")


def billing_funding(issues: DataFrame) -> DataFrame:
    """Funding a project's time is billed to: its last Funding label, else 'unknown'."""
    return issues.select("iid", billing_funding_column())


def project_tasks(issues: DataFrame) -> DataFrame:
    """Bridge table of Task labels: iid, pos, task."""
    return classify_labels(issues).filter(F.col("kind") == "task") \
        .select("iid", "pos", F.col("value").alias("task"))


def other_labels(issues: DataFrame) -> DataFrame:
    """Bridge table of labels that are no dimension, task or importance."""
    return classify_labels(issues).filter(F.col("kind") == "other") \
        .select("iid", "pos", F.col("label").alias("label_name"))
