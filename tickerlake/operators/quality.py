"""Declarative data checks.  A check passes when it reports nothing.

* not_null:        rows whose column is null ('' passes).
* unique:          non-null values occurring in more than one row, with counts.
* accepted_values: non-null values outside a list, with counts; booleans
                   compare as 'true' and 'false'.  A rule whose list is
                   missing accepts nothing, so a misconfigured rule fails
                   loudly instead of passing silently.

``quality_report`` applies a table of rules: for each table it runs one
aggregate that covers every not_null and accepted_values rule at once, plus one
grouped count per unique rule, and unions the per-rule failure counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"


def as_text(c: str) -> Column:
    """Value as text; booleans render as 'true'/'false'."""
    return F.col(c).cast("string")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` is null, unchanged."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """(value, occurrences) for non-null values appearing in more than one row.

    Partial counts are combined before the shuffle, so a very frequent value
    costs one row per task.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(as_text(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """(value, occurrences) for non-null values outside ``values`` (exact text)."""
    text = as_text(column)
    return (
        df.where(text.isNotNull() & ~text.isin(list(values)))
        .groupBy(text.alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def _table_failures(df: DataFrame, table_name: str, rules: Sequence[Mapping]) -> list[DataFrame]:
    """Failure counts of every rule on one table."""
    missing = sorted({r["column_name"] for r in rules} - set(df.columns))
    if missing:
        raise ValueError(f"rules name columns absent from {table_name}: {missing}")
    parts: list[DataFrame] = []
    scalar = [r for r in rules if r["check_name"] in (NOT_NULL, ACCEPTED_VALUES)]
    if scalar:
        aggs = []
        for r in scalar:
            c = r["column_name"]
            if r["check_name"] == NOT_NULL:
                aggs.append(F.count_if(F.col(c).isNull()).alias(f"r{r['rule_id']}"))
            else:
                text = as_text(c)
                bad = F.when(text.isNotNull() & ~text.isin(list(r["accepted_values"] or [])), text)
                aggs.append(F.count_distinct(bad).alias(f"r{r['rule_id']}"))
        wide = df.agg(*aggs)
        stack = F.explode(F.array(*[
            F.struct(F.lit(r["rule_id"]).cast("bigint").alias("rule_id"),
                     F.col(f"r{r['rule_id']}").cast("bigint").alias("failures"))
            for r in scalar
        ]))
        parts.append(wide.select(stack.alias("s")).select("s.rule_id", "s.failures"))
    for r in rules:
        if r["check_name"] == UNIQUE:
            dupes = check_unique(df, r["column_name"])
            parts.append(dupes.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(r["rule_id"]).cast("bigint").alias("rule_id"), F.col("failures").cast("bigint")))
    return parts


def quality_report(tables: Mapping[str, DataFrame], rules: DataFrame) -> DataFrame:
    """One row per rule: (rule_id, table_name, column_name, check_name, failures, passed).

    The rule list is configuration, a short fixed list, so it is read once on
    the Spark driver to build the plan; every count runs distributed on the tables.
    """
    rule_rows = [r.asDict() for r in rules.collect()]
    unknown = sorted({r["check_name"] for r in rule_rows} - {NOT_NULL, UNIQUE, ACCEPTED_VALUES})
    if unknown:
        raise ValueError(f"unknown check names: {unknown}")
    missing_tables = sorted({r["table_name"] for r in rule_rows} - set(tables))
    if missing_tables:
        raise ValueError(f"rules name tables that were not given: {missing_tables}")
    parts: list[DataFrame] = []
    for name in sorted({r["table_name"] for r in rule_rows}):
        parts.extend(_table_failures(tables[name], name, [r for r in rule_rows if r["table_name"] == name]))
    spark = rules.sparkSession
    if parts:
        counts = parts[0]
        for p in parts[1:]:
            counts = counts.unionByName(p)
    else:
        counts = spark.createDataFrame([], "rule_id bigint, failures bigint")
    return rules.select("rule_id", "table_name", "column_name", "check_name").join(
        counts, "rule_id", "left"
    ).select(
        "rule_id", "table_name", "column_name", "check_name",
        F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
        (F.coalesce(F.col("failures"), F.lit(0)) == 0).alias("passed"),
    )


def require_passed(report: DataFrame) -> None:
    """Block publishing: raise when any check of the report failed."""
    failed = report.where(~F.col("passed")).select("rule_id", "table_name", "column_name", "check_name", "failures")
    bad = failed.collect()  # one row per declared rule at most
    if bad:
        listing = ", ".join(f"{r.table_name}.{r.column_name} {r.check_name} ({r.failures})" for r in bad)
        raise QualityGateError(f"data checks failed: {listing}")


class QualityGateError(RuntimeError):
    """Raised when publishing is blocked by failed data checks."""
