"""Data-quality rules evaluated as Spark aggregates.

A rule is a kind plus arguments, applied to one column of one table:

* ``not_null``  - unexpected rows are NULLs;
* ``unique``    - unexpected rows are non-NULL rows whose value occurs more than once;
* ``between``   - unexpected rows are non-NULL values outside ``[min_value, max_value]``;
* ``type_in``   - 0 when the column's type is one of ``type_list``, else its non-NULL count;
* ``exists``    - the column is present (no count).

``element_count`` is the table's row count.  A rule whose column is missing
reports ``success = false`` with NULL counts, and the other rules still run.

Every row-level rule of a table is fused into a single aggregation pass;
``unique`` rules add one grouped aggregation each (partial aggregation keeps
a hot value cheap).  Results stay a DataFrame until a gate needs a verdict.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.operators.joins import checked_broadcast
from roadlens.sources.schemas import RULE_RESULT_SCHEMA

RULE_KINDS = ("not_null", "unique", "between", "type_in", "exists")

# Type names a rule's type list may use for Spark's integer and floating types.
INTEGER_TYPE_NAMES = {"int", "integer", "int8", "int16", "int32", "int64", "long", "bigint",
                      "short", "smallint", "byte", "tinyint"}
FLOAT_TYPE_NAMES = {"float", "float32", "float64", "double"}


@dataclass(frozen=True)
class Rule:
    rule_id: int
    suite_name: str
    rule_kind: str
    column_name: str
    min_value: float | None = None
    max_value: float | None = None
    type_list: tuple[str, ...] | None = None


def load_rules(rules: DataFrame, suites: Iterable[str] | None = None) -> list[Rule]:
    """The rules of ``suites`` (all suites when None), ordered by rule id.

    Rule tables are configuration - a few rows per table - so they are read
    to the driver to shape the aggregation plan.
    """
    if suites is not None:
        rules = rules.where(F.col("suite_name").isin(list(suites)))
    out = []
    for r in rules.orderBy("rule_id").collect():
        types = tuple(r["type_list"]) if r["type_list"] is not None else None
        out.append(Rule(int(r["rule_id"]), r["suite_name"], r["rule_kind"], r["column_name"],
                        r["min_value"], r["max_value"], types))
    return out


def _type_names(dtype: T.DataType) -> set[str]:
    if isinstance(dtype, T.IntegralType):
        return INTEGER_TYPE_NAMES
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return FLOAT_TYPE_NAMES
    return {dtype.simpleString()}


def _result(table: str, rule: Rule, element: Column, unexpected: Column, success: Column) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"), F.lit(rule.rule_id).cast("long").alias("rule_id"),
        F.lit(rule.rule_kind).alias("rule_kind"), F.lit(rule.column_name).alias("column_name"),
        element.cast("long").alias("element_count"), unexpected.cast("long").alias("unexpected_count"),
        success.alias("success"))


def _passed(unexpected: Column) -> Column:
    return F.coalesce(unexpected == 0, F.lit(True))


def empty_results(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], RULE_RESULT_SCHEMA)


def evaluate_rules(df: DataFrame, table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """One result row per rule, in the rule-result schema."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs: list[Column] = [F.count(F.lit(1)).alias("__n")]
    rows: list[Column] = []
    parts: list[DataFrame] = []
    n = F.col("__n")
    for i, rule in enumerate(rules):
        if rule.rule_kind not in RULE_KINDS:
            raise ValueError(f"unknown rule kind {rule.rule_kind!r} in rule {rule.rule_id}")
        if rule.column_name not in types:
            null = F.lit(None).cast("long")
            rows.append(_result(table_name, rule, null, null, F.lit(False)))
            continue
        c = F.col(f"`{rule.column_name}`")
        key = f"__r{i}"
        if rule.rule_kind == "not_null":
            aggs.append(F.count_if(c.isNull()).alias(key))
            rows.append(_result(table_name, rule, n, F.col(key), _passed(F.col(key))))
        elif rule.rule_kind == "between":
            outside = F.lit(False)
            if rule.min_value is not None:
                outside = outside | (c < F.lit(rule.min_value))
            if rule.max_value is not None:
                outside = outside | (c > F.lit(rule.max_value))
            aggs.append(F.count_if(c.isNotNull() & outside).alias(key))
            rows.append(_result(table_name, rule, n, F.col(key), _passed(F.col(key))))
        elif rule.rule_kind == "type_in":
            wanted = {t.lower() for t in (rule.type_list or ())}
            if _type_names(types[rule.column_name]) & wanted:
                rows.append(_result(table_name, rule, n, F.lit(0), F.lit(True)))
            else:
                aggs.append(F.count(c).alias(key))
                rows.append(_result(table_name, rule, n, F.col(key), _passed(F.col(key))))
        elif rule.rule_kind == "exists":
            rows.append(_result(table_name, rule, n, F.lit(None), F.lit(True)))
        else:
            parts.append(_unique_rule(df, table_name, rule, c))
    if rows:
        parts.insert(0, df.agg(*aggs).select(F.inline(F.array(*rows))))
    if not parts:
        return empty_results(df.sparkSession)
    return reduce(DataFrame.unionByName, parts)


def _unique_rule(df: DataFrame, table_name: str, rule: Rule, c: Column) -> DataFrame:
    counts = df.groupBy(c.alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
    repeated = F.when(F.col("__v").isNotNull() & (F.col("__c") > 1), F.col("__c"))
    summary = counts.agg(F.coalesce(F.sum("__c"), F.lit(0)).alias("__n"),
                         F.coalesce(F.sum(repeated), F.lit(0)).alias("__u"))
    row = _result(table_name, rule, F.col("__n"), F.col("__u"), F.col("__u") == 0)
    return summary.select(F.inline(F.array(row)))


def run_checkpoint(pairs: Sequence[tuple[str, DataFrame, Sequence[Rule]]]) -> DataFrame:
    """Evaluate several (table name, table, rules) pairs into one result table."""
    parts = [evaluate_rules(df, name, rules) for name, df, rules in pairs]
    return reduce(DataFrame.unionByName, parts)


def verdict(results: DataFrame) -> DataFrame:
    """One row: rule_count, failed_rules and passed (true only when nothing failed)."""
    failed = F.count_if(~F.col("success"))
    return results.agg(F.count(F.lit(1)).alias("rule_count"), failed.alias("failed_rules"),
                       (failed == 0).alias("passed"))


class QualityGateError(RuntimeError):
    """Raised by a gate after reporting; carries the materialized results."""

    def __init__(self, results: DataFrame, rule_count: int, failed: int):
        super().__init__(f"quality gate failed: {failed} of {rule_count} rules")
        self.results = results
        self.rule_count = rule_count
        self.failed = failed


def gate(results: DataFrame) -> DataFrame:
    """Evaluate the rules once, report, and raise QualityGateError if any rule failed.

    The results (one row per rule) are materialized on the driver so the
    verdict and the report come from the same evaluation.
    """
    spark = results.sparkSession
    rows = results.collect()
    materialized = spark.createDataFrame(rows, RULE_RESULT_SCHEMA)
    failed = sum(1 for r in rows if not r["success"])
    if failed:
        raise QualityGateError(materialized, len(rows), failed)
    return materialized


# --- key and column checks -------------------------------------------------

def primary_key_check(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row: element_count, null_count, duplicate_count and success for ``key``."""
    counts = df.groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias("__c"))
    k, c = F.col("__k"), F.col("__c")
    summary = counts.agg(
        F.coalesce(F.sum(c), F.lit(0)).alias("element_count"),
        F.coalesce(F.sum(F.when(k.isNull(), c)), F.lit(0)).alias("null_count"),
        F.coalesce(F.sum(F.when(k.isNotNull() & (c > 1), c)), F.lit(0)).alias("duplicate_count"))
    return summary.select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("column_name"),
        F.col("element_count").cast("long").alias("element_count"),
        F.col("null_count").cast("long").alias("null_count"),
        F.col("duplicate_count").cast("long").alias("duplicate_count"),
        ((F.col("null_count") == 0) & (F.col("duplicate_count") == 0)).alias("success"))


def foreign_key_checks(child: DataFrame, refs: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """One row per (child column, parent table, parent key) reference.

    element_count counts child rows with a non-NULL reference; unexpected_count
    those with no parent of equal value.  All references are checked in one
    pass over the child, each against the parent's distinct keys.
    """
    joined = child.select(*[F.col(col) for col, _, _ in refs])
    aggs, rows = [], []
    for i, (col, parent, key) in enumerate(refs):
        keys = (parent.select(F.col(key).alias(f"__k{i}")).where(F.col(f"__k{i}").isNotNull())
                .distinct().withColumn(f"__hit{i}", F.lit(True)))
        joined = joined.join(checked_broadcast(keys), F.col(col) == F.col(f"__k{i}"), "left")
        aggs += [F.count(F.col(col)).alias(f"__e{i}"),
                 F.count_if(F.col(col).isNotNull() & F.col(f"__hit{i}").isNull()).alias(f"__u{i}")]
        rows.append(F.struct(F.lit(col).alias("column_name"),
                             F.col(f"__e{i}").alias("element_count"),
                             F.col(f"__u{i}").alias("unexpected_count"),
                             (F.col(f"__u{i}") == 0).alias("success")))
    return joined.agg(*aggs).select(F.inline(F.array(*rows)))


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: element_count, null_count and success (no NULLs), in one pass."""
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"__z{i}") for i, c in enumerate(columns)]
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("__n").alias("element_count"),
                     F.col(f"__z{i}").alias("null_count"), (F.col(f"__z{i}") == 0).alias("success"))
            for i, c in enumerate(columns)]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def range_checks(df: DataFrame, ranges: Sequence[tuple[str, int, int]]) -> DataFrame:
    """Inclusive range rules (column, lo, hi); NULLs are ignored.  One pass."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    rows = []
    for i, (col, lo, hi) in enumerate(ranges):
        c = F.col(col)
        aggs.append(F.count_if(c.isNotNull() & ((c < lo) | (c > hi))).alias(f"__u{i}"))
        rows.append(F.struct(F.lit(col).alias("column_name"), F.lit(lo).alias("min_value"),
                             F.lit(hi).alias("max_value"), F.col("__n").alias("element_count"),
                             F.col(f"__u{i}").alias("unexpected_count"),
                             (F.col(f"__u{i}") == 0).alias("success")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def numeric_bounds(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Smallest and largest non-NULL value (as double) and the non-NULL count per column."""
    aggs = []
    for i, col in enumerate(columns):
        c = F.col(col).cast("double")
        aggs += [F.min(c).alias(f"__lo{i}"), F.max(c).alias(f"__hi{i}"), F.count(c).alias(f"__c{i}")]
    rows = [F.struct(F.lit(col).alias("column_name"), F.col(f"__lo{i}").alias("min_value"),
                     F.col(f"__hi{i}").alias("max_value"), F.col(f"__c{i}").alias("non_null_count"))
            for i, col in enumerate(columns)]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


INT_MIN, INT_MAX = -2147483648, 2147483647


def domain_checks(df: DataFrame, limits: Sequence[tuple[str, str]]) -> DataFrame:
    """Check columns against storage limits before a load.

    ``limits`` are (column, limit) with limit ``max_length_<n>`` (at most n
    characters, counted as code points) or ``whole_int`` (a whole number that
    fits a 32-bit integer).  element_count counts non-NULL values.  One pass.
    """
    aggs, rows = [], []
    for i, (col, limit) in enumerate(limits):
        c = F.col(col)
        if limit.startswith("max_length_"):
            bad = F.char_length(c) > int(limit.removeprefix("max_length_"))
        elif limit == "whole_int":
            d = c.cast("double")
            bad = (d != F.floor(d)) | (d < INT_MIN) | (d > INT_MAX)
        else:
            raise ValueError(f"unknown limit {limit!r}")
        aggs += [F.count(c).alias(f"__e{i}"), F.count_if(c.isNotNull() & bad).alias(f"__u{i}")]
        rows.append(F.struct(F.lit(col).alias("column_name"), F.lit(limit).alias("limit"),
                             F.col(f"__e{i}").alias("element_count"),
                             F.col(f"__u{i}").alias("unexpected_count"),
                             (F.col(f"__u{i}") == 0).alias("success")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))
