"""Evaluate a rule suite in a single pass and save the results as a JSON report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from wattshed.quality.rules import Rule
from wattshed.sources import filesystem

RESULT_COLUMNS = (
    "rule_id",
    "expectation",
    "column_name",
    "success",
    "element_count",
    "unexpected_count",
)
REPORT_SCHEMA = """
    success boolean,
    input_rows long,
    checked_rows long,
    statistics struct<evaluated: int, successful: int, unsuccessful: int>,
    results array<struct<
        rule_id: int, expectation: string, column_name: string, success: boolean,
        element_count: long, unexpected_count: long>>
"""


class QualityGateError(ValueError):
    """Raised when an entire batch is rejected for failing the quality rules."""


def _build_rule_result(
    rule_id: int, rule: Rule, column_types: dict[str, str]
) -> Column:
    if rule.broken() is None:
        element_count = unexpected_count = lit(None).cast("long")
        success = lit(column_types.get(rule.column_name.lower()) in rule.allowed)
    else:
        element_count = col("checked_rows")
        unexpected_count = col(f"broken_{rule_id}")
        success = unexpected_count <= element_count * rule.tolerance
    values = (
        lit(rule_id),
        lit(rule.expectation),
        lit(rule.column_name),
        success,
        element_count,
        unexpected_count,
    )
    return struct(*[value.alias(name) for value, name in zip(values, RESULT_COLUMNS)])


def validate(
    df: DataFrame,
    rules: Sequence[Rule],
    by: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Validate the rows matching ``where`` and return one ``REPORT_SCHEMA`` row overall, or one per ``by`` group."""
    row_filter = lit(True) if where is None else where
    violation_conditions = {
        rule_id: rule.broken() for rule_id, rule in enumerate(rules, 1)
    }
    counts_df = df.groupBy(*by).agg(
        count("*").alias("input_rows"),
        count_if(row_filter).alias("checked_rows"),
        *[
            count_if(row_filter & is_violation).alias(f"broken_{rule_id}")
            for rule_id, is_violation in violation_conditions.items()
            if is_violation is not None
        ],
    )
    column_types = {name.lower(): data_type for name, data_type in df.dtypes}
    results = array(
        *[
            _build_rule_result(rule_id, rule, column_types)
            for rule_id, rule in enumerate(rules, 1)
        ]
    )
    failed_count = array_size(array_remove(col("results.success"), True))
    statistics = struct(
        lit(len(rules)).alias("evaluated"),
        (len(rules) - failed_count).alias("successful"),
        failed_count.alias("unsuccessful"),
    )
    return counts_df.withColumn("results", results).select(
        *by,
        (failed_count == 0).alias("success"),
        "input_rows",
        "checked_rows",
        statistics.alias("statistics"),
        "results",
    )


def write_report(
    spark: SparkSession, report: Row, rules: Sequence[Rule], path: str
) -> None:
    """Overwrite a JSON file with one report row from ``validate``, adding each rule's settings to its result."""
    document = report.asDict(recursive=True)
    for result, rule in zip(document["results"], rules):
        result.update(rule.settings())
    filesystem.write_json(spark, path, document)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved report as one row per rule, each with the overall suite result."""
    report_df = spark.read.json(
        filesystem.escape_glob(path), schema=REPORT_SCHEMA, multiLine=True
    )
    return report_df.select(
        inline("results"),
        col("statistics.unsuccessful").alias("failed_rules"),
        report_df["success"].alias("suite_success"),
    )


def enforce_quality_gate(df: DataFrame, rules: Sequence[Rule], report_path: str) -> Row:
    """Validate and always write the report, then return it, or raise ``QualityGateError`` if any rule failed."""
    report = validate(df, rules).first()
    write_report(df.sparkSession, report, rules, report_path)
    if not report.success:
        failed_rules = ", ".join(
            f"{result.column_name} {result.expectation}"
            for result in report.results
            if not result.success
        )
        raise QualityGateError(
            f"Refused for breaking these rules: {failed_rules}. See {report_path}"
        )
    return report
