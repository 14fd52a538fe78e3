"""Set rows that break chosen input rules apart while tables are stored."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from creditlake.functions.rules import digits_exactly
from creditlake.plans.storage import point_table, read_table
from creditlake.plans.warehouse import DEFAULT_NAMESPACE, _target

BROKEN = "broken_rules"

# Each rule takes a value as text and tells whether it is obeyed; null breaks all of them.
INPUT_RULES = {
    "zip": lambda text: digits_exactly(text, 5),
    "card": lambda text: digits_exactly(text, 16),
    "year": lambda text: text.rlike(r"\A[1-9][0-9]{3}\z"),
    "month": lambda text: text.rlike(r"\A(0?[1-9]|1[0-2])\z"),
    "date": lambda text: text.rlike(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z") & F.try_to_date(text, "yyyy-M-d").isNotNull(),
}


@dataclass
class QuarantineLoad:
    """Outcome of a load: each offending value with its number of rows, and the rows that break each (table, column, rule)."""

    offending: DataFrame
    broken: dict[tuple[str, str, str], int]


def _as_text(df: DataFrame, column: str) -> Column:
    """A column's values as text, numbers in plain decimal."""
    value = F.col(f"`{column}`")
    if isinstance(df.schema[column].dataType, (FloatType, DoubleType)):
        return F.regexp_replace(value.cast("decimal(38,10)").cast("string"), r"\.?0+$", "")
    return value.cast("string")


def _breaks(column: str, rule: str) -> Column:
    return F.exists(BROKEN, lambda broken: (broken["column_name"] == column) & (broken["rule"] == rule))


def quarantine_invalid_inputs(spark: SparkSession, tables: dict[str, DataFrame], rules: list[tuple[str, str, str]],
                              namespace: str = DEFAULT_NAMESPACE, root: str | None = None) -> QuarantineLoad:
    """Store each table's rows that obey all its rules in ``<table>_accepted``, the others in ``<table>_quarantine``.

    ``rules`` lists (table, column, rule) with the rules of ``INPUT_RULES``; an unknown name raises before
    anything is written. Quarantined rows name their broken rules and the values in ``broken_rules``. Each table
    is read once: both kinds of rows are written together and the rules are counted on the way. Offending values
    are then counted in the quarantined rows only.
    """
    for table, column, rule in rules:
        if table not in tables or column not in tables[table].columns or rule not in INPUT_RULES:
            raise ValueError(f"unknown table, column or rule in {(table, column, rule)}")
    root = _target(spark, namespace, root, "quarantine")
    reports, broken = [], {}
    for table in dict.fromkeys(table for table, _, _ in rules):
        df = tables[table]
        own = [(column, rule) for of, column, rule in dict.fromkeys(rules) if of == table]
        failures = [
            F.when(~F.coalesce(INPUT_RULES[rule](_as_text(df, column)), F.lit(False)),
                   F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), _as_text(df, column).alias("value")))
            for column, rule in own
        ]
        counted = Observation()
        marked = df.withColumn(BROKEN, F.array_compact(F.array(*failures))).withColumn("_obeys", F.size(BROKEN) == 0)
        marked = marked.observe(counted, *[F.count_if(_breaks(column, rule)).alias(f"rule{k}") for k, (column, rule) in enumerate(own)])
        folder = f"{root}/{table}"
        marked.write.partitionBy("_obeys").parquet(folder)
        point_table(spark, f"{namespace}.{table}_accepted", f"{folder}/_obeys=true", df.schema)
        quarantine = f"{namespace}.{table}_quarantine"
        point_table(spark, quarantine, f"{folder}/_obeys=false", StructType([*df.schema.fields, marked.schema[BROKEN]]))
        broken |= {(table, column, rule): counted.get[f"rule{k}"] for k, (column, rule) in enumerate(own)}
        values = read_table(spark, quarantine).select(F.inline(BROKEN)).groupBy("column_name", "rule", "value").agg(F.count("*").alias("failing_rows"))
        reports.append(values.select(F.lit(table).alias("table_name"), "column_name", "rule", "value", "failing_rows"))
    offending = reports[0]
    for report in reports[1:]:
        offending = offending.unionByName(report)
    return QuarantineLoad(offending, broken)
