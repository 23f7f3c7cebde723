"""Data-quality rules compiled to Column expressions and evaluated in a single aggregation.

Rules are plain data (dicts and tuples). Each compiles to a count of offending rows; all rules of a
suite share one pass over the table, and the per-rule results are unpivoted into rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Logical contract types and the Spark types that satisfy them.
CONTRACT_TYPES = {
    "integer": (ByteType, ShortType, IntegerType, LongType),
    "number": (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType),
    "string": (StringType,),
    "boolean": (BooleanType,),
    "timestamp": (TimestampType, TimestampNTZType),
    "date": (DateType,),
}


def _is_type(df: DataFrame, field: str, logical: str) -> bool:
    dtype = df.schema[field].dataType
    return isinstance(dtype, CONTRACT_TYPES[logical])


def contract_rules(contract: dict) -> list[tuple[str, str]]:
    """The (field, rule) pairs a contract declares, in field order."""
    pairs = []
    for field, spec in contract.items():
        pairs += [(field, "present"), (field, "type")]
        if not spec.get("nullable", True):
            pairs.append((field, "not_null"))
        if spec.get("unique"):
            pairs.append((field, "unique"))
        if "min" in spec:
            pairs.append((field, "min"))
        if "allowed" in spec:
            pairs.append((field, "allowed"))
    return pairs


def _allowed_values(spec: dict) -> list:
    return list(spec["allowed"])


def validate_contract(df: DataFrame, contract: dict) -> DataFrame:
    """Violations per field and rule: present and type give 0 or 1; not_null counts NULLs; unique counts
    rows beyond the first per value; min counts values below it; allowed counts non-NULL values outside
    the list. Extra columns pass. Every row rule runs in one aggregation."""
    aggs, static = [], {}
    for field, rule in contract_rules(contract):
        spec = contract[field]
        key = f"{field}|{rule}"
        present = field in df.columns
        if rule == "present":
            static[key] = 0 if present else 1
        elif rule == "type":
            static[key] = 0 if present and _is_type(df, field, spec["type"]) else 1
        elif not present:
            static[key] = None
        elif rule == "not_null":
            aggs.append(F.count_if(F.col(field).isNull()).alias(key))
        elif rule == "unique":
            aggs.append((F.count(field) - F.count_distinct(field)).alias(key))
        elif rule == "min":
            aggs.append(F.count_if(F.col(field) < F.lit(spec["min"])).alias(key))
        elif rule == "allowed":
            aggs.append(F.count_if(F.col(field).isNotNull() & ~F.col(field).isin(*_allowed_values(spec))).alias(key))
    one = df.agg(*aggs) if aggs else df.sparkSession.range(1).select()
    entries = []
    for field, rule in contract_rules(contract):
        key = f"{field}|{rule}"
        v = F.lit(static[key]).cast("long") if key in static else F.col(f"`{key}`").cast("long")
        entries.append(F.struct(F.lit(field).alias("field"), F.lit(rule).alias("rule"), v.alias("violations")))
    return one.select(F.inline(F.array(*entries)))


def rejected_by(spec: dict, c: Column) -> Column:
    """Rows a field's rules reject: NULL where NOT NULL is required, or a value outside the allowed list."""
    bad = F.lit(False)
    if not spec.get("nullable", True):
        bad = bad | c.isNull()
    if "allowed" in spec:
        bad = bad | (c.isNotNull() & ~c.isin(*_allowed_values(spec)))
    if "min" in spec:
        bad = bad | (c < F.lit(spec["min"]))
    return bad


def contract_changes(old: dict, new: dict) -> list[tuple[str, str, bool]]:
    """Classify the differences between two contracts as (field, change, breaking)."""
    out = []
    for field in old:
        if field not in new:
            out.append((field, "removed_field", True))
    for field, spec in new.items():
        if field not in old:
            out.append((field, "added_field", False))
            continue
        before = old[field]
        if before.get("type") != spec.get("type"):
            out.append((field, "type_change", True))
        if before.get("nullable", True) and not spec.get("nullable", True):
            out.append((field, "nullable_to_not_null", True))
        if not before.get("nullable", True) and spec.get("nullable", True):
            out.append((field, "not_null_to_nullable", False))
        a, b = set(before.get("allowed", [])), set(spec.get("allowed", []))
        if "allowed" in before and "allowed" in spec:
            if a - b:
                out.append((field, "removed_allowed_value", True))
            if b - a:
                out.append((field, "added_allowed_value", False))
    return out


def change_impact(df: DataFrame, old: dict, new: dict) -> DataFrame:
    """Each contract change with the number of delivered rows it affects, counted in one pass."""
    changes = contract_changes(old, new)
    aggs = []
    for i, (field, change, _) in enumerate(changes):
        spec = new.get(field, old.get(field))
        if field not in df.columns:
            cond = F.lit(change == "removed_field")
        elif change == "added_field":
            cond = rejected_by(spec, F.col(field))
        elif change == "nullable_to_not_null":
            cond = F.col(field).isNull()
        elif change == "removed_allowed_value":
            gone = sorted(set(old[field]["allowed"]) - set(new[field]["allowed"]), key=str)
            cond = F.col(field).isin(*gone)
        elif change in ("removed_field", "type_change"):
            cond = F.lit(True)
        else:
            cond = F.lit(False)
        aggs.append(F.count_if(cond).alias(f"c{i}"))
    one = df.agg(*aggs)
    entries = [
        F.struct(F.lit(f).alias("field"), F.lit(c).alias("change"), F.lit(b).alias("breaking"), F.col(f"c{i}").alias("affected_rows"))
        for i, (f, c, b) in enumerate(changes)
    ]
    return one.select(F.inline(F.array(*entries)))


# An expectation is (rule, column, parameters); ``row_count`` is a table-level rule.
def expectation_results(df: DataFrame, expectations: Sequence[tuple[str, str, dict]]) -> DataFrame:
    """Run an expectation suite in one aggregation: unexpected count and percent per rule, passed flag."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (rule, col, p) in enumerate(expectations):
        c = F.col(col) if col in df.columns else None
        if rule == "not_null":
            e = F.count_if(c.isNull())
        elif rule == "unique":
            e = F.count(c) - F.count_distinct(c)
        elif rule == "in_set":
            ok = c.isin(*p["values"])
            e = F.count_if(~F.coalesce(ok, F.lit(not p.get("null_fails", True))))
        elif rule == "between":
            inside = c.between(p["min"], p["max"])
            e = F.count_if(~F.coalesce(inside, F.lit(not p.get("null_fails", False))))
        elif rule == "ordered":
            e = F.count_if(F.coalesce(c < F.col(p["than"]), F.lit(False)))
        elif rule == "row_count":
            e = F.when(F.count(F.lit(1)) < p.get("min", 1), 1).otherwise(0).cast("long")
        else:
            raise ValueError(f"unknown expectation {rule}")
        aggs.append(e.alias(f"e{i}"))
    one = df.agg(*aggs)
    entries = []
    for i, (rule, col, _) in enumerate(expectations):
        u = F.col(f"e{i}")
        pct = F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise(
            F.round((u * 100).cast("decimal(38,12)") / F.col("_rows"), 2).cast("double")
        )
        entries.append(
            F.struct(
                F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), u.cast("long").alias("unexpected_count"),
                pct.alias("unexpected_percent"), (u == 0).alias("passed"),
            )
        )
    return one.select(F.inline(F.array(*entries)))
