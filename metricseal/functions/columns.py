"""Reusable Column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import ast
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used to sum doubles exactly. Money has two decimals and storage in GB
# nine, so ten decimal places hold every shipped measure without loss. Summing
# decimals makes totals independent of partitioning and arrival order, which a
# checksum over the totals requires.
EXACT_SCALE = 10
EXACT_TYPE = f"decimal(38,{EXACT_SCALE})"


def period_start(col: Column | str, grain: str) -> Column:
    """First day of the period holding ``col``: the day itself, Monday, or the 1st."""
    c = F.col(col) if isinstance(col, str) else col
    if grain == "day":
        return c.cast("date")
    if grain == "week":
        return F.trunc(c, "week")
    if grain == "month":
        return F.trunc(c, "month")
    raise ValueError(f"unknown grain {grain!r}; expected day, week or month")


def exact_sum(col: Column | str) -> Column:
    """Sum of a double column computed in fixed-point, returned as double.

    Nulls are skipped; a group of only nulls gives null, like ``sum``. NaN and
    infinite values have no fixed-point form; a group that holds any gives their
    plain sum, so a corrupt amount stays visible instead of dropping out.
    """
    c = F.col(col) if isinstance(col, str) else col
    wide = c.cast("double")
    corrupt = F.isnan(wide) | (F.abs(wide) == float("inf"))
    finite = F.sum(F.when(~corrupt, c).cast(EXACT_TYPE)).cast("double")
    return F.coalesce(F.sum(F.when(corrupt, wide)), finite)


def distinct_count(col: Column | str) -> Column:
    """Exact number of distinct non-null values, as double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.count_distinct(c).cast("double")


def variance_pct(semantic: Column, reference: Column) -> Column:
    """(semantic - reference) / reference * 100 over the signed reference.

    Null when either side is null or the reference is zero.
    """
    return F.try_divide(semantic - reference, reference) * F.lit(100.0)


def relative_error(semantic: Column, reference: Column) -> Column:
    """|semantic - reference| / |reference|, dividing by 1 when reference is 0."""
    denom = F.when(reference == 0, F.lit(1.0)).otherwise(F.abs(reference))
    return F.abs(semantic - reference) / denom


def agreement_status(semantic: Column, reference: Column, kind: Column, tolerance: float) -> Column:
    """PASS, FAIL or SKIP for one governed/golden pair.

    Counts must be equal; other kinds need a relative error within ``tolerance``
    (inclusive). A missing side is SKIP and NaN on either side is FAIL.
    """
    return (
        F.when(semantic.isNull() | reference.isNull(), F.lit("SKIP"))
        .when(F.isnan(semantic) | F.isnan(reference), F.lit("FAIL"))
        .when(kind == "count", F.when(semantic == reference, "PASS").otherwise("FAIL"))
        .when(relative_error(semantic, reference) <= F.lit(tolerance), F.lit("PASS"))
        .otherwise(F.lit("FAIL"))
    )


def signed_percent(col: Column) -> Column:
    """'+1.2345%' style text with four decimals, or 'n/a' for null."""
    return F.when(col.isNull(), F.lit("n/a")).otherwise(F.format_string("%+.4f%%", col))


def number_text(col: Column) -> Column:
    """Stable text of a double for messages and checksums; 'null' for null."""
    return F.coalesce(col.cast("string"), F.lit("null"))


_BINARY = {
    ast.Add: lambda a, b: a + b,
    ast.Sub: lambda a, b: a - b,
    ast.Mult: lambda a, b: a * b,
    ast.Div: F.try_divide,
}


def formula_column(formula: str, names: Mapping[str, Column]) -> Column:
    """Column for a formula over named inputs.

    Supports ``+ - * /``, unary minus, numbers, null, parentheses, the given names and
    calls of Spark's SQL functions. Division yields null for a zero divisor instead of
    failing the job, which is how derived metrics treat a period with nothing to divide
    by. Unknown names fail at once, unknown functions when the plan is analysed.
    """

    def build(node: ast.AST) -> Column:
        if isinstance(node, ast.Expression):
            return build(node.body)
        if isinstance(node, ast.BinOp) and type(node.op) in _BINARY:
            return _BINARY[type(node.op)](build(node.left), build(node.right))
        if isinstance(node, ast.UnaryOp) and isinstance(node.op, ast.USub):
            return -build(node.operand)
        if isinstance(node, ast.Constant) and isinstance(node.value, (int, float)):
            return F.lit(float(node.value))
        if isinstance(node, ast.Name) and node.id in names:
            return names[node.id]
        if isinstance(node, ast.Name) and node.id.lower() == "null":
            return F.lit(None).cast("double")
        if isinstance(node, ast.Call) and isinstance(node.func, ast.Name) and not node.keywords:
            return F.call_function(node.func.id, *map(build, node.args))
        raise ValueError(f"unsupported term in formula {formula!r}: {ast.dump(node)}")

    return build(ast.parse(formula.strip(), mode="eval"))
