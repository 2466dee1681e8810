"""Splitting a table into clean rows and rows that fail its rules."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqkit.operators.checks import RuleError, Suite
from dqkit.plans.validate import bind_rule, normalize_temporal, run_suite

FAILED = "failed_rules"
# Most repeated keys that are sent to every task.
BROADCAST_KEYS = 500_000


def with_failed_rules(df: DataFrame, rules: list, convert_dates: bool = True) -> DataFrame:
    """Every row of ``df`` as stored, with the rules it fails in ``failed_rules``.

    ``rules`` are bound rule rows (see :func:`dqkit.plans.validate.table_rules`).
    Those that count rows take part: a row fails a rule when the rule's
    unexpected count includes it, so all copies of a repeated key fail a
    uniqueness rule. A failed rule is named ``expectation:column_name``; names
    are distinct and sorted. Rules that cannot run, rules about the whole table
    and order checks are left out.

    The rules are counted first, in one shared scan, and those that no row
    fails are not looked at again. Keys that repeat are joined to the rows,
    which stay where they are unless very many keys repeat.
    """
    data = normalize_temporal(df) if convert_dates else df
    suite, judged = Suite(data), []
    for rule in {(r["expectation"], r["column_name"], r["parameters"]): r for r in rules}.values():
        known = len(suite.verdicts)
        try:
            bind_rule(suite, rule)
        except (RuleError, ValueError, PySparkException):
            continue
        if len(suite.verdicts) > known:
            judged.append((rule, suite.verdicts[-1]))
    outcomes = run_suite(data, [rule for rule, _ in judged])

    held = "row"
    while held in df.columns:
        held = "_" + held
    rows = df.withColumn(held, F.struct(*[F.col(f"`{c}`") for c in df.columns]))
    rows = normalize_temporal(rows) if convert_dates else rows
    marks = []
    for number, ((rule, verdict), outcome) in enumerate(zip(judged, outcomes)):
        if not outcome.result.unexpected_count:
            continue
        name = F.lit(f"{rule['expectation']}:{rule['column_name']}")
        if verdict.keys is None:
            marks.append(F.when(verdict.bad(outcome.result), name))
            continue
        names = [f"_{held}_{number}_{i}" for i in range(len(verdict.keys))]
        some = reduce(lambda a, b: a | b, [key.isNotNull() for key in verdict.keys])
        repeated = data.where(some).groupBy(*[key.alias(n) for key, n in zip(verdict.keys, names)]).agg(F.count(F.lit(1)).alias(names[0] + "_n")).where(F.col(names[0] + "_n") > 1)
        # Each repeated key has at least two of the rows counted.
        if outcome.result.unexpected_count <= 2 * BROADCAST_KEYS:
            repeated = F.broadcast(repeated)
        same = reduce(lambda a, b: a & b, [key.eqNullSafe(F.col(n)) for key, n in zip(verdict.keys, names)])
        rows = rows.join(repeated, same, "left").drop(*names)
        marks.append(F.when(F.col(names[0] + "_n").isNotNull(), name))
    failed = F.array_sort(F.array_distinct(F.array_compact(F.array(*marks)))) if marks else F.array().cast("array<string>")
    return rows.select(f"{held}.*", failed.alias(FAILED))


def split(df: DataFrame, rules: list) -> tuple[DataFrame, DataFrame]:
    """The clean rows of ``df`` and the failing ones with their ``failed_rules``; together exactly ``df``."""
    judged = with_failed_rules(df, rules)
    return judged.where(F.size(FAILED) == 0).drop(FAILED), judged.where(F.size(FAILED) > 0)
