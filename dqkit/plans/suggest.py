"""Validation rules proposed from the data itself."""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqkit.functions.types import family
from dqkit.operators.checks import Suite
from dqkit.plans.validate import normalize_temporal

SET_SIZE = 20
# Relative error of the distinct counts that decide which columns are looked at more closely.
ERROR = 0.02


def _parameters(**expected) -> str:
    return json.dumps({"expectedValues": expected} if expected else {}, ensure_ascii=False)


def suggest_rules(df: DataFrame, table_name: str, set_size: int = SET_SIZE) -> list[tuple[str, str, str, str]]:
    """Rules that the rows of ``df`` pass, in the rule table's form: ``(table_name, column_name, expectation, parameters)``.

    Columns are read as the validation job reads them: dates and times as day
    text, NaN as null. A column gets a rule against nulls when it has none, one
    for unique values when none occurs twice, the range of its values when it
    holds numbers, dates or times, and the set of its values when it holds text
    or booleans with at most ``set_size`` distinct ones. A column without any
    value gets no rule, and an infinite end leaves a range open.

    One scan takes counts, extremes and approximate distinct counts of all
    columns. Those far above the set size keep a column out of the second scan,
    which collects the small sets; those far below the number of values show
    repeats, so only nearly unique columns are grouped by value.
    """
    suite = Suite(normalize_temporal(df))
    names, n = df.columns, F.count(F.lit(1))
    stored = {f.name: f.dataType for f in df.schema.fields}
    measures = [F.struct(F.count(c), F.approx_count_distinct(c, ERROR), *([F.min(c), F.max(c)] if family(stored[name]) in ("numeric", "datetime") else [])) for name in names for c in [suite.col(name)]]
    total, *found = suite.df.agg(n, *[m.alias(f"m{i}") for i, m in enumerate(measures)]).first()
    known = {name: tuple(row) for name, row in zip(names, found) if row[0]}

    few = [name for name, row in known.items() if family(stored[name]) in ("string", "boolean") and row[1] <= 2 * set_size + 10]
    sets = suite.df.agg(F.lit(0), *[F.collect_set(suite.col(name)).alias(f"s{i}") for i, name in enumerate(few)]).first()[1:]
    members = {name: values for name, values in zip(few, sets) if len(values) <= set_size}

    rules = []
    for name, (count, distinct, *ends) in known.items():
        if count == total:
            rules.append((name, "expect_column_values_to_not_be_null", _parameters()))
        if distinct >= (1 - 10 * ERROR) * count and suite.df.groupBy(suite.col(name).alias("v")).count().where("v IS NOT NULL AND count > 1").isEmpty():
            rules.append((name, "expect_column_values_to_be_unique", _parameters()))
        if ends:
            bounds = [None if isinstance(x, float) and math.isinf(x) else x if isinstance(x, (int, float, str)) else float(x) for x in ends]
            if bounds != [None, None]:
                rules.append((name, "expect_column_values_to_be_between", _parameters(between=bounds)))
        if name in members:
            rules.append((name, "expect_column_values_to_be_in_set", _parameters(list=sorted(members[name]))))
    return [(table_name, *rule) for rule in rules]
