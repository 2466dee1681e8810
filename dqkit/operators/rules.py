"""The rule table: binding stored rule rows to checks, and linting them.

A rule row is ``(table_name, column_name, expectation, parameters)`` where
``parameters`` is JSON text ``{"expectedValues": {"value" | "between" |
"list": ...}}``. Arguments are positional: the column (unless it is the
text ``NONE``), then from ``expectedValues`` the first key present of
``value`` (a list spreads into arguments), ``between`` (each element) or
``list`` (the whole list as one argument, when not empty). An optional
top-level ``kwargs`` object carries keyword options (``mostly``,
``order_by``) that positional binding cannot express.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dqkit.functions.jsonpath import starts_object, strict_json
from dqkit.operators.catalogue import CATALOGUE

RULE_COLUMNS = ["table_name", "column_name", "expectation", "parameters"]


def _inner(json_array: Column) -> Column:
    """The elements of a JSON array text, without the brackets ('' for an empty array)."""
    return F.regexp_replace(F.regexp_replace(json_array, r"^\[", ""), r"\]$", "")


def _join_arrays(parts: list[Column]) -> Column:
    inner = [F.when(_inner(p) != "", _inner(p)) for p in parts]
    return F.concat(F.lit("["), F.concat_ws(",", *inner), F.lit("]"))


def normalize_rules(rules: DataFrame) -> DataFrame:
    """Each rule row with ``parameters_ok`` and its positional ``arguments`` as JSON array text."""
    p = strict_json(F.col("parameters"))
    ok = p.isNotNull() & starts_object(F.col("parameters"))
    ev = F.try_variant_get(p, "$.expectedValues", "variant")

    def present(key: str) -> Column:
        return F.try_variant_get(ev, f"$.{key}", "variant").isNotNull()

    def text(key: str) -> Column:
        return F.to_json(F.try_variant_get(ev, f"$.{key}", "variant"))

    def is_list(key: str) -> Column:
        return text(key).startswith("[")

    column_part = F.when(F.col("column_name").eqNullSafe(F.lit("NONE")), F.lit("[]")).otherwise(
        F.to_json(F.array(F.col("column_name")))
    )
    value_part = (
        F.when(present("value"), F.when(is_list("value"), text("value")).otherwise(F.concat(F.lit("["), text("value"), F.lit("]"))))
        .when(present("between"), F.when(is_list("between"), text("between")).otherwise(F.concat(F.lit("["), text("between"), F.lit("]"))))
        .when(present("list") & is_list("list") & (text("list") != "[]"), F.concat(F.lit("["), text("list"), F.lit("]")))
        .otherwise(F.lit("[]"))
    )
    return rules.select(
        *RULE_COLUMNS,
        ok.alias("parameters_ok"),
        F.when(ok, _join_arrays([column_part, value_part])).alias("arguments"),
        F.when(ok, F.to_json(F.try_variant_get(p, "$.kwargs", "variant"))).alias("options"),
    )


def catalogue_frame(spark: SparkSession) -> DataFrame:
    """The known checks with the range of positional arguments each accepts (column included)."""
    rows = [
        (s.name, s.column, s.required + (1 if s.column else 0), len(s.params) + (1 if s.column else 0), s.needs_order)
        for s in CATALOGUE.values()
    ]
    return spark.createDataFrame(rows, "expectation string, takes_column boolean, min_args int, max_args int, needs_order boolean")


def lint_rules(rules: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (rule, problem) for rules that cannot run as written.

    Problems: ``unknown_table``, ``bad_json``, ``unknown_check``,
    ``missing_column`` and ``bad_arguments``. The catalogue and the table
    columns are small and joined by broadcast; the rules are never collected.
    """
    spark = rules.sparkSession
    n = normalize_rules(rules)
    cat = catalogue_frame(spark)
    cols = spark.createDataFrame(
        [(t, c) for t, df in tables.items() for c in df.columns] or [("", "")], "t_table string, t_column string"
    )
    known_tables = list(tables)
    r = n.join(F.broadcast(cat), "expectation", "left")
    has_col = r.join(
        F.broadcast(cols), (F.col("table_name") == F.col("t_table")) & (F.col("column_name") == F.col("t_column")), "left"
    ).withColumn("column_found", F.col("t_column").isNotNull()).drop("t_table", "t_column")
    nargs = F.json_array_length(F.col("arguments"))
    order_given = F.get_json_object(F.col("options"), "$.order_by").isNotNull()
    problems = F.array(
        F.when(~F.coalesce(F.col("table_name").isin(known_tables), F.lit(False)), F.lit("unknown_table")),
        F.when(~F.col("parameters_ok"), F.lit("bad_json")),
        F.when(F.col("min_args").isNull(), F.lit("unknown_check")),
        F.when(
            F.coalesce(F.col("table_name").isin(known_tables), F.lit(False))
            & ~F.col("column_name").eqNullSafe(F.lit("NONE"))
            & ~F.col("column_found")
            & ~F.col("expectation").eqNullSafe(F.lit("expect_column_to_exist")),
            F.lit("missing_column"),
        ),
        F.when(
            F.col("parameters_ok")
            & F.col("min_args").isNotNull()
            & ((nargs < F.col("min_args")) | (nargs > F.col("max_args")) | (F.col("needs_order") & ~order_given)),
            F.lit("bad_arguments"),
        ),
    )
    return has_col.select(*RULE_COLUMNS, F.explode(F.filter(problems, lambda x: x.isNotNull())).alias("problem")).distinct()
