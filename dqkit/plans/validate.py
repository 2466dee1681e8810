"""The validation job: run a table's rules, keep a nested run record and a flat report.

Flow: select the table's rules; bind each to a check; run all checks as one
suite over the table (one shared scan plus one job per grouped check); build
the nested run document from the per-rule results; append it to the nested
log and its flattened rows to the flat report. Rules that cannot run become
failed result rows with an error instead of stopping the run.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.errors import PySparkException

from dqkit.functions.types import DATETIME
from dqkit.operators import results as RS
from dqkit.operators.catalogue import CATALOGUE
from dqkit.operators.checks import Result, RuleError, Suite
from dqkit.operators.rules import normalize_rules
from dqkit.sources.sinks import write_run

RESULT_SCHEMA = (
    "expectation string, column_name string, parameters string, success boolean, observed_value string, "
    "unexpected_count bigint, error string"
)
RAW_SCHEMA = "run_status boolean, run_id string, run_validation string"


def normalize_temporal(df: DataFrame) -> DataFrame:
    """Every date or timestamp column as its ``yyyy-MM-dd`` text; names and order kept."""
    return df.select(
        *[
            F.date_format(F.col(f"`{f.name}`"), "yyyy-MM-dd").alias(f.name) if isinstance(f.dataType, DATETIME) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


@dataclass
class RuleOutcome:
    expectation: str | None
    column_name: str | None
    parameters: str | None
    result: Result
    kwargs: dict = field(default_factory=dict)

    def row(self) -> tuple:
        r = self.result
        return (self.expectation, self.column_name, self.parameters, r.success, r.observed_json, r.unexpected_count, r.error)


def _error(rule, message: str) -> RuleOutcome:
    return RuleOutcome(rule["expectation"], rule["column_name"], rule["parameters"], Result(False, error=message))


def bind_rule(suite: Suite, rule) -> tuple[Any, dict]:
    """Check a rule against the catalogue and the table; register its work on the suite."""
    if not rule["parameters_ok"]:
        raise RuleError("parameters do not parse as one JSON object")
    spec = CATALOGUE.get(rule["expectation"])
    if spec is None:
        raise RuleError(f"unknown check {rule['expectation']!r}")
    args = json.loads(rule["arguments"])
    opts = json.loads(rule["options"]) if rule["options"] else {}
    spec.check_options(opts)
    lo, hi = spec.required + spec.column, len(spec.params) + spec.column
    if not lo <= len(args) <= hi:
        raise RuleError(f"{spec.name} takes {lo} to {hi} positional arguments, got {len(args)}")
    col = None
    if spec.column:
        col, args = args[0], args[1:]
        if not isinstance(col, str):
            raise RuleError("the column must be a name")
        if col not in suite.types and spec.name != "expect_column_to_exist":
            raise RuleError(f"column {col!r} is not in the table")
    if spec.needs_order and not opts.get("order_by"):
        raise RuleError("an order check needs an ordering column, which positional arguments cannot give")
    finish = spec.build(suite, col, args, opts)
    kwargs = dict(zip(("column",) + spec.params if spec.column else spec.params, ([col] if spec.column else []) + list(args)))
    return finish, kwargs


def run_suite(df: DataFrame, rules: list, samples: int = 0) -> list[RuleOutcome]:
    """Evaluate bound rules (rows of :func:`normalize_rules`) over ``df``; one outcome per rule.

    With ``samples``, each row check also reports its most frequent
    offending values (at most that many).
    """
    suite = Suite(df, samples)
    outcomes: list[RuleOutcome] = []
    pending = []  # (position, rule, finish) of rules whose work is on the suite
    for rule in rules:
        try:
            finish, kwargs = bind_rule(suite, rule)
        except (RuleError, ValueError, PySparkException) as e:
            outcomes.append(_error(rule, str(e)))
            continue
        pending.append((len(outcomes), rule, finish))
        outcomes.append(RuleOutcome(rule["expectation"], rule["column_name"], rule["parameters"], Result(False), kwargs))
    try:
        suite.run()
        shared_ok = True
    except Exception:
        shared_ok = False
    for i, rule, finish in pending:
        try:
            if not shared_ok:
                # One rule broke the shared scan: rerun each rule alone so only it fails.
                single = Suite(df, samples)
                finish, _ = bind_rule(single, rule)
                single.run(parallelism=1)
            outcomes[i].result = finish()
        except Exception as e:
            outcomes[i] = _error(rule, str(e) or type(e).__name__)
    return outcomes


def run_document(outcomes: list[RuleOutcome], run_name: str, run_time: dt.datetime, batch_id: str) -> dict:
    """The nested run record: one validation item holding every rule's result."""
    results = []
    for o in outcomes:
        r = o.result
        body: dict = {}
        if r.has_observed:
            body["observed_value"] = json.loads(r.observed_json)
        for k in ("element_count", "missing_count", "unexpected_count"):
            if getattr(r, k) is not None:
                body[k] = getattr(r, k)
        if r.unexpected_count is not None and r.element_count:
            nonmissing = r.element_count - (r.missing_count or 0)
            body["unexpected_percent"] = (100.0 * r.unexpected_count / nonmissing) if nonmissing else None
        for k, v in r.details.items():
            body[k] = v
        results.append(
            {
                "success": r.success,
                "result": body,
                "expectation_config": {
                    "expectation_type": o.expectation,
                    "kwargs": {**{k: v for k, v in o.kwargs.items()}, "batch_id": batch_id},
                },
                "exception_info": {"raised_exception": r.error is not None, "exception_message": r.error},
            }
        )
    ok = all(o.result.success for o in outcomes)
    n_ok = sum(1 for o in outcomes if o.result.success)
    run_id = {"run_name": run_name, "run_time": run_time.replace(tzinfo=dt.timezone.utc).isoformat()}
    return {
        "success": ok,
        "statistics": {
            "evaluated_expectations": len(outcomes),
            "successful_expectations": n_ok,
            "unsuccessful_expectations": len(outcomes) - n_ok,
            "success_percent": (100.0 * n_ok / len(outcomes)) if outcomes else None,
        },
        "meta": {"run_id": run_id},
        "results": results,
    }


def table_rules(rules: DataFrame, table: str) -> list:
    """The rule rows of one table (exact name), bound; the rule table is configuration."""
    return normalize_rules(rules.filter(F.col("table_name") == table)).collect()


# Per-row checks on one column that judge every row on its own.
ROW_CHECKS = {
    "expect_column_values_to_not_be_null",
    "expect_column_values_to_be_null",
    "expect_column_values_to_be_in_set",
    "expect_column_values_to_not_be_in_set",
    "expect_column_values_to_be_between",
    "expect_column_value_lengths_to_be_between",
    "expect_column_value_lengths_to_equal",
    "expect_column_values_to_match_regex",
    "expect_column_values_to_not_match_regex",
    "expect_column_values_to_match_regex_list",
    "expect_column_values_to_not_match_regex_list",
    "expect_column_values_to_be_json_parseable",
}


def row_rules(rules: DataFrame, table: str, sample: DataFrame) -> tuple[list, list]:
    """The table's distinct per-row single-column rules: those that bind, and those whose column or arguments do not fit."""
    out, unfit = [], []
    probe = Suite(normalize_temporal(sample))
    for rule in table_rules(rules.distinct(), table):
        if rule["expectation"] not in ROW_CHECKS or not rule["parameters_ok"]:
            continue
        try:
            bind_rule(probe, rule)
        except ValueError:
            unfit.append(rule)
            continue
        out.append(rule)
    return out, unfit


def validate_table(
    df: DataFrame,
    rules: DataFrame,
    table: str,
    run_time: dt.datetime,
    raw_path: str | None = None,
    clean_path: str | None = None,
    convert_dates: bool = True,
    samples: int = 20,
) -> tuple[list[RuleOutcome], DataFrame]:
    """Validate ``df`` against the rules of ``table``; write the logs; return outcomes and result rows."""
    spark = df.sparkSession
    bound = table_rules(rules, table)
    data = normalize_temporal(df) if convert_dates else df
    outcomes = run_suite(data, bound, samples)
    run_name = f"{run_time:%Y%m%d-%H%M%S}-{table.lower()}"
    doc = run_document(outcomes, run_name, run_time, f"{table.lower()}-{run_time:%Y%m%dT%H%M%S}")
    raw = spark.createDataFrame(
        [(doc["success"], json.dumps(doc["meta"]["run_id"]), json.dumps([doc], allow_nan=True))], RAW_SCHEMA
    )
    if raw_path:
        write_run(raw.withColumn("run", F.lit(run_name)), raw_path, {"run": run_name}, ["run"])
    if clean_path:
        flat = RS.flatten(RS.parse_runs(raw)).select(*RS.FLAT_COLUMNS)
        write_run(flat.withColumn("run", F.lit(run_name)), clean_path, {"run": run_name}, ["run"])
    result_rows = spark.createDataFrame([o.row() for o in outcomes], RESULT_SCHEMA)
    return outcomes, result_rows
