"""The nested validation log: one stored row per run, flattened to one row per rule result.

A stored row is ``run_status``, ``run_id`` (JSON ``{"run_name", "run_time"}``)
and ``run_validation`` (a JSON array of validation items, each with
``meta.run_id``, ``statistics``, ``success`` and ``results[]``). Documents are
parsed once into variants; every walk below uses array functions inside the
row (``transform``, ``filter``, ``aggregate``) or one ``explode``, so a run's
document is never regrouped across the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqkit.functions.jsonpath import strict_json

# Bare non-finite numbers, as some JSON writers emit them, and all text since the last one; strings are skipped whole.
_NON_FINITE = r'\G((?:[^"NI-]++|-(?!NaN|Infinity)|"(?:[^"\\]++|\\.)*+")*+)(-?(?:NaN|Infinity))'
# Such a number is parked in a string that starts with an escaped NUL, which
# JSON text cannot otherwise hold unescaped, while the document is a variant.
_NON_FINITE_MARK = r"\\u0000"

FLAT_COLUMNS = ["expectation_type", "runtime", "expectation_config", "observed_value", "success_status"]


def tolerant_json(text: Column) -> Column:
    """Parse JSON text, accepting bare ``NaN`` and ``Infinity`` numbers.

    Strict parsing is tried first; only documents that fail it are patched,
    with each non-finite number turned into a marked string that
    :func:`json_text` turns back.
    """
    patched = F.regexp_replace(text, _NON_FINITE, "$1\"" + _NON_FINITE_MARK + "$2\"")
    return F.coalesce(strict_json(text), strict_json(patched))


def json_text(v: Column) -> Column:
    """Compact JSON text of a variant, with parked non-finite numbers restored."""
    return F.regexp_replace(F.to_json(v), r'"\\u0000(-?(?:NaN|Infinity))"', "$1")


def utc_timestamp(iso: Column) -> Column:
    """ISO-8601 text with an optional offset as a UTC wall-clock ``timestamp_ntz``.

    The offset is applied arithmetically, so the result does not depend on
    the session time zone.
    """
    m = F.regexp_extract(iso, r"^(.*?)(Z|[+-]\d{2}:?\d{2})?$", 1)
    off = F.regexp_extract(iso, r"(Z|[+-]\d{2}:?\d{2})$", 1)
    hh = F.coalesce(F.regexp_extract(off, r"^[+-](\d{2})", 1).try_cast("int"), F.lit(0))
    mm = F.coalesce(F.regexp_extract(off, r"(\d{2})$", 1).try_cast("int"), F.lit(0))
    minutes = F.when(off.startswith("-"), -(hh * 60 + mm)).otherwise(hh * 60 + mm)
    local = m.try_cast("timestamp_ntz")
    return local - F.make_dt_interval(F.lit(0), F.lit(0), minutes.cast("bigint"), F.lit(0))


def parse_runs(raw: DataFrame) -> DataFrame:
    """Distinct stored rows with their parsed parts.

    Adds ``run_name``, ``run_time`` (UTC), ``strict_json`` and ``items`` (the
    run document as ``array<variant>``; null when it is not an array).
    """
    rid = strict_json(F.col("run_id"))
    text = F.col("run_validation")
    # The strict parse is made once, behind a one-row generator, and reused
    # for the validity flag; only documents it rejects are patched and parsed again.
    staged = raw.select("run_status", "run_id", "run_validation").distinct().select(
        "*", F.inline(F.array(F.struct(strict_json(text).alias("_strict"), rid.alias("_rid"))))
    )
    patched = F.regexp_replace(text, _NON_FINITE, "$1\"" + _NON_FINITE_MARK + "$2\"")
    doc = F.coalesce(F.col("_strict"), strict_json(patched))
    return staged.select(
        "run_status",
        "run_id",
        "run_validation",
        F.try_variant_get(F.col("_rid"), "$.run_name", "string").alias("run_name"),
        utc_timestamp(F.try_variant_get(F.col("_rid"), "$.run_time", "string")).alias("run_time"),
        F.col("_strict").isNotNull().alias("strict_json"),
        F.try_variant_get(doc, "$", "array<variant>").alias("items"),
    )


def _results_of(item: Column) -> Column:
    return F.try_variant_get(item, "$.results", "array<variant>")


def flatten(parsed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per result element of every item of every run.

    Columns: ``run_name``, the five flat-report columns and ``column`` (the
    rule's ``kwargs.column`` as text). Items without results give no rows.
    """
    keep = ["run_name"] + (extra or [])
    per_item = parsed.select(
        *keep,
        F.explode(F.transform("items", lambda it: F.struct(
            utc_timestamp(F.try_variant_get(it, "$.meta.run_id.run_time", "string")).alias("runtime"),
            _results_of(it).alias("results"),
        ))).alias("item"),
    )
    per_result = per_item.select(*keep, F.col("item.runtime").alias("runtime"), F.explode("item.results").alias("r"))
    r = F.col("r")
    kwargs = F.try_variant_get(r, "$.expectation_config.kwargs", "map<string,variant>")
    config = F.coalesce(
        F.to_json(F.map_filter(kwargs, lambda k, _: k != "batch_id")), F.lit("{}")
    )
    observed = F.try_variant_get(r, "$.result.observed_value", "variant")
    return per_result.select(
        *keep,
        F.try_variant_get(r, "$.expectation_config.expectation_type", "string").alias("expectation_type"),
        "runtime",
        config.alias("expectation_config"),
        F.coalesce(json_text(observed), F.lit("null")).alias("observed_value"),
        F.coalesce(F.try_variant_get(r, "$.success", "boolean"), F.lit(False)).alias("success_status"),
        F.try_variant_get(r, "$.expectation_config.kwargs.column", "string").alias("column"),
    )


def _run_order() -> tuple[Column, Column]:
    """Run time and run name of a stored row, read from its ``run_id`` alone."""
    rid = strict_json(F.col("run_id"))
    return utc_timestamp(F.try_variant_get(rid, "$.run_time", "string")), F.try_variant_get(rid, "$.run_name", "string")


def latest_run(raw: DataFrame) -> DataFrame:
    """The stored row with the greatest run time, ties to the greater run name.

    A top-1, not a sort: each task keeps one row, and no run document is parsed.
    """
    time, name = _run_order()
    return raw.orderBy(time.desc_nulls_last(), name.desc_nulls_last(), F.col("run_validation").desc()).limit(1)


def first_run(raw: DataFrame) -> DataFrame:
    """The stored row with the least run time, ties to the lesser run name; see :func:`latest_run`."""
    time, name = _run_order()
    return raw.orderBy(time.asc_nulls_last(), name.asc_nulls_last(), F.col("run_validation").asc()).limit(1)


def _all_results(items: Column) -> Column:
    return F.flatten(F.filter(F.transform(items, _results_of), lambda a: a.isNotNull()))


def run_statistics(parsed: DataFrame) -> DataFrame:
    """Per stored run: results evaluated, passed and failed, success percentage."""
    res = _all_results(F.coalesce(F.col("items"), F.array().cast("array<variant>")))
    passed = F.size(F.filter(res, lambda r: F.coalesce(F.try_variant_get(r, "$.success", "boolean"), F.lit(False))))
    out = parsed.select(
        "run_name", "run_time", "run_status", F.size(res).cast("bigint").alias("evaluated"), passed.cast("bigint").alias("passed")
    ).withColumn("failed", F.col("evaluated") - F.col("passed"))
    return out.select(
        "run_name",
        "run_time",
        "run_status",
        (F.col("failed") == 0).alias("all_passed"),
        "evaluated",
        "passed",
        "failed",
        F.when(F.col("evaluated") > 0, 100.0 * F.col("passed") / F.col("evaluated")).alias("success_percent"),
    )


def results_by_type(flat: DataFrame) -> DataFrame:
    """Per check type (null its own group): results, failures, first and last runtime, observed values."""
    return flat.groupBy("expectation_type").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(~F.col("success_status")).alias("failures"),
        F.min("runtime").alias("first_runtime"),
        F.max("runtime").alias("last_runtime"),
        F.count_if(F.col("observed_value") != "null").alias("observed_values"),
    )


def current_rule_status(flat: DataFrame) -> DataFrame:
    """Latest outcome of each distinct rule ``(expectation_type, expectation_config)``."""
    rules = flat.filter(F.col("expectation_type").isNotNull() & F.col("runtime").isNotNull())
    key = ["expectation_type", "expectation_config"]
    per_time = rules.groupBy(*key, "runtime").agg(
        F.bool_and("success_status").alias("ok"), F.count_if(~F.col("success_status")).alias("failures")
    )
    per_rule = per_time.groupBy(*key).agg(
        F.max(F.struct("runtime", "ok")).alias("last"),
        F.count(F.lit(1)).alias("runs"),
        F.sum("failures").alias("failures"),
    )
    return per_rule.select(
        *key,
        F.col("last.runtime").alias("last_runtime"),
        F.col("last.ok").alias("last_success"),
        F.col("runs").cast("bigint"),
        F.col("failures").cast("bigint"),
    )


def rule_failure_history(flat: DataFrame) -> DataFrame:
    """Monthly results, failures and failure rate per check type and column."""
    rules = flat.filter(F.col("expectation_type").isNotNull() & F.col("runtime").isNotNull())
    out = rules.groupBy("expectation_type", "column", F.trunc(F.to_date("runtime"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("results"), F.count_if(~F.col("success_status")).alias("failures")
    )
    return out.withColumn("failure_rate", F.col("failures") / F.col("results"))


def integrity(raw: DataFrame) -> DataFrame:
    """Per distinct stored row: copies, strict-JSON validity and counts of missing parts."""
    copies = raw.groupBy("run_id", "run_status", "run_validation").agg(F.count(F.lit(1)).alias("copies"))
    items = F.try_variant_get(tolerant_json(F.col("run_validation")), "$", "array<variant>")
    res_arrays = F.transform(items, _results_of)
    res = F.flatten(F.filter(res_arrays, lambda a: a.isNotNull()))
    return copies.select(
        "run_id",
        "run_status",
        "run_validation",
        "copies",
        strict_json(F.col("run_validation")).isNotNull().alias("strict_json"),
        F.coalesce(F.size(items), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.size(F.filter(res_arrays, lambda a: a.isNull())), F.lit(0)).cast("bigint").alias("items_without_results"),
        F.coalesce(F.size(res), F.lit(0)).cast("bigint").alias("results"),
        F.coalesce(F.size(F.filter(res, lambda r: F.to_json(r) == "{}")), F.lit(0)).cast("bigint").alias("empty_results"),
        F.coalesce(
            F.size(F.filter(res, lambda r: F.try_variant_get(r, "$.success", "variant").isNull())), F.lit(0)
        ).cast("bigint").alias("results_without_success"),
    )


def rule_status_changes(flat: DataFrame) -> DataFrame:
    """Each time a rule's outcome flipped between two consecutive runs of it.

    A rule is ``(expectation_type, expectation_config)``; its outcome at a run
    time is true only when every result of it at that time passed. Results
    are first reduced to one row per rule and run time, so the ordering
    window only sees each rule's run history, never result rows.
    """
    key = ["expectation_type", "expectation_config"]
    per_time = (
        flat.filter(F.col("expectation_type").isNotNull() & F.col("runtime").isNotNull())
        .groupBy(*key, "runtime")
        .agg(F.bool_and("success_status").alias("success"))
    )
    w = Window.partitionBy(*key).orderBy("runtime")
    ordered = per_time.select(
        *key, "runtime", "success", F.lag("runtime").over(w).alias("previous_runtime"), F.lag("success").over(w).alias("previous_success")
    )
    return ordered.filter(F.col("previous_success").isNotNull() & (F.col("previous_success") != F.col("success"))).select(
        *key,
        "runtime",
        "previous_runtime",
        F.col("previous_success").alias("from_success"),
        F.col("success").alias("to_success"),
    )
