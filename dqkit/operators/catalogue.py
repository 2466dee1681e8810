"""The checks a rule may name, with their positional arguments and meaning.

Each entry maps a check name to its signature and to a builder that
registers the check's work on a :class:`~dqkit.operators.checks.Suite`. The
names and argument orders are those of the widely used expectation
vocabulary that rule tables are written in.
"""

from __future__ import annotations

import json
import math
import re
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqkit.functions.jsonpath import member, strict_json
from dqkit.functions.types import type_matches, value_family
from dqkit.operators import checks as C
from dqkit.operators.checks import Result, RuleError, Suite, q

Builder = Callable[[Suite, "str | None", list, dict], C.Finish]


@dataclass(frozen=True)
class Spec:
    name: str
    column: bool  # the rule's column is the first argument
    params: tuple[str, ...]  # positional parameters after the column
    required: int  # how many of them must be given
    build: Builder
    options: tuple[str, ...] = ()  # the keyword options it takes

    @property
    def needs_order(self) -> bool:
        return "order_by" in self.options

    def check_options(self, opts) -> None:
        """Refuse options that the check does not take, and wrong values."""
        if not isinstance(opts, dict):
            raise RuleError("kwargs must be an object")
        for name, value in opts.items():
            if name not in self.options:
                raise RuleError(f"{self.name} takes no option {name!r}")
            if name == "mostly" and not (value_family(value) == "numeric" and 0 <= value <= 1):
                raise RuleError(f"mostly must be a number from 0 to 1, not {value!r}")
            if name == "order_by" and not isinstance(value, str):
                raise RuleError("order_by must be the name of a column")
            if name in ("strictly", "approx") and not isinstance(value, bool):
                raise RuleError(f"{name} must be true or false")

    def check_arity(self, args: list) -> None:
        n = len(args)
        if n < self.required or n > len(self.params):
            raise RuleError(
                f"{self.name} takes {self.required} to {len(self.params)} arguments after the column, got {n}"
            )


CATALOGUE: dict[str, Spec] = {}

# Keyword options of checks that count rows, of those that also need an order, and of those with an approximate form.
ROWS = ("mostly",)
ORDERED = ("mostly", "order_by", "strictly")
APPROXIMATE = ("approx",)


def _register(name: str, column: bool, params: tuple[str, ...], required: int, options: tuple[str, ...] = ()):
    def deco(fn: Builder) -> Builder:
        CATALOGUE[name] = Spec(name, column, params, required, fn, options)
        return fn

    return deco


BETWEEN = ("min_value", "max_value", "strict_min", "strict_max")


# ---------------------------------------------------------------- table shape

def _count_check(suite: Suite, test) -> C.Finish:
    k = suite.agg(F.count(F.lit(1)))

    def finish() -> Result:
        n = suite.value(k)
        return Result(test(n), observed=n, has_observed=True)

    return finish


@_register("expect_table_row_count_to_be_between", False, ("min_value", "max_value"), 0)
def _row_count_between(suite, col, args, opts):
    return _count_check(suite, C._numeric_between_test(args))


@_register("expect_table_row_count_to_equal", False, ("value",), 1)
def _row_count_equal(suite, col, args, opts):
    if value_family(args[0]) != "numeric":
        raise RuleError("the row count must be a number")
    return _count_check(suite, lambda n: n == args[0])


def _static(result: Result) -> C.Finish:
    return lambda: result


@_register("expect_table_column_count_to_be_between", False, ("min_value", "max_value"), 0)
def _col_count_between(suite, col, args, opts):
    n = len(suite.df.columns)
    return _static(Result(C._numeric_between_test(args)(n), observed=n, has_observed=True))


@_register("expect_table_column_count_to_equal", False, ("value",), 1)
def _col_count_equal(suite, col, args, opts):
    n = len(suite.df.columns)
    return _static(Result(n == args[0], observed=n, has_observed=True))


@_register("expect_table_columns_to_match_ordered_list", False, ("column_list",), 1)
def _ordered_list(suite, col, args, opts):
    if not isinstance(args[0], list):
        raise RuleError("the column list must be a list")
    cols = list(suite.df.columns)
    return _static(Result(cols == args[0], observed=cols, has_observed=True))


@_register("expect_table_columns_to_match_set", False, ("column_set", "exact_match"), 1)
def _match_set(suite, col, args, opts):
    if not isinstance(args[0], list):
        raise RuleError("the column set must be a list")
    exact = True if len(args) < 2 or args[1] is None else bool(args[1])
    have, want = set(suite.df.columns), set(args[0])
    ok = have == want if exact else want <= have
    return _static(Result(ok, observed=list(suite.df.columns), has_observed=True))


@_register("expect_column_to_exist", True, ("column_index",), 0)
def _exists(suite, col, args, opts):
    cols = list(suite.df.columns)
    idx = args[0] if args else None
    ok = col in cols and (idx is None or (isinstance(idx, int) and 0 <= idx < len(cols) and cols[idx] == col))
    return _static(Result(ok))


# ---------------------------------------------------------------- row checks

@_register("expect_column_values_to_not_be_null", True, (), 0, options=ROWS)
def _not_null(suite, col, args, opts):
    c = suite.col(col)
    return C.row_check(suite, F.lit(False), c.isNotNull(), opts)


@_register("expect_column_values_to_be_null", True, (), 0, options=ROWS)
def _is_null(suite, col, args, opts):
    c = suite.col(col)
    return C.row_check(suite, F.lit(False), c.isNull(), opts)


@_register("expect_column_values_to_be_in_set", True, ("value_set",), 1, options=ROWS)
def _in_set(suite, col, args, opts):
    members = C._members(suite, col, args[0])
    return C.column_row_check(suite, col, lambda c: c.isin(members) if members else F.lit(False), opts)


@_register("expect_column_values_to_not_be_in_set", True, ("value_set",), 1, options=ROWS)
def _not_in_set(suite, col, args, opts):
    members = C._members(suite, col, args[0])
    return C.column_row_check(suite, col, lambda c: ~c.isin(members) if members else F.lit(True), opts)


@_register("expect_column_values_to_be_between", True, BETWEEN, 0, options=ROWS)
def _between(suite, col, args, opts):
    lo, hi, smin, smax = C._between_args(args)
    if lo is None and hi is None:
        raise RuleError("at least one bound is needed")
    blo, bhi = C._bound_lit(suite, col, lo), C._bound_lit(suite, col, hi)
    return C.column_row_check(suite, col, lambda c: C._range_pred(c, blo, bhi, smin, smax), opts)


@_register("expect_column_value_lengths_to_be_between", True, ("min_value", "max_value"), 0, options=ROWS)
def _len_between(suite, col, args, opts):
    C._need_text(suite, col)
    lo, hi, _, _ = C._between_args(args)
    return C.column_row_check(suite, col, lambda c: C._range_pred(F.length(c), F.lit(lo) if lo is not None else None, F.lit(hi) if hi is not None else None), opts)


@_register("expect_column_value_lengths_to_equal", True, ("value",), 1, options=ROWS)
def _len_equal(suite, col, args, opts):
    C._need_text(suite, col)
    if value_family(args[0]) != "numeric":
        raise RuleError("the length must be a number")
    return C.column_row_check(suite, col, lambda c: F.length(c) == F.lit(args[0]), opts)


def java_regex(pattern) -> str:
    """A Python-style pattern in Java syntax (named groups), or a rule error."""
    if not isinstance(pattern, str):
        raise RuleError("a pattern must be text")
    out = pattern.replace("(?P<", "(?<")
    out = re.sub(r"\(\?P=(\w+)\)", r"\\k<\1>", out)
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    if sc is not None:
        try:
            sc._jvm.java.util.regex.Pattern.compile(out)
        except Exception as e:
            raise RuleError(f"pattern {pattern!r} does not compile: {str(e).splitlines()[0][:200]}") from None
    return out


def _rlike(c: Column, pattern: str) -> Column:
    return c.rlike(java_regex(pattern))


@_register("expect_column_values_to_match_regex", True, ("regex",), 1, options=ROWS)
def _match_regex(suite, col, args, opts):
    C._need_text(suite, col)
    return C.column_row_check(suite, col, lambda c: _rlike(c, args[0]), opts)


@_register("expect_column_values_to_not_match_regex", True, ("regex",), 1, options=ROWS)
def _not_match_regex(suite, col, args, opts):
    C._need_text(suite, col)
    return C.column_row_check(suite, col, lambda c: ~_rlike(c, args[0]), opts)


def _regex_list(args) -> list[str]:
    if not isinstance(args[0], list) or not args[0]:
        raise RuleError("the pattern list must be a non-empty list")
    return args[0]


@_register("expect_column_values_to_match_regex_list", True, ("regex_list", "match_on"), 1, options=ROWS)
def _match_regex_list(suite, col, args, opts):
    C._need_text(suite, col)
    pats = _regex_list(args)
    how = "any" if len(args) < 2 or args[1] is None else args[1]
    if how not in ("any", "all"):
        raise RuleError("match_on must be 'any' or 'all'")

    def good(c):
        terms = [_rlike(c, p) for p in pats]
        out = terms[0]
        for t in terms[1:]:
            out = (out | t) if how == "any" else (out & t)
        return out

    return C.column_row_check(suite, col, good, opts)


@_register("expect_column_values_to_not_match_regex_list", True, ("regex_list",), 1, options=ROWS)
def _not_match_regex_list(suite, col, args, opts):
    C._need_text(suite, col)
    pats = _regex_list(args)

    def good(c):
        out = _rlike(c, pats[0])
        for p in pats[1:]:
            out = out | _rlike(c, p)
        return ~out

    return C.column_row_check(suite, col, good, opts)


# strftime directives: (pattern text, Spark datetime pattern letters)
_STRFTIME = {
    "Y": (r"\d{4}", "yyyy"),
    "y": (r"\d{2}", "yy"),
    "m": (r"\d{1,2}", "M"),
    "d": (r"\d{1,2}", "d"),
    "H": (r"\d{1,2}", "H"),
    "I": (r"\d{1,2}", "h"),
    "M": (r"\d{1,2}", "m"),
    "S": (r"\d{1,2}", "s"),
    "f": (r"\d{1,6}", "[SSSSSS][SSSSS][SSSS][SSS][SS][S]"),
    "p": (r"(?i:AM|PM)", "a"),
    "b": (r"[A-Za-z]{3}", "MMM"),
    "B": (r"[A-Za-z]+", "MMMM"),
    "j": (r"\d{1,3}", "D"),
    "z": (r"[+-]\d{4}", "Z"),
    "%": ("%", "'%'"),
}


def strftime_parts(fmt) -> tuple[str, str]:
    """A strftime format as an anchored regex and a Spark datetime pattern."""
    if not isinstance(fmt, str):
        raise RuleError("a format must be text")
    rx, pat, i = ["^"], [], 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "%" and i + 1 < len(fmt):
            d = fmt[i + 1]
            if d not in _STRFTIME:
                raise RuleError(f"unsupported format directive %{d}")
            r, p = _STRFTIME[d]
            rx.append(r)
            pat.append(p)
            i += 2
            continue
        rx.append(re.escape(ch))
        pat.append("''" if ch == "'" else (f"'{ch}'" if ch.isalpha() else ch))
        i += 1
    rx.append("$")
    return "".join(rx), "".join(pat)


def matches_strftime(c: Column, fmt: str) -> Column:
    rx, pat = strftime_parts(fmt)
    return c.rlike(rx) & F.try_to_timestamp(c, F.lit(pat)).isNotNull()


@_register("expect_column_values_to_match_strftime_format", True, ("strftime_format",), 1, options=ROWS)
def _strftime(suite, col, args, opts):
    C._need_text(suite, col)
    strftime_parts(args[0])
    return C.column_row_check(suite, col, lambda c: matches_strftime(c, args[0]), opts)


# Date and time layouts accepted as "reads as a date".
DATE_LIKE = (
    r"^\d{4}-\d{2}-\d{2}$|^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?$"
)


def reads_as_date(c: Column) -> Column:
    return c.rlike(DATE_LIKE) & c.try_cast("timestamp").isNotNull()


@_register("expect_column_values_to_be_dateutil_parseable", True, (), 0, options=ROWS)
def _dateutil(suite, col, args, opts):
    C._need_text(suite, col)
    return C.column_row_check(suite, col, reads_as_date, opts)


@_register("expect_column_values_to_be_json_parseable", True, (), 0, options=ROWS)
def _json_parseable(suite, col, args, opts):
    C._need_text(suite, col)
    return C.column_row_check(suite, col, lambda c: strict_json(c).isNotNull(), opts)


_JSON_TYPES = {
    "object": ("OBJECT",),
    "array": ("ARRAY",),
    "string": ("STRING",),
    "number": ("DECIMAL", "DOUBLE", "BIGINT", "INT", "FLOAT", "SMALLINT", "TINYINT"),
    "integer": ("BIGINT", "INT", "SMALLINT", "TINYINT"),
    "boolean": ("BOOLEAN",),
    "null": ("VOID",),
}
_SCHEMA_KEYS = {"type", "required", "properties", "enum", "minimum", "maximum", "$schema", "title", "description"}


def schema_predicate(v: Column, schema) -> Column:
    """A Column that is true when the variant ``v`` conforms to a small JSON Schema subset."""
    if not isinstance(schema, dict):
        raise RuleError("a JSON schema must be an object")
    unknown = set(schema) - _SCHEMA_KEYS
    if unknown:
        raise RuleError(f"unsupported JSON schema keywords {sorted(unknown)}")
    kind = F.schema_of_variant(v)
    pred = v.isNotNull()
    if "type" in schema:
        types = schema["type"] if isinstance(schema["type"], list) else [schema["type"]]
        terms = []
        for t in types:
            if t not in _JSON_TYPES:
                raise RuleError(f"unknown JSON type {t!r}")
            terms += [kind.startswith(p) for p in _JSON_TYPES[t]]
            if t == "integer":
                terms.append(kind.startswith("DECIMAL") & kind.endswith(",0)"))
        pred = pred & _any(terms)
    is_num = _any([kind.startswith(p) for p in _JSON_TYPES["number"]])
    num = F.try_variant_get(v, "$", "double")
    if "minimum" in schema:
        pred = pred & (~is_num | (num >= F.lit(float(schema["minimum"]))))
    if "maximum" in schema:
        pred = pred & (~is_num | (num <= F.lit(float(schema["maximum"]))))
    if "enum" in schema:
        terms = []
        for e in schema["enum"]:
            vf = value_family(e)
            if vf == "string":
                terms.append(kind.startswith("STRING") & (F.try_variant_get(v, "$", "string") == F.lit(e)))
            elif vf == "numeric":
                terms.append(is_num & (num == F.lit(float(e))))
            elif vf == "boolean":
                terms.append(kind.startswith("BOOLEAN") & (F.try_variant_get(v, "$", "boolean") == F.lit(e)))
            elif vf == "null":
                terms.append(kind.startswith("VOID"))
            else:
                terms.append(F.to_json(v) == F.lit(json.dumps(e, separators=(",", ":"), sort_keys=True)))
        pred = pred & _any(terms)
    is_obj = kind.startswith("OBJECT")
    for key in schema.get("required", []) or []:
        pred = pred & (~is_obj | member(v, key).isNotNull())
    for key, sub in (schema.get("properties") or {}).items():
        child = member(v, key)
        pred = pred & (~is_obj | child.isNull() | schema_predicate(child, sub))
    return F.coalesce(pred, F.lit(False))


def _any(terms: list[Column]) -> Column:
    if not terms:
        return F.lit(False)
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


@_register("expect_column_values_to_match_json_schema", True, ("json_schema",), 1, options=ROWS)
def _json_schema(suite, col, args, opts):
    C._need_text(suite, col)
    schema = args[0]
    if isinstance(schema, str):
        try:
            schema = json.loads(schema)
        except ValueError as e:
            raise RuleError(f"the JSON schema does not parse: {e}") from None
    schema_predicate(F.lit(None).cast("variant"), schema)
    return C.column_row_check(suite, col, lambda c: schema_predicate(strict_json(c), schema), opts)


@_register("expect_column_values_to_be_of_type", True, ("type_",), 1)
def _of_type(suite, col, args, opts):
    suite.require(col)
    t = suite.types[col]
    return _static(Result(type_matches(t, args[0]), observed=t.simpleString(), has_observed=True))


@_register("expect_column_values_to_be_in_type_list", True, ("type_list",), 1)
def _in_type_list(suite, col, args, opts):
    suite.require(col)
    if not isinstance(args[0], list):
        raise RuleError("the type list must be a list")
    t = suite.types[col]
    return _static(Result(any(type_matches(t, x) for x in args[0]), observed=t.simpleString(), has_observed=True))


# ---------------------------------------------------------------- grouped row checks

def repeated_rows(counts):
    """The rows whose value is not the only one of its kind."""
    return counts.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("u"))


@_register("expect_column_values_to_be_unique", True, (), 0, options=ROWS)
def _unique(suite, col, args, opts):
    c = suite.col(col)
    k_all = suite.agg(F.count(F.lit(1)))
    k_miss = suite.agg(F.count_if(c.isNull()))
    suite.verdicts.append(C.Verdict(keys=[c]))
    k = suite.counted([col], repeated_rows)

    def finish():
        n, m, u = suite.value(k_all), suite.value(k_miss), suite.row(k)["u"]
        return Result(C.enough(opts, n - m, u), element_count=n, missing_count=m, unexpected_count=u)

    return finish


def _order_finish(suite, col, args, opts, increasing):
    strictly = bool(opts.get("strictly", args[0] if args else False))
    order_by = opts.get("order_by")
    if not order_by:
        raise RuleError("an order check needs an ordering column (kwargs.order_by)")
    suite.require(order_by)
    c, order = suite.col(col), suite.col(order_by)
    k_all = suite.agg(F.count(F.lit(1)))
    k_miss = suite.agg(F.count_if(c.isNull() | order.isNull()))
    holder: dict = {}

    def finish():
        if "u" not in holder:
            holder["u"] = C.adjacent_breaks(suite.df.where(order.isNotNull()), order_by, c, increasing, strictly=strictly)
        n, m, u = suite.value(k_all), suite.value(k_miss), holder["u"]
        return Result(C.enough(opts, n - m, u), element_count=n, missing_count=m, unexpected_count=u)

    return finish


@_register("expect_column_values_to_be_increasing", True, ("strictly",), 0, options=ORDERED)
def _increasing(suite, col, args, opts):
    return _order_finish(suite, col, args, opts, True)


@_register("expect_column_values_to_be_decreasing", True, ("strictly",), 0, options=ORDERED)
def _decreasing(suite, col, args, opts):
    return _order_finish(suite, col, args, opts, False)


def is_outlier(c: Column, threshold: float, double_sided: bool, mean, sd) -> Column:
    """Whether a value's z-score reaches the threshold, given the column's mean and sample deviation."""
    if sd is None or sd == 0 or mean is None:
        return F.lit(False)
    z = (c.cast("double") - F.lit(float(mean))) / F.lit(float(sd))
    return F.coalesce((F.abs(z) if double_sided else z) >= threshold, F.lit(False))


@_register("expect_column_value_z_scores_to_be_less_than", True, ("threshold", "double_sided"), 1, options=ROWS)
def _z_scores(suite, col, args, opts):
    C._need_numeric(suite, col)
    if value_family(args[0]) != "numeric":
        raise RuleError("the threshold must be a number")
    double = bool(args[1]) if len(args) > 1 and args[1] is not None else False
    c = suite.col(col)
    k_all = suite.agg(F.count(F.lit(1)))
    k_miss = suite.agg(F.count_if(c.isNull()))
    # Mean and deviation come from the shared scan; one more scan counts the outliers of all such checks.
    k_mean = suite.agg(F.avg(c.cast("double")))
    k_sd = suite.agg(F.stddev_samp(c.cast("double")))

    outlier = lambda mean, sd: is_outlier(c, float(args[0]), double, mean, sd)
    k_bad = suite.later(lambda: F.count_if(outlier(suite.value(k_mean), suite.value(k_sd))))
    suite.verdicts.append(C.Verdict(bad=lambda r: outlier(r.details["mean"], r.details["stddev"])))

    def finish():
        mean, sd = suite.value(k_mean), suite.value(k_sd)
        u = suite.later_value(k_bad)
        n, m = suite.value(k_all), suite.value(k_miss)
        return Result(C.enough(opts, n - m, u), element_count=n, missing_count=m, unexpected_count=u,
                      details={"mean": mean, "stddev": sd})

    return finish


# ---------------------------------------------------------------- aggregate checks

def _agg_between(suite, col, args, agg: Callable[[Column], Column], numeric_only: bool):
    if numeric_only:
        C._need_numeric(suite, col)
    test = C._value_between_test(suite, col, args)
    return C.metric_check(suite, agg(suite.col(col)), test)


@_register("expect_column_min_to_be_between", True, BETWEEN, 0)
def _min(suite, col, args, opts):
    return _agg_between(suite, col, args, F.min, False)


@_register("expect_column_max_to_be_between", True, BETWEEN, 0)
def _max(suite, col, args, opts):
    return _agg_between(suite, col, args, F.max, False)


@_register("expect_column_mean_to_be_between", True, BETWEEN, 0)
def _mean(suite, col, args, opts):
    return _agg_between(suite, col, args, lambda c: F.avg(c.cast("double")), True)


def _sum_expr(suite: Suite, col: str) -> Column:
    """The column's sum, 0 when it has no values; integers are widened so the sum cannot overflow."""
    c = suite.col(col)
    dtype = suite.types[col]
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.coalesce(F.sum(c), F.lit(0.0))
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        c = c.cast("decimal(38,0)")
    return F.coalesce(F.try_sum(c), F.lit(0))


@_register("expect_column_sum_to_be_between", True, BETWEEN, 0)
def _sum(suite, col, args, opts):
    C._need_numeric(suite, col)
    return C.metric_check(suite, _sum_expr(suite, col), C._numeric_between_test(args))


@_register("expect_column_stdev_to_be_between", True, BETWEEN, 0)
def _stdev(suite, col, args, opts):
    return _agg_between(suite, col, args, lambda c: F.stddev_samp(c.cast("double")), True)


@_register("expect_column_median_to_be_between", True, BETWEEN, 0, options=APPROXIMATE)
def _median(suite, col, args, opts):
    C._need_numeric(suite, col)
    test = C._numeric_between_test(args)
    if opts.get("approx"):
        # One pass in the shared scan; rank error about 1/10000 of the rows.
        return C.metric_check(suite, F.percentile_approx(suite.col(col).cast("double"), 0.5, 10000), test)

    def finish():
        m = C.median_of(C.ranked_values(suite, col, C.middle_ranks()))
        return Result(m is not None and test(m), observed=m, has_observed=True)

    return finish


@_register("expect_column_quantile_values_to_be_between", True, ("quantile_ranges",), 1, options=APPROXIMATE)
def _quantiles(suite, col, args, opts):
    C._need_numeric(suite, col)
    spec = args[0]
    if not isinstance(spec, dict) or not isinstance(spec.get("quantiles"), list) or not isinstance(spec.get("value_ranges"), list):
        raise RuleError("quantile_ranges needs 'quantiles' and 'value_ranges' lists")
    qs, ranges = spec["quantiles"], spec["value_ranges"]
    if len(qs) != len(ranges) or any(value_family(x) != "numeric" or not 0 <= x <= 1 for x in qs):
        raise RuleError("quantiles must be numbers in [0, 1], one range each")

    if opts.get("approx"):
        k = suite.agg(F.percentile_approx(suite.col(col).cast("double"), [float(x) for x in qs], 10000))

        def finish_approx():
            out = list(suite.value(k) or [None] * len(qs))
            ok = all(v is not None and C._in_range(v, r[0], r[1]) for v, r in zip(out, ranges))
            return Result(ok, observed={"quantiles": qs, "values": out}, has_observed=True)

        return finish_approx

    def finish():
        out = list(C.ranked_values(suite, col, {f"q{i}": C.quantile_rank(x) for i, x in enumerate(qs)}).values())
        ok = all(v is not None and C._in_range(v, r[0], r[1]) for v, r in zip(out, ranges))
        return Result(ok, observed={"quantiles": qs, "values": out}, has_observed=True)

    return finish


def distinct_count(counts):
    return counts.agg(F.count(F.lit(1)).alias("n"))


@_register("expect_column_unique_value_count_to_be_between", True, ("min_value", "max_value"), 0, options=APPROXIMATE)
def _unique_count(suite, col, args, opts):
    test = C._numeric_between_test(args)
    suite.require(col)
    if opts.get("approx"):
        # HyperLogLog in the shared scan, about 1% relative error.
        return C.metric_check(suite, F.approx_count_distinct(suite.col(col), 0.01), test)
    k = suite.counted([col], distinct_count)

    def finish():
        n = suite.row(k)["n"]
        return Result(test(n), observed=n, has_observed=True)

    return finish


@_register("expect_column_proportion_of_unique_values_to_be_between", True, BETWEEN, 0)
def _unique_share(suite, col, args, opts):
    test = C._numeric_between_test(args)
    k_nn = suite.agg(F.count(suite.col(col)))
    k = suite.counted([col], distinct_count)

    def finish():
        nn, n = suite.value(k_nn), suite.row(k)["n"]
        share = None if not nn else n / nn
        return Result(share is not None and test(share), observed=share, has_observed=True)

    return finish


def modes_frames(suite: Suite, col: str, members: list) -> tuple[int, int]:
    """Two one-row frames: the number of modes and how many are in ``members``; the modes as sorted text."""
    modes = lambda vc: vc.join(F.broadcast(vc.agg(F.max("n").alias("top"))), F.col("n") == F.col("top")).select("v0")
    known = F.col("v0").isin(members) if members else F.lit(False)
    counts = lambda vc: modes(vc).agg(F.count(F.lit(1)).alias("n_modes"), F.count_if(known).alias("in_set"))
    shown = lambda vc: modes(vc).agg(F.sort_array(F.collect_list(F.col("v0").cast("string"))).alias("modes"))
    return suite.counted([col], counts), suite.counted([col], shown)


@_register("expect_column_most_common_value_to_be_in_set", True, ("value_set", "ties_okay"), 1)
def _most_common(suite, col, args, opts):
    members = C._members(suite, col, args[0])
    ties = bool(args[1]) if len(args) > 1 and args[1] is not None else False
    k_counts, k_shown = modes_frames(suite, col, members)

    def finish():
        r, modes = suite.row(k_counts), list(suite.row(k_shown)["modes"])
        ok = (r["in_set"] > 0) if ties else (r["n_modes"] == 1 and r["in_set"] == 1)
        return Result(ok, observed=modes, has_observed=True, details={"modes": modes})

    return finish


def set_frames(suite: Suite, col: str, members: list) -> tuple[int, int]:
    """One-row frames: the distinct values outside ``members``, and the members found and not found, as sorted text."""
    exp = suite.df.sparkSession.createDataFrame([(m,) for m in C.typed_members(suite, col, members)], member_schema(suite, col)).distinct()
    texts = lambda value, which: F.sort_array(F.collect_list(F.when(which, value.cast("string"))))
    known = F.col("v0") == F.col("m")
    extra = lambda vc: vc.join(F.broadcast(exp), known, "left_anti").agg(texts(F.col("v0"), F.lit(True)).alias("extra"))
    held = lambda vc: exp.join(vc, known, "left").agg(texts(F.col("m"), F.col("v0").isNotNull()).alias("found"), texts(F.col("m"), F.col("v0").isNull()).alias("missing"))
    return suite.counted([col], extra), suite.counted([col], held)


def member_schema(suite: Suite, col: str) -> str:
    """Schema of a one-column frame of set members typed like the column."""
    return "m " + suite.types[col].simpleString()


def _set_check(suite, col, args, rule: str):
    members = [m for m in C._members(suite, col, args[0]) if m is not None]
    k_extra, k_held = set_frames(suite, col, members)

    def finish():
        extra, held = list(suite.row(k_extra)["extra"]), suite.row(k_held)
        found, missing = list(held["found"]), list(held["missing"])
        ok = (rule == "superset" or not extra) and (rule == "subset" or not missing)
        observed = sorted(found + extra)
        return Result(ok, observed=observed, has_observed=True, details={"extra": extra, "missing": missing})

    return finish


@_register("expect_column_distinct_values_to_be_in_set", True, ("value_set",), 1)
def _distinct_in_set(suite, col, args, opts):
    return _set_check(suite, col, args, "subset")


@_register("expect_column_distinct_values_to_contain_set", True, ("value_set",), 1)
def _distinct_contain(suite, col, args, opts):
    return _set_check(suite, col, args, "superset")


@_register("expect_column_distinct_values_to_equal_set", True, ("value_set",), 1)
def _distinct_equal(suite, col, args, opts):
    return _set_check(suite, col, args, "equal")


def kl_terms(suite: Suite, col: str, partition: dict) -> int:
    """Register one row: the divergence terms of the column against a partition's weights."""
    c = F.col("v0")
    weights = partition.get("weights")
    if not isinstance(weights, list):
        raise RuleError("the partition needs weights")
    if "values" in partition:
        values = partition["values"]
        if not isinstance(values, list) or len(values) != len(weights):
            raise RuleError("the partition needs one weight per value")
        key = c
        fam = suite.fam(col)
        pairs = [(v, float(w)) for v, w in zip(values, weights) if value_family(v) == fam or (fam == "datetime")]
        pairs = list(zip(C.typed_members(suite, col, [v for v, _ in pairs]), [w for _, w in pairs]))
        q_df = suite.df.sparkSession.createDataFrame(pairs or [(None, 0.0)], f"k {suite.types[col].simpleString()}, q double")
    elif "bins" in partition:
        bins = partition["bins"]
        if not isinstance(bins, list) or len(bins) != len(weights) + 1:
            raise RuleError("the partition needs one more bin edge than weights")
        C._need_numeric(suite, col)
        x = c.cast("double")
        key = F.lit(None).cast("int")
        for i in range(len(weights)):
            last = i == len(weights) - 1
            inside = (x >= bins[i]) & ((x <= bins[i + 1]) if last else (x < bins[i + 1]))
            key = F.when(inside, F.lit(i)).otherwise(key)
        key = F.coalesce(key, F.lit(-1))
        q_df = suite.df.sparkSession.createDataFrame([(i, float(w)) for i, w in enumerate(weights)], "k int, q double")
    else:
        raise RuleError("the partition needs values or bins")
    n = F.col("n").cast("double")

    def terms(counts):
        held = counts.groupBy(key.alias("k")).agg(F.sum("n").alias("n"))
        return held.join(F.broadcast(q_df), "k", "left").agg(
            F.sum("n").alias("total"),
            F.sum(n * F.log(n)).alias("s1"),
            F.sum(F.when(F.col("q") > 0, n * F.log(F.col("q")))).alias("s2"),
            F.count_if(F.col("q").isNull() | (F.col("q") <= 0)).alias("bad"),
        )

    return suite.counted([col], terms)


def kl_value(row) -> float | None:
    total = row["total"]
    if not total or row["bad"]:
        return None
    return row["s1"] / total - math.log(total) - row["s2"] / total


@_register("expect_column_kl_divergence_to_be_less_than", True, ("partition_object", "threshold"), 2)
def _kl(suite, col, args, opts):
    if not isinstance(args[0], dict) or value_family(args[1]) != "numeric":
        raise RuleError("needs a partition object and a numeric threshold")
    k = kl_terms(suite, col, args[0])
    threshold = float(args[1])

    def finish():
        d = kl_value(suite.row(k))
        return Result(d is not None and d <= threshold, observed=d, has_observed=True)

    return finish


# ---------------------------------------------------------------- multi-column checks

def _pair_check(suite, a: str, b: str, good: Callable[[Column, Column], Column], opts):
    ca, cb = suite.col(a), suite.col(b)
    skip = ca.isNull() & cb.isNull()
    return C.row_check(suite, skip, good(ca, cb), opts)


def _pair_types(suite, a, b):
    suite.require(a, b)
    fa, fb = suite.fam(a), suite.fam(b)
    if fa != fb:
        raise RuleError(f"columns {a!r} and {b!r} cannot be compared")


@_register("expect_column_pair_values_a_to_be_greater_than_b", True, ("column_B", "or_equal"), 1, options=ROWS)
def _a_gt_b(suite, col, args, opts):
    b = args[0]
    if not isinstance(b, str):
        raise RuleError("the second column must be a name")
    _pair_types(suite, col, b)
    or_equal = bool(args[1]) if len(args) > 1 and args[1] is not None else False
    return _pair_check(suite, col, b, lambda x, y: (x >= y) if or_equal else (x > y), opts)


@_register("expect_column_pair_values_to_be_equal", True, ("column_B",), 1, options=ROWS)
def _a_eq_b(suite, col, args, opts):
    b = args[0]
    if not isinstance(b, str):
        raise RuleError("the second column must be a name")
    _pair_types(suite, col, b)
    return _pair_check(suite, col, b, lambda x, y: x.eqNullSafe(y), opts)


@_register("expect_column_pair_values_to_be_in_set", True, ("column_B", "value_pairs_set"), 2, options=ROWS)
def _pair_in_set(suite, col, args, opts):
    b, pairs = args[0], args[1]
    if not isinstance(b, str) or not isinstance(pairs, list) or not all(isinstance(p, list) and len(p) == 2 for p in pairs):
        raise RuleError("needs a second column and a list of value pairs")
    suite.require(col, b)

    def good(x, y):
        return _any([x.eqNullSafe(F.lit(p[0])) & y.eqNullSafe(F.lit(p[1])) for p in pairs])

    return _pair_check(suite, col, b, good, opts)


def _column_list(suite, args) -> list[str]:
    cols = args[0]
    if not isinstance(cols, list) or not cols or not all(isinstance(c, str) for c in cols):
        raise RuleError("needs a list of column names")
    suite.require(*cols)
    return cols


@_register("expect_compound_columns_to_be_unique", False, ("column_list",), 1, options=ROWS)
def _compound_unique(suite, col, args, opts):
    cols = _column_list(suite, args)
    all_null = _all([suite.col(c).isNull() for c in cols])
    k_all = suite.agg(F.count(F.lit(1)))
    k_miss = suite.agg(F.count_if(all_null))
    suite.verdicts.append(C.Verdict(keys=[suite.col(c) for c in cols]))
    k = suite.counted(list(dict.fromkeys(cols)), repeated_rows)

    def finish():
        n, m, u = suite.value(k_all), suite.value(k_miss), suite.row(k)["u"]
        return Result(C.enough(opts, n - m, u), element_count=n, missing_count=m, unexpected_count=u)

    return finish


def _all(terms: list[Column]) -> Column:
    out = terms[0]
    for t in terms[1:]:
        out = out & t
    return out


def distinct_within_row(cols: list[Column]) -> Column:
    """No two non-null values of the row are equal."""
    arr = F.filter(F.array(*cols), lambda x: x.isNotNull())
    return F.size(F.array_distinct(arr)) == F.size(arr)


@_register("expect_select_column_values_to_be_unique_within_record", False, ("column_list",), 1, options=ROWS)
def _unique_within(suite, col, args, opts):
    cols = _column_list(suite, args)
    fams = {suite.fam(c) for c in cols}
    if len(fams) > 1:
        raise RuleError("the columns do not share a type")
    cs = [suite.col(c) for c in cols]
    return C.row_check(suite, _all([c.isNull() for c in cs]), distinct_within_row(cs), opts)


@_register("expect_multicolumn_sum_to_equal", False, ("column_list", "sum_total"), 2, options=ROWS)
def _multi_sum(suite, col, args, opts):
    cols = _column_list(suite, args)
    for c in cols:
        C._need_numeric(suite, c)
    if value_family(args[1]) != "numeric":
        raise RuleError("the total must be a number")
    cs = [suite.col(c) for c in cols]
    total = cs[0]
    for c in cs[1:]:
        total = total + c
    return C.row_check(suite, _all([c.isNull() for c in cs]), F.coalesce(total == F.lit(args[1]), F.lit(False)), opts)
