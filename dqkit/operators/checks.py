"""The check catalogue and a suite runner that shares one scan among checks.

A check is evaluated in one of three ways:

* **row checks** count rows that fail a predicate; all of them, whatever
  the rule, become ``count_if`` terms of one shared aggregate;
* **aggregate checks** compare one aggregate (min, mean, ...) with bounds;
  their aggregates join the same shared scan;
* **grouped checks** need their own shuffle (uniqueness, modes, distinct
  sets, exact quantiles, divergence, order); each yields a one-row frame, and
  the frames run as concurrent Spark jobs.

Only per-check results (a handful of scalars each) reach the driver.
"""

from __future__ import annotations

import json
import math
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from typing import Any, Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqkit.functions.types import family, value_family
from dqkit.operators.aggregates import values_at_ranks


class RuleError(ValueError):
    """A rule cannot be evaluated as written."""


@dataclass
class Result:
    success: bool
    observed: Any = None
    has_observed: bool = False
    element_count: int | None = None
    missing_count: int | None = None
    unexpected_count: int | None = None
    error: str | None = None
    details: dict = field(default_factory=dict)

    @property
    def observed_json(self) -> str | None:
        if not self.has_observed:
            return None
        return json.dumps(_plain(self.observed), separators=(",", ":"), allow_nan=True)


def _plain(v):
    import datetime as dt
    import decimal

    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() and abs(v) < 10**18 else float(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    return v


@dataclass
class Verdict:
    """How a check that counts rows judges each of them.

    Either ``bad`` gives, from the check's result, the condition of a bad row,
    or rows are bad when another one has the same values of ``keys`` (rows
    without any of them are not judged).
    """

    bad: Callable[[Result], Column] | None = None
    keys: list[Column] | None = None


def q(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


class Suite:
    """Collects the work of many checks over one frame and runs it together."""

    def __init__(self, df: DataFrame, samples: int = 0):
        self.df = df
        self.samples = samples
        self._bad: list[tuple[Column, Column]] = []
        self._sample_rows: dict[int, list] = {}
        self.types = {f.name: f.dataType for f in df.schema.fields}
        self._aggs: list[Column] = []
        self._agg_keys: dict[str, int] = {}
        self._frames: list[tuple[tuple[str, ...] | None, Callable[[DataFrame], DataFrame]]] = []
        self._later: list[Callable[[], Column]] = []
        self._later_values: list[Any] = []
        self._values: dict[int, Any] = {}
        self._frame_rows: list[Any] = []
        self.verdicts: list[Verdict] = []  # of the checks that can tell bad rows, as they were registered

    # ---- registration
    def agg(self, expr: Column) -> int:
        key = str(expr)
        if key not in self._agg_keys:
            self._agg_keys[key] = len(self._aggs)
            self._aggs.append(expr)
        return self._agg_keys[key]

    def later(self, expr: Callable[[], Column]) -> int:
        """An aggregate that needs results of the shared scan; all of these run together in one more scan."""
        self._later.append(expr)
        return len(self._later) - 1

    def frame(self, df: DataFrame) -> int:
        """A one-row frame that has a job of its own."""
        self._frames.append((None, lambda _: df))
        return len(self._frames) - 1

    def counted(self, names: list[str], build: Callable[[DataFrame], DataFrame]) -> int:
        """A one-row frame made from the distinct values of columns, ``v0, v1, ...``, with their counts ``n``.

        Values that are all null are left out. However many checks ask for
        however many columns, the table is read once for all of these counts,
        and they are kept while the suite runs.
        """
        self.require(*names)
        self._frames.append((tuple(names), build))
        return len(self._frames) - 1

    def _value_counts(self) -> tuple[DataFrame, dict[tuple[str, ...], DataFrame]]:
        """The counts of all registered column sets as one frame, and each set's share of it."""
        sets = list(dict.fromkeys(names for names, _ in self._frames if names))
        columns = list(dict.fromkeys(name for names in sets for name in names))
        place = {name: f"c{i}" for i, name in enumerate(columns)}
        cells = self.df.select(*[self.col(name).alias(place[name]) for name in columns])
        whole = cells.groupingSets([[place[name] for name in names] for names in sets], *place.values()).agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("absent"))
        shares = {}
        for names in sets:
            absent = sum(2 ** (len(columns) - 1 - i) for i, name in enumerate(columns) if name not in names)
            some = reduce(lambda a, b: a | b, [F.col(place[name]).isNotNull() for name in names])
            shares[names] = whole.where((F.col("absent") == absent) & some).select(*[F.col(place[name]).alias(f"v{i}") for i, name in enumerate(names)], "n")
        return whole, shares

    def sample(self, bad: Column, value: Column) -> int:
        """Register a row check's offending values for the run record; returns its sample key."""
        self._bad.append((bad, value.cast("string")))
        return len(self._bad) - 1

    def samples_of(self, key: int) -> list:
        return self._sample_rows.get(key, [])

    def _run_samples(self) -> None:
        """The most frequent offending values of every registered row check, in one pass.

        Offending cells are unpivoted to (check, value) and counted with
        map-side combining; the top values per check are chosen in two
        levels (per hash bucket, then per check), so no task ever orders
        all distinct offending values of a check.
        """
        k = self.samples
        cells = F.array(*[F.when(bad, F.struct(F.lit(i).alias("i"), v.alias("v"))) for i, (bad, v) in enumerate(self._bad)])
        counts = (
            self.df.select(F.explode(F.filter(cells, lambda c: c.isNotNull())).alias("c"))
            .groupBy(F.col("c.i").alias("i"), F.col("c.v").alias("v"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        order = [F.col("n").desc(), F.col("v").asc_nulls_first()]
        bucketed = counts.withColumn("b", F.abs(F.xxhash64("v")) % 64)
        first = bucketed.withColumn("r", F.row_number().over(Window.partitionBy("i", "b").orderBy(*order))).filter(F.col("r") <= k)
        top = first.withColumn("r", F.row_number().over(Window.partitionBy("i").orderBy(*order))).filter(F.col("r") <= k)
        for row in top.select("i", "v", "n", "r").collect():
            self._sample_rows.setdefault(row["i"], []).append((row["r"], row["v"], row["n"]))
        for i in self._sample_rows:
            self._sample_rows[i] = [(v, n) for _, v, n in sorted(self._sample_rows[i])]

    def value(self, key: int):
        return self._values[key]

    def later_value(self, key: int):
        return self._later_values[key]

    def row(self, key: int):
        return self._frame_rows[key]

    # ---- columns
    def require(self, *names: str) -> None:
        missing = [n for n in names if n not in self.types]
        if missing:
            raise RuleError(f"column {missing[0]!r} is not in the table")

    def col(self, name: str) -> Column:
        """The column with NaN read as null, so floating NaN counts as missing."""
        self.require(name)
        c = q(name)
        if isinstance(self.types[name], (T.FloatType, T.DoubleType)):
            return F.nanvl(c, F.lit(None).cast(self.types[name]))
        return c

    def fam(self, name: str) -> str:
        return family(self.types[name])

    # ---- execution
    def run(self, parallelism: int = 8) -> None:
        if self._aggs:
            row = self.df.agg(*[e.alias(f"m{i}") for i, e in enumerate(self._aggs)]).collect()[0]
            self._values = {i: row[f"m{i}"] for i in range(len(self._aggs))}
        if self.samples and self._bad:
            self._run_samples()
        if self._later:
            self._later_values = list(self.df.agg(*[expr().alias(f"m{i}") for i, expr in enumerate(self._later)]).first())
        if not self._frames:
            return
        whole, shares = self._value_counts() if any(names for names, _ in self._frames) else (None, {})
        frames = [build(shares.get(names)) for names, build in self._frames]
        if whole is not None:
            whole.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            with ThreadPoolExecutor(max_workers=min(parallelism, len(frames))) as pool:
                self._frame_rows = list(pool.map(lambda f: f.collect()[0], frames))
        finally:
            if whole is not None:
                whole.unpersist()


Finish = Callable[[], Result]


# ---------------------------------------------------------------- helpers

def _in_range(v, lo, hi, strict_min=False, strict_max=False) -> bool:
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return False
    if lo is not None and (v <= lo if strict_min else v < lo):
        return False
    if hi is not None and (v >= hi if strict_max else v > hi):
        return False
    return True


def _bound_lit(suite: Suite, name: str, v) -> Column:
    """A bound as a literal comparable with the column; mismatched families are a rule error."""
    if v is None:
        return None
    fam, vf = suite.fam(name), value_family(v)
    if fam == "numeric" and vf == "numeric":
        return F.lit(v)
    if fam == "string" and vf == "string":
        return F.lit(v)
    if fam == "datetime" and vf == "string":
        c = F.lit(v).try_cast(suite.types[name])
        return c
    raise RuleError(f"bound {v!r} does not fit column {name!r} of type {suite.types[name].simpleString()}")


def _range_pred(c: Column, lo: Column | None, hi: Column | None, strict_min=False, strict_max=False) -> Column:
    p = F.lit(True)
    if lo is not None:
        p = p & ((c > lo) if strict_min else (c >= lo))
    if hi is not None:
        p = p & ((c < hi) if strict_max else (c <= hi))
    return p


def _members(suite: Suite, name: str, values) -> list:
    """Set members of the column's type family; others can never match."""
    if not isinstance(values, (list, tuple)):
        raise RuleError("the value set must be a list")
    fam = suite.fam(name)
    keep = []
    for v in values:
        vf = value_family(v)
        if vf == fam or (fam == "datetime" and vf == "string"):
            keep.append(v)
    return keep


def enough(opts: dict, considered: int, unexpected: int) -> bool:
    """Whether the share of good rows reaches the rule's ``mostly`` (all of them by default)."""
    return considered - unexpected >= float(opts.get("mostly", 1.0)) * considered


def typed_members(suite: Suite, name: str, values: list) -> list:
    """Set members in the Python type that the column's Spark type needs: whole numbers may name doubles."""
    if isinstance(suite.types[name], (T.FloatType, T.DoubleType)):
        return [float(v) if value_family(v) == "numeric" else v for v in values]
    return values


def row_check(suite: Suite, skip: Column, good: Column, opts: dict, value: Column | None = None) -> Finish:
    """Counts: all rows, skipped (missing) rows, and kept rows that are not good.

    With ``value`` and a suite that keeps samples, the most frequent
    offending values are added to the result.
    """
    bad = ~skip & ~F.coalesce(good, F.lit(False))
    k_all = suite.agg(F.count(F.lit(1)))
    k_miss = suite.agg(F.count_if(skip))
    k_bad = suite.agg(F.count_if(bad))
    k_sample = suite.sample(bad, value) if value is not None and suite.samples else None
    suite.verdicts.append(Verdict(bad=lambda _: bad))

    def finish() -> Result:
        n, m, u = suite.value(k_all), suite.value(k_miss), suite.value(k_bad)
        ok = enough(opts, n - m, u)
        details = {}
        if k_sample is not None:
            found = suite.samples_of(k_sample)
            details = {"partial_unexpected_list": [v for v, _ in found], "partial_unexpected_counts": [{"value": v, "count": c} for v, c in found]}
        return Result(ok, element_count=n, missing_count=m, unexpected_count=u, details=details)

    return finish


def column_row_check(suite: Suite, name: str, good: Callable[[Column], Column], opts: dict) -> Finish:
    c = suite.col(name)
    return row_check(suite, c.isNull(), good(c), opts, value=c)


def metric_check(suite: Suite, expr: Column, test: Callable[[Any], bool]) -> Finish:
    k = suite.agg(expr)

    def finish() -> Result:
        v = suite.value(k)
        return Result(v is not None and test(v), observed=v, has_observed=True)

    return finish


def _between_args(args: list) -> tuple:
    lo = args[0] if len(args) > 0 else None
    hi = args[1] if len(args) > 1 else None
    smin = bool(args[2]) if len(args) > 2 and args[2] is not None else False
    smax = bool(args[3]) if len(args) > 3 and args[3] is not None else False
    for b in (lo, hi):
        if b is not None and value_family(b) not in ("numeric", "string"):
            raise RuleError(f"bound {b!r} is not a number or text")
    return lo, hi, smin, smax


def _numeric_between_test(args: list) -> Callable[[Any], bool]:
    lo, hi, smin, smax = _between_args(args)
    return lambda v: _in_range(v, lo, hi, smin, smax)


def _value_between_test(suite: Suite, name: str, args: list) -> Callable[[Any], bool]:
    """A bounds test for a metric with the column's own type (numbers or text)."""
    lo, hi, smin, smax = _between_args(args)
    fam = suite.fam(name)
    for b in (lo, hi):
        if b is not None and not (value_family(b) == fam or (fam == "datetime" and value_family(b) == "string")):
            raise RuleError(f"bound {b!r} does not fit column {name!r}")
    if fam == "datetime":
        lo = None if lo is None else str(lo)
        hi = None if hi is None else str(hi)
        return lambda v: _in_range(str(v), lo, hi, smin, smax)
    return lambda v: _in_range(v, lo, hi, smin, smax)


def _need_numeric(suite: Suite, name: str) -> None:
    if suite.fam(name) != "numeric":
        raise RuleError(f"column {name!r} is not numeric")


def _need_text(suite: Suite, name: str) -> None:
    if suite.fam(name) != "string":
        raise RuleError(f"column {name!r} is not text")


# ---------------------------------------------------------------- exact ranks

def middle_ranks() -> dict[str, Column]:
    """The ranks of the middle one of ``n`` values, or of the two middle ones."""
    return {"low": F.floor((F.col("n") - 1) / 2), "high": F.floor(F.col("n") / 2)}


def quantile_rank(q: float) -> Column:
    """The rank of a quantile among ``n`` values: ``round-half-even(q * (n - 1))``."""
    return F.rint(F.lit(float(q)) * (F.col("n") - 1))


def ranked_values(suite: Suite, name: str, ranks: dict[str, Column]) -> dict[str, Any]:
    """A column's values at 0-based ranks, given as expressions of their number ``n``; all null when it has none."""
    found = values_at_ranks(suite.df.select(suite.col(name).alias("v")), [], "v", ranks).first()
    return {rank: found[rank] if found else None for rank in ranks}


def median_of(found: dict[str, Any]) -> float | None:
    """The median from the values at :func:`middle_ranks`."""
    return None if found["low"] is None else (float(found["low"]) + float(found["high"])) / 2.0


# ---------------------------------------------------------------- order

def adjacent_breaks(df: DataFrame, order_by: str, value: Column, increasing: bool, partitions: int | None = None, strictly: bool = False) -> int:
    """Rows whose value is below (or above) the previous non-null value in a global order; with ``strictly``, equal ones too.

    Rows are ordered by ``order_by`` (nulls last), then by the value itself,
    so ties in the ordering column count only where equal values do. The order is global but
    never gathered: distinct (order, value) pairs are range-partitioned on
    both, so a hot ordering value is split too; each partition is scanned in sorted order
    by a vectorised helper that returns its break count and first and last
    value; the few partition summaries are stitched in order.
    """
    import pandas as pd

    # Equal (order, value) rows are adjacent once sorted and never break the
    # order, so only distinct pairs are ranged: a hot duplicate collapses on
    # the map side before the shuffle.
    v = df.select(q(order_by).alias("o"), value.alias("v")).filter(F.col("v").isNotNull()).groupBy("o", "v").agg((F.count(F.lit(1)) - 1).alias("repeats"))
    vorder = F.col("v").asc() if increasing else F.col("v").desc()
    n_parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = (
        v.repartitionByRange(n_parts, F.col("o").asc_nulls_last(), vorder)
        .withColumn("p", F.spark_partition_id())
        .sortWithinPartitions(F.col("o").asc_nulls_last(), vorder)
    )
    vtype = v.schema["v"].dataType.simpleString()

    def scan(batches):
        prev = None
        pid = None
        breaks = 0
        first = None
        for pdf in batches:
            if pdf.empty:
                continue
            pid = int(pdf["p"].iloc[0])
            vals = pdf["v"]
            if first is None:
                first = vals.iloc[0]
            seq = vals if prev is None else pd.concat([pd.Series([prev]), vals], ignore_index=True)
            s = seq.reset_index(drop=True)
            later, earlier = s.iloc[1:].values, s.iloc[:-1].values
            cmp = (later < earlier) if increasing else (later > earlier)
            breaks += int(cmp.sum())
            if strictly:
                breaks += int((later == earlier).sum()) + int(pdf["repeats"].sum())
            prev = vals.iloc[-1]
        if pid is not None:
            yield pd.DataFrame({"p": [pid], "breaks": [breaks], "first": [first], "last": [prev]})

    out_schema = f"p int, breaks long, first {vtype}, last {vtype}"
    parts = sorted(ranged.select("p", "v", "repeats").mapInPandas(scan, out_schema).collect(), key=lambda r: r["p"])
    total, last = 0, None
    for r in parts:
        total += r["breaks"]
        if last is not None and (((r["first"] < last) if increasing else (r["first"] > last)) or (strictly and r["first"] == last)):
            total += 1
        last = r["last"]
    return total
