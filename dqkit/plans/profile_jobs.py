"""Profiling and configuration jobs over the service's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dqkit.functions.text import normalized
from dqkit.operators import profile as PR
from dqkit.operators.aggregates import join_on_keys, values_at_ranks
from dqkit.plans.reconcile_jobs import CATALOGUE as COLLECTIONS
from dqkit.sources.sinks import exists, location, read_current, replace_table
from dqkit.sources.tables import read_table, spread

STATUSES = ["active", "redeemed", "expired", "cancelled", "pending"]
# A well-formed holder address.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[a-z]+$"
MAPPING_SCHEMA = "collection_name string, source_column string, target_column string"


def voucher(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "voucher_replica")


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distinct values and extremes of every voucher replica column."""
    return PR.column_profile(voucher(spark, tables_dir))


def null_like_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each voucher replica column encodes missing values."""
    return PR.null_like_profile(voucher(spark, tables_dir))


def document_field_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level fields of exported vouchers and their JSON types."""
    docs = spread(read_table(spark, tables_dir, "source_docs").filter(F.col("collection") == "vouchers"))
    return PR.field_presence(docs)


def replica_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replica keys loaded more than once, and whether their copies disagree."""
    return PR.duplicate_keys(voucher(spark, tables_dir))


def replica_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load lag after issue per merchant."""
    return PR.freshness(voucher(spark, tables_dir))


def heavy_hitter_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants holding at least 1% of replica rows (exact shares)."""
    return PR.heavy_hitters(voucher(spark, tables_dir), "merchant_id", 0.01)


def approx_distinct_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct holders per merchant (HLL, about 2% relative error)."""
    return PR.approx_distinct_per_group(voucher(spark, tables_dir), "merchant_id", normalized(F.col("owner_email")), 0.01)


AMOUNT_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate amount quantiles within 0.1% rank error, checked against [0, 100000]."""
    got = PR.approx_quantiles(voucher(spark, tables_dir), "amount", AMOUNT_QUANTILES, 0.001)
    return got.select("quantile", "observed", F.coalesce(F.col("observed").between(0, 100000), F.lit(False)).alias("success"))


def taxonomy_depth_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real depth of every taxonomy node against its stored level."""
    t = read_table(spark, tables_dir, "taxonomy_replica").filter(F.col("object_id").isNotNull())
    # The first row of each node by updated_at, then name (nulls last), as a
    # grouped minimum that combines on the map side even for a hot id.
    first = t.groupBy("object_id").agg(
        F.min(
            F.struct(
                F.col("updated_at").isNull().alias("u_null"), "updated_at", F.col("name").isNull().alias("n_null"),
                "name", "parent_id", "level",
            )
        ).alias("f")
    )
    nodes = first.select("object_id", "f.name", "f.parent_id", "f.level", "f.updated_at")
    parent = F.when(F.col("parent_id").isNull() | (F.col("parent_id") == "None"), None).otherwise(F.col("parent_id"))
    depths = PR.tree_depths(nodes.select(F.col("object_id").alias("id"), parent.alias("parent")))
    known = nodes.select(F.col("object_id").alias("known"))
    out = (
        nodes.join(depths, nodes["object_id"] == depths["id"])
        .join(known, parent == F.col("known"), "left")
    )
    return out.select(
        "object_id",
        "root_id",
        "depth",
        "level",
        F.coalesce(F.col("depth") == F.col("level"), F.lit(False)).alias("consistent"),
        (parent.isNotNull() & F.col("known").isNull()).alias("dangling"),
    )


def unexpected_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element, missing and unexpected counts with percentages for the main row checks."""
    v = voucher(spark, tables_dir)
    amount = F.nanvl(F.col("amount"), F.lit(None).cast("double"))
    checks = [
        ("object_id_not_null", F.col("object_id"), F.col("object_id").isNull(), True),
        ("status_in_set", F.col("status"), ~F.col("status").isin(STATUSES), False),
        ("amount_between", amount, ~amount.between(0, 20000), False),
        ("email_regex", F.col("owner_email"), ~F.col("owner_email").rlike(EMAIL_PATTERN), False),
    ]
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, (_, c, bad, _) in enumerate(checks):
        aggs += [F.count_if(c.isNull()).alias(f"m{i}"), F.count_if(c.isNotNull() & bad if not checks[i][3] else bad).alias(f"u{i}")]
    wide = v.agg(*aggs)
    rows = []
    for i, (name, _, _, over_all) in enumerate(checks):
        divisor = F.col("n") if over_all else F.col("n") - F.col(f"m{i}")
        rows.append(
            F.struct(
                F.lit(name).alias("check_name"),
                F.col("n").cast("bigint").alias("element_count"),
                F.col(f"m{i}").cast("bigint").alias("missing_count"),
                F.col(f"u{i}").cast("bigint").alias("unexpected_count"),
                F.when(divisor > 0, 100.0 * F.col(f"u{i}") / divisor).alias("unexpected_percent"),
                (F.col(f"u{i}") == 0).alias("success"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


def unexpected_samples(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The most frequent status values outside the allowed set, at most ``k``, ranked."""
    bad = voucher(spark, tables_dir).filter(F.col("status").isNotNull() & ~F.col("status").isin(STATUSES))
    top = bad.groupBy(F.col("status").alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
    top = top.orderBy(F.col("occurrences").desc(), F.col("value").asc()).limit(k)
    w = Window.orderBy(F.col("occurrences").desc(), F.col("value").asc())
    return top.select("value", "occurrences", F.row_number().over(w).alias("rank"))


def _mapping_flags(m: DataFrame) -> DataFrame:
    keys = ["collection_name", "source_column", "target_column"]
    any_null = F.col("collection_name").isNull() | F.col("source_column").isNull() | F.col("target_column").isNull()
    rows = m.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    sources = (
        m.filter(F.col("source_column").isNotNull())
        .select("collection_name", "target_column", "source_column")
        .distinct()
        .groupBy("collection_name", "target_column")
        .agg(F.count(F.lit(1)).alias("n_sources"))
    )
    out = join_on_keys(rows, sources, ["collection_name", "target_column"], "left")
    return out.withColumn("null_field", any_null).withColumn("conflict", F.coalesce(F.col("n_sources") > 1, F.lit(False)))


def register_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register configuration rows into the mapping table, rejecting null and conflicting entries.

    The table is created empty and typed when missing. Rows already
    registered count in the conflict test, so a new row cannot contradict
    an old one; exactly repeated rows register once. Rejected rows are kept,
    with their reason, in a table of their own.
    """
    keys = ["collection_name", "source_column", "target_column"]
    target = location(spark, "column_mappings", tables_dir)
    if not exists(spark, f"{target}/_pointers"):
        replace_table(spark.createDataFrame([], MAPPING_SCHEMA), target)
    incoming = read_table(spark, tables_dir, "column_mappings").select(*keys)
    registered = read_current(spark, target).select(*keys)
    flags = _mapping_flags(registered.unionByName(incoming))
    accepted = flags.filter(~F.col("null_field") & ~F.col("conflict")).select(*keys)
    rejected = flags.filter(F.col("null_field") | F.col("conflict")).select(
        *keys, F.when(F.col("null_field"), "null_field").otherwise("conflicting_target").alias("reason")
    )
    replace_table(accepted, target)
    replace_table(rejected, location(spark, "column_mapping_rejects", tables_dir))
    return read_current(spark, target)


def mapping_lint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of the mapping configuration before a run."""
    m = read_table(spark, tables_dir, "column_mappings")
    flags = _mapping_flags(m)
    replicas = {name: read_table(spark, tables_dir, table).columns for name, (_, table) in COLLECTIONS.items()}
    cols = spark.createDataFrame([(c, t) for c, ts in replicas.items() for t in ts], "r_collection string, r_column string")
    known = list(replicas)
    with_cols = flags.join(
        F.broadcast(cols), (F.col("collection_name") == F.col("r_collection")) & (F.col("target_column") == F.col("r_column")), "left"
    )
    in_catalogue = F.coalesce(F.col("collection_name").isin(known), F.lit(False))
    problems = F.array(
        F.when(F.col("copies") > 1, F.lit("repeated_row")),
        F.when(~in_catalogue, F.lit("no_replica")),
        F.when(in_catalogue & F.col("r_column").isNull(), F.lit("target_missing")),
        F.when(F.col("conflict"), F.lit("conflicting_target")),
        F.when(F.col("null_field"), F.lit("null_field")),
    )
    return with_cols.select(
        "collection_name", "source_column", "target_column", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem")
    ).distinct()


_VOUCHER_COLUMNS = ["object_id", "code", "status", "amount", "currency", "merchant_id", "issued_at", "expires_at", "redeemed", "tags", "owner_email", "note", "loaded_at"]
_TEXT_COLUMNS = {"object_id", "code", "status", "currency", "tags", "owner_email", "note"}
# Outer white space as Python's str.strip() sees it, for the SQL statements.
_WS = r"[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip_sql(c: str) -> str:
    return "regexp_replace(" + c + ", '^" + _WS + "+|" + _WS + "+$', '', 'g')"


def _as_text_sql(c: str) -> str:
    if c == "amount":
        return "CASE WHEN isnan(amount) THEN 'NaN' ELSE CAST(amount AS VARCHAR) END"
    if c == "redeemed":
        return "CASE WHEN redeemed THEN 'true' ELSE 'false' END"
    return f"CAST({c} AS VARCHAR)"


NULL_LIKE_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS sql_nulls, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND lower({_strip_sql(_as_text_sql(c))}) IN ('nan', 'none', 'null', '')) AS null_like_texts, "
    + (f"count(*) FILTER (WHERE {c} IS NOT NULL AND {_strip_sql(c)} <> {c})" if c in _TEXT_COLUMNS else "0")
    + " AS padded FROM voucher_replica"
    for c in _VOUCHER_COLUMNS
)

REPLICA_FRESHNESS_SQL = """
WITH l AS (SELECT merchant_id, epoch_us(loaded_at) / 1e6 - epoch_us(issued_at) / 1e6 AS lag FROM voucher_replica
           WHERE loaded_at IS NOT NULL AND issued_at IS NOT NULL)
SELECT merchant_id, count(*) AS rows, count(*) FILTER (WHERE lag > 604800) AS late_rows,
       max(lag) AS max_lag_seconds, avg(lag) AS mean_lag_seconds FROM l GROUP BY merchant_id
"""

HEAVY_HITTER_MERCHANTS_SQL = """
SELECT merchant_id, count(*) / (SELECT count(*) FROM voucher_replica) AS share FROM voucher_replica
GROUP BY merchant_id HAVING count(*) / (SELECT count(*) FROM voucher_replica) >= 0.01
"""

UNEXPECTED_SUMMARY_SQL = r"""
WITH v AS (SELECT *, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a FROM voucher_replica)
SELECT 'object_id_not_null' AS check_name, count(*) AS element_count, count(*) FILTER (WHERE object_id IS NULL) AS missing_count,
       count(*) FILTER (WHERE object_id IS NULL) AS unexpected_count,
       100.0 * count(*) FILTER (WHERE object_id IS NULL) / nullif(count(*), 0) AS unexpected_percent FROM v
UNION ALL SELECT 'status_in_set', count(*), count(*) FILTER (WHERE status IS NULL),
       count(*) FILTER (WHERE status NOT IN ('active', 'redeemed', 'expired', 'cancelled', 'pending')),
       100.0 * count(*) FILTER (WHERE status NOT IN ('active', 'redeemed', 'expired', 'cancelled', 'pending')) / nullif(count(status), 0) FROM v
UNION ALL SELECT 'amount_between', count(*), count(*) FILTER (WHERE a IS NULL), count(*) FILTER (WHERE NOT (a BETWEEN 0 AND 20000)),
       100.0 * count(*) FILTER (WHERE NOT (a BETWEEN 0 AND 20000)) / nullif(count(a), 0) FROM v
UNION ALL SELECT 'email_regex', count(*), count(*) FILTER (WHERE owner_email IS NULL),
       count(*) FILTER (WHERE NOT regexp_matches(owner_email, '^[^@\s]+@[^@\s]+\.[a-z]+$')),
       100.0 * count(*) FILTER (WHERE NOT regexp_matches(owner_email, '^[^@\s]+@[^@\s]+\.[a-z]+$')) / nullif(count(owner_email), 0) FROM v
"""

UNEXPECTED_SAMPLES_SQL = """
SELECT value, occurrences, rank FROM (
  SELECT status AS value, count(*) AS occurrences, row_number() OVER (ORDER BY count(*) DESC, status ASC) AS rank
  FROM voucher_replica WHERE status IS NOT NULL AND status NOT IN ('active', 'redeemed', 'expired', 'cancelled', 'pending')
  GROUP BY status) WHERE rank <= 20
"""

MAPPING_LINT_SQL = """
WITH m AS (SELECT collection_name, source_column, target_column, count(*) AS copies FROM column_mappings GROUP BY ALL),
s AS (SELECT collection_name, target_column, count(DISTINCT source_column) AS n FROM column_mappings GROUP BY ALL),
r AS (SELECT 'vouchers' AS c, column_name AS t FROM (DESCRIBE voucher_replica)
      UNION ALL SELECT 'taxonomies', column_name FROM (DESCRIBE taxonomy_replica)),
f AS (SELECT m.*, s.n, m.collection_name IN ('vouchers', 'taxonomies') AS known,
             EXISTS (SELECT 1 FROM r WHERE r.c = m.collection_name AND r.t = m.target_column) AS has_target
      FROM m LEFT JOIN s ON s.collection_name IS NOT DISTINCT FROM m.collection_name AND s.target_column IS NOT DISTINCT FROM m.target_column)
SELECT collection_name, source_column, target_column, 'repeated_row' AS problem FROM f WHERE copies > 1
UNION SELECT collection_name, source_column, target_column, 'no_replica' FROM f WHERE NOT coalesce(known, false)
UNION SELECT collection_name, source_column, target_column, 'target_missing' FROM f WHERE coalesce(known, false) AND NOT has_target
UNION SELECT collection_name, source_column, target_column, 'conflicting_target' FROM f WHERE n > 1
UNION SELECT collection_name, source_column, target_column, 'null_field' FROM f
  WHERE collection_name IS NULL OR source_column IS NULL OR target_column IS NULL
"""

TAXONOMY_DEPTH_CONSISTENCY_SQL = """
WITH RECURSIVE n AS (
  SELECT object_id, CASE WHEN parent_id IS NULL OR parent_id = 'None' THEN NULL ELSE parent_id END AS parent, level
  FROM (SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY updated_at ASC NULLS LAST, name ASC NULLS LAST) AS rn
        FROM taxonomy_replica WHERE object_id IS NOT NULL) WHERE rn = 1),
e AS (SELECT n.object_id, CASE WHEN p.object_id IS NULL THEN NULL ELSE n.parent END AS parent, n.level, n.parent AS raw_parent,
             n.parent IS NOT NULL AND p.object_id IS NULL AS dangling
      FROM n LEFT JOIN (SELECT object_id FROM n) p ON p.object_id = n.parent),
walk(object_id, cur, depth) AS (
  SELECT object_id, object_id, 1 FROM e
  UNION ALL SELECT w.object_id, e.parent, w.depth + 1 FROM walk w JOIN e ON e.object_id = w.cur
  WHERE e.parent IS NOT NULL AND w.depth <= (SELECT count(*) FROM e)),
ends AS (SELECT w.object_id, w.cur AS root_id, w.depth FROM walk w JOIN e ON e.object_id = w.cur WHERE e.parent IS NULL)
SELECT e.object_id, ends.root_id, ends.depth, e.level, coalesce(ends.depth = e.level, false) AS consistent, e.dangling
FROM e LEFT JOIN ends USING (object_id)
"""


def replica_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load lag per merchant and issue day: the values at the ranks of three quantiles, without interpolation."""
    lag = F.timestamp_diff("MICROSECOND", F.col("issued_at"), F.col("loaded_at")) / 1e6
    rows = read_table(spark, tables_dir, "voucher_replica", ["merchant_id", "issued_at", "loaded_at"]).select(
        "merchant_id", F.col("issued_at").cast("date").alias("issue_day"), lag.alias("lag")
    )
    ranks = {f"p{q}_seconds": F.rint(F.lit(q / 100) * (F.col("n") - 1)) for q in (50, 90, 99)}
    return values_at_ranks(rows, ["merchant_id", "issue_day"], "lag", ranks).withColumnRenamed("n", "vouchers")


REPLICA_LAG_PERCENTILES_SQL = """
WITH r AS (SELECT merchant_id, CAST(issued_at AS DATE) AS issue_day, list_sort(list(date_diff('microsecond', issued_at, loaded_at) / 1e6)) AS s
           FROM voucher_replica GROUP BY ALL)
SELECT merchant_id, issue_day, len(s) AS vouchers, s[1 + CAST(round_even(0.5 * (len(s) - 1), 0) AS INT)] AS p50_seconds,
  s[1 + CAST(round_even(0.9 * (len(s) - 1), 0) AS INT)] AS p90_seconds, s[1 + CAST(round_even(0.99 * (len(s) - 1), 0) AS INT)] AS p99_seconds
FROM r
"""
