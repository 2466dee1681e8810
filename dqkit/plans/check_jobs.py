"""Named check suites over the replicas and the difference log.

Each job runs a fixed list of named check instances through the same
catalogue and suite runner as rule-table validation, so all row and
aggregate checks of one table share a single scan. The instances encode the
service's standing expectations of its data (allowed statuses, currencies,
value ranges, formats).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqkit.operators import checks as C
from dqkit.operators.catalogue import CATALOGUE
from dqkit.operators.checks import Result, Suite
from dqkit.plans.validate import normalize_temporal
from dqkit.sources.tables import read_table, spread

# Expected statuses and currencies of vouchers.
STATUSES = ["active", "redeemed", "expired", "cancelled", "pending"]
CURRENCIES = ["UYU", "USD", "ARS", "BRL"]


def voucher(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "voucher_replica"))


def taxonomy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxonomy_replica")


def check(suite: Suite, name: str, column: str | None, *args, **opts) -> C.Finish:
    """Register one catalogue check on ``suite``."""
    return CATALOGUE[name].build(suite, column, list(args), opts)


def run(pairs: list[tuple[Suite, list[tuple[str, C.Finish]]]]) -> list[tuple[str, Result]]:
    for suite, _ in pairs:
        suite.run()
    return [(name, finish()) for _, items in pairs for name, finish in items]


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _counts(spark, results, schema="check_name string, unexpected_count bigint, success boolean"):
    return frame(spark, [(n, r.unexpected_count, r.success) for n, r in results], schema)


def check_table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts, column list and order, and column existence."""
    v, t = Suite(voucher(spark, tables_dir)), Suite(taxonomy(spark, tables_dir))
    all_but_note = [c for c in v.df.columns if c != "note"]
    res = run([
        (v, [
            ("rows_between", check(v, "expect_table_row_count_to_be_between", None, 1, None)),
            ("columns_between", check(v, "expect_table_column_count_to_be_between", None, 10, 15)),
            ("columns_equal", check(v, "expect_table_column_count_to_equal", None, 13)),
            ("match_set", check(v, "expect_table_columns_to_match_set", None, all_but_note, True)),
            ("exists_legacy_code", check(v, "expect_column_to_exist", "legacy_code")),
            ("exists_status_at_2", check(v, "expect_column_to_exist", "status", 2)),
        ]),
        (t, [
            ("rows_equal", check(t, "expect_table_row_count_to_equal", None, 400)),
            ("ordered_list", check(t, "expect_table_columns_to_match_ordered_list", None,
                                   ["object_id", "name", "parent_id", "level", "active", "updated_at"])),
        ]),
    ])
    counts = {"rows_between", "rows_equal", "columns_between", "columns_equal"}
    return frame(spark, [(n, str(r.observed) if n in counts else None, r.success) for n, r in res],
                 "check_name string, observed_value string, success boolean")


def check_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns that must be filled, and the note column that must stay empty."""
    v = Suite(voucher(spark, tables_dir))
    items = [(f"{c}_not_null", check(v, "expect_column_values_to_not_be_null", c)) for c in ("object_id", "status", "amount", "merchant_id")]
    items.append(("note_is_null", check(v, "expect_column_values_to_be_null", "note")))
    res = run([(v, items)])
    return frame(spark, [(n, r.element_count, r.unexpected_count, r.success) for n, r in res],
                 "check_name string, element_count bigint, unexpected_count bigint, success boolean")


def check_value_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set membership of statuses and currencies, and a numeric column against text members."""
    v = Suite(voucher(spark, tables_dir))
    res = run([(v, [
        ("status_in_set", check(v, "expect_column_values_to_be_in_set", "status", STATUSES)),
        ("currency_in_set", check(v, "expect_column_values_to_be_in_set", "currency", CURRENCIES)),
        ("currency_not_in_set", check(v, "expect_column_values_to_not_be_in_set", "currency", [None, "None", ""])),
        ("amount_in_text_set", check(v, "expect_column_values_to_be_in_set", "amount", ["Male", "F"])),
    ])])
    return frame(spark, [(n, r.element_count, r.missing_count, r.unexpected_count, r.success) for n, r in res],
                 "check_name string, element_count bigint, missing_count bigint, unexpected_count bigint, success boolean")


def check_value_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount ranges, and issue and expiry days as the validation job sees them (day text)."""
    v = Suite(normalize_temporal(voucher(spark, tables_dir)))
    between = "expect_column_values_to_be_between"
    res = run([(v, [
        ("amount_between", check(v, between, "amount", 0, 20000)),
        ("amount_between_strict", check(v, between, "amount", 0, 20000, True, False)),
        ("amount_min_only", check(v, between, "amount", 100, None)),
        ("issued_day_between", check(v, between, "issued_at", "2024-01-01", "2024-12-31")),
        ("expires_day_between", check(v, between, "expires_at", "2024-01-01", "2024-12-31")),
    ])])
    return _counts(spark, res)


def check_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-length identifiers and bounded free text."""
    v = Suite(voucher(spark, tables_dir))
    res = run([(v, [
        ("object_id_length_24", check(v, "expect_column_value_lengths_to_equal", "object_id", 24)),
        ("code_length_11", check(v, "expect_column_value_lengths_to_equal", "code", 11)),
        ("note_length_0_2000", check(v, "expect_column_value_lengths_to_be_between", "note", 0, 2000)),
        ("email_length_5_80", check(v, "expect_column_value_lengths_to_be_between", "owner_email", 5, 80)),
    ])])
    return _counts(spark, res)


def check_regex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patterns on identifiers, codes, addresses and notes."""
    v = Suite(voucher(spark, tables_dir))
    res = run([(v, [
        ("object_id_hex", check(v, "expect_column_values_to_match_regex", "object_id", "^[0-9a-f]{24}$")),
        ("code_no_lowercase", check(v, "expect_column_values_to_not_match_regex", "code", "[a-z]")),
        ("email_known_domain", check(v, "expect_column_values_to_match_regex_list", "owner_email", [r"\.test$", r"\.invalid$", r"\.example$"], "any")),
        ("email_all_parts", check(v, "expect_column_values_to_match_regex_list", "owner_email", ["@", r"\."], "all")),
        ("note_no_secret", check(v, "expect_column_values_to_not_match_regex_list", "note", ["password", "passwd", "api_key"])),
    ])])
    return _counts(spark, res)


def considered(spark: SparkSession, results: list) -> DataFrame:
    """Counts of checks that skip nulls: ``element_count`` holds the values looked at."""
    return frame(spark, [(n, r.element_count - r.missing_count, r.unexpected_count, r.success) for n, r in results],
                 "check_name string, element_count bigint, unexpected_count bigint, success boolean")


def check_date_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged end-date texts: a strict layout, or readable as a date at all."""
    log = read_table(spark, tables_dir, "diff_log").filter(F.col("column_difference") == "ends_at")
    s = Suite(log)
    fmt = "%Y-%m-%d %H:%M:%S"
    res = run([(s, [
        ("source_value_format", check(s, "expect_column_values_to_match_strftime_format", "value_source", fmt)),
        ("target_value_format", check(s, "expect_column_values_to_match_strftime_format", "value_target", fmt)),
        ("target_value_parseable", check(s, "expect_column_values_to_be_dateutil_parseable", "value_target")),
    ])])
    return considered(spark, res)


# The shape an exported voucher document must have.
VOUCHER_DOC_SCHEMA = {
    "type": "object",
    "required": ["_id", "code"],
    "properties": {"status": {"enum": STATUSES}, "amount": {"type": "number", "minimum": 0}},
}


def check_json_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON text that must parse, and exported documents against a small schema."""
    v = Suite(voucher(spark, tables_dir))
    docs = spread(read_table(spark, tables_dir, "source_docs"))
    d = Suite(docs)
    dv = Suite(docs.filter(F.col("collection") == "vouchers"))
    res = run([
        (v, [("tags_parseable", check(v, "expect_column_values_to_be_json_parseable", "tags"))]),
        (d, [("doc_parseable", check(d, "expect_column_values_to_be_json_parseable", "doc"))]),
        (dv, [("doc_schema", check(dv, "expect_column_values_to_match_json_schema", "doc", VOUCHER_DOC_SCHEMA))]),
    ])
    return considered(spark, res)


def check_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared column types against expected type names; reads no rows."""
    v = Suite(voucher(spark, tables_dir))
    res = run([(v, [
        ("amount_float64", check(v, "expect_column_values_to_be_of_type", "amount", "float64")),
        ("merchant_id_int64", check(v, "expect_column_values_to_be_of_type", "merchant_id", "int64")),
        ("redeemed_bool_list", check(v, "expect_column_values_to_be_in_type_list", "redeemed", ["bool", "boolean"])),
        ("code_int", check(v, "expect_column_values_to_be_of_type", "code", "int")),
        ("loaded_at_types", check(v, "expect_column_values_to_be_in_type_list", "loaded_at", ["datetime64", "timestamp"])),
    ])])
    return frame(spark, [(n, r.success) for n, r in res], "check_name string, success boolean")


def check_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single keys, compound keys and distinct values within a row."""
    v, t = Suite(voucher(spark, tables_dir)), Suite(taxonomy(spark, tables_dir))
    res = run([
        (v, [
            ("object_id_unique", check(v, "expect_column_values_to_be_unique", "object_id")),
            ("object_id_loaded_at_unique", check(v, "expect_compound_columns_to_be_unique", None, ["object_id", "loaded_at"])),
            ("times_distinct_in_row", check(v, "expect_select_column_values_to_be_unique_within_record", None, ["issued_at", "expires_at", "loaded_at"])),
        ]),
        (t, [("taxonomy_id_unique", check(t, "expect_column_values_to_be_unique", "object_id"))]),
    ])
    return _counts(spark, res)


def check_monotonic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values that must not fall (or rise) along a declared ordering column."""
    v = Suite(voucher(spark, tables_dir))
    log = Suite(read_table(spark, tables_dir, "diff_log"))
    res = run([
        (v, [
            ("issued_increasing_by_load", check(v, "expect_column_values_to_be_increasing", "issued_at", order_by="loaded_at")),
            ("amount_decreasing_by_issue", check(v, "expect_column_values_to_be_decreasing", "amount", order_by="issued_at")),
        ]),
        (log, [("checked_increasing_by_object", check(log, "expect_column_values_to_be_increasing", "timestamp_checked", order_by="object_id"))]),
    ])
    return _counts(spark, res)


def check_z_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts far from the mean in standard deviations."""
    v = Suite(voucher(spark, tables_dir))
    z = "expect_column_value_z_scores_to_be_less_than"
    res = run([(v, [("amount_z_double_4", check(v, z, "amount", 4, True)), ("amount_z_upper_3", check(v, z, "amount", 3, False))])])
    return frame(spark, [(n, r.details.get("mean"), r.details.get("stddev"), r.unexpected_count, r.success) for n, r in res],
                 "check_name string, mean double, stddev double, unexpected_count bigint, success boolean")


def _observed(spark, res):
    return frame(spark, [(n, None if r.observed is None else float(r.observed), r.success) for n, r in res],
                 "check_name string, observed double, success boolean")


def check_basic_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, maximum, mean, sum and deviation of amounts within ranges."""
    v = Suite(voucher(spark, tables_dir))
    res = run([(v, [
        ("amount_min", check(v, "expect_column_min_to_be_between", "amount", 0, None)),
        ("amount_max", check(v, "expect_column_max_to_be_between", "amount", 0, 50000)),
        ("amount_mean", check(v, "expect_column_mean_to_be_between", "amount", 100, 1000)),
        ("amount_sum", check(v, "expect_column_sum_to_be_between", "amount", 0, None)),
        ("amount_stdev", check(v, "expect_column_stdev_to_be_between", "amount", 0, 2000)),
    ])])
    return _observed(spark, res)


# Quantile checks on amounts: quantile and its inclusive range.
AMOUNT_QUANTILES = [(0.05, (0, 200)), (0.25, (100, 400)), (0.5, (150, 700)), (0.75, (400, 1500)), (0.95, (1000, 5000))]


def check_median_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and quantiles of amounts, all located in one pass over value counts."""
    v = Suite(voucher(spark, tables_dir))
    found = C.ranked_values(v, "amount", C.middle_ranks() | {f"q{q}": C.quantile_rank(q) for q, _ in AMOUNT_QUANTILES})
    values = [("median", C.median_of(found), (100, 1000)), *[(f"q{q}", found[f"q{q}"], ends) for q, ends in AMOUNT_QUANTILES]]
    return frame(spark, [(name, x, C._in_range(x, *ends)) for name, x, ends in values], "check_name string, observed double, success boolean")


def check_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values and the share of distinct among non-null values."""
    v = Suite(voucher(spark, tables_dir))
    res = run([(v, [
        ("currency_distinct", check(v, "expect_column_unique_value_count_to_be_between", "currency", 1, 4)),
        ("merchant_unique_share", check(v, "expect_column_proportion_of_unique_values_to_be_between", "merchant_id", 0, 0.5)),
        ("object_id_unique_share", check(v, "expect_column_proportion_of_unique_values_to_be_between", "object_id", 0.999, 1)),
    ])])
    return _observed(spark, res)


def check_most_common(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent value must be an expected one; ties are explicit."""
    v = Suite(voucher(spark, tables_dir))
    m = "expect_column_most_common_value_to_be_in_set"
    res = run([(v, [
        ("status_mode", check(v, m, "status", ["active"], False)),
        ("currency_mode", check(v, m, "currency", ["UYU", "USD"], True)),
        ("merchant_mode", check(v, m, "merchant_id", [42], False)),
    ])])
    return frame(spark, [(n, r.details["modes"], r.success) for n, r in res], "check_name string, modes array<string>, success boolean")


def check_distinct_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values against an expected set: subset, superset, equality."""
    v = Suite(voucher(spark, tables_dir))
    res = run([(v, [
        ("currency_in_set", check(v, "expect_column_distinct_values_to_be_in_set", "currency", CURRENCIES)),
        ("currency_contains_set", check(v, "expect_column_distinct_values_to_contain_set", "currency", CURRENCIES)),
        ("currency_equals_set", check(v, "expect_column_distinct_values_to_equal_set", "currency", CURRENCIES)),
        ("status_equals_set", check(v, "expect_column_distinct_values_to_equal_set", "status", STATUSES)),
    ])])
    return frame(spark, [(n, r.details["extra"], r.details["missing"], r.success) for n, r in res],
                 "check_name string, extra array<string>, missing array<string>, success boolean")


# Expected shares of currencies and statuses.
CURRENCY_WEIGHTS = {"UYU": 0.55, "USD": 0.25, "ARS": 0.12, "BRL": 0.08}
STATUS_WEIGHTS = {"active": 0.46, "redeemed": 0.30, "expired": 0.15, "cancelled": 0.05, "pending": 0.04}


def check_kl_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed categorical distributions against expected shares."""
    v = Suite(voucher(spark, tables_dir))
    kl = "expect_column_kl_divergence_to_be_less_than"

    def part(w):
        return {"values": list(w), "weights": list(w.values())}

    res = run([(v, [
        ("currency_kl", check(v, kl, "currency", part(CURRENCY_WEIGHTS), 0.01)),
        ("status_kl", check(v, kl, "status", part(STATUS_WEIGHTS), 0.05)),
    ])])
    return _observed(spark, res)


def check_column_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expiry after issue, allowed status and redemption pairs, and no taxonomy node its own parent."""
    v, t = Suite(voucher(spark, tables_dir)), Suite(taxonomy(spark, tables_dir))
    gt = "expect_column_pair_values_a_to_be_greater_than_b"
    pairs = [["redeemed", True], ["active", False], ["expired", False], ["cancelled", False], ["pending", False]]
    oid, pid = t.col("object_id"), t.col("parent_id")
    res = run([
        (v, [
            ("expires_after_issue", check(v, gt, "expires_at", "issued_at", False)),
            ("expires_on_or_after_issue", check(v, gt, "expires_at", "issued_at", True)),
            ("status_redeemed_pairs", check(v, "expect_column_pair_values_to_be_in_set", "status", "redeemed", pairs)),
        ]),
        (t, [("taxonomy_parent_not_self", C.row_check(t, oid.isNull() & pid.isNull(), ~oid.eqNullSafe(pid), {}))]),
    ])
    return _counts(spark, res)


CHECK_NULLS_SQL = """
SELECT 'object_id_not_null' AS check_name, count(*) AS element_count, count(*) FILTER (WHERE object_id IS NULL) AS unexpected_count FROM voucher_replica
UNION ALL SELECT 'status_not_null', count(*), count(*) FILTER (WHERE status IS NULL) FROM voucher_replica
UNION ALL SELECT 'amount_not_null', count(*), count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) FROM voucher_replica
UNION ALL SELECT 'merchant_id_not_null', count(*), count(*) FILTER (WHERE merchant_id IS NULL) FROM voucher_replica
UNION ALL SELECT 'note_is_null', count(*), count(*) FILTER (WHERE note IS NOT NULL) FROM voucher_replica
"""

CHECK_VALUE_SETS_SQL = """
SELECT 'status_in_set' AS check_name, count(*) AS element_count, count(*) FILTER (WHERE status IS NULL) AS missing_count,
       count(*) FILTER (WHERE status NOT IN ('active', 'redeemed', 'expired', 'cancelled', 'pending')) AS unexpected_count
FROM voucher_replica
UNION ALL SELECT 'currency_in_set', count(*), count(*) FILTER (WHERE currency IS NULL),
       count(*) FILTER (WHERE currency NOT IN ('UYU', 'USD', 'ARS', 'BRL')) FROM voucher_replica
UNION ALL SELECT 'currency_not_in_set', count(*), count(*) FILTER (WHERE currency IS NULL),
       count(*) FILTER (WHERE currency IN ('None', '')) FROM voucher_replica
UNION ALL SELECT 'amount_in_text_set', count(*), count(*) FILTER (WHERE amount IS NULL OR isnan(amount)),
       count(*) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)) FROM voucher_replica
"""

CHECK_VALUE_RANGES_SQL = """
SELECT 'amount_between' AS check_name, count(*) FILTER (WHERE NOT isnan(amount) AND NOT (amount BETWEEN 0 AND 20000)) AS unexpected_count FROM voucher_replica
UNION ALL SELECT 'amount_between_strict', count(*) FILTER (WHERE NOT isnan(amount) AND NOT (amount > 0 AND amount <= 20000)) FROM voucher_replica
UNION ALL SELECT 'amount_min_only', count(*) FILTER (WHERE NOT isnan(amount) AND amount < 100) FROM voucher_replica
UNION ALL SELECT 'issued_day_between', count(*) FILTER (WHERE NOT (strftime(issued_at, '%Y-%m-%d') BETWEEN '2024-01-01' AND '2024-12-31')) FROM voucher_replica
UNION ALL SELECT 'expires_day_between', count(*) FILTER (WHERE NOT (strftime(expires_at, '%Y-%m-%d') BETWEEN '2024-01-01' AND '2024-12-31')) FROM voucher_replica
"""

CHECK_LENGTHS_SQL = """
SELECT 'object_id_length_24' AS check_name, count(*) FILTER (WHERE length(object_id) <> 24) AS unexpected_count FROM voucher_replica
UNION ALL SELECT 'code_length_11', count(*) FILTER (WHERE length(code) <> 11) FROM voucher_replica
UNION ALL SELECT 'note_length_0_2000', count(*) FILTER (WHERE NOT (length(note) BETWEEN 0 AND 2000)) FROM voucher_replica
UNION ALL SELECT 'email_length_5_80', count(*) FILTER (WHERE NOT (length(owner_email) BETWEEN 5 AND 80)) FROM voucher_replica
"""

CHECK_REGEX_SQL = r"""
SELECT 'object_id_hex' AS check_name, count(*) FILTER (WHERE NOT regexp_matches(object_id, '^[0-9a-f]{24}$')) AS unexpected_count FROM voucher_replica
UNION ALL SELECT 'code_no_lowercase', count(*) FILTER (WHERE regexp_matches(code, '[a-z]')) FROM voucher_replica
UNION ALL SELECT 'email_known_domain', count(*) FILTER (WHERE NOT (regexp_matches(owner_email, '\.test$') OR regexp_matches(owner_email, '\.invalid$') OR regexp_matches(owner_email, '\.example$'))) FROM voucher_replica
UNION ALL SELECT 'email_all_parts', count(*) FILTER (WHERE NOT (regexp_matches(owner_email, '@') AND regexp_matches(owner_email, '\.'))) FROM voucher_replica
UNION ALL SELECT 'note_no_secret', count(*) FILTER (WHERE regexp_matches(note, 'password') OR regexp_matches(note, 'passwd') OR regexp_matches(note, 'api_key')) FROM voucher_replica
"""

CHECK_UNIQUENESS_SQL = """
SELECT 'object_id_unique' AS check_name, coalesce(sum(n), 0) AS unexpected_count
FROM (SELECT count(*) AS n FROM voucher_replica WHERE object_id IS NOT NULL GROUP BY object_id HAVING count(*) > 1)
UNION ALL SELECT 'taxonomy_id_unique', coalesce(sum(n), 0)
FROM (SELECT count(*) AS n FROM taxonomy_replica WHERE object_id IS NOT NULL GROUP BY object_id HAVING count(*) > 1)
UNION ALL SELECT 'object_id_loaded_at_unique', coalesce(sum(n), 0)
FROM (SELECT count(*) AS n FROM voucher_replica WHERE object_id IS NOT NULL OR loaded_at IS NOT NULL
      GROUP BY object_id, loaded_at HAVING count(*) > 1)
UNION ALL SELECT 'times_distinct_in_row', count(*) FILTER (WHERE issued_at = expires_at OR issued_at = loaded_at OR expires_at = loaded_at)
FROM voucher_replica
"""

CHECK_BASIC_STATS_SQL = """
WITH v AS (SELECT amount AS x FROM voucher_replica WHERE amount IS NOT NULL AND NOT isnan(amount))
SELECT 'amount_min' AS check_name, min(x) AS observed FROM v
UNION ALL SELECT 'amount_max', max(x) FROM v
UNION ALL SELECT 'amount_mean', avg(x) FROM v
UNION ALL SELECT 'amount_sum', coalesce(sum(x), 0) FROM v
UNION ALL SELECT 'amount_stdev', stddev_samp(x) FROM v
"""

CHECK_MEDIAN_QUANTILES_SQL = """
WITH v AS (SELECT amount AS x FROM voucher_replica WHERE amount IS NOT NULL AND NOT isnan(amount)),
n AS (SELECT count(*) AS n FROM v),
r AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS rk FROM v),
q AS (SELECT * FROM (VALUES ('q0.05', 0.05), ('q0.25', 0.25), ('q0.5', 0.5), ('q0.75', 0.75), ('q0.95', 0.95)) t(check_name, q))
SELECT 'median' AS check_name, median(x) AS observed FROM v
UNION ALL SELECT q.check_name, r.x FROM q, n, r WHERE r.rk = CAST(round_even(q.q * (n.n - 1), 0) AS BIGINT)
"""

CHECK_DISTINCT_COUNTS_SQL = """
SELECT 'currency_distinct' AS check_name, CAST(count(DISTINCT currency) AS DOUBLE) AS observed FROM voucher_replica
UNION ALL SELECT 'merchant_unique_share', count(DISTINCT merchant_id) / count(merchant_id) FROM voucher_replica
UNION ALL SELECT 'object_id_unique_share', count(DISTINCT object_id) / count(object_id) FROM voucher_replica
"""

CHECK_MOST_COMMON_SQL = """
WITH s AS (SELECT status AS v, count(*) AS n FROM voucher_replica WHERE status IS NOT NULL GROUP BY ALL),
c AS (SELECT currency AS v, count(*) AS n FROM voucher_replica WHERE currency IS NOT NULL GROUP BY ALL),
m AS (SELECT CAST(merchant_id AS VARCHAR) AS v, count(*) AS n FROM voucher_replica WHERE merchant_id IS NOT NULL GROUP BY ALL)
SELECT 'status_mode' AS check_name, list_sort(list(v)) AS modes FROM s WHERE n = (SELECT max(n) FROM s)
UNION ALL SELECT 'currency_mode', list_sort(list(v)) FROM c WHERE n = (SELECT max(n) FROM c)
UNION ALL SELECT 'merchant_mode', list_sort(list(v)) FROM m WHERE n = (SELECT max(n) FROM m)
"""

CHECK_DISTINCT_SETS_SQL = """
WITH c AS (SELECT DISTINCT currency AS v FROM voucher_replica WHERE currency IS NOT NULL),
s AS (SELECT DISTINCT status AS v FROM voucher_replica WHERE status IS NOT NULL),
ce AS (SELECT * FROM (VALUES ('UYU'), ('USD'), ('ARS'), ('BRL')) t(v)),
se AS (SELECT * FROM (VALUES ('active'), ('redeemed'), ('expired'), ('cancelled'), ('pending')) t(v)),
cx AS (SELECT coalesce(list_sort(list(v)), []) AS extra FROM c WHERE v NOT IN (SELECT v FROM ce)),
cm AS (SELECT coalesce(list_sort(list(v)), []) AS missing FROM ce WHERE v NOT IN (SELECT v FROM c)),
sx AS (SELECT coalesce(list_sort(list(v)), []) AS extra FROM s WHERE v NOT IN (SELECT v FROM se)),
sm AS (SELECT coalesce(list_sort(list(v)), []) AS missing FROM se WHERE v NOT IN (SELECT v FROM s))
SELECT 'currency_in_set' AS check_name, extra, missing, len(extra) = 0 AS success FROM cx, cm
UNION ALL SELECT 'currency_contains_set', extra, missing, len(missing) = 0 FROM cx, cm
UNION ALL SELECT 'currency_equals_set', extra, missing, len(extra) = 0 AND len(missing) = 0 FROM cx, cm
UNION ALL SELECT 'status_equals_set', extra, missing, len(extra) = 0 AND len(missing) = 0 FROM sx, sm
"""

CHECK_KL_DIVERGENCE_SQL = """
WITH cq AS (SELECT * FROM (VALUES ('UYU', 0.55), ('USD', 0.25), ('ARS', 0.12), ('BRL', 0.08)) t(v, q)),
sq AS (SELECT * FROM (VALUES ('active', 0.46), ('redeemed', 0.30), ('expired', 0.15), ('cancelled', 0.05), ('pending', 0.04)) t(v, q)),
cp AS (SELECT currency AS v, count(*) / sum(count(*)) OVER () AS p FROM voucher_replica WHERE currency IS NOT NULL GROUP BY ALL),
sp AS (SELECT status AS v, count(*) / sum(count(*)) OVER () AS p FROM voucher_replica WHERE status IS NOT NULL GROUP BY ALL)
SELECT 'currency_kl' AS check_name,
       CASE WHEN count(*) FILTER (WHERE q IS NULL) > 0 THEN NULL ELSE sum(p * ln(p / q)) END AS observed
FROM cp LEFT JOIN cq USING (v)
UNION ALL SELECT 'status_kl', CASE WHEN count(*) FILTER (WHERE q IS NULL) > 0 THEN NULL ELSE sum(p * ln(p / q)) END
FROM sp LEFT JOIN sq USING (v)
"""

CHECK_COLUMN_PAIRS_SQL = """
SELECT 'expires_after_issue' AS check_name,
       count(*) FILTER (WHERE NOT (expires_at IS NULL AND issued_at IS NULL) AND NOT coalesce(expires_at > issued_at, false)) AS unexpected_count
FROM voucher_replica
UNION ALL SELECT 'expires_on_or_after_issue',
       count(*) FILTER (WHERE NOT (expires_at IS NULL AND issued_at IS NULL) AND NOT coalesce(expires_at >= issued_at, false))
FROM voucher_replica
UNION ALL SELECT 'status_redeemed_pairs',
       count(*) FILTER (WHERE NOT (status IS NULL AND redeemed IS NULL) AND NOT ((status, redeemed) IN
         (('redeemed', true), ('active', false), ('expired', false), ('cancelled', false), ('pending', false))) IS NOT FALSE
         AND NOT coalesce((status = 'redeemed' AND redeemed) OR (status IN ('active', 'expired', 'cancelled', 'pending') AND NOT redeemed), false))
FROM voucher_replica
UNION ALL SELECT 'taxonomy_parent_not_self',
       count(*) FILTER (WHERE NOT (object_id IS NULL AND parent_id IS NULL) AND object_id IS NOT DISTINCT FROM parent_id)
FROM taxonomy_replica
"""

CHECK_Z_SCORES_SQL = """
WITH v AS (SELECT amount AS x FROM voucher_replica WHERE amount IS NOT NULL AND NOT isnan(amount)),
s AS (SELECT avg(x) AS mean, stddev_samp(x) AS sd FROM v)
SELECT 'amount_z_double_4' AS check_name, s.mean AS mean, s.sd AS stddev,
       count(*) FILTER (WHERE s.sd > 0 AND abs((x - s.mean) / s.sd) >= 4) AS unexpected_count FROM v, s GROUP BY ALL
UNION ALL SELECT 'amount_z_upper_3', s.mean, s.sd, count(*) FILTER (WHERE s.sd > 0 AND (x - s.mean) / s.sd >= 3) FROM v, s GROUP BY ALL
"""

CHECK_MONOTONIC_SQL = """
WITH a AS (SELECT issued_at AS v, lag(issued_at) OVER (ORDER BY loaded_at ASC NULLS LAST, issued_at ASC) AS p
           FROM voucher_replica WHERE issued_at IS NOT NULL),
b AS (SELECT x AS v, lag(x) OVER (ORDER BY issued_at ASC NULLS LAST, x DESC) AS p
      FROM (SELECT CASE WHEN isnan(amount) THEN NULL ELSE amount END AS x, issued_at FROM voucher_replica) WHERE x IS NOT NULL),
c AS (SELECT timestamp_checked AS v, lag(timestamp_checked) OVER (ORDER BY object_id ASC NULLS LAST, timestamp_checked ASC) AS p
      FROM diff_log WHERE timestamp_checked IS NOT NULL)
SELECT 'issued_increasing_by_load' AS check_name, count(*) FILTER (WHERE v < p) AS unexpected_count FROM a
UNION ALL SELECT 'amount_decreasing_by_issue', count(*) FILTER (WHERE v > p) FROM b
UNION ALL SELECT 'checked_increasing_by_object', count(*) FILTER (WHERE v < p) FROM c
"""

CHECK_DATE_FORMATS_SQL = r"""
WITH e AS (SELECT * FROM diff_log WHERE column_difference = 'ends_at')
SELECT 'source_value_format' AS check_name, count(value_source) AS element_count,
       count(*) FILTER (WHERE value_source IS NOT NULL AND NOT (regexp_matches(value_source, '^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$')
                        AND try_strptime(value_source, '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS unexpected_count FROM e
UNION ALL SELECT 'target_value_format', count(value_target),
       count(*) FILTER (WHERE value_target IS NOT NULL AND NOT (regexp_matches(value_target, '^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$')
                        AND try_strptime(value_target, '%Y-%m-%d %H:%M:%S') IS NOT NULL)) FROM e
UNION ALL SELECT 'target_value_parseable', count(value_target),
       count(*) FILTER (WHERE value_target IS NOT NULL AND TRY_CAST(value_target AS TIMESTAMP) IS NULL) FROM e
"""
