"""Audits of keys, company masters and lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmvalue import schemas
from firmvalue.functions.numbers import industry_group
from firmvalue.operators.tables import union_all, semi_join
from firmvalue.parallel import run_concurrently
from firmvalue.plans.staging import check_masters
from firmvalue.sources.catalog import Source

TABLE_KEYS = {
    "na_companies": ("gvkey",),
    "global_companies": ("gvkey",),
    "monthly_quotes": schemas.QUOTE_KEY,
    "daily_quotes": schemas.QUOTE_KEY,
    "fx_rates": ("tocurd", "datadate"),
    "sectors": ("gics4d",),
    "countries": ("loc",),
}
_MISMATCH_FLAGS = {
    "conm": "name_differs",
    "gsubind": "industry_differs",
    "loc": "loc_differs",
}


def find_duplicate_keys(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Return ``key_text``, ``n_rows`` and ``n_versions`` (1 for harmless exact duplicates) for each duplicate key.

    Rows are first counted by key hash only. Those with a duplicate hash are then compared on actual keys and values.
    """
    hashed = df.withColumn("key_hash", F.xxhash64(*key))
    duplicate_hashes = (
        hashed.groupBy("key_hash").count().filter("count > 1").select("key_hash")
    )
    versions = semi_join(hashed, duplicate_hashes).groupBy(*df.columns).count()
    key_counts = versions.groupBy(*key).agg(
        F.expr("sum(count) AS n_rows"), F.expr("count(*) AS n_versions")
    )
    return key_counts.filter("n_rows > 1").select(
        F.concat_ws("|", *key).alias("key_text"), "n_rows", "n_versions"
    )


def audit_duplicate_keys(source: Source, strict: bool = False) -> DataFrame:
    """Run :func:`find_duplicate_keys` on every input table. If ``strict``, fail on duplicates in a company master."""
    if strict:
        check_masters(source)

    def audit_table(name: str) -> DataFrame:
        return find_duplicate_keys(source.table(name), TABLE_KEYS[name]).select(
            F.lit(name).alias("source"), "*"
        )

    return union_all(run_concurrently(source.spark, audit_table, TABLE_KEYS))


def reconcile_masters(na_master: DataFrame, global_master: DataFrame) -> DataFrame:
    """Merge the masters into one record per company, preferring the North American one, and flag mismatches."""
    na_records = na_master.select("gvkey", F.struct(*_MISMATCH_FLAGS).alias("na"))
    global_records = global_master.select(
        "gvkey", F.struct(*_MISMATCH_FLAGS).alias("world")
    )
    return na_records.join(global_records, "gvkey", "full").selectExpr(
        "gvkey",
        "CASE WHEN world IS NULL THEN 'na_only' WHEN na IS NULL THEN 'global_only'"
        " WHEN na = world THEN 'same' ELSE 'differs' END AS status",
        *(f"coalesce(na, world).{name} AS {name}" for name in _MISMATCH_FLAGS),
        *(
            f"IF(na IS NULL OR world IS NULL, NULL, na.{name} IS DISTINCT FROM world.{name}) AS {flag}"
            for name, flag in _MISMATCH_FLAGS.items()
        ),
    )


def _find_lookup_problems(
    name: str, lookup_codes: DataFrame, company_years: DataFrame, code: Column
) -> DataFrame:
    entries = lookup_codes.toDF("code").selectExpr(
        "code", "true AS is_entry", "0D AS xval"
    )
    references = company_years.select(
        code.alias("code"), F.lit(False).alias("is_entry"), "xval"
    )
    combined = entries.unionByName(references).filter("code IS NOT NULL")
    code_stats = combined.groupBy("code").agg(
        F.expr("count_if(is_entry) AS n_entries"),
        F.expr("count_if(NOT is_entry) AS n_rows"),
        F.expr("sum(xval) AS xval"),
    )
    problem = "CASE WHEN n_entries = 0 THEN 'missing' WHEN n_entries > 1 THEN 'repeated' ELSE 'unused' END AS problem"
    return code_stats.filter("n_entries != 1 OR n_rows = 0").selectExpr(
        f"'{name}' AS lookup",
        "CAST(code AS STRING) AS code",
        problem,
        "n_entries",
        "n_rows",
        "xval",
    )


def lookup_coverage(
    company_years: DataFrame, sectors: DataFrame, countries: DataFrame
) -> DataFrame:
    """Find missing, duplicate and unused lookup codes, with the company-year count and excess value affected."""
    return _find_lookup_problems(
        "sectors", sectors.select("gics4d"), company_years, industry_group()
    ).unionByName(
        _find_lookup_problems(
            "countries", countries.select("loc"), company_years, F.col("loc")
        )
    )
