"""Explicit schemas for all input and stored tables, and the definitions of the two quote feeds.

Schemas are never inferred: inference would turn the company ID ``001004`` into the number 1004.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

Schema = Mapping[str, str]

QUOTE_KEY = ("gvkey", "iid", "datadate")
COMPANY_LABELS = ("conm", "loc", "gsubind")
# Numeric surrogate key for one of a company's label sets.
LABEL_ID = "label_id"


def _parse_schema(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


MONTHLY_QUOTES = _parse_schema(
    "gvkey string, iid string, datadate date, ajexm double, curcdm string, prccm double, trfm double,"
    "trt1m double, cshom double, exchg int, fic string, primiss string, tpci string"
)
DAILY_QUOTES = _parse_schema(
    "gvkey string, iid string, datadate date, ajexdi double, curcdd string, prccd double, trfd double,"
    "cshoc double, exchg int, fic string, monthend int, tpci string, qunit double"
)
COMPANY_MASTER = _parse_schema(
    "gvkey string, conm string, gsubind int, loc string, stko int"
)
FX_RATES = _parse_schema("datadate date, tocurd string, exratd double, exrattpd string")
QUOTE_REVISIONS = (
    _parse_schema("rev_id bigint, revised_at timestamp_ntz, op string") | MONTHLY_QUOTES
)
DOWNLOAD_LINES = _parse_schema(
    "file_id bigint, line_no bigint, feed string, line string"
)
COMPANY_YEARS = _parse_schema(
    "gvkey string, year int, conm string, loc string, gsubind int,"
    "xval double, ler double, mcbeg double, mcend double, nmo bigint"
)
SECTOR_LOOKUP = _parse_schema("gics4d int, sector string")
COUNTRY_LOOKUP = _parse_schema("loc string, country string")
BOARD_REQUESTS = _parse_schema(
    "request_id bigint, year_from int, year_to int, country string, sector string,"
    "board string, max_rows int, search_text string"
)

TABLES: Mapping[str, Schema] = {
    "monthly_quotes": MONTHLY_QUOTES,
    "daily_quotes": DAILY_QUOTES,
    "na_companies": COMPANY_MASTER,
    "global_companies": COMPANY_MASTER,
    "fx_rates": FX_RATES,
    "quote_revisions": QUOTE_REVISIONS,
    "download_lines": DOWNLOAD_LINES,
    "published_years": COMPANY_YEARS,
    "sectors": SECTOR_LOOKUP,
    "countries": COUNTRY_LOOKUP,
    "board_requests": BOARD_REQUESTS,
}


@dataclass(frozen=True)
class Feed:
    """Definition of a quote feed: its source tables, column name mapping and staging filters."""

    name: str
    quote_table: str
    master_table: str
    column_for: Mapping[str, str]
    required_flags: Mapping[str, str | int]
    requires_shares: bool

    @property
    def extracted(self) -> dict[str, str]:
        """The extract schema: all quote columns except the filter flags."""
        return {
            name: dtype
            for name, dtype in TABLES[self.quote_table].items()
            if name not in self.required_flags
        }

    @property
    def staged(self) -> dict[str, str]:
        """The staging schema: the extracted columns followed by the company master columns."""
        return self.extracted | COMPANY_MASTER


# Monthly quotes for primary ordinary issues.
NORTH_AMERICA = Feed(
    name="na",
    quote_table="monthly_quotes",
    master_table="na_companies",
    column_for={
        "ajex": "ajexm",
        "curcd": "curcdm",
        "prcc": "prccm",
        "trf": "trfm",
        "csho": "cshom",
    },
    required_flags={"primiss": "P", "tpci": "0"},
    requires_shares=True,
)
# Month-end, per-share quotes for ordinary issues; per-lot quotes have unreliable adjustment factors.
GLOBAL = Feed(
    name="global",
    quote_table="daily_quotes",
    master_table="global_companies",
    column_for={
        "ajex": "ajexdi",
        "curcd": "curcdd",
        "prcc": "prccd",
        "trf": "trfd",
        "csho": "cshoc",
    },
    required_flags={"monthend": 1, "tpci": "0", "qunit": 1},
    requires_shares=False,
)
FEEDS = (NORTH_AMERICA, GLOBAL)

FX_DATASET = "fx"
STAGED: Mapping[str, Schema] = {
    **{feed.name: feed.staged for feed in FEEDS},
    FX_DATASET: FX_RATES,
}
