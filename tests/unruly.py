"""Generate a small synthetic market dataset with many ties, duplicates, conflicting records and missing values."""

from __future__ import annotations

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq

from firmvalue import schemas
from tests.tables import make_arrow_table

NAN = float("nan")
COMPANIES = [f"{number:06}" for number in range(1, 60)] + ["0000100", "123916"]
MONTHS = [
    (2017, 12),
    *((2018, month) for month in range(8, 13)),
    (2019, 1),
    (2020, 1),
    (2020, 2),
    (2025, 1),
]
DAYS = [date(year, month, day) for year, month in MONTHS for day in (1, 9, 28)]
LOCS = ["USA", "USA", "USA", " USA", "DEU", "FRA", "BRA", "usa", "NA", None]
INDUSTRIES = [35200000, 35209999, 35210000, 25401010, 40401010, 99990000, 7, None]


def _random_company(choice) -> dict:
    names = [f"FIRM {choice(range(150))}"] * 12
    names += [
        f"Firm {choice(range(9))}",
        "É" * 30 + choice("AB"),
        ' "Q", \\\n',
        "",
        None,
    ]
    return {"conm": choice(names), "loc": choice(LOCS), "gsubind": choice(INDUSTRIES)}


def _random_quote(choice, feed: schemas.Feed) -> dict:
    def sample_value(*typical_values):
        return choice(
            list(typical_values) * (120 // len(typical_values))
            + [None, NAN, 0.0, -1.0, 0.01, 0.009]
        )

    values = {
        "prcc": sample_value(8.0, 9.0, 12.0, 32.0),
        "ajex": sample_value(1.0, 2.0),
        "trf": sample_value(1.0, 1.25),
    }
    values |= {
        "csho": sample_value(2e6, 5e6, 2e7),
        "curcd": choice(["USD", "EUR"] * 60 + ["EUR ", "OLD", "ZZZ", "NA", None]),
    }
    flags = {
        name: choice([required_value] * 30 + [None])
        for name, required_value in feed.required_flags.items()
    }
    key = {
        "gvkey": choice(COMPANIES),
        "iid": choice(["01"] * 6 + ["100W", "10W"]),
        "datadate": choice(DAYS),
    }
    return (
        key
        | flags
        | {"trt1m": sample_value(0.0, 12.0)}
        | {feed.column_for[name]: values[name] for name in values}
    )


def _generate_tables(rng: random.Random) -> dict[str, list]:
    choice = rng.choice
    valid_rates = [
        (day, code, choice([1.0, 2.0]), "01")
        for day in DAYS
        for code in ("USD", "EUR", choice(["USD", "EUR"]))
    ]
    revisions = [
        {
            "rev_id": rev_id,
            "revised_at": datetime(2025, choice([4, 6]), 1),
            "op": choice("UUD"),
        }
        | _random_quote(choice, schemas.NORTH_AMERICA)
        for rev_id in range(600)
    ]
    published = [
        {
            "gvkey": gvkey,
            "year": year,
            "xval": choice([-2.0, -1.0, 0.0, 1.0, 2.0]),
            "ler": choice([-0.5, 0.0, 0.25]),
        }
        | {"mcbeg": 1.0, "mcend": choice([0.0, 1.0, 4.0]), "nmo": choice([1, 12])}
        | _random_company(choice)
        for gvkey in COMPANIES
        for year in rng.sample(
            [1998, 2001, 2002, 2011, 2012, 2018, 2019, 2021], choice(range(8))
        )
    ]
    requests = [
        (
            request_id,
            choice([1990, 2011]),
            choice([2012, 2030]),
            choice(["All", "States"]),
            choice(["All", "All", "Real Estate"]),
        )
        + (
            choice(["Companies", "Countries", "Sectors"]),
            choice([0, 1, 2, 5, 100]),
            choice(["", "", "é|1$", "."]),
        )
        for request_id in range(40)
    ]
    return {
        **{
            feed.quote_table: [_random_quote(choice, feed) for _ in range(1500)]
            for feed in schemas.FEEDS
        },
        **{
            feed.master_table: [
                {"gvkey": gvkey} | _random_company(choice)
                for gvkey in rng.sample(COMPANIES, 52)
            ]
            for feed in schemas.FEEDS
        },
        "fx_rates": valid_rates
        + [(day, "OLD", choice([None, NAN, 0.0, 4.0, 16.0]), None) for day in DAYS],
        "quote_revisions": revisions + revisions[:50],
        "download_lines": [],
        "published_years": published,
        "sectors": [
            (3520, "Pharma"),
            (3520, "pharma"),
            (3521, None),
            (2540, "Print"),
            (9999, "Last"),
            (1, "Unused"),
        ],
        "countries": [
            ("USA", "States"),
            ("USA", None),
            ("DEU", "All"),
            ("FRA", None),
            ("XXX", "Unused"),
        ],
        "board_requests": requests,
    }


def write_dirty_market_data(output_dir: Path, seed: int) -> None:
    """Generate all input tables and write them to ``output_dir`` as Parquet files."""
    for name, rows in _generate_tables(random.Random(seed)).items():
        pq.write_table(
            make_arrow_table(schemas.TABLES[name], rows), output_dir / f"{name}.parquet"
        )
