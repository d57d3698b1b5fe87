"""Small source tables that cover known edge cases.

All names, values and deliberately malformed CSV and JSON strings are synthetic test data.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from furrow.sources.schemas import INDICATORS, get_declared_columns

Tables = dict[str, list[dict]]

# FIPS code, abbreviation, name, and the origin and width of the state's square grid of counties.
# The last state is centred on the equator, where its projection is undefined.
STATES = [
    ("01", "NA", "Northmark", (-100.0, 40.0), 6),
    ("02", "EO", "Éastwold", (-80.0, -30.0), 4),
    ("03", "EQ", "Equatoria", (10.0, -0.25), 2),
]
COMMODITIES = ["FEED", "Feed", "MILK", "A/B=C: 100%", "CRÈME 🥛", "007"]
DATATYPES = ["CLDD", "HTDD", "PRCP", "TAVG", "TMAX", "TMIN"]
YEARS = range(2010, 2019)

EDGE_CASE_VALUES = [
    "(D)",
    "  (Z) ",
    "(d)",
    "(NA)",
    "7D",
    "1e3",
    "NaN",
    "",
    "  ",
    None,
    "0",
    "(0)",
    "-0",
    "5.",
    ".5",
    ".",
    "$ 1,2 3%",
    "(1,500)",
    "(-5)",
    "+7",
    "--7",
    "1.2.3",
    "12\n",
    "\t12",
    "١٢",
    "9,000,000,000,000",
]
EDGE_CASE_ITEMS = [
    None,
    "",
    " ",
    "-",
    " - - ",
    "MEASURED IN",
    "X - MEASURED INCHES",
    "X -- A, MEASURED IN $-",
    "X - A, MEASURED IN $, ,",
    "X - A, MEASURED IN $ ,, -- ",
    "X - MEASURED IN $ / FARM",
    "X - MEASURED IN 500-LB BALES",
    "x - measured in $",
    "X - MEASURED IN Dollar",
    "X - MEASURED IN m²",
    "X - MEASURED IN 007",
    "X - MEASURED IN bu",
    "X - MEASURED IN BU",
    'X "Y"\\ - MEASURED IN a=b:c',
    "X - MEASURED IN " + "W" * 400,
    "X\nY - MEASURED IN $\n",
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "  ",
    "\n",
    "{}",
    "[]",
    "null",
    "7",
    '"text"',
    "<html></html>",
    '{"results":[]}',
    '{"results":null}',
    '{"results":{"a":1}}',
    '{"results":"x"}',
    '{"Results":[{}]}',
    '{"results":[{}]',
    '{"results":[{}]} x',
    '{"results":[{}]}}',
    "{'results':[{}]}",
    '[{"results":[{}]}]',
    ' {"results":[{}]}\n',
    '{"results":[null,1,"a",[2],{"value":3}]}',
    '{"results":[{"date":"2012","datatype":"PRCP","value":"12"},{"date":"12-1","value":true}]}',
]
EDGE_CASE_FILES = [
    None,
    "",
    "\ufeff",
    "\n",
    "Year,State",
    'Year,"Sta',
    '"Year,State\n2012,A',
    "\n2012\n",
    "State,County\nNorthmark,Alba\n",
    '\ufeff YEAR ,year,2nd,,Révision 🥛,a,a,a2,"CV (%)"\r\n2012,x,1,-2,1.5,,"",7," 3 "\r\n',
    'Year,Value\n\n \n2012\n2012,1,2\n2O17,1\n20120,1\n,"1,5"\n" 2017 ","a""b"\r',
    'Year,Value\n2012,a"b\n2012, "1"\n2012,"1" \n2012,"1\n2012,"' + 'x"",' * 5000 + '"',
]

_START_TIME = datetime(2020, 3, 1, tzinfo=UTC)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def _random_timestamp(rng: random.Random) -> datetime:
    return _START_TIME + timedelta(minutes=25 * rng.randrange(12))


def _assign_ids(rows: list[dict], name: str) -> list[dict]:
    return [row | {name: 2**33 + 3 * index} for index, row in enumerate(rows)]


def _make_counties(rng: random.Random) -> list[dict]:
    names = [
        "".join(parts).title() for parts in product(*[["al", "ba", "cé", "do"]] * 3)
    ]
    counties = [
        {
            "fips": int(state_fips) * 10**10 + 2 * index + 1,
            "county_name": names[index],
            "state_name": state_name,
            "state_code": state_code,
            "state_fips": state_fips,
            "cnty_fips": f"{2 * index + 1:03d}",
            "sqmi": rng.uniform(100, 900),
            "centroid_x": west + index % width / 4,
            "centroid_y": south + index // width / 4,
        }
        for state_fips, state_code, state_name, (west, south), width in STATES
        for index in range(width**2)
    ]
    edge_cases = [
        {"county_name": None},
        {"county_name": " ", "cnty_fips": "0x3"},
        {"county_name": counties[30]["county_name"].upper() + " "},
        {
            "county_name": "Saint Bartholomew of the Long Eastern Marshes",
            "cnty_fips": " 7",
        },
        {"sqmi": 0.0, "cnty_fips": "9" * 19},
        {"sqmi": math.nan, "centroid_x": math.inf},
    ]
    for county, overrides in zip(counties[24:], edge_cases):
        county["corner"] = county["centroid_x"]
        county.update(overrides)
    return counties


def _make_census(rng: random.Random, counties: list[dict]) -> list[dict]:
    def make_row(
        county: dict, year: int | None, commodity: str | None, **overrides
    ) -> dict:
        item = f"{commodity}{rng.choice(['', '', ', OTHER'])} - SALES, MEASURED IN $"
        return {
            "program_name": "CENSUS",
            "census_year": year,
            "geo_level": rng.choice(["COUNTY"] * 9 + ["ZIP CODE"]),
            "state_name": county["state_name"].upper(),
            "county_name": county["county_name"]
            and f" {county['county_name'].upper()}",
            "ag_district": rng.choice(["EAST", "WEST ", "Missing", "", None]),
            "zip_code": rng.choice([None, None, " ", "001"]),
            "commodity": commodity,
            "data_item": item,
            "domain_name": "TOTAL",
            "value_text": f"{int(rng.lognormvariate(9, 1.2)):,}",
            "cv_text": rng.choice([" 1.5", "", None, "(H)"]),
            "loaded_at": _random_timestamp(rng),
        } | overrides

    keys = list(product(counties, [2007, 2012, 2017], COMMODITIES))
    rows = [make_row(*key) for key in keys + rng.choices(keys, k=400) + [keys[6]] * 500]
    rows += [
        make_row(*rng.choice(keys), value_text=value) for value in EDGE_CASE_VALUES * 4
    ]
    rows += [
        make_row(counties[3], 2017, "MILK", data_item=item) for item in EDGE_CASE_ITEMS
    ]
    rows += [
        make_row(counties[4], y, name)
        for y in (2012, 2017, None)
        for name in (None, " ", "MILK ")
    ]
    for name in (
        "ALALA",
        "alalalxx",
        "ALALALXXX",
        "A",
        "ÁLBÁBA",
        counties[27]["county_name"][1:-1],
    ):
        rows.append(make_row(counties[0], 2012, "FEED", county_name=name))
    for year in (2012, 2017):
        rows += [
            make_row(c, year, "STEADY", value_text=str(year - 2000)) for c in counties
        ]
        rows += [make_row(county, year, "RARE") for county in counties[:3]]
        rows.append(make_row(counties[0], year, "UNREAD", value_text="(NA)"))
        rows.append(make_row(counties[1], year, f"ONLY {year}"))
    rng.shuffle(rows)
    return _assign_ids(rows, "line_no")


def _make_census_files(rng: random.Random, census: list[dict]) -> list[dict]:
    fields = ["census_year", "state_name", "county_name", "zip_code", "data_item"]
    csv_texts = list(EDGE_CASE_FILES)
    for _ in range(8):
        records = [
            [row[name] or "" for name in fields] for row in rng.sample(census[:40], 15)
        ]
        lines = [
            '"' + '","'.join(map(str, [*r, rng.choice(["", "(D)", 5, 6])])) + '"'
            for r in records
        ]
        csv_texts.append(
            "\n".join(
                ["Year,State,County,Zip Code,Data Item,Value", *lines, "2022,A,B,,C,1"]
            )
        )
    files = [
        {
            "file_name": f"part{rng.randrange(12)}.csv",
            "received_at": _random_timestamp(rng),
            "csv_text": text,
        }
        for text in csv_texts
    ]
    return _assign_ids(files, "file_id")


def _make_indicator(rng: random.Random, counties: list[dict], name: str) -> list[dict]:
    def make_row(
        fips: int | None, state_code: str | None, area_name: str | None
    ) -> dict:
        if name == "population":
            values = [f"{rng.randint(9_000, 11_000):,}" for _ in range(80)] + [
                "(X)",
                "0",
                " ",
                None,
            ]
        else:
            values = [rng.randint(20, 100) / 10 for _ in range(80)] + [
                math.nan,
                0.0,
                None,
            ]
        yearly_values = {
            INDICATORS[name].column(year): rng.choice(values) for year in YEARS
        }
        return {
            "fips": fips,
            "state_code": state_code,
            "area_name": area_name,
        } | yearly_values

    state_suffix = ", {}" if name == "unemployment" else ""
    rows = [
        make_row(0, "ZZ", "Nation"),
        make_row(None, None, 'A note,\nwith "quotes" and a \\'),
    ]
    rows += [
        make_row(None, state_code, f" {state_name.upper()}")
        for _, state_code, state_name, *_ in STATES[:2]
    ]
    for county in counties[:9] + counties[10:] + counties[:2]:
        area_name = f"{county['county_name']} County{state_suffix.format(county['state_code'])} "
        rows.append(make_row(county["fips"], county["state_code"], area_name))
    rows += [
        make_row(5, "EQ", area_name)
        for area_name in ("Equatoria", None, " County", "A County County, eq")
    ]
    return _assign_ids(rows, "line_no")


def _make_weather_responses(rng: random.Random, counties: list[dict]) -> list[dict]:
    def make_payload(years: list[int]) -> str:
        records = [
            {
                "date": f"{y}-01-01",
                "datatype": datatype,
                "station": s,
                "value": rng.randint(60, 99) / 8,
            }
            for y, datatype, s in product(years, [*DATATYPES, "SNOW", "prcp"], "AB")
            if rng.random() < 0.8
        ]
        return json.dumps({"metadata": {}, "results": records})

    fips_with_data = [
        c["fips"] for c in counties[:52] if c not in counties[:3] + counties[6:9]
    ] + [99]
    payloads = [
        (fips, make_payload([2012, 2014, 2017]))
        for fips in fips_with_data + fips_with_data[:5]
    ]
    payloads += [
        (fips_with_data[5], make_payload([2017])),
        (fips_with_data[6], make_payload([2014])),
    ]
    payloads += [
        (counties[index % 18]["fips"], text)
        for index, text in enumerate(EDGE_CASE_PAYLOADS)
    ]
    responses = [
        {
            "fips": fips,
            "fetched_at": _random_timestamp(rng),
            "http_status": 200,
            "payload": text,
        }
        for fips, text in payloads
    ]
    responses = _assign_ids(responses, "response_id")
    return responses + responses[::7]


def _make_station_readings(rng: random.Random, counties: list[dict]) -> list[dict]:
    dates = [f"{year}-01-01" for year in YEARS] + [
        "2012",
        "01/01/2012",
        "20120-1",
        " 2012",
        "",
        None,
    ]
    readings = [
        {
            "station": f"S{county['fips']}{rng.choice('AB')}",
            "fips": rng.choice([county["fips"]] * 12 + [None, 99]),
            "obs_date": rng.choice(dates),
            "datatype": rng.choice([*DATATYPES, "prcp", None]),
            "reading": rng.choice(
                [rng.randint(-9, 99) / 4] * 12 + [None, math.nan, -math.inf]
            ),
            "sent_at": _random_timestamp(rng),
        }
        for index, county in enumerate(counties[:-5])
        for _ in range(6 if index % 3 else 200)
    ]
    return readings + readings[::9]


def _make_county_vertices(counties: list[dict]) -> list[dict]:
    rings = {}
    for index, county in enumerate(counties[1:]):
        x = county.get("corner", county["centroid_x"])
        y = county["centroid_y"]
        ring = [(x, y), (x + 0.25, y), (x + 0.25, y + 0.25), (x, y + 0.25)]
        ring = [ring, ring[::-1], ring + ring[:1], [*ring[:2], (None, y), *ring[1:]]][
            index % 4
        ]
        rings[county["fips"], county["state_fips"], 1] = ring
        if county["state_fips"] == "01":
            rings[county["fips"], "01", 2] = [(-101.0, 39.0)]
    rings[counties[1]["fips"], "01", 3] = [
        (-102.0, 41.0),
        (-102.5, 41.0),
        (-102.0, 41.5),
    ]
    rings[98, "02", 1] = [(math.nan, 1.0), (None, None)]
    angles = [2 * math.pi * step / 700 for step in range(700)]
    rings[99, "02", 1] = [
        (-70 + math.cos(t) * (2 + math.sin(3 * t)), -31 + math.sin(t)) for t in angles
    ]
    columns = ["fips", "state_fips", "segment_no", "vertex_no", "lon", "lat"]
    return [
        dict(zip(columns, [*segment, 37 * vertex_index - 50, *point]))
        for segment, ring in rings.items()
        for vertex_index, point in enumerate(ring)
    ]


def make_edge_case_tables(seed: int = 1) -> Tables:
    """Generate rows for all nine source tables."""
    rng = random.Random(seed)
    counties = _make_counties(rng)
    census = _make_census(rng, counties)
    return {
        "census_raw": census,
        "census_files": _make_census_files(rng, census),
        "counties": counties,
        "state_codes": [
            dict(zip(["state_fips", "state_code", "state_name"], s)) for s in STATES
        ],
        "population_wide": _make_indicator(rng, counties, "population"),
        "unemployment_wide": _make_indicator(rng, counties, "unemployment"),
        "weather_responses": _make_weather_responses(rng, counties),
        "station_readings": _make_station_readings(rng, counties),
        "county_vertices": _make_county_vertices(counties),
    }


def write_table(name: str, rows: list[dict], path: Path) -> None:
    """Write rows to a single Parquet file using the named source table's schema."""
    columns = get_declared_columns(name, YEARS)
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(tables: Tables, folder: Path) -> str:
    """Write the source tables to a folder and return its path."""
    for name, rows in tables.items():
        write_table(name, rows, folder / f"{name}.parquet")
    return str(folder)
