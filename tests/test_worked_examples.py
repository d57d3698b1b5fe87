"""Small test cases with expected results computed by hand or with Python's JSON parser."""

import json

import pytest

from furrow import jobs
from furrow.operators.graph import morans_i
from furrow.plans.facts import reports
from furrow.sources.payloads import parse_payloads
from tests.awkward import write_tables
from tests.comparison import rows

STATE = {"state_fips": "01", "state_code": "AV", "state_name": "Avermoor"}


def is_valid_payload(payload: str) -> bool:
    try:
        body = json.loads(payload)
    except ValueError:
        return False
    results = body.get("results") if isinstance(body, dict) else None
    return isinstance(results, list) and len(results) > 0


def test_payload_must_be_single_json_object(frame):
    valid_json = '{"metadata":{"a":[1]},"results":[{"value":1.5},{"value":"x"}]}'
    suffixes = [
        " \n",
        ",",
        "]",
        "}",
        "]}",
        " junk",
        valid_json,
        f",{valid_json}",
        ',"metadata":{"a":1}',
        ",null",
        ',"_whole":true} junk',
        ',{"_seal":"x"}]} junk',
        ',{"a":[1',
        '],"_body":[' + valid_json,
    ]
    payloads = [valid_json[:n] for n in range(1, len(valid_json) + 1)] + [
        valid_json[n:] for n in range(1, 30)
    ]
    payloads += [valid_json + suffix for suffix in suffixes] + [
        f"[{valid_json}]",
        "null",
        "7",
        '{"results":[1,{}]}',
    ]
    parsed_df = parse_payloads(
        frame("payload string", zip(payloads)), "payload", "value double"
    )
    failures = dict(parsed_df.select("payload", "failure").collect())
    assert failures == {
        payload: None if is_valid_payload(payload) else "malformed"
        for payload in payloads
    }


def test_first_word_audit_reports_only_mismatched_and_unmatched_rows(spark, tmp_path):
    county_names = {1: "Darwin", 2: "Elk", 3: "Long", 4: "Long Creek", 5: "Red Lake"}
    area_names = [
        "Avermoor",
        "Darwin Parish",
        "ELK COUNTY",
        *(f"{county_names[n]} County" for n in (3, 4, 5)),
    ]
    tables = {
        "state_codes": [STATE],
        "counties": [
            STATE | {"fips": fips, "county_name": name}
            for fips, name in county_names.items()
        ],
        "population_wide": [
            {
                "line_no": index,
                "fips": index,
                "state_code": "AV",
                "area_name": area_name,
            }
            for index, area_name in enumerate(area_names)
        ],
        "unemployment_wide": [],
    }
    audit_df = jobs.first_word_match_audit(spark, write_tables(tables, tmp_path))
    assert rows(audit_df["county_name", "matched_fips", "outcome"]) == [
        ("Long Creek", 3, "misplaced"),
        ("Red Lake", None, "lost"),
    ]


def test_commodity_change_is_decomposed_into_four_components(spark, frame, monkeypatch):
    facts_df = frame(
        "fips long, data_item string, census_year int, amount double",
        [
            (1, "sales", 2012, 100.0),
            (1, "sales", 2017, 150.0),
            (2, "sales", 2012, 60.0),
            (2, "costs", 2017, 30.0),
            (3, "sales", 2012, 40.0),
            (4, "sales", 2017, 80.0),
        ],
    ).selectExpr("*", "'HAY' AS commodity")
    monkeypatch.setattr(reports, "load_facts", lambda *_: facts_df)
    breakdown_df = jobs.commodity_change_breakdown(spark, "unused")
    assert rows(breakdown_df["movement", "percent_change", "contribution"]) == [
        ("entered", None, 40),
        ("left", None, -20),
        ("other_item", -50, -15),
        ("same_item", 50, 25),
    ]


def test_morans_i_for_linear_and_alternating_values(frame):
    # For values 1 to 4 on a four-node path graph, I = 4 / 6 * (2 * 1.25) / 5, with mean -1/3 and variance 4/27.
    values = [("slope", n, n + 1.0) for n in range(4)] + [
        ("stripes", n, n % 2.0) for n in range(4)
    ]
    edges_df = frame("a int, b int", [(0, 1), (1, 0), (1, 2), (2, 1), (2, 3), (3, 2)])
    result_df = morans_i(
        frame("g string, a int, x double", values), edges_df, "a", "b", "x", ["g"]
    )
    assert [row[1:] for row in rows(result_df)] == [
        pytest.approx((4, 3, 1 / 3, 3**0.5)),
        pytest.approx((4, 3, -1, -(3**0.5))),
    ]


def test_feed_agreement_compares_only_counties_with_means_in_both_sources(
    spark, tmp_path
):
    def make_response(fips: int, value: float) -> dict:
        record = {"date": "2012-01-01T00:00:00", "datatype": "PRCP", "value": value}
        return {
            "response_id": fips,
            "fips": fips,
            "payload": json.dumps({"results": [record]}),
        }

    base_reading = {"station": "s", "obs_date": "2012-06-01", "datatype": "PRCP"}
    tables = {
        "counties": [STATE | {"fips": fips} for fips in range(1, 5)],
        "weather_responses": [make_response(1, 10), make_response(2, 20)],
        "station_readings": [
            base_reading | {"fips": fips, "reading": value}
            for fips, value in ((1, 11), (2, 27), (3, 5))
        ],
    }
    agreement_df = jobs.weather_feed_agreement(spark, write_tables(tables, tmp_path))
    (prcp_stats,) = agreement_df.filter(
        "census_year = 2012 AND upper(datatype) = 'PRCP'"
    ).collect()
    assert (prcp_stats.shared, prcp_stats.bias, prcp_stats.rmse, prcp_stats.spread) == (
        2,
        4,
        5,
        5,
    )
    assert (prcp_stats.gaps, prcp_stats.fillable) == (2, 1)
