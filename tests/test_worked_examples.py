"""Test reports and checks against hand-calculated results for a small synthetic city.

          c: FIG (2)                    Closures in 2023
    +-----------------+                 1  OAK between the PALM streets (a), 1 to 3 March
    | d: PALM (10)    | e: PALM (11)    2  all of OAK (a and b), four hours on 3 March
    |                 |                 3  same as 1, on 10 March; not ingested until 2024
    +-----------------+-----------      4  all of FIG (c), on 5 April
          a: OAK (1)    b: OAK (1)      5  a misspelt OAK with an unknown id, on 6 April

Segment z is far to the east. Daily compensation is 2,000 for the bakery and 10,000 for the depot
(both on a), 500 for the kiosk (on b), and 1,000 for the town hall (on c), which is never paid.
"""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime

import pytest

from curbledger.discovery import discover_queries
from curbledger.gold.audits import NO_ELIGIBLE_BUSINESS as NOBODY
from curbledger.gold.audits import STREET_NOT_FOUND, UNMAPPED_STREET
from tests.rows import (
    FIG,
    MUNICIPAL_MARKER,
    OAK,
    PALM,
    business,
    closure,
    segment,
    write_city,
)

CYPRESS = "ברוש"
OLIVE = "זית"
MISSPELT_OAK = "אלונ"
LATE_LOAD_TIME = datetime(2024, 2, 1)


def march_date(day: int) -> date:
    return date(2023, 3, day)


def street(
    name: str, street_id: int, cross_street_ids: tuple = (0, 0), length: int = 100
) -> dict:
    fields = ("t_shem_rechov", "k_rechov", "ms_merechov", "ms_lerechov", "shape_length")
    return dict(zip(fields, (name, street_id, *cross_street_ids, length)))


SEGMENTS = [
    segment(
        "a", [(0, 0), (100, 0)], left_from=1, left_to=9, **street(OAK, 1, (10, 11))
    ),
    segment(
        "b", [(100, 0), (200, 0)], left_from=9, left_to=19, **street(OAK, 1, (11, 12))
    ),
    segment("c", [(0, 300), (100, 300)], **street(FIG, 2, (10, 11))),
    segment("d", [(0, 0), (0, 300)], **street(PALM, 10, (1, 2), 300)),
    segment("e", [(100, 0), (100, 300)], **street(PALM, 11, (1, 2), 300)),
    segment("z", [(5000, 0), (5100, 0)], **street(CYPRESS, 3)),
    segment("nameless", [(7, 7)], t_shem_rechov=None, geometry_json="{}"),
]
HOUSE_3_ATTRIBUTES = {"ms_bayit": "3", "ms_mezahe_machzik_rashi": 7}
BAKERY_ATTRIBUTES = {"shimush": "food", **HOUSE_3_ATTRIBUTES}
BUSINESSES = [
    business(
        "bakery", shetach=10, date_import="01/01/2022 00:00:00", **BAKERY_ATTRIBUTES
    ),
    business(
        "bakery",
        loaded=LATE_LOAD_TIME,
        shetach=20,
        date_import="03/03/2023 00:00:00",
        **BAKERY_ATTRIBUTES,
    ),
    business("depot", (65, 30), shetach=150, shimush=None, **HOUSE_3_ATTRIBUTES),
    business(
        "kiosk", (140, 20), shetach=5, shimush="food", shem_machzik_rashi="Citi of Y"
    ),
    business(
        "hall",
        (50, 290),
        k_rechov=2,
        shem_rechov=FIG,
        shetach=10,
        shimush="office",
        shem_machzik_rashi=f"{MUNICIPAL_MARKER} Y",
        ms_mezahe_machzik_rashi=9,
    ),
    business("far", (5050, 700), k_rechov=3, shem_rechov=CYPRESS),
    business("lost", (5050, 5), k_rechov=8, shem_rechov=OLIVE),
]
PALM_CROSS_STREETS = {"me_k_rechov": "10", "ad_k_rechov": "11"}
CLOSURES = [
    closure(1, "01/03/2023 8:00", "03/03/2023 8:00", **PALM_CROSS_STREETS),
    closure(2, "03/03/2023 6:00", "03/03/2023 10:00", t_sug="parade"),
    closure(2, "03/03/2023 6:00", "03/03/2023 9:00", t_sug="race"),
    closure(
        3,
        "10/03/2023 8:00",
        "10/03/2023 9:00",
        bronze_ingested_at_utc=LATE_LOAD_TIME,
        **PALM_CROSS_STREETS,
    ),
    closure(4, "05/04/2023 8:00", "05/04/2023 9:00", id_rechov="2", me_shem_rechov=FIG),
    closure(5, "06/04/2023 8:00", id_rechov="99", me_shem_rechov=MISSPELT_OAK),
]


@dataclass(frozen=True)
class ExpectedRows:
    """Expected output rows of a query, optionally filtered by a SQL predicate."""

    rows: list[tuple]
    where: str = "true"
    in_order: bool = False


EXPECTED = {
    "businesses_by_compensation": ExpectedRows(
        [
            ("depot", 1, OAK, 4, 40_000, 40_000 / 49_500),
            ("bakery", 2, OAK, 4, 8000, 48_000 / 49_500),
            ("hall", 3, FIG, 1, 1000, 49_000 / 49_500),
            ("kiosk", 4, OAK, 1, 500, 1),
        ],
        in_order=True,
    ),
    "top_compensated_streets": ExpectedRows(
        [
            (1, OAK, OAK, 3, 4, 48_500),
            (2, FIG, FIG, 1, 1, 1000),
        ],
        in_order=True,
    ),
    "audit_newest_first": ExpectedRows(
        [
            (1, 5, date(2023, 4, 6), MISSPELT_OAK, MISSPELT_OAK, "works", NOBODY),
            (
                2,
                5,
                date(2023, 4, 6),
                MISSPELT_OAK,
                MISSPELT_OAK,
                "works",
                STREET_NOT_FOUND,
            ),
            (3, 4, date(2023, 4, 5), FIG, FIG, "works", NOBODY),
            (4, 4, date(2023, 4, 5), FIG, FIG, "works", NOBODY),
            (5, 2, march_date(3), OAK, OAK, "parade", NOBODY),
        ],
        in_order=True,
    ),
    "dashboard_metrics_per_business": ExpectedRows(
        [
            ("depot", OAK, 40_000, 3, 4, 48_500, 1),
            ("bakery", OAK, 8000, 3, 4, 48_500, 2),
            ("kiosk", OAK, 500, 3, 4, 48_500, 3),
            ("hall", FIG, 1000, 1, 1, 1000, 1),
        ]
    ),
    "compensation_heatmap": ExpectedRows(
        [
            (0, 0, 3, 48_500, 40_000, 49_500),
            (0, 1, 1, 1000, 1000, 49_500),
        ]
    ),
    "cost_per_area_histogram": ExpectedRows([(0, 500, 4, 1, 49_500)]),
    "utilization_kpis": ExpectedRows(
        [
            ("usage", "food", 2, 0, 0, 8500, 12.5, 17),
            ("usage", "office", 1, 0, 0, 1000, 10, 10),
            ("usage", None, 1, 1, 0, 40_000, 100, 100),
            ("all", None, 4, 1, 0, 49_500, 33.75, 49.5),
        ]
    ),
    "model_comparison_by_business": ExpectedRows(
        [
            ("bakery", 4, 4, 4, 8000, 8000, 0, "equal"),
            ("depot", 4, 4, 4, 40_000, 40_000, 0, "equal"),
            ("kiosk", 4, 1, 1, 2000, 500, 1500, "assignment"),
        ]
    ),
    "model_comparison_by_street": ExpectedRows(
        [(OAK, 9, 3, 0, 1, 0.75, 50_000, 48_500)]
    ),
    "payout_cube": ExpectedRows(
        [
            ("assignment", 5, None, "works", None, 12, 3, 4, 50_000),
            ("precision", 5, None, "works", None, 8, 2, 4, 48_000),
            ("precision", 5, None, "parade", None, 1, 1, 0, 500),
            ("assignment", 2, 3, None, "food", 8, 2, 0, 10_000),
            ("precision", 2, 3, None, "food", 5, 2, 0, 8500),
            ("assignment", 2, 3, None, None, 4, 1, 4, 40_000),
            ("precision", 2, 3, None, None, 4, 1, 4, 40_000),
        ],
        "level IN (2, 5)",
    ),
    "daily_spend_running": ExpectedRows(
        [
            ("precision", march_date(3), 3, 12_500, 36_500, 36_500),
            ("precision", march_date(9), 0, 0, 12_500, 36_500),
            ("precision", march_date(10), 2, 12_000, 12_000, 48_500),
        ],
        "model = 'precision' AND month(date) = 3 AND day(date) IN (3, 9, 10)",
    ),
    "rate_cap_scenarios": ExpectedRows(
        [
            ("assignment", 50, 5000, 25_000, 4, 1, 10_000),
            ("precision", 50, 5000, 24_250, 4, 1, 10_000),
            ("assignment", 50, 10_000, 35_000, 0, 0, 0),
            ("precision", 50, 10_000, 34_250, 0, 0, 0),
        ],
        "rate_ils = 50 AND cap_ils <= 10000",
    ),
    "holder_statements": ExpectedRows(
        [
            ("7", 2, 8, 48_000, 0, 0),
            (None, 1, 1, 500, 0, 0),
            ("9", 1, 1, 0, 1000, 0),
        ]
    ),
    "business_closure_spells": ExpectedRows(
        [
            ("bakery", march_date(1), march_date(3), 3, 1, 6000, None),
            ("bakery", march_date(10), march_date(10), 1, 1, 2000, 6),
            ("kiosk", march_date(3), march_date(3), 1, 1, 500, None),
        ],
        "business_id != 'depot'",
    ),
    "closure_cost_attribution": ExpectedRows(
        [
            (1, 6, 2, 36_000, 30_000, 24_000),
            (2, 3, 3, 12_500, 6500, 500),
            (3, 2, 2, 12_000, 12_000, 12_000),
            (4, 1, 1, 1000, 1000, 1000),
        ]
    ),
    "street_closure_overlaps": ExpectedRows(
        [
            (1, 3, 51 * 3600, 2 * 3600, 2, datetime(2023, 3, 3, 6)),
            (2, 1, 3600, 0, 1, datetime(2023, 4, 5, 8)),
        ]
    ),
    "match_threshold_sensitivity": ExpectedRows(
        [
            (400, 500, 300, 2, 2, 0, 2, 1, 49_500),
            (400, 1000, 300, 2, 2, 1, 1, 0, 49_500),
            (400, 2000, 300, 2, 2, 1, 1, 0, 49_500),
        ],
        "near_m = 400 AND long_m = 300",
    ),
    "business_history": ExpectedRows(
        [
            (
                "bakery",
                datetime(2022, 1, 1),
                datetime(2023, 3, 3),
                False,
                10,
                "food",
                None,
                OAK,
            ),
            ("bakery", datetime(2023, 3, 3), None, True, 20, "food", None, OAK),
        ]
    ),
    "compensation_as_of": ExpectedRows(
        [
            ("bakery", 4, 8000, 6000, 2),
            ("depot", 4, 40_000, 40_000, 0),
            ("kiosk", 1, 500, 500, 0),
            ("hall", 1, 1000, 1000, 0),
        ]
    ),
    "payout_restatement": ExpectedRows(
        [
            *(
                ("bakery", march_date(day), "repriced", 1000, 2000, 1000)
                for day in (1, 2, 3)
            ),
            ("bakery", march_date(10), "added", None, 2000, 2000),
            ("depot", march_date(10), "added", None, 10_000, 10_000),
        ]
    ),
    "segment_geometry_check": ExpectedRows([(7, 6, 7, 6, False)]),
    "segment_match_qa": ExpectedRows(
        [
            ("HOUSE_RANGE", 2, 2 / 6, 1, 0, 2, 0, 20, 20, 30),
            ("NEAREST_POLYLINE", 2, 2 / 6, 2, 0, 2, 0, 15, 15, 20),
            ("NEAREST_FALLBACK_CAPPED_1000M", 1, 1 / 6, 1, 0, 1, 1, 700, 700, 700),
            ("NO_SEGMENT_MATCH", 1, 1 / 6, 0, 0, 0, 0, None, None, None),
        ]
    ),
    "house_range_conflicts": ExpectedRows([("1", "left", "a", "b", 9, 9)]),
    "unmatched_street_suggestions": ExpectedRows([(MISSPELT_OAK, 1, OAK, 1, 1)]),
    "payout_validation_checks": ExpectedRows(
        [
            (
                "assignment",
                12,
                march_date(1),
                march_date(10),
                10_000,
                50_000,
                0,
                6 * 365,
                False,
                False,
            ),
            (
                "precision",
                9,
                march_date(1),
                march_date(10),
                10_000,
                48_500,
                0,
                6 * 365,
                False,
                False,
            ),
        ]
    ),
    "closure_reconciliation": ExpectedRows(
        [
            ("assignment", 1, 3, 9, 3, 37_500, 0, "paid"),
            ("precision", 1, 3, 6, 3, 36_000, 0, "paid"),
            ("assignment", 2, 1, 0, 0, 0, 1, "unpaid"),
            ("precision", 2, 1, 1, 1, 500, 0, "paid"),
            ("assignment", 4, 1, 0, 0, 0, 2, "unpaid"),
            ("precision", 4, 1, 0, 0, 0, 2, "unpaid"),
        ],
        "closure_id IN (1, 2, 4)",
    ),
    "audit_reason_distribution": ExpectedRows(
        [
            ("assignment", NOBODY, 4, 3, 0.8, 1),
            ("assignment", STREET_NOT_FOUND, 1, 1, 0.2, 2),
            ("precision", NOBODY, 3, 2, 0.75, 1),
            ("precision", UNMAPPED_STREET, 1, 1, 0.25, 2),
        ]
    ),
    "unmatched_street_causes": ExpectedRows(
        [
            (
                FIG,
                NOBODY,
                2,
                1,
                1,
                1,
                date(2023, 4, 5),
                date(2023, 4, 5),
                FIG,
                True,
                True,
            ),
            *(
                (
                    MISSPELT_OAK,
                    reason,
                    1,
                    1,
                    1,
                    0,
                    *[date(2023, 4, 6)] * 2,
                    MISSPELT_OAK,
                    False,
                    False,
                )
                for reason in (NOBODY, UNMAPPED_STREET)
            ),
        ]
    ),
    "audit_worklist": ExpectedRows(
        [
            (2, OAK, NOBODY, 1, march_date(3), march_date(3)),
            (4, FIG, NOBODY, 1, date(2023, 4, 5), date(2023, 4, 5)),
            (5, MISSPELT_OAK, STREET_NOT_FOUND, 1, date(2023, 4, 6), date(2023, 4, 6)),
        ]
    ),
    "unpaid_business_reasons": ExpectedRows(
        [
            ("hall", "MUNICIPAL_HOLDER", 1, 1000),
            ("lost", "NO_SEGMENT_MATCH", 0, 0),
            ("far", "SEGMENT_NEVER_BLOCKED", 0, 0),
        ]
    ),
    "double_payment_suspects": ExpectedRows([("7", OAK, 2, 1, 48_000, 2000)]),
    "conflicting_notices": ExpectedRows(
        [(2, 2, "end, category", march_date(3), march_date(3))]
    ),
    "municipal_payout_leaks": ExpectedRows(
        [("kiosk", "Citi of Y", None, True, False, 2000, 500)]
    ),
    "business_address_geocoding": ExpectedRows(
        [
            ("depot", "left", 25, 0, 50, "confirmed"),
            ("kiosk", None, None, None, None, "unplaced"),
        ],
        "business_id IN ('depot', 'kiosk')",
    ),
    "street_network_components": ExpectedRows(
        [*((name, "a", 5) for name in "abcde"), ("z", "z", 1)]
    ),
    "street_alias_groups": ExpectedRows(
        [
            (OAK, 1, 1, 1),
            (FIG, 2, 1, 1),
            (CYPRESS, 3, 1, 1),
            (OLIVE, 8, 1, 1),
            (PALM, 10, 2, 1),
        ]
    ),
    "closure_route_lengths": ExpectedRows([(1, 10, 11, 100, 700)]),
    "closure_spillover_hops": ExpectedRows(
        [
            ("a", 0, 4, march_date(1), 2),
            ("a", 2, 1, date(2023, 4, 5), 2),
            ("b", 0, 1, march_date(3), 1),
            ("b", 1, 3, march_date(1), 1),
            ("b", 2, 1, date(2023, 4, 5), 1),
            ("c", 0, 1, date(2023, 4, 5), 1),
            ("c", 2, 4, march_date(1), 1),
            ("d", 1, 5, march_date(1), 0),
            ("e", 1, 5, march_date(1), 0),
        ]
    ),
    "nearest_segment_any_street": ExpectedRows(
        [
            ("bakery", "a", "a", 10, "same"),
            ("depot", "a", "a", 30, "same"),
            ("kiosk", "b", "b", 20, "same"),
            ("hall", "c", "c", 10, "same"),
            ("far", "z", "z", 700, "same"),
            ("lost", None, "z", 5, "rescued"),
        ]
    ),
    "unpaid_neighbours": ExpectedRows([("kiosk", 3, march_date(1), 1500)]),
}


@pytest.fixture(scope="module")
def results(spark, scratch, impact_computed_once, request):
    """Return a future per selected query. Small jobs are mostly idle, so they run concurrently."""
    input_dir = write_city(
        scratch / "town",
        street_segments=SEGMENTS,
        business_features=BUSINESSES,
        street_closures=CLOSURES,
    )

    def run_query(name):
        return (
            discover_queries()[name](spark, input_dir)
            .filter(EXPECTED[name].where)
            .collect()
        )

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    actual = list(map(tuple, results[name].result()))
    expected = EXPECTED[name]
    if expected.in_order:
        assert actual == expected.rows
    else:
        assert Counter(actual) == Counter(expected.rows)
