"""Tests for the cleaning and matching rules, using handcrafted rows."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from curbledger.reports.queries import match_threshold_sensitivity
from curbledger.rules import MatchThresholds
from curbledger.silver import queries
from curbledger.silver.businesses import build_business_records, parse_features
from curbledger.silver.candidates import generate_pruned_candidates
from curbledger.silver.closures import closure_days, expand_notices, parse_notices
from curbledger.silver.geocoding import geocode
from curbledger.silver.loading import load_register_and_map
from curbledger.silver.matching import assign_segments
from curbledger.silver.segments import clean_segments
from curbledger.silver.street_map import StreetMap
from curbledger.sources.tables import read_table
from curbledger.storage.scratch import materialize
from tests.comparing import assert_matches_sql
from tests.rows import (
    FIG,
    INELIGIBLE_USAGE,
    OAK,
    business,
    closure,
    make_input_df,
    segment,
    values,
    write_city,
)


def make_business_records(spark, *features):
    usages = make_input_df(
        spark, "ineligible_usages", [{"usage_type": INELIGIBLE_USAGE}]
    )
    return materialize(
        build_business_records(
            make_input_df(spark, "business_features", features), usages
        )
    )


def make_street_map(spark, segments, **options):
    return StreetMap.of(
        clean_segments(make_input_df(spark, "street_segments", segments)), **options
    )


def test_closure_days_handles_missing_invalid_and_reversed_timestamps(spark):
    notices = make_input_df(
        spark,
        "street_closures",
        [
            closure(1, "01/01/2024 1:00", "31/12/2023 23:00"),
            closure(2, None, "05/03/2023 8:00"),
            closure(3, "06/03/2023 8:00", "TBD"),
            closure(4, None, None),
            closure("5a"),
            closure(6, me_shem_rechov="Ring Road"),
        ],
    )
    expected_2023 = [
        (1, date(2023, 12, 31)),
        (2, date(2023, 3, 5)),
        (3, date(2023, 3, 6)),
    ]
    assert (
        values(closure_days(notices, 2023), "closure_id", "affected_date")
        == expected_2023
    )
    assert values(closure_days(notices), "closure_id") == [1, 1, 2, 3]


def test_notice_ending_in_9999_is_fully_expanded_across_partitions(spark):
    notices = parse_notices(
        make_input_df(spark, "street_closures", [closure(1, end="31/12/9999 8:00")])
    )
    partition_counts = values(
        expand_notices(notices).groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_counts) == (date.max - date(2023, 2, 28)).days
    assert max(partition_counts) < 0.3 * sum(partition_counts)


def test_street_deduplication_prefers_from_role_then_longest_notice(spark):
    notices = make_input_df(
        spark,
        "street_closures",
        [
            closure(
                1, end="01/03/2023 9:00", ad_shem_rechov=f"הרב {OAK}", t_sug="short"
            ),
            closure(1, end="01/03/2023 12:00", t_sug=None),
            closure(1, end="01/03/2023 12:00", t_sug="long"),
            closure(1, end="01/03/2023 23:00", me_shem_rechov=None, ad_shem_rechov=OAK),
        ],
    )
    assert values(closure_days(notices), "street_role", "t_sug") == [("from", "long")]


def test_areas_and_house_numbers_are_cleaned(spark):
    cases = [
        ("1,250.5 m", "12א"),
        (-3, "ב 7-9"),
        ("1-2", "9" * 11),
        (None, None),
        (12345678.9, 1e-7),
    ]
    features = [
        business(n, shetach=area, ms_bayit=house)
        for n, (area, house) in enumerate(cases)
    ]
    parsed_df = parse_features(make_input_df(spark, "business_features", features))
    assert values(parsed_df, "business_id", "shetach", "house_number_int") == [
        ("0", 1250.5, 12),
        ("1", 0.0, 7),
        ("2", 0.0, None),
        ("3", 0.0, None),
        ("4", 12345678.9, 1),
    ]


def test_parse_features_reads_only_top_level_keys_and_preserves_number_literals(spark):
    expected = {
        '{"old": {"shetach": 500}, "shetach": 12.5, "id_esek": 1.50}': (
            "1.50",
            12.5,
            None,
        ),
        '{"prev": {"id_esek": 7}, "id_esek": "A.4", "k_rechov": 12.0}': (
            "A.4",
            0,
            None,
        ),
        '{"id_esek": -0, "k_rechov": -0}': ("-0", 0, 0),
        '{"id_esek": 1e3, "shetach": 1e3}': ("1e3", 13, None),
        '{"id_esek": {"n": 1.50}}': ('{"n":1.50}', 0, None),
    }
    features = [business(1) | {"attributes_json": text} for text in expected]
    parsed_rows = parse_features(
        make_input_df(spark, "business_features", features)
    ).collect()
    actual = {
        r.attributes_json: (r.business_id, r.shetach, r.business_k_rechov)
        for r in parsed_rows
    }
    assert actual == expected


def test_malformed_attributes_parse_to_nulls(spark):
    # Deliberately malformed inputs.
    texts = [
        '{"id_esek": 1',
        '{"id_esek": 1} x',
        "{'id_esek': 1}",
        '{"ID_ESEK": 1}',
        "null",
        "",
    ]
    features = [business(1) | {"attributes_json": text} for text in texts]
    parsed_df = parse_features(make_input_df(spark, "business_features", features))
    assert values(parsed_df, "business_id", "street_signature") == [(None, "")] * len(
        texts
    )


def test_deduplication_keeps_latest_eligible_version(spark):
    old = "01/01/2022 00:00:00"
    new = "01/01/2023 00:00:00"
    records = make_business_records(
        spark,
        business("a", date_import=new),
        business("a", date_import=old),
        business("a"),
        business("b", OBJECTID=9, shem_machzik_rashi=" Holder"),
        business("b", OBJECTID=10),
        business("c", date_import=old, shimush=None),
        business("c", date_import=new, shimush=INELIGIBLE_USAGE),
    )
    assert values(records, "business_id", "feature_index", "business_display_name") == [
        ("a", 0, f"shop - {OAK}  (ID: a)"),
        ("b", 3, " Holder"),
        ("c", 5, None),
    ]


@pytest.mark.parametrize("crowded_above", [64, 0])
def test_match_tiers_apply_in_priority_order(spark, crowded_above):
    street_map = make_street_map(
        spark,
        [
            segment("near", left_from=1, left_to=9),
            segment("next", [(100, 0), (200, 0)], left_from=29, left_to=21),
            segment(
                "long",
                [(9000, 0), (9300, 0)],
                right_from=5,
                right_to=6,
                shape_length=300,
            ),
        ],
        crowded_above=crowded_above,
    )
    records = make_business_records(
        spark,
        business("0 long house", ms_bayit="5"),
        business("1 house, no place", at=None, ms_bayit="2"),
        business(
            "2 by name, reversed range", at=(50, 400), k_rechov=None, ms_bayit="25"
        ),
        business("3 tie", at=(100, 1000), shem_rechov=FIG),
        business("4 too far", at=(50, 1000.01)),
        business("5 other street", k_rechov=2, shem_rechov=FIG),
    )
    assignments = assign_segments(records, street_map).sort("business_id").collect()
    assert [
        (row.assigned_segment_id, row.segment_match_method) for row in assignments
    ] == [
        ("long", "HOUSE_RANGE"),
        ("near", "HOUSE_RANGE"),
        ("near", "NEAREST_POLYLINE"),
        ("near", "NEAREST_FALLBACK_CAPPED_1000M"),
        (None, "NO_SEGMENT_MATCH"),
        (None, "NO_SEGMENT_MATCH"),
    ]


def test_segment_distance_is_minimum_over_nearly_equidistant_edges(spark):
    street_map = make_street_map(spark, [segment("bent", [(0, 0), (50, 0), (100, 0)])])
    assignments = assign_segments(
        make_business_records(spark, business(1, at=(50.05, 10))), street_map
    )
    assert values(assignments, "segment_distance_m") == [10.0]


def test_geocode_interpolates_along_polyline_and_picks_side_by_parity(spark):
    two_paths = "[[[0, 0], [30, 0], [30, 20]], [[900, 0], [950, 0]]]"
    street_map = make_street_map(
        spark,
        [
            segment(
                "gap",
                paths_json=two_paths,
                left_from=1,
                left_to=11,
                right_from=2,
                right_to=6,
            ),
            segment("one house", [(0, 50), (10, 50)], left_from=20, left_to=20),
            segment("a point", [(5, 5), (5, 5)], left_from=30, left_to=39),
        ],
    )
    businesses = [business(n, (0, 0), ms_bayit=n) for n in (4, 5, 8, 11, 30, 99)]
    records = make_business_records(spark, *businesses, business(20, None, ms_bayit=20))
    geocoded_df = geocode(records, street_map, MatchThresholds())
    assert values(
        geocoded_df, "int(business_id)", "side", "address_x", "address_y", "verdict"
    ) == [
        (4, "right", 30, 20, "confirmed"),
        (5, "left", 30, 10, "confirmed"),
        (8, "left", 920, 0, "misplaced"),
        (11, "left", 950, 0, "misplaced"),
        (20, "left", 5, 50, "filled"),
        *((n, None, None, None, "unplaced") for n in (30, 99)),
    ]


def test_candidates_are_pruned_on_street_with_many_segments(spark):
    segments = [
        segment(
            n, [(100 * n, 0), (100 * n + 100, 0)], left_from=10 * n, left_to=10 * n + 9
        )
        for n in range(3000)
    ]
    street_map = make_street_map(spark, segments + segments[1500:1501] * 1500)
    records = make_business_records(spark, business(1, at=(150_050, 5), ms_bayit="77"))
    assert (
        generate_pruned_candidates(records, street_map, [MatchThresholds()]).count()
        < 50
    )


@pytest.fixture(scope="module")
def namesakes(scratch):
    """Write a dataset of 300 towns whose main streets share a name and house number range."""
    rng = random.Random(0)
    towns = [(rng.uniform(0, 2e5), rng.uniform(0, 2e5)) for _ in range(300)]
    segments = [
        segment(
            n,
            [(x, y), (x + 90, y)] if n % 50 else [],
            k_rechov=n,
            left_from=1,
            left_to=9,
            shape_length=rng.choice([90] * 8 + [150, 300]),
        )
        for n, (x, y) in enumerate(towns)
    ]
    locations = [*towns, None, (-3e6, 0)]
    businesses = [
        business(n, coords, k_rechov=n, ms_bayit=n % 11)
        for n, coords in enumerate(locations)
    ]
    return write_city(
        scratch / "namesakes", street_segments=segments, business_features=businesses
    )


@pytest.mark.parametrize(
    "query", [queries.silver_businesses, match_threshold_sensitivity]
)
def test_house_number_matches_nearest_street_with_same_name(spark, namesakes, query):
    assert_matches_sql(query(spark, namesakes).toArrow(), query.__name__, namesakes)


def test_candidates_are_pruned_across_streets_with_same_name(spark, namesakes):
    records, street_map = load_register_and_map(spark, namesakes)
    candidates = generate_pruned_candidates(records, street_map, [MatchThresholds()])
    assert max(values(candidates.groupBy("business_id").count(), "count")) < 10


def test_rejected_rows_are_quarantined_unchanged(spark, messy_city, folder):
    queries.silver_rejected_rows(spark, messy_city, str(folder))
    source_df = read_table(spark, messy_city, "business_features")
    rejected_df = spark.read.parquet(str(folder / "business_features"))
    assert rejected_df.select(source_df.columns).exceptAll(source_df).isEmpty()
    valid_df = queries.silver_business_records(spark, messy_city)
    assert rejected_df.count() + valid_df.count() == source_df.count()
