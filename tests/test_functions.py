"""Tests for row-level SQL expressions. The malformed inputs are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest

from curbledger.functions import day_sets, geometry, parsing
from curbledger.functions.json_text import parse_variant
from curbledger.functions.names import street_signature


def evaluate(spark, expression, inputs):
    df = spark.createDataFrame(pa.table({"t": pa.array(list(inputs), pa.string())}))
    return dict(df.selectExpr("t", expression).collect())


def check(spark, expression, expected):
    assert evaluate(spark, expression, expected) == expected


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_integer_parsing_is_strict(spark, either_ansi_mode):
    valid = {" 12 ": 12, "0012": 12, "+7": 7, "-7\n": -7, str(2**63 - 1): 2**63 - 1}
    invalid = ["12.0", "12a", "61-12", "", "1 2", "\x0112", "١٢", str(2**63), None]
    check(spark, parsing.parse_integer("t"), valid | dict.fromkeys(invalid))


def test_number_parsing_accepts_only_finite_decimals(spark, either_ansi_mode):
    valid = {"1.5": 1.5, " -2e3 ": -2000.0, ".5": 0.5, "7": 7.0}
    invalid = ["NaN", "Infinity", "1e999", "5d", "0x10", "1.2.3", "9 m", "", None]
    check(spark, parsing.number("t"), valid | dict.fromkeys(invalid))


def test_timestamp_parsing_requires_exact_format(spark, either_ansi_mode):
    valid = {
        " 01/03/2023 8:05 ": datetime(2023, 3, 1, 8, 5),
        "29/02/2024 23:59": datetime(2024, 2, 29, 23, 59),
        "24/03/2023 02:30": datetime(2023, 3, 24, 2, 30),
    }
    invalid = [
        "1/3/2023 8:05",
        "29/02/2023 8:00",
        "01/03/2023 24:00",
        "01/03/2023",
        "01/03/0000 8:00",
        "01/03/2023 8:05:00",
        "2023-03-01 08:05:00",
        "01/03/2023 8:05\n",
        None,
    ]
    check(
        spark,
        parsing.parse_timestamp_ntz("t", parsing.MINUTE_TIMESTAMP_PATTERN),
        valid | dict.fromkeys(invalid),
    )


def test_durations_ignore_daylight_saving(spark):
    start = "TIMESTAMP_NTZ '2023-03-24 00:00:00'"
    expected = {
        "2023-03-24 02:30:00": 9000,
        "2023-03-25 00:00:00": 86400,
        "2023-03-23": -86400,
    }
    check(spark, parsing.seconds_between(start, "CAST(t AS TIMESTAMP_NTZ)"), expected)


def test_from_epoch_millis_keeps_fractional_seconds_and_returns_null_on_overflow(
    spark, either_ansi_mode
):
    expected = {
        "1386892800123": datetime(2013, 12, 13, 0, 0, 0, 123000),
        "-1": datetime(1969, 12, 31, 23, 59, 59, 999000),
        str(2**63 - 1): None,
    }
    check(spark, parsing.from_epoch_millis("bigint(t)"), expected)


def test_signature_drops_titles_and_sorts_words(spark):
    expected = {
        "תאנה אלון": "אלון תאנה",
        "הרב אלון-תאנה (St)": "אלון תאנה",
        "אלון אלון 12": "12 אלון אלון",
        'ד"ר אלון': "אלון ד ר",
        "דרך פרופסור": "דרך",
        "הדר": "הדר",
        "0": "0",
        "Ring Road": "",
        None: "",
    }
    check(spark, street_signature("t"), expected)
    check(spark, street_signature(street_signature("t")), expected)


def test_signature_works_for_other_alphabets(spark):
    check(
        spark,
        street_signature("t", "a-z'", ["dr"]),
        {"dr o'hara, drive": "drive o'hara"},
    )


def test_filter_valid_paths_drops_only_invalid_points_and_paths(spark):
    raw_paths = geometry.parse_raw_paths(parse_variant("t"))
    coords_expr = f"transform({geometry.filter_valid_paths(raw_paths)}, p -> transform(p, q -> array(q.x, q.y)))"
    line = [[[1.0, 2.0], [3.0, 4.0]]]
    equivalent_inputs = [
        "[[[1, 2], [3, 4]]]",
        '{"paths": [[[1, 2, 9], ["3", " 4.0"]]], "path": [[[5, 6]]]}',
        '{"paths": [], "path": [[[1, 2], [3, 4]]]}',
        '[7, [], [null, [1, 2], [5], [true, 1], ["NaN", 1], [1e999, 1], "[5, 6]", [3, 4]]]',
    ]
    invalid_inputs = [
        "[]",
        "{}",
        "",
        "no geometry",
        "[[[1, 2], [3",
        "[[[1, 2]]] x",
        '{"paths": 5}',
        None,
    ]
    check(
        spark,
        coords_expr,
        dict.fromkeys(equivalent_inputs, line) | dict.fromkeys(invalid_inputs, []),
    )


def test_midpoint_uses_first_raw_path(spark):
    expected = {
        "[[[0, 0], null, [4, 8]], [[9, 9], [9, 9]]]": 2.0,
        "[[null, [0, 0], [4, 8]]]": None,
        "[[], [[0, 0], [4, 8]]]": None,
        "[[[1, 1]]]": None,
    }
    check(
        spark,
        geometry.midpoint(geometry.parse_raw_paths(parse_variant("t")), "x"),
        expected,
    )


def test_distance_to_edges_matches_brute_force_sampling(spark):
    rng = random.Random(0)
    paths = [
        [[rng.randint(-3, 3), rng.randint(-3, 3)] for _ in range(3)] for _ in range(60)
    ]
    valid_paths = geometry.filter_valid_paths(
        geometry.parse_raw_paths(parse_variant("t"))
    )
    edges = geometry.edges_or_midpoint(valid_paths, "double(NULL)", "double(NULL)")
    documents = [json.dumps([path]) for path in paths]
    distances = evaluate(
        spark, geometry.distance_to_edges("1D", "2D", edges), documents
    )
    for path, document in zip(paths, documents):
        expected = min(
            math.dist(
                (1, 2), (ax + (bx - ax) * step / 2000, ay + (by - ay) * step / 2000)
            )
            for (ax, ay), (bx, by) in zip(path, path[1:])
            for step in range(2001)
        )
        assert distances[document] == pytest.approx(expected, abs=0.003)


def test_day_set_operations_match_python_sets_in_leap_year(spark):
    all_days = [date(2024, 1, 1) + timedelta(offset) for offset in range(366)]
    sampled = {
        all_days[60],
        all_days[61],
        all_days[-1],
        *random.Random(0).sample(all_days[62:], 90),
    }
    spring = {day for day in all_days if date(2024, 2, 1) <= day < date(2024, 6, 1)}
    days_df = spark.createDataFrame(pa.table({"day": [*sampled, *sampled, None]}))
    sets_df = days_df.selectExpr(
        f"{day_sets.collect('day')} AS a",
        f"""{day_sets.between("DATE '2024-02-01'", "DATE '2024-06-01'", 2024)} AS b""",
    )
    result = sets_df.selectExpr(
        day_sets.to_date_array(day_sets.common("a", "b"), 2024),
        day_sets.to_date_array(day_sets.set_difference("a", "b"), 2024),
        day_sets.count("a"),
        day_sets.earliest_date("a", 2024),
        day_sets.earliest_date(day_sets.set_difference("a", "a"), 2024),
    ).first()
    assert result == (
        sorted(sampled & spring),
        sorted(sampled - spring),
        len(sampled),
        all_days[60],
        None,
    )
    merged_df = sets_df.selectExpr("explode(array(a, b, NULL)) AS s").selectExpr(
        day_sets.merge("s")
    )
    assert merged_df.toDF("s").selectExpr(day_sets.count("s")).first()[0] == len(
        sampled | spring
    )
