"""Test segment chains, payouts and audits on handwritten input rows."""

from datetime import date

import pyarrow as pa
import pytest

from curbledger.gold import queries
from curbledger.gold.chains import (
    resolve_blocked_segments,
    collapse_closure_runs,
    impacted_segments,
)
from curbledger.gold.loading import load_flagged_impact
from curbledger.gold.payouts import build_precision_schedule
from curbledger.operators import joins
from curbledger.quality.gates import DataQualityWarning
from curbledger.quality.payouts import validate_payouts
from curbledger.rules import PayoutLimits, Policy
from curbledger.silver.closures import closure_days
from curbledger.silver.segments import clean_segments
from curbledger.silver.street_map import StreetMap
from curbledger.storage.scratch import materialize
from tests.rows import (
    FIG,
    MUNICIPAL_MARKER,
    OAK,
    PALM,
    business,
    closure,
    make_input_df,
    segment,
    values,
    write_city,
)

# Street 1 runs east through the cross streets 10 to 14.
OAK_STREET = [
    segment(
        name, [(100 * n, 0), (100 * n + 100, 0)], ms_merechov=10 + n, ms_lerechov=11 + n
    )
    for n, name in enumerate("abcd")
]
MUNICIPAL_HOLDER = {"shem_machzik_rashi": f"The {MUNICIPAL_MARKER} X"}


@pytest.mark.parametrize("crowded_above", [64, 0])
def test_closure_blocks_segments_between_anchors(spark, crowded_above):
    segments_df = make_input_df(
        spark, "street_segments", [*OAK_STREET, segment("shapeless", paths_json=None)]
    )
    notices_df = make_input_df(
        spark,
        "street_closures",
        [
            closure(1, me_k_rechov="13", ad_k_rechov="12"),
            closure(2, me_k_rechov="13", ad_k_rechov="99"),
            closure(
                3,
                me_k_rechov="12",
                ad_k_rechov="12",
                me_shem_rechov=FIG,
                ad_shem_rechov=OAK,
            ),
            closure(4, id_rechov="7"),
        ],
    )
    street_map = StreetMap.of(clean_segments(segments_df), crowded_above)
    impacted_df = impacted_segments(materialize(closure_days(notices_df)), street_map)
    assert values(impacted_df, "closure_id", "segment_id", "main_street_signature") == [
        (1, "b", OAK),
        (1, "c", OAK),
        *((2, name, OAK) for name in [*"abcd", "shapeless"]),
        (3, "a", OAK),
        (3, "b", FIG),
        (3, "c", OAK),
        (3, "d", OAK),
        (3, "shapeless", OAK),
    ]


def test_long_closure_joins_segments_once_per_run_of_unchanged_days(spark):
    notices_df = make_input_df(
        spark,
        "street_closures",
        [
            closure(1, "01/01/2023 8:00", "31/12/2023 8:00"),
            closure(
                2,
                "30/12/2023 8:00",
                "09/01/2024 8:00",
                me_k_rechov="10",
                ad_k_rechov="10",
            ),
            closure(2, "04/01/2024 8:00", "05/01/2024 8:00", me_shem_rechov=FIG),
        ],
    )
    street_map = StreetMap.of(
        clean_segments(make_input_df(spark, "street_segments", OAK_STREET))
    )
    blocked_df = resolve_blocked_segments(
        materialize(collapse_closure_runs(closure_days(notices_df))), street_map
    )
    runs_df = blocked_df.groupBy("closure_id", "affected_date", "run_days").count()
    assert values(runs_df, *runs_df.columns) == [
        (1, date(2023, 1, 1), 365, 4),
        (2, date(2023, 12, 30), 2, 1),
        (2, date(2024, 1, 1), 3, 1),
        (2, date(2024, 1, 4), 2, 4),
        (2, date(2024, 1, 6), 4, 1),
    ]


def test_fallback_join_salts_skewed_street(spark, monkeypatch):
    salt_counts = []
    original_into_lanes = joins.into_lanes

    def spy_into_lanes(*args):
        salted_df, replicated_df = original_into_lanes(*args)
        salt_counts.append(salted_df.select("_lane").distinct().count())
        return salted_df, replicated_df

    monkeypatch.setattr(joins, "into_lanes", spy_into_lanes)
    street_names = {"me_shem_rechov": FIG, "ad_shem_rechov": OAK}
    notices = [
        closure(n, me_k_rechov="12", ad_k_rechov="12", **street_names)
        for n in range(4500)
    ]
    street_map = StreetMap.of(
        clean_segments(make_input_df(spark, "street_segments", OAK_STREET))
    )
    impacted_df = impacted_segments(
        closure_days(make_input_df(spark, "street_closures", notices)), street_map
    )
    assert (impacted_df.count(), salt_counts) == (4 * 4500, [3, 3])


def test_year_long_closures_are_not_broadcast_despite_small_source_file(
    spark, folder, configure, capsys
):
    notices = [closure(n, "01/01/2023 8:00", "31/12/2023 8:00") for n in range(300)]
    input_dir = write_city(
        folder, street_closures=notices, street_segments=OAK_STREET[:1]
    )
    broadcast_threshold = 4 * (folder / "street_closures.parquet").stat().st_size
    configure({"spark.sql.autoBroadcastJoinThreshold": str(broadcast_threshold)})
    build_precision_schedule(
        load_flagged_impact(spark, input_dir, 2023), Policy()
    ).days.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan and "street_name_raw" not in plan


def test_assignment_matches_on_street_name_only_when_id_is_missing(spark, folder):
    input_dir = write_city(
        folder,
        street_closures=[
            closure(1, me_k_rechov="2"),
            closure(2, "02/03/2023 8:00", "02/03/2023 12:00"),
            closure(3, "02/03/2023 8:00", "02/03/2023 9:00"),
        ],
        business_features=[
            business("main", shem_rechov=PALM),
            business("cross", k_rechov=2, shem_rechov=FIG),
            business("no id", k_rechov=None),
            business("namesake", k_rechov=9),
            business("municipal", **MUNICIPAL_HOLDER),
            business("no street", shem_rechov="0"),
        ],
    )
    assert values(
        queries.gold_payout_assignment(spark, input_dir), "closure_id", "business_id"
    ) == [
        (1, "cross"),
        (1, "main"),
        (1, "no id"),
        (2, "main"),
        (2, "namesake"),
        (2, "no id"),
    ]


def test_year_rate_cap_and_limits_are_configurable(spark, folder):
    input_dir = write_city(
        folder,
        street_segments=OAK_STREET,
        street_closures=[closure(1, "01/06/2023 8:00", "01/06/2025 8:00")],
        business_features=[business(area, shetach=area) for area in (0, 10, 50, 70)],
    )
    policy = Policy(2024, rate_ils=2, cap_ils=100)
    limits = PayoutLimits(total_ils=1000)
    with pytest.warns(DataQualityWarning) as caught_warnings:
        payouts_df = queries.gold_payout_precision(spark, input_dir, policy, limits)
    assert len([w for w in caught_warnings if w.category is DataQualityWarning]) == 2
    counts_df = payouts_df.groupBy("shetach", "payout_ils", "is_capped").count()
    assert values(counts_df, *counts_df.columns) == [
        (0, 0, False, 366),
        (10, 20, False, 366),
        (50, 100, True, 366),
        (70, 100, True, 366),
    ]


def test_precision_audit_reports_each_reason(spark, folder):
    def make_anchor_fields(cross_street):
        return {"me_k_rechov": cross_street, "ad_k_rechov": cross_street}

    input_dir = write_city(
        folder,
        street_segments=OAK_STREET,
        business_features=[
            business("paid"),
            business("city", at=(150, 5), **MUNICIPAL_HOLDER),
        ],
        street_closures=[
            closure(1, **make_anchor_fields("10")),
            closure(1, "02/03/2023 8:00", **make_anchor_fields("12")),
            closure(1, "03/03/2023 8:00", **make_anchor_fields("14")),
            closure(
                1, "04/03/2023 8:00", **make_anchor_fields("14"), me_shem_rechov=" 0"
            ),
            closure(
                1, "05/03/2023 8:00", **make_anchor_fields("14"), me_shem_rechov=FIG
            ),
            closure(2, "06/03/2023 8:00", id_rechov="7"),
        ],
    )
    audit_df = queries.gold_audit_precision(spark, input_dir)
    assert values(audit_df, "day(date)", "segment_id", "audit_reason") == [
        (2, "b", "MATCHED_STREET_BUT_NO_ELIGIBLE_BUSINESSES"),
        (3, "d", "OUTSIDE_SPATIAL_IMPACT_ZONE"),
        (4, "d", "INVALID_SOURCE_DATA"),
        (5, "d", "STREET_NOT_FOUND_IN_BUSINESS_DB"),
        (6, None, "MATCHED_STREET_BUT_NO_ELIGIBLE_BUSINESSES"),
        (6, None, "Unmapped Street (No GIS Match)"),
    ]


def test_validation_counts_duplicate_payouts_and_includes_empty_model(spark):
    dates = [date(2023, 1, 1)] * 3 + [date(2023, 1, 2), date(2024, 1, 2)]
    payouts_df = spark.createDataFrame(pa.table({"date": dates})).selectExpr(
        "*", "'precision' AS model", "'b' AS business_id", "10D AS payout_ils"
    )
    with pytest.warns(DataQualityWarning):
        report_df = validate_payouts(
            payouts_df, 1, PayoutLimits(total_ils=49, rows_per_business=5)
        )
    columns = [
        "model",
        "row_count",
        "repeated_business_days",
        "rows_warning",
        "total_warning",
    ]
    assert values(report_df, *columns) == [
        ("assignment", 0, 0, False, False),
        ("precision", 5, 1, False, True),
    ]
