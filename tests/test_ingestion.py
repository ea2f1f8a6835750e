"""Tests for ingesting source files and feed pages. The malformed inputs are synthetic."""

import json

from curbledger.bronze.features import extract_business_rows, extract_segment_rows
from curbledger.bronze.profile import profile_attributes
from curbledger.sources.closure_csv import parse_staged_csv_files, read_csv_folder
from curbledger.sources.feed_pages import (
    build_page_log,
    read_page_folder,
    summarise_fetches,
    extract_latest_features,
)
from curbledger.sources.tables import CLOSURE_FIELDS, read_table
from tests.rows import FETCH_METADATA, csv_text, make_fetch, make_input_df, values


def parse_csv_texts(spark, *texts):
    files = [{"csv_text": text, **FETCH_METADATA} for text in texts]
    return parse_staged_csv_files(make_input_df(spark, "closure_files", files))


def extract_test_features(spark, *fetches):
    return extract_latest_features(
        make_input_df(spark, "business_pages", fetches), "test"
    )


def test_csv_fields_round_trip(spark):
    edge_cases = [
        'a "b", c',
        "two\r\nlines",
        "x\n\ny",
        " padded ",
        "back\\",
        '\\"',
        "#5",
    ]
    edge_cases.append('x"' * 50_000)
    notices = [
        {"id": str(n), "shaot": text, "sw_laila": text}
        for n, text in enumerate(edge_cases)
    ]
    records = parse_csv_texts(spark, csv_text(notices))
    assert values(records, "id", "shaot", "sw_laila") == [
        tuple(n.values()) for n in notices
    ]


def test_csv_skips_bom_headers_and_blank_lines_and_pads_short_records(spark):
    wide_record = ",".join(map(str, range(20)))
    records = parse_csv_texts(
        spark, f'\ufeff\n"ID",x\r\n\r\n1,""\n1,""\n\n{wide_record}', "ID,x\n", ""
    )
    assert values(records, "id", "id_rechov", "sw_laila") == [
        ("0", "1", "12"),
        ("1", None, None),
        ("1", None, None),
    ]


def test_very_wide_record_is_truncated_to_schema(spark, folder):
    text = "ID\n" + ",".join(map(str, range(30_000))) + ',"a\nb"\n7'
    (folder / "wide.csv").write_text(text)
    for records in (parse_csv_texts(spark, text), read_csv_folder(spark, str(folder))):
        assert values(records, "id", "sw_laila") == [("0", "12"), ("7", None)]


def test_malformed_quoting_does_not_drop_other_records(spark):
    assert values(parse_csv_texts(spark, 'ID\n1,a"b\n2,"open\n3,c'), "id") == [
        "1",
        "2",
        "3",
    ]


def test_csv_folder_and_staging_table_yield_same_records(spark, larger_city, folder):
    files = read_table(spark, larger_city, "closure_files")
    for file in files.collect():
        (folder / f"{file.file_id}.csv").write_bytes(file.csv_text.encode())
    folder_records = values(read_csv_folder(spark, str(folder)), *CLOSURE_FIELDS)
    assert folder_records == values(parse_staged_csv_files(files), *CLOSURE_FIELDS)


def test_page_metadata_is_parsed_from_file_name(spark, folder):
    (folder / "page-3-offset-6000-fetch-17.json").write_text('{\n"features": []\n}')
    (folder / "notes.txt").write_text("not a page")
    pages = read_page_folder(spark, str(folder))
    assert values(pages, *pages.columns[:4]) == [(17, 3, 6000, '{\n"features": []\n}')]


def test_page_log_classifies_fetches_and_detects_offset_gaps(spark):
    fetches = [
        make_fetch(1, 0, [{}], 2),
        make_fetch(
            2,
            0,
            '{"features": [{}, 5], "error": null, "exceededTransferLimit": true}',
            2,
        ),
        make_fetch(3, 0, '{"error": {"code": 503}, "features": [{}]}', 2),
        make_fetch(4, 1, '{"features": [{}', 4),
        make_fetch(5, 1, '{"features": []}}', 4),
        make_fetch(6, 1, "[{}]", 4),
        make_fetch(7, 1, "{'features': []}", 4),
        make_fetch(8, 70_000, '{"features": 7, "exceededTransferLimit": "true"}', 9),
        make_fetch(9, 70_001, "{}", 9),
    ]
    page_log = build_page_log(
        summarise_fetches(make_input_df(spark, "business_pages", fetches), "test")
    )
    columns = [
        "fetch_id",
        "status",
        "feature_count",
        "exceeded_transfer_limit",
        "offset_gap",
    ]
    assert values(page_log, *columns) == [
        (1, "superseded", 1, False, None),
        (2, "used", 2, True, 2),
        (3, "error", None, None, None),
        *((fetch_id, "unreadable", None, None, None) for fetch_id in (4, 5, 6, 7)),
        (8, "used", 0, False, 5),
        (9, "used", 0, False, 0),
    ]


def test_feature_indexes_are_contiguous_and_failures_are_logged(spark, caplog):
    def make_features(*business_ids):
        return [
            {"attributes": {"id_esek": business_id}} for business_id in business_ids
        ]

    features = extract_test_features(
        spark,
        make_fetch(1, 2**31 - 1, make_features(4)),
        make_fetch(2, 0, make_features(9)),
        make_fetch(3, 0, make_features(1, 2)),
        make_fetch(4, 0, "{"),
        make_fetch(5, 1, []),
        make_fetch(6, 70_000, make_features(3, 3)),
    )
    indexed_ids = values(
        extract_business_rows(features), "feature_index", "business_id"
    )
    assert indexed_ids == list(enumerate("12334"))
    assert "0 failed and 1 unreadable" in caplog.text


def test_business_json_preserves_values_and_number_literals(spark):
    attributes = '{"id_esek":1.50,"shetach":12345678.9,"note":"a\\": 1.0,"}'
    valid_feature = f'{{"attributes":{attributes},"geometry":null}}'
    malformed_features = [{"geometry": "n/a", "Attributes": {}}, "text", None, [1]]
    payload = f'{{"features": [{valid_feature}, {json.dumps(malformed_features)[1:]}}}'
    rows = (
        extract_business_rows(extract_test_features(spark, make_fetch(1, 0, payload)))
        .sort("feature_index")
        .collect()
    )
    assert (rows[0].feature_json, rows[0].business_id) == (valid_feature, "1.50")
    assert [json.loads(row.feature_json) for row in rows[1:]] == malformed_features
    assert [row.geometry_json for row in rows] == ["null", '"n/a"', "{}", "{}", "{}"]
    assert {row.attributes_json for row in rows[1:]} == {"{}"}


def test_segment_attributes_fall_back_to_key_aliases(spark):
    line = {"paths": [[[1, 2]]]}
    uppercase_attributes = {"k_rechov": None, "OID_RECHOV": 7, "SHAPE_LENGTH": 100.0}
    features = [
        {"attributes": uppercase_attributes, "geometry": line},
        {
            "attributes": {"K_RECHOV": "", "shem_rechov": " x "},
            "geometry": {},
            "geom": line,
        },
        {"attributes": None, "geometry": json.dumps(line), "geom": line},
    ]
    segments_df = extract_segment_rows(
        extract_test_features(spark, make_fetch(1, 0, features))
    )
    columns = [
        "feature_index",
        "k_rechov",
        "t_shem_rechov",
        "shape_length",
        "paths_json",
    ]
    assert values(
        segments_df, *columns, "attributes_json = '{}' AND geometry_json = '{}'"
    ) == [
        (0, "7", None, "100.0", "[[[1,2]]]", False),
        (1, "", " x ", None, "[[[1,2]]]", False),
        (2, None, None, None, "[]", True),
    ]


def test_profile_distinguishes_types_and_key_case_and_keeps_last_duplicate_key(spark):
    attributes = [
        r'{"a": "5", "A": 5, "b": " ", "c": {"a": 1, "a": 2}, "d": "[\"x\": 1.5,", "e": 1.5}',
        '{"a": null, "b": [], "a": true, "c": "true", "e" : -0, "ü": 1e3}',
        "{}",
        "[1]",
        r'"{\"a\": 1}"',
    ]
    features = ", ".join(f'{{"attributes": {text}}}' for text in attributes)
    profile = profile_attributes(
        extract_test_features(
            spark, make_fetch(1, 0, f'{{"features": [{features}, 7]}}')
        )
    )
    assert values(profile, "member", "json_type", "features", "blank_strings") == [
        (None, "none", 4, 0),
        ("A", "number", 1, 0),
        ("a", "boolean", 1, 0),
        ("a", "string", 1, 0),
        ("b", "array", 1, 0),
        ("b", "string", 1, 1),
        ("c", "object", 1, 0),
        ("c", "string", 1, 0),
        ("d", "string", 1, 0),
        ("e", "number", 2, 0),
        ("ü", "number", 1, 0),
    ]
    assert values(profile.filter("member IS NULL"), "share", "first_feature_index") == [
        (4 / 6, 2)
    ]
