"""Generate a small synthetic city dataset with many edge-case rows, ties and hot keys.

Street 1 is a boulevard with more segments than the exhaustive search limit, and has a third of all
closures and businesses. One closure id, one business id and one segment are heavily duplicated.
Malformed values are intentional.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.rows import (
    FETCH_METADATA,
    INELIGIBLE_USAGE,
    MUNICIPAL_MARKER,
    business,
    closure,
    csv_text,
    make_fetch,
    segment,
    write_city,
)

WORDS = [
    "אלון",
    "תאנה",
    "דקל",
    "ברוש",
    "ארז",
    "זית",
    "רימון",
    "גפן",
    "שקד",
    "אורן",
    "תמר",
    "הדס",
]
AVENUES = {1: 0, 2: 200, 3: 900}
CROSS_STREETS = {street: 150 * (street - 4) for street in range(4, 12)}
BOULEVARD_SEGMENTS = 80
LOAD_TIMES = [datetime(2022, 12, 1), datetime(2023, 7, 1), datetime(2024, 2, 1)]
EDGE_CASE_HOUSE_NUMBERS = ["12א", "3-5", 25, "", "9" * 12, None]
EDGE_CASE_AREAS = [33.33, "1,250.5 m", -3, "1-2", 100, None]
EDGE_CASE_HOLDERS = [f"{MUNICIPAL_MARKER} X", "city of", " ", None]


class _CityDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def mostly(self, default, *alternatives, share=0.75):
        return (
            default
            if self.random.random() < share
            else self.random.choice(alternatives)
        )

    def street(self) -> int:
        return self.mostly(self.random.randint(2, 13), 1, share=2 / 3)

    def name(self, street: int) -> str | None:
        first = WORDS[street % 10]
        second = WORDS[street % 10 + 2]
        return self.mostly(
            f"{first} {second}",
            f"{second}-{first}",
            f"הרב {first} {second}",
            f"{first[1:]} {second}",
            self.random.choice(WORDS),
            "0",
            " 0 ",
            "0.",
            "",
            "Ring Road",
            None,
        )

    def id_text(self, number: int) -> str | None:
        return self.mostly(
            str(number), f" {number}", f"0{number}", "0", "61-2", "", None
        )

    def load_time(self) -> datetime:
        return self.random.choice(LOAD_TIMES)

    def segment(
        self, index: int, street: int, cross_street_ids, start, end, first_house: int
    ) -> dict:
        bend = [(start[0] + end[0]) / 2 + 3.5, (start[1] + end[1]) / 2 + 4.25]
        path = self.mostly([start, end], [start, bend, end], [start, start, end])
        paths = self.mostly(
            [path],
            {"paths": [path]},
            {"paths": [], "path": [path]},
            [[], path],
            [[start]],
            [[None, *path]],
            [[[str(v) for v in point] for point in path]],
            [path, [bend, start]],
        )
        return segment(
            self.mostly(f"s{index}", None, "shared", f"s{index - 1}", share=0.9),
            paths_json=self.mostly(
                json.dumps(paths), "[[[1, 2], [3", "", None, share=0.95
            ),
            k_rechov=self.mostly(street, self.id_text(street), share=0.7),
            t_shem_rechov=self.name(street),
            t_rechov=self.name(street),
            ms_merechov=self.mostly(
                cross_street_ids[0], self.id_text(cross_street_ids[0])
            ),
            ms_lerechov=self.mostly(
                cross_street_ids[1], self.id_text(cross_street_ids[1])
            ),
            left_from=self.mostly(first_house, 0, first_house + 20, "9a", None),
            left_to=self.mostly(first_house + 8, first_house + 15, None),
            right_from=self.mostly(first_house + 1, 0, None),
            right_to=self.mostly(first_house + 9, 2**31 - 1, 2**31, None, share=0.95),
            shape_length=self.mostly(
                round(self.random.uniform(90, 330), 2), 300, 0, "9 m", None
            ),
        )

    def segments(self) -> list[dict]:
        specs = []
        for avenue, y in AVENUES.items():
            for block in range(
                BOULEVARD_SEGMENTS if avenue == 1 else len(CROSS_STREETS) - 1
            ):
                start = [150 * block, y]
                end = [150 * block + 150, y]
                specs.append(
                    (avenue, (block + 4, block + 5), start, end, 10 * block + 1)
                )
        for street, x in CROSS_STREETS.items():
            for avenue in (1, 2):
                start = [x, AVENUES[avenue]]
                end = [x, AVENUES[avenue + 1]]
                specs.append((street, (avenue, avenue + 1), start, end, 10 * avenue))
        specs.append((12, (0, 13), [-4e5, -3e5], [10, -60], 1))
        rows = [self.segment(index, *spec) for index, spec in enumerate(specs)]
        return rows + [rows[-2]] * 70

    def business(self) -> dict:
        street = self.street()
        distance_along = self.mostly(
            self.random.uniform(0, 1000), self.random.uniform(0, 12_000), 300
        )
        lateral_offset = self.mostly(
            self.random.uniform(-60, 60), 0, 50, 400, 700, 1000, 1500
        )
        location = (distance_along, AVENUES.get(street, 0) + lateral_offset)
        if street in CROSS_STREETS:
            location = (CROSS_STREETS[street] + lateral_offset, distance_along)
        hours = self.random.choice([0, 5, 2880, 2900, 20_000])
        imported_at = datetime(2022, 11, 1) + timedelta(hours=hours)
        return business(
            self.mostly(self.random.randint(1, 150), 7, 7, 7, "x9", None),
            at=self.mostly(
                location, None, location[:1], (0, 0), (34.78, 32.08), share=0.85
            ),
            loaded=self.load_time(),
            OBJECTID=self.random.choice([9, 10, 11, None]),
            k_rechov=self.mostly(street, self.id_text(street), self.street(), None),
            shem_rechov=self.name(street),
            ms_bayit=self.mostly(
                str(int(distance_along / 15)), *EDGE_CASE_HOUSE_NUMBERS, share=0.4
            ),
            shimush=self.mostly(
                "shop", "cafe", INELIGIBLE_USAGE, f"{INELIGIBLE_USAGE} ", "", None
            ),
            shetach=self.mostly(self.random.randint(5, 150), *EDGE_CASE_AREAS),
            sw_taun_rishui=self.mostly(1, 0, "1", "Y", None),
            shem_machzik_rashi=self.mostly("A holder", *EDGE_CASE_HOLDERS),
            ms_mezahe_machzik_rashi=self.mostly(self.random.randint(1, 20), None),
            tr_hakama=self.mostly(10**12, -123_456_789_012, "n/a", None),
            date_import=self.mostly(
                f"{imported_at:%d/%m/%Y %H:%M:%S}", "01/02/2023", None
            ),
            x_coord=self.mostly(int(location[0]), "", None),
            y_coord=self.mostly(int(location[1]), "", None),
        )

    def closure(self) -> dict:
        street = self.street()
        cross_street_ids = (
            list(AVENUES) if street in CROSS_STREETS else [*CROSS_STREETS, 40]
        )
        from_street = self.random.choice(cross_street_ids)
        to_street = self.random.choice(cross_street_ids)
        base_date = self.mostly(
            datetime(2023, 2, 20), datetime(2022, 12, 20), datetime(2023, 12, 20)
        )
        start = base_date + timedelta(hours=12 * self.random.randint(0, 30))
        end = start + timedelta(hours=self.random.choice([0, 6, 6, 12, 48, 100, -30]))

        def format_noisy_timestamp(timestamp: datetime) -> str | None:
            text = f"{timestamp:%d/%m/%Y} {timestamp.hour}:00"
            return self.mostly(
                text, f" {text}", "31/02/2023 8:00", str(timestamp), None, share=0.85
            )

        return closure(
            self.mostly(self.random.randint(1, 120), 5, 5, 5, " 6", "9" * 20, None),
            format_noisy_timestamp(start),
            format_noisy_timestamp(end),
            id_rechov=self.id_text(street),
            me_k_rechov=self.id_text(from_street),
            ad_k_rechov=self.id_text(to_street),
            me_shem_rechov=self.name(self.random.choice([street, from_street])),
            ad_shem_rechov=self.name(self.random.choice([street, to_street])),
            t_sug=self.mostly("works", "parade", "", None),
            k_sug=self.mostly("10", "11", None),
            shaot=self.mostly(None, 'from 8, "sharp"\nto 5'),
            bronze_ingested_at_utc=self.load_time(),
        )


def _make_pages(features: list[dict]) -> list[dict]:
    """Build pages of 50: the first is refetched, the third is malformed and the last is empty."""
    fetches = [make_fetch(0, 0, features[:3])]
    for page, offset in enumerate(range(0, len(features) + 50, 50)):
        page_features = features[offset : offset + 50]
        payload = json.dumps({"features": page_features, "exceededTransferLimit": True})
        fetches.append(
            make_fetch(page + 1, page, payload[:-9] if page == 2 else payload, offset)
        )
    return [*fetches, make_fetch(99, 1, '{"error": {"code": 503}}', 50)]


def _make_segment_feature(row: dict) -> dict:
    source_names = {
        "unique_id": "UniqueId",
        "left_to": "LEFT_TO",
        "shape_length": "Shape_Length",
    }
    attributes = {
        source_names.get(k, k): v
        for k, v in row.items()
        if "json" not in k and "bronze" not in k
    }
    has_paths_array = (row["paths_json"] or "").endswith("]]")
    geometry = {"paths": json.loads(row["paths_json"])} if has_paths_array else None
    return {
        "attributes": attributes,
        "geometry" if row["left_to"] else "geom": geometry,
    }


def write_messy_city(output_dir: Path, seed: int = 1) -> str:
    """Write all input tables, with roughly the same records in the staged and landed tables."""
    generator = _CityDataGenerator(seed)
    segments = generator.segments()
    businesses = [generator.business() for _ in range(330)]
    shared_attributes = {"ms_bayit": "3", "ms_mezahe_machzik_rashi": 1}
    businesses += [
        business("twin a", shetach=90, **shared_attributes),
        business("twin b", **shared_attributes),
    ]
    closures = [generator.closure() for _ in range(220)]
    closure_batches = [closures[:100], closures[90:], []]
    return write_city(
        output_dir,
        street_closures=closures + closures[:20],
        business_features=businesses,
        street_segments=segments,
        closure_files=[
            {"csv_text": csv_text(batch), **FETCH_METADATA} for batch in closure_batches
        ],
        business_pages=_make_pages(
            [json.loads(row["feature_json"]) for row in businesses]
        ),
        segment_pages=_make_pages([_make_segment_feature(row) for row in segments]),
    )
