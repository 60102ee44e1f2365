"""Test data factories. All names, addresses, responses and malformed documents are synthetic."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Mapping
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from platewatch import schemas
from tests.support import make_arrow_table

DAY_1, DAY_2 = date(2025, 1, 6), date(2025, 1, 7)
NOON = datetime(2025, 1, 6, 12, tzinfo=timezone.utc)
NO_BREAK_SPACE = chr(0xA0)
WIDE_SPACE = chr(0x3000)
NAN = float("nan")


def make_source_record(**overrides) -> dict:
    """Build a valid source feed record."""
    return {
        "inspection_id": "1000001",
        "dba_name": "Test Diner",
        "facility_type": "Restaurant",
        "risk": "Risk 1 (High)",
        "address": "1 Test St",
        "city": "CHICAGO",
        "state": "IL",
        "zip": "60601",
        "inspection_date": "2024-11-22T00:00:00.000",
        "inspection_type": "Canvass",
        "results": "Pass",
        "violations": "38. RULE - Comments: held at 41 F | 47. RULE",
        "latitude": "41.5",
        "longitude": "-87.5",
        **overrides,
    }


def make_raw_record(record_no: int, **overrides) -> dict:
    """Build a valid raw record with ingestion metadata."""
    return {
        "record_no": record_no,
        "run_id": 1,
        "run_date": DAY_1,
        "chunk_offset": 0,
        **make_source_record(**overrides),
    }


def make_stored_row(inspection_id: str, **overrides) -> dict:
    """Build a row of the stored inspections table."""
    text_fields = dict.fromkeys(
        (
            "dba_name",
            "address",
            "city",
            "state",
            "zip",
            "risk",
            "inspection_type",
            "results",
        ),
        "x",
    )
    facility_fields = {
        "facility_type": "restaurant",
        "facility_category": "restaurant",
        "latitude": 41.5,
        "longitude": -87.5,
    }
    return {
        "inspection_id": inspection_id,
        "load_id": 1,
        "run_date": date(2024, 1, 1),
        **text_fields,
        **facility_fields,
        **overrides,
    }


def make_api_page(
    run_id: int,
    offset: int,
    body: list | str | None,
    attempt: int = 1,
    status: int | None = 200,
    day=DAY_1,
):
    """Build the row for one page fetch attempt. A list of inspection IDs in `body` is expanded to valid records."""
    body_text = (
        json.dumps([make_source_record(inspection_id=key) for key in body])
        if isinstance(body, list)
        else body
    )
    return (
        run_id,
        day,
        offset,
        attempt,
        NOON + timedelta(seconds=attempt),
        status,
        body_text,
    )


def manifest(
    run_id: int, *offsets: int, complete: bool = True, day: date = DAY_1
) -> tuple:
    """Build the batch manifest row for an ingestion run."""
    file_names = [f"offset_{offset}.json" for offset in offsets]
    return (
        run_id,
        day,
        NOON,
        json.dumps(
            {"date": str(day), "files": file_names, "upload_complete": complete}
        ),
    )


def to_csv_text(*rows) -> str:
    """Serialize rows to a CSV string."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    return buffer.getvalue()


def write_tables(data_dir: Path, tables: Mapping[str, list]) -> str:
    """Write all input tables to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name in schemas.TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


EDGE_CASE_FIELD_VALUES = {
    "inspection_id": [
        None,
        "",
        "123456",
        "12345678",
        "12a4567",
        "1000001\n",
        " 1000001",
        "١٢٣٤٥٦٧",
    ],
    "dba_name": [
        None,
        "",
        " A-B/C- ",
        f"{NO_BREAK_SPACE}CAFÉ\t麺屋{WIDE_SPACE}",
        'Say "Hi", Inc.',
        "½ & 😀",
    ],
    "facility_type": [
        None,
        "",
        "Bar",
        "TAVERN",
        "Juice-Bar",
        "Steak House",
        "Children's Services",
        "CLINIC CAFE",
    ],
    "risk": [None, "", "RISK 2 (MEDIUM)", "risk 3 low", " Risk  1 (High) .", "All"],
    "city": [
        None,
        "",
        "CCHICAGO",
        "Chcago-",
        "Berwin",
        "CHICAGOCHICAGO",
        "East Chicago",
        "CICERO",
        "ogacihc",
        "-",
    ],
    "zip": [
        None,
        "",
        " 606 ",
        "60614-1234",
        "abcde",
        "IL60601",
        f"{NO_BREAK_SPACE}60602",
        "麺屋",
    ],
    "inspection_date": [
        None,
        "",
        "2024-02-30",
        "2024-02-29",
        "11/13/2024",
        "2024-1-5",
        "2025-01-01T00",
        "2024-12-311",
    ],
    "inspection_type": [
        None,
        "",
        "License Re-Inspection",
        "Short Form Complaint",
        "COMPLAINT",
        "Non-Inspection !",
    ],
    "results": [
        None,
        "",
        "Fail",
        "pass",
        "Pass w/ Conditions",
        "pass w conditions ?",
        "Out of Business",
    ],
    "violations": [
        None,
        None,
        "",
        "|",
        "7",
        f"3. a 5 b|{WIDE_SPACE}3.|64 |1234567890. x|09.y|4 z",
        "1 2 3\n22. x",
    ],
    "latitude": [
        None,
        "",
        "NaN",
        "1.5d",
        " 41.5",
        "4e1",
        ".5",
        "5.",
        "+41.123455",
        "-0.000005",
        "90.5",
        "0",
    ],
    "longitude": [None, "n/a", "-87.123465", "-180", "-180.1"],
}


def _make_raw_records(rng: Random) -> list[dict]:
    rows = []
    for record_no in range(500):
        overrides = {
            name: rng.choice(values)
            for name, values in EDGE_CASE_FIELD_VALUES.items()
            if rng.random() < 0.2
        }
        inspection_id = (
            "1000001" if record_no % 3 == 0 else str(1000000 + rng.randrange(250))
        )
        run_id = rng.randrange(1, 12)
        run_metadata = {
            "run_id": run_id,
            "run_date": DAY_1 + timedelta(run_id % 3),
            "chunk_offset": rng.choice([0, 0, 1000, 2000]),
        }
        rows.append(
            make_raw_record(
                record_no,
                **{"inspection_id": inspection_id, **overrides, **run_metadata},
            )
        )
    return rows + [
        {**row, "record_no": 1000 + row["record_no"], "aka_name": "copy"}
        for row in rows[:40]
    ]


def _make_manifests() -> list[tuple]:
    malformed = [
        '{"files": ["offset_0.json"], "upload_complete": tr',
        '{"files": ["offset_0.json"], "upload_complete": true} and more',
        '{"files": ["offset_0.json"], "upload_complete": "true"}',
        '{"files": ["offset_0.json", 5, null, ["offset_1000.json"]], "upload_complete": true}',
        '{"files": "offset_0.json", "upload_complete": true}',
        '[{"files": ["offset_0.json"], "upload_complete": true}]',
    ]
    well_formed = [
        manifest(1, 0, 1000, 0, 9000),
        manifest(2, 0, 1000, 2000),
        manifest(3, 0),
        manifest(4, 0, complete=False),
    ]
    return [
        *well_formed,
        manifest(99, 0),
        *(
            (run_id, DAY_1, NOON, text)
            for run_id, text in enumerate(malformed, start=5)
        ),
    ]


def _make_api_pages() -> list[tuple]:
    nested_records = [
        make_source_record(
            inspection_id="2000009",
            dba_name="Café\n😀",
            location={"at": [1, None]},
            ward=None,
        ),
        {},
    ]
    return [
        make_api_page(1, 0, None, status=None),
        make_api_page(1, 0, ["2000001", "2000002", "1000001"], attempt=2),
        make_api_page(1, 0, ["2000099"], attempt=3),
        make_api_page(1, 1000, json.dumps(nested_records, indent=2)),
        make_api_page(1, 1500, ["2000098"]),
        make_api_page(1, 2000, " [ ]\n"),
        make_api_page(1, 3000, ["2000097"]),
        make_api_page(2, 0, ["2000003"]),
        make_api_page(2, 2000, "[]"),
        make_api_page(3, 0, '[{"inspection_id": "2000004"}, {"inspec'),
        make_api_page(4, 0, '[{"inspection_id": "2000005"}, 3]'),
        make_api_page(5, 0, '{"inspection_id": "2000006"}'),
        make_api_page(6, 0, "busy", status=503),
        make_api_page(6, 0, ["2000007"], attempt=6),
        make_api_page(7, 1000, "[]"),
        make_api_page(8, 0, "[]", day=DAY_2),
        make_api_page(9, 0, ["2000001", "2000008", "2000008"], day=DAY_2),
        make_api_page(9, 1000, "[]", day=DAY_2),
        make_api_page(10, 0, "[{}] []"),
        make_api_page(11, 0, "[null]"),
        make_api_page(12, 0, None),
        make_api_page(13, 500, "[]"),
    ]


def _random_codes(rng: Random) -> list | None:
    codes = [
        rng.choice([1, 2, 3, 5, 7, 10, 22, 30, 38, 38, 47, 55, 64, 71, None])
        for _ in range(rng.randrange(7))
    ]
    return None if rng.random() < 0.05 else codes


def _random_date(rng: Random) -> date | None:
    return rng.choice(
        [
            None,
            date(2024, 6, 1),
            *(date(2023, 12, 25) + timedelta(rng.randrange(380)) for _ in "abcd"),
        ]
    )


def _random_place_id(rng: Random) -> str | None:
    return rng.choice(
        ["hot", "hot", None, "unknown", *(f"p{rng.randrange(45)}" for _ in "ab")]
    )


def _add_versions_and_skew(rows: list[dict], updates: list[dict]) -> list[dict]:
    """Append `updates` as a later load, then duplicate the first row until it is about a third of the table."""
    return [
        *rows,
        *({**row, "load_id": 2} for row in updates),
        *[rows[0]] * (len(rows) // 2),
    ]


def _make_stored_inspections(rng: Random, n_rows: int) -> list[dict]:
    rows = []
    for i in range(n_rows):
        codes = _random_codes(rng)
        business_id = rng.choice(
            [0, 0, rng.randrange(40), rng.randrange(40), rng.randrange(40)]
        )
        row = make_stored_row(
            str(999_700 + i),
            run_date=rng.choice([date(2024, 1, 1)] * 9 + [DAY_1]),
            dba_name=(
                ["chain", "", 'a, "b"\nc ', "😀", "ｚ"][business_id]
                if business_id < 5
                else f"shop {business_id}"
            ),
            address=f"{business_id} test st",
            zip=rng.choice(["60601", "60601", "60602", "00606", "", "abcde"]),
            facility_type=rng.choice(["restaurant", "Restaurant", "school"]),
            facility_category=rng.choice(["restaurant", "restaurant", "school", ""]),
            risk=rng.choice(["high", "Risk 1 (HIGH)", "low"]),
            inspection_type=rng.choice(
                ["canvass", "Complaint Re-Inspection", "license reinspection"]
            ),
            results=(
                "Fail"
                if 38 in (codes or []) and i % 9
                else rng.choice(["pass", "fail", ""])
            ),
            inspection_date=_random_date(rng),
            violation_codes=codes,
            latitude=rng.choice([41.5, 41.50001]),
        )
        rows.append(row)
    return rows


def _make_events(rng: Random, n_rows: int) -> list[dict]:
    return [
        {
            "inspection_id": str(999_500 + i),
            "load_id": 1,
            "place_id": _random_place_id(rng),
            "inspection_date": _random_date(rng),
            "inspection_type": rng.choice(
                [None, "canvass", "complaint", "Re-Visit (x)", "re visit x", "a.b`c"]
            ),
            "result": rng.choice([None, "pass", "pass", "fail", "Fail"]),
            "violation_codes": _random_codes(rng),
            "num_violations": rng.choice([None, 0, 1, 2, 7]),
            "has_critical_violation": rng.choice([None, False, True]),
            "risk": rng.choice([None, "", "-", "high", "risk 1 (high)"]),
        }
        for i in range(n_rows)
    ]


def _make_profiles(rng: Random, n_rows: int) -> list[dict]:
    return [
        {
            "place_id": f"p{i}" if i else "hot",
            "load_id": 1,
            "dba_name": rng.choice([None, "CHAIN", f"Shop {i}", f"shop {i}"]),
            "matched_name": rng.choice([None, "Match"]),
            "address": rng.choice([None, "0 Test St", f"{i} TEST ST", f"{i} test st"]),
            "zip": rng.choice([None, "60601", "60601", "00606", "abcde"]),
            "rating": rng.choice([None, NAN, 3.5, 4.1, 4.8]),
            "price_level": rng.choice([None, -1, 1, 2, 4]),
            "user_ratings_total": rng.choice([None, 0, 51, 900]),
            "business_status": rng.choice(
                [None, "CLOSED_PERMANENTLY", *["OPERATIONAL"] * 9]
            ),
            "types": rng.choice(
                [None, [], ["bar", None], ["cafe", "bakery"], ["restaurant"]]
            ),
        }
        for i in range(n_rows)
    ]


def _make_lookup_responses(rng: Random) -> list[tuple]:
    addresses = [
        None,
        "1 Main St, Town",
        " 11601 W Main St , Town, IL 60666-1234",
        "9 test st,a,é12345 123456",
        ",,",
    ]
    rows = []
    for i in range(200):
        place = {
            "place_id": rng.choice(
                [None, "hot", f"new{rng.randrange(30)}", f"new{rng.randrange(30)}"]
            ),
            "name": "Found",
            "formatted_address": rng.choice(addresses),
            "rating": rng.choice([None, 4, 4.5]),
            "price_level": rng.choice([None, -1, 1, 2, 3]),
            "user_ratings_total": rng.choice([None, 50, 51, 200, 201]),
            "types": rng.choice(
                [
                    None,
                    ["store"],
                    *(
                        ["restaurant", place_type]
                        for place_type in ("cafe", "night_club", None)
                    ),
                ]
            ),
        }
        categories = [
            {"title": rng.choice([None, "Soup", "soup", f"Dish {rng.randrange(40)}"])}
            for _ in "abc"
        ]
        business = {
            "id": "b",
            "rating": 4,
            "price": "$",
            "categories": rng.choice([None, [], categories, categories]),
        }
        valid_json = json.dumps(
            {
                "status": rng.choice(["OK"] * 6 + ["ZERO_RESULTS", None]),
                "results": rng.choice(
                    [None, [], *[[place, {"types": ["restaurant"]}]] * 6]
                ),
                "businesses": rng.choice(
                    [None, [], *[[business, {"id": "other"}]] * 6]
                ),
            }
        )
        body = rng.choice(
            [None, "", "[]", valid_json[:-9], valid_json + "}", *[valid_json] * 15]
        )
        status = rng.choice([None, 429, 500, *[200] * 9])
        rows.append(
            (i, rng.choice(["places", "reviews"]), "shop 9", "60601", status, body)
        )
    return rows


def _make_score_log(rng: Random) -> list[tuple]:
    def random_score() -> float | None:
        return (
            rng.choice([None, NAN, -0.25, 1.5])
            if rng.random() < 0.04
            else rng.randrange(9) / 8
        )

    return [
        (
            str(95 + i),
            _random_place_id(rng),
            _random_date(rng),
            rng.choice([None, 0, 1, 5]),
            *(random_score() for _ in "abcd"),
            failed,
        )
        for i, failed in enumerate(rng.choices([None, True, False, False], k=700))
    ]


def _make_chunk_metrics(rng: Random) -> list[tuple]:
    def random_flags() -> list[bool]:
        return [rng.random() < 0.3 for _ in "abc"]

    timestamps = (NOON - timedelta(minutes=30 * rng.randrange(60)) for _ in range(400))
    return [
        (
            1,
            rng.choice([0, 0, 9000, 10000]),
            1000,
            rng.randrange(3),
            rng.random(),
            *random_flags(),
            ts,
        )
        for ts in timestamps
    ]


def _make_stage_messages(rng: Random) -> list[tuple]:
    events = [
        None,
        "",
        "extractor_completed",
        "cleaner_completed",
        "Cleaner_completed",
        "loader_parquet_completed",
    ]
    field_choices = (
        [None, "2025-01-06"],
        events,
        [None, "", "cleaner", "a/é=.."],
        [None, "", "1.5", "-2", "1e3", " 4", "NaN"],
    )
    message_ids = rng.sample(range(1000), 150)
    return [
        (
            message_id,
            rng.choice([1, rng.randrange(40)]),
            *map(rng.choice, field_choices),
            None,
            NOON,
        )
        for message_id in message_ids
    ]


def _make_bucket_files() -> list[tuple]:
    def make_checkpoint_csv(*place_types: tuple[str, str]) -> str:
        return to_csv_text(
            schemas.CHECKPOINT_COLUMNS,
            *(["a, b", "", "", 4.5, 2, 7, "", p, "x", t] for p, t in place_types),
        )

    def make_report_csv(*rows: tuple) -> str:
        return to_csv_text(
            schemas.RISK_REPORT_COLUMNS,
            *([name, "x", code, "p", score] for name, code, score in rows),
        )

    valid_rows = [('a, "b"', "1", "0.9"), ("c", "2", "0.90"), ("d", "3", "0.1")]
    features = [
        {"properties": {"zip": zip_code}}
        for zip_code in ("60601", "60601", "77777", 60602, None)
    ] + [{}]
    files_by_folder = {
        "clean_rows": {
            "a.json": '{"inspection_id":"1","zip":"00606","violation_codes":[]}\n \n{"inspection_date":"2015-02-30"}\n',
            "b.json": '{"ward":3,"inspection_date":"2015-01-02"}\r\n' * 2
            + '{"inspection_date":"2015-01-02T00"}',
            "c.json": '{"inspection_id":"2","follow_up":true}\n{"inspection_id":',
            "d.json": '{"inspection_id":"3"}\n[{"inspection_id":"4"}]',
            "e.json": " \n",
        },
        "checkpoints": {
            "B.csv": make_checkpoint_csv(
                ("p1", "['bar', \"night_club\"]"),
                ("p1", "['cafe']"),
                ("", "['bar']"),
                ("hot", ""),
            ),
            "a.csv": make_checkpoint_csv(
                ("p1", "['bakery']"), ("p2", "['bar', 'caf"), ("new3", "['bakery']")
            )
            + "\nshort,row\n",
            "c.txt": make_checkpoint_csv(("p3", "['bar']")),
        },
        "reports": {
            "same_run1.csv": make_report_csv(*valid_rows),
            "same_run2.csv": make_report_csv(*valid_rows),
            "moved_run1.csv": make_report_csv(*valid_rows) + "\n",
            "moved_run2.csv": make_report_csv(*reversed(valid_rows)),
            "odd_run1.csv": make_report_csv(
                valid_rows[0], valid_rows[0], valid_rows[0], ("", "", "")
            ),
            "odd_run2.csv": make_report_csv(valid_rows[0], ("e", "4", "1e-3"))
            + "lonely\n",
            "bare_run1.csv": make_report_csv(),
            "bare_run2.csv": "",
            "single_run1.csv": make_report_csv(*valid_rows),
            "unset_run1.csv": make_report_csv(*valid_rows),
        },
        "report_configs": {
            **{
                f"{name}_run{run}.json": '{"top_n": 3}'
                for name in ("same", "moved", "odd", "bare")
                for run in (1, 2)
            },
            "single_run1.json": '{"top_n": "3"}',
        },
        "maps": {
            "zips.geojson": json.dumps({"features": features}),
            "cut.geojson": '{"features": [{"prop',
        },
    }
    return [
        (name, folder, NOON, content)
        for folder, files in files_by_folder.items()
        for name, content in files.items()
    ]


def make_edge_case_tables() -> dict[str, list]:
    """Build small input tables with nulls, ties, malformed documents and hot keys that hold a third of the rows."""
    rng = Random(7)
    return {
        "api_pages": _make_api_pages(),
        "raw_inspections": _make_raw_records(rng),
        "batch_manifests": _make_manifests(),
        "stored_inspections": _add_versions_and_skew(
            _make_stored_inspections(rng, 400), _make_stored_inspections(rng, 60)
        ),
        "violation_code_sheet": [
            (1, ""),
            (2, ' a, "b"\né '),
            *((code, f"rule {code}") for code in range(3, 64)),
        ],
        "inspection_events": _add_versions_and_skew(
            _make_events(rng, 500), _make_events(rng, 60)
        ),
        "restaurant_profile": _add_versions_and_skew(
            _make_profiles(rng, 120), _make_profiles(rng, 20)
        ),
        "lookup_responses": _make_lookup_responses(rng),
        "score_log": _make_score_log(rng),
        "chunk_metrics": _make_chunk_metrics(rng),
        "stage_events": _make_stage_messages(rng),
        "bucket_files": _make_bucket_files(),
    }


def make_learnable_tables() -> dict[str, list]:
    """Build the edge-case tables with more rows and two signals for models to learn.

    A business's violations usually persist between inspections, and half of the places have a high failure rate.
    """
    rng = Random(11)
    inspections = _make_stored_inspections(rng, 3000)
    events = _make_events(rng, 3000)
    is_noncompliant = False
    for row in sorted(
        inspections,
        key=lambda row: (
            row["dba_name"],
            str(row["inspection_date"]),
            row["inspection_id"],
        ),
    ):
        is_noncompliant ^= rng.random() < 0.08
        row["violation_codes"] = (
            [38, None, 7, 7] if is_noncompliant else rng.choice([None, [], [55]])
        )
    for row in events:
        failed = rng.random() < (
            0.9 if sum(map(ord, row["place_id"] or "")) % 2 else 0.1
        )
        row["result"] = "fail" if failed else rng.choice([None, "pass", "Fail"])
        row["num_violations"] = rng.choice(
            [None, *(range(3, 12) if failed else range(5))]
        )
    return {
        **make_edge_case_tables(),
        "stored_inspections": _add_versions_and_skew(
            inspections, _make_stored_inspections(rng, 30)
        ),
        "inspection_events": _add_versions_and_skew(events, _make_events(rng, 30)),
    }
