"""A small test archive of mostly edge-case rows. All data, including the malformed text, is synthetic."""

import json
from datetime import date, datetime, timedelta
from random import Random

from tests.support import HEADER, day

MAX_LONG_ID = 2**63 - 1
CITIES = [
    None,
    None,
    "",
    " ",
    "---",
    "Paris",
    "PARIS",
    "paris",
    " Paris",
    "Pariss",
    "Prais",
    "Évry",
    "E\u0301vry",
    "EVRY",
    "Saint-Ouen",
    "Saint Ouen",
    "saint-ouen ",
    "Straße",
    "STRASSE",
    "Lyon",
    "Lyons",
    "Ay",
    "A",
    "東京",
    "Nice 🌴",
]
ADDRESSES = [
    None,
    "",
    " , ",
    "1 Rue Haute",
    "1, RUE  HAUTE ",
    "1 rue haute\n",
    "2 Rue Basse",
    "3 Av. du Parc",
    "3 Avenue du Parc",
    'Résidence "Les Pins", 4 Bd Neuf',
    "Bât. B,\r\n5 Quai Sud",
    "6 Rue\rCourte",
    "7 Chemin \\",
    '"',
    "# 8",
    "\ufeff9 Rue",
]
ZIPS = [
    None,
    "",
    " ",
    "75001",
    "75 001",
    " 75001",
    "75002",
    "1000",
    "01000",
    "69001",
    "F-69001",
    "99999",
    "75",
    "NA",
    "7500\n",
]
NAMES = [
    None,
    "",
    "★ ★",
    "Loft",
    "loft!",
    "Cosy loft",
    "Cosy loft near the old port",
    "cosy LOFT near the old port NEW",
    "Cosy flat near the old port",
    "Sunny room with view",
    "Sunny room with a view",
    "静かな 部屋",
    " ".join(f"word{n}" for n in range(40)),
    " ".join(f"word{n}" for n in range(3, 43)),
]
BASE_POSITIONS = [
    (2.35, 48.85),
    (2.36, 48.86),
    (2.38, 48.85),
    (4.83, 45.76),
    (179.9999, 10.0),
    (-179.9999, 10.0),
    (0.0, 89.9999),
    (-0.01, -0.01),
]
EDGE_CASE_POSITIONS = [
    None,
    (None, 48.0),
    (2.0, None),
    (0.0, 0.0),
    (-0.0, 0.0),
    (48.85, 200.0),
    (float("nan"), 1.0),
    (float("inf"), 1.0),
    (180.0, 10.0),
    (-180.0, 10.0),
    (120.0, 90.0),
    (0.0, -90.0),
]

VALID_LINES = [
    '{"id": 1, "host_id": 2}',
    '  {"host_id": "2", "id": "9223372036854775807", "city": "\\u00c9vry"}\t',
    '{"id": -5, "host_id": 0, "city": "", "name": "a \\"b\\"\\n\\\\", "coordinates": {}}',
    '{"id": "two", "id": 3, "host_id": 4, "city": "Lyon", "city": null}',
    '{"id": 4, "host_id": 4, "coordinates": "far", "coordinates": {"lon": "x", "lon": "2.5", "lat": 1e1, "alt": []}}',
    '{"id": 5, "host_id": 4, "name": 12, "room_type": true, "reviews_per_month": 3, "last_review": "2024-02-29"}',
    '{"id": 6, "host_id": 4, "name": "{not nested}", "city": "[Paris]", "coordinates": {"lon": 1, "lat": null}}',
    '{"\\u0069d": 7, "host_id": 4, "ID": "x", "City": {}, "perks": {"id": [], "id": 1}, "": null}',
    '{"id": 8,\n"host_id": 4, "name": "\\u007b\\"a\\": 1}", "minimum_nights": "-3"}',
]
INVALID_LINES = {
    "malformed": [
        "",
        "  ",
        "null",
        "12",
        '"text"',
        "[]",
        '[{"id": 1, "host_id": 2}]',
        "<html>504</html>",
        '{"id": 1, "host_id": 2',
        '{"id": 1, "host_id": 2} x',
        '{"id": 1, "host_id": 2}{"id": 2, "host_id": 2}',
        '{"id": 1, "host_id": 2},{"id": 2}',
        '{"id": 1, "host_id": 2}]}',
        '{}], "items": [{}, {"id": 1, "host_id": 2}',
        '{"id": 1, "host_id": 2,}',
        "{'id': 1, 'host_id': 2}",
        '{"id": 01, "host_id": 2}',
        '{"id": 1, "host_id": 2, "reviews_per_month": NaN}',
        '{"id": 1, "host_id": 2, "name": "a\tb"}',
        '{"id": 1, "host_id": 2, "extra": "\\x"}',
        '\ufeff{"id": 1, "host_id": 2}',
    ],
    "bad_type": [
        '{"id": 1.0, "host_id": 2}',
        '{"id": 1e2, "host_id": 2}',
        '{"id": "1.5"}',
        '{"id": true, "host_id": 2}',
        '{"id": 9223372036854775808, "host_id": 2}',
        '{"id": "", "host_id": 2}',
        '{"id": [1], "host_id": 2}',
        '{"id": 1, "host_id": 2, "last_review": "2023-02-30"}',
        '{"id": 1, "host_id": 2, "last_review": "2023-2-3"}',
        '{"id": 1, "host_id": 2, "updated_date": "2023-02-03T10:00"}',
        '{"id": 1, "host_id": 2, "updated_date": 20230203}',
        '{"id": 1, "host_id": 2, "name": {"en": "x"}}',
        '{"id": 1, "host_id": 2, "city": [], "name": "[a]"}',
        '{"id": 1, "host_id": 2, "coordinates": [1, 2]}',
        '{"id": 1, "host_id": 2, "coordinates": "{\\"lon\\": 1}"}',
        '{"id": 1, "host_id": 2, "coordinates": {"lon": "east"}}',
        '{"id": 1, "host_id": 2, "reviews_per_month": "NaN"}',
        '{"id": 1, "host_id": 2, "reviews_per_month": "1d"}',
        '{"id": 1, "id": "x", "host_id": 2}',
    ],
    "missing_id": [
        "{}",
        '{"id": null}',
        '{"Id": 1, "host_id": 2}',
        '{"id": 1, "id": null, "host_id": 2}',
    ],
    "missing_host_id": [
        '{"id": 1}',
        '{"id": 1, "host_id": null, "extra": {"host_id": 2}}',
    ],
}

UPLOADS = [
    "",
    "\ufeff",
    "\n\r\n",
    HEADER,
    f"\ufeff\n{HEADER}\r\n\r\n1,a,b,01000,2024-01-02",
    f"{HEADER}\n1,a\n,,,,\n \n",
    f'{HEADER}\n1,"a, ""b""\nc","",NA,2024-01-02\n2,x"y,NA,"0"1,2024-01-02\n',
    f'{HEADER}\n1,"open,b,c,2024-01-02\n',
    f"{HEADER}\n1,a,b,c,2024-01-02,\n",
    f'{HEADER}\n1,a,b,c,"2024-01-02""\n',
    '"id,address\n',
    "id,address,city,zip\n1,a,b,c\n",
    'zip,"id",id,city,note,created_at,address\n1,2,x,na,,2024-01-02,a\rb\n',
    "ID,address,city,zip,created_at\n",
    f"{HEADER}\n7,a,b,c,2024-01-02\n 007 ,a,b,c,2024-01-02\n",
    f"{HEADER}\n1.0,a,b,c,2024-01-02\n",
    f"{HEADER}\n1,a,b,c,2024-1-2\n",
    f'{HEADER}\n""\n',
    f"{HEADER}\n+1,a,b,c,2024-01-02\n-1,a,b,c,2024-01-02",
]


def build_edge_case_tables() -> dict[str, list]:
    rng = Random(7)
    choice = rng.choice
    listing_ids = [*range(1, 70), MAX_LONG_ID, 2**53 + 1, -3]

    def generate_listing() -> dict:
        lon, lat = choice(BASE_POSITIONS)
        jittered_position = (
            lon + choice([0, 0, 0.00005, 0.0006, 0.011]),
            lat - choice([0, 0.0001, 0.0005]),
        )
        position = (
            choice(EDGE_CASE_POSITIONS) if rng.random() < 0.15 else jittered_position
        )
        return {
            "id": choice(listing_ids),
            "name": choice(NAMES),
            "host_id": choice([1, 1, 2, 3, 4, MAX_LONG_ID]),
            "room_type": choice([None, "Room", "room"]),
            "minimum_nights": choice([None, -1, 1, 2, 3, 30, 2**53 + 1]),
            "number_of_reviews": choice([None, 0, 5, 40]),
            "last_review": choice([None, date(2022, 12, 31), date(2023, 1, 1)]),
            "reviews_per_month": choice([None, 0.0, -0.0, 1.5, float("nan")]),
            "calculated_host_listings_count": choice([None, 1, 40]),
            "availability_365": choice([None, -1, 0, 365, 366]),
            "updated_date": choice([None, day(1), day(2)]),
            "city": choice(CITIES),
            "coordinates": position and dict(zip(("lon", "lat"), position)),
        }

    def generate_address_fields() -> tuple:
        address = (
            choice(ADDRESSES)
            if rng.random() < 0.5
            else f"{rng.randrange(40)} Rue Longue"
        )
        return address, choice(CITIES), choice(ZIPS)

    listings = [generate_listing() for _ in range(260)]
    snapshot_dates = [
        date(2023, 10, 1),
        date(2023, 11, 29),
        date(2023, 11, 30),
        date(2023, 12, 28),
        day(9),
    ]
    snapshots = [
        {**row, "ds": ds}
        for ds, sample_fraction in zip(snapshot_dates, (0.6, 0.9, 0.9, 0.2, 0.7))
        for row in listings[:110]
        if rng.random() < sample_fraction
    ]
    batch_dates = [
        date(2023, 12, 13),
        date(2023, 12, 26),
        date(2023, 12, 28),
        date(2023, 12, 31),
        day(1),
        day(3),
        day(10),
    ]
    company_ids = [*range(1, 45), MAX_LONG_ID, -3]
    base_addresses = {
        company_id: generate_address_fields() for company_id in range(-3, 80)
    }

    lines = [
        (day(day_num), "France", line)
        for day_num in (2, 5, 6)
        for line in VALID_LINES[: day_num + 3] * 2
    ]
    lines += [
        (day(3), "France", line)
        for line in (VALID_LINES[0], INVALID_LINES["bad_type"][0])
    ]
    lines += [(day(8), "France", "")] + [
        (day(7), "France", json.dumps({"id": 1, "host_id": 1, "city": city}))
        for city in CITIES
    ]
    lines += [
        (day(choice([2, 4])), choice([None, "france", "France ", "Spain"]), line)
        for invalid_lines in INVALID_LINES.values()
        for line in invalid_lines
    ]

    def generate_file_records(day_num: int, raw_ids: list) -> list[tuple]:
        cities = [*CITIES, "NA", "#N/A N/A", "na", " NA"]
        return [
            (
                day(day_num),
                raw_id,
                choice([*ADDRESSES, "NULL"]),
                choice(cities),
                choice(ZIPS),
                str(day(day_num)),
            )
            for raw_id in raw_ids
        ]

    records = [
        *generate_file_records(
            1, ["100", " 1", "+2", "003 ", str(MAX_LONG_ID), *map(str, range(30, 70))]
        ),
        *generate_file_records(3, ["100", "101", "-3"]),
        *generate_file_records(
            4, ["7", " 007", "102", None, "", "NA", "1e3", "9223372036854775808", "5\n"]
        ),
        *generate_file_records(5, ["100", "102", "1"]),
        *generate_file_records(6, ["103"]),
        *[
            (day(6), str(104 + n), "a", "b", "c", created_at)
            for n, created_at in enumerate(
                [None, "", "2024-1-6", "2024-01-06 ", "2024-01-05"]
            )
        ],
        *generate_file_records(9, ["103", "101"]),
    ]
    uploads = [("2024-01-02.csv", content) for content in UPLOADS]
    uploads += [
        (name, HEADER)
        for name in (
            "2024-02-30.csv",
            "2024-01-02.CSV",
            "2024-01-02.csv\n",
            "old/2024-01-02.csv",
        )
    ]
    base_time = datetime(2023, 12, 27, 12)

    return {
        "listings": listings + listings[:15],
        "listing_snapshots": snapshots
        + snapshots[:10]
        + [{**generate_listing(), "ds": choice(snapshot_dates)} for _ in range(25)],
        "listing_exports": [(line_id, *line) for line_id, line in enumerate(lines)],
        "companies": [
            (
                company_id,
                *base_addresses.get(company_id, generate_address_fields()),
                choice([date(2023, 8, 31), date(2023, 11, 1), day(20)]),
                choice([None, day(2)]),
            )
            for company_id in company_ids
        ],
        "company_batches": [
            (
                company_id,
                *choice([base_addresses[company_id], generate_address_fields()]),
                ds,
            )
            for ds in batch_dates
            for company_id in rng.sample(range(20, 80), 25)
        ],
        "company_records": [
            (record_id, *record) for record_id, record in enumerate(records)
        ],
        "company_uploads": [
            (upload_id, *upload) for upload_id, upload in enumerate(uploads)
        ],
        "company_files": [
            ("2023-12-26.csv", base_time, HEADER),
            ("2023-12-27.csv", base_time + timedelta(days=1, microseconds=1), HEADER),
            ("2023-12-28.csv", base_time + timedelta(days=30), HEADER),
            ("2023-12-29.csv", base_time + timedelta(days=30), ""),
            ("2023-12-31.csv", base_time + timedelta(days=30), HEADER),
            ("2024-01-01.csv", base_time, HEADER),
            ("2024-01-10.csv", base_time + timedelta(days=14), HEADER),
            ("2024-01-03.csv.bak", base_time, HEADER),
            ("2024-02-30.csv", base_time, HEADER),
        ],
        "company_signups": [
            (1, None, None, None, date(2023, 7, 1)),
            (900, "", "", "", date(2023, 7, 1)),
            (901, ", ,", "CEDEX", "0", date(2023, 7, 2)),
        ],
        "postal_codes": [
            ("75001", "Paris", "75", "Capitale", 2.34, 48.86),
            ("75001", "Paris", "75", "Capitale", 2.34, 48.86),
            ("75001", "PARIS", "75", "Capitale", 2.40, 48.90),
            ("75002", "Paris", "75", "Capitale", 2.34, 48.86),
            ("75002", "Saint-Ouen", "93", "Capitale", None, 48.9),
            ("01000", "Évry ", "01", None, 5.2, 46.2),
            ("69001", "Lyon", "69", "unknown", 4.83, 45.76),
            ("69001", "Straße", "unknown", "unknown", 4.9, 45.7),
            ("99999", "Ay", "99", "Far", -179.95, 10.0),
            ("NA", "B", "99", "Far", 90.0, 89.95),
            ("", " ", "00", "Far", 500.0, 0.0),
        ],
    }
