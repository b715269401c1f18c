"""Generate small edge-case tables with nulls, duplicates, ties and boundary values.

All names, addresses and corrupted records are synthetic test data.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from tillhouse.entities import CUSTOMER, ORDER, PRODUCT, Entity

NAN, INFINITY = float("nan"), float("inf")
_IDS = [None, -(2**63), 0, 2**63 - 1, *range(1, 22)]
_DAYS_AGO = [
    0,
    1,
    2,
    3,
    30,
    31,
    60,
    61,
    90,
    91,
    120,
    121,
    200,
    367,
    368,
    400,
    470,
    1462,
    1463,
]
_DATES = [None, date(1582, 10, 10), date(1970, 1, 1)]
_DATES += [date(2024, 1, 2) - timedelta(days) for days in _DAYS_AGO]
_LOAD_TIMES = [
    datetime(1969, 12, 31, 23),
    datetime(2020, 1, 2, 4),
    datetime(2022, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 1, 1),
    datetime(2023, 1, 2),
    datetime(2023, 9, 24, 2, 30),
    datetime(2023, 11, 1, 23),
    datetime(2023, 11, 2),
    datetime(2023, 12, 1),
    datetime(2024, 1, 1, 4),
    datetime(2024, 1, 4, 4),
]
_FIELD_VALUES = {
    CUSTOMER: {
        "customer_id": [*_IDS, *range(100, 130)],
        "name": [None, "", " Ada ", "Zoë", "日本"],
        "email": [None, " ", "nobody", "x@y.invalid", " A1@Shop.example "] * 9
        + [f"a{number}@shop.example" for number in range(90)],
        "country": [None, "", "France", "france", "Österreich"],
        "customer_type": [
            None,
            " reg ",
            "R",
            "Regular",
            "Premium",
            "prem",
            "\tP",
            "P\xa0",
            "vip",
        ],
        "registration_date": [None, date(2019, 1, 1)],
        "age": [None, -1, 17, 18, 24, 25, 34, 35, 44, 45, 54, 55, 120, 121],
        "gender": [None, "m", " Female ", "Male", "Other", "x"],
        "total_purchases": [None, -1, 0, 1, 7, 10**12],
    },
    PRODUCT: {
        "product_id": _IDS,
        "name": [None, "", "Kite", "kite", 'Mug "XL", blue', "🧸"],
        "category": [None, "", "Toys", "toys", "Toys ", "Élan"],
        "brand": [None, "Acme"],
        "price": [None, -1.0, 0.0, 1.005, 5.0, 10.0, 19.99, NAN, INFINITY],
        "stock_quantity": [None, -1, 0, 1, 40],
        "rating": [None, -1.0, 0.0, 4.5, 5.0, 5.1, NAN],
        "is_active": [None, False, True, True],
    },
    ORDER: {
        "customer_id": [*_IDS, 900, *[1] * 12],
        "payment_method": [None, "", "Card", "card", "x" * 3000],
        "product_id": [*_IDS, 900, *[1, 2, 3] * 6],
        "quantity": [None, -1, 0, 1, 1, 2, 10**12],
        "store_type": [None, "", " ", "Online", " ONLINE ", "Kiosk", "\tkiosk"],
        "total_amount": [None, -5.0, 0.0, NAN, INFINITY, 0.001, 1e9]
        + [0.1, 0.2, 1.005, 2.675, 5.0, 10.0, 10.0] * 4,
        "transaction_date": _DATES,
        "transaction_id": [
            None,
            None,
            "",
            "t1",
            "T1 ",
            *(f"T{number}" for number in range(700)),
        ],
    },
}
_MALFORMED_VALUES = ["x", "1,5", "9" * 20 + "x", "2023-02-30", "01/02/2020", "maybe"]


def _generate_record(rng: Random, entity: Entity) -> dict:
    return {
        name: rng.choice(choices) for name, choices in _FIELD_VALUES[entity].items()
    }


def _generate_bronze_rows(rng: Random, entity: Entity, num_rows: int) -> list[dict]:
    rows = [
        _generate_record(rng, entity)
        | {
            "source_file_name": f"{entity.prefix}{rng.choice('aaB￮🧸')}{entity.extension}",
            "source_file_row_number": row_number,
            "ingestion_timestamp": rng.choice(_LOAD_TIMES),
        }
        for row_number in range(1, num_rows + 1)
    ]
    for row in rng.sample(rows, num_rows // 3):
        row[entity.key] = _FIELD_VALUES[entity][entity.key][5]
    return rng.sample(rows, num_rows) + rng.sample(rows, num_rows // 10)


def _generate_landed_files(rng: Random, entity: Entity) -> dict[str, list[dict]]:
    """Generate records keyed by file name. About one in five has a malformed value."""
    names = [
        f"{entity.prefix}{stem}{entity.extension}"
        for stem in ("a", "new 1", "2024/n+%20é")
    ]
    names += [f"Archive/{names[1]}", f"{names[1]}.tmp", names[1].upper()]
    files = {name: [_generate_record(rng, entity) for _ in range(25)] for name in names}
    for record in (record for records in files.values() for record in records):
        if rng.random() < 0.3:
            record[rng.choice(list(record))] = rng.choice(_MALFORMED_VALUES)
    return files


def _generate_landed_customers(rng: Random) -> list[dict]:
    def format_field(value) -> str:
        return rng.choice(["NULL", "null", ""]) if value is None else str(value)

    rows = []
    for name, records in _generate_landed_files(rng, CUSTOMER).items():
        header = rng.choice(
            [",".join(CUSTOMER.fields), ",".join(CUSTOMER.fields).upper(), "id"]
        )
        lines = [
            header,
            "",
            *(",".join(map(format_field, r.values())) for r in records),
            "7,cut",
            header,
        ]
        for line_number, line in enumerate(lines, start=1):
            rows.append(
                {"file_name": name, "line_number": line_number, "line_text": line}
            )
    return rows


def _generate_landed_products(rng: Random) -> list[dict]:
    contents = {}
    for name, records in _generate_landed_files(rng, PRODUCT).items():
        extra_elements = [
            None,
            17,
            "{}",
            [],
            {},
            {"Product_ID": 4, "price": "2.5", "is_active": "true"},
        ]
        text = json.dumps([*extra_elements, *records], indent=rng.choice([None, 2]))
        contents[name] = text.replace("NaN", '"NaN"').replace("Infinity", "{}").encode()
    edge_cases = [
        b"",
        b"[]",
        b"17",
        b'[{"product_id": 1',
        b'{"product_id": 77, "name": "Caf\xe9 1"}',
    ]
    contents |= {
        f"Product/odd{index}.json": content for index, content in enumerate(edge_cases)
    }
    return [
        {"file_name": name, "content": content} for name, content in contents.items()
    ]


def _generate_landed_orders(rng: Random) -> list[dict]:
    rows = []
    for name, records in _generate_landed_files(rng, ORDER).items():
        for record_number, record in enumerate(records, start=1):
            string_record = {k: v if v is None else str(v) for k, v in record.items()}
            ids = {key: rng.choice(_IDS) for key in ("customer_id", "product_id")}
            rows.append(
                string_record
                | ids
                | {"file_name": name, "record_number": record_number}
            )
    return rows


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the six input tables. Each bronze table has a hot key with a third of its rows."""
    rng = Random(seed)
    return {
        "raw_customer": _generate_bronze_rows(rng, CUSTOMER, 150),
        "raw_product": _generate_bronze_rows(rng, PRODUCT, 150),
        "raw_order": _generate_bronze_rows(rng, ORDER, 1200),
        "landing_customer": _generate_landed_customers(rng),
        "landing_product": _generate_landed_products(rng),
        "landing_order": _generate_landed_orders(rng),
    }
