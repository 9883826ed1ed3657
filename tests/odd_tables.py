"""Small input tables of edge cases. All data is synthetic, including the malformed CSV lines.

The tables cover nulls, duplicates, frequent ties, extreme values, timestamps around midnight and before 1970,
strings that differ only in case, whitespace or Unicode normalization, and key skew from a guest account
that makes up a third of each log.
"""

import datetime as dt
import random

from holdfast.sources.schemas import ATTRIBUTES, CUSTOMER_COLUMNS
from tests.support import parse_utc

GUEST_CUSTOMER_ID = "CUST_0000001"
INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "gadgets",
    "Gadgets ",
    "Café",
    "Cafe\u0301",
    'a,"b"\\',
    "two\nlines",
    "\uff5e",
    "\U0001f600",
]
TYPICAL_VALUES = {
    "age": range(18, 75),
    "gender": ["F", "M"],
    "category": ["Gadgets", "Gadgets", "Apparel", "Pantry"],
    "purchase_amount": [5.0, 12.25, 38.91, 99.99, 100.0, 100.01, 250.5],
    "quantity": range(1, 10),
    "rating": range(1, 6),
    "review_length": [10, 100, 499],
    "days_since_last_purchase": [0, 30, 59, 60, 90, 91, 200, 364],
    "total_past_purchases": [0, 4, 5, 20, 21, 99],
    "returns": range(10),
    "discount_used": [0, 1],
    "payment_method": ["Wallet", "Voucher"],
    "device": ["Phone", "Laptop"],
    "is_member": [0, 1],
    "purchase_date": [
        dt.date(2020, 1, 1) + dt.timedelta(days) for days in range(0, 1826, 73)
    ],
    "churned": [0, 0, 1],
}
EDGE_CASE_VALUES = {
    "string": EDGE_CASE_TEXTS,
    "int": [-1, 0, 2, 131, 1_000_000],
    "double": [-24.99, -1.0, 0.0, -0.0, 0.001, 4999.99],
    "date": [dt.date(1970, 1, 1), dt.date(1969, 12, 31), dt.date(2099, 12, 31)],
}

VALID_CSV_LINE = (
    "CUST_2000001,30,F,Pantry,15.94,1,3,103,220,61,3,1,Wallet,Laptop,1,2020-11-18,1"
)
EDGE_CASE_FIELDS = [
    *["", '""', '"7"', "+7", "007", "-0", " 7", "7 ", "7\t", "7.0", "7.", ".5", "."],
    *["1e3", "1E+400", "1e-400", "1d", "0x1"],
    *[
        "NaN",
        "Infinity",
        "2147483647",
        "2147483648",
        "-2147483648",
        "9223372036854775808",
        "\u0667",
        "forty",
    ],
    *[
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "0000-01-01",
        "1500-03-01",
        "31/12/2023",
        "2024-02-29T00",
        "2024-02-29 ",
    ],
    *[
        '"a,b"',
        '"a""b"',
        '""""',
        '"""',
        'a"b',
        '"a"b',
        '"a',
        "a\\",
        '"a\\"',
        "#a",
        "\U0001f600",
        "x" * 5000,
    ],
]


def build_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_value(column: str):
        draw = rng.random()
        return (
            None
            if draw < 0.015
            else rng.choice(
                EDGE_CASE_VALUES[CUSTOMER_COLUMNS[column]]
                if draw < 0.05
                else TYPICAL_VALUES[column]
            )
        )

    def sample_attributes(columns=ATTRIBUTES) -> dict:
        return {column: sample_value(column) for column in columns}

    def sample_customer_id() -> str | None:
        known_id = f"CUST_{rng.randrange(2, 90):07d}"
        unknown_id = f"NEW_{rng.randrange(25)}"
        return rng.choices(
            [GUEST_CUSTOMER_ID, None, "", known_id, unknown_id], [33, 3, 1, 50, 13]
        )[0]

    def sample_timestamp(start: str, days: int) -> dt.datetime:
        offset = rng.choice(
            [dt.timedelta(0), dt.timedelta(microseconds=-1), dt.timedelta(hours=13)]
        )
        return parse_utc(start) + dt.timedelta(rng.randrange(days)) + offset

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 40
        rng.shuffle(rows)
        return rows

    records = [
        {
            "customer_id": f"CUST_{n:07d}",
            **sample_attributes(),
            "churned": sample_value("churned"),
        }
        for n in range(1, 401)
    ]
    records[-1] |= {
        "total_past_purchases": INT_MAX,
        "days_since_last_purchase": INT_MIN,
        "churned": None,
    }

    def make_update(update_id: int) -> dict:
        is_deleted = rng.random() < 0.2
        unchanged_record = rng.choice(records[1:90]) if rng.random() < 0.15 else {}
        record = (
            {}
            if is_deleted
            else {
                **sample_attributes(),
                "churned": sample_value("churned"),
                **unchanged_record,
            }
        )
        timestamps = {
            "changed_at": sample_timestamp("2025-01-01", 40),
            "received_at": sample_timestamp("2025-01-01", 90),
        }
        return {
            "update_id": update_id,
            "customer_id": sample_customer_id(),
            **timestamps,
            "is_deleted": is_deleted,
            **record,
        }

    def make_score(score_id: int) -> dict:
        model = rng.choices(
            ["linear", "Linear", "tied", "flat", "blind", "loyal"], [8, 4, 6, 3, 1, 1]
        )[0]
        label = {"blind": None, "loyal": 0}.get(
            model, rng.choices([0, 1, None, 2], [55, 35, 8, 2])[0]
        )
        signal = min(1.0, 0.25 * (label == 1) + 0.8 * rng.random())
        base_score = {"flat": 0.33, "tied": round(signal, 1)}.get(model, signal)
        return {
            "score_id": score_id,
            "model_name": model,
            "customer_id": sample_customer_id(),
            "scored_at": sample_timestamp(
                rng.choices(["1969-12-29", "2024-11-25", "2024-12-30"], [2, 49, 49])[0],
                3,
            ),
            "score": (
                base_score
                if model == "flat" or rng.random() < 0.9
                else rng.choice([None, None, 0.0, 1.0, -0.5, 1.5])
            ),
            "prediction": rng.choices([int(base_score > 0.5), None, 2], [94, 4, 2])[0],
            "churned": label,
        }

    def make_purchase(purchase_id: int) -> dict:
        purchased_at = sample_timestamp("2022-01-01", 2) + dt.timedelta(
            rng.choice([0, 30, 45, 90, 91]) * rng.randrange(9)
        )
        delay = rng.choice(
            [
                dt.timedelta(0),
                dt.timedelta(hours=168),
                dt.timedelta(hours=168, microseconds=1),
                dt.timedelta(-1),
            ]
        )
        return {
            "purchase_id": purchase_id,
            "customer_id": sample_customer_id(),
            "purchased_at": None if rng.random() < 0.03 else purchased_at,
            "received_at": purchased_at + delay,
            **sample_attributes(
                [
                    "category",
                    "purchase_amount",
                    "quantity",
                    "rating",
                    "discount_used",
                    "payment_method",
                    "device",
                ]
            ),
            "review_text": rng.choice([None, *EDGE_CASE_TEXTS]),
        }

    purchases = [make_purchase(n) for n in range(600)]

    def make_return(return_id: int) -> dict:
        purchase = purchases[1] if rng.random() < 0.33 else rng.choice(purchases)
        window = dt.timedelta(hours=720)
        delay = rng.choice(
            [
                0 * window,
                window / 7,
                window,
                window + dt.timedelta(microseconds=1),
                dt.timedelta(microseconds=-1),
            ]
        )
        returned_at = (purchase["purchased_at"] or purchase["received_at"]) + delay
        return {
            "return_id": return_id,
            "purchase_id": rng.choices(
                [purchase["purchase_id"], None, 10_000 + return_id], [90, 5, 5]
            )[0],
            "returned_at": None if rng.random() < 0.05 else returned_at,
            "received_at": returned_at,
        }

    requests = [
        {
            "request_id": n,
            "customer_id": sample_customer_id(),
            "requested_at": sample_timestamp("2025-01-01", 5),
            **sample_attributes(),
        }
        for n in range(300)
    ]
    requests[5] |= {"category": "Never Seen", "device": "Watch"}
    terms = [
        ("intercept", None, -1.0),
        ("intercept", "ignored", 0.25),
        ("is_inactive", None, 0.8),
        ("is_inactive", None, 0.1),
        ("rating", None, -0.08),
        ("rating", "4", 9.0),
        ("return_rate", None, 0.1),
        ("purchase_year", None, 0.0001),
        ("log_purchase", None, 0.09),
        ("purchase_date", None, 9.0),
        ("customer_id", GUEST_CUSTOMER_ID, 9.0),
        ("unknown_input", None, 9.0),
        ("category", None, 9.0),
        ("category", "Gadgets", 0.3),
        ("category", "Gadgets", 0.02),
        ("category", "", -0.2),
        ("device", "Phone", -0.05),
    ]
    return {
        "customer_records": records,
        "customer_csv_lines": _generate_csv_lines(rng),
        "customer_updates": add_duplicates(
            [make_update(n) for n in rng.sample(range(10_000), 400)]
        ),
        "scoring_requests": add_duplicates(requests),
        "score_log": add_duplicates([make_score(n) for n in range(1500)]),
        "purchase_log": add_duplicates(purchases),
        "return_log": add_duplicates([make_return(n) for n in range(200)]),
        "model_weights": [
            dict(zip(("term_id", "input_name", "match_value", "weight"), (n, *term)))
            for n, term in enumerate(terms)
        ],
    }


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    header = ",".join(CUSTOMER_COLUMNS)
    valid_fields = VALID_CSV_LINE.split(",")
    edge_case_lines = [
        ",".join([*valid_fields[:index], field, *valid_fields[index + 1 :]])
        for field in EDGE_CASE_FIELDS
        for index in (0, 1, 3, 4, 15, 16)
    ]
    malformed_lines = [
        "",
        " ",
        header,
        VALID_CSV_LINE + ",",
        VALID_CSV_LINE[:-2],
        VALID_CSV_LINE.replace(",", ";"),
        "," * 16,
    ]
    files = {
        "mixed.csv": [
            header,
            *edge_case_lines,
            *malformed_lines,
            *[VALID_CSV_LINE] * 3,
        ],
        "only header.csv": [header],
        "no header.csv": [VALID_CSV_LINE, VALID_CSV_LINE],
        "empty header.csv": ["", VALID_CSV_LINE],
        "unsound header.csv": ['a,"b', "1,2"],
        "types.csv": [
            'i,"b ""x""",d,t,s,e,',
            "1,2147483648,1,2024-02-29,1,,",
            '"-2",3,2.5,,2024-02-29,"",',
            "too,few",
        ],
        **{
            f"single {n}.csv": ["x", field]
            for n, field in enumerate(EDGE_CASE_FIELDS[::3])
        },
    }
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    rng.shuffle(lines)
    return [
        dict(zip(("line_id", "file_name", "line_no", "raw_line"), (n, *line)))
        for n, line in enumerate(lines)
    ]
