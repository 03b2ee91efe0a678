"""A synthetic test dataset consisting mostly of edge cases.

Values are sampled from short lists, so ties and duplicates are common. The first value of a list is
drawn a third of the time, which makes it a hot key. IDs are sparse, unordered and may be negative.
"""

import csv
import io
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from lotline.model.feed import HEADERS, NUMERIC_COLUMNS, PRICES
from lotline.model.tables import TRADES

MAX_LENGTH_TEXT = "\U0001f3e1" * 255

TITLES = [
    "1 Elm St",
    "1 Elm St ",
    " 1 Elm St",
    "1 ELM ST",
    "1 Élm St",
    "1 E\u0301lm St",
    "1\xa0Elm St",
    "1 Elm Str",
    "01 Elm St",
    "Elm St",
    " ",
    '2 "Oak", Rd\\',
    "3 Ash\r\nWay",
    MAX_LENGTH_TEXT,
    *(f"{n % 4 + 1} Birch Lane Unit {n * n}" for n in range(60)),
]
INVALID_TITLES = [None, "", "nan", "N/A", MAX_LENGTH_TEXT + "x"]
TEXT_VALUES = {
    "address": [
        "1 Elm St",
        None,
        "",
        "  ",
        " None ",
        " NA ",
        "1, ELM st.",
        "\t2 Oak\u3000",
        MAX_LENGTH_TEXT,
    ],
    "city": ["Aton", None, "", " ", "aton", "Béton", "\U0001f3e1", "�"],
    "state": ["TX", None, "", " ", "tx", "TX ", "NY", "\xa0NY"],
    "zip_code": ["00501", "00501", "00501", None, "", " ", "73301", " 00501-1234 "],
    "property_type": [
        "Single Family",
        "Single Family",
        None,
        "",
        " ",
        "Condo",
        "condo",
    ],
    "parking": ["Garage", None, "", "None", "p" * 100],
}
INTEGER_VALUES = {
    "year_built": [1999, None, -5, 0, 1969, 1970, 2019, 2020, 2**31 - 1],
    "bedrooms": [3, None, 0, -1, 4],
    "bathrooms": [2, None, 0],
    "sqft_total": [
        1200,
        None,
        0,
        -(2**31),
        1,
        1100,
        1300,
        2**31 - 1,
        *range(1190, 1211, 2),
    ],
    "sqft_basement": [None, 0, 400],
}
NUMBER_CELLS = [
    "250000",
    None,
    "",
    " ",
    "NaN",
    "inf",
    "1e999",
    "1d",
    "0x1p3",
    "1_000",
    "$5",
    "1,200",
    ".",
    "e5",
    "１２",
    "\xa05",
    "0",
    "-0",
    "-5",
    "-0.001",
    "-1e40",
    "0.004",
    "0.005",
    "0.125",
    "1.005",
    ".5",
    "2.",
    "+3",
    "3.0",
    "1.2E+03",
    " 12\t",
    "7\n",
    "1800",
    "1800.5",
    "1801",
    "99999999.99",
]
OVERSIZE_CELLS = [
    "99999999.995",
    "2147483647.9",
    "2147483648",
    "9999999999.994",
    "1e10",
    "1e40",
]
AMOUNTS = [
    *map(
        Decimal,
        "100000 0 -1 -0.5 0.01 95000 95000.01 90000 110000 1234.5 500 500.01".split(),
    ),
    *map(
        Decimal,
        "50000 50000.01 400000 400000.01 9999999999.99 100001 100002 2000".split(),
    ),
    None,
]
DUES = [*map(Decimal, "100 100.01 0 -3 12.5 99999999.99".split()), None]
FREQUENCIES = ["Annual", "Quarterly", None, "", "q" * 51]
FIELD_COUNT_OFFSETS = [0, 0, 1, -3]
DATES = [
    date(2023, 3, 31),
    None,
    date(1, 1, 1),
    date(2021, 3, 30),
    date(2021, 3, 31),
    date(2022, 3, 31),
    date(2022, 4, 1),
    date(2023, 2, 28),
    date(2023, 3, 1),
    date(2024, 2, 29),
    date(2024, 3, 31),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(9999, 12, 31),
]
# Includes a timestamp that falls in New York's daylight saving time gap.
TIMESTAMPS = [
    datetime(2024, 12, 1),
    datetime(2024, 12, 1) - timedelta(microseconds=1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 3, 15),
    datetime(1969, 12, 31),
]
VALUATION_TYPES = [
    "List Price",
    None,
    "",
    "list price",
    "Rental Value",
    "a/b=c",
    "t" * 300,
    *(price.valuation_type for price in PRICES * 3),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_skewed(options: Sequence):
        return options[0] if rng.random() < 1 / 3 else rng.choice(options)

    def assign_ids(id_column: str, rows: list[dict]) -> list[dict]:
        ids = rng.sample(range(-50, 5 * len(rows)), len(rows))
        return [
            {id_column: n * (2**48 if n % 3 == 0 else 1), **row}
            for n, row in zip(ids, rows)
        ]

    def generate_attributes() -> dict:
        return {
            name: sample_skewed(options)
            for name, options in {**TEXT_VALUES, **INTEGER_VALUES}.items()
        }

    def generate_child_rows(count: int, **options: Sequence) -> list[dict]:
        options = {
            "property_id": TITLES + INVALID_TITLES,
            "created_at": [*TIMESTAMPS, None],
            **options,
        }
        return assign_ids(
            "id",
            [{k: sample_skewed(v) for k, v in options.items()} for _ in range(count)],
        )

    def generate_feed_row() -> dict:
        row = {column.name: sample_skewed(NUMBER_CELLS) for column in NUMERIC_COLUMNS}
        row |= {
            name.removesuffix("_code"): sample_skewed(options)
            for name, options in TEXT_VALUES.items()
        }
        row |= {
            "property_title": sample_skewed(TITLES + INVALID_TITLES),
            "hoa_flag": sample_skewed([None, "Yes", " no ", "NULL", "f" * 50]),
            "source": sample_skewed(["Broker", " Broker", "broker", None, "nan"]),
            "notes": sample_skewed([None, 'a "b",\r\nc\\', "n" * 5000]),
        }
        if rng.random() < 0.15:
            row[rng.choice(NUMERIC_COLUMNS).name] = rng.choice(OVERSIZE_CELLS)
        if rng.random() < 0.05:
            row[rng.choice(["zip", "parking", "hoa_flag"])] = "x" * 101
        return row

    def generate_delivery() -> dict:
        header = rng.sample([*HEADERS, "Zip", "HOA", "city", ""], rng.randint(20, 33))
        buffer = io.StringIO()
        records = [
            [*(row.get(name.lower()) for name in header), "more"][
                : len(header) + sample_skewed(FIELD_COUNT_OFFSETS)
            ]
            for row in rng.sample(feed, 9)
        ]
        for fields in [header, *records]:
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(
                buffer, quoting=quoting, lineterminator=sample_skewed(["\n", "\r\n"])
            ).writerow(fields)
            buffer.write(sample_skewed(["", "", "\n", "\r\n"]))
        full_text = sample_skewed(["", "\ufeff"]) + buffer.getvalue()
        content = sample_skewed(
            [
                full_text,
                full_text,
                full_text.rstrip("\r\n"),
                full_text.partition("\n")[0].strip(),
                "",
            ]
        )
        name = sample_skewed(["a.csv", "b/c.csv"])
        return {"file_name": name, "delivered_at": TIMESTAMPS[0], "csv_text": content}

    feed = [generate_feed_row() for _ in range(250)]
    feed += [{**row, "source": "Agent"} for row in rng.choices(feed, k=50)]
    attribute_sets = [generate_attributes() for _ in range(3)] + [
        dict.fromkeys(generate_attributes())
    ]
    stored_titles = [
        TITLES[0],
        *rng.sample([*TITLES[1:], "", "nan", MAX_LENGTH_TEXT + "x"], 55),
    ]
    properties = [
        {
            "property_id": title,
            "pool": sample_skewed([None, "y" * 51]),
            "updated_at": sample_skewed([*TIMESTAMPS, None]),
        }
        | sample_skewed(
            [attribute_sets[0], generate_attributes()] + [generate_attributes()] * 4
        )
        for title in stored_titles
    ]
    change_types = ["update", "insert", "delete", "Update"]
    change_events = [
        {
            "property_id": sample_skewed(TITLES),
            "change_type": sample_skewed(change_types),
            "changed_at": sample_skewed(TIMESTAMPS),
        }
        | sample_skewed(attribute_sets)
        for _ in range(200)
    ]
    changes = assign_ids("change_id", change_events)
    return {
        "feed": assign_ids("source_row", feed),
        "deliveries": assign_ids("file_id", [generate_delivery() for _ in range(20)]),
        "changes": changes + rng.choices(changes, k=30),
        "properties": assign_ids("id", properties),
        "hoa_details": generate_child_rows(90, dues=DUES, frequency=FREQUENCIES),
        "rehab_estimates": generate_child_rows(
            150,
            estimate_amount=AMOUNTS,
            calculation_amount=AMOUNTS,
            scope=[None, "", "roof", "s" * 40_000],
            **{f"{trade}_needed": ["Yes", "yes", None] for trade in TRADES},
        ),
        "valuations": generate_child_rows(
            2500,
            valuation_type=VALUATION_TYPES,
            estimated_value=AMOUNTS,
            source=["Market", None, ""],
            valuation_date=DATES,
            confidence_score=[None, *map(Decimal, ["0", "1", "1.01", "-0.01"])],
        ),
    }
