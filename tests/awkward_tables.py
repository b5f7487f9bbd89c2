"""Generators for small random input tables with many ties, nulls, duplicates and boundary values.

All names, addresses and numbers are synthetic, and many are deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta

LOCATIONS = ["Poland", "POLAND", " poland", "China", "Côte", "CÔTE", "😀land", "ｚland"]
AGGREGATE_LOCATIONS = [
    "World",
    "High income",
    "Low Income",
    "income band",
    "Mid income ",
]
MALFORMED_NUMBERS = [
    "",
    " ",
    "n/a",
    "1,204",
    "12.0",
    "7\n",
    "\t7",
    "1 2",
    "+",
    "1e3",
    "٣",
    "1" * 16,
]
ADDRESSES = [
    *(
        None,
        None,
        None,
        "",
        " ",
        ",",
        "NO COMMA",
        "1 ELM ST,",
        ", X",
        "1 ELM ST, X",
        "1 elm st, x",
    ),
    *(
        "1  ELM ST , X ",
        "1 ELN ST, X",
        "1 EML ST, X",
        "1 ÉLM ST, X",
        "1 ELM ST, UNIT 2,  Y",
    ),
    *("😀 ELM ST, X", "ｚ ELM ST, X", "1 ELM\nST,\tX"),
]
OWNER_ADDRESSES = [
    *(
        None,
        "",
        "  ",
        "X, QX",
        "1 ELM ST, X, QX",
        "1 elm  st, x, qx ",
        "1 ELM ST,,QX",
        "...",
    ),
    *(
        "12 ST. VEX RD, X, QX",
        "1 N. ST. VEX RD, X, QX",
        "1 ELM ST, X, QX.",
        '[A], "B", C',
    ),
]
EXPORT_FIELDS = {
    "id": ["", "-4", "+4", " 4", "4.0", "x", "1" * 19, "9" * 18, '"17"', "007"],
    "text": [
        '""',
        '""""',
        '"a ""b"", c"',
        'a"b',
        '"open',
        '"a"b',
        ' "a"',
        "a\\",
        '"a\nb"',
        "a,b",
    ],
    "date": [
        *(
            "2019-02-29",
            "2020-02-29",
            "2019-4-9",
            "2019-04-09 24:00:00",
            "2019-04-09 13:05:60",
        ),
        *(
            "2019-04-09T13:05:00",
            "2019-04-09 13:05",
            '"April 31, 2019"',
            '"Apr 9, 2019"',
            " ",
        ),
        *(
            '"May 09, 2019"',
            "0000-01-01",
            "2018-11-04 00:30:00",
            "2019-13-01",
            "2019-04-09\n",
        ),
    ],
    "price": [
        "$",
        "-5",
        "1e3",
        "12.",
        ".5",
        "1.2.3",
        "on request",
        " 5",
        '"1,2$3"',
        "NaN",
        "5d",
    ],
}


def generate_edge_case_tables(seed):
    """Generate rows for all twelve input tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        **_generate_epidemic_tables(rng),
        **_generate_property_tables(rng),
        **_generate_installment_tables(rng),
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 5
    return rng.sample(rows, len(rows))


def _generate_epidemic_tables(rng):
    def random_location_date():
        location = rng.choice(LOCATIONS + LOCATIONS + AGGREGATE_LOCATIONS)
        default_continent = None if location in AGGREGATE_LOCATIONS else "East"
        return {
            "location_code": rng.choice(["A", None]),
            "continent": rng.choice(
                [default_continent] * 6 + ["East", "West", "", None]
            ),
            "location": location,
            "date": datetime(2018, 10, 15) + timedelta(days=rng.randrange(45)),
        }

    def random_count():
        number = rng.randrange(-5, 120)
        valid_values = [
            str(number),
            str(number),
            f" {number}  ",
            f"{number:+04d}",
            str(number * 10**9),
        ]
        return rng.choice([*valid_values, None, rng.choice(MALFORMED_NUMBERS)])

    def random_metrics():
        return {
            "population": rng.choice([None, 0.0, -50.0, 0.5, 80.0, 80.0, 160.75, 4e11]),
            "total_cases": rng.choice(
                [None, 0.0, -8.0, 800.0, float(rng.randrange(30))]
            ),
            "new_cases": rng.choice(
                [None, 0.0, -3.0, 2.5, *[float(rng.randrange(30))] * 4]
            ),
            "total_deaths": random_count(),
            "new_deaths": random_count(),
        }

    count_columns = ["people_vaccinated", "people_fully_vaccinated", "total_boosters"]
    vaccinations = [
        random_location_date() | {name: random_count() for name in count_columns}
        for _ in range(500)
    ]
    revisions = [
        {
            "revision_id": i * 3,
            "revised_at": datetime(2019, 1, rng.randrange(1, 4)),
            "retracted": rng.random() < 0.3,
            **random_location_date(),
            **random_metrics(),
        }
        for i in range(300)
    ]
    no_metrics_row = {
        "continent": "South",
        "location": "Silent",
        "date": datetime(2018, 11, 4),
    }
    return {
        "daily_cases": _with_duplicates(
            rng,
            [random_location_date() | random_metrics() for _ in range(800)]
            + [no_metrics_row],
        ),
        "daily_vaccinations": _with_duplicates(rng, vaccinations + [no_metrics_row]),
        "case_revisions": _with_duplicates(rng, revisions),
    }


def _generate_property_tables(rng):
    sale_dates = [
        datetime(*ymd)
        for ymd in [(2016, 2, 29), (2018, 11, 4), (2018, 12, 31), (2019, 1, 1)]
    ]

    def random_sale():
        sold_at = rng.choice(sale_dates) + rng.choice(
            [timedelta(), timedelta(hours=23, minutes=59)]
        )
        return {
            "parcel_id": rng.choice(
                [None, "", "tower", "tower", *[f"P{rng.randrange(90)}"] * 6]
            ),
            "property_address": rng.choice(ADDRESSES),
            "sale_date": rng.choice([None, *[sold_at] * 9]),
            "sale_price": rng.choice(
                [None, 0.0, -1.0, 999.0, 1000.0, 1000.0, 1001.0, 250000.5]
            ),
            "legal_reference": rng.choice(
                [None, "", " ", *[f"D{rng.randrange(400)}"] * 4]
            ),
            "sold_as_vacant": rng.choice(
                [None, "", "Y", "y", "N", "n", "Yes", "YES", " Y", "No"]
            ),
            "owner_address": rng.choice(OWNER_ADDRESSES),
            "land_use": rng.choice([None, "FARM", "farm", ""]),
            "acreage": rng.choice([None, 0.0, -0.0, -1.0, 0.25, 1e300]),
            "year_built": rng.choice([None, 1950, -(2**31), 2**31 - 1]),
            "bedrooms": rng.choice([None, 0, 3, 2**31 - 1]),
        }

    def random_field(field_type, *valid_values):
        return rng.choice(
            EXPORT_FIELDS[field_type] if rng.random() < 0.12 else valid_values
        )

    def random_csv_line():
        text_fields = [
            random_field("text", "", "plain", " padded ", '"1 ELM ST, X"')
            for _ in range(6)
        ]
        sale_date = random_field(
            "date", "", "2019-04-09", "2019-04-09 13:05:00", '"April 9, 2019"'
        )
        price = random_field("price", "", "125800", '"$125,800.50"')
        unique_id = random_field("id", str(rng.randrange(300)))
        return ",".join(
            [unique_id, *text_fields[:2], sale_date, price, *text_fields[2:]]
        )

    sales = [random_sale() for _ in range(400)]
    sales += [
        row | {"property_address": rng.choice(ADDRESSES)}
        for row in rng.sample(sales, 150)
    ]
    sales = _with_duplicates(rng, sales)
    ids = rng.sample([*range(-300, 700), *range(2**62, 2**62 + 100)], len(sales))
    lines = [random_csv_line() for _ in range(1500)] + [
        None,
        "",
        "unique_id,parcel_id",
        "unique_id",
        "1,2",
    ]
    return {
        "property_sales": [
            row | {"unique_id": unique_id} for unique_id, row in zip(ids, sales)
        ],
        "deed_export_lines": [
            {
                "line_id": line_id,
                "file_name": f"{line_id // 500}.csv",
                "line_text": text,
            }
            for line_id, text in enumerate(lines)
        ],
    }


def _generate_installment_tables(rng):
    def random_date():
        month_start = date(
            rng.choice([2018, 2019, 2019, 2020]), rng.randrange(1, 13), 1
        )
        return month_start + timedelta(days=rng.choice([-3, -2, -1, -1, 0, 3, 14]))

    def random_foreign_key():
        return rng.choice([None, 99, 1, 2, 3, 4, 2**40])

    def generate_payments(plan):
        purchase_date = plan.get("date_purch") or random_date()
        for _ in range(rng.choice([0, 1, 3, 8, 25])):
            offset = rng.choice([-31, -30, 0, 30, 31, *rng.sample(range(-70, 500), 6)])
            payment_date = purchase_date + timedelta(days=offset)
            amount = rng.choice(
                [None, 0, -100, 40, 100, 100, 100, 350, plan.get("inst")]
            )
            booked_at = datetime(*payment_date.timetuple()[:3]) + timedelta(
                minutes=rng.randrange(2000)
            )
            for _ in range(rng.choice([1, 1, 1, 2, 4])):
                booked_at += timedelta(minutes=rng.choice([1, 29, 30]))
                booked_at += timedelta(microseconds=rng.randrange(2))
                yield {
                    "merchant_id": plan["merchant_id"],
                    "contract_number": plan["contract_number"],
                    "date_payment": rng.choice([None, *[payment_date] * 15]),
                    "payment": amount,
                    "booked_at": booked_at,
                }

    def generate_dimension(id_col, name_col):
        return [
            {id_col: row_id, name_col: rng.choice([None, " Ана ", "Vex"])}
            for row_id in dimension_ids
        ]

    plans = [
        {
            "merchant_id": merchant_id,
            "contract_number": contract_number,
            "client_id": random_foreign_key(),
            "phone_id": random_foreign_key(),
            "color_id": random_foreign_key(),
            "qu_inst": rng.choice([None, -2, 0, 1, 2, 3, 6, 6, 12, 12, 70]),
            "inst": rng.choice(
                [None, -100, 0, 100, 100, 100, 100, 333, 333, 2**31 - 1]
            ),
            "date_purch": rng.choice([None, *[random_date()] * 12]),
        }
        for merchant_id in (11, 99, 2**40)
        for contract_number in range(2190, 2260)
    ]
    unmatched_keys = [(None, 2222), (11, None), (None, None), (11, 1), (5, 2222)] * 3
    contracts = plans + [
        {"merchant_id": merchant_id, "contract_number": contract_number}
        for merchant_id, contract_number in unmatched_keys
    ]
    dimension_ids = [1, 2, 3, 4, 11, 2**40]
    return {
        "installment_plan": plans,
        "payments": _with_duplicates(
            rng, [row for plan in contracts for row in generate_payments(plan)]
        ),
        "buyers": generate_dimension("client_id", "client_name"),
        "merchants": generate_dimension("merchant_id", "merchant_name"),
        "phones": [
            row | {"brand_id": brand_id}
            for row, brand_id in zip(
                generate_dimension("phone_id", "phone_name"), [1, 1, None, 99, 2, 2**40]
            )
        ],
        "brands": generate_dimension("brand_id", "brand_name"),
        "colors": generate_dimension("color_id", "color_name"),
    }
