"""Synthetic edge-case data with frequent ties, nulls, boundary values and hot keys.

Values are sampled from short lists so that they collide often. The malformed text is deliberate.
"""

import random
from datetime import date, timedelta
from pathlib import Path

from ordermill import schema
from tests.builders import (
    COLUMN_ALIASES,
    make_feed_row,
    line,
    update,
    write_data_folder,
)

CITIES = {
    "Northby": "US",
    "Port Été": "FR",
    "Ash-On-Sea": "GB",
    "Ay": "NA",
    "Nortby": "CA",
}

_AS_OF = date(2025, 3, 1)
_DAYS_BACK = (
    -40,
    0,
    1,
    2,
    28,
    29,
    89,
    90,
    91,
    182,
    183,
    184,
    364,
    365,
    366,
    367,
    730,
    731,
    1097,
)
_USERS = [None, "", "Ann", "ann", "ünï", "\U0001f600", "\N{FULLWIDTH TILDE}"]
_AMOUNTS = (
    None,
    0.0,
    -0.0,
    0.01,
    0.1,
    0.125,
    1.005,
    -1.005,
    2.675,
    10.0,
    10.01,
    -10.0,
    4999.99,
)
_RATES = (
    None,
    1.0,
    1.0,
    1.0,
    0.5,
    1.0000005,
    1.000001,
    1.2345678915,
    0.0,
    -1.0,
    10000.0,
    99999.0,
)
_STATUSES = (None, "", "redeemed", "unredeemed", "refunded", "expired", "Refunded")
_PADDING = (
    "",
    "",
    "",
    " ",
    "\t",
    "\r\n",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE} ",
    "\x85",
)
_BAD_DATES = (
    "2021",
    "2021-01",
    "20210105",
    "2023-02-29",
    "2021-1-5",
    "2021-01-05 10:00",
)
_BAD_DATES += ("", "n/a")
_BAD_NUMBERS = ("1e3", "+5.", ".5", "-1E-2", "1,000", "1.5d", "$5")
_BAD_NUMBERS += ("", "NaN", "inf", "1e999", "0x1p3")


def _random_line_values(rng: random.Random) -> dict:
    user = rng.choice(
        ["reseller", rng.choice(_USERS + [f"u{n}" for n in range(200)])] * 2 + [None]
    )
    if user is None:
        user = rng.choice(_USERS + [f"u{n}" for n in range(40)])
    days_back = rng.choice([rng.choice(_DAYS_BACK), rng.randrange(1200)])
    return {
        "day": None if rng.random() < 0.06 else _AS_OF - timedelta(days_back),
        "user": user,
        "city": rng.choice(
            [None, "", "Norhtby", "northby", "Port Ete", "A", "X" * 1200, *CITIES]
        ),
        "country": rng.choice([None, None, "", "US", "US", "US", "NA", "FR"]),
        "parent": rng.choice(
            [None, "", "big", f"p{rng.randrange(900)}", f"o{rng.randrange(900)}"]
        ),
        "platform": rng.choice([None, None, "app", "app", "web", "touch", "kiosk", ""]),
        "rate": rng.choice(_RATES),
        **{
            name: rng.choice(_AMOUNTS)
            for name in ("price", "discount", "gross", "margin", "vfm")
        },
        "promo": rng.choice([None, None, None, "", "SAVE", "save", "P" * 1100]),
        "status": rng.choice(_STATUSES),
        "source": rng.choice(
            [schema.HISTORICAL, schema.RECENT, schema.RECENT, "other"]
        ),
    }


def _generate_feed(rng: random.Random, min_rows: int) -> list[dict]:
    def to_dirty_string(name: str, value) -> str | None:
        if name == "day" and rng.random() < 0.15:
            value = rng.choice(_BAD_DATES)
        elif isinstance(value, float) and rng.random() < 0.15:
            value = rng.choice(_BAD_NUMBERS)
        elif name == "platform":
            value = rng.choice(
                [value, value, "Mobile App", "DESKTOP", "mobile", "mobile  app"]
            )
        elif name == "parent" and value and rng.random() < 0.8:
            value = f"p{rng.randrange(3000)}"
        if value is None:
            return None
        text = rng.choice([str, str, str, str.upper, str.lower])(str(value))
        return rng.choice(_PADDING) + text + rng.choice(_PADDING)

    rows = []
    while len(rows) < min_rows:
        values = _random_line_values(rng)
        values["order"] = rng.choice([None, "", "hot"] + [f"o{rng.randrange(700)}"] * 9)
        rows.append(
            make_feed_row(
                **{name: to_dirty_string(name, value) for name, value in values.items()}
            )
        )
        if rng.random() < 0.3:
            # Add a duplicate differing in at most one column, to exercise the later tie-breakers.
            name, value = rng.choice(list(_random_line_values(rng).items()))
            rows.append(rows[-1] | {COLUMN_ALIASES[name]: to_dirty_string(name, value)})
    return rows


def _generate_updates(rng: random.Random, existing_lines: list[dict]) -> list[dict]:
    rows = []
    for _ in range(600):
        values = _random_line_values(rng)
        values["status"] = rng.choice(["unredeemed", "refunded", values["status"]])
        values["order"] = rng.choice(
            [None, *["hot"] * 4, *[f"o{rng.randrange(800, 1000)}"] * 8]
        )
        changed_hour = rng.choice([0, 1, 2, 24, 336, 337, -9000]) + rng.choice(
            [0, 0, 0.25, 0.5, 1e-7]
        )
        loaded_hour = rng.choice([24, 25, 25.5, 48, 700, 701, 1400])
        rows.append(update(loaded_hour, changed_hour, **values))
        if rng.random() < 0.3:
            replayed_row = rng.choice(
                [rows[-1], rng.choice(rows), rng.choice(existing_lines)]
            )
            payload = {
                name: value
                for name, value in replayed_row.items()
                if name != schema.DELIVERY_ID
            }
            redelivery = update(rng.choice([24, 700, 1400]), 400)
            rows.append(
                redelivery | payload | {schema.LOADED_AT: redelivery[schema.LOADED_AT]}
            )
    return rows


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    def quote_field(field: str) -> str:
        return '"' + field.replace('"', '""') + '"'

    def format_record(fields: list[str]) -> str:
        quote_all = rng.random() < 0.3
        return ",".join(
            quote_field(f) if quote_all or "," in f or '"' in f else f for f in fields
        )

    csv_lines = []
    for row in _generate_feed(rng, 300):
        fields = [row[name] or "" for name in schema.ORDER_COLUMNS]
        fields[2] = rng.choice(
            [fields[2]] * 4 + ['The "Old" Town', '"', ",", '",', 'a"' * 3000]
        )
        text = format_record(rng.choice([fields] * 15 + [list(schema.ORDER_COLUMNS)]))
        malformed = [
            None,
            "",
            " ",
            text + ",",
            text[:40],
            '"' + text,
            text + '"',
            " " + text,
        ]
        text = rng.choice([text] * 24 + malformed + [text.replace(",", ";"), "," * 14])
        if text is not None:
            bom_count = rng.choice([0] * 8 + [1, 2])
            text = (
                "\N{BYTE ORDER MARK}" * bom_count
                + text
                + rng.choice(["", "", "\r", "\r\r"])
            )
        csv_lines.append(text)
    file_names = ("a.csv", "a.csv", "B.csv", "", schema.HISTORICAL)
    return [
        {"file_name": rng.choice(file_names), "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(csv_lines, 1)
    ]


def _generate_notes(rng: random.Random) -> list[dict]:
    descriptions = (
        None,
        "",
        "  ",
        "\t",
        " padded ",
        'it\'s "so"',
        "a\\",
        "\\N \\u0041 100\\%",
        "x\ny\r",
    )
    descriptions += ("${env:HOME} {orders} :name ?", "`; -- /*", "é" * 3000)
    columns = (
        None,
        None,
        "PLATFORM",
        "gone",
        "cohort_month",
        *schema.PUBLISHED_COLUMNS,
    )
    return [
        {
            "note_id": note_id,
            "table_name": rng.choice(
                ["orders", "orders", "master_customer", "Orders", None]
            ),
            "column_name": rng.choice(columns),
            "description": rng.choice(descriptions),
            "revised_on": rng.choice([None, date(2024, 1, 1), date(2024, 1, 2)]),
        }
        for note_id in range(120)
    ]


def write_edge_case_folder(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    lines = [line(order=f"o{i}", **_random_line_values(rng)) for i in range(900)]
    return write_data_folder(
        folder,
        orders_historical=_generate_feed(rng, 500),
        orders_2024_2025=_generate_feed(rng, 500),
        order_csv_lines=_generate_csv_lines(rng),
        order_lines=lines,
        order_updates=_generate_updates(rng, lines),
        city_countries=[
            {"city": city, "country": country} for city, country in CITIES.items()
        ],
        column_notes=_generate_notes(rng),
    )
