"""Small synthetic tables with many edge cases. All data, including the malformed text, is generated for the tests."""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import at

INT_MAX = 2**31 - 1
LONG_ITEM = "Galvanised carriage bolt with nut and washer, metric thread, box of 250"

WAREHOUSES = [
    *["Ostrevane", "ostrevane", "Ostrevane ", "", "  ", "007", "7", "1e3"],
    *[
        "a/b=c%41:#'",
        "[x]*{y}?+\\",
        "..",
        "Zürich",
        "Zürich",
        "\U0001f3ed",
        "～",
        "\t",
    ],
]
ITEMS = [
    *[
        "Bolt",
        "bolt",
        " BOLT  ",
        "Blot",
        "Nut",
        "",
        " ",
        "Crêpe  Pan",
        "Crêpe pan",
        "Crepe Pan",
    ],
    *["\U0001f529 set", "～ set", "x" * 45, "x" * 46, LONG_ITEM[1:-1]],
]
SUCCESSORS = {
    "Bolt": "BOLT",
    "BOLT": "Nut",
    "Nut": "unlisted",
    "Crêpe Pan": None,
    "\U0001f529 set": "\U0001f529 set",
    "x" * 45: "ring a",
    "ring a": "ring b",
    "ring b": "ring a",
    LONG_ITEM: "Bolt",
}
SUPPLIERS = {
    "Ostrevane": None,
    "007": "Ostrevane",
    "7": "007",
    "1e3": "unlisted",
    "  ": "Ostrevane",
    "..": "..",
    "Zürich": "\U0001f3ed",
    "\U0001f3ed": "～",
    "～": "Zürich",
    "a/b=c%41:#'": "～",
    "Idle": "7",
}
LINE_FIELDS = [
    [
        *[
            "2021-06-01",
            "2021-06-01 23:59:59",
            "2020-02-29",
            "1000-01-01",
            "1582-10-10",
            "9999-12-31 23:59:59",
        ],
        *[
            "2021-02-29",
            "0999-01-01",
            "2021-6-1",
            "2021-06-01 24:00:00",
            "2021-06-01 10:00:60",
            " 2021-06-01",
        ],
        *["2021-06-01T10:00:00", "2021-06-01\n", "2021-06-01 10:00", ""],
    ],
    ["North", "", "  ", "\U0001f3ed" * 45, "w" * 46, " padded "],
    ["Bolt", "", " ", "x" * 45, "x" * 46, '"quoted"'],
    [
        "1",
        "",
        "-0",
        "0" * 30 + "7",
        str(INT_MAX),
        str(INT_MAX + 1),
        str(-INT_MAX - 1),
        "9" * 40,
    ],
    ["2", "+1", "1.0", " 1", "1e3", "-", "٣"],
    ["3", "", "0x10", "1\n"],
    [
        "1.50",
        "",
        "-0.5",
        "99999999.99",
        "100000000",
        "1.234",
        "1.",
        ".5",
        "1,5",
        "2\r",
        "2\n",
        "NaN",
    ],
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    ledger = _make_ledger_rows(rng)
    return {
        "item_stock": ledger,
        "stock_lake": _make_lake_rows(rng, ledger),
        "global_stock": _make_central_rows(rng),
        "stock_changes": _make_change_rows(rng, ledger),
        "stock_lines": _make_line_rows(),
        "item_master": [
            {
                "item_name": item,
                "unit_value": _random_price(rng),
                "category": rng.choice(["a", "b", None]),
                "replaced_by": successor,
            }
            for item, successor in SUCCESSORS.items()
        ],
        "warehouse_sites": [
            {
                "warehouse_id": site,
                "region_name": rng.choice(["East", "West", None]),
                "country": rng.choice(["A", "B", None]),
                "supplied_by": supplier,
                "is_online": rng.choice([True, True, True, False, None]),
            }
            for site, supplier in SUPPLIERS.items()
        ],
        "website_visits": _make_visit_rows(rng),
        "legacy_lake": _make_local_rows(rng, ledger),
        "visit_stats": _make_visit_stats_rows(rng),
    }


def _random_price(rng: Random) -> Decimal:
    return Decimal(
        rng.choices(
            ["1.50", "2.25", "0.01", "0", "-3.10", "99999999.99"], [30, 15, 3, 3, 2, 1]
        )[0]
    )


def _random_measures(rng: Random) -> dict:
    quantities = [0, 1, 2, 5, 40, -3, INT_MAX, -INT_MAX - 1]
    opening, receipts, issues = rng.choices(
        quantities, [60, 30, 30, 30, 15, 5, 1, 1], k=3
    )
    return {
        "opening_stock": opening,
        "receipts": receipts,
        "issues": issues,
        "unit_value": _random_price(rng),
    }


def _random_time_on(rng: Random, day: datetime) -> datetime:
    return day + timedelta(seconds=rng.choice([0, 0, 0, 43_200, 86_399.999999]))


def _make_ledger_rows(rng: Random) -> list[dict]:
    days = [
        at("03-28"),
        at("04-30"),
        at("05-01"),
        *(at("05-16") + timedelta(n) for n in range(22)),
    ]
    warehouse_items = [
        (warehouse, item)
        for warehouse in WAREHOUSES
        for item in ["Bolt", *rng.sample(ITEMS, 2)]
    ]
    warehouse_items += [("Ostrevane", item) for item in ITEMS]
    rows = []
    for warehouse, item in warehouse_items:
        for day in days[: rng.choice([2, 12, 25, 25, 25, 25])]:
            measures = _random_measures(rng)
            for _ in range(rng.choices([0, 1, 2, 3], [2, 14, 2, 1])[0]):
                measures = rng.choice([measures, _random_measures(rng)])
                key = {
                    "stock_date": _random_time_on(rng, day),
                    "warehouse_id": warehouse,
                    "item_name": item,
                }
                rows.append(key | measures)
    rows.sort(
        key=lambda row: row["stock_date"] + timedelta(rng.choices([0, 3], [9, 1])[0])
    )
    # IDs range from negative values to values too large to represent exactly as a double.
    rows = [
        {"id": index - 50 if index < len(rows) // 2 else 2**60 + index, **row}
        for index, row in enumerate(rows)
    ]
    return rng.sample(rows, len(rows))


def _make_lake_rows(rng: Random, ledger: list[dict]) -> list[dict]:
    rows = []
    for row in ledger:
        if at("05-31") <= row["stock_date"] < at("06-03"):
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
                lake_row = row | {"stock_date": row["stock_date"].date()}
                lake_row["warehouse_id"] = row["warehouse_id"] or rng.choice(["", None])
                other_id = rng.choice(ledger)["id"]
                (corruption,) = rng.choices(
                    [{}, {"issues": 77}, {"id": other_id}, {"id": 10**9}], [17, 1, 1, 1]
                )
                rows.append(lake_row | corruption)
    return rows


def _make_local_rows(rng: Random, ledger: list[dict]) -> list[dict]:
    """Build legacy lake rows whose low-cardinality local IDs collide across warehouses and dates."""
    days = {at(day).date() for day in ("05-24", "05-25", "05-31")}
    rows = _simulate_redelivery(
        rng, [row for row in ledger if row["stock_date"].date() in days]
    )
    return [
        {
            **row,
            "row_no": 3 * index,
            "local_id": rng.choice([-1, *range(6), INT_MAX]),
            "stock_date": row["stock_date"].date(),
            "warehouse_id": rng.choices(
                [row["warehouse_id"], None, "Closed down"], [18, 1, 1]
            )[0],
        }
        for index, row in enumerate(rows)
    ]


def _make_visit_stats_rows(rng: Random) -> list[dict]:
    return [
        {
            "id": id,
            "interval_timestamp": rng.choice(
                [None, *map(at, ("06-01 20:00", "06-01 21:30", "06-02", "06-09"))]
            ),
            "last_action": rng.choice(["cart", "purchase ", "", None]),
            "duration": rng.choice([None, 7, INT_MAX]),
        }
        for id in rng.sample(range(-5, 2**40), 25)
    ]


def _make_central_rows(rng: Random) -> list[dict]:
    return [
        {
            "id": id,
            "stock_date": _random_time_on(
                rng, at("05-30") + timedelta(rng.randrange(6))
            ),
            "item_name": rng.choice(ITEMS),
            **dict.fromkeys(["total_rec", "opening_stock", "receipts", "issues"], 1),
            "closing_stock": rng.choice([1, 1, 1, INT_MAX]),
            "closing_value": Decimal("99999999.99"),
        }
        for id in rng.sample(range(2**40), 120)
    ]


def _make_change_rows(rng: Random, ledger: list[dict]) -> list[dict]:
    recent_rows = [row for row in ledger if row["stock_date"] >= at("06-04")]
    ids = [*(row["id"] for row in rng.sample(ledger, 40)), *range(2**61, 2**61 + 30)]
    rows = [
        {
            **rng.choice(recent_rows),
            "id": rng.choice(ids),
            "change_id": index - 5,
            "changed_at": at("06-07") + timedelta(minutes=10 * index),
            "op": rng.choice(["insert", "insert", "update", "delete", "DELETE"]),
        }
        for index in range(200)
    ]
    return _simulate_redelivery(rng, rows)


def _make_line_rows() -> list[dict]:
    valid = [choices[0] for choices in LINE_FIELDS]
    lines = [
        None,
        "",
        "\t" * 6,
        "\t".join(valid[:6]),
        "\t".join([*valid, ""]),
        "\t".join(valid * 500),
    ]
    for index, choices in enumerate(LINE_FIELDS):
        lines += [
            "\t".join([*valid[:index], choice, *valid[index + 1 :]])
            for choice in choices
        ]
    return [
        {"line_id": 7 * n - 20, "file_name": f"drop/{n // 20}.tsv", "line_text": line}
        for n, line in enumerate(lines)
    ]


def _make_visit_rows(rng: Random) -> list[dict]:
    rows = []
    for visit_id in range(400):
        offset = timedelta(
            minutes=10 * rng.randrange(48), microseconds=rng.choice([0, 0, 1])
        )
        visited_at = at("06-01 20:00") + offset
        delay = timedelta(
            seconds=rng.choice([0, 0, 30, 600, 600, 600.000001, -0.000001, 90_000])
        )
        rows.append(
            {
                "visit_id": visit_id,
                "visitor_id": rng.choice([None, *range(8)]),
                "visited_at": rng.choices([visited_at, None], [19, 1])[0],
                "received_at": visited_at + delay,
                "last_action": rng.choice(
                    ["cart", "cart", "purchase", "Cart", "purchase ", "", None]
                ),
                "duration": rng.choice([None, None, 0, -5, 600, 601, INT_MAX]),
                "page_path": rng.choice([None, "/", "/p" * 3000]),
            }
        )
    return _simulate_redelivery(rng, rows)


def _simulate_redelivery(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    return rng.sample(rows, len(rows))
