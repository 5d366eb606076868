"""A synthetic, deliberately malformed dataset in which nearly every row is an edge case."""

import random
from datetime import datetime

from tests import samples
from tests.samples import NAN

_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "nan",
    'a "b", c',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "#1",
]
_DATES = [
    *(
        "03/07/2021",
        "3/7/2021",
        "3/9/2021",
        "12/31/2022",
        "1/1/2023",
        "02/29/2024",
        "11/8/2024",
    ),
    *(
        None,
        "",
        "02/30/2022",
        "2/29/2023",
        "13/01/2021",
        "0/1/2021",
        "2022-03-07",
        "3/7/22",
    ),
    *(
        "pending",
        "3/7/2021 ",
        " 3/7/2021",
        "3/7/2021\n",
        "3/7/02021",
        "1/1/0000",
        "6/15/2019",
    ),
]
_LINE_VALUES = {
    "line_id": [*range(1, 120), -5, 2**63 - 1, -(2**63)],
    "order_id": [None, "", "O1", *(f"o{i}" for i in range(40))],
    "order_date": _DATES[:7] * 3 + _DATES,
    "ship_date": _DATES[:7] * 3 + _DATES,
    "ship_mode": [None, "Ground", "Express", "ground"],
    "customer_id": [None, "", "C1", "c1 ", *(f"c{i}" for i in range(60))],
    "customer_name": [
        *(
            *_TEXTS,
            "Ash",
            "ASH",
            " ash ",
            "Bo  Lé",
            "bo lé",
            "BO LÉ",
            "Bo\xa0Lé",
            "Zed",
        ),
        *(f"Name {i}" for i in range(70)),
    ],
    "segment": [None, "Household", "Business"],
    "city": [None, "", "Rome", "Oslo"],
    "region": [None, "", "West", "West", "west", "West ", "East"],
    "product_id": [None, "", *(f"p{i}" for i in range(25))],
    "category": [None, "", "Technology", "TECHNOLOGY", "Pantry", "all"],
    "product_name": [
        *_TEXTS[:2] * 20,
        *_TEXTS,
        "x" * 2000,
        *(f"Item {i}" for i in range(2000)),
    ],
    "sales": [
        *(None, None, 0, 0, -50, 50, 100, 100, 1000),
        *("1000.0001", "0.0001", "999999999999.9999"),
    ],
    "quantity": [None, 0, -1, 1, 7, 2**40],
    "loaded_at": [
        datetime(2021, 3, 14, 23, 59, 59, 999999),
        datetime(2021, 3, 15),
        datetime(2022, 12, 31, 23, 59, 59, 999999),
        datetime(2024, 6, 30, 23, 59, 59, 999999),
        datetime(2024, 7, 1),
    ],
}
_LISTING_VALUES = {
    "product_id": [None, -5, 0, 1, 2, 3, 5, 10, 2**53],
    "title": [
        *(*_TEXTS, "lamp", "Lamp", "é", "e\N{COMBINING ACUTE ACCENT}"),
        *("🎁 mug", chr(0xFFFF), "nul\0byte"),
    ],
    "category": [None, "", "home", "Home", "toys"],
    "final_price": [
        *(
            None,
            "",
            '"₹1,200.00"',
            "1200",
            "₹1,00,000",
            "-₹5",
            "1e3",
            ".5",
            "5.",
            "1.234,50",
        ),
        *(
            "1000",
            "1000.01",
            " 7\t",
            "8\n",
            "0",
            "-0",
            "$5",
            "Rs. 499",
            "12d",
            "0x1p3",
            "nan",
        ),
        *("inf", "1 000", "₹४९९", "\xa09", "₹", "+", "1e"),
    ],
    "list_price": [None, NAN, 0.0, -0.0, -3.5, 0.1, 1e-7, 1234.5678901234567, 1e15],
    "rating": [None, NAN, 1.0, 4.5],
    "stock": [None, 0, 3, 4, -1],
    "seller": [None, "b", "a", "Z"],
    "description": [*_TEXTS, '\n"quoted"\n', '"' * 3001, "long, " * 4000],
}
_FIELD_TEXTS = [
    "NA",
    "N/A",
    "NULL",
    "nan",
    "Na",
    "tbd",
    "12,50",
    "+7",
    "1.5",
    "9" * 19,
    "1" * 15,
]


def write_edge_case_dataset(folder):
    """Write the edge-case dataset to ``folder`` and return its path as a string."""
    rng = random.Random(7)

    def random_fields(choices_by_column):
        return {
            name: rng.choice(choices) for name, choices in choices_by_column.items()
        }

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5)

    lines = [samples.make_line(**random_fields(_LINE_VALUES)) for _ in range(200)]
    lines += [{**row, "loaded_at": datetime(2024, 9, 1)} for row in lines[:10]]
    corrections = [
        rng.choice(
            [
                samples.make_upsert(change_id, **random_fields(_LINE_VALUES)),
                samples.make_delete(change_id, rng.choice(_LINE_VALUES["line_id"])),
                {
                    **samples.make_upsert(change_id, **random_fields(_LINE_VALUES)),
                    "change_kind": "DELETE",
                },
            ]
        )
        for change_id in rng.sample(range(1000), 80)
    ]
    listings = [
        samples.make_listing(**random_fields(_LISTING_VALUES)) for _ in range(120)
    ]
    listings += [
        samples.make_listing(final_price=text)
        for text in _LISTING_VALUES["final_price"]
    ]
    listings += [
        samples.make_listing(list_price=price)
        for price in _LISTING_VALUES["list_price"]
    ]
    listings.append(dict.fromkeys(listings[0]))

    sales_records = [
        samples.sales_record(**random_fields(_LINE_VALUES)) for _ in range(120)
    ]
    sales_records += _edge_case_records(
        samples.sales_record, ["line_id", "city", "sales", "quantity"]
    )
    listing_records = [
        samples.listing_record(**random_fields(_LISTING_VALUES)) for _ in range(80)
    ]
    listing_records += _edge_case_records(
        samples.listing_record, ["product_id", "title", "rating"]
    )
    return samples.write_dataset(
        folder,
        with_duplicates(lines),
        with_duplicates(corrections),
        with_duplicates(listings),
        _split_into_files(samples.SALES_HEADER, with_duplicates(sales_records)),
        _split_into_files(samples.LISTING_HEADER, with_duplicates(listing_records)),
        [
            (
                n,
                n % 7 or None,
                row["customer_name"],
                None,
                "none",
                "1 Way",
                row["city"],
                None,
            )
            for n, row in enumerate(lines)
        ],
    )


def _edge_case_records(make_record, columns):
    valid = make_record()
    return [
        *(make_record(**{name: text}) for name in columns for text in _FIELD_TEXTS),
        *(
            "",
            " ",
            valid + ",",
            valid + ",extra",
            valid.rsplit(",", 1)[0],
            "," * valid.count(","),
        ),
        ",".join(['"NA"'] * valid.count(",") + ['""']),
        '7,"cut short inside quotes',
        valid,
    ]


def _split_into_files(header, records):
    return {
        "a.csv": [header, *records[:50]],
        "_odd name=%/é[1].csv": [header, *records[50:], header],
        "header only.csv": [header],
    }
