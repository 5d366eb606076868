"""Tests for entity resolution of customer records to buyers. All names and typos are synthetic."""

import random
import string
from collections import Counter
from math import comb

import pytest

from tallyhouse import schemas
from tallyhouse.analysis.identity import match_buyers, match_shop_buyers, rank_buyers
from tests.compare import collect_rows
from tests.samples import make_frame, make_line, lines_frame

# Each case is (customer_id, customer_name, city, expected buyer_id).
CASES = [
    ("c1", "Marta Lindgren", "Rome", "c1"),
    ("c1", "Marta Okafor", "Oslo", "c1"),
    ("c2", " MARTA  LINDGRÉN", "rome ", "c1"),
    ("c3", "Marta Okafro", "Oslo", "c1"),
    ("c4", "Marta Lindgren", "Lima", "c4"),
    ("c5", "Harbour Depot 12", "Rome", "c5"),
    ("c6", "Harbour Depot 13", "Rome", "c6"),
    ("c7", "Al Bo", "Rome", "c7"),
    ("c8", "Al Do", "Rome", "c8"),
    ("e1", "Anna Lee", "Bern", "e1"),
    ("e2", "Ana Lee", "Bern", "e1"),
    ("c9", "", "Rome", "c9"),
    ("d1", "", "Rome", "d1"),
    ("d2", "Nora Whitfield", None, "d2"),
    ("d3", "Nora Whitfield", None, "d3"),
    (None, "Marta Lindgrn", "Lima", "c4"),
    (None, "Marta Okafor", "Kyiv", "c1"),
    (None, "Marta Lindgren", "Kyiv", None),
    (None, None, "Rome", None),
]


@pytest.fixture(scope="module")
def matched(spark):
    rows = [
        make_line(customer_id=key, customer_name=name, city=city)
        for key, name, city, _ in CASES
    ]
    return match_buyers(lines_frame(spark, rows))


def test_each_record_resolves_to_expected_buyer(matched):
    actual = collect_rows(
        matched.select("customer_id", "customer_name", "city", "buyer_id")
    )
    assert sorted(actual, key=repr) == sorted(CASES, key=repr)


def test_buyer_ranking_aggregates_all_matched_records(matched):
    top_buyer = rank_buyers(matched).orderBy("sales_rank").first()
    assert tuple(top_buyer) == ("c1", "Marta Okafor", 3, 500, 1)


def test_shared_account_does_not_merge_its_users(spark):
    rows = [
        make_line(customer_id=account_id, customer_name=f"{letter * 5} Visitor")
        for letter in string.ascii_lowercase
        for account_id in (letter, "counter")
    ]
    matched_rows = match_buyers(lines_frame(spark, rows)).collect()
    assert len(matched_rows) == len(rows)
    assert all(row.buyer_id == row.customer_id for row in matched_rows)


def misspell(name, rng):
    pos = rng.randrange(len(name) - 1)
    letter = rng.choice(string.ascii_lowercase)
    return rng.choice(
        [
            name[:pos] + name[pos + 1 :],
            name[:pos] + letter + name[pos:],
            name[:pos] + letter + name[pos + 1 :],
            name[:pos] + name[pos + 1] + name[pos] + name[pos + 2 :],
            name + letter,
        ]
    )


def test_matches_misspelled_duplicate_accounts_without_false_positives(spark):
    rng = random.Random(6)
    rows, expected_buyers = [], {}
    for i in range(300):
        name = " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(2)
        )
        accounts = {
            "a": (name, "Rome", "a"),
            "b": (misspell(name, rng), "Rome", "a"),
            "c": (name, "Oslo", "c"),
            "d": (f"xyz{name}", "Rome", "d"),
        }
        for suffix, (spelling, city, buyer_suffix) in accounts.items():
            rows.append(
                make_line(customer_id=f"{i}{suffix}", customer_name=spelling, city=city)
            )
            expected_buyers[f"{i}{suffix}"] = f"{i}{buyer_suffix}"
    matched_df = match_buyers(lines_frame(spark, rows))
    assert (
        dict(matched_df.select("customer_id", "buyer_id").collect()) == expected_buyers
    )


def test_account_with_many_misspellings_is_still_linked(spark):
    rng = random.Random(2)
    names = ["Marta Lindgren", *(misspell("Marta Lindgren", rng) for _ in range(60))]
    rows = [make_line(customer_id="busy", customer_name=name) for name in names]
    matched_df = match_buyers(
        lines_frame(spark, [*rows, make_line(customer_name="Marta Lindgren")])
    )
    assert {row.buyer_id for row in matched_df.collect()} == {"busy"}


GIVEN_NAMES = (
    "Maria Mario Marta Martin Martina Anna Anne Hanna Julia Julio Julian Paula Paulo Daniel "
    "Daniela Carla Carlo Carlos Erik Erika Jonas Johanna Sofia Sonia Stefan Stefano Teresa Thomas "
    "Victor Yusuf"
).split()
STEMS = "Anders Berg Carl Dahl Eng Fors Gran Hall Holm Lind Lund Nord Peter Sand West".split()
FAMILY_NAMES = [
    stem + ending
    for stem in STEMS
    for ending in ("son", "sen", "man", "mann", "gren", "quist", "strom", "ez")
]


def precision_and_recall(matched_df, ground_truth):
    """Return the pairwise precision and recall of account matches against the ground truth."""

    def count_pairs(labels):
        return sum(comb(n, 2) for n in Counter(labels).values())

    predicted = dict(matched_df.select("customer_id", "buyer_id").collect())
    true_positives = count_pairs(
        (predicted[account], buyer) for account, buyer in ground_truth.items()
    )
    return true_positives / count_pairs(
        predicted.values()
    ), true_positives / count_pairs(ground_truth.values())


@pytest.mark.parametrize("n_buyers", [400, 4000])
def test_precision_and_recall_with_name_collisions_in_few_cities(spark, n_buyers):
    rng, rows, ground_truth = random.Random(3), [], {}
    for buyer in range(n_buyers):
        name = f"{rng.choice(GIVEN_NAMES)} {rng.choice(FAMILY_NAMES)}"
        city = rng.choice("ABCDEFGH")
        for spelling in [name, misspell(name, rng)][: 1 + (buyer % 4 == 0)]:
            ground_truth[f"c{len(rows)}"] = buyer
            rows.append(
                make_line(
                    customer_id=f"c{len(rows)}", customer_name=spelling, city=city
                )
            )
    precision, recall = precision_and_recall(
        match_buyers(lines_frame(spark, rows)), ground_truth
    )
    assert precision >= 0.95 and recall >= 0.65


def test_shop_accounts_link_transitively_by_contact_without_merging_relatives_or_colleagues(
    spark,
):
    rng, rows, ground_truth = random.Random(4), [], {}
    for buyer in range(1500):
        household, at_office = buyer // 2, buyer % 3 == 0
        name = f"{GIVEN_NAMES[buyer * 7 % 30]} {FAMILY_NAMES[household * 13 % 119]}"
        contacts = [f"{buyer}@mail.example", "555 0", "1 Office Park"]
        contacts[1:] = (
            contacts[1:]
            if at_office
            else [f"(555) 1-{household}", f"{household} Elm Row"]
        )
        for _ in range(rng.choice([1, 1, 2, 5])):
            account_id = len(rows)
            spelling = misspell(name, rng) if rng.random() < 0.2 else name
            rows.append((account_id, account_id, spelling, *contacts, "Rome", None))
            ground_truth[account_id] = buyer
            changed_index = rng.randrange(at_office, 3)
            new_contacts = [
                f"n{account_id}@mail.example",
                f"7{account_id}",
                f"{account_id} Way",
            ]
            contacts[changed_index] = new_contacts[changed_index]
    guest_orders = [
        (-1, None, *rows[0][2:]),
        (-2, None, "No Account", None, "none", " ", None, None),
    ]

    matched_df = match_shop_buyers(
        make_frame(spark, [*rows, rows[0], *guest_orders], schemas.SHOP_ORDER)
    )
    precision, recall = precision_and_recall(
        matched_df.dropna(subset="customer_id"), ground_truth
    )
    assert precision >= 0.98 and recall >= 0.85
    assert {
        row.buyer_id for row in matched_df.filter("customer_id IS NULL").collect()
    } == {0, None}
    assert matched_df.groupBy().sum("n_orders").first()[0] == len(rows) + len(
        guest_orders
    )
