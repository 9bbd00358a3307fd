"""Tests for customer identity resolution. All customer data is synthetic."""

from datetime import datetime, timedelta
from itertools import combinations
from random import Random
from string import ascii_lowercase

from tests.helpers import assert_rows_equal, customer_row, make_df
from tillhouse.learning import identity
from tillhouse.sources.inputs import read_input
from tillhouse.warehouse.master_data import CUSTOMERS

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 2, 1)


def brute_force_identity_groups(loads_df) -> list[tuple]:
    records = {
        (row.customer_id, (row.customer_name or "").lower(), row.signup_date_ts)
        for row in CUSTOMERS.clean(loads_df).collect()
        if row.customer_id
    }
    group_by_id = {key: {key} for key, _, _ in records}
    for left, right in combinations(records, 2):
        if left[1:] == right[1:] and all(left[1:]):
            merged = group_by_id[left[0]] | group_by_id[right[0]]
            group_by_id.update(dict.fromkeys(merged, merged))
    return [(key, min(group), len(group)) for key, group in group_by_id.items()]


def test_exact_matching_links_name_changes_but_not_missing_values(spark):
    rows = [
        customer_row(EARLY, customer_id="C3", full_name="ƏLI TEST"),
        customer_row(
            EARLY, customer_id=" C2", full_name="əli test", signup_date="31.01.2024"
        ),
        customer_row(LATE, customer_id="C2", full_name="Renamed"),
        customer_row(LATE, customer_id="C1", full_name="renamed "),
        customer_row(customer_id="C4", full_name="Renamed", signup_date="2020-01-01"),
        customer_row(customer_id=" ", full_name="Renamed"),
        customer_row(customer_id="C0", full_name="Renamed", signup_date="never"),
        *[customer_row(customer_id=key, full_name=" ") for key in ("C5", "C6")],
        *[customer_row(customer_id=key, signup_date=None) for key in ("C7", "C8")],
    ]
    expected = [(f"C{n}", "C1", 3) for n in (1, 2, 3)]
    expected += [(f"C{n}", f"C{n}", 1) for n in range(4, 9)]
    assert_rows_equal(
        identity.group_exact_matches(make_df(spark, "customer_loads", rows)), expected
    )


def test_exact_match_groups_equal_brute_force(spark, sample_dir):
    loads_df = read_input(spark, str(sample_dir), "customer_loads")
    assert_rows_equal(
        identity.group_exact_matches(loads_df), brute_force_identity_groups(loads_df)
    )


def test_name_variants_use_oldest_id_as_master(spark):
    variants = [
        "Testova, Leyla",
        "Dr. LEYLA  Testova",
        "Léyla Téstova",
        "Лейла Тестова",
    ]
    variants += ["Leyla Tstova", "Leyla Testovva", "Leyla Tsetova", "Leila Testova"]
    non_matches = ["Leyla Sample", "Leyla", "Lala Tesla", "...", "", None]
    rows = [
        customer_row(
            EARLY, customer_id="oldest", full_name="Leyla Testova", segment=None
        ),
        customer_row(
            customer_id="namesake", full_name="Leyla Testova", signup_date="2020-01-01"
        ),
        *[
            customer_row(customer_id=f"as {name}", full_name=name)
            for name in variants + non_matches
        ],
    ]
    master_df = identity.build_master_records(make_df(spark, "customer_loads", rows))
    master = ("oldest", "Leyla Testova", "AZ", "PREMIUM", len(variants) + 1)
    assert_rows_equal(
        master_df.drop("customer_id"),
        [(name, *master) for name in ["Leyla Testova", *variants]],
    )


def get_master_ids(spark, customers) -> dict[int, int]:
    rows = [
        customer_row(
            customer_id=f"{i:04}",
            full_name=name,
            signup_date=signup_date,
            country=country,
        )
        for i, (name, signup_date, country) in enumerate(customers)
    ]
    master_rows = identity.build_master_records(
        make_df(spark, "customer_loads", rows)
    ).collect()
    return {int(row.customer_id): int(row.master_id) for row in master_rows}


def test_fuzzy_matching_considers_signup_date_and_country(spark):
    customers = [
        ("Leyla Testova", "2024-01-31", "AZ"),
        ("Leyla Tesstova", "2024-02-01", "AZ"),
        ("Testova, Leyla", None, "AZ"),
        ("abcde" * 20, "2024-01-31", "AZ"),
        ("abcde" * 20 + "f", "2024-01-31", "AZ"),
        *[("Ali Sample", day, "AZ") for day in ("2020-01-01", None, "2024-01-01")],
    ]
    non_matching_pairs = [
        ("John Smith Jr", "John Smith Sr"),
        ("Baku Supply", "Baku Trading"),
    ]
    for names in (*non_matching_pairs, ("Maria Klein", "Arian Klein")):
        customers += [(name, "2024-01-31", "AZ") for name in names]
    customers.append(("Marta Klein", "2024-01-31", "DE"))
    assert get_master_ids(spark, customers) == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3}


def test_matches_all_injected_typos_without_chaining_common_names(spark):
    rng, customers = Random(2), []
    for _ in range(200):
        first, last = ("".join(rng.choices(ascii_lowercase, k=size)) for size in (5, 8))
        pos = rng.randrange(7)
        bigram = last[pos : pos + 2]
        typo = last[:pos] + rng.choice(
            [bigram[::-1], bigram[0], bigram + "x", "x" + bigram[1]]
        )
        customers += [(f"{first} {last}", "2024-03-01", "AZ")]
        customers += [
            (
                f"{typo}{last[pos + 2 :]}, {first}",
                rng.choice([None, "2024-03-04"]),
                "AZ",
            )
        ]
    customers += [("Ali Common", f"2024-01-{day:02}", "AZ") for day in range(1, 31)]
    assert get_master_ids(spark, customers) == {i: i - i % 2 for i in range(400)}


def test_close_signup_dates_match_regardless_of_name_frequency(spark):
    pair = [
        ("Leyla Testova", "2024-01-31", "AZ"),
        ("Leyla Tesstova", "2024-02-01", "AZ"),
    ]
    burst = [("Ada Sample", f"2024-03-0{1 + n % 8}", "AZ") for n in range(24)]
    burst.append(("Sample, Ada", None, "AZ"))
    weekly = [
        ("Omar Madeup", f"{EARLY + timedelta(weeks=n):%F}", "AZ") for n in range(21)
    ]
    yearly = [("Leyla Testova", f"{year}-06-01", "AZ") for year in range(2000, 2021)]
    daily = [("Leyla Testova", f"2023-01-{day:02}", "AZ") for day in range(1, 13)]
    expected = (
        {0: 0, 1: 0} | dict.fromkeys(range(2, 27), 2) | dict.fromkeys(range(27, 48), 27)
    )
    assert get_master_ids(spark, pair + burst + weekly + yearly + daily) == expected


def test_empty_input_returns_no_groups(spark):
    empty_df = make_df(spark, "customer_loads", [])
    assert (
        identity.group_exact_matches(empty_df).isEmpty()
        and identity.build_master_records(empty_df).isEmpty()
    )
