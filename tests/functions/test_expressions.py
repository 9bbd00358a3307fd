"""Tests for column functions, using values that Spark's built-in casts would mishandle."""

from datetime import date
from decimal import Decimal
from fractions import Fraction
from hashlib import md5
from random import Random

from pyspark.sql import functions as F

from tests.helpers import make_df
from tillhouse.functions import dates, money, text


def assert_column_mapping(
    spark, column_fn, cases: dict, data_type: str = "string"
) -> None:
    df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == cases


def test_clean_id_trims_spaces_but_not_tabs_before_truncating(spark):
    cases = {" a ": "a", "\ta": "\ta", "  ": "", None: None, " " + "😀" * 51: "😀" * 50}
    assert_column_mapping(spark, text.clean_id, cases)


def test_clean_code_uses_unicode_case_mapping(spark):
    assert_column_mapping(
        spark, text.clean_code, {" usd ": "USD", "ə": "Ə", "straße": "STRASSE"}
    )


def test_strip_whitespace_trims_all_whitespace_types(spark):
    assert_column_mapping(
        spark, text.strip_whitespace, {"\t a b\r\n": "a b", " x": "x"}
    )


def test_plain_decimal_uses_shortest_form_without_exponent(spark):
    rng = Random(1)
    numbers = [
        5.0,
        100.0,
        19.9,
        1e-3,
        9.99e-4,
        1e7,
        12345678.9,
        9999999999999998.0,
        1e-300,
    ]
    numbers += [
        float(f"{rng.randrange(1, 10**6)}e{exponent}") for exponent in range(-12, 10)
    ]
    cases = {number: f"{Decimal(repr(number)).normalize():f}" for number in numbers}
    assert_column_mapping(spark, text.plain_decimal, cases, "double")


def test_surrogate_key_preserves_position_of_null_component(spark):
    def build_key(value):
        return text.surrogate_key(F.lit("a"), value, F.lit(5))

    cases = {None: md5(b"a--5").hexdigest(), "ə": md5("a-ə-5".encode()).hexdigest()}
    assert_column_mapping(spark, build_key, cases)


def test_parses_only_iso_and_dotted_dates(spark):
    leap_day = date(2024, 2, 29)
    invalid = [
        "2023-02-29",
        "31.04.2024",
        "2024-2-29",
        "2024",
        "0000-01-01",
        "2024-02-29\n",
        "",
    ]
    cases = {"2024-02-29": leap_day, " 29.02.2024 ": leap_day} | dict.fromkeys(invalid)
    assert_column_mapping(spark, dates.iso_or_dotted_day, cases)


def test_timestamps_must_be_complete_and_valid(spark):
    valid = ["2026-03-08T02:30:00", "2026-01-01 23:59:59  ", "9999-12-31T23:59:59"]
    invalid = [
        " 2026-01-01T10:00:00",
        "2026-01-01T24:00:00",
        "2026-01-01T10:00:60",
        "2026-01-01",
    ]
    invalid += [
        "2026-01-01T10:00:00Z",
        "2026-01-01T10:00:00.5",
        "2026-01-01T10:00:00\t",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_column_mapping(spark, dates.is_real_time, cases)


def test_parse_price_requires_plain_decimals_and_rounds_half_up(spark):
    cases = {" 1.005 ": Decimal("1.01"), "+7": Decimal(7), "-0.005": Decimal("-0.01")}
    cases |= {"0." + "9" * 60: Decimal(1), "0" * 50 + "2": Decimal(2)}
    invalid = ["1e3", ".5", "5.", "1,5", "NaN", "", "9" * 17, "9" * 16 + ".995"]
    assert_column_mapping(spark, money.parse_price, cases | dict.fromkeys(invalid))


def test_inverse_rates_round_half_even(spark):
    cases = {
        128.0: Decimal("0.007812"),
        0.0: 0,
        -2.0: 0,
        1e9: 0,
        1e-12: None,
        5e-324: None,
    }
    assert_column_mapping(spark, money.inverse_rate, cases, "double")


def test_conversion_ignores_rate_for_reporting_currency(spark):
    cases = [
        (Decimal("1.00"), "AZN", Decimal(3), Decimal("1.00")),
        (Decimal("0.05"), "USD", Decimal("1.7"), Decimal("0.09")),
        (Decimal("1.00"), "NIL", Decimal(0), Decimal("0.00")),
        (Decimal("1.00"), "XXX", None, None),
        (Decimal(9 * 10**15), "USD", Decimal(2), None),
    ]
    schema = f"price {money.PRICE_TYPE}, code string, rate {money.RATE_TYPE}, wanted {money.PRICE_TYPE}"
    converted = money.to_reporting_currency(
        F.col("price"), F.col("code"), F.col("rate")
    )
    for actual, expected in (
        make_df(spark, schema, cases).select(converted, "wanted").collect()
    ):
        assert actual == expected


def test_ratios_are_rounded_only_once(spark):
    rng = Random(2)
    cases = [
        (Decimal("20734965.33"), 2),
        (Decimal("49999.99"), 10**7),
        (Decimal("-0.01"), 2),
    ]
    for digits in range(1, 13):
        cases.append(
            (Decimal(rng.randrange(10**27)) / 100, rng.randrange(1, 10**digits))
        )
    df = make_df(spark, f"total {money.AMOUNT_TYPE}, n long", [*cases, (Decimal(1), 0)])
    ratio = money.rounded_ratio(F.col("total"), F.col("n"))
    *results, zero_division_result = [row[0] for row in df.select(ratio).collect()]
    assert zero_division_result is None
    for (total, n), result in zip(cases, results, strict=True):
        cents = int(abs(Fraction(total)) * 100 / n + Fraction(1, 2))
        assert result == (Decimal(cents) / 100).copy_sign(total)
