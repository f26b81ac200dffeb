"""Tests for parsing and normalizing raw feed values. All phone numbers and malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.contacts import full_name, standard_phone
from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.numbers import line_subtotal, parse_number, truncate_quantity
from tallyhouse.functions.text import WHITE_SPACE, present, standard_category, words
from tallyhouse.operators.free_form_dates import recover_dates
from tests.helpers import create_df, settings


def apply_to_texts(spark, column_fn, texts):
    return dict(
        create_df(spark, "text string", zip(texts))
        .select("text", column_fn("text"))
        .collect()
    )


def test_null_tokens_match_only_when_unpadded(spark):
    expected = {
        "NA": None,
        "#N/A N/A": None,
        "": None,
        None: None,
        " \t": None,
        " NA": "NA",
        "na": "na",
    }
    expected[f"{WHITE_SPACE}a b{WHITE_SPACE}"] = "a b"
    assert apply_to_texts(spark, present, expected) == expected


def test_phones_require_ten_digits_after_prefix(spark):
    expected = {
        "9000000001": "+91-9000000001",
        "09000000001": "+91-9000000001",
        "(+91) 90000-00001": "+91-9000000001",
        "9100000001": "+91-9100000001",
        "00900000001": "+91-0900000001",
        **dict.fromkeys(
            [
                "0900000001",
                "910900000001",
                "00919000000001",
                "9109000000001",
                "12345",
                "",
                None,
            ]
        ),
    }
    assert apply_to_texts(spark, standard_phone, expected) == expected


def test_phones_support_custom_country_code(spark):
    expected = {"1 (200) 555-0100": "+1-2005550100", "+91 90000 00001": None}
    assert (
        apply_to_texts(spark, lambda text: standard_phone(text, "1"), expected)
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_is_exact_and_returns_null_for_invalid_input(spark, ansi):
    valid = {
        " 2.50\t": "2.5",
        ".5": "0.5",
        "5.": "5",
        "+1": "1",
        "1.2e3": "1200",
        "5.E-1": "0.5",
    }
    valid |= {
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "0e50": "0",
        "1e-999999999": "0",
    }
    valid |= {
        "99999999999999.9999": "99999999999999.9999",
        "0" * 50 + "7": "7",
        "1." + "1" * 50: "1.1111",
    }
    invalid = [
        "1,250.00",
        "inf",
        "nan",
        "1d",
        "0x10",
        "१२",
        "1 2",
        ".",
        "e5",
        "1e14",
        "1e999999999",
        "",
        None,
    ]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    expected["99999999999999.99995"] = None
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_to_texts(spark, parse_number, expected) == expected


def test_subtotals_round_half_to_even_and_quantities_truncate_toward_zero(spark):
    subtotals = apply_to_texts(
        spark,
        lambda text: line_subtotal(parse_number(text), F.lit(1)),
        ["0.125", "0.135", "-0.125"],
    )
    assert [str(value) for value in subtotals.values()] == ["0.12", "0.14", "-0.12"]
    assert apply_to_texts(
        spark, lambda text: truncate_quantity(parse_number(text)), ["2.9", "-2.9"]
    ) == {"2.9": 2, "-2.9": -2}


def test_parse_date_matches_strptime_with_five_formats_in_order(spark):
    def parse_with_strptime(text):
        for fmt in ("%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y", "%m-%d-%Y", "%d-%m-%Y"):
            try:
                return datetime.strptime(text.strip(), fmt).date()
            except ValueError:
                continue
        return None

    parts = ["0", "00", "1", "02", "4", "09", "12", "13", "28", "29", "30", "31", "32"]
    templates = [
        "{y}-{a}-{b}",
        "{a}/{b}/{y}",
        "\t{a}-{b}-{y}\xa0",
        "{a}/{b}-{y}",
        "{y}/{a}/{b}",
        " {y}-{a}-{b}\n",
    ]
    years = ["0000", "0001", "1582", "1900", "2023", "2024", "24"]
    texts = [
        template.format(a=a, b=b, y=y)
        for template, a, b, y in product(templates, parts, parts, years)
    ]
    assert apply_to_texts(spark, parse_date, texts) == {
        text: parse_with_strptime(text) for text in texts
    }


def test_categories_are_title_cased(spark):
    expected = {
        " FASHION\t": "Fashion",
        "home-decor": "Home-Decor",
        "men's WEAR": "Men'S Wear",
    }
    expected |= {"CAFÉ  3d": "Café  3D", "été": "Été", " ": "Unknown", None: "Unknown"}
    assert apply_to_texts(spark, standard_category, expected) == expected


def test_full_name_trims_only_leading_and_trailing_spaces(spark):
    names = create_df(
        spark,
        "a string, b string",
        [(None, None), ("A", None), (None, "B"), (" A ", "B\t")],
    )
    assert [row[0] for row in names.select(full_name("a", "b")).collect()] == [
        "",
        "A",
        "B",
        "A  B\t",
    ]


def test_tokenization_preserves_apostrophes_and_emoji(spark):
    assert apply_to_texts(spark, words, ["It's OK,🎉ज़ोया!", None]) == {
        "It's OK,🎉ज़ोया!": ["it's", "ok", "🎉", "ज़ोया"],
        None: [],
    }


def collect_recovered_dates(spark, texts):
    return dict(
        recover_dates(create_df(spark, "text string", zip(texts)), "text")
        .drop("shape")
        .collect()
    )


def test_free_form_dates_round_trip(spark):
    formats = [
        "%d %b %Y",
        "%B %d, %Y",
        "%A, %d %B %Y",
        "%d-%b-%y",
        "%d%b%Y",
        "%b. %d '%y",
        "%Y/%m/%d",
        "%Y.%m.%d",
    ]
    formats += [
        "%Y%m%d",
        "%Y%m%dT103000Z",
        "%m/%d/%y",
        "%m.%d.%Y",
        "%Y %b %d",
        "%Y-%m-%d 23:59:59.123",
    ]
    formats += [
        "%Y-%m-%dT23:30:00+05:30",
        "%m/%d/%Y 9:05 PM",
        "%d %B %Y at 9pm",
        "%a %b %d 10:30:00 IST %Y",
    ]
    dates = [
        date(2024, month, day) for month in range(1, 13) for day in (1, 12, 29)
    ] + [date(1999, 12, 31)]
    expected = {day.strftime(fmt): day for fmt in formats for day in dates}
    assert collect_recovered_dates(spark, expected) == expected


def test_free_form_dates_handle_uncommon_formats_and_invalid_input(spark):
    expected = {
        "the 3rd of Sept 2024": date(2024, 9, 3),
        "1ST AUGUST 2024": date(2024, 8, 1),
        "25.06.24": date(2024, 6, 25),
        "45310": date(2024, 1, 19),
        "1705660200": date(2024, 1, 19),
        "1705660200000": date(2024, 1, 19),
        **dict.fromkeys(
            [
                "31 Feb 2024",
                "3 Foo 2024",
                "March 2024",
                "0000/01/01",
                "13/13/2024",
                "soon",
                "7",
                "",
                None,
            ]
        ),
    }
    assert collect_recovered_dates(spark, expected) == expected
