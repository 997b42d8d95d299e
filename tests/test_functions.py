"""Test column expressions against pure Python. The invalid dates and numbers are synthetic."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import dates, numbers, text
from ledgerflow.schemas import RATE_TYPE
from tests.support import frame, settings, collect_tuples


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    """Yield a helper that maps each input value or tuple to a column function's result."""

    def run(function, values, *types):
        rows = [value if isinstance(value, tuple) else (value,) for value in values]
        df = frame(
            spark,
            rows,
            ", ".join(f"c{i} {data_type}" for i, data_type in enumerate(types)),
        )
        results = collect_tuples(df.select(function(*map(F.col, df.columns))))
        return {value: result for value, (result,) in zip(values, results)}

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield run


def test_parses_day_first_dates(evaluate):
    valid = [
        "01/02/2019",
        "1/2/2019",
        "  1/2/2019 3:4 ",
        "1/02/2019 23:59:59",
        "1/2/2019 0:0:0",
    ]
    invalid = [
        None,
        "",
        " ",
        "29/2/2019",
        "1/13/2019",
        "0/1/2019",
        "1/2/19",
        "2019-02-01",
    ]
    invalid += [
        "1/2/2019 24:00",
        "1/2/2019 1:60",
        "1/2/2019 1:1:60",
        "1/2/2019 1",
        "1/1/0000",
    ]
    invalid += ["1/2/2019  1:1", "1/2/2019\n", "\t1/2/2019", "x\n1/2/2019", "١/2/2019"]
    expected = dict.fromkeys(valid, dt.date(2019, 2, 1)) | dict.fromkeys(invalid)
    expected |= {"29/2/2020": dt.date(2020, 2, 29), "10/10/1582": dt.date(1582, 10, 10)}
    assert evaluate(dates.day_first_date, expected, "string") == expected


def test_parses_iso_dates(evaluate):
    invalid = [
        "2019-2-01",
        "2019-02-30",
        "2019-02-01T00",
        " 2019-02-01",
        "0000-01-01",
        "2019",
    ]
    expected = {"2019-02-01": dt.date(2019, 2, 1)} | dict.fromkeys(invalid)
    assert evaluate(dates.iso_date, expected, "string") == expected


def test_weekdays_between_handles_pre_epoch_dates(evaluate):
    days = [dt.date(1969, 12, 20) + dt.timedelta(n) for n in range(25)]
    expected = {
        (a, b): sum(a < day < b and day.weekday() < 5 for day in days)
        for a in days
        for b in days
        if a < b
    }
    assert evaluate(dates.weekdays_between, expected, "date", "date") == expected


def test_reciprocal_avoids_double_rounding(evaluate):
    rng = random.Random(1)
    rates = [Decimal(rng.randrange(10**5, 10**n)).scaleb(-12) for n in range(6, 21)]
    with localcontext(prec=80):
        # Add rates whose reciprocals are very close to a rounding midpoint.
        midpoints = (
            Decimal(rng.randrange(10**4, 10**6)) + Decimal("0.5") for _ in range(200)
        )
        rates += [
            (10**12 / midpoint).quantize(Decimal("1e-12")) for midpoint in midpoints
        ]
        rates += [Decimal(8192), Decimal("1.0001e-8"), Decimal("99999999.999999999999")]
        expected = {
            signed_rate: (1 / signed_rate).quantize(Decimal("1e-12"), ROUND_HALF_UP)
            for rate in rates
            for signed_rate in (rate, -rate)
        }
    expected |= dict.fromkeys([None, Decimal(0), Decimal("1e-8"), Decimal("-1e-12")])
    assert evaluate(numbers.reciprocal, expected, "decimal(20,12)") == expected


def test_multiplying_large_totals_preserves_precision(evaluate):
    totals = map(
        Decimal, ["0.01", "-999999999999999.99", "123456789012345678901.23", "-1e15"]
    )
    rate = Decimal("12.345678901237")
    with localcontext(prec=80):
        expected = {(total, rate): total * rate for total in totals}
    types = "decimal(27,2)", "decimal(20,12)"
    assert evaluate(numbers.total_times_rate, expected, *types) == expected


def test_parses_decimals(evaluate):
    valid = {
        " +1.5 ": "1.5",
        ".5": "0.5",
        "5.": "5",
        "25E-1": "2.5",
        "-5e-13": "-1e-12",
    }
    valid |= {"0.0000000000004" + "9" * 50: "0", "0e99": "0", "1e-999999999": "0"}
    valid |= {"0" * 60 + "7": "7", "99999999.9999999999994": "99999999.999999999999"}
    invalid = [
        "",
        " ",
        "1,5",
        "NaN",
        "Infinity",
        "1e8",
        "99999999.9999999999995",
        "1e",
        "1d",
    ]
    invalid += ["1e400", "1e2147483647", "1e99999999999", "\t1", "1\n", "١", "--1", "."]
    expected = {raw_value: Decimal(value) for raw_value, value in valid.items()}
    expected |= dict.fromkeys(invalid)
    assert (
        evaluate(lambda c: numbers.parse_decimal(c, RATE_TYPE), expected, "string")
        == expected
    )


def test_parses_integers(evaluate):
    expected = {" +7 ": 7, "-007": -7, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys(["", "7.0", "7e0", "7L", "\n7", str(2**63)])
    assert evaluate(numbers.parse_integer, expected, "string") == expected


def test_parses_whole_numbers(evaluate):
    expected = {
        "12": 12,
        "12.000": 12,
        "1.2e1": 12,
        "1200e-2": 12,
        "-0.0": 0,
        "1e18": 10**18,
    }
    expected |= dict.fromkeys(
        ["12.5", "0.1", "1." + "0" * 40 + "1", "1e19", "1e-99999", "true"]
    )
    assert evaluate(numbers.parse_whole_number, expected, "string") == expected


def test_text_length_counts_code_points_excluding_trailing_spaces(evaluate):
    expected = {"😀é  ": 2, " a\n": 3, "a\t ": 2, None: None}
    assert evaluate(text.text_length, expected, "string") == expected


def test_normalizes_names(evaluate):
    expected = {" ÉA.Test ": "éa.test", "  ": None, "a\t": "a\t"}
    assert evaluate(text.plain_name, expected, "string") == expected
