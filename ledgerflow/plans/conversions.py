"""Jobs that convert requested amounts between currencies.

A request may be logged more than once. The rows are identical, so ``distinct`` deduplicates them.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.rates import conversion
from ledgerflow.rates.as_known import convert_as_known
from ledgerflow.rates.changes import apply_changes, get_latest_changes
from ledgerflow.rates.currencies import get_base_currency
from ledgerflow.rates.reverse import mirror_rates
from ledgerflow.rates.sql_function import register_conversion_function
from ledgerflow.schemas import (
    CHANGES,
    CURRENCIES,
    FORWARD_RATE,
    RATE_KEY,
    RATES,
    REQUESTS,
)
from ledgerflow.sources.inputs import Folders, read_table


def amounts_convert(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Convert each requested amount using the nearest rate by date, earlier or later."""
    converted_df = conversion.convert_amounts(
        *_read_requests_and_rates(spark, data_dir)
    )
    return converted_df.select(
        "request_id", "rate_date", "rate", "converted_amount"
    ).distinct()


def amounts_convert_in_sql(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Convert amounts with a SQL function, at both the conversion date and the request date."""
    requests, rates = _read_requests_and_rates(spark, data_dir)
    register_conversion_function(rates)
    return spark.sql(
        """
        SELECT request_id,
               convert_currency(amount, conversion_date,
                   source_currency_key, destination_currency_key) AS converted_amount,
               convert_currency(amount, CAST(requested_at AS DATE),
                   source_currency_key, destination_currency_key) AS converted_on_request_day
        FROM {requests}
        """,
        requests=requests.distinct(),
    )


def amounts_convert_mirrored(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Convert amounts in either direction, using reciprocal rates where no direct rate is stored."""
    requests, rates = _read_requests_and_rates(spark, data_dir)
    bidirectional_rates = mirror_rates(rates.select(*RATE_KEY, FORWARD_RATE))
    return (
        conversion.convert_amounts(requests, bidirectional_rates, "is_mirror")
        .select("request_id", "rate_date", "rate", "is_mirror", "converted_amount")
        .distinct()
    )


def amounts_convert_via_base(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Convert amounts, using a cross rate via the base currency for pairs with no direct rate."""
    base_currency = get_base_currency(read_table(spark, data_dir, CURRENCIES))
    converted_df = conversion.convert_via_base(
        *_read_requests_and_rates(spark, data_dir), base_currency
    )
    return converted_df.select(
        "request_id", "route", "rate", "converted_amount"
    ).distinct()


def amounts_convert_as_known(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Convert each amount using point-in-time rates as of the request timestamp."""
    changes = read_table(spark, data_dir, CHANGES)
    converted_df = convert_as_known(*_read_requests_and_rates(spark, data_dir), changes)
    return converted_df.select(
        "request_id", "rate_date", "rate", "change_id", "converted_amount"
    )


def conversion_restatement(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the conversions whose result changes once the change log is applied."""
    requests, rates = _read_requests_and_rates(spark, data_dir)
    updated_rates = apply_changes(
        rates, get_latest_changes(read_table(spark, data_dir, CHANGES))
    )
    result_columns = (
        "rate_date_before",
        "rate_date_after",
        "amount_before",
        "amount_after",
    )
    return conversion.find_restatements(requests, rates, updated_rates)[
        "request_id", *result_columns
    ].distinct()


def conversion_totals_by_rate_basis(
    spark: SparkSession, data_dir: Folders
) -> DataFrame:
    """Compare monthly totals converted at the nearest daily, monthly mean and yearly mean rates."""
    requests, rates = _read_requests_and_rates(spark, data_dir)
    return conversion.compute_totals_by_rate_basis(
        requests.drop("requested_at").distinct(), rates
    )


def conversion_coverage(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count requests per currency pair that match a same-day, earlier or later rate, or none."""
    requests, rates = _read_requests_and_rates(spark, data_dir)
    return conversion.coverage(
        requests.select("request_id", *RATE_KEY).distinct(), rates
    )


def conversion_audit(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Check the conversion against a manual calculation on every quoted date."""
    return conversion.audit_conversion(read_table(spark, data_dir, RATES))


def rate_calendar_fill(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Build a daily rate series per currency pair, filling gaps with the nearest stored rate."""
    return conversion.build_rate_calendar(read_table(spark, data_dir, RATES))


def _read_requests_and_rates(
    spark: SparkSession, data_dir: Folders
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, REQUESTS), read_table(spark, data_dir, RATES)
