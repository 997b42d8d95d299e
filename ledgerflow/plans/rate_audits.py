"""Audits and analyses of the stored exchange rates."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.rates import audits
from ledgerflow.rates.currencies import get_base_currency
from ledgerflow.rates.means import audit_means
from ledgerflow.rates.routes import find_shortest_routes
from ledgerflow.rates.valuation import fit_currency_values
from ledgerflow.schemas import CURRENCIES, RATES
from ledgerflow.sources.inputs import Folders, read_table


def monthly_mean_audit(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compare each stored monthly mean with its recomputed value."""
    return audit_means(read_table(spark, data_dir, RATES), "month")


def yearly_mean_audit(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compare each stored yearly mean with its recomputed value."""
    return audit_means(read_table(spark, data_dir, RATES), "year")


def reverse_rate_audit(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Check that forward, inverse and reverse rates exist and are consistent, per pair and year."""
    return audits.check_reverse_consistency(read_table(spark, data_dir, RATES))


def cross_rate_audit(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compare each quoted rate with the same day's cross rate through the base currency."""
    base_currency = get_base_currency(read_table(spark, data_dir, CURRENCIES))
    return audits.compare_cross_rates(read_table(spark, data_dir, RATES), base_currency)


def rate_gaps(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find gaps of one or more weekdays in each currency pair's rates."""
    return audits.find_gaps(read_table(spark, data_dir, RATES))


def rate_spikes(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find outlier rates that suggest data entry errors and would distort conversions and means."""
    return audits.find_spikes(read_table(spark, data_dir, RATES))


def rate_trend_fit(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Fit a trend per currency pair and year to show drift that the yearly mean does not capture."""
    return audits.fit_yearly_trends(read_table(spark, data_dir, RATES))


def currency_routes(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find each day's shortest conversion path and rate from the base to every currency."""
    base_currency = get_base_currency(read_table(spark, data_dir, CURRENCIES))
    return find_shortest_routes(read_table(spark, data_dir, RATES), base_currency)


def currency_values_fit(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Fit one consistent monthly rate per currency jointly across all quoted pairs."""
    base_currency = get_base_currency(read_table(spark, data_dir, CURRENCIES))
    return fit_currency_values(read_table(spark, data_dir, RATES), base_currency)
