"""Log jobs: repeated submissions, key variants, zones, harvests, growth and entry lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pondreport.operators import accounts, activity, approx, cycles, matching, quality, stock
from pondreport.operators import dimension as dim_ops
from pondreport.plans.inputs import load
from pondreport.sources.sheets import POND_LOG_ALIASES


def duplicate_log_submissions(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Log rows submitted more than once (equal in every column but the sheet row)."""
    raw = load(spark, data_dir, fmt).raw_pond_log
    raw = raw.withColumnsRenamed({a: b for a, b in POND_LOG_ALIASES.items() if b not in raw.columns})
    return quality.repeated_rows(raw, ["customer", "farm", "pond", "date"])


def key_spelling_variants(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Log farm keys that differ from another only by case or surrounding white space."""
    inputs = load(spark, data_dir, fmt)
    return quality.key_spelling_variants(inputs.pond_log, inputs.dimension)


def dimension_conflicts(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Farm keys listed more than once whose rows disagree on zone or code."""
    return dim_ops.dimension_conflicts(load(spark, data_dir, fmt).customers)


def log_zone_mismatch(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Farms whose log zone differs from the zone the customer list gives them."""
    inputs = load(spark, data_dir, fmt)
    return quality.log_zone_mismatch(inputs.pond_log, inputs.dimension)


def farm_code_groups(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Farms grouped into accounts linked by shared codes or customer names."""
    return accounts.farm_code_groups(load(spark, data_dir, fmt).dimension)


def harvest_yield_by_farm_month(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Harvested kilograms per farm and harvest month from both harvest entries."""
    return activity.harvest_yield_by_farm_month(load(spark, data_dir, fmt).pond_log)


def pond_growth_rate(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Least-squares growth rate of body weight on days of culture, per pond."""
    return activity.pond_growth_rate(load(spark, data_dir, fmt).pond_log)


def log_entry_lag(spark: SparkSession, data_dir: str, late_days: float = 7.0, fmt: str = "parquet") -> DataFrame:
    """How long after an observation each technician saves it."""
    return activity.log_entry_lag(load(spark, data_dir, fmt).pond_log, late_days)


def technician_monthly_activity(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Per technician and month: observations, ponds, farms and harvest rows."""
    return activity.technician_monthly_activity(load(spark, data_dir, fmt).pond_log)


def approx_active_ponds_per_month(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Estimated distinct ponds observed per customer-list zone and month."""
    inputs = load(spark, data_dir, fmt)
    return approx.approx_active_ponds_per_month(inputs.pond_log, inputs.dimension)


def approx_entry_lag_quantiles(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Approximate median and 95th percentile of entry lag per month."""
    return approx.approx_entry_lag_quantiles(load(spark, data_dir, fmt).pond_log)


def pond_feed_conversion(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Feed given against kilograms harvested, per pond culture cycle (feed conversion ratio)."""
    return activity.pond_feed_conversion(load(spark, data_dir, fmt).pond_log)


def underweight_ponds(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Ponds in culture whose stock weighs clearly less than that of peers of the same species and day."""
    inputs = load(spark, data_dir, fmt)
    return stock.underweight_ponds(inputs.pond_log, inputs.pond_status)


def issue_word_surges(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Words in reported issues that suddenly spread over the farms of a zone."""
    inputs = load(spark, data_dir, fmt)
    return stock.issue_word_surges(inputs.pond_log, inputs.dimension)


def misspelt_farm_keys(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Farm keys of both logs that miss the customer list, next to the listed keys they probably mean."""
    inputs = load(spark, data_dir, fmt)
    return matching.misspelt_farm_keys([inputs.pond_log, inputs.cycle_log_rows], inputs.dimension)


def time_to_harvest(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Share of culture cycles not yet harvested by day, for each species."""
    return cycles.time_to_harvest(cycles.cycle_summary(load(spark, data_dir, fmt).cycle_log))


def probiotic_yield_effect(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Yield of culture cycles begun with probiotics, next to that of like cycles without."""
    inputs = load(spark, data_dir, fmt)
    return cycles.probiotic_yield_effect(cycles.cycle_summary(inputs.cycle_log), inputs.cycle_sales, inputs.dimension)
