"""Batch jobs: each reads the input tables of ``tables_dir`` and returns its result.

``tables_dir`` holds one Parquet dataset per table: ``hotel_weather`` (the
day-partitioned archive of observations), ``hotel_weather_drift`` (a second
producer's files) and ``landing_files`` (a listing of the landing directory).
Jobs that write tables put them in a fresh folder below the session's checkpoint
directory and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse.operators import city, daily, forecast, hotels, landing_audit, lateness, locate, producers, quality
from hotelpulse.schema import OBSERVATION_COLUMNS
from hotelpulse.session import new_work_dir
from hotelpulse.sources import archive as archive_src
from hotelpulse.sources import landing as landing_src
from hotelpulse.sources.declared import read_declared, schema_drift_report as drift_report
from hotelpulse.tables import load_table, table_path

# Parameters of the day-selecting jobs (partition days, inclusive ranges).
SCAN_DAY = ("2024", "07", "15")
APPEND_DAYS = [("2024", "07", "01"), ("2024", "07", "02"), ("2024", "07", "02")]
REPLAY_RANGE = ("2024-08-01", "2024-08-07")


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main producer's observations under the declared schema."""
    return archive_src.read_archive(spark, table_path(tables_dir, "hotel_weather"))


def drift_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second producer's observations mapped onto the declared schema."""
    return read_declared(spark, [table_path(tables_dir, "hotel_weather_drift")])


# Daily results --------------------------------------------------------------

def daily_hotel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct hotels per city and day, largest first."""
    return daily.daily_hotel_counts(observations(spark, tables_dir))


def daily_hotel_counts_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct hotels per city and day, largest first."""
    return daily.daily_hotel_counts(observations(spark, tables_dir), exact=True)


def daily_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, highest and lowest temperature per city and day."""
    return daily.daily_temperatures(observations(spark, tables_dir))


def sort_by_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every city-day with its position by exact hotel count."""
    return daily.sort_by_hotels(observations(spark, tables_dir))


def top_k_city_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty city-days with the most distinct hotels, ranked."""
    return daily.top_k_city_days(observations(spark, tables_dir), k=20)


def top_cities_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three cities with the most distinct hotels on each day."""
    return daily.top_cities_per_day(observations(spark, tables_dir), k=3)


def hottest_city_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten city-days with the highest mean temperature."""
    return daily.hottest_city_days(observations(spark, tables_dir), k=10)


def coldest_city_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten city-days with the lowest mean temperature."""
    return daily.coldest_city_days(observations(spark, tables_dir), k=10)


def approx_hotel_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated against exact daily hotel counts, with the tolerance flag."""
    return daily.approx_hotel_count_check(observations(spark, tables_dir))


def daily_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, cities, hotels and mean temperature per observation day."""
    return daily.daily_overview(observations(spark, tables_dir))


def monthly_city_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperatures and exact hotels per city and month."""
    return daily.monthly_city_temperatures(observations(spark, tables_dir))


def weekly_hotel_counts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated hotels and rows per city and ISO week, from daily sketches."""
    return daily.weekly_hotel_counts_approx(observations(spark, tables_dir))


# City results ---------------------------------------------------------------

def city_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact hotels and all-time temperatures per city."""
    return city.city_summary(observations(spark, tables_dir), exact=True)


def approx_distinct_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct hotels per city over all days."""
    return city.approx_distinct_hotels(observations(spark, tables_dir))


def top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten cities with the most hotels by estimate, with temperatures."""
    return city.top_cities(observations(spark, tables_dir), k=10)


def top_cities_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact ten cities with the most hotels, ranked, with temperatures."""
    return city.top_cities(observations(spark, tables_dir), k=10, exact=True)


def top_city_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily hotels and temperatures of the ten biggest cities."""
    return city.top_city_daily_series(observations(spark, tables_dir), k=10)


def city_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results per city and day and per city, from one aggregation."""
    return city.city_rollup(observations(spark, tables_dir))


def city_temperature_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest, lowest and spread of ordinary temperatures per city."""
    return city.city_temperature_range(observations(spark, tables_dir))


def city_extreme_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's warmest and coldest day by daily mean."""
    return city.city_extreme_days(observations(spark, tables_dir))


# Hotels and names -----------------------------------------------------------

def hotel_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, days, first and last day and cities of every hotel."""
    return hotels.hotel_coverage(observations(spark, tables_dir))


def hotel_days_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows against distinct hotel-days per city."""
    return hotels.hotel_days_per_city(observations(spark, tables_dir))


def namesake_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City names used in more than one country."""
    return hotels.namesake_cities(observations(spark, tables_dir))


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw city spellings that share a normal form."""
    return hotels.city_name_variants(observations(spark, tables_dir))


def hotel_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel ids seen with more than one name, city or country."""
    return hotels.hotel_attribute_conflicts(observations(spark, tables_dir))


# Quality --------------------------------------------------------------------

def duplicate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered more than once, with their occurrences."""
    return quality.duplicate_observations(observations(spark, tables_dir))


def dedup_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the de-duplicated archive partitioned by day and read it back."""
    out = new_work_dir(spark, "dedup_observations")
    quality.write_partitioned(quality.dedup_observations(observations(spark, tables_dir)), out)
    return archive_src.read_archive(spark, out).select(*OBSERVATION_COLUMNS)


def observation_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect counts per archive partition day."""
    return quality.observation_quality_report(observations(spark, tables_dir))


def validate_and_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean and the quarantine tables, then return both with reasons."""
    work = new_work_dir(spark, "validate_and_quarantine")
    clean, held = f"{work}/clean", f"{work}/quarantine"
    quality.write_validated(quality.classify_observations(observations(spark, tables_dir)), clean, held)
    clean_rows = archive_src.read_archive(spark, clean).withColumn("reason", F.lit(None).cast("string"))
    return clean_rows.unionByName(spark.read.parquet(held))


def temperature_unit_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose Fahrenheit value does not match the Celsius one."""
    return quality.temperature_unit_check(observations(spark, tables_dir))


def archive_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, repeats, late rows, hotels and cities per archive day."""
    return quality.archive_day_profile(observations(spark, tables_dir))


# Producers ------------------------------------------------------------------

def producer_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel-days whose temperatures or cities differ between producers."""
    return producers.producer_disagreements(observations(spark, tables_dir), drift_observations(spark, tables_dir))


def combined_daily_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily results over both producers' rows together."""
    return producers.combined_daily_temperatures(
        observations(spark, tables_dir), drift_observations(spark, tables_dir)
    )


def clean_hotel_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one clean row per hotel and day, and apart from them the rows that fit nowhere."""
    work = new_work_dir(spark, "clean_hotel_days")
    main, second = observations(spark, tables_dir), drift_observations(spark, tables_dir)
    main.filter(producers.fits_nowhere()).write.parquet(f"{work}/quarantine/hotel_weather")
    stored_rows = spark.read.parquet(table_path(tables_dir, "hotel_weather_drift"))
    stored_rows.filter(producers.fits_nowhere()).write.parquet(f"{work}/quarantine/hotel_weather_drift")
    producers.clean_hotel_days(main, second).write.parquet(f"{work}/clean")
    return spark.read.parquet(f"{work}/clean")


def feed_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late the second producer's rows arrive, per arrival day."""
    return producers.feed_arrival_lag(load_table(spark, tables_dir, "hotel_weather_drift"))


def declared_schema_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both producers' files read together under the declared schema."""
    return read_declared(
        spark, [table_path(tables_dir, "hotel_weather"), table_path(tables_dir, "hotel_weather_drift")]
    )


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences of each producer's stored schema from the declared one."""
    return drift_report(spark, {
        "hotel_weather": table_path(tables_dir, "hotel_weather"),
        "hotel_weather_drift": table_path(tables_dir, "hotel_weather_drift"),
    })


# Landing and replay ---------------------------------------------------------

def scan_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One archive partition day (2024-07-15) with its partition strings."""
    return archive_src.scan_day(spark, table_path(tables_dir, "hotel_weather"), *SCAN_DAY)


def append_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append 2024-07-01, then 2024-07-02 twice, to a new landing table; read it back."""
    landing = new_work_dir(spark, "append_landing")
    return landing_src.append_days(spark, table_path(tables_dir, "hotel_weather"), landing, APPEND_DAYS)


def replay_by_day(spark: SparkSession, tables_dir: str, delay_seconds: float = 30.0) -> DataFrame:
    """Replay every archive day into a new landing table; rows with their cycle."""
    work = new_work_dir(spark, "replay_by_day")
    landing = f"{work}/landing"
    landing_src.replay(
        spark, table_path(tables_dir, "hotel_weather"), landing, delay_seconds, staging=f"{work}/archive"
    )
    return landing_src.with_cycles(landing_src.read_landing(spark, landing))


def replay_day_range(spark: SparkSession, tables_dir: str, delay_seconds: float = 30.0) -> DataFrame:
    """Replay the archive days 2024-08-01..2024-08-07 into a new landing table."""
    work = new_work_dir(spark, "replay_day_range")
    landing = f"{work}/landing"
    start, end = REPLAY_RANGE
    landing_src.replay(
        spark, table_path(tables_dir, "hotel_weather"), landing, delay_seconds, start=start, end=end,
        staging=f"{work}/archive",
    )
    return landing_src.with_cycles(landing_src.read_landing(spark, landing))


def replay_resume_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Done, copy or repair for every partition day, with the resume order."""
    return landing_audit.replay_resume_plan(observations(spark, tables_dir), load_table(spark, tables_dir, "landing_files"))


def landing_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each replay cycle of the landing listing checked against the archive."""
    return landing_audit.landing_reconcile(observations(spark, tables_dir), load_table(spark, tables_dir, "landing_files"))


def landing_cleanup_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files to remove so each day is held once (a report)."""
    return landing_audit.landing_cleanup_list(load_table(spark, tables_dir, "landing_files"))


# Lateness -------------------------------------------------------------------

def late_rows_by_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late rows and new or revised daily groups per arriving day."""
    return lateness.late_rows_by_drop(observations(spark, tables_dir))


def late_revised_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily groups revised by late rows, with values before and after."""
    return lateness.late_revised_groups(observations(spark, tables_dir))


# Regional and spatial grains, hotel history ---------------------------------

def country_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities, hotels, rows and temperatures per country and day."""
    return daily.country_daily_summary(observations(spark, tables_dir))


def geohash_daily_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotels, rows and temperatures per geohash cell and day."""
    return daily.geohash_daily_temperatures(observations(spark, tables_dir))


def hotel_rename_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each name of a renamed hotel with its first and last day."""
    return hotels.hotel_rename_history(observations(spark, tables_dir))


# Building blocks of the city and day results --------------------------------

def daily_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered per city and day."""
    return daily.daily_row_counts(observations(spark, tables_dir))


def city_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered per city over all days."""
    return city.city_row_counts(observations(spark, tables_dir))


def daily_average_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per city and day."""
    return daily.daily_measure(observations(spark, tables_dir), "average")


def daily_max_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest temperature per city and day."""
    return daily.daily_measure(observations(spark, tables_dir), "max")


def daily_min_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest temperature per city and day."""
    return daily.daily_measure(observations(spark, tables_dir), "min")


def daily_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact hotels, rows and the three temperature measures per city-day, named."""
    return daily.daily_results(observations(spark, tables_dir), exact=True)


def busiest_city_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten city-days with the most delivered rows, ranked."""
    return daily.busiest_city_days(observations(spark, tables_dir), k=10)


def declared_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second producer's files alone under the declared schema."""
    return drift_observations(spark, tables_dir)


def city_week_over_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotels and mean temperature per city and week against the week before."""
    return city.city_week_over_week(observations(spark, tables_dir))


def hotel_gap_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days each hotel did not report between two reports."""
    return hotels.hotel_gap_days(observations(spark, tables_dir))


def monthly_hotel_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotels per city and month, and those also seen the month before."""
    return hotels.monthly_hotel_retention(observations(spark, tables_dir))


def city_temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-days far from the city's neighbouring days in temperature."""
    return city.city_temperature_anomalies(observations(spark, tables_dir))


def hotel_temperature_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel-days far from the other hotels of their city that day."""
    return city.hotel_temperature_outliers(observations(spark, tables_dir))


def city_heat_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of unusually hot days of every city."""
    return city.city_heat_waves(observations(spark, tables_dir))


def city_temperature_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every city's daily mean temperature for the coming week, and a trial on the last one."""
    return forecast.city_temperature_forecast(observations(spark, tables_dir))


def hotel_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current master record of every hotel, from both producers."""
    return hotels.hotel_registry(observations(spark, tables_dir).unionByName(drift_observations(spark, tables_dir)))


def fill_missing_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a copy of the archive with missing cities filled in, and report where each came from."""
    work = new_work_dir(spark, "fill_missing_cities")
    rows = observations(spark, tables_dir)
    locate.missing_cities(rows).write.parquet(f"{work}/found")
    found = spark.read.parquet(f"{work}/found")
    archive_src.write_archive(locate.with_cities(rows, found), f"{work}/archive")
    return found
