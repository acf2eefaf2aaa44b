"""The rate report and its building blocks, as ``DataFrame -> DataFrame`` transforms.

Each transform is narrow (no shuffle) and works the same on a batch DataFrame and on a
streaming one, so the batch report, the streaming report and the report rebuilt from a
change log all share this code.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.functions import measures as M
from vitalflow.schemas import REPORT_COLUMNS

# The first day the report covers. Earlier days are the first weeks of the series.
REPORT_CUTOFF = dt.date(2020, 3, 1)


def flatten(df: DataFrame, struct_col: str) -> DataFrame:
    """Lift the fields of one struct column to top-level columns."""
    return df.select(f"{struct_col}.*")


def since(df: DataFrame, cutoff: dt.date | str = REPORT_CUTOFF,
          date_col: str = "date") -> DataFrame:
    """Keep rows dated on or after ``cutoff`` (inclusive); undated rows are dropped.

    The predicate compares against a date literal, so on a Parquet scan it is pushed into
    the reader as a row-group filter.
    """
    if isinstance(cutoff, str):
        cutoff = dt.date.fromisoformat(cutoff)
    return df.where(F.col(date_col) >= F.lit(cutoff))


def project(df: DataFrame, columns: Sequence[str] = REPORT_COLUMNS) -> DataFrame:
    """Keep ``columns`` in the given order."""
    return df.select(*columns)


def with_rates(df: DataFrame) -> DataFrame:
    """Add the five rates of the report to an observation frame, in one projection.

    ``living`` is computed once and named, so the three cohorts and the vaccination rate
    share it.
    """
    base = df.withColumn("__living", M.living())
    living = F.col("__living")
    cohorts = {
        "__people_median_age": M.people_median_age(living_base=living),
        "__people_aged_65_older": M.people_aged_65_older(living_base=living),
        "__people_aged_70_older": M.people_aged_70_older(living_base=living),
    }
    rates = {
        "mortality_rate": M.mortality_rate(),
        "vaccination_rate": M.vaccination_rate(living_base=living),
        "death_percentage_median_age": M.death_percentage("total_deaths", cohorts["__people_median_age"]),
        "death_percentage_aged_65_older": M.death_percentage("total_deaths", cohorts["__people_aged_65_older"]),
        "death_percentage_aged_70_older": M.death_percentage("total_deaths", cohorts["__people_aged_70_older"]),
    }
    return base.withColumns(rates).drop("__living")


def rate_report(observations: DataFrame, cutoff: dt.date | str = REPORT_CUTOFF) -> DataFrame:
    """The rate report: one row per observation dated on or after ``cutoff``.

    Columns are the 15 report columns in published order. Repeated and conflicting
    observations each keep their own row; ``location`` is passed through untouched.
    """
    return project(with_rates(since(observations, cutoff)))


def country_months(observations: DataFrame, cutoff: dt.date | str = REPORT_CUTOFF) -> DataFrame:
    """New cases, deaths and vaccinations per iso_code and month, and deaths per 100 cases.

    Rows without a code or place are left out. A place's day counts once, with the greatest
    value of repeated rows; NULL and NaN count as not reported.
    """
    measures = ("new_cases", "new_deaths", "new_vaccinations")
    kept = since(observations, cutoff).where("iso_code IS NOT NULL AND location IS NOT NULL")
    days = kept.groupBy("iso_code", "location", "date").agg(
        *[F.max(F.when(~F.isnan(m), F.col(m))).alias(m) for m in measures])
    months = days.groupBy("iso_code", F.trunc("date", "month").alias("month")).agg(
        *[F.sum(m).alias(m) for m in measures])
    return months.withColumn("mortality_rate", M.mortality_rate("new_deaths", "new_cases"))


def unusable_reason() -> Column:
    """Why an observation can't be in the report: ``no_date``, ``no_location`` (missing or
    white space) or ``nan_total`` (a total shown there is NaN); NULL when it can."""
    nan = F.isnan("total_cases") | F.isnan("total_deaths") | F.isnan("total_vaccinations")
    blank = F.col("location").isNull() | F.col("location").rlike(r"(?U)^\s*\z")
    return F.when(F.col("date").isNull(), "no_date").when(blank, "no_location").when(nan, "nan_total")


def cohort_sizes(observations: DataFrame, cutoff: dt.date | str = REPORT_CUTOFF) -> DataFrame:
    """Population net of deaths and the three cohort sizes behind the death percentages."""
    kept = since(observations, cutoff).withColumn("living", M.living())
    living = F.col("living")
    return kept.select(
        "location",
        "date",
        "living",
        M.people_median_age(living_base=living).alias("people_median_age"),
        M.people_aged_65_older(living_base=living).alias("people_aged_65_older"),
        M.people_aged_70_older(living_base=living).alias("people_aged_70_older"),
    )
