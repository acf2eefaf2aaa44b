"""Schemas shared by every job: the daily observation, the rate report, topic records and
the row-level change envelope.

The observation column order matters: CSV files bind cells to columns by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 56 observation columns, in file order. The four text columns and the date are named
# here; every other column is a double.
OBSERVATION_TEXT_COLUMNS = ("iso_code", "continent", "location", "tests_units")
OBSERVATION_COLUMNS = (
    "iso_code", "continent", "location", "date",
    "total_cases", "new_cases", "total_deaths", "new_deaths",
    "total_cases_per_million", "new_cases_per_million",
    "total_deaths_per_million", "new_deaths_per_million",
    "reproduction_rate",
    "icu_patients", "icu_patients_per_million", "hosp_patients", "hosp_patients_per_million",
    "weekly_icu_admissions", "weekly_icu_admissions_per_million",
    "weekly_hosp_admissions", "weekly_hosp_admissions_per_million",
    "new_tests", "total_tests", "total_tests_per_thousand", "new_tests_per_thousand",
    "positive_rate", "tests_per_case", "tests_units",
    "total_vaccinations", "people_vaccinated", "people_fully_vaccinated", "total_boosters",
    "new_vaccinations", "new_vaccinations_smoothed",
    "total_vaccinations_per_hundred", "people_vaccinated_per_hundred",
    "people_fully_vaccinated_per_hundred", "total_boosters_per_hundred",
    "new_vaccinations_smoothed_per_million",
    "stringency_index", "population", "population_density",
    "median_age", "aged_65_older", "aged_70_older",
    "gdp_per_capita", "extreme_poverty", "cardiovasc_death_rate", "diabetes_prevalence",
    "female_smokers", "male_smokers", "handwashing_facilities", "hospital_beds_per_thousand",
    "life_expectancy", "human_development_index", "excess_mortality",
)


def observation_type(name: str) -> T.DataType:
    """Spark type of one observation column."""
    if name == "date":
        return T.DateType()
    if name in OBSERVATION_TEXT_COLUMNS:
        return T.StringType()
    return T.DoubleType()


OBSERVATION = T.StructType(
    [T.StructField(c, observation_type(c), True) for c in OBSERVATION_COLUMNS]
)

# All 56 columns as text: the positional CSV read, before cells are typed.
OBSERVATION_TEXT = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in OBSERVATION_COLUMNS]
)

# The rate report, in published column order.
REPORT_COLUMNS = (
    "location", "date",
    "total_cases", "new_cases", "total_deaths", "new_deaths",
    "mortality_rate", "death_percentage_median_age",
    "death_percentage_aged_65_older", "death_percentage_aged_70_older",
    "total_vaccinations", "people_vaccinated", "new_vaccinations",
    "vaccination_rate", "population",
)
REPORT = T.StructType(
    [
        T.StructField(
            c,
            T.StringType() if c == "location" else T.DateType() if c == "date" else T.DoubleType(),
            True,
        )
        for c in REPORT_COLUMNS
    ]
)

# The observation columns the report reads.
REPORT_INPUT_COLUMNS = (
    "location", "date", "total_cases", "new_cases", "total_deaths", "new_deaths",
    "total_vaccinations", "people_vaccinated", "new_vaccinations", "population",
    "median_age", "aged_65_older", "aged_70_older",
)
REPORT_INPUT = T.StructType([OBSERVATION[c] for c in REPORT_INPUT_COLUMNS])

# One record of a topic, as a topic source yields it.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
TOPIC_COLUMNS = tuple(f.name for f in TOPIC_RECORD.fields)

# A row image inside a change event: the observation columns, with the date written as
# days since 1970-01-01.
CHANGE_IMAGE = T.StructType(
    [
        T.StructField(c, T.IntegerType() if c == "date" else observation_type(c), True)
        for c in OBSERVATION_COLUMNS
    ]
)

# The row-level change envelope of a captured table.
CHANGE_ENVELOPE = T.StructType(
    [
        T.StructField("before", CHANGE_IMAGE, True),
        T.StructField("after", CHANGE_IMAGE, True),
        T.StructField(
            "source",
            T.StructType(
                [
                    T.StructField("db", T.StringType(), True),
                    T.StructField("schema", T.StringType(), True),
                    T.StructField("table", T.StringType(), True),
                    T.StructField("lsn", T.LongType(), True),
                    T.StructField("ts_ms", T.LongType(), True),
                ]
            ),
            True,
        ),
        T.StructField("op", T.StringType(), True),
        T.StructField("ts_ms", T.LongType(), True),
    ]
)


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL string, for error messages and docs."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
