"""Daily case reports per location: coverage counts, conversions and totals.

Every column arrives as text.  Cumulative totals may be float formatted
(``'209225.0'``), blank or NULL; aggregate rows (continents, ``World``) have
no continent.  Coverage counts are counts of *reports* (non-NULL cells),
not numbers of cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import text
from tidewater.plans import read_table
from tidewater.session import fresh_path
from tidewater.sources import files
from tidewater.sources.warehouse import Warehouse, scratch_warehouse

CASE_COLUMNS = ["iso_code", "continent", "location", "date", "total_cases",
                "new_cases", "total_deaths", "new_deaths", "population"]
CASE_SCHEMA = ", ".join(f"{c} string" for c in CASE_COLUMNS)
DATED_SCHEMA = CASE_SCHEMA + ", report_date string"


# ---------------------------------------------------------------- coverage

def coverage_by_location(reports: DataFrame) -> DataFrame:
    """Non-NULL case and death cells per location, most covered first."""
    return (reports.groupBy("location")
            .agg(F.count("total_cases").alias("total_cases"),
                 F.count("total_deaths").alias("total_deaths"))
            .orderBy(F.col("total_cases").desc()))


CASE_COVERAGE_BY_LOCATION_SQL = """
SELECT location, COUNT(total_cases) AS total_cases, COUNT(total_deaths) AS total_deaths
FROM case_reports GROUP BY location
"""


def publish_coverage(reports: DataFrame, warehouse: Warehouse, table: str = "count_case_coverage") -> DataFrame:
    """Replace the warehouse table with the coverage counts and read it back."""
    warehouse.replace(coverage_by_location(reports), table)
    return warehouse.read(table)


def publish_continent_coverage(reports: DataFrame, warehouse: Warehouse, continent: str = "Asia",
                               table: str = "count_case_coverage_continent") -> DataFrame:
    """Coverage for one continent; the table is replaced only when there are rows.

    With no matching rows the existing table is left exactly as it was and
    the job returns an empty result.
    """
    result = coverage_by_location(reports.where(F.col("continent") == F.lit(continent)))
    wrote = files.write_if_nonempty(result, lambda df: warehouse.replace(df, table))
    if wrote:
        return warehouse.read(table)
    return result.limit(0)


CONTINENT_CASE_COVERAGE_SQL = """
SELECT location, COUNT(total_cases) AS total_cases, COUNT(total_deaths) AS total_deaths
FROM case_reports WHERE continent = 'Asia' GROUP BY location
"""


# ---------------------------------------------------------------- files

def convert_to_partitioned_parquet(reports: DataFrame, path: str) -> DataFrame:
    """Write the reports as Parquet with one folder per report date; read them back.

    Folders are named by ``report_date``, a copy of ``date``.  The dates themselves
    stay in the files, where empty text and NULL differ.
    """
    files.write_partitioned(reports.select(*CASE_COLUMNS, F.col("date").alias("report_date")), path, ["report_date"])
    return files.read_partitioned(reports.sparkSession, path, DATED_SCHEMA).select(*CASE_COLUMNS)


CASE_REPORTS_TO_PARQUET_SQL = f"SELECT {', '.join(CASE_COLUMNS)} FROM case_reports"


def read_month(spark: SparkSession, path: str, year: str, month: str) -> DataFrame:
    """Rows of one month from the date-partitioned dataset.

    The filter is on the partition column only, so Spark lists and reads
    just the folders of that month (``PartitionFilters`` in the plan).
    """
    prefix = f"{year}-{month}-"
    return (files.read_partitioned(spark, path, DATED_SCHEMA)
            .where(F.col("report_date").startswith(prefix))
            .select(*CASE_COLUMNS))


CASE_REPORTS_ONE_MONTH_SQL = f"""
SELECT {', '.join(CASE_COLUMNS)} FROM case_reports WHERE starts_with(date, '2021-03-')
"""


# ---------------------------------------------------------------- totals

_TRIM = r"'^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$'"


def _sql_count(col: str, signed: bool) -> str:
    pattern = r"'^[+-]?[0-9]+(\.0)?$'" if signed else r"'^[0-9]+(\.0)?$'"
    t = f"regexp_replace({col}, {_TRIM}, '', 'g')"
    return (f"CASE WHEN regexp_matches({t}, {pattern}) "
            f"THEN TRY_CAST(regexp_replace({t}, '\\.0$', '') AS BIGINT) END")


_SQL_DATE = "CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(date AS DATE) END"


def latest_totals(reports: DataFrame) -> DataFrame:
    """Latest clean case and death totals per location with their dates.

    ``max(struct(date, value))`` picks the latest date and, among repeated
    reports of that date, the largest value -- one hash-free aggregate per
    location with map-side partial results.
    """
    d = text.iso_date("date")
    cases = text.count_text("total_cases")
    deaths = text.count_text("total_deaths")
    latest_c = F.max(F.when(d.isNotNull() & cases.isNotNull(), F.struct(d.alias("d"), cases.alias("v"))))
    latest_d = F.max(F.when(d.isNotNull() & deaths.isNotNull(), F.struct(d.alias("d"), deaths.alias("v"))))
    return (reports.groupBy("location")
            .agg(latest_c.alias("c"), latest_d.alias("k"))
            .select("location",
                    F.col("c.v").alias("latest_cases"), F.col("c.d").alias("cases_date"),
                    F.col("k.v").alias("latest_deaths"), F.col("k.d").alias("deaths_date")))


LATEST_CASE_TOTALS_SQL = f"""
WITH r AS (SELECT location, {_SQL_DATE} AS d, {_sql_count('total_cases', False)} AS c,
                  {_sql_count('total_deaths', False)} AS k FROM case_reports),
     lc AS (SELECT location, arg_max(c, (d, c)) AS latest_cases, max(d) AS cases_date
            FROM r WHERE d IS NOT NULL AND c IS NOT NULL GROUP BY location),
     lk AS (SELECT location, arg_max(k, (d, k)) AS latest_deaths, max(d) AS deaths_date
            FROM r WHERE d IS NOT NULL AND k IS NOT NULL GROUP BY location),
     locs AS (SELECT DISTINCT location FROM case_reports)
SELECT locs.location, latest_cases, cases_date, latest_deaths, deaths_date
FROM locs LEFT JOIN lc ON locs.location IS NOT DISTINCT FROM lc.location
          LEFT JOIN lk ON locs.location IS NOT DISTINCT FROM lk.location
"""


def continent_daily_new_cases(reports: DataFrame) -> DataFrame:
    """Daily new cases per continent over distinct reports, with contributing locations."""
    d = text.iso_date("date")
    n = text.count_text("new_cases", signed=True)
    return (reports.where(F.col("continent").isNotNull())
            .select(*CASE_COLUMNS).distinct()
            .select("continent", "location", d.alias("date"), n.alias("n"))
            .where(F.col("date").isNotNull() & F.col("n").isNotNull())
            .groupBy("continent", "date")
            .agg(F.sum("n").alias("new_cases"), F.countDistinct("location").alias("locations")))


CONTINENT_DAILY_NEW_CASES_SQL = f"""
SELECT continent, d AS date, SUM(n)::BIGINT AS new_cases, COUNT(DISTINCT location) AS locations
FROM (SELECT continent, location, {_SQL_DATE} AS d, {_sql_count('new_cases', True)} AS n
      FROM (SELECT DISTINCT * FROM case_reports WHERE continent IS NOT NULL))
WHERE d IS NOT NULL AND n IS NOT NULL GROUP BY continent, d
"""


def max_new_cases(reports: DataFrame) -> DataFrame:
    """Largest clean daily new-case figure per location."""
    return (reports.groupBy("location")
            .agg(F.max(text.count_text("new_cases", signed=True)).alias("max_new_cases")))


LOCATION_MAX_NEW_CASES_SQL = f"""
SELECT location, MAX({_sql_count('new_cases', True)}) AS max_new_cases FROM case_reports GROUP BY location
"""


def first_case_date(reports: DataFrame) -> DataFrame:
    """Earliest valid report date with a non-NULL case total, per location."""
    d = text.iso_date("date")
    return (reports.where(F.col("total_cases").isNotNull())
            .select("location", d.alias("d"))
            .where(F.col("d").isNotNull())
            .groupBy("location").agg(F.min("d").alias("first_date")))


LOCATION_FIRST_CASE_DATE_SQL = f"""
SELECT location, MIN(d) AS first_date
FROM (SELECT location, {_SQL_DATE} AS d FROM case_reports WHERE total_cases IS NOT NULL)
WHERE d IS NOT NULL GROUP BY location
"""


def weekly_trend(reports: DataFrame) -> DataFrame:
    """Daily new cases of each location, smoothed over seven days and per million people.

    Days without a figure are left out of the means.  A location has one row for each
    day before the windows run.
    """
    population = text.count_text("population", signed=True)
    days = (reports.groupBy("location", text.iso_date("date").alias("date"))
            .agg(F.max(text.count_text("new_cases", signed=True)).alias("new_cases"),
                 F.max(F.when(population > 0, population)).alias("population")))
    place = Window.partitionBy("location")
    by_day = place.orderBy(F.unix_date("date"))
    return (days.withColumns({"people": F.max("population").over(place),
                              "avg_7d": F.avg("new_cases").over(by_day.rangeBetween(-6, 0)),
                              "previous_avg_7d": F.avg("new_cases").over(by_day.rangeBetween(-13, -7))})
            .where(F.col("date").isNotNull() & F.col("new_cases").isNotNull())
            .select("location", "date", "new_cases", "avg_7d", "previous_avg_7d",
                    (F.col("avg_7d") * 1_000_000 / F.col("people")).alias("per_million")))


CASE_WEEKLY_TREND_SQL = f"""
WITH r AS (SELECT location, {_SQL_DATE} AS d, {_sql_count('new_cases', True)} AS n, {_sql_count('population', True)} AS p FROM case_reports),
     f AS (SELECT location, d, MAX(n) AS n FROM r WHERE d IS NOT NULL AND n IS NOT NULL GROUP BY location, d),
     q AS (SELECT location, MAX(p) FILTER (WHERE p > 0) AS people FROM r GROUP BY location),
     a AS (SELECT *, AVG(n) OVER (PARTITION BY location ORDER BY d RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS avg_7d,
                  AVG(n) OVER (PARTITION BY location ORDER BY d RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING) AS previous_avg_7d
           FROM f)
SELECT a.location, d AS date, n AS new_cases, avg_7d, previous_avg_7d, avg_7d * 1000000 / people AS per_million
FROM a JOIN q ON a.location IS NOT DISTINCT FROM q.location
"""


def continent_curve(reports: DataFrame) -> DataFrame:
    """Total cases per continent for every calendar day, from locations that report on different days.

    A location keeps its last total until it reports again.  So each report adds its difference from
    the one before to the continent, and running sums over the days give the curve; no total
    is copied to the days between.  ``reported`` counts the locations that reported on the day itself.
    """
    totals = (reports.where("continent is not null and location is not null")
              .groupBy("continent", "location", text.iso_date("date").alias("date"))
              .agg(F.max(text.count_text("total_cases")).alias("total")).where("date is not null and total is not null"))
    before = F.lag("total").over(Window.partitionBy("continent", "location").orderBy("date"))
    changes = (totals.withColumn("before", before).groupBy("continent", "date")
               .agg(F.sum(F.col("total") - F.coalesce("before", F.lit(0))).alias("change"),
                    F.count_if(F.col("before").isNull()).alias("new"), F.count("*").alias("reported")))
    spans = changes.groupBy("continent").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    # One row per continent: all curves end on the latest day of any.
    latest = F.max("last").over(Window.partitionBy())
    days = spans.withColumn("last", latest).select("continent", F.explode(F.sequence("first", "last")).alias("date"))
    so_far = Window.partitionBy("continent").orderBy("date")
    return days.join(changes, ["continent", "date"], "left").select(
        "continent", "date", F.sum("change").over(so_far).alias("total_cases"), F.sum("new").over(so_far).alias("locations"),
        F.coalesce("reported", F.lit(0)).alias("reported"))


CONTINENT_CASE_CURVE_SQL = f"""
WITH t AS (SELECT continent, location, d, MAX(c) AS c
           FROM (SELECT continent, location, {_SQL_DATE} AS d, {_sql_count('total_cases', False)} AS c FROM case_reports)
           WHERE continent IS NOT NULL AND location IS NOT NULL AND d IS NOT NULL AND c IS NOT NULL GROUP BY ALL),
     days AS (SELECT continent, CAST(unnest(generate_series(MIN(d), (SELECT MAX(d) FROM t), INTERVAL 1 DAY)) AS DATE) AS date FROM t GROUP BY continent),
     places AS (SELECT DISTINCT continent, location FROM t),
     grid AS (SELECT continent, location, date FROM days JOIN places USING (continent))
SELECT g.continent, g.date, CAST(SUM(c) AS BIGINT) AS total_cases, COUNT(*) AS locations, COUNT(*) FILTER (WHERE d = g.date) AS reported
FROM grid g ASOF JOIN t ON g.continent = t.continent AND g.location = t.location AND g.date >= t.d
GROUP BY g.continent, g.date
"""


# ---------------------------------------------------------------- jobs

def run_case_coverage_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return publish_coverage(read_table(spark, folder, "case_reports"), scratch_warehouse(spark, "cases"))


def run_continent_case_coverage(spark: SparkSession, folder: str, continent: str = "Asia") -> DataFrame:
    return publish_continent_coverage(read_table(spark, folder, "case_reports"),
                                      scratch_warehouse(spark, "cases"), continent)


def run_case_reports_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    reports = read_table(spark, folder, "case_reports").select(*CASE_COLUMNS)
    path = fresh_path(spark, "case-reports-by-date")
    return convert_to_partitioned_parquet(reports, path)


def run_case_reports_one_month(spark: SparkSession, folder: str, year: str = "2021",
                               month: str = "03") -> DataFrame:
    path = fresh_path(spark, "case-reports-by-date")
    convert_to_partitioned_parquet(read_table(spark, folder, "case_reports"), path)
    return read_month(spark, path, year, month)


def run_latest_case_totals(spark: SparkSession, folder: str) -> DataFrame:
    return latest_totals(read_table(spark, folder, "case_reports"))


def run_continent_daily_new_cases(spark: SparkSession, folder: str) -> DataFrame:
    return continent_daily_new_cases(read_table(spark, folder, "case_reports"))


def run_location_max_new_cases(spark: SparkSession, folder: str) -> DataFrame:
    return max_new_cases(read_table(spark, folder, "case_reports"))


def run_location_first_case_date(spark: SparkSession, folder: str) -> DataFrame:
    return first_case_date(read_table(spark, folder, "case_reports"))


def run_case_weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_trend(read_table(spark, folder, "case_reports"))


def run_continent_case_curve(spark: SparkSession, folder: str) -> DataFrame:
    return continent_curve(read_table(spark, folder, "case_reports"))
