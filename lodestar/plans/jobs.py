"""The relational jobs with text output, and text ingestion of city files.

* selection: distinct names of cities above a population threshold;
* projection: one district per distinct city name;
* join: countries with English as an official language, from text inputs;
* aggregation: city rows per district.

Each writes ``key<TAB>value`` lines ordered by the key's UTF-8 bytes into an
output folder (a new one, or the given one, which a rerun replaces) and
returns the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions.scalars import empty_if_null, population_value
from lodestar.operators import relational as rel
from lodestar.plans.cities import ENGLISH_OFFICIAL, kept_districts
from lodestar.session import fresh_path
from lodestar.sources.delimited import scan_delimited
from lodestar.sources.text_sink import read_key_value, sink_key_value
from lodestar.tables import read_table

CITY_COLUMNS = ["city_id", "name", "country_code", "district", "population"]
COUNTRY_COLUMNS = ["code", "name", "continent", "region", "surface_area", "indep_year",
                   "population", "life_expectancy", "gnp", "local_name", "government_form",
                   "code2"]
LANGUAGE_COLUMNS = ["country_code", "language", "is_official", "percentage"]


def _output(spark: SparkSession, output: str | None, name: str) -> str:
    return output or fresh_path(spark, "outputs", name)


def large_city_names(spark: SparkSession, tables: str, output: str | None = None,
                     threshold: int = 300_000) -> DataFrame:
    """The selection job: ``name<TAB>`` lines for distinct names of large cities."""
    city = read_table(spark, tables, "city").select(
        "name", population_value("population").alias("v"))
    names = rel.select_distinct(city, F.col("v") > threshold, ["name"])
    path = _output(spark, output, "large_city_names")
    sink_key_value(names, path, "name")
    return names


LARGE_CITY_NAMES_SQL = r"""
SELECT DISTINCT name FROM city
WHERE CAST(NULLIF(regexp_extract(population, '^[ \t]*([0-9]{1,18})[ \t]*$', 1), '') AS BIGINT) > 300000
"""


def city_name_districts(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The projection job: ``name<TAB>district`` with the lowest city_id's district."""
    kept = kept_districts(read_table(spark, tables, "city"))
    path = _output(spark, output, "city_name_districts")
    sink_key_value(kept, path, "name", "district")
    return kept


CITY_NAME_DISTRICTS_SQL = """
SELECT name, first(coalesce(district, '') ORDER BY city_id) AS district FROM city GROUP BY name
"""


def cities_per_district(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The aggregation job: ``district<TAB>n`` lines, a NULL district as empty."""
    city = read_table(spark, tables, "city").select(empty_if_null("district").alias("district"))
    counts = rel.count_by_key(city, "district", "n")
    path = _output(spark, output, "cities_per_district")
    sink_key_value(counts, path, "district", "n")
    return counts


CITIES_PER_DISTRICT_SQL = """
SELECT coalesce(district, '') AS district, count(*) AS n FROM city GROUP BY 1
"""


def key_value_text_export(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """City rows per country code written as key-ordered text, then read back."""
    counts = rel.count_by_key(read_table(spark, tables, "city"), "country_code", "n")
    path = _output(spark, output, "key_value_text_export")
    sink_key_value(counts, path, "country_code", "n")
    return read_key_value(spark, path).select("line")


KEY_VALUE_TEXT_EXPORT_SQL = """
SELECT country_code || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM city GROUP BY country_code
"""


def english_official_countries(spark: SparkSession, country_text: str, language_text: str,
                               output: str, sep: str = ",", escape: str | None = "\\") -> DataFrame:
    """The join job over delimited text inputs.

    Countries whose code has at least one language row equal to
    ``('English', 'T')``; the language side shrinks to distinct codes before
    the semi-join. Writes ``name<TAB>`` lines ordered by code and returns
    ``(code, name)``.
    """
    country = scan_delimited(spark, country_text, COUNTRY_COLUMNS[:2], sep, escape).select("code", "name")
    languages = scan_delimited(spark, language_text, LANGUAGE_COLUMNS, sep, escape)
    selected = rel.join_semi(country, languages.filter(
        (F.col("language") == ENGLISH_OFFICIAL["language"])
        & (F.col("is_official") == ENGLISH_OFFICIAL["is_official"])),
        {"code": "country_code"})
    sink_key_value(selected, output, "name", order_by="code")
    return selected


ENGLISH_OFFICIAL_COUNTRIES_SQL = """
SELECT code, name FROM country WHERE code IN (
  SELECT country_code FROM countrylanguage WHERE language = 'English' AND is_official = 'T')
"""


def city_jobs_from_text(spark: SparkSession, source: str, output: str) -> DataFrame:
    """The selection, projection and aggregation jobs over city text files.

    Lines hold ``city_id,name,country_code,district,population`` with escaped
    commas, backslashes and line breaks. Each job writes ``key<TAB>value``
    lines to its own folder under ``output``. Returns ``job, key, value``.
    """
    scanned = scan_delimited(spark, source, CITY_COLUMNS, ",", "\\", line_breaks=True)
    lines = fresh_path(spark, "staging", "city_fields")
    scanned.select(F.col("city_id").cast("bigint").alias("city_id"), "name", "district",
                   population_value("population").alias("population")).write.parquet(lines)
    city = spark.read.parquet(lines)
    results = {
        "selection": rel.select_distinct(city, F.col("population") > 300_000, ["name"])
        .select(F.col("name").alias("key"), F.lit("").alias("value")),
        "projection": kept_districts(city).select(F.col("name").alias("key"), F.col("district").alias("value")),
        "aggregation": rel.count_by_key(city, "district", "n")
        .select(F.col("district").alias("key"), F.col("n").cast("string").alias("value")),
    }
    for job, rows in results.items():
        sink_key_value(rows, f"{output}/{job}", "key", "value")
    tagged = [rows.select(F.lit(job).alias("job"), "key", "value") for job, rows in results.items()]
    return tagged[0].unionByName(tagged[1]).unionByName(tagged[2])


CITY_JOBS_FROM_TEXT_SQL = f"""
SELECT 'selection' AS job, name AS key, '' AS value FROM ({LARGE_CITY_NAMES_SQL})
UNION ALL SELECT 'projection', name, district FROM ({CITY_NAME_DISTRICTS_SQL})
UNION ALL SELECT 'aggregation', district, CAST(n AS VARCHAR) FROM ({CITIES_PER_DISTRICT_SQL})
"""


# --------------------------------------------------------------------------- text ingestion

CITY_SCHEMA = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("population", T.LongType()),
])


def parse_city_lines(spark: SparkSession, path: str, encoding: str | None = None) -> DataFrame:
    """City text lines with their parsed fields and a rejection reason (or NULL)."""
    scanned = scan_delimited(spark, path, CITY_COLUMNS, ",", "\\", encoding)
    population = population_value("population")
    city_id = F.when(F.col("city_id").rlike(r"^[0-9]{1,18}\z"), F.col("city_id").cast("bigint"))
    reason = (F.when(~F.col("syntax_ok"), F.lit("bad_escape"))
              .when(F.col("n_fields") != 5, F.lit("wrong_field_count"))
              .when(city_id.isNull(), F.lit("bad_city_id"))
              .when(population.isNull(), F.lit("bad_population")))
    return scanned.select("line", city_id.alias("city_id"), "name", "country_code", "district",
                          population.alias("population"), reason.alias("reason"))


def ingest_city_text(spark: SparkSession, source: str, table: str, quarantine: str,
                     encoding: str | None = None) -> DataFrame:
    """Validate city text lines, quarantine bad ones and write the clean table.

    Clean rows go to ``table`` as Parquet, rejected lines with their reason to
    ``quarantine``; both are replaced on a rerun. Returns the clean table.
    Parsing runs once: the parsed lines are staged under the shared folder
    and both outputs are cut from that copy.
    """
    parsed = parse_city_lines(spark, source, encoding)
    staged = fresh_path(spark, "staging", "city_lines")
    parsed.write.mode("overwrite").parquet(staged)
    parsed = spark.read.parquet(staged)
    (parsed.filter(F.col("reason").isNotNull()).select("line", "reason")
     .write.mode("overwrite").parquet(quarantine))
    (parsed.filter(F.col("reason").isNull()).select(*CITY_COLUMNS)
     .write.mode("overwrite").parquet(table))
    return spark.read.schema(CITY_SCHEMA).parquet(table)


def decode_city_text(spark: SparkSession, source: str, encoding: str) -> DataFrame:
    """City lines in a single-byte legacy encoding, decoded by that encoding."""
    scanned = scan_delimited(spark, source, CITY_COLUMNS, ",", "\\", encoding)
    return scanned.select(F.col("city_id").cast("bigint").alias("city_id"), "name",
                          empty_if_null("district").alias("district"))
