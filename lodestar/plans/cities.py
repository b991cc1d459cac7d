"""Jobs over the world-cities tables: ``city``, ``country`` and ``countrylanguage``.

Every job takes the session and the folder holding the tables and returns a
lazy DataFrame. Text keys are compared byte for byte throughout (Spark's
default string order and equality), and a raw population counts only when it
is 1 to 18 ASCII digits once surrounding spaces and tabs are removed.

Constants ending in ``_SQL`` state the same results in plain SQL over views
named after the tables; the tests compare the jobs with them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.scalars import empty_if_null, population_problem, population_value
from lodestar.functions.text import name_normal_form
from lodestar.operators import relational as rel
from lodestar.operators import sketches
from lodestar.sources.multi_input import scan_multi_input
from lodestar.tables import read_table

ENGLISH_OFFICIAL = {"language": "English", "is_official": "T"}

# The population test in SQL, for the SQL versions of the jobs below.
_POP = r"CAST(NULLIF(regexp_extract(population, '^[ \t]*([0-9]{1,18})[ \t]*$', 1), '') AS BIGINT)"


def _city(spark, tables):
    return read_table(spark, tables, "city")


def _country(spark, tables):
    return read_table(spark, tables, "country")


def _languages(spark, tables):
    return read_table(spark, tables, "countrylanguage")


def _qualifying_languages(spark, tables) -> DataFrame:
    return rel.filter_equals(_languages(spark, tables), ENGLISH_OFFICIAL)


# --------------------------------------------------------------------------- selection and projection


def large_cities(spark: SparkSession, tables: str, threshold: int = 300_000) -> DataFrame:
    """City rows whose valid population is strictly above ``threshold``."""
    city = _city(spark, tables).select("city_id", "name", population_value("population").alias("population"))
    return rel.filter_threshold(city, "population", threshold)


LARGE_CITIES_SQL = f"""
SELECT city_id, name, population FROM (
  SELECT city_id, name, {_POP} AS population FROM city)
WHERE population > 300000
"""


def official_language_rows(spark: SparkSession, tables: str,
                           conditions: dict | None = None) -> DataFrame:
    """``countrylanguage`` rows equal to every given value (English and official)."""
    rows = rel.filter_equals(_languages(spark, tables), conditions or ENGLISH_OFFICIAL)
    return rows.select("country_code", "language", "percentage")


OFFICIAL_LANGUAGE_ROWS_SQL = """
SELECT country_code, language, percentage FROM countrylanguage
WHERE language = 'English' AND is_official = 'T'
"""


def city_name_district_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Every city row's name and district, duplicates and NULLs kept."""
    return rel.project_columns(_city(spark, tables), ["name", "district"])


CITY_NAME_DISTRICT_PAIRS_SQL = "SELECT name, district FROM city"


def city_population_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """City rows whose population field is not a valid integer, with a reason."""
    city = _city(spark, tables)
    return (city.select("city_id", "population", population_problem("population").alias("reason"))
            .filter(F.col("reason").isNotNull()))


CITY_POPULATION_REJECTS_SQL = f"""
SELECT city_id, population,
       CASE WHEN population IS NULL OR regexp_replace(population, '^[ \t]+|[ \t]+$', '', 'g') = ''
            THEN 'missing' ELSE 'malformed' END AS reason
FROM city WHERE {_POP} IS NULL
"""


def city_names_sorted(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct names numbered from 0 in UTF-8 byte order."""
    names = _city(spark, tables).select("name").distinct()
    return rel.sort_by_key(names, ["name"], position="position")


CITY_NAMES_SORTED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY name) - 1 AS BIGINT) AS position, name
FROM (SELECT DISTINCT name FROM city)
"""


# --------------------------------------------------------------------------- joins


def country_language_join(spark: SparkSession, tables: str) -> DataFrame:
    """Countries joined with their language rows on the exact country code."""
    country = _country(spark, tables).select("code", F.col("name").alias("country_name"))
    languages = _languages(spark, tables)
    joined = rel.join_natural(country, languages.withColumnRenamed("country_code", "code"), on="code")
    return joined.select("code", "country_name", "language", "is_official", "percentage")


COUNTRY_LANGUAGE_JOIN_SQL = """
SELECT c.code, c.name AS country_name, l.language, l.is_official, l.percentage
FROM country c JOIN countrylanguage l ON c.code = l.country_code
"""


def countries_single_official_match(spark: SparkSession, tables: str) -> DataFrame:
    """Countries with exactly one English-official row (repeats counted)."""
    country = _country(spark, tables).select("code", "name")
    return rel.join_exactly_one(country, _qualifying_languages(spark, tables), {"code": "country_code"})


COUNTRIES_SINGLE_OFFICIAL_MATCH_SQL = """
SELECT code, name FROM country
WHERE (SELECT count(*) FROM countrylanguage l
       WHERE l.country_code = country.code AND l.language = 'English' AND l.is_official = 'T') = 1
"""


def official_match_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Every country with its number of English-official rows."""
    country = _country(spark, tables).select("code")
    return rel.match_counts(country, _qualifying_languages(spark, tables), {"code": "country_code"})


OFFICIAL_MATCH_COUNTS_SQL = """
SELECT code, (SELECT count(*) FROM countrylanguage l
              WHERE l.country_code = country.code AND l.language = 'English'
                AND l.is_official = 'T') AS n_matches
FROM country
"""


def language_country_multi_input(spark: SparkSession, tables: str) -> DataFrame:
    """Both inputs of the join job as one ``(source, key, value)`` table."""
    country = _country(spark, tables)
    languages = _languages(spark, tables)
    return scan_multi_input([
        ("country", country, F.col("code"), F.col("name")),
        ("countrylanguage", languages, F.col("country_code"), F.col("language")),
    ])


LANGUAGE_COUNTRY_MULTI_INPUT_SQL = """
SELECT 'country' AS source, code AS key, name AS value FROM country
UNION ALL
SELECT 'countrylanguage', country_code, language FROM countrylanguage
"""


def orphan_city_country_codes(spark: SparkSession, tables: str) -> DataFrame:
    """City country codes that match no country code, with their row counts.

    Counting happens before the anti-join, so only one row per code meets the
    country table.
    """
    counts = rel.count_by_key(_city(spark, tables), "country_code", "n_cities")
    codes = _country(spark, tables).select(F.col("code").alias("country_code"))
    return counts.join(codes, "country_code", "left_anti")


ORPHAN_CITY_COUNTRY_CODES_SQL = """
SELECT country_code, count(*) AS n_cities FROM city
WHERE NOT EXISTS (SELECT 1 FROM country WHERE country.code = city.country_code)
GROUP BY country_code
"""


def cities_in_english_official_countries(spark: SparkSession, tables: str) -> DataFrame:
    """City and large-city counts for each country with English as official.

    Cities are first reduced to the selected codes (a semi-join against a
    table no larger than ``country``), then counted per code.
    """
    selected = rel.join_semi(_country(spark, tables).select("code"),
                             _qualifying_languages(spark, tables), {"code": "country_code"})
    city = _city(spark, tables).select("country_code", population_value("population").alias("v"))
    city = city.join(selected.withColumnRenamed("code", "country_code"), "country_code", "left_semi")
    counts = city.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n_cities"),
        F.count_if(F.col("v") > 300_000).alias("n_large"))
    out = selected.join(counts, selected["code"] == counts["country_code"], "left")
    return out.select("code", F.coalesce("n_cities", F.lit(0)).alias("n_cities"),
                      F.coalesce("n_large", F.lit(0)).alias("n_large"))


CITIES_IN_ENGLISH_OFFICIAL_COUNTRIES_SQL = f"""
WITH sel AS (
  SELECT code FROM country WHERE code IN (
    SELECT country_code FROM countrylanguage WHERE language = 'English' AND is_official = 'T'))
SELECT sel.code,
       count(c.country_code) AS n_cities,
       count(*) FILTER (WHERE c.v > 300000) AS n_large
FROM sel LEFT JOIN (SELECT country_code, {_POP} AS v FROM city) c ON c.country_code = sel.code
GROUP BY sel.code
"""


def language_speaker_estimates(spark: SparkSession, tables: str) -> DataFrame:
    """Per language: countries, official countries and estimated speakers."""
    languages = _languages(spark, tables).distinct()
    country = _country(spark, tables).select(F.col("code").alias("country_code"), "population")
    joined = languages.join(country, "country_code")
    speakers = F.col("population") * F.col("percentage") / 100.0
    return joined.groupBy("language").agg(
        F.count(F.lit(1)).alias("n_countries"),
        F.count_if(F.col("is_official") == "T").alias("n_official"),
        F.coalesce(F.sum(speakers), F.lit(0.0)).alias("speakers"))


LANGUAGE_SPEAKER_ESTIMATES_SQL = """
SELECT l.language, count(DISTINCT l.country_code) AS n_countries,
       count(*) FILTER (WHERE l.is_official = 'T') AS n_official,
       coalesce(sum(c.population * l.percentage / 100.0), 0.0) AS speakers
FROM (SELECT DISTINCT * FROM countrylanguage) l JOIN country c ON c.code = l.country_code
GROUP BY l.language
"""


# --------------------------------------------------------------------------- grouped counts


def cities_per_country(spark: SparkSession, tables: str) -> DataFrame:
    """City rows per exact country code; one code holds a large share of rows."""
    return rel.count_by_key(_city(spark, tables), "country_code", "n")


CITIES_PER_COUNTRY_SQL = "SELECT country_code, count(*) AS n FROM city GROUP BY country_code"


def district_population_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per (country code, district): cities, valid populations and their total."""
    city = _city(spark, tables).select("country_code", empty_if_null("district").alias("district"),
                                       population_value("population").alias("v"))
    return city.groupBy("country_code", "district").agg(
        F.count(F.lit(1)).alias("n_cities"),
        F.count("v").alias("n_valid"),
        F.coalesce(F.sum("v"), F.lit(0)).alias("total_population"))


DISTRICT_POPULATION_TOTALS_SQL = f"""
SELECT country_code, coalesce(district, '') AS district, count(*) AS n_cities,
       count(v) AS n_valid, coalesce(sum(v), 0) AS total_population
FROM (SELECT *, {_POP} AS v FROM city) GROUP BY 1, 2
"""


def country_city_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per country: cities, valid population total, invalid count, largest city.

    The largest city is the maximum of ``(population, -city_id, name)``, a
    partial aggregate, so no group is ever sorted or collected.
    """
    v = population_value("population")
    city = _city(spark, tables).select("country_code", "city_id", "name", v.alias("v"))
    best = F.max(F.when(F.col("v").isNotNull(),
                        F.struct(F.col("v"), (-F.col("city_id")).alias("neg_id"), F.col("name"))))
    per_code = city.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n_cities"),
        F.sum("v").alias("total_population"),
        F.count_if(F.col("v").isNull()).alias("n_invalid"),
        best.alias("best"))
    country = _country(spark, tables).select("code", "name")
    out = country.join(per_code, country["code"] == per_code["country_code"], "left")
    return out.select(
        "code", country["name"],
        F.coalesce("n_cities", F.lit(0)).alias("n_cities"),
        F.coalesce("total_population", F.lit(0)).alias("total_population"),
        F.coalesce("n_invalid", F.lit(0)).alias("n_invalid"),
        F.col("best.name").alias("largest_city"))


COUNTRY_CITY_SUMMARY_SQL = f"""
WITH c AS (SELECT country_code, city_id, name, {_POP} AS v FROM city),
agg AS (
  SELECT country_code, count(*) AS n_cities, coalesce(sum(v), 0) AS total_population,
         count(*) FILTER (WHERE v IS NULL) AS n_invalid,
         first(name ORDER BY v DESC, city_id ASC) FILTER (WHERE v IS NOT NULL) AS largest_city
  FROM c GROUP BY country_code)
SELECT country.code, country.name, coalesce(n_cities, 0) AS n_cities,
       coalesce(total_population, 0) AS total_population, coalesce(n_invalid, 0) AS n_invalid,
       largest_city
FROM country LEFT JOIN agg ON agg.country_code = country.code
"""


def top_districts_per_country(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """The ``k`` districts with most city rows in each country code.

    Rows are counted per (code, district) first, so the ranking window only
    sees one row per district.
    """
    city = _city(spark, tables).select("country_code", empty_if_null("district").alias("district"))
    counts = rel.count_by_key(city, ["country_code", "district"], "n")
    w = Window.partitionBy("country_code").orderBy(F.desc("n"), F.asc("district"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("country_code", "rank", "district", "n")


TOP_DISTRICTS_PER_COUNTRY_SQL = """
SELECT country_code, CAST(rank AS INTEGER) AS rank, district, n FROM (
  SELECT country_code, district, n,
         row_number() OVER (PARTITION BY country_code ORDER BY n DESC, district ASC) AS rank
  FROM (SELECT country_code, coalesce(district, '') AS district, count(*) AS n
        FROM city GROUP BY 1, 2))
WHERE rank <= 3
"""


def namesake_city_names(spark: SparkSession, tables: str) -> DataFrame:
    """Names that occur in at least two distinct districts."""
    city = _city(spark, tables).select("name", empty_if_null("district").alias("district"))
    out = city.groupBy("name").agg(F.count_distinct("district").alias("n_districts"),
                                   F.count(F.lit(1)).alias("n_cities"))
    return out.filter(F.col("n_districts") >= 2)


NAMESAKE_CITY_NAMES_SQL = """
SELECT name, count(DISTINCT coalesce(district, '')) AS n_districts, count(*) AS n_cities
FROM city GROUP BY name HAVING count(DISTINCT coalesce(district, '')) >= 2
"""


def kept_districts(city: DataFrame) -> DataFrame:
    """The projection job's choice: each name keeps its lowest city_id's district."""
    rows = city.select("name", empty_if_null("district").alias("district"), "city_id")
    return rel.project_one_per_key(rows, "name", "district", "city_id")


def projection_lost_districts(spark: SparkSession, tables: str) -> DataFrame:
    """Districts that no name keeps under the one-district-per-name projection."""
    city = _city(spark, tables)
    kept = kept_districts(city).select("district").distinct()
    counts = rel.count_by_key(city.select(empty_if_null("district").alias("district")),
                              "district", "n_cities")
    return counts.join(kept, "district", "left_anti")


PROJECTION_LOST_DISTRICTS_SQL = """
WITH c AS (SELECT name, coalesce(district, '') AS district, city_id FROM city),
kept AS (SELECT DISTINCT first(district ORDER BY city_id) AS district FROM c GROUP BY name)
SELECT district, count(*) AS n_cities FROM c
WHERE district NOT IN (SELECT district FROM kept)
GROUP BY district
"""


def duplicate_city_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Rows repeating an earlier city under a new id, with the id to keep.

    Groups are found by a partial aggregate (count and smallest id per
    content), and only groups of two or more are joined back, NULL-safe, to
    the rows. A very large group is split across tasks by adaptive skew-join
    handling rather than collected.
    """
    keys = ["name", "country_code", "district", "population"]
    city = _city(spark, tables).select("city_id", *keys)
    groups = (city.groupBy(*keys).agg(F.min("city_id").alias("kept_city_id"),
                                      F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_n") >= 2)
              .select(*[F.col(k).alias(f"_g_{k}") for k in keys], "kept_city_id"))
    cond = reduce(lambda a, b: a & b, [city[k].eqNullSafe(groups[f"_g_{k}"]) for k in keys])
    joined = city.join(groups, cond, "inner")
    return joined.filter(F.col("city_id") != F.col("kept_city_id")).select("city_id", "kept_city_id")


DUPLICATE_CITY_ROWS_SQL = """
SELECT city_id, kept_city_id FROM (
  SELECT city_id, min(city_id) OVER (PARTITION BY name, country_code, district, population) AS kept_city_id
  FROM city)
WHERE city_id <> kept_city_id
"""


def city_population_by_continent(spark: SparkSession, tables: str) -> DataFrame:
    """Per continent: countries with cities, city rows, valid populations and their total.

    Cities are first reduced to one row per country code (a partial
    aggregate, so the heaviest code is combined on every task), and only
    those per-code rows meet the country table.
    """
    v = population_value("population")
    per_code = _city(spark, tables).groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n_cities"), F.count(v).alias("n_valid"),
        F.coalesce(F.sum(v), F.lit(0)).alias("total"))
    country = _country(spark, tables).select(F.col("code").alias("country_code"), "continent")
    joined = per_code.join(country, "country_code")
    return joined.groupBy("continent").agg(
        F.count(F.lit(1)).alias("n_countries"), F.sum("n_cities").alias("n_cities"),
        F.sum("n_valid").alias("n_valid"), F.sum("total").alias("total_population"))


CITY_POPULATION_BY_CONTINENT_SQL = f"""
WITH c AS (SELECT country_code, count(*) AS n_cities, count({_POP}) AS n_valid,
                  coalesce(sum({_POP}), 0) AS total
           FROM city GROUP BY country_code)
SELECT co.continent, count(*) AS n_countries, sum(c.n_cities)::BIGINT AS n_cities,
       sum(c.n_valid)::BIGINT AS n_valid, sum(c.total)::BIGINT AS total_population
FROM c JOIN country co ON co.code = c.country_code GROUP BY co.continent
"""


# --------------------------------------------------------------------------- normal forms and estimates


def city_name_variant_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Stored names that fall together under NFC, white-space and case folding.

    Rows are first reduced to distinct names with their counts, so the Python
    normalisation runs once per distinct name, batched through Arrow.
    """
    names = rel.count_by_key(_city(spark, tables), "name", "_rows")
    normed = names.withColumn("normalized", name_normal_form("name"))
    groups = normed.groupBy("normalized").agg(F.count(F.lit(1)).alias("n_variants"),
                                              F.sum("_rows").alias("n_cities"))
    return groups.filter(F.col("n_variants") >= 2)


def approx_distinct_names_per_country(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog estimate of distinct names per exact country code."""
    return sketches.approx_distinct_by(_city(spark, tables), ["country_code"], "name",
                                       rsd=0.01, name="approx_names")


def approx_population_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated median and 90th percentile of valid populations per continent."""
    city = (_city(spark, tables).select("country_code", population_value("population").alias("v"))
            .filter(F.col("v").isNotNull()))
    country = _country(spark, tables).select(F.col("code").alias("country_code"), "continent")
    joined = city.join(country, "country_code")
    return sketches.approx_quantiles_by(joined, ["continent"], "v", [0.5, 0.9], ["p50", "p90"])


def approx_heavy_districts(spark: SparkSession, tables: str, support: float = 0.005) -> DataFrame:
    """Districts holding at least ``support`` of all city rows."""
    districts = _city(spark, tables).select(empty_if_null("district").alias("district"))
    return sketches.heavy_hitters(districts, "district", support)
