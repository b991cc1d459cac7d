"""Estimates against exact answers, and the Unicode normal-form jobs on made-up rows."""

from __future__ import annotations

import datetime as dt
import os

from lodestar.plans import cities, transfers


def test_distinct_name_estimates_within_bounds(spark, small_tables, duck):
    got = {r["country_code"]: r["approx_names"]
           for r in cities.approx_distinct_names_per_country(spark, small_tables).collect()}
    exact = dict(duck.execute(
        "SELECT country_code, count(DISTINCT name) FROM city GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for code, n in exact.items():
        assert abs(got[code] - n) <= (2 if n < 40 else 0.05 * n), (code, got[code], n)


def test_quantile_estimates_are_input_values_near_the_rank(spark, small_tables, duck):
    rows = cities.approx_population_quantiles(spark, small_tables).collect()
    values = {}
    for continent, v in duck.execute(
            r"""SELECT co.continent,
                       CAST(NULLIF(regexp_extract(c.population, '^[ \t]*([0-9]{1,18})[ \t]*$', 1), '') AS BIGINT)
                FROM city c JOIN country co ON co.code = c.country_code""").fetchall():
        if v is not None:
            values.setdefault(continent, []).append(v)
    assert {r["continent"] for r in rows} == set(values)
    for r in rows:
        sorted_vals = sorted(values[r["continent"]])
        n = len(sorted_vals)
        assert r["n"] == n
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert est in sorted_vals
            lo = sorted_vals.index(est)
            hi = n - 1 - sorted_vals[::-1].index(est)
            target = q * n
            assert min(abs(lo - target), abs(hi + 1 - target)) <= 0.01 * n + 1


def test_heavy_districts_respect_the_thresholds(spark, small_tables, duck):
    got = {r["district"]: r["approx_n"] for r in cities.approx_heavy_districts(spark, small_tables).collect()}
    total = duck.execute("SELECT count(*) FROM city").fetchone()[0]
    exact = dict(duck.execute("SELECT coalesce(district, ''), count(*) FROM city GROUP BY 1").fetchall())
    for d, c in exact.items():
        if c >= 0.005 * total:
            assert d in got and abs(got[d] - c) <= 0.01 * c
        if c < 0.004 * total:
            assert d not in got


def _city_folder(spark, folder, names):
    rows = [(i, n, "XX", "D", "1") for i, n in enumerate(names)]
    spark.createDataFrame(rows, "city_id long, name string, country_code string, district string, population string") \
        .write.parquet(os.path.join(folder, "city.parquet"))


def test_name_variants_fall_together(spark, scratch):
    # Made-up names: NFC and NFD forms, case, a trailing space, a sharp s and
    # a name with no variant.
    names = ["Zürich", "Zürich", "ZÜRICH ", "Straße", "STRASSE", "Solo", "  new   york", "New York"]
    _city_folder(spark, scratch, names)
    got = {r["normalized"]: (r["n_variants"], r["n_cities"])
           for r in cities.city_name_variant_groups(spark, scratch).collect()}
    assert got == {"zürich": (3, 3), "strasse": (2, 2), "new york": (2, 2)}


def test_near_miss_paths(spark, scratch):
    t = dt.datetime(2026, 3, 1)
    files = [(1, "share/Docs/Report.TXT", b"x", t), (2, "share/other.bin", b"y", t)]
    spark.createDataFrame(files, "file_id long, path string, content binary, modified_at timestamp_ntz") \
        .write.parquet(os.path.join(scratch, "payload_file.parquet"))
    # Made-up requests: an exact match, a case variant, a padded variant, an unknown path and no path.
    requests = [(10, 1, "share/Docs/Report.TXT", t), (11, 1, "SHARE/docs/report.txt", t),
                (12, 1, " share/Docs/Report.TXT ", t), (13, 1, "share/missing", t), (14, 1, None, t)]
    spark.createDataFrame(requests, "request_id long, session_id long, path string, requested_at timestamp_ntz") \
        .write.parquet(os.path.join(scratch, "transfer_request.parquet"))
    got = sorted(tuple(r) for r in transfers.near_miss_request_paths(spark, scratch).collect())
    assert got == [(11, "SHARE/docs/report.txt", "share/Docs/Report.TXT"),
                   (12, " share/Docs/Report.TXT ", "share/Docs/Report.TXT")]
