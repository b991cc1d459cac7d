"""Long and odd text fields, reopened tables, unmatched stream batches and resending."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from lodestar.plans import jobs, transfers
from lodestar.sources.text_sink import read_key_value, sink_key_value
from tests.test_transfers import tables

FILES = "file_id long, path string, content binary, modified_at timestamp_ntz"
BLOCKS = "request_id long, block_no int, block binary, sent_at timestamp_ntz, received_at timestamp_ntz"
T0 = dt.datetime(2026, 3, 1, 10, 30)


def test_values_with_carriage_returns_are_read_back(spark, scratch):
    rows = spark.createDataFrame([("k", "a\rb"), ("l", "c\u0085d")], "k string, v string")
    sink_key_value(rows, scratch + "/out", "k", "v")
    assert {tuple(r) for r in read_key_value(spark, scratch + "/out").select("key", "value").collect()} == {
        ("k", "a\rb"), ("l", "c\u0085d")}


def test_text_jobs_on_hand_written_lines(spark, scratch):
    lines = ["3,Aba,XX,North,400000", "1,Aba,XX,South\\, Old,12", "2,,YY,,300001", "4,Cid,YY,North,n/a"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(scratch + "/text")
    got = {tuple(r) for r in jobs.city_jobs_from_text(spark, scratch + "/text", scratch + "/out").collect()}
    assert got == {("selection", "Aba", ""), ("selection", "", ""),
                   ("projection", "Aba", "South, Old"), ("projection", "", ""), ("projection", "Cid", "North"),
                   ("aggregation", "North", "2"), ("aggregation", "South, Old", "1"), ("aggregation", "", "1")}
    assert [r["value"] for r in spark.read.text(scratch + "/out/aggregation").collect()] == [
        "\t1", "North\t2", "South, Old\t1"]


def test_resent_blocks_complete_the_file(spark, tables, scratch):
    got = transfers.resend_plan(spark, tables, scratch + "/plan", scratch + "/unsendable")
    key = F.unhex(F.lit("000102030405060708090a0b0c0d0e0f"))
    full = got.filter("request_id = 10 and block_no in (0, 2, 4)")
    assert full.count() == got.filter("request_id = 10").count() == 3
    again = F.substring(F.aes_encrypt(F.unhex(F.lit(bytes(range(32, 48)).hex())), key, F.lit("ECB")), 1, 16)
    assert got.filter("request_id = 10 and block_no = 2").select("cipher_hex", F.lower(F.hex(again))).distinct().collect()[
        0][0] == spark.range(1).select(F.lower(F.hex(again))).first()[0]
    assert {r["request_id"] for r in spark.read.parquet(scratch + "/unsendable").collect()} == {14, 15, 18}
    missing = {r["request_id"]: r["missing_blocks"]
               for r in transfers.transfer_completeness_report(spark, tables).collect()}
    assert all(missing[r["request_id"]] == r["count"] for r in got.groupBy("request_id").count().collect())


def test_missing_ranges_need_few_exchanges_and_resolution_no_content(spark, tables):
    plan = transfers.missing_block_ranges(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 6
    plan = transfers.request_resolution(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan
