"""Request resolution and block checks on small made-up transfer logs."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest

from lodestar.plans import transfers

T0 = dt.datetime(2026, 3, 1, 12, 0)
CONTENT_V1 = bytes(range(80))            # 5 blocks
CONTENT_V2 = b"second version " * 3     # 45 bytes, 3 blocks


@pytest.fixture()
def tables(spark, scratch):
    # Made-up sessions, files, requests and received blocks for the tests.
    files = [(1, "a/file", CONTENT_V1, T0 - dt.timedelta(days=2)),
             (2, "a/file", CONTENT_V2, T0 + dt.timedelta(days=1)),
             (3, "b/empty", b"", T0 - dt.timedelta(days=1))]
    sessions = [(100, "host-a", "000102030405060708090a0b0c0d0e0f", T0, None),
                (101, "host-b", "00010203", T0, None),
                (102, "host-c", None, T0, None)]
    requests = [(10, 100, "a/file", T0), (11, 100, "a/file", T0 + dt.timedelta(days=2)),
                (12, 100, "A/FILE", T0), (13, 100, "b/empty", T0), (14, 101, "a/file", T0),
                (15, 999, "a/file", T0), (16, 100, None, T0),
                (17, 100, "a/file", T0 - dt.timedelta(days=3)), (18, 102, "a/file", T0)]

    def block(c, i):
        return c[16 * i:16 * i + 16]

    blocks = [(10, 1, block(CONTENT_V1, 1)), (10, 3, block(CONTENT_V1, 3)), (10, 3, block(CONTENT_V1, 3)),
              (10, 7, b"beyond the end!!"),
              (11, 0, block(CONTENT_V2, 0)), (11, 1, block(CONTENT_V2, 1)), (11, 2, block(CONTENT_V2, 2)),
              (14, 0, b"wrong bytes here")]
    spark.createDataFrame(files, "file_id long, path string, content binary, modified_at timestamp_ntz") \
        .write.parquet(os.path.join(scratch, "payload_file.parquet"))
    spark.createDataFrame(sessions, "session_id long, client_host string, key_hex string, "
                                    "opened_at timestamp_ntz, closed_at timestamp_ntz") \
        .write.parquet(os.path.join(scratch, "transfer_session.parquet"))
    spark.createDataFrame(requests, "request_id long, session_id long, path string, requested_at timestamp_ntz") \
        .write.parquet(os.path.join(scratch, "transfer_request.parquet"))
    spark.createDataFrame([(r, b, x, T0, T0 + dt.timedelta(hours=2 if r == 11 else 0)) for r, b, x in blocks],
                          "request_id long, block_no int, block binary, sent_at timestamp_ntz, "
                          "received_at timestamp_ntz") \
        .write.parquet(os.path.join(scratch, "received_block.parquet"))
    return scratch


def test_resolution_reasons(spark, tables):
    got = {r["request_id"]: (r["file_id"], r["reason"])
           for r in transfers.request_resolution(spark, tables).collect()}
    assert got == {10: (1, "ok"), 11: (2, "ok"), 12: (None, "unknown_path"), 13: (3, "ok"),
                   14: (1, "ok"), 15: (None, "unknown_session"), 16: (None, "no_path"),
                   17: (None, "not_yet"), 18: (1, "ok")}


def test_missing_runs_and_completeness(spark, tables):
    runs = sorted(tuple(r) for r in transfers.missing_block_ranges(spark, tables).collect())
    # Resolution does not look at the session, so request 15 is resolved too.
    assert runs == [(10, 0, 0), (10, 2, 2), (10, 4, 4), (14, 1, 4), (15, 0, 4), (18, 0, 4)]
    report = {r["request_id"]: tuple(r)[1:] for r in transfers.transfer_completeness_report(spark, tables).collect()}
    assert report[10] == ("partial", 5, 3, 3)
    assert report[11] == ("complete", 3, 3, 0)
    assert report[13] == ("complete", 0, 0, 0)
    assert report[18] == ("none", 5, 0, 5)
    assert report[12] == ("unresolved", None, 0, None)


def test_verification_outcomes(spark, tables):
    got = {r["request_id"]: r["outcome"] for r in transfers.transfer_verification(spark, tables).collect()}
    assert got == {10: "mismatch", 11: "match", 14: "mismatch"}


def test_late_blocks(spark, tables):
    got = [tuple(r) for r in transfers.late_block_report(spark, tables).collect()]
    assert got == [(11, 3, 7200.0)]


def test_encrypted_transfer_serves_only_valid_sessions(spark, tables):
    got = {r["request_id"]: (r["status"], r["n_bytes"], r["md5"])
           for r in transfers.encrypted_file_transfer(spark, tables).collect()}
    assert got[10] == ("sent", len(CONTENT_V1), hashlib.md5(CONTENT_V1).hexdigest())
    assert got[11] == ("sent", len(CONTENT_V2), hashlib.md5(CONTENT_V2).hexdigest())
    assert got[13] == ("sent", 0, hashlib.md5(b"").hexdigest())
    assert got[14][0] == "bad_key" and got[18][0] == "bad_key"
    assert got[15][0] == "unknown_session"
    assert got[12][0] == got[16][0] == got[17][0] == "no_file"
