"""Ciphers, blocks, file sets and streaming restarts on small hand-made inputs."""

from __future__ import annotations

import hashlib
import os

import pytest

from lodestar.operators import encryption as enc

FIPS_PLAIN = "00112233445566778899aabbccddeeff"
FIPS_CIPHER = "69c4e0d86a7b0430d8cdb78070b4c55a"


def test_key_validation_patterns(spark):
    # Made-up keys for the test.
    keys = ["00112233445566778899AABBCCDDEEFF", "0011223344556677889aabbccddeeff",
            " 00112233445566778899aabbccddeeff", "00112233445566778899aabbccddeefg"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    assert [r[0] for r in df.select(enc.valid_hex_key("k")).collect()] == [True, False, False, False]
