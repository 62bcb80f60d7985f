"""Test secret detection. All credentials in this file are fake."""

import random
import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from rollbook.llm.secret_patterns import find_candidates

HEX_SECRET = "9f86d081884c7d659a2feaa0c55ad015"
AWS_ACCESS_KEY = "AKIA" + "QZ7M4WN2RT5VB8XC"
GITHUB_TOKEN = "ghp_" + "r8Kd2LmQ9vXt4BnW7yZc"


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'é😀 Token = "{HEX_SECRET}"', [("assign", 12, 44), ("hex", 12, 44)]),
        ("API_KEY':abc+/= apikey=short", [("assign", 9, 15)]),
        ("token: token: abcdefgh", []),
        ("passwd='abcdef! g' x", [("assign", 8, 14), ("whole_value", 8, 17)]),
        ("ſecret=abcdefgh", []),
        (f"x{AWS_ACCESS_KEY}9 {AWS_ACCESS_KEY[:-1]}", [("access", 1, 22)]),
        (f"{HEX_SECRET[:23]} {HEX_SECRET[:24]}G", [("hex", 24, 48)]),
        (f"use {GITHUB_TOKEN}", [("prefixed", 4, 28)]),
        (f"secret={GITHUB_TOKEN}", [("assign", 7, 31)]),
        ("db://ann:pw-of-ann@host", [("login", 9, 18)]),
        ("q7Zr2Kx9Lm4Tb8Wn1Vc6Hd3Js5Pf0Gy7Q", [("random", 0, 33)]),
        ("AnExtremelyLongClassNameOfVersion2Point0", []),
    ],
)
def test_find_candidates_returns_expected_types_and_spans(text, expected):
    assert [candidate[:3] for candidate in find_candidates(text)] == expected
