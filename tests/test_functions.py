"""Boundary and edge-case tests for the column expressions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rollbook.functions import clock, rules, text
from rollbook.functions.crypto import Cipher
from rollbook.sources.tables import create_summary_df

# Dummy encryption keys for testing only.
KEY = b"0123456789abcdef"
OTHER_KEY = b"fedcba9876543210"

CAPACITY_CASES = {4: False, 5: True, 100: True, 101: False, None: False}
LEVEL_CASES = {
    -1: "Basic",
    2: "Basic",
    3: "Intermediate",
    4: "Advanced",
    9: "Advanced",
    None: "Basic",
}
GRADE_POINT_CASES = {
    Decimal("-0.005"): False,
    Decimal("-0.004"): True,
    Decimal("4.004"): True,
    Decimal("4.005"): False,
    Decimal(10**30): False,
    None: False,
}


def evaluate(spark, expression, values, data_type):
    """Evaluate an expression over column ``x`` and map each input value to its result."""
    df = create_summary_df(spark, [(value,) for value in values], f"x {data_type}")
    return dict(df.select("x", expression).collect())


@pytest.mark.parametrize(
    "name, cases, kind",
    [
        ("is_valid_capacity", CAPACITY_CASES, "int"),
        ("is_valid_grade_point", GRADE_POINT_CASES, "decimal(38,3)"),
        ("course_level", LEVEL_CASES, "int"),
    ],
)
def test_rules_match_in_python_and_sql(spark, name, cases, kind):
    rules.register_sql_functions(spark)
    assert evaluate(spark, getattr(rules, name)("x"), cases, kind) == cases
    assert evaluate(spark, F.expr(f"{name}(x)"), cases, kind) == cases


def test_full_name_preserves_whitespace_and_propagates_null(spark):
    rules.register_sql_functions(spark)
    cases = {" Ro": " Ro Vale", "": " Vale", None: None}
    assert (
        evaluate(spark, rules.full_name("x", F.lit("Vale")), cases, "string") == cases
    )
    assert evaluate(spark, F.expr("full_name(x, 'Vale')"), cases, "string") == cases


@pytest.mark.parametrize(
    "as_of, status",
    [(datetime(2026, 6, 26), "Full"), (datetime(2026, 6, 26, 0, 0, 1), "Closed")],
)
def test_registration_closes_just_after_start_of_end_date(spark, as_of, status):
    expression = rules.registration_status(as_of, "x", F.lit(6), F.lit(5))
    assert list(evaluate(spark, expression, [date(2026, 6, 26)], "date").values()) == [
        status
    ]


def test_parse_time_accepts_only_valid_times(spark):
    invalid = [
        "24:00",
        "9:60",
        "9:5",
        "009:00",
        "9:00:6",
        " 9:00",
        "9:00\n",
        "٩:٠٠",
        "noon",
        "",
        None,
    ]
    cases = {
        "0:00": 0,
        "9:05": 32_700,
        "09:30:59": 34_259,
        "23:59:59": 86_399,
    } | dict.fromkeys(invalid)
    assert evaluate(spark, clock.parse_time("x"), cases, "string") == cases


def test_format_time_truncates_seconds(spark):
    cases = {0: "00:00", 34_259: "09:30", 86_399: "23:59", None: None}
    assert evaluate(spark, clock.format_time("x"), cases, "int") == cases


def test_weekday_ignores_case_and_trailing_spaces(spark):
    cases = {
        "SUNDAY": "Sunday",
        "monday ": "Monday",
        " Friday": None,
        "Thu": None,
        None: None,
    }
    assert evaluate(spark, clock.weekday("x"), cases, "string") == cases


def test_timestamp_conversion_ignores_daylight_saving(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    dst_gap_timestamp = datetime(2026, 3, 29, 2, 30, 0, 1)
    cases = {
        dst_gap_timestamp: 1_774_751_400_000_001,
        datetime(1969, 12, 31, 23, 59): -60_000_000,
    }
    assert evaluate(spark, clock.to_micros("x"), cases, "timestamp_ntz") == cases
    round_tripped = evaluate(spark, clock.from_micros("x"), cases.values(), "bigint")
    assert round_tripped == {micros: timestamp for timestamp, micros in cases.items()}


def test_text_is_padded_but_never_truncated(spark):
    padded_cases = {"A": "A ", "😀": "😀 ", "t  ": "t  ", "INC": "INC", None: None}
    fixed_width_cases = {**padded_cases, "t  ": "t ", "INC": None}
    assert (
        evaluate(spark, text.pad_right("x", 2), padded_cases, "string") == padded_cases
    )
    assert (
        evaluate(spark, text.to_fixed_width("x", 2), fixed_width_cases, "string")
        == fixed_width_cases
    )


def test_encryption_is_nondeterministic_and_decryption_requires_same_key(spark):
    cipher = Cipher(spark, KEY)
    wrong_key_cipher = Cipher(spark, OTHER_KEY)
    plaintext_df = create_summary_df(spark, [("é" * 40,)] * 2, "x string")
    ciphertexts = [row[0] for row in plaintext_df.select(cipher.encrypt("x")).collect()]
    assert len(set(ciphertexts)) == 2 and {len(value) for value in ciphertexts} == {
        80 + 28
    }
    decrypted = evaluate(
        spark, cipher.decrypt("x").cast("string"), ciphertexts, "binary"
    )
    assert set(decrypted.values()) == {"é" * 40}
    assert set(
        evaluate(spark, wrong_key_cipher.opens("x"), ciphertexts, "binary").values()
    ) == {False}


def test_encryption_key_is_not_exposed_in_query_plans(spark, capsys):
    spark.range(3).select(Cipher(spark, KEY).encrypt(F.expr("string(id)"))).explain(
        True
    )
    plans = capsys.readouterr().out.lower()
    assert "aes" in plans and KEY.hex() not in plans and KEY.decode() not in plans


def test_cipher_rejects_invalid_key_length(spark):
    with pytest.raises(ValueError, match="16 bytes"):
        Cipher(spark, b"short")
