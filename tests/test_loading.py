"""Tests for rebuilds, inserts, CSV imports and key rotation. Keys and passwords are fake."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from rollbook.functions.crypto import Cipher
from rollbook.plans.loading import passwords
from rollbook.plans.loading.grade_sheets import export_sheets, import_sheets
from rollbook.plans.loading.insert import (
    InsertRejectedError,
    insert_groups,
    insert_people,
    insert_rows,
)
from rollbook.plans.loading.rebuild import load_courses, rebuild_dataset
from rollbook.plans.loading.rollover import roll_over_catalog
from rollbook.plans.registration.ledger import DECISIONS_TABLE, apply_batch
from rollbook.plans.reports.standard import course_schedule_details, publish_reports
from rollbook.plans.validation.report import validate_dataset
from rollbook.schema import STORED_SPECS
from rollbook.sources.housekeeping import find_unreferenced_folders
from rollbook.sources.store import Store
from rollbook.sources.tables import SchemaError, create_summary_df, open_working_store
from tests.comparison import fetch_sql_rows
from tests.datasets import (
    course,
    make_df,
    make_dataset,
    request,
    collect_sorted,
    student,
    make_valid_dataset,
)

KEY = b"0123456789abcdef"
NEW_KEY = b"fedcba9876543210"
TODAY = date(2026, 6, 26)
EARLIER = date(2026, 5, 1)

INVALID_DATASET = make_valid_dataset(
    major=[(1, 1, "Sea Charts"), (2, 9, "Of no department")],
    student=[student(1), student(1), student(2), student(3, major_id=2)],
    enrollment=[(7, 1, 1, 1, EARLIER), (8, 3, 1, None, EARLIER)],
)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("built")
    rebuild_dataset(spark, make_dataset(spark, **INVALID_DATASET), store_dir, KEY)
    return store_dir


@pytest.fixture
def store(spark, built, tmp_path):
    """Return a per-test store initialised from the shared `built` store."""
    return open_working_store(spark, built, tmp_path / "store", STORED_SPECS)


def read_table_directly(store, table_name):
    """Read a table's single current directory as plain Parquet, as an external reader would."""
    (path,) = store.paths(table_name)
    return store.spark.read.option("recursiveFileLookup", "true").parquet(path)


def test_quarantine_cascades_to_child_rows(spark, built):
    store = Store(spark, built)
    for table, rejected_id in [("major", 2), ("student", 3), ("enrollment", 8)]:
        quarantined = collect_sorted(
            store[f"{table}_quarantine"], f"record.{table}_id", "status"
        )
        assert quarantined == [(rejected_id, "UNKNOWN_PARENT")]
        assert read_table_directly(store, f"{table}_quarantine").count() == 1
        assert (rejected_id,) not in collect_sorted(
            read_table_directly(store, table), f"{table}_id"
        )
    assert ("student", 4, 1, 1, 2) in collect_sorted(store["load_report"])


def test_stored_tables_have_declared_types_and_derived_columns(store):
    assert collect_sorted(store["grade"]) == [
        (1, "P ", Decimal("3.34")),
        (2, "N ", Decimal("0.00")),
    ]
    assert collect_sorted(store["schedule"]) == [(1, "Monday", 32_400, 37_800)]
    assert collect_sorted(store["course"], "course_level") == [
        ("Advanced",),
        ("Intermediate",),
    ]
    assert collect_sorted(store["instructor"], "full_name") == [("Ro Quill",)]
    for name, spec in STORED_SPECS.items():
        declared_dtypes = [(field.name, field.spark_type) for field in spec.fields]
        assert store[name].dtypes == declared_dtypes + [
            (column, "string") for column in spec.derived
        ]


def test_rebuilt_store_passes_validation_and_supports_reports(spark, built):
    report_df = validate_dataset(spark, built)
    assert (
        report_df.count() == 12 * 6
        and report_df.where("violations > 0").collect() == []
    )
    assert collect_sorted(course_schedule_details(spark, built))[0] == (
        (1, "Course 1", "Autumn", "Ro Quill", "Monday", "09:00", "10:30")
    )


def test_no_file_contains_plaintext_password_or_key(built):
    contents = [
        repr(pq.read_table(file).to_pylist()) for file in built.rglob("*.parquet")
    ]
    contents += [file.read_text() for file in built.rglob("*.json")]
    assert any("Vale3" in text for text in contents)
    assert not any("made-up" in text or KEY.decode() in text for text in contents)


def test_second_rebuild_resets_registrations(spark, built, store):
    apply_batch(
        store, make_df(spark, "registration_request", [request(1, 2, 1)]), "first"
    )
    assert store["enrollment"].count() == 2
    report_df = rebuild_dataset(
        spark, make_dataset(spark, **INVALID_DATASET), str(store.root), KEY
    )
    rebuilt_store = Store(spark, store.root)
    assert collect_sorted(report_df) == collect_sorted(
        Store(spark, built)["load_report"]
    )
    assert read_table_directly(rebuilt_store, "enrollment").count() == 1
    assert DECISIONS_TABLE not in rebuilt_store and not rebuilt_store.is_applied(
        "first"
    )


def test_persistent_output_requires_key(spark, sample, tmp_path):
    with pytest.raises(ValueError, match="needs a key"):
        rebuild_dataset(spark, sample, tmp_path)


def test_conflicting_rows_with_same_primary_key_are_all_rejected(spark):
    courses = [course(1), course(1), course(2), course(2, credits=4), course(2)]
    loaded_df = load_courses(
        spark, make_dataset(spark, **make_valid_dataset(course=courses))
    )
    assert collect_sorted(loaded_df, "course_id", "status") == [
        (1, "LOADED"),
        *[(2, "DUPLICATE_KEY")] * 2,
    ]


def test_second_export_overwrites_first(spark, built, tmp_path):
    row_counts = collect_sorted(publish_reports(spark, built, tmp_path))
    assert collect_sorted(publish_reports(spark, built, tmp_path)) == row_counts
    for name, count in row_counts:
        exported_df = read_table_directly(Store(spark, tmp_path), name)
        assert exported_df.count() == spark.sql(f"FROM {name}").count() == count


def test_insert_generates_keys_applies_defaults_and_casts_types(spark, store):
    input_df = create_summary_df(
        spark, [("2", 2), ("1", 2)], "course_id string, student_id int"
    )
    insert_rows(store, STORED_SPECS["enrollment"], input_df, TODAY)
    assert collect_sorted(Store(spark, store.root)["enrollment"]) == [
        (7, 1, 1, 1, EARLIER),
        (8, 2, 1, None, TODAY),
        (9, 2, 2, None, TODAY),
    ]


def test_insert_parses_times(spark, store):
    schema = "day_of_week string, start_time string, end_time int"
    schedule_df = create_summary_df(spark, [("friday", "8:15", 0)], schema)
    insert_rows(store, STORED_SPECS["schedule"], schedule_df, TODAY)
    assert collect_sorted(store["schedule"])[-1] == (2, "friday", 29_700, 0)


def test_insert_with_invalid_rows_is_rejected_entirely(spark, store):
    rows = [
        (20, 1, 1, "2026-01-01"),
        (21, 1, 1, None),
        (22, 1, 99, "2026-01-01"),
        (23, 1, 1, "soon"),
        (7, 1, 1, "2026-01-01"),
        *[(24, 1, 1, "2026-01-01")] * 2,
    ]
    schema = "enrollment_id int, student_id int, course_id int, enrollment_date string"
    with pytest.raises(InsertRejectedError) as exc_info:
        insert_rows(
            store,
            STORED_SPECS["enrollment"],
            create_summary_df(spark, rows, schema),
            TODAY,
        )
    expected_faults = {
        "MISSING_VALUE": 1,
        "UNKNOWN_PARENT": 1,
        "BAD_TYPE": 1,
        "DUPLICATE_KEY": 3,
    }
    assert exc_info.value.faults == expected_faults
    assert store["enrollment"].count() == 1 and find_unreferenced_folders(store) == []


def test_insert_rejects_unknown_columns(spark, store):
    with pytest.raises(SchemaError, match="no column id"):
        insert_rows(store, STORED_SPECS["enrollment"], spark.range(1), TODAY)


def test_grouped_inserts_are_atomic_per_group(spark, store):
    rows = [(1, 1, 2), (2, 99, 2), (3, 2, 1), (4, 1, None), (0, 1, 1)]
    input_df = create_summary_df(spark, rows, "line int, student_id int, course_id int")
    report_df = insert_groups(
        store, STORED_SPECS["enrollment"], input_df, TODAY, "course_id", "line"
    )
    assert collect_sorted(report_df, "line", "status", "fault", "enrollment_id") == [
        (0, "INSERTED", None, 8),
        (1, "INSERT_REFUSED", None, None),
        (2, "BAD_ROW", "UNKNOWN_PARENT", None),
        (3, "INSERTED", None, 9),
        (4, "BAD_ROW", "MISSING_VALUE", None),
    ]
    stored_df = Store(spark, store.root)["enrollment"]
    assert collect_sorted(stored_df, "enrollment_id", "student_id") == [
        (7, 1),
        (8, 1),
        (9, 2),
    ]


def test_insert_people_is_atomic_and_encrypts_passwords(spark, store):
    def insert_students(*rows):
        input_df = make_df(spark, "student", rows).withColumnRenamed(
            "student_id", "source_id"
        )
        return collect_sorted(
            insert_people(store, "student", input_df, KEY), "status", "student_id"
        )

    valid_rows = [student(20, password_text="é" * 114), student(10), student(10)]
    expected_rejections = [("BAD_ROW", None), *[("INSERT_REFUSED", None)] * 2]
    assert (
        insert_students(*valid_rows, student(30, password_text="x" * 229))
        == expected_rejections
    )
    assert insert_students(*valid_rows) == [("INSERTED", 3), ("INSERTED", 4)]
    plaintext_col = Cipher(spark, KEY).decrypt("password").cast("string")
    stored_rows = collect_sorted(
        Store(spark, store.root)["student"].select(
            "student_id", "full_name", plaintext_col
        )
    )
    assert stored_rows[2:] == [
        (3, "Ro Vale10", "made-up-1"),
        (4, "Ro Vale20", "é" * 114),
    ]


def test_rollover_remaps_references_to_copies_and_is_idempotent(spark, tmp_path):
    data = make_valid_dataset(
        course=[course(1), course(2, credits=4), course(3, capacity=4)],
        course_prerequisite=[(2, 1), (2, 1), (2, 2), (2, 3), (2, 99), (4, 3)],
    )
    for _ in range(2):
        report_df = roll_over_catalog(spark, make_dataset(spark, **data), tmp_path)
    assert collect_sorted(report_df) == [
        (1, True, 4, 2, date(2027, 9, 7), [1], []),
        (2, True, 5, 2, date(2027, 9, 7), [1], [3, 4, 5]),
        (3, False, None, None, None, None, None),
    ]
    levels = collect_sorted(
        Store(spark, tmp_path)["course"], "course_id", "course_level"
    )
    assert levels[3:] == [(4, "Intermediate"), (5, "Advanced")]


def test_finds_replaced_folders_decryptable_with_old_key_after_rotation(
    spark, tmp_path
):
    passwords.encrypt_passwords(
        spark, make_dataset(spark, **INVALID_DATASET), tmp_path, KEY
    )
    store = Store(spark, tmp_path)
    replaced_paths = store.paths("instructor") + store.paths("student")
    for _ in range(2):
        passwords.rotate_key(store, KEY, NEW_KEY)
    old_key_check_df = read_table_directly(store, "student").select(
        "student_id", Cipher(spark, KEY).opens("password")
    )
    assert collect_sorted(old_key_check_df) == [(1, False), (2, False), (3, False)]
    assert passwords.find_decryptable_folders(store, KEY) == replaced_paths


def test_exported_sheets_round_trip_with_correct_types(spark, tmp_path):
    export_sheets(spark, make_dataset(spark, **INVALID_DATASET), tmp_path / "sheets")
    assert collect_sorted(
        import_sheets(Store(spark, tmp_path / "store"), tmp_path / "sheets")
    ) == [
        (7, EARLIER, "P ", Decimal("3.34"), False, True),
        (8, EARLIER, None, None, False, False),
    ]


def test_malformed_rows_are_quarantined_with_raw_values(spark, tmp_path):
    # Deliberately malformed CSV input.
    (tmp_path / "sheet.csv").write_text(
        "enrollment_id,enrollment_date,grade_letter,grade_point\n"
        "1,2026-05-01,H,4.005\n2,2026-02-30,INC,9.995\n3,2026-05-01\n"
    )
    store = Store(spark, tmp_path / "store")
    assert collect_sorted(import_sheets(store, tmp_path / "sheet.csv")) == [
        (1, EARLIER, "H ", Decimal("4.01"), False, False),
        (2, None, None, None, True, False),
        (3, EARLIER, None, None, True, False),
    ]
    assert collect_sorted(store["grade_sheet_quarantine"]) == [
        ("2", "2026-02-30", "INC", "9.995", None),
        ("3", "2026-05-01", None, None, "3,2026-05-01"),
    ]


def test_password_encryption_round_trips(spark, messy):
    expected = fetch_sql_rows(
        messy,
        """SELECT kind, id, n, n <= 256, n > 0, n < 0 FROM (
               SELECT 'student', student_id, strlen(password_text) + 28 FROM student
               UNION SELECT 'instructor', instructor_id, strlen(password_text) + 28 FROM instructor
           ) AS people(kind, id, n) ORDER BY ALL""",
    )
    result_df = passwords.encrypt_passwords(spark, messy)
    assert collect_sorted(result_df.drop("password")) == expected
    ciphertexts = [value for (value,) in collect_sorted(result_df, "password") if value]
    assert len({value[:12] for value in ciphertexts}) == len(ciphertexts)


def test_key_rotation_completes_partially_rotated_table(spark, store):
    extra_students = [
        (10, NEW_KEY, "made-up-2"),
        (11, KEY, None),
        (12, b"a key since lost", "made-up-3"),
    ]
    for student_id, key, password in extra_students:
        input_df = make_df(
            spark, "student", [student(student_id, password_text=password)]
        )
        cipher = Cipher(spark, key)
        encrypted_df = passwords.encrypt_columns(
            input_df, {"password_text": "password"}, cipher
        )
        store.append("student", encrypted_df.selectExpr("*", "'' AS full_name"))
    before = dict(collect_sorted(store["student"], "student_id", "password"))

    report_df = passwords.rotate_key(store, KEY, NEW_KEY).where(
        "person_type = 'student'"
    )
    statuses = [
        status for _, status in collect_sorted(report_df, "person_id", "status")
    ]
    assert statuses == [
        "ROTATED",
        "ROTATED",
        "ALREADY_NEW",
        "NO_PASSWORD",
        "UNREADABLE",
    ]
    students_df = Store(spark, store.root)["student"]
    after = dict(collect_sorted(students_df, "student_id", "password"))
    assert [
        student_id for student_id in before if after[student_id] != before[student_id]
    ] == [1, 2]
    decrypted_df = students_df.select(
        "student_id", Cipher(spark, NEW_KEY).decrypt("password")
    )
    assert collect_sorted(decrypted_df)[:3] == [
        (1, b"made-up-1"),
        (2, b"made-up-1"),
        (10, b"made-up-2"),
    ]
    assert "status" not in students_df.columns
