"""End-to-end CLI tests covering a semester's workflow. All encryption keys are fake."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from rollbook.cli import main
from rollbook.plans.reports.standard import department_course_summary
from rollbook.sources.store import Store
from tests.datasets import (
    make_arrow_table,
    course,
    request,
    collect_sorted,
    student,
    make_valid_dataset,
    write_dataset,
)


def run(*arguments):
    return main([str(argument) for argument in arguments])


def test_pipeline_from_raw_extracts_to_published_report(spark, tmp_path, capsys):
    requests = [request(i, i, 1) for i in range(1, 8)]
    dataset = make_valid_dataset(
        course=[course(1), course(2, capacity=4)], registration_request=requests
    )
    raw_dir = write_dataset(tmp_path / "raw", **dataset)
    store_dir = tmp_path / "store"
    key_file = tmp_path / "key"
    key_file.write_text("00" * 16 + "\n")
    new_key_file = tmp_path / "new key"
    new_key_file.write_text("11" * 16)
    new_student = make_arrow_table(
        "student", [student(0, first_name="Io", last_name="Marsh")]
    )
    pq.write_table(new_student.drop_columns("student_id"), tmp_path / "new.parquet")
    (tmp_path / "feed").mkdir()
    pq.write_table(
        make_arrow_table("registration_request", [request(9, 31, 1)]),
        tmp_path / "feed/1",
    )

    assert run("validate", raw_dir, tmp_path / "findings") == 1
    assert run("rebuild", raw_dir, store_dir, "--key-file", key_file) == 0
    assert (
        run(
            "insert",
            store_dir,
            "student",
            tmp_path / "new.parquet",
            "--key-file",
            key_file,
        )
        == 0
    )
    for _ in range(2):
        assert (
            run(
                "register",
                store_dir,
                f"{raw_dir}/registration_request.parquet",
                "--batch-id",
                "a",
            )
            == 0
        )
    assert run("stream", "registration", store_dir, tmp_path / "feed", "--once") == 0
    assert run("audit", store_dir) == 0
    assert run("audit", store_dir, "--waitlist-limit", 2) == 1
    assert run("compact", store_dir, "waitlist") == 0
    assert (
        run(
            "rotate-key",
            store_dir,
            "--old-key-file",
            key_file,
            "--new-key-file",
            new_key_file,
        )
        == 0
    )
    assert run("validate", store_dir, tmp_path / "findings") == 0
    assert (
        run("publish", store_dir, tmp_path / "reports", "--as-of", "2026-07-01T08:00")
        == 0
    )
    assert run("run", "waitlist_queue", store_dir, "--output", tmp_path / "queue") == 0
    waitlist_join = "student_basic_info JOIN waitlist USING (student_id)"
    assert (
        run(
            "sql",
            store_dir,
            f"SELECT full_name FROM {waitlist_join} WHERE priority = 3",
        )
        == 0
    )

    stdout = capsys.readouterr().out
    assert "Batch a was applied before." in stdout and "Io Marsh" in stdout
    status_df = Store(spark, tmp_path / "reports")["course_registration_status"]
    assert collect_sorted(status_df) == [(1, "Course 1", "Autumn", 5, 5, 0, "Full")]
    assert sorted(pq.read_table(tmp_path / "queue")["student_id"].to_pylist()) == [
        6,
        7,
        31,
    ]


def test_inserts_csv_and_json_into_empty_store(spark, tmp_path, capsys):
    def insert(table_name, file_format, text, *options):
        path = tmp_path / f"{len(text)}.{file_format}"
        path.write_text(text)
        return run(
            "insert", store_dir, table_name, path, "--format", file_format, *options
        )

    store_dir = tmp_path / "store"
    assert run("init", store_dir) == 0
    departments_csv = 'line,department_name\n1,"Maps, ""old"""\n2,Bells\n'
    assert insert("department", "csv", departments_csv, "--order-by", "line") == 0
    assert insert("major", "json", '{"department_id": 2, "major_name": "Tuning"}') == 0
    assert insert("major", "json", '{"department_id": 3, "major_name": "Lost"}') == 1
    assert "UNKNOWN_PARENT" in capsys.readouterr().out
    assert run("init", store_dir) == 0

    assert collect_sorted(Store(spark, store_dir)["major"]) == [(1, 2, "Tuning")]
    summary_df = department_course_summary(spark, store_dir)
    assert collect_sorted(summary_df) == [
        (1, 'Maps, "old"', 0, None),
        (2, "Bells", 0, None),
    ]


def test_lists_jobs_and_rejects_unknown_job(capsys):
    assert run("jobs") == 0
    assert "student_transcript: Give each student's" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run("run", "no_such_job", "anywhere")


def test_job_accepts_settings_and_writes_tables(spark, tmp_path):
    rows = [(1, 1, 1, None, None), (2, 2, 1, None, None), (3, 3, 2, None, None)]
    raw_dir = write_dataset(tmp_path / "raw", **make_valid_dataset(enrollment=rows))
    roster_dir = tmp_path / "roster"
    assert (
        run(
            "run",
            "course_roster_lookup",
            raw_dir,
            "--set",
            "course_id=2",
            "--output",
            roster_dir,
        )
        == 0
    )
    assert pq.read_table(roster_dir)["student_id"].to_pylist() == [3]
    assert run("run", "load_courses", raw_dir, "--store", tmp_path / "store") == 0
    assert Store(spark, tmp_path / "store")["course"].count() == 2


def test_enrollment_batch_updates_materialized_tables(spark, tmp_path):
    raw_dir = write_dataset(tmp_path / "raw", **make_valid_dataset())
    store_dir = tmp_path / "store"
    day = date(2026, 5, 1)
    batch_path = tmp_path / "delivery.parquet"
    pq.write_table(
        make_arrow_table("enrollment", [(1, 7, 1, 1, day), (2, 7, 1, 2, day)]),
        batch_path,
    )

    assert run("build-seats", raw_dir, store_dir) == 0
    assert run("refresh-seats", store_dir, batch_path, "--batch-id", "may") == 0
    assert run("merge-postings", store_dir, batch_path) == 0
    assert run("refresh-folders", store_dir, batch_path, "--data", raw_dir) == 0
    assert run("folders", store_dir) == 0

    store = Store(spark, store_dir)
    assert collect_sorted(store["seat_status"], "course_id", "enrolled_count") == [
        (1, 2),
        (2, 0),
    ]
    assert collect_sorted(store["current_grade"]) == [(7, 1, 2, 2, day, 2)]
    assert list(store.folders("enrollment_by_semester")) == ["1"]


def test_job_help_lists_settings(capsys):
    assert run("jobs", "request_bursts") == 0
    assert "--set min_requests=20" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line, complaint",
    [
        ("run request_bursts data --set speed=1", "no setting speed"),
        ("run request_bursts data --set seconds=soon", "no value for seconds"),
        ("run request_bursts data --store kept", "writes no tables"),
        ("run load_people data --store kept", "needs --key-file"),
        ("rebuild data store", "needs --key-file"),
        ("rebuild data store --key-file nowhere", "cannot read nowhere"),
        ("insert store pupil rows", "invalid choice"),
    ],
)
def test_invalid_arguments_fail_fast_with_error_message(capsys, line, complaint):
    with pytest.raises(SystemExit) as exc_info:
        run(*line.split())
    assert exc_info.value.code == 2 and complaint in capsys.readouterr().err


def test_missing_table_is_reported_without_traceback(spark, tmp_path, capsys):
    assert run("validate", tmp_path / "nothing", tmp_path / "findings") == 2
    assert "table course is missing" in capsys.readouterr().err
