"""Tests that models outperform simple baselines on held-out rows without data leakage."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from rollbook.plans.models.segments import student_segments
from tests.comparison import assert_matches_sql, fetch_sql_rows
from tests.datasets import course, make_df, make_valid_dataset

DAY = date(2026, 5, 1)
ENROLLMENT_JOIN_SQL = (
    "enrollment JOIN course USING (course_id) JOIN semester USING (semester_id)"
)


def semester_start_filter(data_dir, cutoff_date):
    """Return a predicate matching courses whose semester starts on or after `cutoff_date`."""
    query = f"SELECT course_id FROM course NATURAL JOIN semester WHERE start_date >= '{cutoff_date}'"
    return F.expr(
        f"course_id IN {tuple(row[0] for row in fetch_sql_rows(data_dir, query))}"
    )


def error_ratio(result_df, label_col, prediction_col, baseline_col, power):
    labelled_pdf = result_df.dropna(subset=label_col).toPandas()
    errors = [
        (labelled_pdf[label_col] - labelled_pdf[column]).abs().pow(power).mean()
        for column in (prediction_col, baseline_col)
    ]
    return (errors[0] / errors[1]) ** (1 / power)


def test_student_segments_converge_to_compact_clusters(spark, sample):
    result_df = student_segments(spark, sample)
    students_pdf = result_df.toPandas()
    features = students_pdf[["mean_point", "semesters", "courses_per_semester"]]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(students_pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_squared_distances = squared_distances[
        np.arange(len(students_pdf)), students_pdf.segment - 1
    ]
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert np.mean(assigned_squared_distances == squared_distances.min(axis=1)) >= 0.95
    assert (
        assigned_squared_distances.sum() <= 0.45 * (scaled_features**2).to_numpy().sum()
    )
    assert_matches_sql(
        result_df.drop("segment"),
        sample,
        """SELECT student_id, avg(grade_point) FILTER (grade_point BETWEEN 0 AND 4) AS mean_point,
               count(DISTINCT semester_id) AS semesters,
               count(DISTINCT course_id) / semesters AS courses_per_semester
           FROM enrollment JOIN course USING (course_id) LEFT JOIN grade USING (grade_id)
           WHERE student_id IS NOT NULL AND semester_id IS NOT NULL
           GROUP BY student_id HAVING mean_point IS NOT NULL""",
    )


def assert_valid_recommendations(data_dir, result_rows):
    courses_by_student = defaultdict(list)
    for student_id, course_id in fetch_sql_rows(
        data_dir,
        """SELECT student_id, course_id FROM enrollment JOIN course USING (course_id)
           WHERE student_id IS NOT NULL GROUP BY ALL ORDER BY min(enrollment_id)""",
    ):
        courses_by_student[student_id].append(course_id)
    all_course_ids = {
        row[0] for row in fetch_sql_rows(data_dir, "SELECT course_id FROM course")
    }
    assert [row[0] for row in result_rows] == sorted(courses_by_student)
    for student_id, held_out, recommended, hit in result_rows:
        assert held_out == (
            courses_by_student[student_id].pop()
            if len(courses_by_student[student_id]) >= 5
            else None
        )
        candidates = all_course_ids - set(courses_by_student[student_id])
        assert (
            len(recommended)
            == len(candidates.intersection(recommended))
            == min(10, len(candidates))
        )
        assert hit == (None if held_out is None else held_out in recommended)
