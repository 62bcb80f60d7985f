"""Student segmentation by grades, length of study and course load, for academic advising."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.skew import skew_safe_join
from rollbook.plans.academics.grades import grade_scale
from rollbook.sources.scratch import materialize_with_metrics
from rollbook.sources.tables import Source, Tables, open_tables

_FEATURE_COLUMNS = ("mean_point", "semesters", "courses_per_semester")


def student_segments(
    spark: SparkSession, source: Source, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster graded students with k-means, scaling each feature to unit variance.

    Segments are numbered from 1 in ascending order of mean grade point.
    """
    students_df, metrics = materialize_with_metrics(
        _build_student_features(open_tables(spark, source)),
        students=F.count("*"),
        **{name: F.stddev_pop(name) for name in _FEATURE_COLUMNS},
    )
    if not metrics["students"]:
        return students_df.withColumn("segment", F.lit(1))
    scaled_features = F.array(
        *(F.col(name) / (metrics[name] or 1.0) for name in _FEATURE_COLUMNS)
    )
    features_df = students_df.withColumn("features", array_to_vector(scaled_features))
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.02, solver="row").fit(
        features_df
    )
    sorted_clusters = sorted(
        enumerate(model.clusterCenters()), key=lambda cluster: tuple(cluster[1])
    )
    segment = F.array_position(
        F.lit([index for index, _ in sorted_clusters]), F.col("prediction")
    )
    return model.transform(features_df).select(
        *students_df.columns, segment.cast("int").alias("segment")
    )


def _build_student_features(tables: Tables) -> DataFrame:
    enrollment_df = skew_safe_join(tables["enrollment"], tables["course"], "course_id")
    return (
        skew_safe_join(enrollment_df, grade_scale(tables), "grade_id", "left")
        .dropna(subset=["student_id", "semester_id"])
        .groupBy("student_id", "semester_id")
        .agg(
            F.expr("count(DISTINCT course_id) AS courses"),
            F.expr("count(thousandths) AS graded"),
            F.expr("sum(thousandths) AS thousandths"),
        )
        .groupBy("student_id")
        .agg(
            F.expr("try_divide(sum(thousandths), 1000 * sum(graded)) AS mean_point"),
            F.expr("count(*) AS semesters"),
            F.expr("avg(courses) AS courses_per_semester"),
        )
        .dropna(subset="mean_point")
    )
