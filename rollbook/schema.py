"""Table schemas: columns, keys, length limits, defaults, check constraints and derived columns.

``EXTRACT_SPECS`` describes the raw input files, ``STORED_SPECS`` the typed tables loaded from them,
``REQUEST_SPEC`` the feed of pending registration requests, and ``REVIEW_SPEC`` the staff reviews
that label whether an account is a bot.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from graphlib import TopologicalSorter

from pyspark.sql import Column

from rollbook.functions import clock, rules
from rollbook.functions.crypto import OVERHEAD_BYTES

# Logical types stored as other Spark types: TIME as seconds, CHAR as a padded string.
TIME = "time"
CHAR = "char"
_SPARK_TYPES = {TIME: "int", CHAR: "string"}

PASSWORD_BYTES = 256

# Composite key for a student-course pair in enrollments, waitlists and requests.
STUDENT_COURSE_KEY = ["student_id", "course_id"]


@dataclass(frozen=True)
class Check:
    """A check constraint on one column. A row fails only if the predicate is false; null passes."""

    name: str
    passes: Callable[[str], Column]
    status: str
    kind: str = "check"


@dataclass(frozen=True)
class Field:
    """A column definition. For a foreign key, ``parent`` is the referenced table."""

    name: str
    type: str
    required: bool = True
    width: int | None = None
    width_in_bytes: bool = False
    parent: str | None = None
    check: Check | None = None
    defaults_to_today: bool = False

    @property
    def spark_type(self) -> str:
        """Return the Spark type used to store the column."""
        return _SPARK_TYPES.get(self.type, self.type)


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The first ``key_size`` columns form the primary key."""

    name: str
    fields: tuple[Field, ...]
    key_size: int = 1
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    orphan_status: str = "UNKNOWN_PARENT"

    @property
    def columns(self) -> list[str]:
        """Return the column names, excluding derived columns."""
        return [column.name for column in self.fields]

    @property
    def key(self) -> list[str]:
        """Return the primary key column names."""
        return self.columns[: self.key_size]

    @property
    def foreign_keys(self) -> list[Field]:
        """Return the fields that reference another table's primary key."""
        return [column for column in self.fields if column.parent]

    @property
    def ddl(self) -> str:
        """Return the schema as a DDL string for Spark readers."""
        return ", ".join(f"{column.name} {column.spark_type}" for column in self.fields)


def id_column(table: str) -> str:
    """Return the key column name for a table with a single-column primary key."""
    return f"{table}_id"


def group_by_dependency_level(
    specs: Mapping[str, TableSpec],
) -> Iterator[tuple[str, ...]]:
    """Yield groups of table names in topological order; foreign keys reference earlier groups."""
    sorter = TopologicalSorter(
        {
            name: [column.parent for column in spec.foreign_keys]
            for name, spec in specs.items()
        }
    )
    sorter.prepare()
    while sorter.is_active():
        names = sorter.get_ready()
        yield names
        sorter.done(*names)


def _key(table: str) -> Field:
    return Field(id_column(table), "bigint")


def _foreign_key(parent: str, required: bool = True) -> Field:
    return Field(id_column(parent), "bigint", required=required, parent=parent)


def _text(name: str, width: int) -> Field:
    return Field(name, "string", width=width)


def _index_by_name(*specs: TableSpec) -> dict[str, TableSpec]:
    return {spec.name: spec for spec in specs}


def _person_specs(password_field: Field) -> list[TableSpec]:
    name_fields = (_text("first_name", 50), _text("last_name", 50))
    return [
        TableSpec(
            table,
            (
                _key(table),
                _foreign_key(parent),
                *name_fields,
                _text("email", email_width),
                password_field,
            ),
            derived={"full_name": rules.full_name},
        )
        for table, parent, email_width in [
            ("student", "major", 50),
            ("instructor", "department", 100),
        ]
    ]


def _grade_spec(letter_type: str, point_type: str) -> TableSpec:
    letter_field = Field("grade_letter", letter_type, width=2)
    point_field = Field("grade_point", point_type, check=GRADE_POINT_CHECK)
    return TableSpec("grade", (_key("grade"), letter_field, point_field))


WEEKDAY_CHECK = Check("weekday", clock.is_weekday, "BAD_DAY")
CAPACITY_CHECK = Check("capacity", rules.is_valid_capacity, "BAD_CAPACITY")
GRADE_POINT_CHECK = Check("grade_point", rules.is_valid_grade_point, "BAD_GRADE_POINT")
CLOCK_TIME_CHECK = Check("time", clock.is_clock_time, "BAD_TIME", kind="type")

_DAY_OF_WEEK_FIELD = Field("day_of_week", "string", width=10, check=WEEKDAY_CHECK)

_COMMON_SPECS = (
    TableSpec("department", (_key("department"), _text("department_name", 100))),
    TableSpec(
        "major", (_key("major"), _foreign_key("department"), _text("major_name", 100))
    ),
    TableSpec(
        "semester",
        (
            _key("semester"),
            _text("semester_name", 50),
            Field("start_date", "date"),
            Field("end_date", "date"),
        ),
    ),
    TableSpec(
        "course",
        (
            _key("course"),
            _foreign_key("semester"),
            _foreign_key("department"),
            _foreign_key("instructor"),
            _text("course_name", 100),
            Field("credits", "int"),
            Field("capacity", "int", check=CAPACITY_CHECK),
        ),
        derived={"course_level": rules.course_level},
    ),
    TableSpec(
        "course_prerequisite",
        (
            _foreign_key("course"),
            Field("prerequisite_course_id", "bigint", parent="course"),
        ),
        key_size=2,
    ),
    TableSpec(
        "enrollment",
        (
            _key("enrollment"),
            _foreign_key("student"),
            _foreign_key("course"),
            _foreign_key("grade", required=False),
            Field("enrollment_date", "date", defaults_to_today=True),
        ),
    ),
    TableSpec(
        "waitlist",
        (
            _key("waitlist"),
            _foreign_key("student"),
            _foreign_key("course"),
            Field("request_date", "date", defaults_to_today=True),
            Field("priority", "int"),
        ),
    ),
)

EXTRACT_SPECS = _index_by_name(
    *_COMMON_SPECS,
    *_person_specs(
        Field(
            "password_text",
            "string",
            width=PASSWORD_BYTES - OVERHEAD_BYTES,
            width_in_bytes=True,
        )
    ),
    _grade_spec("string", "decimal(5,3)"),
    TableSpec(
        "course_schedule",
        (
            _foreign_key("course"),
            _key("schedule"),
            _DAY_OF_WEEK_FIELD,
            Field("start_time", "string", check=CLOCK_TIME_CHECK),
            Field("end_time", "string", check=CLOCK_TIME_CHECK),
        ),
        key_size=2,
        orphan_status="UNKNOWN_COURSE",
    ),
)

STORED_SPECS = _index_by_name(
    *_COMMON_SPECS,
    *_person_specs(
        Field("password", "binary", width=PASSWORD_BYTES, width_in_bytes=True)
    ),
    _grade_spec(CHAR, "decimal(3,2)"),
    TableSpec(
        "schedule",
        (
            _key("schedule"),
            _DAY_OF_WEEK_FIELD,
            Field("start_time", TIME),
            Field("end_time", TIME),
        ),
    ),
    TableSpec(
        "course_schedule",
        # source_schedule_id is set only when the extract reused one ID for several different slots.
        (
            _foreign_key("course"),
            _foreign_key("schedule"),
            Field("source_schedule_id", "bigint", required=False),
        ),
        key_size=2,
    ),
)

REQUEST_SPEC = TableSpec(
    "registration_request",
    (
        _key("request"),
        Field("student_id", "bigint", required=False),
        Field("course_id", "bigint", required=False),
        Field("requested_at", "timestamp_ntz"),
        Field("received_at", "timestamp_ntz"),
    ),
)

REVIEW_SPEC = TableSpec(
    "account_review",
    (
        _key("review"),
        Field("student_id", "bigint", required=False),
        Field("review_date", "date", required=False),
        Field("judged_script", "boolean", required=False),
    ),
)

PERSON_TABLES = ("student", "instructor")
