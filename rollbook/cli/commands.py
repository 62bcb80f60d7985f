"""CLI commands. Each function's docstring is its help text and its return value the exit code."""

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollbook import catalog
from rollbook.cli.arguments import (
    FORMATS,
    TERMS_ARGUMENTS,
    get_job_options,
    get_registration_terms,
    get_as_of_time,
)
from rollbook.functions.crypto import Cipher
from rollbook.functions.rules import register_sql_functions
from rollbook.plans.loading import grade_sheets, insert, passwords, rebuild
from rollbook.plans.maintenance import grade_postings, seat_status, semester_folders
from rollbook.plans.registration import audit, ledger, promotion, receipts
from rollbook.plans.registration.allocation import AllocationPolicy
from rollbook.plans.reports import standard
from rollbook.plans.validation.report import validate_dataset
from rollbook.schema import REQUEST_SPEC, STORED_SPECS
from rollbook.sources import housekeeping
from rollbook.sources.scratch import materialize
from rollbook.sources.store import Store
from rollbook.sources.tables import open_tables, read_with_schema, open_working_store
from rollbook.streaming import enrollments, intake, registration, traffic
from rollbook.streaming.runner import read_parquet_stream

Command = Callable[[SparkSession, Namespace], int | None]

# Maps each command name to its handler and argument names.
COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _register_command(name: str, *arg_names: str) -> Callable[[Command], Command]:
    def decorator(command: Command) -> Command:
        COMMANDS[name] = (command, arg_names)
        return command

    return decorator


@_register_command(
    "run", "job", "data", "--output", "--store", "--set", "--key-file", "--as-of"
)
def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a job. The tables it writes are persisted only if --store is given."""
    _write_or_show(
        catalog.jobs()[args.job](spark, args.data, **get_job_options(args)), args.output
    )


@_register_command("sql", "data", "statement", "--output", "--as-of")
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query with access to the tables, five report views and four rule functions."""
    tables = open_tables(spark, args.data)
    for name, df in tables.items():
        df.drop("password", "password_text").createOrReplaceTempView(name)
    standard.create_report_views(spark, tables, get_as_of_time(args))
    register_sql_functions(spark)
    _write_or_show(spark.sql(args.statement), args.output)


@_register_command("validate", "data", "store")
def _validate(spark: SparkSession, args: Namespace) -> int:
    """Write the validation report. Exit with code 1 if any rule is violated."""
    violations_df = validate_dataset(spark, args.data, args.store).where(
        "violations > 0"
    )
    _write_or_show(violations_df)
    return 0 if violations_df.isEmpty() else 1


@_register_command("rebuild", "data", "store", "--key-file")
def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the entire store with the extract rows that pass all validation rules."""
    _write_or_show(rebuild.rebuild_dataset(spark, args.data, args.store, args.key))


@_register_command("init", "store")
def _init(spark: SparkSession, args: Namespace) -> None:
    """Create the twelve empty tables, ready for inserts."""
    insert.create_tables(Store(spark, args.store))


@_register_command(
    "insert",
    "store",
    "declared_table",
    "rows",
    "--format",
    "--order-by",
    "--key-file",
    "--as-of",
)
def _insert(spark: SparkSession, args: Namespace) -> int:
    """Insert rows atomically. A password_text column is encrypted before writing."""
    store = Store(spark, args.store)
    spec = STORED_SPECS[args.declared_table]
    df = spark.read.load(args.rows, args.format, **FORMATS[args.format])
    if args.key:
        cipher = Cipher(spark, args.key)
        df = passwords.encrypt_columns(df, {"password_text": "password"}, cipher)
    try:
        insert.insert_rows(store, spec, df, get_as_of_time(args).date(), args.order_by)
    except insert.InsertRejectedError as error:
        print(error)
        return 1
    return 0


@_register_command("import-grades", "store", "sheets")
def _import_grades(spark: SparkSession, args: Namespace) -> None:
    """Import grade sheets into a typed table."""
    imported_df = grade_sheets.import_sheets(Store(spark, args.store), args.sheets)
    _write_or_show(imported_df.groupBy("conversion_failed").count())


@_register_command("rotate-key", "store", "--old-key-file", "--new-key-file")
def _rotate_key(spark: SparkSession, args: Namespace) -> int:
    """Re-encrypt all passwords. Exit with code 1 if any cannot be decrypted with either key."""
    store = Store(spark, args.store)
    status_df = passwords.rotate_key(store, args.old_key, args.new_key)
    _write_or_show(status_df.groupBy("status").count())
    print(
        "still under the old key",
        *passwords.find_decryptable_folders(store, args.old_key),
        sep="\n  ",
    )
    return 0 if status_df.where("status = 'UNREADABLE'").isEmpty() else 1


@_register_command("publish", "data", "store", "--as-of")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Export the five reports, replacing the previous export, and print their folders."""
    _write_or_show(
        standard.publish_reports(spark, args.data, args.store, get_as_of_time(args))
    )
    _list_folders(spark, args)


@_register_command(
    "register", "store", "rows", "--batch-id", "--data", *TERMS_ARGUMENTS
)
def _register(spark: SparkSession, args: Namespace) -> None:
    """Process a batch of requests and commit the resulting enrollments and waitlist entries."""
    policy = get_registration_terms(args)
    store = open_working_store(
        spark, args.data or args.store, args.store, ledger.get_required_tables(policy)
    )
    requests_df = read_with_schema(spark, args.rows, REQUEST_SPEC)
    if not ledger.apply_batch(store, requests_df, args.batch_id, policy):
        print(f"Batch {args.batch_id} was applied before.")
    decisions_df = receipts.get_stored_decisions(store)
    batch_decisions_df = decisions_df.where(decisions_df.batch_id == args.batch_id)
    _write_or_show(batch_decisions_df.groupBy("outcome", "message").count())


@_register_command("receipts", "store", "--output")
def _receipts(spark: SparkSession, args: Namespace) -> None:
    """Report request outcomes per student and course from the stored decisions."""
    _write_or_show(receipts.receipts(Store(spark, args.store)), args.output)


@_register_command("audit", "data", "--waitlist-limit")
def _audit(spark: SparkSession, args: Namespace) -> int:
    """Reconcile stored decisions with the tables. Exit with code 1 on any mismatch."""
    policy = AllocationPolicy(waitlist_limit=args.waitlist_limit)
    findings_df = materialize(audit.registration_audit(spark, args.data, policy))
    _write_or_show(findings_df)
    return 0 if findings_df.where("violations > 0").isEmpty() else 1


@_register_command("promote", "store", "--data", "--as-of")
def _promote(spark: SparkSession, args: Namespace) -> None:
    """Promote waitlisted students to available seats."""
    _write_or_show(
        promotion.promote_waitlist(
            spark, args.data or args.store, args.store, get_as_of_time(args)
        )
    )


@_register_command("merge-postings", "store", "rows")
def _merge_postings(spark: SparkSession, args: Namespace) -> None:
    """Merge enrollment rows into the current grades table."""
    grade_postings.merge_postings(
        Store(spark, args.store), _read_enrollment_rows(spark, args)
    )


@_register_command("build-seats", "data", "store", "--as-of")
def _build_seats(spark: SparkSession, args: Namespace) -> None:
    """Run a full refresh of the stored seat report."""
    tables = open_tables(spark, args.data)
    store = Store(spark, args.store)
    seat_status.build_seat_status(
        store, tables, tables["enrollment"], get_as_of_time(args)
    )


@_register_command("refresh-seats", "store", "rows", "--batch-id", "--as-of")
def _refresh_seats(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the stored seat report with new enrollments and print the changes."""
    store = Store(spark, args.store)
    enrollments_df = _read_enrollment_rows(spark, args)
    _write_or_show(
        seat_status.refresh_seats(
            store, enrollments_df, get_as_of_time(args), args.batch_id
        )
    )


@_register_command("refresh-folders", "store", "rows", "--data")
def _refresh_partitions(spark: SparkSession, args: Namespace) -> None:
    """Upsert enrollment rows into their semester partitions and print the rewritten semesters."""
    store = Store(spark, args.store)
    courses_df = open_tables(spark, args.data or args.store)["course"]
    print(
        *semester_folders.upsert_semester_partitions(
            store, _read_enrollment_rows(spark, args), courses_df
        )
    )


@_register_command(
    "stream",
    "stream",
    "store",
    "feed",
    "--waitlist-feed",
    "--data",
    "--once",
    "--as-of",
    *TERMS_ARGUMENTS,
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query, resuming from its checkpoint in the store."""
    reads_enrollments = args.stream in ("seats", "gpa", "conversion")
    stream_df = read_parquet_stream(
        spark,
        args.feed,
        STORED_SPECS["enrollment"] if reads_enrollments else REQUEST_SPEC,
    )
    tables = open_tables(spark, args.data or args.store)
    sink_args = (args.store, {"availableNow": True} if args.once else None)
    match args.stream:
        case "registration":
            open_working_store(
                spark,
                tables,
                args.store,
                ledger.get_required_tables(get_registration_terms(args)),
            )
            query = registration.start_registration(
                stream_df, *sink_args, get_registration_terms(args)
            )
        case "intake":
            query = intake.start_intake(stream_df, tables, *sink_args)
        case "windows":
            query = traffic.start_windows(stream_df, tables, *sink_args)
        case "sessions":
            query = traffic.start_sessions(stream_df, *sink_args)
        case "seats":
            query = enrollments.start_seat_status(
                stream_df, tables, *sink_args, args.as_of
            )
        case "gpa":
            query = enrollments.start_student_gpa(stream_df, tables, *sink_args)
        case _:
            waitlist_df = read_parquet_stream(
                spark, args.waitlist_feed, STORED_SPECS["waitlist"]
            )
            query = enrollments.start_waitlist_conversion(
                waitlist_df, stream_df, *sink_args
            )
    query.awaitTermination()


@_register_command("compact", "store", "table")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table fragmented by repeated appends."""
    store = Store(spark, args.store)
    if housekeeping.compact(store, args.table):
        store.commit()


@_register_command("folders", "store")
def _list_folders(spark: SparkSession, args: Namespace) -> None:
    """List each table's folders, followed by any unreferenced folders."""
    store = Store(spark, args.store)
    for name in store:
        print(name, *store.paths(name), sep="\n  ")
    print("unused", *housekeeping.find_unreferenced_folders(store), sep="\n  ")


def _read_enrollment_rows(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_with_schema(spark, args.rows, STORED_SPECS["enrollment"])


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(100, truncate=60)
