"""CLI argument definitions, validation and conversion to library options."""

from argparse import ArgumentTypeError, Namespace
from datetime import datetime
from pathlib import Path

from rollbook import catalog
from rollbook.functions.crypto import KEY_BYTES
from rollbook.plans.registration.allocation import AllocationPolicy
from rollbook.policy import WAITLIST_LIMIT
from rollbook.schema import STORED_SPECS

_STREAMS = (
    "registration",
    "intake",
    "windows",
    "sessions",
    "seats",
    "gpa",
    "conversion",
)

# Reader options by file format. Text formats are read as strings and cast to the schema on insert.
FORMATS = {
    "parquet": {},
    "csv": {"header": "true", "escape": '"', "mode": "FAILFAST"},
    "json": {"primitivesAsString": "true", "mode": "FAILFAST"},
}


def _read_key_file(path: str) -> bytes:
    try:
        key = bytes.fromhex(Path(path).read_text())
    except OSError as error:
        raise ArgumentTypeError(f"cannot read {path}: {error.strerror}") from error
    except ValueError:
        key = b""
    if len(key) != KEY_BYTES:
        raise ArgumentTypeError(f"{path} must hold {2 * KEY_BYTES} hexadecimal digits")
    return key


_KEY_ARGUMENT = {
    "type": _read_key_file,
    "help": "file with the key as 32 hexadecimal digits",
}
ARGUMENTS = {
    "data": {"help": "folder of raw extracts, or a store"},
    "store": {"help": "folder of the store to change"},
    "rows": {"help": "file or folder, in Parquet unless stated"},
    "sheets": {"help": "folder of comma-separated grade sheets"},
    "feed": {"help": "folder in which Parquet files arrive"},
    "table": {"help": "name of a stored table"},
    "declared_table": {
        "choices": sorted(STORED_SPECS),
        "metavar": "table",
        "help": "%(choices)s",
    },
    "job": {"help": "a name that 'jobs' lists"},
    "statement": {"help": "a Spark SQL query"},
    "stream": {"choices": _STREAMS},
    "--data": {"help": "where to find the tables that the store lacks"},
    "--output": {"help": "new folder for the result, which is otherwise printed"},
    "--store": {
        "dest": "output_dir",
        "help": "store in which to keep the tables that are written",
    },
    "--set": {
        "action": "append",
        "default": [],
        "dest": "settings",
        "metavar": "NAME=VALUE",
        "help": "a setting that 'jobs JOB' lists",
    },
    "--format": {"choices": list(FORMATS), "default": "parquet"},
    "--order-by": {
        "nargs": "+",
        "default": [],
        "help": "columns that order the new keys",
    },
    "--as-of": {"type": datetime.fromisoformat, "help": "the time to take as now"},
    "--batch-id": {"required": True, "help": "a batch is applied once per id"},
    "--key-file": {**_KEY_ARGUMENT, "dest": "key"},
    "--old-key-file": {**_KEY_ARGUMENT, "dest": "old_key", "required": True},
    "--new-key-file": {**_KEY_ARGUMENT, "dest": "new_key", "required": True},
    "--waitlist-feed": {"help": "the second feed of the conversion stream"},
    "--require-prerequisites": {
        "action": "store_true",
        "help": "refuse students who lack one",
    },
    "--waitlist-limit": {
        "type": int,
        "default": WAITLIST_LIMIT,
        "help": "places per course",
    },
    "--once": {
        "action": "store_true",
        "help": "stop after the files that are there now",
    },
}

TERMS_ARGUMENTS = ("--require-prerequisites", "--waitlist-limit")


def validate_arguments(args: Namespace) -> None:
    """Raise ``ValueError`` for argument errors that can be detected before starting Spark."""
    if getattr(args, "job", None) and args.job not in catalog.jobs():
        raise ValueError(f"there is no job {args.job}")
    if args.command == "run":
        get_job_options(args)
    if args.command == "rebuild" and not args.key:
        raise ValueError("rebuild needs --key-file")
    if (
        args.command == "stream"
        and args.stream == "conversion"
        and not args.waitlist_feed
    ):
        raise ValueError("the conversion stream needs --waitlist-feed")


def get_job_options(args: Namespace) -> dict[str, object]:
    """Return the job kwargs for a ``run`` command, raising ``ValueError`` if invalid."""
    job = catalog.jobs()[args.job]
    if args.output_dir and not catalog.has_parameter(job, "output_dir"):
        raise ValueError(f"{args.job} writes no tables; --output saves its result")
    if args.output_dir and catalog.has_parameter(job, "key") and not args.key:
        raise ValueError(f"{args.job} needs --key-file to store passwords")
    cli_options = {
        "as_of": get_as_of_time(args),
        "output_dir": args.output_dir,
        "key": args.key,
    }
    options = {
        name: value
        for name, value in cli_options.items()
        if catalog.has_parameter(job, name)
    }
    return options | catalog.parse_settings(job, args.settings)


def get_registration_terms(args: Namespace) -> AllocationPolicy:
    """Build the allocation policy used to process registration requests."""
    return AllocationPolicy(
        waitlist_limit=args.waitlist_limit,
        require_prerequisites=args.require_prerequisites,
    )


def get_as_of_time(args: Namespace) -> datetime:
    """Return the ``--as-of`` timestamp, defaulting to the current time."""
    return args.as_of or datetime.now()
