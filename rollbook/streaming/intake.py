"""Ingest the request stream into daily partitions and quarantine invalid requests."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.clock import micros_between
from rollbook.operators.skew import flag_matches
from rollbook.schema import id_column
from rollbook.session import run_concurrently
from rollbook.sources.layout import Layout
from rollbook.sources.merge import Batch, find_new_rows
from rollbook.sources.store import Store
from rollbook.sources.tables import Folder, Tables
from rollbook.streaming.runner import Trigger, start_stream

LANDED_TABLE = "landed_request"
QUARANTINE_TABLE = "landed_request_quarantine"

REQUEST_DAY_LAYOUT = Layout.by_day("requested_at")


def start_intake(
    requests: DataFrame, tables: Tables, store_dir: Folder, trigger: Trigger = None
) -> StreamingQuery:
    """Land each request once, partitioned by day, quarantining those with missing or unknown ids.

    Requests are deduplicated against the landed and quarantine tables, so no other state is needed.
    """

    def process_batch(store: Store, batch_df: DataFrame, _: int) -> None:
        new_requests = find_new_rows(
            store, [LANDED_TABLE, QUARANTINE_TABLE], batch_df, "request_id"
        )
        routed = Batch.written(
            _route_requests(new_requests, Batch.scanned(batch_df), tables),
            REQUEST_DAY_LAYOUT,
        )
        table_filters = {
            LANDED_TABLE: "route = 'ACCEPTED'",
            QUARANTINE_TABLE: "route <> 'ACCEPTED'",
        }
        writes = [
            partial(
                routed.append_to,
                store,
                name,
                routed.rows.where(predicate),
                REQUEST_DAY_LAYOUT,
            )
            for name, predicate in table_filters.items()
        ]
        run_concurrently(store.spark, writes)

    return start_stream(requests, store_dir, "intake", process_batch, trigger)


def read_intake_log(store: Store) -> DataFrame:
    """Return every ingested request with its route, request day and arrival delay."""
    return (
        store[LANDED_TABLE]
        .unionByName(store[QUARANTINE_TABLE])
        .select(
            "request_id",
            "route",
            F.col("requested_at").cast("date").alias("request_day"),
            micros_between("requested_at", "received_at").alias("delay_micros"),
        )
    )


def _route_requests(requests: DataFrame, batch: Batch, tables: Tables) -> DataFrame:
    flagged = requests
    for name in ("course", "student"):
        join_key = id_column(name)
        flagged = flag_matches(
            flagged, batch.narrow(tables[name], join_key), [join_key], f"{name}_known"
        )
    return flagged.selectExpr(
        *requests.columns,
        """CASE WHEN student_id IS NULL OR course_id IS NULL THEN 'MISSING_ID'
                WHEN NOT course_known THEN 'UNKNOWN_COURSE'
                WHEN NOT student_known THEN 'UNKNOWN_STUDENT'
                ELSE 'ACCEPTED' END AS route""",
    )
