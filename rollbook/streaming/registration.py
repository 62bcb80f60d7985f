"""Streaming job that processes registration requests as they arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollbook.plans.registration import keyed_state
from rollbook.plans.registration.allocation import DEFAULT_POLICY, AllocationPolicy
from rollbook.plans.registration.ledger import stage_batch
from rollbook.sources.store import Store
from rollbook.sources.tables import Folder
from rollbook.streaming.runner import Trigger, start_stream


def start_registration(
    requests: DataFrame,
    store_dir: Folder,
    trigger: Trigger = None,
    terms: AllocationPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Process each request exactly once, in arrival order, against the store's tables.

    Decisions and new enrollment and waitlist rows are committed after each micro-batch and are
    visible to the next. A late request is processed on arrival and never changes earlier decisions.

    The first micro-batch sorts the tables by course and computes seat counts. Later batches read
    only the key ranges covering their courses and students, until another job modifies the tables.
    """
    arrival_order_policy = replace(terms, order_by="received_at")

    def process_batch(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        keyed_state.prepare(store, terms)
        stage_batch(store, batch_df, f"stream-{batch_id}", arrival_order_policy)

    return start_stream(requests, store_dir, "registration", process_batch, trigger)
