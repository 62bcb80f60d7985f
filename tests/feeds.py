"""Test harness for file-based streams."""

from uuid import uuid4

import pyarrow.parquet as pq

from rollbook.sources.store import Store
from rollbook.streaming import runner
from tests import datasets


class StreamHarness:
    """Writes input files and restarts a stream from its checkpoint after each delivery."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.store_dir = str(folder / "store")

    def feed(self, name):
        (self.folder / name).mkdir(parents=True, exist_ok=True)
        return runner.read_parquet_stream(
            self.spark, self.folder / name, datasets.SPECS[name]
        )

    def deliver(self, start, **rows):
        for name, table_rows in rows.items():
            path = self.folder / name / f"{uuid4().hex}.parquet"
            pq.write_table(datasets.make_arrow_table(name, table_rows), path)
        start(self.store_dir, {"availableNow": True}).awaitTermination()
        return Store(self.spark, self.store_dir)
