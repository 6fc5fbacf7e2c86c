"""Track the files a job has ingested, recording them in the same commit as their rows."""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa

from smeltery.sinks.layout import Layout
from smeltery.sinks.warehouse import Transaction, Snapshot


class FileLedger(NamedTuple):
    """A table of ingested paths, the same size as the file listing that Spark already holds."""

    table: str

    def paths(self, snapshot: Snapshot) -> set[str]:
        if self.table not in snapshot:
            return set()
        return {row.path for row in snapshot.read(self.table).collect()}

    def add(self, txn: Transaction, paths: Sequence[str]) -> None:
        if paths:
            paths_df = txn.spark.createDataFrame(pa.table({"path": paths}))
            txn.append(Layout(self.table), paths_df.coalesce(1))
