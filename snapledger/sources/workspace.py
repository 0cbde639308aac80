"""Scratch directories on storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from snapledger.errors import LedgerError, UnsafeOutputError
from snapledger.sources.files import Location


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise LedgerError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="snapledger-"))
    return sc.getCheckpointDir()


class Workspace:
    """A uniquely named directory created by this run. The library deletes nothing outside one."""

    def __init__(self, parent: Location, name: str) -> None:
        self.name = f"{name}-{uuid.uuid4().hex}"
        self.folder = parent / self.name
        self.folder.make_folder()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in this workspace so the result survives executor loss.

        Writing Parquet gives downstream steps accurate size statistics. A regular checkpoint
        propagates the size estimate instead, which iterative joins multiply until query planning
        hangs.
        """
        path = self.path(uuid.uuid4().hex)
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self, path: str | None = None) -> None:
        """Delete a path inside this workspace, or the entire workspace by default."""
        target = self.folder if path is None else Location(self.folder.spark, path)
        if not self.folder.holds(target):
            raise UnsafeOutputError(f"{target} was not made by this run")
        target.fs.delete(target.hadoop_path, True)
        target.fs.cancelDeleteOnExit(target.hadoop_path)


def create_scratch_workspace(spark: SparkSession, name: str) -> Workspace:
    """Create a workspace in the checkpoint directory, to be deleted when the application exits."""
    workspace = Workspace(Location(spark, shared_folder(spark)), f"snapledger-{name}")
    workspace.folder.fs.deleteOnExit(workspace.folder.hadoop_path)
    return workspace


def checkpoint_to_scratch(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in a scratch workspace that lasts until the application exits."""
    return create_scratch_workspace(rows.sparkSession, "checkpoint").keep(rows)
