"""Working folders inside the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from paychron.sources.files import Files

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paychron-"))
    return sc.getCheckpointDir()


def new_scratch_path(
    spark: SparkSession, prefix: str, parent: str | None = None
) -> str:
    """Return a unique path under `parent`, or under the shared directory by default."""
    parent = parent or f"{get_shared_root(spark).rstrip('/')}/paychron"
    return f"{parent}/{prefix}-{uuid4().hex}"


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Materialize `rows` as a scratch table that survives executor loss.

    Unlike a checkpoint, a Parquet table supports column pruning and metadata-only counts in later
    scans. It is deleted when the enclosing `scratch_scope` exits, or otherwise at application exit.
    It is read back with `spark`, by default the session of `rows`. `options` go to the writer.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.options(**options).parquet(path)
    fs, scope = Files(spark, path), _scope.get()
    if scope is None:
        fs.remove_own(path, at_exit=True)
    else:
        scope.callback(fs.remove_own, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Required for every micro-batch."""
    with ExitStack() as scope:
        token = _scope.set(scope)
        try:
            yield
        finally:
            _scope.reset(token)
