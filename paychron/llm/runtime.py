"""Cluster runtime helpers for Python worker setup, tokenizer files and scratch tables."""

import io
import os
from collections.abc import Callable
from contextvars import copy_context
from functools import wraps
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession

from paychron.sources.files import Files
from paychron.sources.workspace import materialize, new_scratch_path, scratch_scope

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 * 2**20

_shipped_contexts: WeakSet = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size unless already configured.

    By default a batch of texts can reach 64 MB, and a task holds several copies of it off-heap.
    The limit does not affect results.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    package_dir = Path(__file__).resolve().parents[1]
    # If the package is not a directory, it was loaded from an archive that Spark distributes.
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with ZipFile(archive, "w") as zip_file:
        for source in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'code')}.zip"
    fs = Files(spark, path)
    fs.create(path, archive.getvalue())
    fs.remove_own(path, at_exit=True)
    spark.sparkContext.addPyFile(fs.qualified(path))
    _shipped_contexts.add(spark.sparkContext)


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of the file `name` in `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def keeping_only_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate scratch tables."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope():
            return caller_context.run(materialize, build(*args, **kwargs))

    return wrapper
