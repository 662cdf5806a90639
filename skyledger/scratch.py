"""Intermediate tables materialized in the cluster's shared folder, so that they survive executor loss."""

import functools
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, ParamSpec
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from skyledger.filesystem import ManagedDirectory

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_temp_table_scope: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "temporary_tables", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, ManagedDirectory] = (
    WeakKeyDictionary()
)

P = ParamSpec("P")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the shared folder."""
    return ManagedDirectory(spark, get_shared_folder(spark), label).path


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a Parquet table and read it back, using ``session`` if given.

    This truncates the lineage, freezes non-deterministic values, and gives the optimizer accurate size
    statistics. The table exists until it is dropped or the enclosing :func:`temporary_tables` block exits.
    """
    spark = session or rows.sparkSession
    folder = ManagedDirectory(spark, get_shared_folder(spark), "stage")
    if (temp_folders := _temp_table_scope.get()) is not None:
        temp_folders.append(folder)
    rows.write.parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return table-level metrics observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return materialized_df, observation.get


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`. They must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.remove()


@contextmanager
def temporary_tables() -> Iterator[list[ManagedDirectory]]:
    """On exit, delete the tables materialized inside the block or decorated function."""
    temp_folders: list[ManagedDirectory] = []
    token = _temp_table_scope.set(temp_folders)
    try:
        yield temp_folders
    finally:
        _temp_table_scope.reset(token)
        for folder in temp_folders:
            folder.remove()


def releases_spent_tables(func: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to delete the tables it materializes, except those that its result reads."""

    @functools.wraps(func)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with temporary_tables() as temp_folders:
            result_df = func(*args, **kwargs)
            scanned_names = (
                set(_iter_scanned_folders(result_df)) if temp_folders else set()
            )
            retained_folders = [
                folder for folder in temp_folders if folder.name in scanned_names
            ]
            temp_folders[:] = [
                folder for folder in temp_folders if folder.name not in scanned_names
            ]
        if (outer_scope := _temp_table_scope.get()) is not None:
            outer_scope.extend(retained_folders)
        return result_df

    return wrapper


def _iter_scanned_folders(rows: DataFrame) -> Iterator[str]:
    """Yield the names of the folders scanned by the logical plan, including its subqueries."""

    def seq_to_list(scala_seq) -> list:
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    plan = rows._jdf.queryExecution().analyzed()
    for subplan in [plan, *seq_to_list(plan.subqueriesAll())]:
        for leaf in seq_to_list(subplan.collectLeaves()):
            if (
                leaf.nodeName() == "LogicalRelation"
                and "HadoopFsRelation" in leaf.relation().getClass().getName()
            ):
                yield from (
                    path.getName()
                    for path in seq_to_list(leaf.relation().location().rootPaths())
                )
