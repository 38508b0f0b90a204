"""SparkSession defaults and scratch storage shared by all executors."""

import tempfile
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.folders import ScratchFolder

# RocksDB keeps streaming state on disk and reads it by key. Changelog checkpointing uploads only each batch's changes.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

DEFAULTS = STATE_STORE | {
    "spark.ui.enabled": "false",
    # Spark renders the plan description for the UI on every AQE update, even when the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads, batches and passes repeat their plans, and a single one fills the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Options for writes that do not need a _SUCCESS marker to signal completion.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_current_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()
_saved_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults; `settings` override them."""
    builder = SparkSession.builder.appName("holdfast").config(
        map=DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Create a new session with the config of `spark`, overridden by `settings`. The original is not modified."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in (spark.conf.getAll | settings).items():
        if inherited_conf.get(name) != value and (
            name in settings or session.conf.isModifiable(name)
        ):
            session.conf.set(name, value)
    return session


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back to a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_temp_folder()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder in the shared folder, kept until the active `scratch_scope` (or else the application) exits."""
    return _create_scoped_folder(spark).location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so they do not accumulate across repeated runs."""
    scope_folders = []
    token = _current_scope.set(scope_folders)
    try:
        yield
    finally:
        _current_scope.reset(token)
        for folder in scope_folders:
            folder.discard()


@contextmanager
def alongside(spark: SparkSession, *steps: Callable[[], object]) -> Iterator[None]:
    """Run `steps` concurrently with the block, so independent writes overlap with it.

    The steps inherit the caller's job group and `scratch_scope`. Exiting the block waits for all of them and
    raises if any failed, so subsequent code can rely on their completion.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        yield
    for future in futures:
        future.result()


def materialize(
    df: DataFrame,
    target_session: SparkSession | None = None,
    split_by: str | None = None,
) -> DataFrame:
    """Compute `df` once, write it to Parquet in the shared folder and return a DataFrame that reads it back.

    The output survives executor loss and gives later joins accurate size statistics. Upstream shuffle files are
    cleaned up immediately, so shuffle disk usage is limited to one step rather than the whole job. The result
    belongs to `target_session`, which defaults to the session of `df`. `split_by` names a low-cardinality column
    to partition the output by, so filters on it benefit from partition pruning.
    """
    spark = target_session or df.sparkSession
    folder = _create_scoped_folder(spark)
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.options(**NO_SUCCESS_FILE).parquet(
            f"{folder.location}/rows", partitionBy=split_by
        )
    materialized = spark.read.schema(df.schema).parquet(f"{folder.location}/rows")
    _materialized_folders[materialized] = folder
    return materialized


def materialize_and_clean_up(compute: Callable[..., DataFrame], *args) -> DataFrame:
    """Materialize the result of `compute(*args)` and delete its intermediate materializations."""
    with scratch_scope():
        materialized = materialize(compute(*args))
        _current_scope.get().remove(_materialized_folders[materialized])
    if (scope_folders := _current_scope.get()) is not None:
        scope_folders.append(_materialized_folders[materialized])
    return materialized


def release(df: DataFrame) -> None:
    """Delete the files backing a `materialize` result, which must not be read again. No-op for other DataFrames."""
    if folder := _materialized_folders.pop(df, None):
        folder.discard()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query. The last thread to exit restores the original setting."""
    with _settings_lock:
        _saved_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, _saved_settings[spark].pop())


def _create_scoped_folder(spark: SparkSession) -> ScratchFolder:
    folder = ScratchFolder(spark, get_shared_folder(spark))
    if (scope_folders := _current_scope.get()) is not None:
        scope_folders.append(folder)
    return folder


@cache
def _local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='holdfast-')}"
