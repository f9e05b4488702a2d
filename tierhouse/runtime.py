"""Session setup, shared scratch space, size estimation and concurrent execution."""

import atexit
import gc
import logging
import shutil
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from typing import Any, NamedTuple, TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

log = logging.getLogger(__name__)

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CHECKPOINT_BYTES = 8 * 2**20
MAX_CONCURRENT_STEPS = 8
# Observed metrics are delivered by a listener event, which an overloaded application may drop.
OBSERVATION_TIMEOUT_SECONDS = 10

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Rows expand to tens of times their compressed size during sorts and aggregations. These settings cap the
# file and shuffle input per task during a load, as well as the estimated cost of opening a file.
SPLIT_BYTES = 16 * 2**20
TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": SPLIT_BYTES // 2,
    "spark.sql.files.openCostInBytes": SPLIT_BYTES // 32,
}
# Input file bytes per initial shuffle partition during a load. AQE coalesces partitions that turn out small.
FILE_BYTES_PER_PARTITION = 4 * 2**20
_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# A Python worker holds a few batches at once, and by default one batch of vectors is tens of megabytes.
PYTHON_BATCH_BYTES = 4 * 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


class _Stage(NamedTuple):
    """The directory this process created for a materialized stage, and the metrics observed while writing it."""

    folder: str
    figures: dict[str, str]
    observation: Observation


# Only stages registered here are ever released.
_stages: WeakKeyDictionary[DataFrame, _Stage] = WeakKeyDictionary()
_temporary_stages: ContextVar[list[DataFrame]] = ContextVar("temporary stages")
# Per session: the number of active ``bounded_tasks`` blocks and the original settings to restore.
_bounded_sessions: dict[str, tuple[int, dict[str, str | None]]] = {}
_bounded_sessions_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. They are optional and do not affect results."""
    builder = SparkSession.builder.appName("tierhouse").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder that lasts as long as the process.
    On a cluster such a folder would exist on one machine only, so there the setting is required.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tierhouse-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, *, as_parquet: bool = False, **figures: str
) -> DataFrame:
    """Compute ``df`` once and write it to the shared directory, where it survives executor loss.

    Small results are checkpointed. Others are written as Parquet, which compresses them and gives
    Spark accurate size statistics. A checkpoint would keep the old estimate, which each join in a loop
    multiplies until planning stalls. The row count, the size (if cheap to measure) and any SQL aggregates
    in ``figures`` are observed during the write, so ``get_stage_metric`` can return them without a job.
    """
    spark = df.sparkSession
    observation = Observation()
    figures["rows"] = "count(*)"
    if _is_cheap_to_measure(df.schema):
        figures["bytes"] = _total_bytes_sql(df.schema)
    observed_df = df.observe(
        observation,
        *(F.expr(f"{aggregate} AS `{name}`") for name, aggregate in figures.items()),
    )
    if not as_parquet and estimate_size_bytes(df) <= MAX_CHECKPOINT_BYTES:
        get_shared_dir(spark)
        stage = observed_df.checkpoint()
        stage_dir = (
            stage._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
    else:
        stage_dir = new_scratch_path(spark, "stage")
        observed_df.write.parquet(stage_dir)
        stage = spark.read.schema(df.schema).parquet(stage_dir)
    _stages[stage] = _Stage(stage_dir, figures, observation)
    _temporary_stages.get([]).append(stage)
    return stage


def get_stage_metric(stage: DataFrame, name: str) -> Any:
    """Return a metric observed by ``materialize``, recomputing it if Spark did not report it."""
    _, metric_exprs, observation = _stages[stage]
    metrics = observed_figures(observation)
    return metrics[name] if metrics else stage.selectExpr(metric_exprs[name]).first()[0]


def row_count(df: DataFrame) -> int:
    """Return the row count, using the observed metric to avoid a job if ``df`` came from ``materialize``."""
    return get_stage_metric(df, "rows") if df in _stages else df.count()


def observed_figures(observation: Observation) -> dict[str, Any] | None:
    """Return the metrics observed by a completed action, or None if Spark does not report them."""
    deadline = time.monotonic() + OBSERVATION_TIMEOUT_SECONDS
    future = observation._jo.future()
    while not future.isCompleted():
        if time.monotonic() > deadline:
            return None
        time.sleep(0.002)
    return observation.get if observation._jo.getRow().length() else None


def release_stages(*stages: DataFrame) -> None:
    """Delete the files of ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for stage in stages:
        if stage_info := _stages.pop(stage, None):
            sc = stage.sparkSession.sparkContext
            path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(stage_info.folder)
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def temporary_stages() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release all stages materialized in this block on exit, except those passed to the yielded function.

    Ownership of a retained stage moves to the enclosing block, if there is one.
    """
    block_stages = []
    parent_stages = _temporary_stages.get([])

    def retain_stage(stage: DataFrame) -> DataFrame:
        block_stages.remove(stage)
        parent_stages.append(stage)
        return stage

    token = _temporary_stages.set(block_stages)
    try:
        yield retain_stage
    finally:
        _temporary_stages.reset(token)
        release_stages(*block_stages)


def reclaim_memory(spark: SparkSession) -> None:
    """Free memory left by finished jobs in this process and its JVM. Call between the steps of a long run.

    Spark cleans up broadcasts and shuffle files only when their handles are garbage collected. The JVM
    also retains freed native memory until its native heap is trimmed, which older JVMs do not support.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    gateway = spark.sparkContext._gateway
    java_lang = gateway.jvm.java.lang
    java_lang.System.gc()
    # Py4J cannot access the MBean server's implementation class, so invoke it through its interface.
    methods = java_lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    command = gateway.new_array(java_lang.Object, 4)
    command[0] = gateway.jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    command[1] = "systemTrimNativeHeap"
    with suppress(Py4JJavaError):
        log.debug(
            invoke_method.invoke(
                java_lang.management.ManagementFactory.getPlatformMBeanServer(), command
            )
        )


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and no Python worker has to deserialize it."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, based on its file sizes, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


@contextmanager
def bounded_tasks(df: DataFrame) -> Iterator[None]:
    """Cap partition sizes in this block, so a larger ``df`` uses more tasks instead of larger ones that spill.

    Size settings are only ever lowered. They apply to the whole session, and the original settings are
    restored when the last concurrent block exits.
    """
    spark = df.sparkSession
    scan_sizes = _get_scan_sizes(df)
    if None not in scan_sizes and sum(scan_sizes) <= FILE_BYTES_PER_PARTITION:
        yield
        return
    session_id = spark._jsparkSession.sessionUUID()
    with _bounded_sessions_lock:
        overrides = {
            name: min(limit, _get_setting_bytes(spark, name))
            for name, limit in TASK_SIZE_SETTINGS.items()
        }
        num_partitions = int(
            spark.conf.get(_PARTITIONS_SETTING, None)
            or spark.conf.get("spark.sql.shuffle.partitions")
        )
        overrides[_PARTITIONS_SETTING] = max(
            num_partitions, sum(filter(None, scan_sizes)) // FILE_BYTES_PER_PARTITION
        )
        ref_count, original_conf = _bounded_sessions.get(session_id) or (
            0,
            {name: spark.conf.get(name, None) for name in overrides},
        )
        _apply_settings(spark, overrides)
        _bounded_sessions[session_id] = ref_count + 1, original_conf
    try:
        yield
    finally:
        with _bounded_sessions_lock:
            ref_count, original_conf = _bounded_sessions.pop(session_id)
            if ref_count > 1:
                _bounded_sessions[session_id] = ref_count - 1, original_conf
            else:
                _apply_settings(spark, original_conf)


def limit_python_batches(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python workers at ``PYTHON_BATCH_BYTES``. Results are unaffected.

    The limit stays set because DataFrames are evaluated lazily, after the call that built them has returned.
    """
    spark.conf.set(
        _BATCH_SETTING,
        min(PYTHON_BATCH_BYTES, _get_setting_bytes(spark, _BATCH_SETTING)),
    )


def _get_scan_sizes(df: DataFrame) -> list[int | None]:
    """Return the size in bytes of each file scan in ``df``, with None for unknown sizes."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return [
        None if size == default_size else size
        for size in (int(scan.stats().sizeInBytes()) for scan in scans)
    ]


def _get_setting_bytes(spark: SparkSession, name: str) -> int:
    entry = getattr(
        spark._jvm, "org.apache.spark.internal.config.ConfigEntry"
    ).findEntry(name)
    return spark._jsparkSession.sessionState().conf().getConf(entry)


def _apply_settings(spark: SparkSession, settings: dict[str, int | str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark would broadcast ``df`` automatically, based on its size estimate."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def fits_broadcast(df: DataFrame, part_of: DataFrame | None = None) -> bool:
    """Whether the rows of ``df``, uncompressed, are within ``spark.sql.autoBroadcastJoinThreshold``.

    File sizes can understate repetitive data a hundredfold, so a table that looks small is measured.
    A stage was measured when it was written, which also settles the matter for any ``part_of`` it.
    """
    limit = _get_broadcast_threshold(df.sparkSession)
    if _has_size_metric(df):
        return get_stage_metric(df, "bytes") <= limit
    if (
        part_of is not None
        and _has_size_metric(part_of)
        and get_stage_metric(part_of, "bytes") <= limit
    ):
        return True
    return (
        is_auto_broadcastable(df)
        and df.coalesce(1).selectExpr(_total_bytes_sql(df.schema)).collect()[0][0]
        <= limit
    )


def _has_size_metric(df: DataFrame) -> bool:
    return df in _stages and "bytes" in _stages[df].figures


def _is_cheap_to_measure(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_is_cheap_to_measure(field.dataType) for field in kind)
    if isinstance(kind, ArrayType):
        return not isinstance(kind.elementType, _VARIABLE_WIDTH_TYPES)
    return not isinstance(kind, MapType)


def _total_bytes_sql(schema: StructType) -> str:
    """Build a SQL aggregate for the total row size: eight bytes per value plus any variable-width data."""

    def struct_size_sql(fields: StructType, prefix: str = "") -> str:
        columns = (
            (f"{prefix}`{field.name.replace('`', '``')}`", field.dataType)
            for field in fields
        )
        size_exprs = (
            value_size_sql(column, kind)
            for column, kind in columns
            if isinstance(kind, _VARIABLE_WIDTH_TYPES)
        )
        return " + ".join([f"{8 * len(fields)}L", *size_exprs])

    def value_size_sql(column: str, kind: DataType) -> str:
        if isinstance(kind, StructType):
            return struct_size_sql(kind, f"{column}.")
        if isinstance(kind, ArrayType) and _is_cheap_to_measure(kind):
            return f"8L * coalesce(array_size({column}), 0)"
        return f"coalesce(octet_length(string({column})), 0)"

    return f"coalesce(sum({struct_size_sql(schema)}), 0)"


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently, wait for all of them, then raise the first failure, if any."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
