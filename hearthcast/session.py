"""Session defaults, shipping the library to executors, and running actions side by side."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial, wraps
from importlib import resources
from typing import Any
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

from hearthcast.sources.storage import as_uri, get_work_folder, write_bytes

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The streams remember every request and hour, which is too much to keep on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Over TCP, each of the many short Python tasks can stall for 40 ms.
    "spark.python.unix.domain.socket.enabled": "true",
    # Recording a Python call site for every column makes wide queries several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8

_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_package_lock = threading.Lock()


def build_session(
    app_name: str = "hearthcast", settings: dict[str, str] | None = None
) -> SparkSession:
    """A session that splits skewed joins. Master and sizing are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, whether or not they have it installed."""
    with _package_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            pending = [(__package__, resources.files(__package__))]
            while pending:
                name, entry = pending.pop()
                if entry.is_dir():
                    pending.extend(
                        (f"{name}/{child.name}", child) for child in entry.iterdir()
                    )
                elif name.endswith(".py") and not name.endswith("_sql.py"):
                    archive.writestr(name, entry.read_bytes())
        path = f"{get_work_folder(spark)}/{__package__}-library.zip"
        write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(as_uri(spark, path).geturl())
        _contexts_with_package.add(spark.sparkContext)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions at the same time, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        running = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in running]


def map_concurrently[Key, Value](
    spark: SparkSession, keys: Iterable[Key], action: Callable[[Key], Value]
) -> dict[Key, Value]:
    """Run one action for each key, side by side."""
    keys = list(keys)
    return dict(
        zip(keys, run_concurrently(spark, *(partial(action, key) for key in keys)))
    )


def computed_once[Value](compute: Callable[[Any], Value]) -> Value:
    """Like ``cached_property``, but actions that run side by side wait for one computation instead of repeating it."""

    @wraps(compute)
    def value(owner: Any) -> Value:
        stored = vars(owner)
        with stored.setdefault(f"_{compute.__name__}_lock", threading.Lock()):
            if compute.__name__ not in stored:
                stored[compute.__name__] = compute(owner)
        return stored[compute.__name__]

    return property(value)
