"""SparkSession helpers with defaults tuned for these jobs. Any other session works too."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Micro-batches, iterations and retries reuse more plans than fit the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # On a local disk, the driver lists a few hundred directories faster than a listing job would.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}


def create_cluster_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Create a session for ``spark-submit``, which sets the master and the shared directory."""
    builder = SparkSession.builder.appName("sirenlake")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()


def create_local_session(
    cores: int = 8, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session with one shuffle partition per core."""
    sizing_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return create_cluster_session({**LOCAL_SPARK_CONF, **sizing_conf, **(conf or {})})


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    The final stage of a small aggregation leaves most executors idle; concurrent jobs can use them.
    """
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
