"""Session construction, table loading and shared output locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Tables of a data folder, one Parquet file each.
TABLE_NAMES = (
    "shipment_rows",
    "shipment_export",
    "stock_counts",
    "bom_parts",
    "product_assemblies",
    "assembly_components",
    "item_links",
    "item_stock",
    "list_files",
    "saved_models",
    "alert_state",
    "saved_ensembles",
    "saved_trees",
)


def build_session(app_name: str = "stockwise", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    Adaptive execution re-plans joins at run time (broadcasting only sides
    measured below the broadcast threshold), coalesces small shuffle
    partitions and splits skewed ones.  Timestamps are naive, so the session
    time zone is pinned to UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Per-job checkpoints of shared tables are removed once no longer referenced.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


# Spark hands rows to Python ten thousand at a time unless told how many bytes a batch may hold.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Bound the memory of the batches that Python works on, if no bound is set."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the input tables of one data folder.

    Each table is read at most once per instance, so a job that uses a table
    in several branches scans it through one logical relation.
    """

    def __init__(self, spark: SparkSession, data_dir: str, given: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        # Tables handed in take the place of those in the folder.
        self._cache: dict[str, DataFrame] = dict(given or {})

    def replaced(self, **tables: DataFrame) -> Tables:
        """The same tables with some of them replaced."""
        return Tables(self.spark, self.data_dir, {**self._cache, **tables})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Jobs never fall back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs "
            "that write tables")
    return root.rstrip("/")


def new_output_path(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the shared root for one run of one job.

    Every run writes to a new path, so a retried or replayed run never
    overwrites what an earlier reader may still be using.
    """
    return f"{checkpoint_root(spark)}/stockwise/{kind}/{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a table and return it read back, which also cuts its lineage."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors by shipping it as a zip.

    Equivalent to passing it with ``--py-files``; clusters that install the
    package on their executors do not need this.  Done once per session.
    """
    import os
    import tempfile
    import zipfile

    app_id = spark.sparkContext.applicationId
    if app_id in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    fd, zip_path = tempfile.mkstemp(prefix="stockwise-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(zip_path, "w") as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(zip_path)
    _SHIPPED.add(app_id)
