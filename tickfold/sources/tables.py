"""Batch and streaming readers for the tables in a data directory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tickfold.commits import COMMIT_PREFIX, CommitListing, contains_only_commits
from tickfold.folder import Folder
from tickfold.functions.columns import any_of
from tickfold.schemas import TABLES
from tickfold.session import task_count

BATCH_BYTES_PER_TASK = 256 * 1024 * 1024

# Splitting a partition across more tasks than this would turn a small batch into many tiny files.
MAX_REPARTITION_FACTOR = 8

# By default, a file stream silently skips files a week older than the newest it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_files(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the columns of ``schema`` from a Parquet file or folder, regardless of partitioning."""
    df = load_parquet(spark, spark.read.options(**options or {}), path, schema)
    return df.select(StructType.fromDDL(schema).names)


def read_committed(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of a tickfold table with the schema it was written with."""
    return spark.read.option("recursiveFileLookup", True).parquet(
        *_list_committed_paths(Folder(spark, path))
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Also supports tables written by tickfold jobs."""
    path = table_path(data_dir, name)
    if name != "latest_index":
        return read_files(spark, path, TABLES[name])
    index = read_files(spark, path, f"{TABLES[name]}, timestamp timestamp")
    return index.withColumn("quoted_at", coalesce("quoted_at", "timestamp")).drop(
        "timestamp"
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if needed to parallelize JSON parsing."""
    return spread(read_table(spark, data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle; return larger scans unchanged.

    JSON compresses so well that a file too small to split can still be expensive to parse.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if 0 < 2 * n_partitions <= cores:
        return df.repartition(min(cores, MAX_REPARTITION_FACTOR * n_partitions))
    return df


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from query plans."""
    struct_type = (
        schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    )
    empty_df = spark.range(0).filter(lit(False))
    return empty_df.select(lit(None).cast(struct_type).alias("row")).select("row.*")


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``path`` in micro-batches small enough to cache.

    Batch size scales with the number of tasks, unless ``options`` sets ``maxBytesPerTrigger``
    or ``maxFilesPerTrigger``. Files are processed in arrival order.
    """
    options = dict(options or {})
    if "maxFilesPerTrigger" not in options:
        options.setdefault(
            "maxBytesPerTrigger", str(BATCH_BYTES_PER_TASK * task_count(spark))
        )
    df = load_parquet(
        spark,
        spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS | options),
        path,
        schema,
    )
    return df.select(StructType.fromDDL(schema).names)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's files as they arrive, for jobs that tolerate out-of-order rows."""
    return stream_files(spark, table_path(data_dir, name), TABLES[name])


def read_indexed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored latest-quote index with the column names that the index jobs use."""
    return read_table(spark, data_dir, "latest_index").withColumnRenamed(
        "quoted_at", "timestamp"
    )


def load_parquet(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: str,
    files: Sequence[str] = (),
) -> DataFrame:
    """Load the Parquet files under ``path`` recursively, or only the given ``files`` among them.

    Hive-style folders such as ``topic=`` become partition columns. For a tickfold table, a batch
    reader loads only the current commits. A stream excludes the commits abandoned so far, and
    fails to start while a commit is only partially copied.
    """
    folder = Folder(spark, path)
    names = folder.names()
    is_partitioned = any(
        "=" in name and not name.startswith(COMMIT_PREFIX) for name in names
    )
    reader = reader.schema(schema).option("recursiveFileLookup", not is_partitioned)
    if files:
        return (reader.option("basePath", path) if is_partitioned else reader).parquet(
            *files
        )
    if not (names and contains_only_commits(names)):
        return reader.parquet(path)
    if isinstance(reader, DataFrameReader):
        return reader.parquet(*_list_committed_paths(folder))
    commits = CommitListing(folder)
    file_path = col("_metadata.file_path")
    if commits.unfinished:
        raise RuntimeError(f"a write to {path} is unfinished; run its writer first")
    return reader.parquet(path).filter(
        ~any_of(file_path.contains(name) for name in commits.abandoned)
    )


def _list_committed_paths(folder: Folder) -> list[str]:
    return [f"{folder.path}/{name}" for name in CommitListing(folder).current()]
