"""File utilities for any Hadoop-compatible file system."""

from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_input_files(df: DataFrame) -> list[str]:
    """Return the paths of a DataFrame's input files."""
    return [unquote(uri) for uri in df.inputFiles()]


def read_parquet_columns(spark: SparkSession, path: str) -> list[str]:
    """Read the column names from a Parquet file's footer without triggering a Spark job."""
    _, hadoop_path = resolve_hadoop_path(spark, path)
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
    return [
        field.getName() for field in footer.getFileMetaData().getSchema().getFields()
    ]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint a path by size and modification time to detect changes without reading data."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = fs.globStatus(hadoop_path) or []
    n_bytes = sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )
    last_modified = max(
        (status.getModificationTime() for status in statuses), default=0
    )
    return f"{path}: {n_bytes} bytes, modified {last_modified}"


def list_names_descending(spark: SparkSession, directory: str) -> Iterator[str]:
    """Lazily yield a directory's entry names in descending order, or nothing if it is missing."""
    fs, pattern = resolve_hadoop_path(spark, f"{directory}/*")
    sorted_statuses = fs.globStatus(pattern) or []
    return (status.getPath().getName() for status in reversed(sorted_statuses))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, failing without overwriting if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
