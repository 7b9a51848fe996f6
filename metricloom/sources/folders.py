"""File system helpers that use Spark's Hadoop configuration."""

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI (scheme and absolute path) that Spark resolves ``location`` to."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def get_file_sizes(spark: SparkSession, pattern: str) -> list[int]:
    """Return the size in bytes of each file that matches a glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return [status.getLen() for status in file_system.globStatus(path) or ()]


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.mkdirs(path)


def validate_overwrite_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path ``folder/name``, raising ``FileExistsError`` if it holds anything other than Spark output."""
    path = f"{folder}/{name}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if file_system.exists(hadoop_path):
        entries = [entry.rsplit("/", 1)[1] for entry in glob_paths(spark, f"{path}/*")]
        if file_system.isFile(hadoop_path) or not all(
            entry.startswith(("part-", "_", ".")) for entry in entries
        ):
            raise FileExistsError(
                f"{path} holds files that are not an earlier result, so it is left as it is."
            )
    return path
