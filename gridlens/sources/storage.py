"""Read and write small files, such as commit records, on any file system configured for Spark."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gridlens.runtime import scratch_path


class Folder:
    """A directory accessed through the session's Hadoop configuration. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def setting(self, name: str) -> str | None:
        """Return a Hadoop configuration value for this directory's file system."""
        return self._fs.getConf().get(name)

    def names(self) -> list[str]:
        """List the directory's entry names in sorted order."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._fs.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str, draft_name: str) -> None:
        """Create a file atomically by writing the temporary file ``draft_name`` and renaming it."""
        temp_path = self._path_type(self._path, draft_name)
        target_path = self._path_type(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"Another writer has created {target_path.toString()}."
            )


@contextmanager
def briefly_stored(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` like :func:`runtime.materialize`, in a new temporary directory that is deleted on exit."""
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.mode("errorifexists").parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        temp_dir = Folder(spark, path)
        temp_dir._fs.delete(temp_dir._path, True)
