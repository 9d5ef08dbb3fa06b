"""File system operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def list_scan_files(scan_df: DataFrame) -> DataFrame:
    """Return the `url` of each input file of a scan, reusing Spark's listing without leaving the JVM."""
    spark = scan_df.sparkSession
    urls = spark._jvm.scala.Predef.genericWrapArray(scan_df._jdf.inputFiles()).toList()
    url_dataset = spark._jsparkSession.createDataset(
        urls, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(url_dataset.toDF(), spark).toDF("url")


class Location:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path)
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        """Return whether the path is a folder."""
        return self._system.isDirectory(self._hadoop_path)

    def require(self) -> "Location":
        """Return this location, or raise `FileNotFoundError` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"input path does not exist: {self.path}")
        return self

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._hadoop_path).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._system.makeQualified(self._hadoop_path).depth()

    def names(self) -> list[str]:
        """Return the names of the entries in this folder."""
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._hadoop_path)
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file. Raise `FileExistsError` if it already exists."""
        temp_path = self._draft(text)
        if self.exists() or not self._system.rename(temp_path, self._hadoop_path):
            raise FileExistsError(self.path)

    def replace_text(self, text: str) -> None:
        """Overwrite a small UTF-8 file via a rename, so readers never see a partial write."""
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        rename_options = self._spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
        context = hadoop_fs.FileContext.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        context.rename(
            *map(self._system.makeQualified, (self._draft(text), self._hadoop_path)),
            rename_options,
        )

    def _draft(self, text: str):
        temp_path = self._hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return temp_path


class OwnedFolder(Location):
    """A uniquely named folder created by this process, and therefore safe for it to delete."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/ledgerscore-{uuid.uuid4().hex}")
        self._system.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._hadoop_path)
