"""Folder operations on any file system Spark supports, using the Hadoop FileSystem API."""

from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder identified by a path or URI. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self.spark = spark
        self._is_temporary = False

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def create(self) -> None:
        self._fs.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, excluding those Spark treats as hidden."""
        statuses = self._fs.listStatus(self._location) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def first(self, pattern: str) -> str | None:
        """Return the name of the first entry matching the glob pattern, or None if nothing matches."""
        matches = self._fs.globStatus(self._location.suffix(f"/{pattern}"))
        return matches[0].getPath().getName() if matches else None

    def matching(self, pattern: str) -> list["Folder"]:
        """Return the subfolders matching the glob pattern, including hidden ones."""
        matches = self._fs.globStatus(self._location.suffix(f"/{pattern}"))
        return [self / match.getPath().getName() for match in matches or ()]

    def move_to(self, target: "Folder") -> None:
        if not self._fs.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def create_temporary(self) -> None:
        """Create the folder and register it for deletion on application exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._fs.deleteOnExit(self._location)
        self._is_temporary = True

    def discard(self) -> None:
        """Delete the folder immediately. Raise unless this instance created it with ``create_temporary``."""
        if not self._is_temporary:
            raise PermissionError(f"{self.path} is not a temporary folder of this run")
        self._fs.cancelDeleteOnExit(self._location)
        self._fs.delete(self._location, True)

    @cached_property
    def _location(self) -> JavaObject:
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _fs(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each of a DataFrame's input files, without copying the listing from the JVM to Python."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    listing = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(listing.toDF(), spark).toDF("path")
