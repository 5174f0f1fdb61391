"""File listing, renames and small-file I/O on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        apache = spark.sparkContext._jvm.org.apache
        self._path_of = apache.hadoop.fs.Path
        self._paths_of = apache.hadoop.fs.FileUtil.stat2Paths
        self._as_text = apache.commons.lang3.ArrayUtils.toString
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path_of(path).getFileSystem(hadoop_conf)
        self.path = self._files.makeQualified(self._path_of(path)).toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob, fetched from the JVM in bulk."""
        statuses = self._files.globStatus(self._child(pattern))
        if not statuses:
            return []
        joined_paths = self._as_text(self._paths_of(statuses))[1:-1]
        return f",{joined_paths}".split(f",{self.path}/")[1:]

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. Fails if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Fails rather than overwriting an existing target."""
        target = self._child(new_name)
        if self._files.exists(target):
            raise FileExistsError(f"{self.path}/{new_name} was written by another run")
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._child(name), target):
            raise OSError(f"{self.path}/{name} can't be moved to {new_name}")

    def remove(self, name: str) -> None:
        """Delete a path recursively. Callers must only pass paths they wrote in the current run."""
        self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._path_of(f"{self.path}/{name}")
