"""Directory listings and small metadata files on any file system that Spark is configured to access."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._gateway = spark.sparkContext._gateway
        self._hadoop_path = self._hadoop.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def stamps(self) -> dict[str, tuple[int, int]]:
        """Return the size and modification time of each directory entry, keyed by name."""
        entries = self._files.listStatus(self._locate(""))
        return {
            entry.getPath().getName(): (entry.getLen(), entry.getModificationTime())
            for entry in entries
        }

    def list(self, name: str = "") -> list[str]:
        """Return the entry names in a subdirectory, or an empty list if it doesn't exist."""
        if not self.has(name):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._locate(name))
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a text file atomically."""
        stream = self._files.create(self._locate(f"{name}.draft"))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(f"{name}.draft", name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a completed temporary file to its final name, overwriting any existing file."""
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        file_context.rename(self._locate(temp_name), self._locate(name), options)

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
