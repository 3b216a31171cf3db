"""Path operations for any file system accessible to the Spark session."""

from __future__ import annotations

from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed via the Hadoop FileSystem API with the session's credentials."""

    def __init__(
        self, spark: SparkSession, uri: str, parent: HadoopPath | None = None
    ) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._parent = parent

    def __truediv__(self, child: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.uri}/{child}", parent=self)

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _system(self):
        if self._parent is not None:
            return self._parent._system
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists. Failures such as permission errors are raised."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return sorted directory entry names, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to `target`, failing if `target` already exists."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, text: str) -> None:
        """Atomically create a file in this directory, failing if it already exists."""
        temp_path = self / f".{name}.{uuid4().hex}"
        stream = temp_path._system.create(temp_path._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_path.move_to(self / name)

    def show_copy(self, source: HadoopPath, name: str) -> None:
        """Atomically create or replace the file `name` in this directory with a copy of `source`.

        The copy is staged next to `source`, so this directory never holds an extra or partial file.
        """
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        # Avoid the local checksum sidecar file, since two files cannot be replaced atomically.
        is_local = self._system.getUri().getScheme() == "file"
        fs = self._system.getRawFileSystem() if is_local else self._system
        temp_path = hadoop.Path(source._path.getParent(), f".{uuid4().hex}")
        target = (self / name)._path
        hadoop.FileUtil.copy(fs, source._path, fs, temp_path, False, conf)
        self.make_folder()
        if not fs.rename(temp_path, target):
            rename_options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            rename_options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(fs.getUri(), conf)
            context.rename(temp_path, target, rename_options)
