"""Files that tasks write and read themselves, on any store that Arrow can reach."""

import gzip
import uuid

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext


class SharedFolder:
    """A task's view of a shared folder. It keeps the file that it last read open."""

    def __init__(self, uri: str):
        self._store, self._path = pyarrow.fs.FileSystem.from_uri(uri)
        self._open_name, self._open_file = None, None

    @staticmethod
    def new_name() -> str:
        """A file name that no other attempt at this task uses, so a retry overwrites nothing."""
        return f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:16]}"

    def create(self, name: str) -> pa.NativeFile:
        self._store.create_dir(self._path)
        return self._store.open_output_stream(
            f"{self._path}/{name}", None, buffer_size=2**20
        )

    def read(self, name: str) -> bytes:
        with self._store.open_input_file(f"{self._path}/{name}") as file:
            return file.read()

    def read_member(self, name: str, offset: int, length: int) -> bytes:
        """The content of one gzip member, fetched with a single range read."""
        if name != self._open_name:
            self._open_file = self._store.open_input_file(f"{self._path}/{name}")
            self._open_name = name
        return gzip.decompress(self._open_file.read_at(length, offset))
