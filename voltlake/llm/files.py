"""Files of the shared folder, opened inside tasks for writing and for reading ranges."""

from __future__ import annotations

import os

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Spark path or URI, and the path on it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path if "://" in path else f"file://{os.path.abspath(path)}")


class NewFile:
    """A file that appears under its name only once it is complete.

    A task that runs again writes the same bytes under the same name, so a lost or a
    doubled attempt does no harm.
    """

    def __init__(self, folder: str, name: str, attempt: int):
        self.system, place = locate(folder)
        self.system.create_dir(place, recursive=True)
        self.path, self.draft = f"{place}/{name}", f"{place}/_{name}.{attempt}"
        self.out, self.size = self.system.open_output_stream(self.draft), 0

    def write(self, data: bytes) -> int:
        """Append bytes; returns where they begin."""
        self.out.write(data)
        self.size += len(data)
        return self.size - len(data)

    def close(self) -> None:
        self.out.close()
        self.system.move(self.draft, self.path)
