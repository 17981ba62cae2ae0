"""Number arrays in a shared folder, written once by tasks and memory-mapped by workers."""

from __future__ import annotations

import io
import os
import tempfile
import uuid

import numpy as np


def _local(folder: str) -> str | None:
    path = folder.removeprefix("file://") if folder.startswith("file://") else folder.removeprefix("file:")
    return path if path.startswith("/") else None


def save(folder: str, name: str, array: np.ndarray) -> None:
    """Writes the array under a passing name first, so a retried or doubled task leaves one whole file."""
    passing = f"{name}.{uuid.uuid4().hex}"
    path = _local(folder)
    if path is not None:
        os.makedirs(path, exist_ok=True)
        with open(f"{path}/{passing}", "wb") as f:
            np.save(f, array)
        os.replace(f"{path}/{passing}", f"{path}/{name}.npy")
        return
    from pyarrow.fs import FileSystem

    fs, root = FileSystem.from_uri(folder)
    fs.create_dir(root, recursive=True)
    raw = io.BytesIO()
    np.save(raw, array)
    with fs.open_output_stream(f"{root}/{passing}") as f:
        f.write(raw.getbuffer())
    fs.move(f"{root}/{passing}", f"{root}/{name}.npy")


def mapped(folder: str, name: str) -> np.ndarray:
    """The array, paged in from its file as it is used; one in a remote store is copied for this worker first."""
    path = _local(folder)
    if path is not None:
        return np.load(f"{path}/{name}.npy", mmap_mode="r")
    from pyarrow.fs import FileSystem

    fs, root = FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{root}/{name}.npy") as f, tempfile.NamedTemporaryFile(suffix=".npy") as own:
        while part := f.read(8 << 20):
            own.write(part)
        own.flush()
        return np.load(own.name, mmap_mode="r")  # the mapping outlives the file's name


def exists(folder: str, name: str) -> bool:
    path = _local(folder)
    if path is not None:
        return os.path.exists(f"{path}/{name}.npy")
    from pyarrow.fs import FileSystem, FileType

    fs, root = FileSystem.from_uri(folder)
    return fs.get_file_info(f"{root}/{name}.npy").type == FileType.File


def packed(ascending: np.ndarray) -> bytes:
    """Ascending 64-bit numbers as their differences, byte place by byte place, which compresses well."""
    steps = np.diff(ascending, prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).reshape(-1), dtype=np.uint64)
