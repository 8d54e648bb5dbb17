"""Binary files in the shared folder of a cluster, written and read by tasks."""

from __future__ import annotations

from contextlib import contextmanager

from pyarrow import fs


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":/" in path else f"file://{path}")


@contextmanager
def write_once(path: str):
    """A new binary file at ``path``, which must be a name that no other attempt uses."""
    store, place = _resolve(path)
    store.create_dir(place.rpartition("/")[0], recursive=True)
    with store.open_output_stream(place, compression=None) as out:
        yield out


def open_read(path: str):
    store, place = _resolve(path)
    return store.open_input_file(place)
