"""Fingerprint input files to detect whether they changed after results were built from them."""

import hashlib
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame

from shelfcast.sources.files import Folder


class InputsChangedError(ValueError):
    """Raised when a job cannot resume because its stored results were built from different inputs."""


def require_same_inputs(root: str, **tables: DataFrame) -> None:
    """Record each table's fingerprint under ``root``, and raise if an earlier run recorded a different one."""
    for name, df in tables.items():
        fingerprint_dir = Folder(df.sparkSession, f"{root}/_inputs")
        current_fingerprint = fingerprint(df)
        if not fingerprint_dir.has(name):
            fingerprint_dir.write_text(name, current_fingerprint)
        elif fingerprint_dir.read_text(name) != current_fingerprint:
            raise InputsChangedError(
                f"{name} changed since the results in {root} were built; use a new folder"
            )


def fingerprint(df: DataFrame) -> str:
    """Hash the name, size and modification time of every input file of ``df``."""
    names_by_dir = defaultdict(list)
    for uri in df.inputFiles():
        parent, _, name = unquote(uri).rpartition("/")
        names_by_dir[parent].append(name)
    files = []
    for parent, file_names in names_by_dir.items():
        file_stats = Folder(df.sparkSession, parent).stamps()
        files += [(name, *file_stats[name]) for name in file_names]
    return hashlib.sha256(repr(sorted(files)).encode()).hexdigest()
