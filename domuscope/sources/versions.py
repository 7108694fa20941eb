"""Versioned output folders that make writes atomic without deleting data.

Each write goes to a new subfolder and is committed once its ``_SUCCESS`` marker exists. A failed
job therefore leaves the previous output readable, and readers never see partial writes. Concurrent
writers to the same folder are not supported.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from domuscope.sources.files import SharedPath

_SUCCESS_MARKER = "_SUCCESS"
_METADATA_FILE = "model.json"
_VERSION_NAME_PATTERN = re.compile(r"(\d{8})-([a-z]+)(?:-(\w+))?")


@dataclass(frozen=True)
class Version:
    """A single versioned write. ``tag`` identifies its input, so that a restarted job can recognise it."""

    path: str
    number: int
    kind: str
    tag: str | None


def _list_all_versions(spark: SparkSession, folder: str) -> list[Version]:
    matches = filter(
        None, map(_VERSION_NAME_PATTERN.fullmatch, SharedPath(spark, folder).names())
    )
    return [
        Version(f"{folder}/{match[0]}", int(match[1]), match[2], match[3])
        for match in matches
    ]


def list_committed_versions(spark: SparkSession, folder: str) -> Iterator[Version]:
    """Yield the committed versions in ``folder``, newest first."""
    for version in reversed(_list_all_versions(spark, folder)):
        if SharedPath(spark, f"{version.path}/{_SUCCESS_MARKER}").exists():
            yield version


def next_version(
    spark: SparkSession, folder: str, kind: str, tag: str | None = None
) -> Version:
    """Return the next version to write, numbered after all existing versions, including uncommitted ones."""
    number = 1 + max(
        (version.number for version in _list_all_versions(spark, folder)), default=0
    )
    name = "-".join(filter(None, [f"{number:08d}", kind, tag]))
    if not _VERSION_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"a tag may hold only letters, digits and underscores, not {tag!r}"
        )
    return Version(f"{folder}/{name}", number, kind, tag)


def commit_with_metadata(spark: SparkSession, version: Version, metadata: dict) -> None:
    """Write ``metadata`` as JSON and commit ``version``. Any tables in the version must be written first."""
    version_path = SharedPath(spark, version.path)
    (version_path / _METADATA_FILE).create_file(json.dumps(metadata).encode())
    (version_path / _SUCCESS_MARKER).create_file()


def read_version_metadata(spark: SparkSession, version: Version) -> dict:
    return json.loads(
        SharedPath(spark, f"{version.path}/{_METADATA_FILE}").read_bytes()
    )
