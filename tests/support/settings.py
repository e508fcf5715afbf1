"""Context managers that override Spark session config or inject write failures."""

import itertools
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

from almoner.sources.versions import VersionedFolder


@contextmanager
def session_settings(spark, settings):
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_while_writing(output, nth=1):
    """Fail the `nth` write to `output`, leaving a corrupt file and no completion marker."""
    original_add = VersionedFolder.add
    write_counter = itertools.count(1)

    def write_partial_and_fail(path):
        Path(path).mkdir(parents=True)
        (Path(path) / "part-00000.parquet").write_bytes(b"PAR1")
        raise RuntimeError("stopped on purpose")

    def patched_add(folder, kind, stamp, write):
        should_fail = (
            Path(folder.location.path).name == output and next(write_counter) == nth
        )
        return original_add(
            folder, kind, stamp, write_partial_and_fail if should_fail else write
        )

    with mock.patch.object(VersionedFolder, "add", patched_add):
        yield
