"""Tables whose changes rewrite only the files that they touch, and that concurrent writers can't overwrite.

A table is a folder of Parquet files and a list of files for each version. A change writes
new files, then commits a new version that lists these and all untouched ones. The commit only succeeds
if no other writer has committed that version in the meantime, so a change is never based on rows that
are out of date. Readers see one whole version; a writer that fails leaves files that no version lists.
Files of earlier versions stay, for readers that still use them; expiring them is up to the operator.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class ConcurrentChange(RuntimeError):
    """Another writer committed the version first."""


@dataclass(frozen=True)
class Version:
    """One state of a table: its number, columns and files, named from the table's folder."""

    folder: str
    number: int
    schema: StructType
    files: tuple[str, ...]

    def read(self, spark: SparkSession, files: list[str] | None = None) -> DataFrame:
        """The rows of this version, or of some of its files."""
        wanted = self.files if files is None else files
        paths = [f"{self.folder}/{file}" for file in wanted]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def files_of(self, rows: DataFrame) -> list[str]:
        """The files that hold ``rows``, which were read from this version; only names reach the driver."""
        paths = rows.select("_metadata.file_path").distinct().collect() if self.files else []
        return sorted(_from_folder(path) for (path,) in paths)


def _from_folder(path: str) -> str:
    """``data/<write>/<file>`` of a full path, whatever form the file system gives the rest."""
    return "/".join(path.split("/")[-3:])


def _hadoop(spark: SparkSession, folder: str):
    """The Hadoop classes and the file system of ``folder``."""
    fs = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return fs, fs.Path(folder).getFileSystem(conf), conf


def current_version(spark: SparkSession, folder: str) -> Version:
    """The latest version of the table in ``folder``; a folder without one raises."""
    fs, store, _ = _hadoop(spark, folder)
    versions = fs.Path(f"{folder}/versions")
    names = [status.getPath().getName() for status in store.listStatus(versions)] if store.exists(versions) else []
    numbers = [int(name) for name in names if name.isdigit()]
    if not numbers:
        raise FileNotFoundError(f"{folder} holds no table")
    (text,) = spark.read.text(f"{folder}/versions/{max(numbers):012d}", wholetext=True).first()
    content = json.loads(text)
    return Version(folder, max(numbers), StructType.fromJson(content["schema"]), tuple(content["files"]))


def _commit(spark: SparkSession, folder: str, version: Version) -> None:
    """Make a version visible, or raise if there is one with its number."""
    fs, store, conf = _hadoop(spark, folder)
    draft, final = fs.Path(f"{folder}/versions/_{uuid.uuid4().hex}"), fs.Path(f"{folder}/versions/{version.number:012d}")
    out = store.create(draft, False)
    out.write(json.dumps({"schema": version.schema.jsonValue(), "files": version.files}).encode())
    out.close()
    no_overwrite = spark.sparkContext._gateway.new_array(getattr(fs, "Options$Rename"), 1)
    no_overwrite[0] = getattr(fs, "Options$Rename").NONE
    try:
        fs.FileContext.getFileContext(final.toUri(), conf).rename(draft, final, no_overwrite)
    except Exception as err:
        store.delete(draft, False)
        if "FileAlreadyExists" in str(err):
            raise ConcurrentChange(f"version {version.number} of {folder} was committed by another writer") from err
        raise


def _write(df: DataFrame, folder: str) -> list[str]:
    target = f"{folder}/data/{uuid.uuid4().hex}"
    df.write.parquet(target)
    return sorted(map(_from_folder, df.sparkSession.read.schema(df.schema).parquet(target).inputFiles()))


def create_table(df: DataFrame, folder: str) -> Version:
    """Store ``df`` as the first version of a new table in ``folder``."""
    version = Version(folder, 1, df.schema, tuple(_write(df, folder)))
    _commit(df.sparkSession, folder, version)
    return version


def rewrite_files(spark: SparkSession, folder: str, touched: Callable[[DataFrame], DataFrame],
                  change: Callable[[DataFrame], DataFrame], attempts: int = 5) -> Version:
    """Apply ``change`` to the files that hold a row of ``touched``, and commit the result as a new version.

    Both take the table's rows and return rows. If another writer commits first, the change is made again on
    the new version, up to ``attempts`` times. Without a touched file nothing is written.
    """
    for attempt in range(attempts):
        version = current_version(spark, folder)
        files = version.files_of(touched(version.read(spark)))
        if not files:
            return version
        written = _write(change(version.read(spark, files)), folder)
        kept = sorted(set(version.files) - set(files))
        new = Version(folder, version.number + 1, version.schema, (*kept, *written))
        try:
            _commit(spark, folder, new)
            return new
        except ConcurrentChange:
            if attempt == attempts - 1:
                raise
    raise ValueError("attempts must be at least 1")
