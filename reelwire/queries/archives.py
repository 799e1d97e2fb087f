"""Queries that extract and load the downloaded ratings archives."""

from pyspark.sql import DataFrame, SparkSession

from reelwire.operators.frames import union_all
from reelwire.queries.defaults import resolve_output_folder
from reelwire.ratings.dataset import ALL_FILES, Dataset
from reelwire.sources import archives
from reelwire.sources.delimited import MOVIE_FILE, RATING_FILE, USER_FILE, FileFormat
from reelwire.sources.inputs import read_input


def expand_archives(
    spark: SparkSession, data_dir: str, strict: bool = False, output: str | None = None
) -> DataFrame:
    """Unpack the archives not yet unpacked, and list all members and corrupt archives."""
    zips = read_input(spark, data_dir, "dataset_archives")
    path = f"{resolve_output_folder(spark, output)}/members"
    table = archives.expand_archives(
        spark, zips, path, archives.require_sound if strict else None
    )
    return archives.manifest(table.read())


def load_dataset(
    spark: SparkSession, data_dir: str, strict: bool = False, output: str | None = None
) -> DataFrame:
    """Load users, ratings and movies into typed tables and return line counts per file."""
    zips = read_input(spark, data_dir, "dataset_archives")
    return (
        Dataset(spark, resolve_output_folder(spark, output))
        .load(zips, strict=strict)
        .line_counts()
    )


def quarantined_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the archives and return the quarantined lines with their source locations."""
    zips = read_input(spark, data_dir, "dataset_archives")
    dataset = Dataset(spark, resolve_output_folder(spark, output)).load(zips)
    return union_all([dataset.quarantined(file_format) for file_format in ALL_FILES])


def _scan_archives(
    spark: SparkSession,
    data_dir: str,
    file_format: FileFormat,
    strict: bool,
    output: str | None,
) -> DataFrame:
    zips = read_input(spark, data_dir, "dataset_archives")
    return (
        Dataset(spark, resolve_output_folder(spark, output))
        .load(zips, [file_format], strict=strict)
        .rows(file_format)
    )


def scan_users(
    spark: SparkSession, data_dir: str, strict: bool = False, output: str | None = None
) -> DataFrame:
    """Parse the archives' user files into typed rows; malformed lines are quarantined."""
    return _scan_archives(spark, data_dir, USER_FILE, strict, output)


def scan_ratings(
    spark: SparkSession, data_dir: str, strict: bool = False, output: str | None = None
) -> DataFrame:
    """Parse the archives' rating files into typed rows; malformed lines are quarantined."""
    return _scan_archives(spark, data_dir, RATING_FILE, strict, output)


def scan_movies(
    spark: SparkSession, data_dir: str, strict: bool = False, output: str | None = None
) -> DataFrame:
    """Parse the archives' movie files into typed rows; malformed lines are quarantined."""
    return _scan_archives(spark, data_dir, MOVIE_FILE, strict, output)
