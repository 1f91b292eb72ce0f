"""Loaders from raw JSON text to typed staging rows.

* Event logs arrive as text files of JSON lines.  :func:`read_log_lines` turns
  a folder of them into (src_file, line_no, line) rows; :func:`parse_event_lines`
  types them.
* The catalog arrives as one JSON document per file, possibly pretty-printed; a large
  delivery can be packed, many such files to one Parquet file.
  :func:`read_catalog_files` gives (path, body) rows; :func:`parse_catalog_files`
  types them.

Parsing never drops a record silently: a record is either good (typed row) or
bad (quarantined with a reason).  Blank event lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.schemas import CATALOG_FIELDS, EVENT_FIELDS
from tunestar.sources.json_records import REASON, parse_json_records

EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]
CATALOG_COLUMNS = [name for name, _ in CATALOG_FIELDS]


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every physical line of every file under ``folder`` (recursively), numbered from 0.

    Each file is read whole by one task and split on newlines, so line numbers
    are exact; log files are hourly or daily, so a file fits one task.
    """
    return _numbered_lines(spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True))


def stream_log_lines(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """The lines of :func:`read_log_lines` as a stream of files, in order of arrival."""
    files = spark.readStream.option("recursiveFileLookup", "true").option("maxFilesPerTrigger", files_per_batch)
    return _numbered_lines(files.text(folder, wholetext=True))


def _numbered_lines(files: DataFrame) -> DataFrame:
    return files.select(
        F.col("_metadata.file_path").alias("src_file"),
        F.posexplode(F.split(F.col("value"), "\n")).alias("line_no", "line"),
    ).select("src_file", F.col("line_no").cast("int"), "line")


def read_catalog_files(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """One (path, body) row per file under ``folder`` (recursively).

    Of a ``packed`` delivery the folder holds Parquet files, with a ``path`` and a ``body`` for
    each catalog file: storage takes longer to open a file than to read the few hundred bytes in it.
    """
    if packed:
        return spark.read.schema("path string, body string").option("recursiveFileLookup", "true").parquet(folder)
    raw = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    return raw.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))


def spread(df: DataFrame) -> DataFrame:
    """At least one partition per core before CPU-heavy per-record work.

    A few large input files arrive as few splits; parsing them in that many
    tasks would leave cores idle.  Inputs that already have enough splits are
    left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def parse_event_lines(lines: DataFrame, paths: list[str] | None = None) -> DataFrame:
    """Typed event columns plus src_file, line_no and ``_reason`` (NULL when good).

    Blank lines are dropped; a line without ts or page is bad.  ``paths``
    optionally maps each of the 18 columns, in order, to a JSON path.
    """
    non_blank = spread(lines.where(~F.col("line").rlike(r"^\s*$")))
    parsed = parse_json_records(non_blank, "line", EVENT_FIELDS, required=("ts", "page"), paths=paths)
    return parsed.select(*EVENT_COLUMNS, "src_file", "line_no", "line", REASON)


def parse_catalog_files(files: DataFrame) -> DataFrame:
    """Typed catalog columns plus path and ``_reason`` (NULL when good).

    Besides typing, a record with song_id but no title or artist_id, or with
    artist_id but no artist_name, is bad.
    """
    parsed = parse_json_records(spread(files), "body", CATALOG_FIELDS)
    incomplete = F.when(
        F.col("song_id").isNotNull() & (F.col("title").isNull() | F.col("artist_id").isNull()),
        F.lit("song_without_title_or_artist"),
    ).when(F.col("artist_id").isNotNull() & F.col("artist_name").isNull(), F.lit("artist_without_name"))
    parsed = parsed.withColumn(REASON, F.coalesce(F.col(REASON), incomplete))
    return parsed.select(*CATALOG_COLUMNS, "path", "body", REASON)


def to_keep(parsed: DataFrame, text_col: str) -> DataFrame:
    """``parsed`` as it is kept while good and bad records are written: only bad ones need their text."""
    return parsed.withColumn(text_col, F.when(F.col(REASON).isNotNull(), F.col(text_col)))


def good_events(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col(REASON).isNull()).select(*EVENT_COLUMNS, "src_file", "line_no")


def bad_events(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col(REASON).isNotNull()).select(
        "src_file", "line_no", "line", F.col(REASON).alias("reason")
    )


def good_songs(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col(REASON).isNull()).select(*CATALOG_COLUMNS, "path")


def bad_songs(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col(REASON).isNotNull()).select("path", "body", F.col(REASON).alias("reason"))
