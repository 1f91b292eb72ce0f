"""What became of every line of the delivered log files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions.expressions import is_play
from tunestar.session import stored
from tunestar.sources import loaders
from tunestar.sources.json_records import REASON


def content_classes(lines: DataFrame) -> DataFrame:
    """The first file (``first_file``) with the same numbered lines as each ``src_file``, repeats aside.

    Files with equal sums of line hashes are compared line by line with the first of them.
    """
    pairs = lines.select("src_file", "line_no", "line").distinct()
    marks = [F.sum(F.xxhash64("line_no", "line", *seed).cast("decimal(38,0)")).alias(f"mark{i}") for i, seed in enumerate(((), (F.lit(1),)))]
    files = stored(pairs.groupBy("src_file").agg(F.count(F.lit(1)).alias("n"), *marks), "files")
    same = ["n", "mark0", "mark1"]
    first = files.groupBy(*same).agg(F.min("src_file").alias("first_file"))
    files = files.join(first, same).select("src_file", "n", "first_file")
    copies = files.where("src_file <> first_file")
    firsts = pairs.join(copies.select(F.col("first_file").alias("src_file")).distinct(), "src_file", "left_semi")
    shared = pairs.join(copies, "src_file").join(firsts.withColumnRenamed("src_file", "first_file"), ["first_file", "line_no", "line"])
    confirmed = shared.groupBy("src_file", "n").agg(F.count(F.lit(1)).alias("shared")).where("shared = n").select("src_file", F.lit(True).alias("copy"))
    return files.join(confirmed, "src_file", "left").select("src_file", F.when(F.col("copy"), F.col("first_file")).otherwise(F.col("src_file")).alias("first_file"))


def reconcile_event_files(lines: DataFrame) -> DataFrame:
    """Lines of each log file by what the loader does with them, and how many files hold the same lines.

    ``lines`` is the sum of ``blank_lines`` (skipped), ``bad_lines`` (quarantined) and ``staged_rows``.
    """
    good = F.col(REASON).isNull()
    parsed = loaders.parse_event_lines(lines).groupBy("src_file").agg(
        F.count_if(~good).alias("bad_lines"), F.count_if(good).alias("staged_rows"), F.count_if(good & is_play()).alias("plays")
    )
    classes = content_classes(lines)
    copies = classes.groupBy("first_file").agg(F.count(F.lit(1)).alias("same_content_files"))
    counts = lines.groupBy("src_file").agg(F.count(F.lit(1)).alias("lines")).join(parsed, "src_file", "left").na.fill(0)
    return counts.join(classes, "src_file").join(copies, "first_file").select(
        "src_file", "lines", (F.col("lines") - F.col("bad_lines") - F.col("staged_rows")).alias("blank_lines"),
        "bad_lines", "staged_rows", "plays", "same_content_files",
    )
