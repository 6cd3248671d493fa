"""Write each report as a single, named text file.

One Spark job writes all files of a run to a staging folder, and they are then moved into place
one by one. An existing report therefore stays readable until its replacement is complete.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.sources.folders import read_text_folder
from gridtally.storage.filesystem import Folder, literal_pattern

PREVIEW_ROWS = 10


def build_file_lines(rows: DataFrame, *order_by: str) -> DataFrame:
    """Prepend each file's header and number its lines from 1.

    `rows` must have `file_name`, `header` and `line_text`. A header row copies its other columns
    from the file's first row. Rows are already aggregated, so a single task handles each file.
    """
    n_partitions = rows.sparkSession.sparkContext.defaultParallelism
    row_number = F.row_number().over(Window.partitionBy("file_name").orderBy(*order_by))
    return (
        rows.repartition(n_partitions, "file_name")
        .withColumn("line_no", row_number.cast("long") + 1)
        .withColumn(
            "line_no", F.expr("explode(IF(line_no = 2, array(1L, 2L), array(line_no)))")
        )
        .withColumn("line_text", F.expr("IF(line_no = 1, header, line_text)"))
        .drop("header")
    )


def publish(lines: DataFrame, result_dir: str) -> list[str]:
    """Write the output of `build_file_lines` to `<result_dir>/<file_name>` and return the names."""
    folder = Folder(lines.sparkSession, result_dir)
    ordered = lines.sortWithinPartitions("file_name", "line_no").select(
        "file_name", "line_text"
    )
    with folder.staging() as staging:
        writer = ordered.write.partitionBy("file_name").option("maxRecordsPerFile", 0)
        writer.text(folder.child(staging), compression="none")
        if not folder.find(staging):
            raise OSError(
                f"the files just written to {folder.child(staging)} cannot be listed"
            )
        part_files = folder.find(f"{staging}/file_name=*/part-*")
        names = [
            part_file.split("/")[1].removeprefix("file_name=")
            for part_file in part_files
        ]
        if len(set(names)) < len(names):
            raise ValueError(
                "the lines of each file must lie in one partition; use lay_out"
            )
        for part_file, name in zip(part_files, names, strict=True):
            folder.move(part_file, name)
    return names


def filter_stale_files(lines: DataFrame, result_dir: str, pattern: str) -> DataFrame:
    """Return the lines of files that are missing from `result_dir` or whose content differs.

    Comparing content needs no commit log and stays correct if the input changes between runs.
    Only published files that match the glob `pattern` are compared.
    """
    folder = Folder(lines.sparkSession, result_dir)
    paths = [folder.pattern(literal_pattern(name)) for name in folder.find(pattern)]
    if not paths:
        return lines
    published = read_text_folder(lines.sparkSession, paths).withColumn(
        "file_name", F.substring_index("file_path", "/", -1)
    )
    # Safe to collect: there is at most one row per file listed above.
    unchanged = (
        _compute_file_digests(lines)
        .intersect(_compute_file_digests(published))
        .select("file_name")
        .collect()
    )
    return lines.filter(~F.col("file_name").isin([row.file_name for row in unchanged]))


def show(spark: SparkSession, result_dir: str, names: Iterable[str]) -> None:
    """Print the header and the first rows of published files."""
    folder = Folder(spark, result_dir)
    for name in names:
        print(f"==> {name} <==", *folder.first_lines(name, 1 + PREVIEW_ROWS), sep="\n")


def _compute_file_digests(lines: DataFrame) -> DataFrame:
    digest = F.bit_xor(F.xxhash64("line_no", "line_text"))
    return lines.groupBy("file_name").agg(F.count("*"), digest)
