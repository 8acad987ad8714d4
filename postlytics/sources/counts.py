"""I/O for ``token<TAB>count`` TSV files and entity lists with one entity per line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.columns import ColumnOrName, as_column
from postlytics.functions.text import trim_white_space
from postlytics.operators.frames import union_all, with_column_once
from postlytics.sources.lines import scan_text

# Section headings in an entity list file.
HASHTAGS_HEADING = "Hashtags:"
URLS_HEADING = "URLs:"

_COUNT_LINE = r"\A[^\t]+\t([+-]?[0-9]{1,15})\z"


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Add ``token``, ``n`` and ``blank`` columns. ``n`` is null for blank and malformed lines."""
    trimmed = with_column_once(lines, "trimmed", trim_white_space("line"))
    count = F.regexp_extract("trimmed", _COUNT_LINE, 1).try_cast("bigint")
    columns = {
        "token": F.substring_index("trimmed", "\t", 1),
        "blank": F.col("trimmed") == "",
    }
    return with_column_once(trimmed, "n", count).withColumns(columns).drop("trimmed")


def select_valid_counts(parsed: DataFrame) -> DataFrame:
    """Select ``(token, n)`` from the well-formed lines."""
    return parsed.filter(F.col("n").isNotNull()).select("token", "n")


def scan_counts_tsv(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read ``(token, n)`` rows. Fail the query on malformed lines if ``strict``, else skip them."""
    parsed = parse_count_lines(scan_text(spark, path))
    if not strict:
        return select_valid_counts(parsed)
    error_message = F.format_string(
        "malformed count line in %s: '%s'", "file_name", "line"
    )
    validated = parsed.filter(
        F.assert_true(F.col("n").isNotNull(), error_message).isNull()
    )
    return validated.select("token", "n")


def escape_tabs_and_newlines(value: ColumnOrName) -> Column:
    """Escape tabs and line breaks as ``\\t``, ``\\n`` and ``\\r``."""
    value = as_column(value)
    for character, escape in (("\t", r"\t"), ("\n", r"\n"), ("\r", r"\r")):
        value = F.replace(value, F.lit(character), F.lit(escape))
    return value


def escape_backslashes(value: ColumnOrName) -> Column:
    """Escape backslashes. Apply before ``escape_tabs_and_newlines`` to make it reversible."""
    return F.replace(as_column(value), F.lit("\\"), F.lit("\\\\"))


def write_counts_tsv(
    counts: DataFrame, path: str, largest_first: bool = False, per: Sequence[str] = ()
) -> None:
    """Write ``token<TAB>count`` lines sorted by token in byte order, or by descending count.

    Output is partitioned by the ``per`` columns. Within each partition directory, the sort order
    holds across part files in numeric order. Fails if the output path already exists.
    """
    sort_keys = [F.desc("n"), "token"] if largest_first else ["token"]
    line = F.concat_ws("\t", escape_tabs_and_newlines("token"), "n").alias("line")
    counts.orderBy(*per, *sort_keys).select(*per, line).write.partitionBy(*per).text(
        path
    )


def write_entity_list(posts: DataFrame, path: str) -> None:
    """Write the posts' ``hashtags`` and then their ``urls``, one per line, under section headings.

    Line breaks within an entity are replaced with spaces, which does not affect tokenization.
    A union concatenates its inputs' partitions in order, so the part files need no sort.
    """

    def create_lines_df(*lines: str) -> DataFrame:
        single_row = posts.sparkSession.range(1, numPartitions=1)
        return single_row.select(F.explode(F.lit(list(lines))).alias("line"))

    sections = union_all(
        create_lines_df(HASHTAGS_HEADING),
        posts.select(F.explode("hashtags").alias("line")),
        create_lines_df("", URLS_HEADING),
        posts.select(F.explode("urls").alias("line")),
    )
    sections.select(F.translate("line", "\n\r", "  ")).write.text(path)
