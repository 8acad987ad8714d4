"""Jobs that count hashtags, URLs and words, and merge the resulting count files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.errors import InputError
from postlytics.functions.entities import extract_hashtags, extract_urls
from postlytics.functions.text import WHITE_SPACE
from postlytics.jobs.result import JobResult
from postlytics.operators.counting import check_count_files, merge_counts, word_count
from postlytics.operators.entities import (
    entity_counts_by_kind,
    explode_entities,
    filter_both_entities,
    with_entity_lists,
)
from postlytics.operators.profiling import drop_sparse_columns, missing_percentages
from postlytics.operators.skew import filter_by_keys
from postlytics.sources.counts import (
    HASHTAGS_HEADING,
    URLS_HEADING,
    escape_backslashes,
    escape_tabs_and_newlines,
    parse_count_lines,
    write_counts_tsv,
    write_entity_list,
)
from postlytics.sources.dumps import (
    select_valid_records,
    project_post_schema,
    scan_json_inferred,
    scan_json_tolerant,
)
from postlytics.sources.lines import scan_text
from postlytics.sources.scratch import materialize
from postlytics.sources.storage import require_absent
from postlytics.sources.tables import read_parquet


def count_entities(
    spark: SparkSession, input_path: str, output_path: str, lowercase: bool = True
) -> JobResult:
    """Count hashtags and URLs in a JSON Lines dump and write sorted ``token<TAB>count`` files.

    Lines that are not JSON objects are reported and quarantined. The output path must not exist.
    """
    require_absent(spark, output_path)
    parsed = scan_json_tolerant(spark, input_path, project_post_schema("entities"))
    entities = F.concat(
        extract_hashtags("record.entities"), extract_urls("record.entities")
    )
    items = parsed.select(
        _skipped_line_column(F.isnull("record")), F.posexplode_outer(entities)
    ).select(
        "skipped",
        (F.lower("col") if lowercase else F.col("col")).alias("token"),
        F.isnotnull("col").cast("bigint").alias("n"),
        (F.coalesce("pos", F.lit(0)) == 0).alias("starts_line"),
    )
    return _write_totals(items, output_path, F.sum("n").alias("entities_found"))


def count_words(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Count words in text files (case-sensitive) and write sorted ``token<TAB>count`` files.

    The output path must not exist.
    """
    require_absent(spark, output_path)
    counts = materialize(word_count(scan_text(spark, input_path)), "word-counts")
    write_counts_tsv(counts, output_path)
    return JobResult(counts)


def list_entities(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Profile a dump, list its entities, and count the words in that list.

    Only posts with both hashtags and URLs are listed. Writes ``entity_list`` and ``word_counts``
    under the output path, which must not exist.
    """
    require_absent(spark, output_path)
    records = scan_json_inferred(spark, input_path)
    missing_pct = missing_percentages(records)
    pruned = drop_sparse_columns(records, keep=["entities"], percentages=missing_pct)

    entities = select_valid_records(
        scan_json_tolerant(spark, input_path, project_post_schema("entities"))
    )
    entity_lists = filter_both_entities(with_entity_lists(entities))
    write_entity_list(
        materialize(entity_lists, "entity-lists"), f"{output_path}/entity_list"
    )

    is_heading = F.col("token").isin(HASHTAGS_HEADING, URLS_HEADING)
    word_counts = (
        word_count(scan_text(spark, f"{output_path}/entity_list"), WHITE_SPACE)
        .withColumn("n", F.col("n") - is_heading.cast("int"))
        .filter(F.col("n") > 0)
    )
    write_counts_tsv(word_counts, f"{output_path}/word_counts")
    dropped_columns = [name for name in records.columns if name not in pruned.columns]
    return JobResult(
        word_counts, {"missing_pct": missing_pct, "dropped_columns": dropped_columns}
    )


def split_entities_by_kind(
    spark: SparkSession, posts_path: str, output_path: str
) -> JobResult:
    """Write the hashtags and URLs of stored posts, and their counts, as text partitioned by kind.

    Writes ``entities/kind=<kind>`` and ``counts/kind=<kind>`` under the output path, which must not
    exist. Backslashes, tabs and line breaks are escaped so that distinct values do not collide.
    """
    require_absent(spark, output_path)
    posts = read_parquet(spark, posts_path, ["entities"])
    token = escape_backslashes("token")
    occurrences = explode_entities(posts).select(
        "kind", escape_tabs_and_newlines(token).alias("line")
    )
    occurrences.write.partitionBy("kind").text(f"{output_path}/entities")
    counts = materialize(entity_counts_by_kind(posts), "kind-counts")
    write_counts_tsv(
        counts.withColumn("token", token), f"{output_path}/counts", per=["kind"]
    )
    return JobResult(counts)


def merge_count_files(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Merge ``token<TAB>count`` files into one total per token, sorted by count descending.

    Malformed lines are reported and quarantined. The output path must not exist.
    """
    require_absent(spark, output_path)
    items = parse_count_lines(scan_text(spark, input_path)).select(
        _skipped_line_column(F.isnull("n") & ~F.col("blank")),
        F.when(F.isnotnull("n"), F.col("token")).alias("token"),
        "n",
        F.lit(True).alias("starts_line"),
    )
    return _write_totals(items, output_path, largest_first=True)


def merge_valid_count_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    fail_on_bad_line: bool = False,
) -> JobResult:
    """Merge only the count files with no malformed lines, and return per-file validation results.

    With ``fail_on_bad_line``, a malformed line fails the job before any output is written.
    """
    require_absent(spark, output_path)
    parsed = parse_count_lines(scan_text(spark, input_path, with_place=True))
    validation_results = materialize(check_count_files(parsed), "verdicts")
    rejected_files = validation_results.filter(~F.col("accepted")).orderBy("file_name")
    if fail_on_bad_line and (first := rejected_files.first()):
        raise InputError(
            f"malformed count line: {first.file_name}, line {first.first_bad_line}"
        )
    lines = parse_count_lines(scan_text(spark, input_path)).select(
        "file_name", "token", "n"
    )
    accepted_lines = filter_by_keys(
        lines, validation_results.filter("accepted"), "file_name"
    )
    write_counts_tsv(merge_counts(accepted_lines), output_path)
    return JobResult(validation_results)


def _skipped_line_column(is_malformed: Column) -> Column:
    return F.when(is_malformed, F.struct("file_name", "line")).alias("skipped")


def _write_totals(
    items: DataFrame,
    output_path: str,
    *extra_metrics: Column,
    largest_first: bool = False,
) -> JobResult:
    """Write the sum of ``n`` per ``token`` and the ``skipped`` lines, and report metrics for both.

    All three outputs come from a single aggregation, so the input is read and parsed only once.
    """
    counts = items.groupBy("token", "skipped.file_name", "skipped.line").agg(
        F.sum("n").alias("n"), F.count_if("starts_line").alias("n_lines")
    )
    counts = materialize(counts, "tallies")
    totals = counts.filter(F.isnotnull("token")).select("token", "n")
    write_counts_tsv(totals, output_path, largest_first)
    report = counts.agg(
        F.sum("n_lines").alias("lines_read"),
        F.sum(F.when(F.isnotnull("line"), F.col("n_lines"))).alias("lines_skipped"),
        *extra_metrics,
        F.count("token").alias("tokens_written"),
    )
    report = report.fillna(0).first().asDict()
    if report["lines_skipped"]:
        skipped = counts.filter(F.isnotnull("line")).select(
            "file_name", "line", "n_lines"
        )
        skipped.write.json(f"{output_path}/_skipped")
    return JobResult(totals, report)
