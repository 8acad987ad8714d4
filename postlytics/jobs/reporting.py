"""Job that runs a predefined query and saves the result."""

import pkgutil

from pyspark.sql import SparkSession

from postlytics.errors import InputError
from postlytics.jobs.result import JobResult
from postlytics.sources.storage import require_absent
from postlytics.sources.tables import save_table


def run_plan(
    spark: SparkSession, plan: str, data_dir: str, output_path: str
) -> JobResult:
    """Run a predefined query, such as ``trends.hashtag_pairs``, and save its result as Parquet."""
    require_absent(spark, output_path)
    try:
        query = pkgutil.resolve_name(f"postlytics.plans.{plan}")
    except (AttributeError, ValueError) as error:
        raise InputError(f"there is no plan {plan}") from error
    result = save_table(query(spark, data_dir), output_path)
    return JobResult(result, {"rows_written": result.count()})
