"""Find duplicate candidates while shuffling only a few bytes per row.

This is the distributed single-shot Bloom filter of Sanders, Schlag and Müller, "Communication
Efficient Algorithms for Fundamental Big Data Problems" (2013):

1. Each partition (the sender) sorts short fingerprints of its rows and sends them, Golomb-coded,
   to the owner of each fingerprint range.
2. Each owner responds to every request with one bit per fingerprint, set if it is a duplicate.
3. Each partition reads its responses and flags its rows locally, without shuffling them.

Requests and responses are tables in the shared scratch directory, so any task can be retried. If
only Spark can access that directory, the responses are broadcast as one size-bounded Bloom filter.
"""

import math
import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.golomb import decode_sorted, encode_sorted
from postlytics.llm.joins import flag_bloom_matches
from postlytics.operators.frames import task_count
from postlytics.sources.scratch import materialize, scratch_path
from postlytics.sources.storage import resolve_hadoop_path
from postlytics.sources.tables import save_table

FALSE_ALARM_RATE = 0.001
FINGERPRINTS_PER_OWNER = (10_000, 2_000_000)


def flag_duplicate_candidates(
    df: DataFrame, value: Column, false_positive_rate: float = FALSE_ALARM_RATE
) -> DataFrame:
    """Add ``is_suspect``, true for every row whose ``value`` is duplicated. Triggers Spark jobs.

    About ``false_positive_rate`` of the unique rows are also flagged. A row is only marked unique
    by a response for its own fingerprint, so rows that change partition between the two passes
    just become candidates. Materialize the result before reusing it, as the flags can vary.
    """
    spark = df.sparkSession
    n_rows = max(1, df.count())
    n_owners = task_count(spark, n_rows, *FINGERPRINTS_PER_OWNER)
    span = math.ceil(n_rows / false_positive_rate / n_owners)
    fingerprint = F.pmod(F.xxhash64(value), F.lit(span * n_owners)).alias("fingerprint")

    scratch_dir = scratch_path(spark, "fingerprints")
    requests = _build_lookup_requests(df.select(fingerprint), span).withColumn(
        "sender", F.spark_partition_id()
    )
    requests = save_table(requests, f"{scratch_dir}/sent", partition_by=["sender"])
    responses = requests.groupBy("owner").applyInArrow(
        _build_lookup_responses, "owner long, bitmap binary, sender int"
    )

    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    uri = file_system.makeQualified(hadoop_path).toUri().toASCIIString()
    if not _executors_can_access(spark, uri):
        return _flag_by_bloom_filter(
            df, fingerprint, requests.join(responses, ["sender", "owner"]), span
        )
    responses.repartition("sender").write.parquet(
        f"{scratch_dir}/answers", partitionBy="sender"
    )
    return _flag_by_partition_lookup(df, fingerprint, uri, span)


def _executors_can_access(spark: SparkSession, uri: str) -> bool:
    """Check access on an executor, whose libraries and credentials may differ from the driver's."""

    @F.arrow_udf("boolean")
    def is_directory(uris: pa.Array) -> pa.Array:
        try:
            file_system, path = FileSystem.from_uri(uris[0].as_py())
            return pa.array(
                [file_system.get_file_info(path).type == FileType.Directory]
            )
        except (OSError, pa.ArrowException):
            return pa.array([False])

    return (
        spark.range(1, numPartitions=1).select(is_directory(F.lit(uri))).collect()[0][0]
    )


def _flag_by_bloom_filter(
    df: DataFrame, fingerprint: Column, lookups: DataFrame, span: int
) -> DataFrame:
    """Flag rows using a Bloom filter of duplicate fingerprints, which adds some false positives."""

    def extract_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            responses = (
                _decode_lookup_response(**message, span=span)
                for message in batch.to_pylist()
            )
            batch_duplicates = [
                fingerprints[is_duplicate] for fingerprints, is_duplicate in responses
            ]
            yield pa.record_batch({"_fingerprint": np.concatenate(batch_duplicates)})

    duplicates = lookups.select("owner", "code", "bitmap").mapInArrow(
        extract_duplicates, "_fingerprint long"
    )
    duplicates = materialize(duplicates.distinct(), "repeated")
    keyed = df.withColumn("_fingerprint", fingerprint)
    return flag_bloom_matches(keyed, duplicates, "_fingerprint", "is_suspect").drop(
        "_fingerprint"
    )


def _flag_by_partition_lookup(
    df: DataFrame, fingerprint: Column, uri: str, span: int
) -> DataFrame:
    """Flag rows by having each partition read its own responses from the scratch directory."""

    @F.arrow_udf("boolean")
    def is_candidate(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        unique_fingerprints = None
        for senders, fingerprints in batches:
            if unique_fingerprints is None:
                unique_fingerprints = _read_unique_fingerprints(
                    uri, senders[0].as_py(), span
                )
            yield pa.array(
                np.isin(fingerprints.to_numpy(), unique_fingerprints, invert=True)
            )

    with_sender = df.withColumn("_sender", F.spark_partition_id())
    return with_sender.withColumn(
        "is_suspect", is_candidate("_sender", fingerprint)
    ).drop("_sender")


def _build_lookup_requests(fingerprints: DataFrame, span: int) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = pa.chunked_array(
            [batch.column(0) for batch in batches], pa.int64()
        ).to_numpy()
        if not len(values):
            return
        # Two occurrences prove a duplicate, so cap hot keys at two entries per partition.
        distinct, counts = np.unique(values, return_counts=True)
        owners, offsets = np.divmod(np.repeat(distinct, np.minimum(counts, 2)), span)
        distinct_owners, starts = np.unique(owners, return_index=True)
        payloads = [encode_sorted(part) for part in np.split(offsets, starts[1:])]
        yield pa.record_batch(
            {"owner": distinct_owners, "code": pa.array(payloads, pa.binary())}
        )

    return fingerprints.mapInArrow(encode_partition, "owner long, code binary")


def _build_lookup_responses(messages: pa.Table) -> pa.Table:
    decoded = [decode_sorted(payload) for payload in messages["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(
        counts[inverse] > 1, np.cumsum([len(part) for part in decoded])[:-1]
    )
    bitmaps = pa.array(
        [np.packbits(mask).tobytes() for mask in duplicate_masks], pa.binary()
    )
    return pa.table(
        {"owner": messages["owner"], "bitmap": bitmaps, "sender": messages["sender"]}
    )


def _read_unique_fingerprints(uri: str, sender: int, span: int) -> np.ndarray:
    """Return the fingerprints from partition ``sender`` that are globally unique."""

    def read_by_owner(table_name: str, column: str) -> dict[int, bytes]:
        file_system, scratch_dir = FileSystem.from_uri(uri)
        table = pq.read_table(
            f"{scratch_dir}/{table_name}/sender={sender}",
            filesystem=file_system,
            use_threads=False,
        )
        return dict(
            zip(table["owner"].to_pylist(), table[column].to_pylist(), strict=True)
        )

    try:
        payloads = read_by_owner("sent", "code")
        bitmaps = read_by_owner("answers", "bitmap")
    except (OSError, pa.ArrowInvalid) as error:
        warnings.warn(
            f"no answers for partition {sender}, all rows are verified: {error}"
        )
        return np.empty(0, np.int64)
    responses = (
        _decode_lookup_response(owner, payload, bitmaps[owner], span)
        for owner, payload in payloads.items()
    )
    return np.concatenate(
        [fingerprints[~is_duplicate] for fingerprints, is_duplicate in responses]
    )


def _decode_lookup_response(
    owner: int, code: bytes, bitmap: bytes, span: int
) -> tuple[np.ndarray, ...]:
    """Return the fingerprints of one request and a boolean mask marking the duplicates."""
    offsets = decode_sorted(code)
    is_duplicate = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(offsets))
    return owner * span + offsets, is_duplicate.astype(bool)
