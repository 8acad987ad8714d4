"""Call a labeling service from Spark tasks."""

import logging
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from postlytics.functions.labels import ERROR_PREFIX, NEUTRAL
from postlytics.labeling import protocol
from postlytics.labeling.services import Client, LabelService
from postlytics.operators.dataset import portions

log = logging.getLogger(__name__)


def label_texts(texts: DataFrame, service: LabelService) -> DataFrame:
    """Add ``sentiment_label`` for ``cleaned_text``. Empty texts are labeled neutral and not sent.

    Every action on the result calls the service again, so write it to storage before reusing it.
    """

    def label_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        label_batch = None
        for record_batch in record_batches:
            label_batch = label_batch or _create_batch_labeler(service)
            all_texts = record_batch["cleaned_text"].to_pylist()
            request_batches = batched(filter(None, all_texts), service.batch_size)
            service_labels = chain.from_iterable(map(label_batch, request_batches))
            labels = [next(service_labels) if text else NEUTRAL for text in all_texts]
            yield record_batch.append_column(
                "sentiment_label", pa.array(labels, pa.string())
            )

    schema = StructType([*texts.schema, StructField("sentiment_label", StringType())])
    return texts.repartition(_get_concurrency(texts, service)).mapInArrow(
        label_partition, schema
    )


def label_in_waves(
    stored_texts: DataFrame, service: LabelService, min_chunks: int = 1
) -> Iterator[DataFrame]:
    """Apply ``label_texts`` to a stored table in chunks sized by ``service.calls_per_task``.

    Save each chunk before requesting the next. An interruption or a lost executor then wastes at
    most one chunk of paid calls, regardless of table size or the service's concurrency limit.
    """
    rows_per_chunk = (
        _get_concurrency(stored_texts, service)
        * service.calls_per_task
        * service.batch_size
    )
    return (
        label_texts(chunk, service)
        for chunk in portions(stored_texts, rows_per_chunk, min_chunks)
    )


def call_with_retries(
    client: Client, service: LabelService, texts: Sequence[str]
) -> list[str]:
    """Return a batch's labels from the first attempt that needs no retry, or else the last."""
    prompt = protocol.render_prompt(texts)
    labels = [protocol.CALL_FAILED] * len(texts)
    for attempt in range(1, service.attempts + 1):
        labels, failure = _try_label_batch(client, prompt, len(texts))
        if failure in protocol.TRANSIENT_FAILURES:
            service.sleep(service.backoff_s * attempt)
        elif failure or not labels[0].startswith(ERROR_PREFIX):
            break
    service.sleep(service.pause_s)
    return labels


def _get_concurrency(texts: DataFrame, service: LabelService) -> int:
    return service.concurrency or texts.sparkSession.sparkContext.defaultParallelism


def _try_label_batch(
    client: Client, prompt: str, n_texts: int
) -> tuple[list[str], str | None]:
    try:
        return protocol.parse_reply(client(prompt), n_texts), None
    except protocol.ServiceError as error:
        failure = error.failure
    except Exception as error:
        failure = type(error).__name__
    return [protocol.failure_label(failure)] * n_texts, failure


def _create_batch_labeler(
    service: LabelService,
) -> Callable[[Sequence[str]], list[str]]:
    try:
        return partial(call_with_retries, service.connect(), service)
    except protocol.MissingKeyError:
        error_label = protocol.KEY_MISSING
    except Exception:
        log.exception("could not set up the labelling client")
        error_label = protocol.SETUP_FAILED
    return lambda texts: [error_label] * len(texts)
