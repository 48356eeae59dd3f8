"""Fault-tolerant batch inference with external models, provided by a library or a remote service."""

import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

Model = Callable[[Sequence[str]], Sequence]


def call_model(
    text: Column,
    model_factory: Callable[[], Model],
    result_type: str,
    request_size: int = 256,
    max_attempts: int = 3,
    first_pause: float = 0.5,
) -> Column:
    """Return a struct with the model's ``result`` for each text, or the ``error`` if the request failed.

    ``model_factory`` loads the model or opens a client. It is called once per task and again after a failure.
    Texts are deduplicated within each batch. Failed requests are retried with exponential backoff;
    after ``max_attempts``, the error is recorded on the affected rows instead of failing the job. Until the
    service recovers, later requests are attempted only once, so an outage does not stall the stream.
    """

    @pandas_udf(f"result {result_type}, error string")
    def predict_udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, is_service_down = None, False

        def request_with_retry(texts: list[str]) -> list[tuple]:
            nonlocal model, is_service_down
            for attempt in range(1 if is_service_down else max_attempts):
                time.sleep(first_pause * 2 ** (attempt - 1) if attempt else 0)
                try:
                    model = model or model_factory()
                    responses = [
                        (result, None)
                        for result, _ in zip(model(texts), texts, strict=True)
                    ]
                except Exception as error:
                    model, error_message = None, f"{type(error).__name__}: {error}"
                else:
                    is_service_down = False
                    return responses
            is_service_down = True
            return [(None, error_message)] * len(texts)

        for batch in batches:
            codes, unique_texts = pd.factorize(batch.fillna(""))
            requests = [
                list(unique_texts[start : start + request_size])
                for start in range(0, len(unique_texts), request_size)
            ]
            responses = [
                response for texts in requests for response in request_with_retry(texts)
            ]
            yield pd.DataFrame(
                [responses[code] for code in codes], columns=["result", "error"]
            )

    # Responses may differ between calls, so Spark must not re-evaluate the UDF for a filter.
    return predict_udf.asNondeterministic()(text)
