"""Task retries produce the same results after workers crash mid-task.

The shared session never retries tasks, so these jobs run in a subprocess with its own session.
"""

from __future__ import annotations

import itertools
import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor

from pyspark import TaskContext
from tokenizers import Tokenizer

from perkmill.llm.queries import END_ID, WORD_TOKENIZER
from perkmill.llm.segments import tokenizer_path
from perkmill.llm.token_store import Encoding, TokenStore
from perkmill.session import build_session
from tests.llm.corpus import documents, generate_text
from tests.support import values

ROWS = [(i, generate_text(i, 10 + i)) for i in range(60)]
SPARK_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
    "spark.sql.shuffle.partitions": "2",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "OFF",
}


def store_tokens_with_worker_failures(folder: str) -> list[tuple]:
    class CrashingEncoding(Encoding):
        """Kills the worker without cleanup on the second batch of a task's first attempt."""

        def serializer(self):
            serialize = super().serializer()
            call_counter = itertools.count()

            def serialize_or_crash(texts):
                if next(call_counter) and TaskContext.get().attemptNumber() == 0:
                    os._exit(1)
                return serialize(texts)

            return serialize_or_crash

    with build_session("local[2,2]", SPARK_CONF) as spark:
        encoding = CrashingEncoding.from_file(tokenizer_path(WORD_TOKENIZER), END_ID)
        store = TokenStore(spark, folder).write(documents(spark, ROWS), encoding)
        return values(store.read(), "doc_id", "start", "ids")


def test_partial_shards_from_failed_attempts_do_not_affect_results(tmp_path):
    store_dir = tmp_path / "store"
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        actual = pool.submit(store_tokens_with_worker_failures, str(store_dir)).result()

    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    token_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
        for _, text in ROWS
    ]
    start_offsets = itertools.accumulate(map(len, token_ids), initial=0)
    assert actual == list(zip(range(len(ROWS)), start_offsets, token_ids))
    assert (
        len(list(store_dir.glob("_attempt-*")))
        == len(list(store_dir.glob("*.tokens")))
        == 2
    )
