"""Sending prompts to a judge so that no answer is lost or paid for twice.

Every task keeps the answers it gets in a folder of its own on shared storage, a few at a time and once
more when it ends or fails. A task that runs again finds them there and sends only what is left. The
same holds when a whole job is run again with the same folder.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A client takes a prompt and returns HTTP status, reply text and error text, each of which may be None.
Client = Callable[[str], tuple[int | None, str | None, str | None]]

ANSWER_SCHEMA = ("order_id bigint, model string, requested_at timestamp, http_status int, reply string, error string")
_FIELDS = [f.split()[0] for f in ANSWER_SCHEMA.split(", ")]
# Answers are saved once there are this many, or after the longer time; fast clients fill a file for the shorter one.
SAVE_EVERY, SAVE_SECONDS, FILL_SECONDS = 50, 10.0, 1.0


class AnswerFile:
    """The recorded answers of one task."""

    def __init__(self, folder: str, part: str):
        self._system, root = fs.FileSystem.from_uri(folder)
        self._folder = f"{root}/{part}"
        self._system.create_dir(self._folder)
        self._fresh: list[dict] = []
        self._saved = time.monotonic()
        self.known: dict[str, dict] = {}
        for info in self._system.get_file_info(fs.FileSelector(self._folder)):
            if info.path.endswith(".jsonl.gz"):
                with self._system.open_input_stream(info.path, compression="gzip") as data:
                    self.known |= {row["request"]: row for row in map(json.loads, data.read().splitlines())}

    def add(self, row: dict) -> None:
        self._fresh.append(row)
        waited = time.monotonic() - self._saved
        if waited > SAVE_SECONDS or (waited > FILL_SECONDS and len(self._fresh) >= SAVE_EVERY):
            self.save()

    def save(self) -> None:
        if self._fresh:
            path = f"{self._folder}/{uuid.uuid4().hex}"
            with self._system.open_output_stream(path, compression="gzip") as out:
                out.write("\n".join(map(json.dumps, self._fresh)).encode())
            # Readers see a file only when it is complete.
            self._system.move(path, f"{path}.jsonl.gz")
        self._fresh, self._saved = [], time.monotonic()


def request_parts(spark: SparkSession) -> int:
    """How many tasks the requests of a run are dealt to: as many as a shuffle has, so that a task stays small."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def send_prompts(prompts: DataFrame, client_factory: Callable[[], Client], model: str, folder: str,
                 parts: int | None = None, placed: bool = False) -> DataFrame:
    """Send every row of ``prompts`` (order_id, prompt) to the judge and return its raw answers.

    ``folder`` is on storage that all executors share, and holds the answers of this run only. ``parts``
    bounds the number of requests under way at a time; it must stay the same when a run is continued.
    ``placed`` prompts come from rows that were dealt by order_id to that many partitions, and stay there.
    Repeated prompts of an order are sent once each. A client that raises ends the task.
    """
    parts = parts or request_parts(prompts.sparkSession)
    place = F.row_number().over(Window.partitionBy("order_id").orderBy("prompt"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        answers = AnswerFile(folder, f"part-{TaskContext.get().partitionId()}-of-{parts}")
        client = None
        try:
            for batch in batches:
                rows = []
                for request, order_id, prompt in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    row = answers.known.get(request)
                    if row is None:
                        client = client or client_factory()
                        asked = datetime.now(timezone.utc).isoformat()
                        status, reply, error = client(prompt)
                        row = dict(zip(["request", *_FIELDS], (request, order_id, model, asked, status, reply, error), strict=True))
                        answers.add(row)
                    rows.append({**row, "requested_at": datetime.fromisoformat(row["requested_at"])})
                yield pa.RecordBatch.from_pylist([{f: r[f] for f in _FIELDS} for r in rows], pa.schema([
                    ("order_id", pa.int64()), ("model", pa.string()), ("requested_at", pa.timestamp("us", "UTC")),
                    ("http_status", pa.int32()), ("reply", pa.string()), ("error", pa.string())]))
        finally:
            answers.save()

    prompts = prompts.select("order_id", "prompt")
    return ((prompts if placed else prompts.repartition(parts, "order_id"))
            .select(F.concat_ws("-", "order_id", place).alias("request"), "order_id", "prompt")
            .mapInArrow(ask, ANSWER_SCHEMA))
