"""Read WARC files, plain or gzipped, as one row per record.

Spark's text reader streams each file and splits it at every candidate record boundary. The
delimiter can also occur inside a payload, for example when a page quotes an archive. Chunks are
therefore reassembled up to the record's ``Content-Length``, so a page cannot spoof a capture of
another page.
"""

import re
from collections import deque
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.llm.batches import Batches, map_batches

# A record with a larger declared size cannot fit in a row, so it is not reassembled.
MAX_RECORD_BYTES = 2**31 - 1

_LINE_END = b"\r\n"
_BLANK_LINE = b"\r\n\r\n"
_OPENING = b"WARC/"
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?i)\r\ncontent-length:[ \t]*(\d{1,18})")
_RECORDS_PER_BATCH = 32

# Files are not splittable: record boundaries can only be found by reading from the start.
_ONE_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read ``.warc`` and ``.warc.gz`` files at ``path`` into a binary ``record`` column.

    Each file is streamed by one task, with no shuffle. A record that does not match its declared
    length is emitted up to the next WARC version line, where reading resumes;
    ``warc.parse_records`` flags it as truncated if it is too short. Empty files produce no rows.
    """
    chunks = _create_reader_session(spark).read.text(
        path,
        lineSep=(_LINE_END + _OPENING).decode(),
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    binary_chunks = chunks.select(col("value").cast("binary").alias("record"))
    return map_batches(binary_chunks, _iter_record_batches, binary_chunks.schema)


def _create_reader_session(spark: SparkSession) -> SparkSession:
    """Create a session with the config of ``spark``, but with file splitting and packing disabled."""
    reader_session = spark.newSession()
    overrides = dict(spark.conf.getAll.items() - reader_session.conf.getAll.items())
    for key, value in (overrides | _ONE_TASK_PER_FILE_CONF).items():
        try:
            reader_session.conf.set(key, value)
        except AnalysisException as error:
            # A later ``getOrCreate`` leaves static configs in a session, and these cannot be copied.
            if not (error.getCondition() or "").startswith("CANNOT_MODIFY"):
                raise
    return reader_session


def _iter_record_batches(batches: Batches) -> Batches:
    raw_chunks = (chunk.as_py() for batch in batches for chunk in batch["record"])
    chunks = (
        _OPENING + chunk if index else chunk for index, chunk in enumerate(raw_chunks)
    )
    for records in batched(_reassemble_records(chunks), _RECORDS_PER_BATCH):
        yield pa.record_batch({"record": pa.array(records, pa.binary())})


def _declared_record_size(chunk: bytes) -> int:
    """Return the header size plus ``Content-Length``, or 0 if the length is missing or too large."""
    header_end = chunk.find(_BLANK_LINE)
    length_match = _CONTENT_LENGTH_PATTERN.search(chunk, 0, max(header_end, 0))
    declared_size = (
        header_end + len(_BLANK_LINE) + int(length_match[1]) if length_match else 0
    )
    return declared_size if declared_size <= MAX_RECORD_BYTES else 0


def _reassemble_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    read_ahead = deque()

    def next_chunk() -> bytes | None:
        return read_ahead.popleft() if read_ahead else next(chunks, None)

    while (first_chunk := next_chunk()) is not None:
        extra_chunks = []
        remaining_bytes = _declared_record_size(first_chunk) - len(first_chunk)
        while remaining_bytes > 0 and (chunk := next_chunk()) is not None:
            extra_chunks.append(chunk)
            remaining_bytes -= len(_LINE_END) + len(chunk)
        if -len(_BLANK_LINE) <= remaining_bytes <= 0:
            yield _LINE_END.join([first_chunk, *extra_chunks])
        else:
            read_ahead.extendleft(reversed(extra_chunks))
            yield first_chunk
