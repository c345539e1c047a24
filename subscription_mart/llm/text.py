"""Helpers shared by the text operators: folds, stored intermediate tables and vectorised text access."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscription_mart.session import work_path

# Characters handled at once inside a task, so that memory does not follow the length of a text.
PIECE_CHARS = 1 << 20
BATCH_ROWS = 2000


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold number of a row: CRC-32 of the id written as text (a null id counts as empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def limit_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of at most ``BATCH_ROWS`` rows from now on, as rows with texts are large."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    rows = int(spark.conf.get(setting))
    spark.conf.set(setting, str(min(rows, BATCH_ROWS) if rows > 0 else BATCH_ROWS))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table in the session's shared folder and read back.

    The copy cuts lineage and survives the loss of an executor.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


def pieces(texts: Sequence[str | None], overlap: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts as code points, joined to blocks of bounded length.

    Yields (code points, start of each piece, index of the text it belongs
    to).  A text longer than a block is cut into several pieces, each of
    which repeats the last ``overlap`` characters of the piece before it,
    so every run of ``overlap + 1`` characters lies in exactly one piece.
    Empty and missing texts have no piece.
    """
    block: list[str] = []
    owners: list[int] = []
    size = 0

    def joined():
        starts = np.cumsum([0, *map(len, block[:-1])])
        return code_points("".join(block)), starts, np.array(owners)

    for i, text in enumerate(texts):
        if not text:
            continue
        for at in range(0, max(1, len(text) - overlap), PIECE_CHARS):
            piece = text[at:at + PIECE_CHARS + overlap]
            if block and size + len(piece) > PIECE_CHARS:
                yield joined()
                block, owners, size = [], [], 0
            block.append(piece)
            owners.append(i)
            size += len(piece)
    if block:
        yield joined()
