"""What the text operations share: words, hashes, batch sizes and samples."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import session

#: The six characters that separate words; ``bytes.split()`` splits on the same ones.
WHITE = b"\t\n\x0b\x0c\r "

#: The same words as a Spark regular expression.
WORD = r"[^\x20\x09-\x0D]+"

#: Odd multiplier of the rolling hash (the golden ratio in 64 bits).
BASE = np.uint64(0x9E3779B97F4A7C15)


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings of the text jobs: Arrow batches end at 16 MB of data,
    so a batch of very long texts fits a Python worker."""
    session.prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))
    return spark


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; a null text has none."""
    return text.split() if text else []


def word_hashes(parts: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash (a polynomial modulo 2**64) of every window of ``size``
    consecutive words; none if there are fewer words."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size if n else 0):
        out *= BASE
        out += hashes[k : k + n]
    return out


def bounded_sample(rows: DataFrame, key: str | Column, limit: int, seed: int = 0) -> DataFrame:
    """About ``limit`` rows chosen by a hash of ``key``; all rows if there are
    no more than that. The choice is the same in every run."""
    total = rows.count()
    if total <= limit:
        return rows
    spread = 1 << 40
    place = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(spread))
    return rows.where(place < F.lit(int(spread * limit / total)))


def joined_in_place(rows: DataFrame, limit: int = 1 << 20) -> DataFrame:
    """``rows`` (a few numbers each) with a broadcast hint if there are at most
    ``limit``, so that a join leaves long texts where they are. More rows come
    back without a hint, for Spark to join by a shuffle."""
    return F.broadcast(rows) if rows.count() <= limit else rows
