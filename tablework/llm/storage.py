"""Intermediate tables of the operators, in the folder that the cluster shares."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.session import fresh_location

#: Bits for each value of a bitmap that filters rows, and the most bits that one has.
BITS_EACH, MOST_BITS = 8, 1 << 28

#: Folders that ``stored`` has made for the innermost operation under way.
_made: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("made", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it from there.

    This cuts the lineage and survives the loss of any executor.  Within an operation that
    ``leaves`` only its result, the table goes when the operation ends.
    """
    path = fresh_location(df.sparkSession, name)
    if (made := _made.get()) is not None:
        made.append((df.sparkSession, path))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def leaves(name: str) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """An operation whose result is stored as ``name``, while the tables that it stored on the way are removed."""

    def only_result(operation: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operation)
        def run(*args, **kwargs) -> DataFrame:
            outer, made = _made.get(), []
            _made.set(made)
            try:
                result = operation(*args, **kwargs)
                _made.set(outer)
                return stored(result, name)
            finally:
                _made.set(outer)
                for spark, path in made:
                    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
                    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        return run
    return only_result


def unused(name: str, df: DataFrame) -> str:
    """``name``, or a longer one where ``df`` has a column of that name (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def likely_among(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is in ``values`` (one column), and about an eighth of the others.

    A bitmap of hashes goes to every task, so a join that follows moves few rows in vain.  That
    has to be an inner join: Spark would carry out a semi-join first.
    """
    n_bits = min(max(values.count() * BITS_EACH, 1 << 15), MOST_BITS)
    bucket, bits = unused("bucket", df), unused("bits", df)

    def place(name: str) -> str:
        return f"pmod(xxhash64(`{name}`, 17), {n_bits}L)"

    own = place(values.columns[0])
    marked = values.groupBy(F.expr(f"bitmap_bucket_number({own})").alias(bucket)).agg(
        F.expr(f"bitmap_construct_agg(bitmap_bit_position({own}))").alias(bits)
    )
    at = f"bitmap_bit_position({place(column)})"
    byte = f"cast(conv(hex(substring({bits}, cast({at} div 8 as int) + 1, 1)), 16, 10) as int)"
    found = df.join(F.broadcast(marked), F.expr(f"bitmap_bucket_number({place(column)})") == F.col(bucket))
    return found.where(f"shiftright({byte}, cast({at} % 8 as int)) & 1 = 1").select(*df.columns)
