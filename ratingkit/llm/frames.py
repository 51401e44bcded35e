"""Small helpers that the operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingkit.config import new_work_dir


#: Words are ASCII letters and digits and all characters beyond ASCII.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` less the columns called like one of ``names``, in any case."""
    taken = {n.lower() for n in names}
    return df.select([f"`{c}`" for c in df.columns if c.lower() not in taken])


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later jobs start from the written rows, so a lost executor costs no more
    than the tasks that it ran.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, purpose: str, stored: bool = False) -> DataFrame:
    """``df`` with a unique ``__row`` that later reads of it agree on.

    ``stored`` promises rows as they were read from Parquet files, or some of
    them; file and position then name each row. Other rows are numbered in a
    written copy.
    """
    if stored:
        try:
            place = df.metadataColumn("_metadata")
        except AnalysisException:  # not read from files after all
            pass
        else:
            return df.withColumn("__row", F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("at")))
    return staged(df.withColumn("__row", F.monotonically_increasing_id()), purpose)


def append_columns(
    df: DataFrame, ddl: str, start: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]]
) -> DataFrame:
    """``df`` with the columns of ``ddl``, computed per Arrow batch.

    ``start`` runs once per task and returns the function that turns a batch
    into the new columns. Columns of ``df`` with the same names are replaced.
    """
    new = StructType.fromDDL(ddl)
    kept = without(df, new.names)
    types = [pa.field(f.name, _arrow_type(f.dataType.simpleString())) for f in new.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            made = [pa.array(x, t.type) if not isinstance(x, pa.Array) else x.cast(t.type)
                    for x, t in zip(compute(batch), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names=[*batch.schema.names, *new.names])

    # Python can't be given a column with a dot in its name.
    plain = kept.toDF(*[f"__column_{i}" if "." in c else c for i, c in enumerate(kept.columns)])
    return plain.mapInArrow(run, StructType([*plain.schema.fields, *new.fields])).toDF(*kept.columns, *new.names)


def _arrow_type(name: str) -> pa.DataType:
    if name.startswith("array<"):
        return pa.list_(_arrow_type(name[6:-1]))
    return {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
            "string": pa.string(), "boolean": pa.bool_()}[name]


def text_bytes(batch: pa.RecordBatch, column: str) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of a batch; a null text is empty."""
    values = batch.column(batch.schema.get_field_index(column))
    for value in values.cast(pa.large_binary()):
        yield value.as_py() or b""


def words_of(text: bytes) -> list[bytes]:
    """The words of a text, ASCII letters in lower case."""
    return text.translate(_WORD_BYTES).split()
