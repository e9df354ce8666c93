"""Reading documents and running Arrow-batched text functions over them.

Every operator of this subpackage takes a DataFrame with ``doc_id`` and
``text``. A null text counts as empty; further columns are ignored unless an
operator says that it keeps them, so their names can't clash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revrec.session import job_folder, ship_package

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

ARROW_TYPES = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
    "boolean": pa.bool_(), "binary": pa.binary(), "array<string>": pa.list_(pa.string()),
    "array<bigint>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()), "array<double>": pa.list_(pa.float64()),
}

# Text handled at once inside a task; a longer single text is handled alone.
SLICE_BYTES = 4 << 20


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def id_remainder(divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a split that never changes."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about SLICE_BYTES of text."""
    lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()
    begin = held = 0
    for row, length in enumerate(lengths):
        if held and held + length > SLICE_BYTES:
            yield batch.slice(begin, row - begin)
            begin, held = row, 0
        held += length
    if begin < batch.num_rows:
        yield batch.slice(begin)


def map_texts(docs: DataFrame, prepare: Callable[[], Callable[[list[str]], Sequence]],
              new_columns: str, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Add columns computed from each whole text, in bounded slices.

    ``prepare`` runs once per task and returns a function from a list of texts
    to one list or Arrow array per new column (DDL in ``new_columns``). Only
    the columns in ``keep`` pass through; a new column named ``text`` replaces
    the text read.
    """
    ship_package(docs.sparkSession)
    added = StructType.fromDDL(new_columns)
    kept = [docs.schema[name] for name in keep if name not in added.names]
    names = [field.name for field in kept]
    kinds = [ARROW_TYPES[field.dataType.simpleString()] for field in added]
    out_names = names + added.names

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for batch in batches:
            for part in text_slices(batch):
                texts = [text or "" for text in part.column("text").to_pylist()]
                made = [value if isinstance(value, pa.Array) else pa.array(value, kind)
                        for value, kind in zip(work(texts), kinds)]
                yield pa.RecordBatch.from_arrays([part.column(n) for n in names] + made, out_names)

    source = docs.select(*dict.fromkeys([*names, "text"]))
    return source.mapInArrow(run, StructType(kept + added.fields))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared folder and read it back.

    Later stages then survive lost executors without repeating earlier work.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
