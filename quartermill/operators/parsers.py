"""Apply a user-supplied parser to a text column, using a UDTF in a lateral join."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

Parser = Callable[[str], Iterable[Mapping[str, object]]]


def parse_records(
    df: DataFrame, text_column: str, parser: Parser, schema_ddl: str
) -> DataFrame:
    """Parse ``text_column`` with ``parser`` and return one row per record, dropping the text column.

    The parser returns or yields mappings, and must be importable on the executors or defined in the main script.
    ``schema_ddl`` is the record schema, e.g. ``"tic string, followers int"``. Each output row keeps the other input
    columns and adds or replaces ``record_no`` (1-based) and the ``record`` struct. Missing fields are null and
    undeclared fields are dropped. A null text, or one with no records, produces no rows.

    If the parser raises or returns a value of the wrong type, all records for that input are discarded and a single
    row is emitted with ``error`` set. ``error`` is null in all other rows, and other inputs are unaffected.
    """
    record_schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(record_schema)
    result_schema = (
        StructType()
        .add("record_no", "integer")
        .add("record", record_schema)
        .add("error", "string")
    )

    @F.udtf(returnType=result_schema, useArrow=True)
    class Records:
        def eval(self, text: str) -> Iterator[tuple]:
            try:
                records = pa.array(
                    [dict(record) for record in parser(text)], arrow_type
                ).to_pylist()
            except Exception as error:
                yield None, None, f"{type(error).__name__}: {error}".encode(
                    errors="replace"
                ).decode()
            else:
                yield from (
                    (record_no, record, None)
                    for record_no, record in enumerate(records, start=1)
                )

    # Parsing costs far more than shuffling, so repartition first if there are fewer partitions than cores.
    texts = df.where(F.col(text_column).isNotNull()).select(
        F.struct(
            *map(df.__getitem__, df.drop(text_column, *result_schema.names).columns)
        ).alias("input"),
        F.col(text_column).alias("text"),
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if texts.rdd.getNumPartitions() < n_cores:
        texts = texts.repartition(n_cores)
    return texts.lateralJoin(Records(F.col("text").outer())).select(
        "input.*", *result_schema.names
    )
