"""Word and whitespace patterns, and helpers for processing text in Arrow batches."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trailhouse.tasks import Batches, map_batches

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def map_text_column(
    df: DataFrame,
    text_col: str,
    func: Callable[[pa.Array], Mapping[str, object]],
    schema: str,
) -> DataFrame:
    """Replace ``text_col`` with the columns in ``schema``, computed by ``func``.

    ``func`` receives an array of texts, with nulls converted to empty strings and invalid UTF-8
    sequences replaced, and returns a mapping from each new column's name to its values.
    """
    passthrough = [field for field in df.schema if field.name != text_col]
    output_schema = StructType([*passthrough, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def transform_batches(batches: Batches) -> Batches:
        for batch in batches:
            columns = {field.name: batch[field.name] for field in passthrough} | func(
                batch[text_col]
            )
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    valid_text = make_valid_utf8(coalesce(text_col, lit("")))
    return map_batches(
        df.withColumn(text_col, valid_text), transform_batches, output_schema
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all code points and their text indices, padding each text with a space at each end."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return code_points, np.repeat(
        np.arange(len(padded), dtype=np.int32), list(map(len, padded))
    )
