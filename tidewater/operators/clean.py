"""Cleaned customer rows: one spelling for equal values, and no impossible numbers."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tidewater.functions.columns import full_name

# Characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
LOWER_CASE = ["gender", "email"]
RANGES = {"latitude": (-90, 90), "longitude": (-180, 180), "age": (0, None), "registered_age": (0, None)}


@F.arrow_udf(ArrayType(StringType()))
def composed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Every text of an array in Unicode normal form C, which Spark SQL has no function for."""
    for batch in batches:
        texts = batch.flatten()
        beyond_ascii = pc.fill_null(pc.invert(pc.string_is_ascii(texts)), False)
        normal = [unicodedata.normalize("NFC", t) for t in texts.filter(beyond_ascii).to_pylist()]
        yield pa.ListArray.from_arrays(pc.subtract(batch.offsets, batch.offsets[0]), pc.replace_with_mask(texts, beyond_ascii, pa.array(normal, texts.type)))


def clean_customers(customers: DataFrame) -> DataFrame:
    """The same rows and columns with cleaned values.

    Gender and email go to lower case.  Texts other than ``user_id`` are composed and lose
    white space at both ends; a blank one becomes NULL.  Coordinates off the globe and
    negative ages become NULL.  ``full_name`` follows the cleaned names.  Cleaning twice
    changes nothing.
    """
    texts = [c for c, t in customers.dtypes if t == "string" and c not in ("user_id", "full_name")]
    lowered = F.array(*[F.lower(c) if c in LOWER_CASE else F.col(c) for c in texts])
    rows = customers.withColumn("_texts", composed(lowered))
    trimmed = {c: F.nullif(F.trim(F.col("_texts")[i], F.lit(WHITE_SPACE)), F.lit("")) for i, c in enumerate(texts)}
    possible = {c: F.when((F.col(c) >= low) & (F.col(c) <= high if high else F.lit(True)), F.col(c)) for c, (low, high) in RANGES.items()}
    cleaned = rows.withColumns(trimmed | possible).withColumn("full_name", full_name("first_name", "last_name"))
    return cleaned.select(*customers.columns)
