"""Payload shape checks: members outside the declared schema and values lost to type mismatches.

Besides the typed parse, each valid record is read once more into maps of raw
member text: the root object, and each declared object.  Comparing the maps
with the typed parse tells which members are undeclared and which declared
members were present but came out NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.parse import NUMERIC_TEXT_PATHS, PAYLOAD_SCHEMA, decimal_number, decoded_records, is_valid

RAW_MAP = T.MapType(T.StringType(), T.StringType())


def _declared_objects(schema: T.StructType, prefix: str = "") -> dict[str, T.StructType]:
    out = {prefix: schema}
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType):
            out.update(_declared_objects(f.dataType, f"{prefix}{f.name}."))
    return out


# Declared object path ("" is the root) -> its declared struct.
DECLARED_OBJECTS = {k.rstrip("."): v for k, v in _declared_objects(PAYLOAD_SCHEMA).items()}


def _parsed(payload: Column, path: str) -> Column:
    c = payload
    for part in [p for p in path.split(".") if p]:
        c = c.getField(part)
    return c


def _map_col(path: str) -> str:
    return "_m_" + path.replace(".", "__")


def _maps_for(valid: DataFrame) -> DataFrame:
    """Add ``_m_<object>`` raw-member maps for the root and every declared object that is an object."""
    text = F.col("value").cast("string")
    out = valid.withColumn(_map_col(""), F.from_json(text, RAW_MAP))
    # Parents come before children in DECLARED_OBJECTS, so each map reads its parent's map.
    for path in DECLARED_OBJECTS:
        if not path:
            continue
        parent, _, name = path.rpartition(".")
        raw = F.col(_map_col(parent)).getItem(name)
        is_obj = _parsed(F.col("_p"), path).isNotNull()
        out = out.withColumn(_map_col(path), F.when(is_obj, F.from_json(raw, RAW_MAP)))
    return out


def valid_with_maps(messages: DataFrame) -> DataFrame:
    decoded = decoded_records(messages, ["value"])
    return _maps_for(decoded.where(is_valid(F.col("_p"), F.col("_obj"))))


def _prefixer(prefix: str):
    def add(k: Column) -> Column:
        return F.concat(F.lit(prefix), k)

    return add


def undeclared_fields(messages: DataFrame) -> DataFrame:
    """Dotted paths of members present in a declared object but not declared, with the rows holding them."""
    d = valid_with_maps(messages)
    found = []
    for path, struct in DECLARED_OBJECTS.items():
        declared = F.array(*[F.lit(f.name) for f in struct.fields])
        keys = F.array_except(F.map_keys(F.col(_map_col(path))), declared)
        prefix = f"{path}." if path else ""
        found.append(F.transform(keys, _prefixer(prefix)))
    paths = d.select(F.explode(F.array_distinct(F.flatten(F.array(*[F.coalesce(f, F.array().cast("array<string>")) for f in found])))).alias("field_path"))
    return paths.groupBy("field_path").agg(F.count(F.lit(1)).alias("records"))


def _silver_value(payload: Column, path: str) -> Column:
    c = _parsed(payload, path)
    return decimal_number(c) if path in NUMERIC_TEXT_PATHS else c


def mistyped_fields(messages: DataFrame) -> DataFrame:
    """Declared leaf or object paths present with a non-null value that the typed parse turned into NULL."""
    d = valid_with_maps(messages)
    hits = []
    for path, struct in DECLARED_OBJECTS.items():
        m = F.col(_map_col(path))
        for f in struct.fields:
            full = f"{path}.{f.name}" if path else f.name
            present = m.isNotNull() & F.map_contains_key(m, f.name) & m.getItem(f.name).isNotNull()
            lost = present & _silver_value(F.col("_p"), full).isNull()
            hits.append(F.when(lost, F.lit(full)))
    paths = d.select(F.explode(F.filter(F.array(*hits), lambda x: x.isNotNull())).alias("field_path"))
    return paths.groupBy("field_path").agg(F.count(F.lit(1)).alias("records"))
