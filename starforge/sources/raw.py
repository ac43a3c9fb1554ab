"""Declared schemas of the raw ERP extracts and readers for them.

Every extract is read with an explicit schema, never an inferred one, so a
changed file layout fails loudly at the scan instead of leaking new types into
the marts. Each table is expected at ``<source_dir>/<name>.parquet`` (a single
file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_D = T.DateType()
_B = T.BooleanType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    # customer master
    "kna1": _schema(
        ("kunnr", _S), ("name1", _S), ("name2", _S), ("land1", _S), ("regio", _S),
        ("ort01", _S), ("pstlz", _S), ("stras", _S), ("ktokd", _S), ("brsch", _S),
        ("spras", _S), ("erdat", _D), ("loevm", _B), ("_loaded_at", _TS),
    ),
    # material master
    "mara": _schema(
        ("matnr", _S), ("mtart", _S), ("mbrsh", _S), ("matkl", _S), ("meins", _S),
        ("bstme", _S), ("gewei", _S), ("ntgew", T.DecimalType(13, 3)),
        ("brgew", T.DecimalType(13, 3)), ("spart", _S), ("prdha", _S), ("ersda", _D),
        ("laeda", _D), ("lvorm", _B), ("_loaded_at", _TS),
    ),
    # vendor master
    "lfa1": _schema(
        ("lifnr", _S), ("name1", _S), ("name2", _S), ("land1", _S), ("regio", _S),
        ("ort01", _S), ("pstlz", _S), ("ktokk", _S), ("brsch", _S), ("erdat", _D),
        ("loevm", _B), ("sperr", _B), ("_loaded_at", _TS),
    ),
    # sales document headers
    "vbak": _schema(
        ("vbeln", _S), ("auart", _S), ("vkorg", _S), ("vtweg", _S), ("spart", _S),
        ("kunnr", _S), ("erdat", _D), ("audat", _D), ("gbstk", _S), ("_loaded_at", _TS),
    ),
    # sales document items
    "vbap": _schema(
        ("vbeln", _S), ("posnr", _S), ("matnr", _S), ("arktx", _S),
        ("kwmeng", T.DecimalType(15, 3)), ("vrkme", _S), ("netwr", T.DecimalType(15, 2)),
        ("waerk", _S), ("werks", _S), ("lgort", _S), ("_loaded_at", _TS),
    ),
    # purchase order headers
    "ekko": _schema(
        ("ebeln", _S), ("bsart", _S), ("ekorg", _S), ("ekgrp", _S), ("lifnr", _S),
        ("bedat", _D), ("statu", _S), ("loekz", _S), ("_loaded_at", _TS),
    ),
    # purchase order items
    "ekpo": _schema(
        ("ebeln", _S), ("ebelp", _S), ("matnr", _S), ("eindt", _D),
        ("menge", T.DecimalType(13, 3)), ("meins", _S), ("netpr", T.DecimalType(13, 2)),
        ("netwr", T.DecimalType(13, 2)), ("waers", _S), ("werks", _S), ("lgort", _S),
        ("_loaded_at", _TS),
    ),
    # stock movements (material document lines)
    "mseg": _schema(
        ("mblnr", _S), ("mjahr", _S), ("zeile", _S), ("bwart", _S), ("matnr", _S),
        ("werks", _S), ("lgort", _S), ("budat", _D), ("shkzg", _S),
        ("menge", T.DecimalType(13, 3)), ("dmbtr", T.DecimalType(13, 2)), ("waers", _S),
        ("_loaded_at", _TS),
    ),
    # stock reservations (items)
    "resb": _schema(
        ("rsnum", T.LongType()), ("rspos", T.LongType()), ("matnr", _S), ("werks", _S), ("lgort", _S),
        ("bdter", _D), ("bdmng", T.DecimalType(13, 3)), ("enmng", T.DecimalType(13, 3)), ("meins", _S),
        ("kzear", _B), ("xloek", _B), ("_loaded_at", _TS),
    ),
    # exchange rates
    "tcurr": _schema(
        ("entry", T.LongType()), ("kurst", _S), ("fcurr", _S), ("tcurr", _S), ("gdatu", _D),
        ("ukurs", T.DecimalType(15, 8)), ("_loaded_at", _TS),
    ),
}

# Document key of each extract: what identifies one business record.
DOCUMENT_KEYS: dict[str, tuple[str, ...]] = {
    "kna1": ("kunnr",),
    "mara": ("matnr",),
    "lfa1": ("lifnr",),
    "vbak": ("vbeln",),
    "vbap": ("vbeln", "posnr"),
    "ekko": ("ebeln",),
    "ekpo": ("ebeln", "ebelp"),
    "mseg": ("mblnr", "mjahr", "zeile"),
}

# Extracts the star schema is built from; mseg only feeds the inventory marts.
WAREHOUSE_SOURCES = ("kna1", "mara", "lfa1", "vbak", "vbap", "ekko", "ekpo")
ALL_SOURCES = WAREHOUSE_SOURCES + ("mseg",)


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def source_scan(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Batch scan of one raw extract with its declared schema."""
    if name not in RAW_SCHEMAS:
        raise KeyError(f"unknown source table {name!r}")
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(source_path(source_dir, name))


def source_stream(spark: SparkSession, source_dir: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of one raw extract: new files landing under its path are picked up.

    The braces turn the path into a Hadoop glob, which lets the file source
    accept both a single landed file and a folder of part files.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}.{{parquet}}")
