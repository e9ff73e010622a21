"""File exports for downstream systems. Review fields are exported under their source names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, to_json
from pyspark.sql.types import StructField, StructType

from starsift.functions.arrays import vector_indices, vector_values
from starsift.functions.dates import iso_timestamp
from starsift.functions.json_documents import merge_json_objects
from starsift.schema import REVIEW_COLUMNS, REVIEW_FIELDS, SCORE_COLUMNS
from starsift.sources.folders import Folder, VersionedOutput
from starsift.sources.json_lines import with_review_fields

SOURCE_NAMES = {
    **{field.column: field.source_name for field in REVIEW_FIELDS},
    "export_id": "_id",
    "iso_timestamp": "timestamp",
}
CSV_OPTIONS = {"header": True, "escape": '"'}


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines using the source field names, with explicit nulls."""
    df.withColumnsRenamed(SOURCE_NAMES).write.json(path, ignoreNullFields=False)


def read_json(
    spark: SparkSession, paths: list[str], schema: StructType | str
) -> DataFrame:
    """Read files written by :func:`write_json`, given the original DataFrame's ``schema``."""
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    source_fields = [
        StructField(SOURCE_NAMES.get(field.name, field.name), field.dataType)
        for field in target_schema
    ]
    return (
        spark.read.schema(StructType(source_fields))
        .json(paths, mode="FAILFAST")
        .toDF(*target_schema.names)
    )


def export_json(df: DataFrame, folder: Folder) -> DataFrame:
    """Replace the export in ``folder`` with ``df`` as JSON Lines, and read it back.

    If a ``document`` column holds the original review JSON, its additional fields are also written.
    """
    fields_df = df.drop("document")
    if "document" in df.columns:
        row_json = _as_json(fields_df.columns, with_nulls=True)
        path = _export_lines(
            df,
            coalesce(merge_json_objects(col("document"), row_json), row_json),
            folder,
        )
    else:
        path = VersionedOutput(folder).replace(
            lambda staging_path: write_json(df, staging_path)
        )
    return read_json(folder.spark, [path], fields_df.schema)


def export_documents(reviews: DataFrame, folder: Folder) -> DataFrame:
    """Replace the export in ``folder`` with the original documents of ``reviews`` from :func:`prepare_for_export`.

    Only the ID and any non-null scores and timestamp are set. Returns each ``document`` read back from the export,
    with its ``export_id``.
    """
    added = ["export_id", *SCORE_COLUMNS, "iso_timestamp"]
    line = coalesce(
        merge_json_objects(col("document"), _as_json(added)),
        _as_json([*REVIEW_COLUMNS, *added]),
    )
    lines = folder.spark.read.text(
        _export_lines(reviews, line, folder), lineSep="\n"
    ).toDF("document")
    return with_review_fields(lines, "document", ["export_id"]).select(
        "export_id", "document"
    )


def _as_json(columns: Sequence[str], with_nulls: bool = False) -> Column:
    row_struct = struct(
        *[col(name).alias(SOURCE_NAMES.get(name, name)) for name in columns]
    )
    return to_json(row_struct, {"ignoreNullFields": str(not with_nulls)})


def _export_lines(df: DataFrame, line: Column, folder: Folder) -> str:
    return VersionedOutput(folder).replace(df.select(line).write.text)


def export_csv(df: DataFrame, folder: Folder) -> DataFrame:
    """Replace the export in ``folder`` with ``df`` as CSV with a header, and read it back."""
    path = VersionedOutput(folder).replace(df.write.options(**CSV_OPTIONS).csv)
    return folder.spark.read.options(**CSV_OPTIONS).csv(
        path, schema=df.schema, mode="FAILFAST"
    )


def prepare_for_export(reviews: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select stored reviews with a string ID, an ISO timestamp, and the ``document`` column if present."""
    return reviews.select(
        col("review_id").cast("string").alias("export_id"),
        *REVIEW_COLUMNS,
        *SCORE_COLUMNS,
        iso_timestamp(col("recorded_at"), col("unix_review_time")).alias(
            "iso_timestamp"
        ),
        *{"document"}.intersection(reviews.columns),
        *extra_columns,
    )


def with_vector_struct(df: DataFrame, vector_col: str, size: int) -> DataFrame:
    """Replace an MLlib vector column with a portable struct of ``size``, ``indices`` and ``values``."""
    indices = vector_indices(col(vector_col))
    values = vector_values(col(vector_col))
    vector_struct = struct(
        lit(size).alias("size"), indices.alias("indices"), values.alias("values")
    )
    return df.withColumn(vector_col, vector_struct)
