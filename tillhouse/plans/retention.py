"""Cleanup of stale builds left by reruns and interrupted runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tillhouse.files import Folder, remove_if_owned
from tillhouse.operators.tables import union_all
from tillhouse.plans.publication import Publication
from tillhouse.sources.layer import Layer


def purge_stale_builds(*layers: Layer | Publication) -> list[str]:
    """Delete superseded and incomplete builds written by this application. Call only while no job is writing.

    A folder is retained while a current table references any file in it. The library only deletes what it
    created in the same run, so superseded builds from other runs are returned for an operator to delete.
    """
    return [
        folder
        for layer in layers
        for folder in layer.superseded()
        if not remove_if_owned(folder)
    ]


def _list_table_folders(layer: Layer | Publication, table_name: str) -> list[str]:
    """List every folder in the layer that contains files for a table, whether current or stale."""
    if isinstance(layer, Publication):
        parent_folders = [layer.folder.location, *layer.superseded()]
    else:
        parent_folders = [
            layer.folder / build for build in layer.folder.names("build-*")
        ]
    folder_name = layer.prefix + table_name
    return [
        f"{parent}/{folder_name}"
        for parent in parent_folders
        if Folder(layer.spark, parent).exists(folder_name)
    ]


def storage_report(*layers: Layer | Publication) -> DataFrame:
    """Return each current table's ``row_count`` and its total ``stored_rows`` across all builds."""

    def count_rows(
        layer: Layer | Publication, name: str, current_df: DataFrame
    ) -> DataFrame:
        all_builds_df = layer.spark.read.schema(current_df.schema).parquet(
            *_list_table_folders(layer, name)
        )
        flagged_df = current_df.selectExpr("true as is_current").union(
            all_builds_df.selectExpr("false")
        )
        return flagged_df.agg(
            lit(layer.name).alias("layer"),
            lit(name).alias("table_name"),
            count_if("is_current").alias("row_count"),
            count_if(~col("is_current")).alias("stored_rows"),
        )

    return union_all(
        count_rows(layer, name, df)
        for layer in layers
        for name, df in layer.current().items()
    )
