"""CSV exports of the lookup list, inspection slices and check results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from platewatch.operators.lookups import BATCH_SIZE, build_master_list
from platewatch.sources.csv_files import read_csv, write_csv
from platewatch.sources.warehouse import Warehouse

MASTER_LIST_EXPORT = "restaurant_master_list"
SLICE_EXPORT = "inspection_slice"

# Group batches into partitions to limit the number of directories while keeping single-batch reads cheap.
BATCHES_PER_FOLDER = 1000


def export_csv(df: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    """Publish a DataFrame as CSV with a header, replacing the previous export of that name, and read it back."""
    with warehouse.output(name).publishing() as output_dir:
        write_csv(df, output_dir)
    return read_csv(warehouse.spark, output_dir, df.schema)


def export_slice(slice_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish the main columns of an inspection slice as CSV with a header, and read it back."""
    export_df = slice_df.select(
        "inspection_id",
        "dba_name",
        "address",
        "zip",
        "inspection_date",
        "results",
        "mentions",
    )
    return export_csv(export_df, warehouse, SLICE_EXPORT)


def export_master_list(
    inspections_df: DataFrame, warehouse: Warehouse, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Publish the ordered restaurant lookup list as CSV with a header, and return it."""
    master_df = build_master_list(inspections_df, batch_size)
    last_batch = master_df.agg(F.max("batch_number")).first()[0]
    metadata = {
        "batches": 0 if last_batch is None else last_batch + 1,
        "schema": master_df.schema.toNullable().toDDL(),
    }
    with warehouse.output(MASTER_LIST_EXPORT).publishing(**metadata) as output_dir:
        export_df = master_df.withColumn(
            "shelf", floor(col("batch_number") / BATCHES_PER_FOLDER)
        )
        write_csv(
            export_df.sortWithinPartitions("shelf", "position"), output_dir, ["shelf"]
        )
    return master_df


def read_lookup_batch(warehouse: Warehouse, batch_number: int) -> DataFrame:
    """Read one batch of the published lookup list, ordered by position. Raises IndexError if out of range."""
    manifest = warehouse.output(MASTER_LIST_EXPORT).manifest()
    if not 0 <= batch_number < manifest["batches"]:
        raise IndexError(
            f"there is no batch {batch_number}: the list has {manifest['batches']}, numbered from 0"
        )
    partition_df = read_csv(
        warehouse.spark,
        f"{manifest['folder']}/shelf={batch_number // BATCHES_PER_FOLDER}",
        manifest["schema"],
    )
    return partition_df.filter(col("batch_number") == batch_number).orderBy("position")
