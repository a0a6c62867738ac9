"""Declared schemas and readers for the plant's source tables.

Tables are stored as Parquet, one dataset per table, under one folder. The
readers never infer schemas: each table has a declared DDL schema so that a
file written with a drifting type fails loudly instead of silently changing a
join key. Column pruning and filter pushdown reach the Parquet scan because
the readers return plain DataFrames that callers project and filter lazily.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

DEVICE_STRUCT = (
    "struct<id: string, type: string, plc: string, tag: string, RBindex: string, "
    "remark: string, process_area: string, carrier_type: string, "
    "tag_carrier_id: string, carrier_id: string, DataSkidNo: string, tagSkidNo: string>"
)

POSITION_COLUMNS = (
    "id bigint, plc string, tag string, rb_index string, remark string, "
    "process_area string, carrier_id string, carrier_type string, vehicle_id string, "
    "body_type string, color_code string, platform_code string, black_roof_flag string, "
    "rework_flag string, reserved_1 string, reserved_2 string, raw_data string, "
    "position_created_at timestamp, vehicle_updated_at timestamp"
)

PASS_COLUMNS = (
    "id bigint, date_evt timestamp_ntz, shift_nr bigint, rw_station_id string, "
    "rw_station_status bigint, skid_id string, skid_type string, skid_is_empty bigint, "
    "body_id string, body_type string, mds_data string, mds_telegram_type string, "
    "fk_erp_hist_id bigint, cycle_num string, production_segment_id bigint, "
    "etl_modify_date timestamp_ntz, etl_source_id bigint"
)

# Declared schemas of the source tables (Spark DDL).
SCHEMAS: dict[str, str] = {
    "tag_messages": "seq bigint, received_at timestamp, message string",
    "device_files": (
        "file_id bigint, file_name string, description string, version string, "
        "last_modified string, "
        f"config array<struct<plc: string, devices: array<{DEVICE_STRUCT}>>>, "
        "metadata struct<totalDevices: int, deviceTypes: array<string>>"
    ),
    "rb_positions": POSITION_COLUMNS,
    "station_passes": PASS_COLUMNS,
    "inspections": (
        "history_id bigint, model int, serial_number string, global_serial_number string, "
        "color smallint, date_time timestamp_ntz, enabled boolean, status int, result int, "
        "action int, wers_code string, color_code string, suffix_mask string, tunnel int, "
        "finished boolean, finish_line int, cycle int, repaired boolean, scrap boolean"
    ),
    "inspection_defects": (
        "history_id bigint, part int, defect int, station int, zone int, count smallint, "
        "size decimal(18,6), x_manto int, y_manto int, enabled boolean, status int, "
        "result int, feedback int, observations string, camera int, x_mesh double, "
        "y_mesh double, z_mesh double, diameter double, original_station smallint"
    ),
    "project_orders": (
        "project_vehicle_no string, file_name string, project_stage string, "
        "code_6bit string, color_interior string, kom_no string, knr_no string, "
        "pin_no string, pin_prefix string, composite_pin_no string, block_no int, "
        "created_at timestamp, updated_at timestamp"
    ),
    "model_attributes": "model int, type_name string, black_roof string",
    "process_areas": (
        "id int, area_name string, description string, sort_order int, "
        "created_at timestamp, updated_at timestamp"
    ),
    "carrier_types": (
        "id int, type_code string, type_name_cn string, description string, "
        "sort_order int, created_at timestamp, updated_at timestamp"
    ),
    "vehicle_codes": (
        "id int, kind string, code string, name string, description string, "
        "is_defined boolean, first_seen timestamp, created_at timestamp, updated_at timestamp"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def folder_source(spark: SparkSession, base_dir: str) -> Callable[[str], DataFrame]:
    """The tables of a folder by name, as the refresh jobs take their sources."""
    return partial(read_table, spark, base_dir)


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables; returns them in the order asked for."""
    return [read_table(spark, base_dir, n) for n in names]
