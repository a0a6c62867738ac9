"""Shared derivations for the named queries.

`Warehouse` reads the source tables of one folder and builds the derived
tables (defect summary, registry, facts, marts) on demand, each once per
instance, so a query that needs several of them reuses one lazy plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paintflow.operators import defects, registry, warehouse
from paintflow.sources.tables import read_table


class Warehouse:
    def __init__(self, spark: SparkSession, tables_dir: str, as_of=None):
        self.spark = spark
        self.tables_dir = tables_dir
        self._as_of = as_of

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def as_of(self):
        """Load stamp: the given one, else the newest position update (no clock reads)."""
        if self._as_of is not None:
            return F.lit(self._as_of).cast("timestamp")
        return self.table("rb_positions").agg(F.max("vehicle_updated_at")).scalar()

    # sources
    @property
    def inspections(self) -> DataFrame:
        return self.table("inspections")

    @property
    def detail(self) -> DataFrame:
        return self.table("inspection_defects")

    @property
    def model_map(self) -> DataFrame:
        return self.table("model_attributes")

    @property
    def passes(self) -> DataFrame:
        return self.table("station_passes")

    @property
    def orders(self) -> DataFrame:
        return self.table("project_orders")

    @property
    def positions(self) -> DataFrame:
        return self.table("rb_positions")

    @property
    def codes(self) -> DataFrame:
        return self.table("vehicle_codes")

    @property
    def areas(self) -> DataFrame:
        return self.table("process_areas")

    @property
    def carrier_types(self) -> DataFrame:
        return self.table("carrier_types")

    # derived
    @cached_property
    def summary(self) -> DataFrame:
        return defects.defect_summary(self.inspections, self.detail, self.model_map)

    @cached_property
    def registry(self) -> DataFrame:
        return registry.rebuild_registry(self.passes, self.orders)

    @cached_property
    def enriched(self) -> DataFrame:
        return warehouse.fct_vehicle_defect_enriched(self.registry, self.summary)

    @cached_property
    def detections(self) -> DataFrame:
        return warehouse.fct_vehicle_defect_detection(self.summary)

    @cached_property
    def all_positions(self) -> DataFrame:
        return warehouse.fct_position_current_all(self.positions, self.orders)

    @cached_property
    def tracking(self) -> DataFrame:
        return warehouse.fct_vehicle_position_current(self.all_positions)

    @cached_property
    def abnormal(self) -> DataFrame:
        return warehouse.fct_abnormal_vehicle_current(self.all_positions)

    @cached_property
    def latest_defect(self) -> DataFrame:
        return warehouse.latest_defect_per_vehicle(self.summary)

    @cached_property
    def dim_area(self) -> DataFrame:
        return warehouse.dim_process_area(self.areas, self.as_of)

    @cached_property
    def profile(self) -> DataFrame:
        return warehouse.dim_vehicle_profile(self.tracking, self.latest_defect, self.registry, self.codes, self.as_of)

    @cached_property
    def quality360(self) -> DataFrame:
        return warehouse.mart_vehicle_quality_360(self.enriched, self.tracking, self.codes, self.carrier_types)

    @cached_property
    def abnormal_mart(self) -> DataFrame:
        return warehouse.mart_abnormal_vehicle_current(self.abnormal, self.dim_area, self.codes, self.carrier_types)

    @cached_property
    def overview(self) -> DataFrame:
        return warehouse.mart_position_current_overview(self.all_positions, self.dim_area, self.codes, self.carrier_types)

    @cached_property
    def watermarks(self) -> DataFrame:
        return warehouse.source_watermarks(self.positions, self.inspections, self.as_of)
