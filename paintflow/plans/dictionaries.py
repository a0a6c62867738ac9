"""Seeding the dictionaries from seed files.

Areas are upserted by area_name and carrier types by type_code (ids and
creation times kept, updated_at renewed, last duplicate wins); the model map
is upserted by model. Nothing is deleted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from paintflow.operators.devices import last_per_key, upsert_dictionary
from paintflow.plans.audit import Run
from paintflow.plans.store import TableStore
from paintflow.sources.seeds import read_dictionaries


def upsert_models(target: DataFrame, batch: DataFrame) -> DataFrame:
    b = last_per_key(batch.select("model", "type_name", "black_roof", "batch_order"), "model", "batch_order")
    kept = target.join(b.select("model"), "model", "left_anti")
    return kept.select("model", "type_name", "black_roof").unionByName(b.select("model", "type_name", "black_roof"))


def seed_dictionaries(
    spark: SparkSession, store: TableStore, seed_paths, areas: DataFrame, carrier_types: DataFrame, models: DataFrame, as_of
) -> dict[str, DataFrame]:
    """Upserts the seed files' rows into the three dictionaries, stores them together and returns them."""
    seed = read_dictionaries(spark, seed_paths)
    carrier_fields = ("type_name_cn", "description", "sort_order")
    tables = {
        "process_areas": upsert_dictionary(areas, seed["process_areas"], "area_name", as_of),
        "carrier_types": upsert_dictionary(carrier_types, seed["carrier_types"], "type_code", as_of, fields=carrier_fields),
        "model_attributes": upsert_models(models, seed["models"]),
    }
    with Run(spark, store.root, "seed_dictionaries"):
        store.publish(tables)
    return {name: store.read(name) for name in tables}


def dictionary_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """All three dictionaries in one shape: dictionary, key, name, description, sort_order."""
    shapes = {
        "process_areas": ("area_name", "area_name", "description", "sort_order"),
        "carrier_types": ("type_code", "type_name_cn", "description", "sort_order"),
        "model_attributes": ("string(model)", "type_name", "black_roof", "int(null)"),
    }
    parts = [
        tables[table].selectExpr(f"'{table}' dictionary", f"{key} key", f"{name} name", f"{text} description", f"{order} sort_order")
        for table, (key, name, text, order) in shapes.items()
    ]
    return reduce(DataFrame.unionByName, parts)
