"""Jobs over layered tenant settings (1 environment, 2 user, 3 defaults; lower wins)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.operators import nested, ordering
from sparkwrangle.plans.common import load
from sparkwrangle.sources.workspace import Workspace

ENVIRONMENT, USER, DEFAULTS = 1, 2, 3


def layer_entries(layers: DataFrame) -> DataFrame:
    """One value per (tenant, layer, key): repeats collapse; among differing rows the latest
    update wins, then the greatest value with NULL first."""
    order = [F.col("updated_at").desc(), F.col("setting_value").desc_nulls_first()]
    return ordering.dedup_keep_first(layers, ["tenant_id", "layer", "setting_key"], order, removed=None)


def layer_maps(layers: DataFrame) -> DataFrame:
    """One key-to-value map per (tenant, layer), NULL values kept."""
    e = layer_entries(layers)
    return nested.build_maps(e, ["tenant_id", "layer"], "setting_key", "setting_value", name="settings")


def settings_layer_entries_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-tenant layer maps exploded back to one row per key and value."""
    maps = layer_maps(load(spark, base_dir, "setting_layers"))
    return nested.explode_maps(maps, "settings", "setting_key", "setting_value").select("tenant_id", "layer", "setting_key", "setting_value")


def settings_layer_maps_job(spark, base_dir):
    return layer_maps(load(spark, base_dir, "setting_layers")).withColumn("n_keys", F.size("settings"))


def resolve_settings(layers: DataFrame) -> DataFrame:
    """Per (tenant, key), the value of the highest-priority layer setting it, even NULL."""
    e = layer_entries(layers)
    r = nested.resolve_layers(e, "tenant_id", "setting_key", "layer", ["setting_value", "updated_at"])
    return r.select("tenant_id", "setting_key", "setting_value", F.col("layer").alias("from_layer"), "updated_at")


def settings_resolve_job(spark, base_dir):
    """Write the resolved configuration table and return it."""
    r = resolve_settings(load(spark, base_dir, "setting_layers")).drop("updated_at")
    return Workspace(spark, "settings_resolve").write_and_read(r, "resolved_settings")


def _tenant_layer_maps(layers: DataFrame) -> DataFrame:
    """Per tenant, its user map and its defaults map (NULL when the layer is absent)."""
    m = layer_maps(layers)
    return m.groupBy("tenant_id").agg(
        F.max_by(F.when(F.col("layer") == USER, F.col("settings")), F.when(F.col("layer") == USER, F.lit(1))).alias("user"),
        F.max_by(F.when(F.col("layer") == DEFAULTS, F.col("settings")), F.when(F.col("layer") == DEFAULTS, F.lit(1))).alias("defaults"),
    )


PROBES = {"timeout": "30", "port": "5432", "proxy": "none"}


def settings_probe_job(spark, base_dir, probes=PROBES):
    t = _tenant_layer_maps(load(spark, base_dir, "setting_layers")).filter(F.col("user").isNotNull())
    return t.select("tenant_id", F.inline(nested.probe_maps(F.col("user"), probes)))


def settings_user_over_defaults_job(spark, base_dir):
    t = _tenant_layer_maps(load(spark, base_dir, "setting_layers")).filter(F.col("user").isNotNull() | F.col("defaults").isNotNull())
    empty = F.create_map().cast("map<string,string>")
    user, defaults = F.coalesce("user", empty), F.coalesce("defaults", empty)
    return t.select("tenant_id", nested.merge_maps(defaults, user).alias("update_merge"), nested.setdefault_maps(defaults, user).alias("setdefault_merge"))


def settings_non_default_job(spark, base_dir):
    t = _tenant_layer_maps(load(spark, base_dir, "setting_layers")).filter(F.col("user").isNotNull())
    defaults = F.coalesce("defaults", F.create_map().cast("map<string,string>"))
    changed = nested.filter_maps(
        F.col("user"), lambda k, v: ~(F.map_contains_key(defaults, k) & v.eqNullSafe(F.try_element_at(defaults, k)))
    )
    return t.select("tenant_id", changed.alias("changed"))


def settings_value_owners_job(spark, base_dir):
    r = resolve_settings(load(spark, base_dir, "setting_layers")).filter(F.col("setting_value").isNotNull())
    return nested.invert_mapping(r, "tenant_id", "setting_value", ["updated_at", "tenant_id"], by=["setting_key"], count="tenants").select(
        "setting_key", "setting_value", "tenant_id", "tenants"
    )


SQL_LAYER_ENTRIES = """e AS (SELECT tenant_id, layer, setting_key, setting_value, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, layer, setting_key ORDER BY updated_at DESC, setting_value DESC NULLS FIRST) AS rn
  FROM setting_layers) WHERE rn = 1)"""

SETTINGS_LAYER_ENTRIES_SQL = f"WITH {SQL_LAYER_ENTRIES} SELECT tenant_id, layer, setting_key, setting_value FROM e"

SETTINGS_RESOLVE_SQL = f"""
WITH {SQL_LAYER_ENTRIES}
SELECT tenant_id, setting_key, setting_value, layer AS from_layer FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, setting_key ORDER BY layer) AS r FROM e) WHERE r = 1
"""
