"""Declared schemas of the pooled ERP tables and a typed reader.

Every entity table carries a ``tenant`` column: entity IDs are unique only
within a tenant, so (tenant, id) is the key everywhere.  Business times are
zone-less ``timestamp_ntz``; audit times are UTC ``timestamp``; money and
quantities are ``decimal(18,4)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_NTZ = T.TimestampNTZType()
_TS = T.TimestampType()
_MONEY = T.DecimalType(18, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "project_main": _schema(
        ("tenant", _S), ("project_id", _L), ("project_name", _S), ("project_code", _S),
        ("description", _S), ("status_id", _I)),
    "contract_master": _schema(
        ("tenant", _S), ("contract_id", _L), ("project_id", _L), ("contract_name", _S),
        ("contract_desc", _S), ("start_dt", _NTZ), ("closure_dt", _NTZ)),
    "commitments": _schema(
        ("tenant", _S), ("po_id", _L), ("po_type", _S), ("po_type_instance_id", _L)),
    "containers": _schema(
        ("tenant", _S), ("container_id", _L), ("parent_container_id", _L), ("contract_id", _L),
        ("container_name", _S), ("phase_name", _S), ("phase_start", _NTZ), ("phase_end", _NTZ)),
    "item_details": _schema(
        ("tenant", _S), ("item_id", _L), ("parent_instance_id", _L), ("module_id", _S),
        ("standard_item_no", _S), ("description", _S), ("unit_price", _MONEY),
        ("contract_quantity", _MONEY), ("container_id", _L), ("linked_budget_item", _L)),
    "pay_estimates": _schema(
        ("tenant", _S), ("pe_id", _L), ("contract_id", _L), ("status", _S),
        ("from_date", _NTZ), ("to_date", _NTZ)),
    "work_postings": _schema(
        ("tenant", _S), ("w_posting_id", _L), ("pay_item_id", _L), ("po_id", _L),
        ("reference_posting_type", _S), ("status", _S), ("posting_date", _NTZ),
        ("created_on", _TS)),
    "pay_details": _schema(
        ("tenant", _S), ("work_posting_id", _L), ("work_item_id", _L), ("pe_id", _L),
        ("quantity", _MONEY), ("billing_rate", _MONEY), ("amount", _MONEY)),
    "time_change_orders": _schema(
        ("tenant", _S), ("project_id", _L), ("change_order_id", _L), ("is_approved", _I),
        ("project_planned_duration_days", _I), ("project_planned_start_date", _NTZ),
        ("project_planned_end_date", _NTZ), ("change_order_created_on", _NTZ),
        ("change_order_approved_on", _NTZ), ("added_days", _D)),
    "budget_change_lines": _schema(
        ("tenant", _S), ("project_id", _L), ("change_order_id", _L),
        ("change_order_item_id", _L), ("is_approved", _I),
        ("project_planned_duration_days", _I), ("project_planned_start_date", _NTZ),
        ("project_planned_end_date", _NTZ), ("change_order_created_on", _NTZ),
        ("change_order_approved_on", _NTZ), ("change_order_item_lifecycle_type", _S),
        ("amount_delta_primary", _MONEY), ("amount_delta_if_full_replacement", _MONEY)),
    "score_requests": _schema(
        ("request_id", _L), ("tenant", _S), ("project_key", _S), ("requested_at", _TS)),
    "store_settings": _schema(
        ("config_key", _S), ("config_value", _S), ("updated_at", _TS)),
}

# Tables whose rows identify an entity by (tenant, first id column).
ENTITY_KEYS: dict[str, tuple[str, ...]] = {
    "project_main": ("tenant", "project_id"),
    "contract_master": ("tenant", "contract_id"),
    "commitments": ("tenant", "po_id"),
    "containers": ("tenant", "container_id"),
    "item_details": ("tenant", "item_id"),
    "pay_estimates": ("tenant", "pe_id"),
    "work_postings": ("tenant", "w_posting_id"),
    "pay_details": ("tenant", "work_posting_id"),
    "time_change_orders": ("tenant", "project_id"),
    "budget_change_lines": ("tenant", "project_id"),
    "score_requests": ("request_id",),
    "store_settings": ("config_key",),
}

# The tables that carry a tenant column, in a stable reporting order.
TENANT_TABLES: tuple[str, ...] = (
    "project_main", "contract_master", "commitments", "containers", "item_details",
    "pay_estimates", "work_postings", "pay_details", "time_change_orders",
    "budget_change_lines")

ALL_TABLES: tuple[str, ...] = TENANT_TABLES + ("score_requests", "store_settings")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``name.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one ERP table with its declared schema (no inference, pushdown-friendly)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy, cached-per-instance access to the ERP tables of one folder.

    ``Tables(spark, data_dir).pay_details`` returns the typed DataFrame; the
    scan itself is only planned, so unused tables cost nothing.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)
