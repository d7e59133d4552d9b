"""Server views exported together in one table, each with the columns it fills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.common import K

#: The columns of each view, besides the capture key.
VIEWS: dict[str, list[str]] = {
    "configurations": ["name", "value", "value_in_use", "description"],
    "principals": ["name", "type", "type_desc", "is_disabled", "create_date", "modify_date", "default_database_name"],
    "ag_replicas": ["name", "ag_name", "role_desc", "synchronization_health_desc"],
    "memory_clerks": ["name", "type", "memory_node_id", "pages_kb"],
    "sku_features": ["name", "database_id", "feature_id"],
    "plan_cache": ["name", "database_id", "query_hash", "total_worker_time", "last_execution_time"],
    "policy_facts": ["name", "database_id", "value"],
}


def server_view(catalog: DataFrame, view: str) -> DataFrame:
    """The rows of one server view; the filter and the columns reach the scan."""
    return catalog.filter(F.col("kind") == view).select(*K, *VIEWS[view])
