"""Scans of the input tables and landed CRM pages, and the engine's writers."""

from quotaflow.sources.crm_pages import crm_item_observations, crm_user_directory, flatten_crm_items
from quotaflow.sources.tables import Tables, read_table

__all__ = ["Tables", "crm_item_observations", "crm_user_directory", "flatten_crm_items", "read_table"]
