"""The data warehouse: three fact tables and five dimension tables, built from the operational tables."""
