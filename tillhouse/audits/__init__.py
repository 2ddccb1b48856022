"""Data quality checks that emulate database constraints, and cross-table reconciliations."""
