"""Batch processing of the order lifecycle: create, add a line, confirm, invoice, deliver."""
