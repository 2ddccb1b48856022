"""Read-only reports on sales, customers, inventory, costs and finance."""
