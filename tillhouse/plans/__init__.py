"""The shop's predefined views and lookups, available as lazy DataFrame plans and from SQL."""
