"""Data quality checks that validate raw inputs against the assumptions of the marts, star schema and vault."""
