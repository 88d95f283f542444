"""The car rental star schema: one fact table, seven dimensions and two bridge tables."""
