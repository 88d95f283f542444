"""Price and population analyses built on the same aggregates as the marts."""
