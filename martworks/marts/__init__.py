"""Price and demographics data marts, and the typed tables over their text input files."""
