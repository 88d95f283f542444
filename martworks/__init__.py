"""Data marts, dimensional models and Data Vaults on PySpark."""

__version__ = "0.1.0"
