"""The car rental Data Vault: five hubs, four links and nine satellites."""
