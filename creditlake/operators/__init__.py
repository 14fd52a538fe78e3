"""DataFrame operators over the bank's cleaned tables and raw feeds."""
