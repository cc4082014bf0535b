"""Data sources and sinks: ledgers, the lake, stored tables and databases."""
