"""Named queries over a folder of exported tables; see `sources.exports`.

Each query is a function that takes a SparkSession and that folder. Queries that run a job use a working copy
in the shared scratch folder, so the exports are never modified. For queries with an exact result, the
`<NAME>_SQL` constant next to the function is an independent reference implementation in DuckDB SQL.
"""
