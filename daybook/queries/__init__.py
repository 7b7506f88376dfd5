"""Jobs and reports exposed as functions that take `(spark, folder)` and return a DataFrame.

`folder` contains the read-only input datasets (see `daybook.sources.inputs`). Queries that run a job
use a temporary warehouse in scratch space with a fixed run date and return the published table,
so results can be reproduced and inspected without modifying a real warehouse.

Each module has a companion `_sql` module with equivalent DuckDB SQL, used as the reference in tests.
"""
