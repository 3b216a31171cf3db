"""Predefined queries that run the jobs on a recorded dataset; see `tierlake.sources.dataset`.

Every query takes a session and the dataset folder and returns a DataFrame. The dataset is
read-only. Queries that write tables use a new folder under `spark.checkpoint.dir`.

Each module has a matching `*_sql` module with reference implementations in DuckDB SQL, written
for simplicity rather than scale. The tests compare the two.
"""
