"""Writers: daily event datasets, activity snapshots, the KPI summary table and run state.

Every write is idempotent per run: a run's rows land in partitions named by the run, and a
retried run overwrites exactly those partitions (dynamic partition overwrite), so retries
never duplicate rows and other runs' partitions are untouched.
"""
