"""The flight warehouse: its star schema and the jobs that load, validate and export it."""
