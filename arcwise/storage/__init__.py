"""Storage for jobs: scratch space, atomic output snapshots, and tables with upsert support."""
