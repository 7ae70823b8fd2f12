"""Multi-step jobs: the whole load, incremental loads and the report runner."""
