"""Multi-stage data lake jobs: daily runs, backfills, rebuilds and maintenance."""
