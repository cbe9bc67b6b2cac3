"""Default parameters of the runnable jobs (and of their reference SQL)."""

NOW = "2026-03-03T00:00:00Z"
NOW_SQL = "TIMESTAMP '2026-03-03 00:00:00'"
SEED = 42
PARTITIONS = 5
BATCH_SIZE = 10
BATCH_PERIOD = "5 minutes"
BATCH_PERIOD_US = 300_000_000
BATCH_ORIGIN = "2026-01-01T00:00:00Z"
BATCH_ORIGIN_SQL = "TIMESTAMP '2026-01-01 00:00:00'"
TOP_K = 10
RAW_RETENTION_DAYS = 30
LOAD_SLICES = 3
UNDO_SINCE = "2026-02-10T00:00:00Z"
UNDO_SINCE_SQL = "TIMESTAMP '2026-02-10 00:00:00'"
