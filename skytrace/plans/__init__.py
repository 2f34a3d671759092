"""Ready-to-run jobs. Each takes a session and a folder of tables (``<folder>/<table>.parquet``)
and returns a lazy DataFrame; jobs that write (layers, streams, models) write under the
session's shared checkpoint folder and return what they wrote, read back."""
