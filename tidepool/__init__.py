"""tidepool: PySpark jobs for HTTP enrichment, metrics and operational reports.

The library is a set of ``DataFrame -> DataFrame`` operators (``tidepool.operators``),
column functions (``tidepool.functions``), readers and writers (``tidepool.sources``),
whole jobs that read a folder of tables (``tidepool.plans``) and Structured Streaming
jobs (``tidepool.streaming``). Everything runs as Spark plans; Python only runs inside
tasks where a job has to talk to the outside world (the HTTP fetcher).
"""

__version__ = "0.1.0"
