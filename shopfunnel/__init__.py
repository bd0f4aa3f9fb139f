"""shopfunnel: view-to-purchase funnel reporting over web-shop event exports, on Spark.

The library reads a nested analytics event export (one row per tracked event, delivered in
daily shards), derives two shared bases -- one row per event and one row per product line --
and builds the dashboard reports from them with DataFrame operations only.

Packages:
    sources    -- declared schemas, shard readers, ingest with quarantine, JSON sink
    functions  -- Column helpers: white-space stripping, labels, session keys, money, dates, segments
    operators  -- reusable DataFrame -> DataFrame steps: bases, funnel, ranking, modes, periods
    plans      -- the reports, comparisons, audits, the full refresh and the incremental refresh
    streaming  -- the same reports kept live from a shard feed with Structured Streaming
    jobs       -- one entry point per report, taking (spark, data_dir)
"""

__version__ = "0.1.0"
