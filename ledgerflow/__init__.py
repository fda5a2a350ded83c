"""ledgerflow: Spark-native ingestion and analytics for account-based blockchain transactions.

Raw block fetches and head notifications become keyed transaction messages; messages
are parsed, validated and appended to a raw table; the raw table is served through a
deduplicated staging view and a set of batch and streaming reports.  Every job is a
DataFrame plan so that Catalyst and adaptive execution choose the physical strategy.
"""

__version__ = "0.1.0"
