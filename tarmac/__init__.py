"""tarmac: set-at-a-time analytics for an airline ticket agency on Apache Spark.

The package turns the agency's tables (timetable, bookings, tickets, payments,
change feed and API request log) into DataFrame jobs: flight and airport search
in bulk, booking admission and pricing, seat and payment ledgers, refunds,
revenue reports, fare-feed flattening, table merges and data-quality checks.

Layout:
    sources/    typed table reads and writes, request-log parsing
    functions/  column expressions shared by the operators (text, money, JSON)
    operators/  DataFrame -> DataFrame operators, one module per domain area
    plans/      jobs of (spark, data_dir) that read tables and run operators
    streaming/  Structured Streaming forms of the ledgers and log analyses
"""

__version__ = "0.1.0"
