"""gridlens: energy-mix analytics as Spark DataFrame jobs.

The library reads energy statistics as they land (paged API responses, agency
tables, raw text exports), keeps the latest landing of every record, maps fuel
and technology codes to common sources, rolls monthly flows and year-end
capacity snapshots up to years, and computes shares, stacked bands, rankings
and reconciliations.  Every operator is a plain function from DataFrame to
DataFrame built from Spark's own expressions, so Catalyst plans it and the work
spreads over the cluster.

Packages:

- ``functions``  column expressions: number parsing, labels, periods, decoding
- ``sources``    declared schemas, landed API pages, landed text files, sinks
- ``operators``  reusable table operators: latest landing, categories, time
                 roll-ups, reshaping, shares and bands, ranking, checks
- ``plans``      the reports, each a composition of operators
- ``streaming``  incremental upserts of landed records with Structured Streaming
"""

__version__ = "0.1.0"
