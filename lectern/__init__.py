"""lectern: a Spark-native warehouse for a subscription e-book reading service.

The package loads change feeds incrementally, shapes them into keyed dimensions,
facts and daily rollups, answers engagement, content and revenue questions, and
checks every table for uniqueness, missing values, allowed values and referential
integrity. Everything is expressed with Spark DataFrame operations so the same
code runs on a laptop or a large cluster.

Layout:
    functions/  column expressions (surrogate keys, date arithmetic, money)
    operators/  reusable DataFrame operators (incremental merges, checks,
                interval joins, graph algorithms, sketches)
    sources/    readers and writers (feeds, CSV/JSON/JDBC, versioned tables)
    plans/      the warehouse itself: loads, dimensions, facts, marts,
                reports, analytics, models and refresh jobs
    streaming/  Structured Streaming ingest and rollups
    entrypoints one function per job taking (spark, data_dir)
"""

__version__ = "0.1.0"
