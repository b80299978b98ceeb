"""shopflow: Spark jobs for a retail trading platform.

The library lands daily source extracts in a bronze layer, cleans them into
silver tables, aggregates gold sales marts, answers store and admin queries,
applies batches of change requests, audits data quality and metadata, profiles
the marts, trains a sales model, and rolls request-trace spans up into service
traffic in batch and with Structured Streaming.

Modules:
    sources    declared schemas, table readers, the layered table store and
               the span archive
    functions  reusable column expressions and small DataFrame helpers
    operators  DataFrame -> DataFrame operators, one module per domain
    plans      jobs of the form job(spark, root, **params) that read the
               source tables under ``root`` and compose operators
    streaming  Structured Streaming jobs over the span log
"""

DEFAULT_LOAD_DATE = "2026-01-12"
DEFAULT_AS_OF = "2026-01-12"
DEFAULT_AS_OF_TS = "2026-01-12 00:00:00"
