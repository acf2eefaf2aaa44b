"""vitalflow: batch and streaming jobs for daily public-health series on Apache Spark.

The rate report lives in ``vitalflow.operators.report``; the jobs over a folder of input
tables in ``vitalflow.plans``; sources and sinks in ``vitalflow.sources``; run control and
keyed state for streams in ``vitalflow.streaming``.
"""
