"""returnlens: cohort and return-visit analytics on Spark.

The library turns event-level clinical warehouse tables (encounters,
appointments, persons, diagnoses, addresses and lookups) into a labelled
visit cohort and the report tables built on it: which visits to a set of
target units are followed by another visit of the same person within a
window, where that return happened, and what is associated with it.

Subpackages:
    sources    reading the warehouse tables, writing result tables, CSV round trips
    functions  column expressions shared by the operators (null rules, time, statistics)
    operators  DataFrame -> DataFrame building blocks
    plans      named jobs of (spark, tables_dir) that compose the operators
    streaming  incremental maintenance of the return labels
"""

__version__ = "0.1.0"
