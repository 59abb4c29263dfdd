"""crashlens: Spark analyses of road-crash record tables.

The package loads the crash, unit (vehicle), primary-person, charge, property-damage and
licence tables of a state crash record system, removes whole-row repeats, joins them and
answers questions about fatalities, vehicles, drivers and charges as lazy Spark DataFrames.

Layout:
  sources    reading and writing tables (Parquet, headered CSV)
  functions  column expressions (predicates, derived columns)
  operators  reusable relational building blocks (ranking, pair counting, graph, sampling)
  plans      the analyses, profiles, validations and batch jobs
  streaming  Structured Streaming versions of ingestion and running counts
"""

__version__ = "0.1.0"
