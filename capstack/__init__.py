"""capstack: salary-cap fantasy football analytics on Spark DataFrames.

The package turns stored contest lobby pages and player-list downloads into
clean player tables, fits salary-to-points models per player list, and finds
the exact best lineups under roster rules and a salary cap for many slates and
what-if requests in one Spark job.

Layout:
  sources/    reading the raw tables and writing result tables
  functions/  column-level helpers (number parsing, name normalisation, HTML)
  operators/  DataFrame -> DataFrame building blocks
  plans/      whole jobs that take (spark, folder) and return a DataFrame
  streaming/  Structured Streaming versions of the refresh jobs
"""

__version__ = "0.1.0"
