"""Where data comes from: the landed tables, landing JSON files (batch or
stream) and the Parquet warehouse this library maintains."""
