"""The jobs of the build, as pure functions from DataFrames to DataFrames."""
