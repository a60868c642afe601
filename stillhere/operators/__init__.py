"""Core analysis operators that take DataFrames and return DataFrames or fitted parameters, independent of I/O paths."""
