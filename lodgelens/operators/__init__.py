"""DataFrame-to-DataFrame operators. Each takes typed DataFrames and returns a
lazy DataFrame; the caller decides when to run or persist it."""
