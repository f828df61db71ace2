"""Table operators. Each takes DataFrames and returns DataFrames (or small fitted state)."""
