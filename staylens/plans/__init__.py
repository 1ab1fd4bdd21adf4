"""Business queries as DataFrame plans; each takes input DataFrames and returns one."""
