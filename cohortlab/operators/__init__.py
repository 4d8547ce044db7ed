"""General-purpose DataFrame transformations.

Operators take column names as arguments and are independent of the warehouse schema. Each handles
data skew by distributing the rows of a hot key across many tasks.
"""
