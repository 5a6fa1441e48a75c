"""Training data preparation for language models: filtering, deduplication, search, mixing and packing.

Each operator has its own module and works on caller-supplied DataFrames. ``queries`` applies the operators, with
production parameters, to the tables in a corpus directory. The rest of the library does not depend on this package.
"""
