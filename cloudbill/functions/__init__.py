"""Column expressions: bill keys, usage types, locations, labels and formats.

Every function here builds a Spark ``Column`` from other columns, so the work
stays inside whole-stage code generation; there are no Python UDFs.
"""
