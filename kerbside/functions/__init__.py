"""Column functions built from native Spark expressions, so all evaluation stays in the JVM.

Column arguments are passed as column names or SQL expressions.
"""
