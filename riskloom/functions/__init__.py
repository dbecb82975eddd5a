"""Builders for scalar and aggregate Spark SQL expression strings.

The tables have over a hundred columns. A SQL string reaches the JVM in a single Py4J call, whereas the
equivalent ``Column`` needs one call per expression node. Catalyst compiles both to the same code.
"""
