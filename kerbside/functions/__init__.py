"""Column expressions shared by the operators.

All are compositions of ``pyspark.sql.functions`` built-ins, so they run in
the JVM inside whole-stage code generation; none is a Python UDF.
"""
